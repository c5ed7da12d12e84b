"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the packing, so the
plan is made on that histogram, which has at most one entry per length,
however many documents there are.  Pieces longer than a third of a sequence
fit at most twice into one: each is matched with the longest partner that
still fits.  Shorter pieces then go where they leave the smallest gap.  The
plan says where runs of equally long pieces go; pieces are numbered within
their length and look up their place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources import read_table
from .storage import stored
from .tokenizing import encoded_texts, english_ranks

CAPACITY = 2048
END_OF_DOCUMENT = 0
ROWS_PER_RUN = 200_000


def document_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece.

    A document is its token ids and one end id.  Documents longer than
    ``capacity`` are cut so that all pieces but the first are full.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, encoded in encoded_texts(batches, ranks):
            rows = []
            for k, tokens in enumerate(encoded):
                tokens = np.append(tokens, END_OF_DOCUMENT).astype("<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)] if len(tokens) > capacity else [0, len(tokens)]
                rows += [(k, i, a, b - a, zlib.crc32(tokens[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            owner, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, n, sequence, per_sequence, offset) of runs of equally long pieces.

    The pieces numbered ``first`` to ``first + n - 1`` among those of
    ``length`` go to the sequences from ``sequence`` on, ``per_sequence`` to
    each, one behind the other from ``offset``.
    """
    left, used, plan = dict(counts), dict.fromkeys(counts, 0), []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    sequences = 0

    def put(length: int, n: int, sequence: int, per: int, offset: int) -> None:
        plan.append((length, used[length], n, sequence, per, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not open_runs.get(gap):
                insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((sequence, n))

    large = sorted(length for length in counts if length * 3 > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, min(length, capacity - length) + 1) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            partner = large[at] if at >= 0 else 0
            n = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, n, sequences, 1, 0)
            if partner:
                put(partner, n, sequences, 1, length)
            leave(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((x for x in counts if x * 3 <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            sequence, n = open_runs[gap].pop()
            if not open_runs[gap]:
                gaps.pop(at)
            per = min(gap // length, left[length])
            full = min(n, left[length] // per)
            put(length, full * per, sequence, per, capacity - gap)
            leave(gap - per * length, sequence, full)
            leave(gap, sequence + full, n - full)
    return plan


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with number, from 0 without gaps among the pieces of a length.

    Each length is dealt to as many runs as the table is large, so even a
    length that most pieces share is numbered by many tasks.
    """
    runs = pieces.count() // ROWS_PER_RUN + 1
    dealt = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(runs)))
    before = W.partitionBy("length").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "run").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_number")))
    within = F.row_number().over(W.partitionBy("length", "run").orderBy("doc_id", "piece", "ids_crc32"))
    return (dealt.withColumn("within", within).join(firsts, ["length", "run"])
            .withColumn("number", F.col("first_number") + F.col("within") - 1).drop("run", "within", "first_number"))


def packed_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every token of every document has one place; no sequence holds more than
    ``capacity``.  A missing or empty text is the end id alone.  Rows that
    repeat are packed as often as they occur; an empty table gives an empty
    result.
    """
    pieces = stored(document_pieces(docs, ranks, capacity, id_col, text_col), "pieces")
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "length long, first long, n long, sequence long, per_sequence long, offset long")
    numbered = numbered_by_length(pieces).alias("p")
    # The plan has a few runs for each possible length, whatever the number of documents.
    runs = F.broadcast(plan.alias("r"))
    place = F.col("number") - F.col("first")
    return (
        numbered.join(runs, (F.col("p.length") == F.col("r.length")) & (F.col("number") >= F.col("first"))
                      & (F.col("number") < F.col("first") + F.col("n")))
        .select("doc_id", "piece", "start", "p.length", "ids_crc32",
                (F.col("sequence") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                (F.col("offset") + place % F.col("per_sequence") * F.col("p.length")).cast("long").alias("offset")))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), english_ranks(tokenizer_dir))
