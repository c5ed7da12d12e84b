"""Near duplicate documents by SimHash fingerprints within a small bit distance.

Each text gets a 64-bit fingerprint.  To find all fingerprints that differ
in at most d bits without comparing all of them, the 64 bits are split into
parts and part i gets its own threshold t_i, where the t_i + 1 add up to
d + 1.  Two fingerprints within distance d then differ in at most t_i bits
of at least one part i (the generalised pigeonhole principle).  Correlated
bits share a part, and dynamic programming picks the number of parts and the
thresholds with the least expected work.  Fingerprints meet in buckets of
equal part values, where their whole distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .components import connected_components
from .storage import copied_if_small, numbered_rows, stored

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Shuffling one probe costs about as much as comparing this many pairs in a bucket.
PROBE_COST = 10.0


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles: a bit is set when more than half of the shingle hashes set it."""
    # Lower-casing and splitting bytes touches only ASCII letters and white space.
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), 1 << 16):
        spans = zip(starts[first:first + (1 << 16)], ends[first:first + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def shared_bits(fingerprints: DataFrame) -> np.ndarray:
    """64 x 64 matrix: in how many fingerprints both bits are set (the diagonal: in how many one is)."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        first, second = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (first, second, total.ravel())], ["i", "j", "n"])

    summed = fingerprints.mapInArrow(of_batches, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for row in summed.collect():
        together[row.i, row.j] = row.n
    return together


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of near equal size, each grown from one bit by strongest correlation."""
    share = np.diag(together) / n
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    strength = np.abs(together / n - np.outer(share, share)) / spread
    left, groups = list(range(len(share))), []
    for k in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < len(share) // parts + (k <= len(share) % parts):
            group.append(left.pop(int(np.argmax(strength[np.ix_(group, left)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def chance_within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that a random pair differs in at most 0, 1, .. ``most`` of the bits that differ with these chances."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in differ:
        exactly[1:] = exactly[1:] * (1 - p) + exactly[:-1] * p
        exactly[0] *= 1 - p
    return np.cumsum(exactly)


def search_plan(together: np.ndarray, n: int, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to search, for ``n`` fingerprints, at the least expected work."""
    n = max(n, 1)
    share = np.diag(together) / n
    differ = 2 * share * (1 - share)
    best = (float("inf"), [])
    for parts in range(1, max_distance + 2):
        # cheapest[s]: least work so far with thresholds whose t + 1 add up to s.
        cheapest = {0: (0.0, [])}
        for bits in correlated_parts(together, n, parts):
            chance = chance_within(differ[bits], max_distance)
            options = {0: 0.0}
            for t in range(max_distance + 1):
                probes = sum(comb(len(bits), k) for k in range(t + 1))
                options[t + 1] = PROBE_COST * n * probes + n * n / 2 * chance[t]
            grown = {}
            for s, (work, chosen) in cheapest.items():
                for step, more in options.items():
                    if s + step <= max_distance + 1 and work + more < grown.get(s + step, (float("inf"),))[0]:
                        grown[s + step] = (work + more, chosen + ([(bits, step - 1)] if step else []))
            cheapest = grown
        best = min(best, cheapest.get(max_distance + 1, best), key=lambda found: found[0])
    return best[1]


def bucket_links(values: np.ndarray, exact: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what the true links in one bucket connect, without listing every pair.

    ``exact`` marks fingerprints in the bucket of their own part value; the
    others only visit it.  Each found fingerprint is compared with those not
    yet reached, so a dense group costs about one pass per member left over.
    Values are unsigned: bits of signed numbers would be counted by magnitude.
    """
    homes, visitors, links = values[exact], values[~exact], []
    while len(homes):
        reached, homes = [(homes[0], True)], homes[1:]
        while reached and (len(homes) or len(visitors)):
            value, at_home = reached.pop()
            near = np.bitwise_count(homes ^ value) <= max_distance
            found = [(other, True) for other in homes[near]]
            homes = homes[~near]
            if at_home:
                near = np.bitwise_count(visitors ^ value) <= max_distance
                found += [(other, False) for other in visitors[near]]
                visitors = visitors[~near]
            links += [(value, other) for other, _ in found]
            reached += found
    return links


def near_links(fingerprints: DataFrame, plan: list[tuple[list[int], int]], max_distance: int = MAX_DISTANCE) -> DataFrame:
    """a, b: verified links between distinct fingerprints that connect all pairs within ``max_distance``."""
    def signed(bits) -> int:
        value = sum(1 << b for b in bits)
        return value - (1 << BITS) if value >= 1 << (BITS - 1) else value

    probes = [F.struct(F.lit(part).alias("part"), F.lit(signed(bits)).cast("long").alias("mask"),
                       F.lit(signed(flipped)).cast("long").alias("flip"))
              for part, (bits, threshold) in enumerate(plan)
              for size in range(threshold + 1) for flipped in combinations(bits, size)]
    buckets = (
        fingerprints.select("fingerprint", F.explode(F.array(*probes)).alias("probe"))
        .select(F.col("probe.part").alias("part"),
                F.col("fingerprint").bitwiseAND(F.col("probe.mask")).bitwiseXOR(F.col("probe.flip")).alias("value"),
                "fingerprint", (F.col("probe.flip") == 0).alias("exact"))
        .repartition("part", "value").sortWithinPartitions("part", "value"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(columns):
            part, value, found, exact = columns
            edges = np.flatnonzero((np.diff(part) != 0) | (np.diff(value) != 0)) + 1
            links = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(part)]):
                if b - a > 1:
                    links += bucket_links(found[a:b].view(np.uint64), exact[a:b], max_distance)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        rest = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            part, value = columns[:2]
            # The last bucket may go on in the next batch.
            same = (part == part[-1]) & (value == value[-1])
            whole = len(part) - int(same.sum())
            rest = [c[whole:] for c in columns]
            if whole:
                yield linked([c[:whole] for c in columns])
        if rest is not None:
            yield linked(rest)

    return buckets.mapInArrow(of_batches, "a long, b long")


def near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest id reachable over
    links.  A text without words (or a missing one) has fingerprint zero and
    is linked like any other.  Rows that repeat are returned as often as they
    occur; an empty table gives an empty result.
    """
    prints = stored(document_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    plan = search_plan(shared_bits(distinct.select("fingerprint")), distinct.count(), max_distance)
    roots = connected_components(near_links(distinct, plan, max_distance))
    members = stored(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "members")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS,
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row, the first, left of each group of near duplicates.

    Every row is judged by its own text: ids can be missing or repeat, and
    other columns can have any name.  All rows without words are near
    duplicates of each other.  An empty table stays empty.
    """
    rows = numbered_rows(docs)
    found = near_duplicates(rows.select("row_id", F.col("row")[text_col].alias("text")), max_distance, shingle_words, "row_id")
    dropped = stored(found.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id")), "near-duplicates")
    return rows.join(copied_if_small(dropped), "row_id", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicate documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
