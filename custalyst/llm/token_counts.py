"""Token counts of the sections of a document.

A document is encoded once, as a whole, because the tokens of a section
encoded alone would differ at its edges.  Token character spans are then
joined to the sections they lie in.  A token that crosses a boundary counts
for the section that holds its first character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .tokenizing import encoded_texts, english_ranks


def token_starts(text: str, token_bytes: np.ndarray) -> np.ndarray:
    """Character in which each token begins, for tokens of these numbers of UTF-8 bytes."""
    first_bytes = np.cumsum(token_bytes) - token_bytes
    if text.isascii():
        return first_bytes
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    return np.cumsum((raw & 0xC0) != 0x80)[first_bytes] - 1


def section_starts(text: str, separator: str) -> np.ndarray:
    """First character of each section; a separator belongs to the section that it ends."""
    sizes = np.fromiter(map(len, text.split(separator)), np.int64) + len(separator)
    starts = np.cumsum(sizes) - sizes
    return starts[starts < max(len(text), 1)]


def section_token_counts(docs: DataFrame, ranks: dict[bytes, int], separator: str = "\n",
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section: doc_id, section (from 0), start, length (characters), n_tokens.

    The counts of a document's sections add up to the tokens of its whole
    text.  A missing or empty text is one section without tokens.  Rows that
    repeat are counted as often as they occur.
    """
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, encoded in encoded_texts(batches, ranks):
            found = []
            for k, (text, tokens) in enumerate(zip(texts, encoded)):
                starts = section_starts(text, separator)
                section = np.searchsorted(starts, token_starts(text, sizes[tokens]), side="right") - 1
                found.append((np.full(len(starts), k), np.arange(len(starts)), starts,
                              np.diff(starts, append=len(text)), np.bincount(section, minlength=len(starts))))
            owner, section, start, length, n = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), pa.array(section.astype(np.int32)), pa.array(start), pa.array(length), pa.array(n)],
                ["doc_id", "section", "start", "length", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, section int, start long, length long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in each line of every document."""
    return section_token_counts(read_table(spark, data_dir, "documents"), english_ranks(tokenizer_dir))
