"""Language identification by naive Bayes over hashed character n-grams.

Runs of one to three characters are hashed into a fixed number of slots.
Training sums slot counts per language; the resulting matrix of log
probabilities, whose size depends only on the slots and the number of
languages, goes to every executor, which scores texts in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .batches import text_slices

SLOT_BITS = 16
LONGEST = 3
UNKNOWN = "und"


def ngram_slots(text: str) -> np.ndarray:
    """Slot of every run of one to LONGEST characters, in lower case."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    slots, value = [], np.zeros(len(chars), np.uint64)
    for size in range(1, min(LONGEST, len(chars)) + 1):
        # value[i]: the characters from i on as one number, then spread by a multiplicative hash.
        value = (value[:len(chars) - size + 1] << np.uint64(21)) | chars[size - 1:]
        slots.append((value + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(slots).astype(np.int64) if slots else np.zeros(0, np.int64)


def slot_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """lang, slot, n over all rows with a language; slot -1 counts the documents."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((1 << SLOT_BITS) + 1, np.int64))
        for langs, texts in text_slices(batches):
            for lang, text in zip(langs.to_pylist(), texts):
                total = totals[lang]
                total[:-1] += np.bincount(ngram_slots(text), minlength=1 << SLOT_BITS)
                total[-1] += 1
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            slot = np.where(used == 1 << SLOT_BITS, -1, used)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(slot), pa.array(total[used])], ["lang", "slot", "n"])

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return known.mapInArrow(of_batches, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log prior of each, and log probability of each slot (rows) in each language (columns)."""
    counts = slot_counts(docs, text_col, lang_col).toArrow()
    langs, column = np.unique(np.array(counts["lang"].to_pylist(), dtype=str), return_inverse=True)
    slot, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    matrix, documents = np.ones((1 << SLOT_BITS, len(langs))), np.zeros(len(langs))
    matrix[slot[slot >= 0], column[slot >= 0]] += n[slot >= 0]
    documents[column[slot < 0]] = n[slot < 0]
    return langs.tolist(), np.log(documents / max(documents.sum(), 1)), np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predicted_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray],
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the posterior probability of that language.

    A text that is missing or has no letter gets ``und`` and score 0, and so
    does every text when nothing could be learned.  Equal scores go to the
    language that comes first.
    """
    langs, prior, _ = model
    matrix = docs.sparkSession.sparkContext.broadcast(model[2])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = matrix.value
        for ids, texts in text_slices(batches):
            found = []
            for text in texts:
                if not langs or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                used, times = np.unique(ngram_slots(text), return_counts=True)
                total = prior + times @ weights[used].astype(np.float64)
                best = int(total.argmax())
                found.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in zip(*found))], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: about every third, by its id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return predicted_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
