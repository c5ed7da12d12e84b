"""Exact duplicate documents, found by comparing content-defined chunk recipes.

Every text is cut into chunks at places that its own content decides (the
first sentence or line end after a minimum length).  A chunk becomes a short
identifier: its 64-bit fingerprint and the number of its SHA-256 among all
digests seen with that fingerprint, so two different chunks never share an
identifier.  A document is then the ordered list of its identifiers, its
recipe, and documents with equal recipes are equal.  Texts never leave the
task that scans them; only identifiers are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .storage import copied_if_small, stored

# A chunk is 256 to 4096 characters up to a line or sentence end; a stretch without one is cut at 4096.
CHUNK_PATTERN = r"(?s).{256,4094}?(?:\n|[.!?] )|.{1,4096}"


def chunk_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk: row_id, doc_id, text_digest (first chunk only), position, fingerprint, digest.

    A document without text has one row without a chunk.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        .withColumn("row_id", F.monotonically_increasing_id())
        .select("row_id", "doc_id", F.sha2("text", 256).alias("text_digest"),
                F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), F.lit(0)))
                .alias("position", "chunk"))
        .select("row_id", "doc_id",
                F.when(F.coalesce("position", F.lit(0)) == 0, F.unhex("text_digest")).alias("text_digest"),
                "position", F.when(F.col("chunk").isNotNull(), F.xxhash64("chunk")).alias("fingerprint"),
                F.unhex(F.sha2("chunk", 256)).alias("digest"))
    )


def clashing_fingerprints(occurrences: DataFrame) -> DataFrame:
    """Fingerprints that different chunks share, with all their digests in order."""
    return (
        occurrences.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
        .where(F.size("digests") > 1)
    )


def document_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row_id, doc_id, text_digest and recipe (ordered chunk identifiers) of every row."""
    occurrences = chunk_occurrences(docs, id_col, text_col)
    clashes = stored(clashing_fingerprints(occurrences), "chunk-clashes")
    number = F.coalesce(F.array_position("digests", F.col("digest")).cast("int"), F.lit(0))
    piece = F.when(F.col("fingerprint").isNotNull(),
                   F.struct("position", "fingerprint", number.alias("number")))
    return (
        occurrences.join(clashes, "fingerprint", "left")
        .select("row_id", "doc_id", "text_digest", piece.alias("piece"))
        .groupBy("row_id")
        .agg(F.max("doc_id").alias("doc_id"), F.max("text_digest").alias("text_digest"),
             F.sort_array(F.collect_list("piece")).alias("pieces"))
        .select("row_id", "doc_id", "text_digest",
                F.transform("pieces", lambda p: F.struct(p["fingerprint"], p["number"])).alias("recipe"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts the one with the largest id stays.  A missing
    text equals the empty text; a missing id is smaller than any other; of
    rows that repeat id and text exactly one stays.  Other columns of
    ``docs`` are ignored and an empty table gives an empty result.
    """
    recipes = stored(document_recipes(docs, id_col, text_col), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns, whatever their names."""
    found = exact_duplicates(docs, id_col, text_col)
    dropped = stored(found.where(~F.col("kept")).select(
        "doc_id", "text_sha256", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeat")).distinct(), "exact-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    others = rows.join(copied_if_small(dropped), same, "left_anti")
    # Rows that repeat both id and text cannot be told apart by a key: keep one of each.
    repeats = rows.join(copied_if_small(dropped.where("repeat")), same, "left_semi").dropDuplicates(["id", "sha"])
    return others.union(repeats).select("row.*")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each group that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DOCUMENT_EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
