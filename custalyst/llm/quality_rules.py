"""Quality rules and an importance score for every document, in DataFrame expressions only.

The base rules count words, symbols, repeated lines and repeated word
triples.  The score compares two multinomial models over hashed n-grams
(single words and word pairs): one of trusted target documents, one of the
whole corpus.  A document's score is the mean log-likelihood ratio of its
n-grams, so long and short documents compare fairly, and one fixed
threshold decides for every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .storage import copied_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BUCKETS = 1 << 16
MIN_SCORE = -0.1


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text (missing: empty) and its words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))


def ngram_buckets(words):
    """Bucket numbers of all words and all pairs of neighbouring words."""
    def bucket(*parts):
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    pairs = F.transform(words, lambda w, i: bucket(w, F.get(words, i + 1)))
    return F.concat(F.transform(words, lambda w: bucket(w)),
                    F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def log_ratios(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """bucket, ratio: log(p_target / p_corpus) with add-one smoothing, at most one row per bucket.

    ``target`` holds the ids of the trusted documents.  Counts cover every
    n-gram of every document.
    """
    trusted = stored(target.select(F.col(id_col).alias("doc_id")).distinct(), "trusted").withColumn("trusted", F.lit(1))
    counts = (
        document_words(docs, id_col, text_col).join(copied_if_small(trusted), "doc_id", "left")
        .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(ngram_buckets(F.col("words"))).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target")))
    counts = stored(counts, "bucket-counts")
    totals = counts.agg(F.struct(F.sum("raw").alias("raw"), F.sum("target").alias("target"))).scalar()
    return counts.withColumn("totals", totals).select(
        "bucket",
        (F.log((F.col("target") + 1) / (F.col("totals.target") + BUCKETS))
         - F.log((F.col("raw") + 1) / (F.col("totals.raw") + BUCKETS))).alias("ratio"))


def repeated_triple_words(words):
    """Number of words inside three-word windows that the text holds more than once."""
    triples = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return triples


def base_rules(docs: DataFrame) -> DataFrame:
    """The base counts of rows from :func:`document_words`."""
    with_word = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = (
        docs.withColumn("lines", with_word)
        .withColumn("triples", repeated_triple_words(F.col("words")))
        .withColumn("repeats", F.size(F.array_distinct("triples")) < F.size("triples"))
        .withColumn("ordered", F.when(F.col("repeats"), F.array_sort(F.transform(
            "triples", lambda t, i: F.struct(t.alias("t"), i.alias("i"))))))
        .withColumn("starts", F.sort_array(F.filter(
            F.transform("ordered", lambda o, j: F.when(
                (o["t"] == F.get("ordered", j - 1)["t"]) | (o["t"] == F.get("ordered", j + 1)["t"]), o["i"])),
            lambda i: i.isNotNull()))))
    # Each repeated window covers its three words, less those that the next one covers.
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")))["n"]
    return counted.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def quality_verdicts(docs: DataFrame, target: DataFrame, min_score: float = MIN_SCORE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the base counts, base_failed, score and kept.

    A document fails the base rules with fewer than 50 words or when more
    than half of its words lie in repeated triples.  The others stay when
    their score reaches ``min_score``.  A missing or empty text has no words
    and fails; rows that repeat are judged one by one; without trusted
    documents all ratios only reflect smoothing; an empty table gives an
    empty result.
    """
    ratios = log_ratios(docs, target, id_col, text_col)
    # One array with a place for each bucket: its size is fixed by BUCKETS.
    by_bucket = (
        docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(ratios, "bucket", "left")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("ratio", F.lit(0.0)).cast("float").alias("ratio")))),
                         lambda r: r["ratio"])).scalar())
    rules = base_rules(document_words(docs, id_col, text_col)).withColumn("ratios", by_bucket)
    total = F.aggregate(ngram_buckets(F.col("words")), F.lit(0.0), lambda s, b: s + F.get("ratios", b))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return (
        rules.withColumn("score", total / F.greatest(F.col("n_words") * 2 - 1, F.lit(1)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, importance score and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
