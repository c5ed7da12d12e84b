"""All stages of the corpus pipeline over odd rows, and rows that share an id."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_docs import no_docs, odd_docs


def test_every_stage_takes_odd_rows_and_an_empty_table(spark, sf0001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        # Names that the stages could use themselves.
        for name in ("_id", "_lang", "row", "row_id", "digest", "kept", "column0", "n_chars"):
            docs = docs.withColumn(name, F.lit(1).cast("long"))
        columns, n = docs.columns, docs.count()
        for label, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, sf0001)
            assert left.columns == columns, label
            rows = left.count()
            assert rows <= n and (rows > 0) == (n > 0), label
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
