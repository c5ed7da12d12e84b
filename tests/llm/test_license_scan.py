"""Licence places against a plain search over all words."""

from __future__ import annotations

import re
from collections import Counter

from custalyst.llm import license_scan
from corpus_docs import no_docs, odd_docs, prose

LABELS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def expected(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in LABELS.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(rows, docs) -> None:
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows)
    assert got == Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)


def test_odd_rows(odd_docs, no_docs):
    check(license_scan.scanned_licenses(odd_docs).collect(), odd_docs)
    assert license_scan.scanned_licenses(no_docs).count() == 0


def test_every_place_counts_and_notices_add_labels(spark):
    texts = [
        "MIT License", "the mit-license, the MIT\n\nLicense", "mit. license mit license license mit",
        "GNU General Public License " * 400 + prose(1, 2000) + " Apache License", "general public  Licenſe",
        "Licensed under CC BY-NC 4.0.", "a mit 2license", "public license general public", "K mit license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistribution and use in binary forms", "License version 2.0, Apache License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.scanned_licenses(docs).collect()
    check(rows, docs)
    labels = {r.doc_id: (r.labels, r.score) for r in rows}
    assert labels[5] == ("cc-by-nc", 1.0) and labels[9] == ("bsd", 1.0)
    assert labels[10] == ("", 0.0) and labels[11][0] == "apache"


def test_test_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    check(license_scan.document_licenses(spark, sf0001).collect(), docs)
