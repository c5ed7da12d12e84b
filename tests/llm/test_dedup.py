"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np

from custalyst.llm import components, exact_dedup, near_dedup
from corpus_docs import no_docs, odd_docs, prose


def test_exact_duplicates_match_sql(spark, sf0001):
    got = sorted(map(tuple, exact_dedup.document_exact_duplicates(spark, sf0001).collect()))
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf0001, 'documents.parquet')}')")
    assert got == sorted(db.execute(exact_dedup.DOCUMENT_EXACT_DUPLICATES_SQL).fetchall())


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    texts = Counter(r.text or "" for r in odd_docs.collect())
    assert sorted(r.group_size for r in rows) == sorted(n for n in texts.values() for _ in range(n))
    assert sum(r.kept for r in rows) == len(texts)
    kept = exact_dedup.without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(dict.fromkeys(texts, 1))
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    words = prose(5, 400).split()
    near = [(100 + i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(0, 400, 10)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = near_dedup.near_duplicates(docs).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints) <= near_dedup.MAX_DISTANCE
    far = 1 << 40
    labels = np.array([far if r.doc_id is None else r.doc_id for r in rows])
    while True:
        least = np.array([labels[row].min() for row in linked])
        if (least == labels).all():
            break
        labels = least
    assert [far if r.component_id is None else r.component_id for r in rows] == labels.tolist()
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_search_finds_every_link_with_unequal_thresholds():
    draw = np.random.default_rng(3)
    values = np.unique(np.concatenate([draw.integers(0, 1 << 63, 30).astype(np.uint64) ^ (np.uint64(1) << np.uint64(k)) for k in range(6)]))
    together = np.full((64, 64), 2.5e8) + np.diag(np.full(64, 2.5e8))
    plan = near_dedup.search_plan(together, 10 ** 9)
    assert len({t for _, t in plan}) > 1 and sum(t + 1 for _, t in plan) == near_dedup.MAX_DISTANCE + 1
    for a in values:
        for b in values:
            if np.bitwise_count(a ^ b) <= near_dedup.MAX_DISTANCE:
                assert any(np.bitwise_count((a ^ b) & np.uint64(sum(1 << x for x in bits))) <= t for bits, t in plan)


def test_components_of_a_path_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 200)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)), [200, 201]]
