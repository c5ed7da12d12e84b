"""Every returned column of the packing, sharding, counting and scoring operators against plain Python."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from custalyst.llm import packing, quality_rules, sharding, token_counts, tokenizing
from corpus_docs import no_docs, odd_docs, prose


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizing.tokenizer_file("byte_bpe_50k.json"))
    # Strings of special tokens inside texts are ordinary text.
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_pieces_hold_the_ids_of_the_tokenizer_library(odd_docs, library):
    want = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())] += 1
    pieces = {}
    whole = packing.document_pieces(odd_docs, tokenizing.english_ranks(), 1 << 20).collect()
    assert all(r.piece == 0 and r.start == 0 for r in whole)
    assert want == Counter((r.doc_id, r.length, r.ids_crc32) for r in whole)
    for r in packing.packed_documents(odd_docs.where("doc_id <> 2"), tokenizing.english_ranks(), 512).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    lengths = {r.doc_id: r.length for r in whole}
    for doc_id, rows in pieces.items():
        rows.sort(key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows)))
        assert [r.start for r in rows] == [sum(q.length for q in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) == lengths[doc_id] and all(r.length == 512 for r in rows[1:])


def test_section_counts_follow_the_offsets_of_the_tokenizer_library(spark, library):
    texts = [f"{prose(k, 30)}\n\n{prose(k + 50, 5)} Größe ñandú\n  {prose(k + 90, 40)}\n" for k in range(20)] + ["\n", "a\nb", "", " \n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.section): (r.start, r.length, r.n_tokens)
             for r in token_counts.section_token_counts(docs, tokenizing.english_ranks()).collect()}
    want = {}
    for k, text in enumerate(texts):
        firsts = Counter(text[:a].count("\n") for a, _ in library.encode(text, add_special_tokens=False).offsets)
        lines, start = text.splitlines(keepends=True) or [""], 0
        for section, line in enumerate(lines):
            want[k, section] = (start, len(line), firsts[section])
            start += len(line)
    assert found == want


def test_shards_hold_every_record_with_its_size_and_checksum(odd_docs, scratch):
    rows = sharding.shard_documents(odd_docs, f"{scratch}/odd", shards=3).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in texts)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(0 <= shard < 3 and sorted(places) == list(range(len(places))) for shard, places in by_shard.items())


def test_rebalancing_stores_the_next_version_of_the_map(spark, scratch):
    docs = spark.range(8000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 50 AS int)) AS text")
    folder = f"{scratch}/map"
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs, folder, shards=7).collect()}
    grown = docs.union(spark.range(8000, 9000).selectExpr("id", "'new'"))
    records = sharding.slotted_records(grown)
    after = sharding.placed_records(records, sharding.rebalance(records, folder, 1, 8)).collect()
    sizes = Counter()
    for r in after:
        sizes[r.shard] += r.size
    assert len(after) == 9000 and set(sizes) == set(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert sum(before[r.doc_id] != r.shard for r in after if r.doc_id < 8000) < 0.2 * 8000
    kept = {r.virtual_slot: r.shard for r in sharding.load_slot_map(spark, folder, 1).collect()}
    assert {kept[r.virtual_slot] for r in sharding.slotted_records(docs).collect()} == set(range(7))
    with pytest.raises(AnalysisException):
        sharding.rebalance(records, folder, 1, 8)


def test_scores_and_verdicts_follow_both_models(spark):
    texts = {k: prose(k, 80 + k) + (" buy now" * 12 if k % 3 == 0 else "") for k in range(40)} | {40: None, 41: "word", 42: prose(7, 49)}
    trusted = [k for k in range(40) if k % 3 == 1]

    def buckets(text):
        words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        single = [xxhash.xxh64_intdigest(w, 42) for w in words]
        # Spark hashes the next column with the hash so far as its seed.
        pairs = [xxhash.xxh64_intdigest(w, seed) for seed, w in zip(single, words[1:])]
        return [h % quality_rules.BUCKETS for h in single + pairs]

    grams = {k: buckets(text) for k, text in texts.items()}
    raw, target = (Counter(b for k in ids for b in grams[k]) for ids in (grams, trusted))

    def log_share(counts, bucket):
        return math.log((counts[bucket] + 1) / (counts.total() + quality_rules.BUCKETS))

    scores = {k: sum(log_share(target, b) - log_share(raw, b) for b in found) / max(len(found), 1) for k, found in grams.items()}
    # Halfway between two scores, so that both verdicts occur and rounding decides none.
    below, above = sorted(scores[k] for k in range(40))[19:21]
    limit = (below + above) / 2
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = quality_rules.quality_verdicts(docs, spark.createDataFrame([(k,) for k in trusted * 2], "doc_id long"), limit).collect()
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == 20
    for r in rows:
        assert r.score == pytest.approx(scores[r.doc_id], abs=1e-5)
        assert r.base_failed == (r.n_words < 50 or r.n_repeat_words * 2 > r.n_words)
        assert r.kept == (not r.base_failed and scores[r.doc_id] > limit)
