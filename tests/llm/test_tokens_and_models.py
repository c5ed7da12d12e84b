"""Tokenizing, packing, sharding and models: round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import tiktoken

from custalyst.llm import byte_bpe, language_id, packing, quality_rules, sharding, token_counts, tokenizing
from corpus_docs import no_docs, odd_docs, prose


def test_bpe_matches_tiktoken_and_decodes(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks(tokenizing.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(odd_docs, ranks)
    want = Counter((r.doc_id, tuple(library.encode_ordinary(r.text or ""))) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect()) == want
    decoded = byte_bpe.decode_documents(encoded, ranks).collect()
    assert Counter(bytes(r.content).decode() for r in decoded) == Counter(r.text or "" for r in odd_docs.collect())
    assert {r.ids_sha256 for r in decoded} == {hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for _, ids in want}
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs):
    ranks = tokenizing.english_ranks()
    rows = packing.packed_documents(odd_docs, ranks).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.CAPACITY
    counts = token_counts.section_token_counts(odd_docs, ranks).collect()
    assert sum(r.length for r in rows) == sum(r.n_tokens for r in counts) + odd_docs.count()
    assert packing.packed_documents(no_docs, ranks).count() == 0


def test_packing_plan_is_tight_for_many_lengths():
    draw = np.random.default_rng(1)
    counts = Counter(np.minimum(draw.integers(1, 1500, 20_000), 2048).tolist())
    plan = packing.packing_plan(dict(counts))
    placed = Counter()
    for length, _, n, *_ in plan:
        placed[length] += n
    assert placed == counts
    sequences = max(first + -(-n // per) for _, _, n, first, per, _ in plan)
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 2048 + 1


def test_tokens_that_cross_a_section_count_where_they_begin():
    text = "é\nab"
    # Tokens of 1, 2 and 2 bytes: the second begins inside the first character.
    assert token_counts.token_starts(text, np.array([1, 2, 2])).tolist() == [0, 0, 2]
    assert token_counts.section_starts(text, "\n").tolist() == [0, 2]


def test_shards_have_near_equal_bytes_and_gapless_places(spark, odd_docs, no_docs, scratch):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 97 AS int)) AS text")
    rows = sharding.shard_documents(docs, f"{scratch}/a", shards=10).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 97 + 16
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_documents(odd_docs, f"{scratch}/b").count() == odd_docs.count()
    assert sharding.shard_documents(no_docs, f"{scratch}/c").count() == 0


def test_rebalancing_moves_about_the_share_of_the_new_shard(spark):
    records = sharding.slotted_records(spark.range(20_000).selectExpr("id AS doc_id", "'abc' AS text"))
    sizes = sharding.slot_sizes(records)
    old = sharding.balanced_slot_map(sizes, 9)
    new = sharding.balanced_slot_map(sizes, 10, old).withColumnRenamed("shard", "new_shard")
    rows = old.join(new.select("virtual_slot", "new_shard"), "virtual_slot").collect()
    assert sum(r.bytes for r in rows if r.shard != r.new_shard) < 0.12 * sum(r.bytes for r in rows)


def test_base_rules_match_plain_python(odd_docs, no_docs):
    rows = quality_rules.quality_verdicts(odd_docs, odd_docs.limit(0)).collect()
    want = Counter()
    for r in odd_docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {k for i, t in enumerate(triples) if often[t] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == want
    assert quality_rules.quality_verdicts(no_docs, no_docs).count() == 0


def test_languages_are_learned(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    odd = language_id.predicted_languages(odd_docs, language_id.train(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and all(r.lang_pred in ("en", "und") and 0 <= r.score <= 1 for r in odd)
    assert language_id.predicted_languages(odd_docs, language_id.train(no_docs)).where("lang_pred <> 'und'").count() == 0
