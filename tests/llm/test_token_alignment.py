"""Token alignment against whole texts encoded one by one and compared byte by byte."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import sentencepiece
import tokenizers

from custalyst.llm import token_alignment, tokenizing
from corpus_docs import no_docs, odd_docs, prose

JSON_FILE = tokenizing.tokenizer_file("byte_bpe_50k.json")
MODEL_FILE = tokenizing.tokenizer_file("piece_bpe_32k.model")


def groups_of(text: str | None, a, b) -> list[tuple[list[int], list[int]]]:
    """Groups of ids that cover the same bytes."""
    if not text:
        return []
    characters = token_alignment.byte_characters()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(characters[c] for c in a.id_to_token(k)) for k in ids_a]
    pieces = [b.id_to_piece(k) for k in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, sizes = [([], [])], [0, 0]
    while ids_a or ids_b:
        side = int(sizes[0] > sizes[1] or not ids_a)
        groups[-1][side].append((ids_a, ids_b)[side].pop(0))
        sizes[side] += len((bytes_a, bytes_b)[side].pop(0))
        if sizes[0] == sizes[1]:
            groups.append(([], []))
    return groups[:-1]


def expected(texts: list[tuple[int | None, str | None]]) -> Counter:
    a = tokenizers.Tokenizer.from_file(JSON_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)
    found = [(doc_id, groups_of(text, a, b)) for doc_id, text in texts]
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, groups in found]
    n_docs = Counter(pair for row in links for pair in row)
    most = Counter()
    for (x, _), n in n_docs.items():
        most[x] = max(most[x], n)
    rows = Counter()
    for (doc_id, groups), row in zip(found, links):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows[doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(row.values()),
             sum(n for pair, n in row.items() if n_docs[pair] == most[pair[0]]),
             sum(n * n_docs[pair] for pair, n in row.items()),
             hashlib.sha256(written.encode()).hexdigest() if written else ""] += 1
    return rows


def report(docs) -> Counter:
    with open(JSON_FILE, encoding="utf-8") as a, open(MODEL_FILE, "rb") as b:
        found = token_alignment.alignment_report(docs, a.read(), b.read())
    return Counter(tuple(r) for r in found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())


def test_odd_rows(odd_docs, no_docs):
    assert report(odd_docs) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert report(no_docs) == Counter()


def test_spaces_scripts_and_special_strings(spark):
    # Made-up strings that stress white space, partial characters and marker characters.
    texts = ["a  b   c ", "  lead", "tail  ", " ", "\n", "a\n b\r\n\tc", "ꙮꙮ 한국어 𝒳𝒴 x", "<s> </s> <unk> <0x0A> <|endoftext|>",
             "one ▁ marker", "no break  em \x1c sep \x85 next", "\x00 null", "don't 12345 we're", "é" * 300,
             prose(5, 900) + " ▁", "ａｂｃ ﬁ ½ é", "🙂" * 40 + " 👩‍👩‍👧 done", "a" * 3000]
    rows = list(enumerate(texts)) + [(99, texts[5])]
    assert report(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_test_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    assert report(docs) == expected([tuple(r) for r in docs.collect()])
