"""Spelling variants against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from custalyst.llm import spelling_variants
from corpus_docs import no_docs, odd_docs


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("block", [50_000, 40])
def test_all_pairs_are_found_in_one_list_or_in_blocks(spark, block):
    draw = random.Random(3)
    words = {"".join(draw.choice("aé") for _ in range(draw.randrange(6, 10))) for _ in range(400)}
    words |= {"prefix" + "".join(draw.choice("xyzÿ") for _ in range(draw.randrange(1, 6))) for _ in range(300)}
    counts = {word: 5 ** draw.randrange(1, 6) + draw.randrange(3) for word in words}
    found = spelling_variants.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), block=block)
    assert set(map(tuple, found.collect())) == expected(counts)


def test_words_are_counted_over_all_texts(spark, odd_docs, no_docs):
    texts = ["Letters lETTERS letter's, lettersÉ Übung×en", "lettersĀletters lettersé" * 4, None, ""] * 5
    texts += ["z" * 5000, "z" * 4999 + "y"] * 5
    docs = spark.createDataFrame([(text,) for text in texts], "text string").unionByName(odd_docs.select("text"))
    counts = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    kept = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert {"z" * 5000, "letters", "lettersÉ"} <= set(kept)
    assert set(map(tuple, spelling_variants.spelling_variants(docs).collect())) == expected(kept)
    assert spelling_variants.spelling_variants(no_docs).count() == 0
