"""Groups of words that differ by one edit, each led by a much more frequent spelling.

Two words one edit apart share the first or the last half of their letters,
so every word meets its partners among words of like length with the same
half.  Such lists are kept in sorted order, in which words with a common
prefix are neighbours.  The edit distance matrix of a word against the list
is filled row by row within a band of three cells.  A row belongs to a
prefix, so all neighbours that share the prefix reuse it, and a prefix that
is already more than one edit away ends the search in its whole range.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import gathered
from .storage import copied_if_small, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
# A spelling leads another one that is at most a fifth as frequent.
LEAD = 5
# Words with the same half beyond this number are compared in blocks of about this size.
BLOCK = 50_000
# Words whose search runs at once.
QUERIES = 20_000


def ascii_lower(word: Column) -> Column:
    """``word`` with only A-Z in lower case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def frequent_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n for all runs of letters that are long and frequent enough over all texts."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("run")).groupBy(ascii_lower(F.col("run")).alias("word"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def comparison_lists(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """The lists in which words look for partners: length, backward, half, asking, listed, word, n.

    A list for ``length`` holds words of that length and one letter more.
    ``backward`` lists share the last half.  A list beyond ``block`` words is
    dealt into blocks, and each pair of blocks (``asking``, ``listed``)
    becomes a list of its own.
    """
    length = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    size = F.expr("length div 2").cast("int")
    entries = (
        words.select("word", "n", length).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
        .withColumn("half", F.when(F.col("backward"), F.right("word", size)).otherwise(F.left("word", size))))
    key = ["length", "backward", "half"]
    large = stored(entries.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block), "large-lists")
    blocks = F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = F.transform(every, lambda other: F.struct(F.col("own").alias("asking"), other.alias("listed")))
    answers = F.transform(F.filter(every, lambda other: other != F.col("own")),
                          lambda other: F.struct(other.alias("asking"), F.col("own").alias("listed")))
    return (
        entries.join(copied_if_small(large), key, "left").withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
        .select("*", F.explode(F.concat(asks, answers)).alias("cell"))
        .select(*key, "cell.asking", "cell.listed", "word", "n",
                (F.col("cell.asking") == F.col("own")).alias("asks"), (F.col("cell.listed") == F.col("own")).alias("answers")))


def near_rows(words: np.ndarray, cell: np.ndarray, asks: np.ndarray, answers: np.ndarray, length: int,
              backward: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``words`` one edit apart, from an asking to an answering word of one list.

    All words have ``length`` letters or one more.  Pairs that share their
    first half are left to the forward lists, and pairs of two longer words
    to the lists of their own length.
    """
    n, half = len(words), length // 2
    heads = words.view(np.uint32).reshape(n, length + 1)[:, :half]
    texts = np.array([word[::-1] for word in words.tolist()], words.dtype) if backward else words
    order = np.lexsort((texts, cell))
    letters = np.zeros((n, length + 2), np.uint32)
    letters[:, :-1] = texts[order].view(np.uint32).reshape(n, length + 1)
    longer = letters[:, length] != 0
    begins = np.ones(n, bool)
    begins[1:] = (np.diff(cell[order]) != 0) | (letters[1:, :half] != letters[:-1, :half]).any(axis=1)
    pairs = []
    askers = np.flatnonzero(asks[order])
    for k in range(0, len(askers), QUERIES):
        pairs += searched(letters, longer, begins.copy(), askers[k:k + QUERIES], length)
    asker, found = (np.concatenate([pair[side] for pair in pairs] or [np.zeros(0, np.int64)]) for side in (0, 1))
    asker, found = order[asker], order[found]
    keep = answers[found]
    if backward:
        keep &= (heads[asker] != heads[found]).any(axis=1)
    return asker[keep], found[keep]


def searched(letters: np.ndarray, longer: np.ndarray, begins: np.ndarray, asker: np.ndarray,
             length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows one edit from each asker, among sorted rows that share its first half.

    ``begins`` marks the first row of each prefix.  The search keeps pairs of
    an asker and a prefix, with three cells of the matrix row that belongs to
    them: the distances to the asker's prefix with one letter less, as many
    letters, and one more.
    """
    first = np.flatnonzero(begins)
    prefix = (np.cumsum(begins) - 1)[asker]
    partners = np.diff(first, append=len(begins))[prefix] > 1
    asker, prefix = asker[partners], prefix[partners]
    less, same, more = (np.full(len(asker), cost, np.int8) for cost in (1, 0, 1))
    pairs = []
    for depth in range(length // 2, length + 1):
        if not len(asker):
            break
        # Every prefix goes on with each letter that follows it in the list.
        begins[1:] |= letters[1:, depth] != letters[:-1, depth]
        number = np.cumsum(begins) - 1
        children = np.diff(number[first], append=number[-1] + 1)[prefix]
        child = gathered(np.arange(number[-1] + 1), number[first[prefix]], children)
        asker, less, same, more = (np.repeat(x, children) for x in (asker, less, same, more))
        first = np.flatnonzero(begins)
        letter = letters[first[child], depth]
        if depth == length:
            ended = letter == 0
            near = ended & (np.where(longer[asker], more, same) == 1)
            pairs.append((asker[near], first[child[near]]))
            rest = ~ended & ~longer[asker]
            asker, child, letter, less, same, more = (x[rest] for x in (asker, child, letter, less, same, more))
        next_less = np.minimum(less + (letters[asker, depth - 1] != letter), same + 1)
        next_same = np.minimum(np.minimum(same + (letters[asker, depth] != letter), more + 1), next_less + 1)
        next_more = np.minimum(more + (letters[asker, depth + 1] != letter), next_same + 1)
        if depth == length:
            near = next_less == 1
            pairs.append((asker[near], first[child[near]]))
            break
        alive = np.minimum(np.minimum(next_less, next_same), next_more) <= 1
        asker, prefix, less, same, more = (x[alive] for x in (asker, child, next_less, next_same, next_more))
    return pairs


def whole_lists(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``size`` rows that don't cut a list."""
    key = ["length", "backward", "half", "asking", "listed"]
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) < size:
            continue
        table = pa.Table.from_batches(kept)
        changed = np.zeros(len(table) - 1, bool)
        for name in key:
            column = table[name].to_numpy()
            changed |= column[1:] != column[:-1]
        if changed.any():
            cut = int(np.flatnonzero(changed)[-1]) + 1
            yield table.slice(0, cut)
            kept = table.slice(cut).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """word, near and near_n: all ordered pairs of ``words`` (word, n) exactly one edit apart."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_lists(batches, block):
            length, backward = table["length"].to_numpy(), table["backward"].to_numpy().astype(bool)
            edges = np.flatnonzero(np.append(True, (np.diff(length) != 0) | (backward[1:] != backward[:-1])))
            for first, last in zip(edges, np.append(edges[1:], len(table))):
                part = table.slice(first, last - first)
                texts = np.array(part["word"].to_pylist(), f"U{length[first] + 1}")
                cell = part["asking"].to_numpy().astype(np.int64) << 32 | part["listed"].to_numpy()
                asker, found = near_rows(texts, cell, part["asks"].to_numpy(), part["answers"].to_numpy(),
                                         int(length[first]), bool(backward[first]))
                word = part["word"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [word.take(pa.array(asker)), word.take(pa.array(found)), part["n"].combine_chunks().take(pa.array(found))],
                    ["word", "near", "near_n"])

    key = ["length", "backward", "half", "asking", "listed"]
    return (
        comparison_lists(words, block).repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(of_batches, "word string, near string, near_n long"))


def followed_to_the_end(forms: DataFrame) -> DataFrame:
    """word and root: the last form reached from each word of ``forms`` (word, form).

    Every pass doubles the steps taken, and forms grow in frequency by a
    fixed factor, so a few passes reach the end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def variant_groups(words: DataFrame, lead: int = LEAD, block: int = BLOCK) -> DataFrame:
    """One row per row of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order), if it is at least ``lead`` times as frequent, else
    null.  ``root`` follows forms to the last.  Words must be different and
    have three letters or more.  An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words, block).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    leads = -F.col("best.col1") >= F.col("n") * lead
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.col1")).alias("form_n")), "forms")
    roots = followed_to_the_end(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Variant groups of the frequent words of all texts.

    Missing and empty texts have no words, repeated rows count as often as
    they occur, and other columns are ignored.
    """
    return variant_groups(frequent_words(docs, text_col))
