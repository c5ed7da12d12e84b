"""Which tokens of two tokenizers stand for the same piece of text.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library and reads a
space and the text; tokenizer B is a sentencepiece model, which puts that
space there itself.  The libraries report where each token ends in
characters.  Those ends are coarse cuts: they are exact for tokens made of
whole characters, while the ends of tokens that hold only some bytes of a
character come from the decoded bytes.  Places where tokens of both sides end
cut a text into groups.

Neither tokenizer joins a word to the space after it, so different words are
encoded once for each megabyte of text and texts are put together from
their words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .batches import gathered, text_slices
from .storage import copied_if_small, stored
from .tokenizing import tokenizer_file

WORD_SPACE = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
WORDS_AT_ONCE = 500
# The libraries describe each token with several objects, so few lines are encoded at once.
LINES_AT_ONCE = 16
SLICE_BYTES = 1 << 20
# A pair of ids is one number: the id of A times this, plus the id of B.
PAIR_BASE = 1 << 20


def byte_characters() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def spread(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running totals of ``counts`` before each row, repeated ``values`` times."""
    return np.repeat(np.cumsum(counts) - counts, values)


class TokenSide:
    """Byte strings of a vocabulary, and the ends of encoded tokens in bytes."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self.whole = np.fromiter((e.decode("utf-8", "ignore").encode() == e for e in entries), bool, len(entries))

    def byte_ends(self, ids: np.ndarray, char_ends: np.ndarray, n_tokens: np.ndarray,
                  chars: np.ndarray, sizes: np.ndarray, byte_at: np.ndarray) -> np.ndarray:
        """Ends in the joined texts, of which each has ``n_tokens``, ``chars`` and ``sizes`` bytes."""
        coarse = byte_at[char_ends + spread(chars, n_tokens)]
        decoded = np.cumsum(self.sizes[ids])
        before = np.append(0, decoded)[np.cumsum(n_tokens) - n_tokens]
        return np.where(self.whole[ids], coarse, decoded - np.repeat(before, n_tokens) + spread(sizes, n_tokens))


class Aligner:
    """Both tokenizers, ready to encode."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, processors

        self.byte_level = Tokenizer.from_str(tokenizer_json)
        self.byte_level.encode_special_tokens = True
        self.byte_level.post_processor = processors.ByteLevel(trim_offsets=False)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        of_character = byte_characters()
        vocabulary = self.byte_level.get_vocab()
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, token in vocabulary.items():
            entries[token] = bytes(of_character[c] for c in entry)
        self.a = TokenSide(entries)
        pieces = self.pieces
        self.b = TokenSide([
            bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k)
            else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())])

    def encoded(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]:
        """Ids and ends in characters of each text on both sides; None where a side does not give the text back."""
        found = []
        for k in range(0, len(texts), LINES_AT_ONCE):
            lines = texts[k:k + LINES_AT_ONCE]
            spaced = [" " + text for text in lines]
            for text, a, b in zip(spaced, self.byte_level.encode_batch(spaced, add_special_tokens=False),
                                  self.pieces.encode(lines, return_type="offset_mapping", num_threads=1)):
                ids_a, ids_b, raw = a.ids, b["ids"], text.encode()
                same = (b"".join(map(self.a.entries.__getitem__, ids_a)) == raw
                        and b"".join(map(self.b.entries.__getitem__, ids_b)) == raw)
                found.append((np.array(ids_a, np.int32), np.array([end for _, end in a.offsets], np.int32),
                              np.array(ids_b, np.int32), np.array([end for _, end in b["offsets"]], np.int32)) if same else None)
        return found

    def aligned_words(self, words: list[str]) -> "AlignedWords":
        """Groups of every word, each read with a space before it."""
        # Words are encoded in lines of many; one that ends in white space would change its neighbour.
        open_ended = np.fromiter((word[-1:].isspace() for word in words), bool, len(words))
        inner = np.flatnonzero(~open_ended)
        runs = [inner[k:k + WORDS_AT_ONCE] for k in range(0, len(inner), WORDS_AT_ONCE)]
        runs += [np.array([k]) for k in np.flatnonzero(open_ended)]
        found = self.encoded([" ".join([words[k] for k in run]) for run in runs])
        # A line that is not given back is read word by word, to find the words at fault.
        alone = [np.array([k]) for run, line in zip(runs, found) if line is None and len(run) > 1 for k in run]
        found += self.encoded([words[run[0]] for run in alone])
        lines = [(run, line) for run, line in zip(runs + alone, found) if line is not None]
        return AlignedWords(self, words, lines)


class AlignedWords:
    """Groups, links and their texts for a list of words.

    ``known`` tells which words both tokenizers give back.  Links of word w
    are ``pairs`` and ``links`` from ``starts[w]`` on, ``sizes[w]`` of them.
    """

    def __init__(self, aligner: Aligner, words: list[str], lines: list[tuple[np.ndarray, tuple]]):
        n = len(words)
        order = np.concatenate([run for run, _ in lines]) if lines else np.zeros(0, np.int64)
        self.known = np.zeros(n, bool)
        self.known[order] = True
        texts = [" " + " ".join([words[k] for k in run]) for run, _ in lines]
        raw = "".join(texts).encode()
        byte_at = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        chars = np.fromiter(map(len, texts), np.int64, len(texts))
        sizes = np.diff(byte_at[np.append(0, np.cumsum(chars))])
        word_ends = byte_at[np.cumsum(np.fromiter((len(words[k]) + 1 for k in order), np.int64, len(order)))]

        def side(vocabulary: TokenSide, ids: list, ends: list, shift: int) -> tuple[np.ndarray, np.ndarray]:
            n_tokens = np.fromiter(map(len, ids), np.int64, len(ids))
            tokens = np.concatenate([np.zeros(0, np.int64), *ids])
            ends = np.concatenate([np.zeros(0, np.int64), *ends]) + shift
            return tokens, vocabulary.byte_ends(tokens, ends, n_tokens, chars, sizes, byte_at)

        a, ends_a = side(aligner.a, [line[0] for _, line in lines], [line[1] for _, line in lines], 0)
        b, ends_b = side(aligner.b, [line[2] for _, line in lines], [line[3] for _, line in lines], 1)
        shared = np.zeros(len(raw) + 1, np.int8)
        shared[ends_a] = 1
        shared[ends_b] += 2
        last_a, last_b = shared[ends_a] == 3, shared[ends_b] == 3
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        word_of_group = order[np.searchsorted(word_ends, ends_a[last_a])] if len(order) else order

        self.n_a = np.bincount(word_of_group[group_a], minlength=n)
        self.n_b = np.bincount(word_of_group[group_b], minlength=n)
        self.n_groups = np.bincount(word_of_group, minlength=n)
        self._write_groups(n, word_of_group, (a, group_a, last_a), (b, group_b, last_b))
        self._link(n, word_of_group, (a, group_a), (b, group_b))

    def _write_groups(self, n: int, word_of_group: np.ndarray, a: tuple, b: tuple) -> None:
        """``groups``: for each word its groups as text, ``a1,a2|b1;`` each."""
        written = [f"{token}{'|' if last else ','}" for token, last in zip(a[0].tolist(), a[2].tolist())]
        written += [f"{token}{';' if last else ','}" for token, last in zip(b[0].tolist(), b[2].tolist())]
        place = np.concatenate([a[1] * 2, b[1] * 2 + 1])
        order = np.argsort(place, kind="stable")
        ordered = list(map(written.__getitem__, order.tolist()))
        owner = word_of_group[place[order] >> 1]
        edges = np.flatnonzero(np.diff(owner, prepend=-1))
        self.groups = [""] * n
        for word, first, last in zip(owner[edges].tolist(), edges.tolist(), np.append(edges[1:], len(owner)).tolist()):
            self.groups[word] = "".join(ordered[first:last])

    def _link(self, n: int, word_of_group: np.ndarray, a: tuple, b: tuple) -> None:
        """All pairs within each group; ids that repeat in a group are counted before they are paired."""
        keys_a, times_a = np.unique(a[1] * PAIR_BASE + a[0], return_counts=True)
        keys_b, times_b = np.unique(b[1] * PAIR_BASE + b[0], return_counts=True)
        group = keys_a // PAIR_BASE
        per_group = np.bincount(keys_b // PAIR_BASE, minlength=len(word_of_group))
        partners = per_group[group]
        other = gathered(np.arange(len(keys_b)), (np.cumsum(per_group) - per_group)[group], partners)
        pairs = np.repeat(keys_a % PAIR_BASE, partners) * PAIR_BASE + keys_b[other] % PAIR_BASE
        links = np.repeat(times_a, partners) * times_b[other]
        owner = np.repeat(word_of_group[group], partners)
        order = np.argsort(owner, kind="stable")
        self.pairs, self.links = pairs[order], links[order]
        self.sizes = np.bincount(owner, minlength=n)
        self.starts = np.cumsum(self.sizes) - self.sizes


def summed_by(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sums of ``values`` over equal ``keys``, in the order of the keys."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    first = np.flatnonzero(np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0))
    return [key[first] for key in keys], np.add.reduceat(values[order], first) if len(first) else values[:0]


def aligned_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, groups, pairs, links.

    ``groups`` lists the ids of each group in order, ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the different id pairs that share a group, each as
    ``a * PAIR_BASE + b``, and ``links`` how many token pairs each stands for.
    A text that is missing or empty, or that a tokenizer does not give back
    byte by byte, has no tokens: zeros, an empty text and empty lists.  Rows
    that repeat are aligned one by one; other columns are ignored.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = None
        for ids, texts in text_slices(batches, SLICE_BYTES):
            aligner = aligner or Aligner(tokenizer_json, piece_model)
            n = len(texts)
            number: dict[str, int] = defaultdict()
            number.default_factory = number.__len__
            codes = [list(map(number.__getitem__, WORD_SPACE.split(text))) if text else [] for text in texts]
            words = aligner.aligned_words(list(number))
            n_words = np.fromiter(map(len, codes), np.int64, n)
            doc = np.repeat(np.arange(n), n_words)
            word = np.fromiter((code for row in codes for code in row), np.int64, len(doc))
            known = np.bincount(doc[~words.known[word]], minlength=n) == 0
            doc, word = doc[known[doc]], word[known[doc]]
            n_a, n_b, n_groups = (np.bincount(doc, weights=x[word], minlength=n).astype(np.int64)
                                  for x in (words.n_a, words.n_b, words.n_groups))
            groups = ["".join(map(words.groups.__getitem__, row))[:-1] if ok else ""
                      for row, ok in zip(codes, known.tolist())]

            (doc, word), times = summed_by([doc, word], np.ones(len(doc), np.int64))
            sizes = words.sizes[word]
            found = gathered(np.arange(len(words.pairs)), words.starts[word], sizes)
            (doc, pairs), links = summed_by(
                [np.repeat(doc, sizes), words.pairs[found]], words.links[found] * np.repeat(times, sizes))
            edges = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(edges, pa.array(pairs)), pa.ListArray.from_arrays(edges, pa.array(links))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "links"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, "
                                       "pairs array<long>, links array<long>")


def pair_counts(entries: DataFrame) -> DataFrame:
    """pair, n_docs and best (no other pair of the same A id is in more documents) from one row per document and pair."""
    counts = stored(entries.groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")), "pair-counts")
    token = F.expr(f"pair div {PAIR_BASE}")
    most = counts.groupBy(token.alias("a")).agg(F.max("n_docs").alias("most"))
    return stored(counts.withColumn("a", token).join(most, "a")
                  .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "best-pairs")


def alignment_report(docs: DataFrame, tokenizer_json: str, piece_model: bytes,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its token, group and link numbers and how common its links are in the corpus.

    ``n_best`` counts links whose id pair is in as many documents as any pair
    of that A id, ``count_sum`` adds up the document counts of all links, and
    ``groups_sha256`` is the digest of the groups (empty without tokens).
    Missing and repeated ids and texts are treated as in
    :func:`aligned_tokens`; an empty table gives an empty result.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(
        aligned_tokens(docs, tokenizer_json, piece_model, id_col, text_col)
        .select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "n_a", "n_b", "n_groups",
                digest.alias("groups_sha256"), "pairs", "links"), "alignments")
    entries = rows.select("row_id", F.explode(F.arrays_zip("pairs", "links")).alias("entry")).select(
        "row_id", F.col("entry.pairs").alias("pair"), F.col("entry.links").alias("links"))
    # A row's pairs lie in one task, so each task sends on one sum per document.
    sums = entries.join(copied_if_small(pair_counts(entries)), "pair").groupBy("row_id").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_docs")).alias("count_sum"))
    return rows.drop("pairs", "links").join(sums, "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")),
        "groups_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of an English byte-level vocabulary with a sentencepiece vocabulary over all documents."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as source:
        tokenizer_json = source.read()
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as source:
        piece_model = source.read()
    return alignment_report(read_table(spark, data_dir, "documents"), tokenizer_json, piece_model)
