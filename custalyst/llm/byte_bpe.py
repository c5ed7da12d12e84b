"""Byte-level BPE encoding and decoding in numpy.

Texts are split by the tokenizer's pattern.  Distinct pieces are encoded
together: pieces of similar length form one padded matrix of token ids, and
in every round each row merges its leftmost pair of least rank.  Ranks of
pairs come from a hash table held in arrays; rows without a pair left leave
the matrix, and the columns close up behind each merge.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .batches import gathered, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int32).max
# Pieces up to each width share a matrix; longer ones are merged one by one through a heap.
WIDTHS = (4, 8, 16, 32, 64)
# A task forgets the pieces it has seen when it knows this many.
KNOWN_PIECES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """Rank of the token that two neighbouring tokens form, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        keys, values = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ((), ())))
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NO_PAIR, np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots[left]] == keys[left]
            self.values[slots[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NO_PAIR where they form no token; negative ids are padding."""
        keys = first.astype(np.int64) << 32 | np.maximum(second, 0)
        slots, found = self._slots(keys), np.full(keys.shape, NO_PAIR, np.int32)
        left = np.flatnonzero((first >= 0) & (second >= 0))
        while len(left):
            there = self.keys[slots[left]]
            hit = there == keys[left]
            found[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (there != -1)]
            slots[left] = (slots[left] + 1) % len(self.keys)
        return found


class ByteBpe:
    """Encoder and decoder for one table of token ranks, where a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks, self.pairs = ranks, PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.piece_ids, self.piece_sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def merged_matrix(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece in a row of a padded matrix, and how many there are."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        done, counts = ids.copy(), sizes.copy()
        rows = np.arange(len(pieces))
        ranks = self.pairs.of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            more = least != NO_PAIR
            if not more.all():
                done[rows[~more]] = ids[~more]
                rows, ids, ranks, at, least = (x[more] for x in (rows, ids, ranks, at, least))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = least
            # Close the gap behind the merged pair.
            columns = np.arange(width)
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, source, axis=1)
            ids[:, -1] = -1
            ranks = np.take_along_axis(ranks, source[:, :-1].clip(max=width - 2), axis=1)
            ranks[:, -1] = NO_PAIR
            counts[rows] -= 1
            after = np.where(at + 1 < width, ids[every, np.minimum(at + 1, width - 1)], -1)
            inner = at < width - 1
            ranks[every[inner], at[inner]] = self.pairs.of(ids[every, at], after)[inner]
            left = at > 0
            ranks[every[left], at[left] - 1] = self.pairs.of(ids[every[left], at[left] - 1], ids[every[left], at[left]])
        return done, counts

    def merged_long(self, piece: bytes) -> list[int]:
        """Token ids of one long piece: a heap gives the leftmost pair of least rank."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        ends = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))

        def pair(i: int) -> None:
            j = ends[i]
            if j < len(piece):
                rank = self.ranks.get(piece[i:ends[j]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, j, ends[j]))

        heap: list[tuple[int, int, int, int]] = []
        for i in range(len(piece) - 1):
            pair(i)
        while heap:
            rank, i, j, end = heapq.heappop(heap)
            if ids[i] < 0 or ends[i] != j or ids[j] < 0 or ends[j] != end:
                continue
            ids[i], ids[j], ends[i] = rank, -1, end
            if end < len(piece):
                before[end] = i
            pair(i)
            if before[i] >= 0:
                pair(before[i])
        return [x for x in ids if x >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and keep their ids under the next codes."""
        raw = [p.encode("utf-8") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        counts, found, low = np.zeros(len(raw), np.int64), [], 0
        for width in WIDTHS:
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            if len(chosen):
                ids, counts[chosen] = self.merged_matrix([raw[i] for i in chosen], width)
                found.append((np.repeat(chosen, counts[chosen]), ids[ids >= 0]))
            low = width
        for i in np.flatnonzero(sizes > low):
            ids = np.array(self.merged_long(raw[i]), np.int32)
            counts[i] = len(ids)
            found.append((np.full(len(ids), i), ids))
        owners, ids = (np.concatenate(x) for x in zip(*found))
        self.piece_ids = np.concatenate((self.piece_ids, ids[np.argsort(owners, kind="stable")]))
        self.piece_sizes = np.concatenate((self.piece_sizes, counts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text."""
        if len(self.codes) > KNOWN_PIECES:
            self._forget()
        codes, coded, known = self.codes, [], len(self.codes)
        for text in texts:
            coded.append(np.array([codes.setdefault(p, len(codes)) for p in self.split(text)], np.int64))
        if len(codes) > known:
            self._learn(list(codes)[known:])
        pieces = np.concatenate(coded) if coded else np.zeros(0, np.int64)
        starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        sizes = self.piece_sizes[pieces]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        of_text = np.diff(ends[np.concatenate(([0], np.cumsum([len(c) for c in coded], dtype=np.int64)))])
        return gathered(self.piece_ids, starts[pieces], sizes), of_text

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids of every row; a missing or empty text has no ids."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks, pattern)
        for ids, texts in text_slices(batches):
            tokens, sizes = bpe.encode(texts)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))],
                                             ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit integers) and content (the decoded bytes)."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [x.values.to_numpy() for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                     pa.array([bpe.decode(x) for x in ids], pa.binary())],
                    ["doc_id", "n_tokens", "ids_sha256", "content"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(of_batches, f"doc_id {id_type}, n_tokens long, ids_sha256 string, content binary")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("content", 256).alias("decoded_sha256"))
