"""A ready-made tokenizer for operators that only need token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from .batches import text_slices
from .byte_bpe import SPLIT_PATTERN, read_ranks


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def english_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks with the vocabulary and ids of ``byte_bpe_50k.json``."""
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def encoded_texts(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[tuple[pa.Array, list[str], list[np.ndarray]]]:
    """Ids, texts and token ids of the rows (id, text) in ``batches``, slice by slice.

    Strings that look like special tokens are ordinary text.
    """
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for ids, texts in text_slices(batches):
        yield ids, texts, [np.array(encoding.encode_ordinary(text), np.int64) for text in texts]
