"""Helpers for numpy work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids (first column) and texts (second column; missing: empty) in slices of about ``slice_bytes`` of text."""
    for batch in batches:
        if not len(batch):
            continue
        texts = batch.column(1)
        ends = np.cumsum(np.array(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
            yield (batch.column(0).slice(first, last - first),
                   [t or "" for t in texts.slice(first, last - first).to_pylist()])
            first = last


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]`` one after the other."""
    total = int(sizes.sum())
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(total)]
