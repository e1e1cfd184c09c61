"""Walk Arrow batches in slices of bounded text volume.

An Arrow batch is bounded by rows, not by bytes.  Tasks that build arrays as
long as the text they look at take a batch in slices, so their memory follows
the slice size, or one text where a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Row ranges of ``batch`` with their texts as UTF-8 bytes (null: empty)."""
    texts = batch.column(column).cast(pa.large_binary())
    sizes = np.fromiter((0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()), np.int64, len(texts))
    start = 0
    ends = np.cumsum(sizes)
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of each run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
