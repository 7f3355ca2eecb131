"""Texts of a batch a few megabytes at a time, so that a worker holds no second copy of them all."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3_000_000


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of texts of about ``size`` bytes, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right")))
        yield at, to - at
        at = to
    give_back_memory()


def give_back_memory() -> None:
    """Return what is no longer used to the system: a worker process lives on after its task, beside those of later stages."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):
        pass  # only the GNU C library can


def each_text(texts: pa.Array) -> Iterator[str | None]:
    for at, length in slices(texts):
        yield from texts.slice(at, length).to_pylist()
