"""Memory of Python workers, which live on between tasks and stages."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release() -> None:
    """Give freed memory back to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function that leaves no unused memory behind, so that idle workers take little beside busy ones."""
    def wrapped(batches):
        yield from run(batches)
        release()
    return wrapped
