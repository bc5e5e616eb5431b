"""Memory of Python workers, which Spark keeps for later tasks of any operator."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import pyarrow as pa

_caches: list = []


def worker_cache(make: Callable) -> Callable:
    """Keep what `make` gave last for the next tasks of a worker, until a `lean` task needs the memory."""
    cached = lru_cache(maxsize=1)(make)
    _caches.append(cached)
    return cached


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A task that first drops what other operators have left in its worker, and leaves nothing itself."""

    @wraps(task)
    def run(*args, **named) -> Iterator[pa.RecordBatch]:
        for cached in _caches:
            cached.cache_clear()
        return_memory()
        yield from task(*args, **named)
        return_memory()

    return run
