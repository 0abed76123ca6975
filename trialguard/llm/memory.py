"""Giving memory back between the tasks of a Python worker."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_kept: list[Callable] = []


def kept_between_tasks(cached: Callable) -> Callable:
    """cached, a function with a cache that is emptied once the worker has run a task of another kind."""
    _kept.append(cached)
    return cached


def release(keep: Callable | None = None) -> None:
    """Empty the caches kept between tasks, but for `keep`, and return freed memory to the system.

    Spark keeps its Python workers for later tasks, also of other jobs. Without this, each would hold on
    to the most that any of its tasks has needed.
    """
    for cached in _kept:
        if cached is not keep:
            cached.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def released_after(work, keep: Callable | None = None):
    """work, a generator function over batches, followed by `release`."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release(keep)

    return run
