"""Giving memory back between the tasks of a Python worker.

Spark keeps its Python workers from task to task.  What one job's tasks held, such as words met
before, would otherwise stay with the worker while the next job's tasks need the room.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_caches: list[Callable[[], None]] = []
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def clears(cache: Callable[[], None]) -> None:
    """Have :func:`release` call ``cache``, which empties what a worker keeps between tasks."""
    _caches.append(cache)


def release(keep: Callable[[], None] | None = None) -> None:
    """Return unused memory to the machine, with what other jobs kept in this worker; ``keep`` is not called."""
    for clear in _caches:
        if clear != keep:
            clear()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
