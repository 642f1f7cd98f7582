"""Memory management for Python workers.

Spark reuses a worker for the lifetime of its executor, and the worker's memory counts against the
executor's. Without cleanup, it would retain the caches and peak buffers of every earlier stage.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

Source = TypeVar("Source")
Built = TypeVar("Built")

# Only glibc provides malloc_trim, and only glibc needs an explicit call to release freed memory.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
# Maps each function to the stage ID, argument and result of its latest call.
_worker_cache: dict[Callable, tuple[int | None, object, object]] = {}


def _get_stage_id() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def kept_for_stage(build: Callable[[Source], Built]) -> Callable[[Source], Built]:
    """Cache the function's latest result across tasks of the same stage on a worker."""

    @wraps(build)
    def wrapper(source: Source) -> Built:
        if _worker_cache.get(build, ())[:2] != (_get_stage_id(), source):
            # Evict the old result first so that both are never in memory at once.
            _worker_cache.pop(build, None)
            _worker_cache[build] = _get_stage_id(), source, build(source)
        return _worker_cache[build][2]

    return wrapper


def _release_memory() -> None:
    for build in [
        build
        for build, (stage_id, *_) in _worker_cache.items()
        if stage_id != _get_stage_id()
    ]:
        del _worker_cache[build]
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Evict other stages' cache entries and return freed memory to the OS on entry and exit."""
    _release_memory()
    try:
        yield
    finally:
        _release_memory()
