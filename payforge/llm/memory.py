"""Memory of the worker processes, which live on from task to task and from one step to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give memory that is free again back to the system, where its C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def releasing[**P, R](work: Callable[P, R]) -> Callable[P, R]:
    """`work`, releasing after each call what it needed only meanwhile."""

    @wraps(work)
    def run(*args: P.args, **kwargs: P.kwargs) -> R:
        try:
            return work(*args, **kwargs)
        finally:
            release_memory()

    return run
