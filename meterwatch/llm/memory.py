"""Limit the memory footprint of Python workers, which outlive tasks and share executor memory with the JVM heap."""

from __future__ import annotations

from collections.abc import Callable
from typing import ParamSpec, TypeVar

import pyarrow as pa

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate pools, so their peaks would otherwise add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(work: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate ``work`` to release unused memory after it returns."""

    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        result = work(*args, **kwargs)
        release_memory()
        return result

    return wrapper
