"""Build large column expressions once per JVM and reuse them.

The item-table projection has thousands of expression nodes; creating them
costs one gateway call per node. The expressions refer to columns only by
name, so the same objects serve every DataFrame built in the same JVM.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")

_built: dict[tuple[str, int], object] = {}


def built_once(fn: Callable[[], T]) -> Callable[[], T]:
    @functools.wraps(fn)
    def wrapper() -> T:
        key = (fn.__qualname__, id(SparkContext._gateway))
        if key not in _built:
            _built[key] = fn()
        return _built[key]

    return wrapper
