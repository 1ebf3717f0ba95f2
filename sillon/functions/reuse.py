"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds column expressions. Callers must not mutate the cached result.

    Each expression node requires JVM calls, which add up to a large fraction of a second for the enrichment step.
    Expressions are immutable but bound to one JVM, so the cache key includes the SparkContext.
    """

    @lru_cache(maxsize=32)
    def cached_build(_sc: SparkContext, *args: object, **kwargs: object) -> Built:
        return builder(*args, **kwargs)

    @wraps(builder)
    def wrapper(*args: object, **kwargs: object) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
