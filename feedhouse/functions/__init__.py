"""Column expression helpers that take columns and return a column."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a function to accept a Column or column name as its first argument, as in `pyspark.sql.functions`.

    Expressions built from a column name are cached, because each expression node costs several JVM calls.
    """

    @lru_cache
    def build_from_name(name: str, *args, **kwargs) -> Column:
        return build(F.col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        return (build_from_name if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper
