"""Copy a table from any source to any sink, with an optional row-level transformation."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.row_hook import RowHook, map_rows

Written = TypeVar("Written")


def transfer(
    source: DataFrame,
    sink: Callable[[DataFrame], Written],
    hook: RowHook | None = None,
    schema: StructType | str | None = None,
) -> Written:
    """Write `source` to `sink`, optionally applying `hook` to produce rows matching `schema`.

    A sink is any callable that writes a DataFrame, such as `partial(target.store, "name")` or
    `partial(database.append, spec=spec)`. The hook runs in Python on the executors, so a `select`
    on the source is faster for logic that can be written as column expressions.
    """
    return sink(source if hook is None else map_rows(source, hook, schema))
