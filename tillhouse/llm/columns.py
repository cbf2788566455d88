"""Helpers for handling input columns with arbitrary names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are literal."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_columns(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded_lower]


def alias_by_position(columns: Iterable[str]) -> dict[str, Column]:
    """Alias columns by position to avoid name collisions with an operator's own columns."""
    return {
        f"column_{n}": named(name).alias(f"column_{n}")
        for n, name in enumerate(columns)
    }


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))
