"""Exact text deduplication using MSD radix partitioning, with no risk of hash collisions.

Texts are grouped by length and leading bytes (the first radix digit). Groups with multiple rows are
split on subsequent bytes until one row remains or the texts are exhausted. Most texts are unique
after the first digit, so only that digit is shuffled for them. The digit width grows on each pass,
so long duplicates need few passes. Groups are counted but never collected, so they can be any size.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from tillhouse.llm.columns import named, exclude_columns
from tillhouse.llm.shards import text_bytes
from tillhouse.operators.joins import sparse_lookup_join, union_all
from tillhouse.sources.scratch import Workspace

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")

_DIGIT_GROWTH_FACTOR = 32
_MAX_DIGIT_BYTES = 1 << 20


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    columns: Sequence[str] | None = None,
    first_digit_bytes: int = 128,
) -> DataFrame:
    """Return every row with `columns` (all by default) and metadata about its duplicate group.

    `keep_id` is the group's largest id and `group_size` is its row count. `kept` is true for
    exactly one row with that id, even if rows or ids are duplicated. Texts are compared in full,
    byte by byte, and null is treated as empty. Null ids sort lowest. Input columns with these
    three names are replaced. Empty input produces empty output.
    """
    columns = exclude_columns(
        docs.columns if columns is None else columns, DEDUP_COLUMNS
    )
    marked_df, aliases = _group_exact_duplicates(
        docs, id_column, text_column, columns, first_digit_bytes
    )
    return marked_df.select(*aliases, *DEDUP_COLUMNS).toDF(*columns, *DEDUP_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_digit_bytes: int = 128,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all columns unchanged."""
    marked_df, aliases = _group_exact_duplicates(
        docs, id_column, text_column, docs.columns, first_digit_bytes
    )
    return marked_df.filter("kept").select(*aliases).toDF(*docs.columns)


def _group_exact_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    columns: Sequence[str],
    initial_width: int,
) -> tuple[DataFrame, list[str]]:
    """Return all rows with deduplication metadata, and the internal aliases of `columns`."""
    if initial_width < 1:
        raise ValueError("a digit must have at least one byte")
    aliases = [
        "text" if name == text_column else f"column_{i}"
        for i, name in enumerate(columns)
    ]
    pending_df = docs.select(
        *[
            named(name).alias(alias)
            for name, alias in zip(columns, aliases)
            if alias != "text"
        ],
        named(id_column).alias("id"),
        named(text_column).cast("string").alias("text"),
        lit(None).cast("long").alias("row"),
    ).withColumn("group", length(text_bytes("text")).cast("long"))

    resolved_dfs = []
    with Workspace(docs.sparkSession) as workspace:
        for offset, width in _iter_digit_ranges(initial_width):
            split_df = _split_groups(pending_df, offset, width, workspace)
            if "text" not in aliases:
                split_df = split_df.withColumn(
                    "text", when(~col("decided"), col("text"))
                )
            split_df = workspace.keep(split_df)
            resolved_dfs.append(split_df.filter("decided"))
            pending_df = split_df.filter(~col("decided")).select(pending_df.columns)
            if pending_df.isEmpty():
                return union_all(*resolved_dfs), aliases


def _iter_digit_ranges(width: int) -> Iterator[tuple[int, int]]:
    offset = 0
    while True:
        yield offset, width
        offset = offset + width
        width = min(width * _DIGIT_GROWTH_FACTOR, max(width, _MAX_DIGIT_BYTES))


def _split_groups(
    df: DataFrame, offset: int, width: int, workspace: Workspace
) -> DataFrame:
    """Split each group by its next `width` bytes, and mark the rows whose group is final.

    Generated row and group ids are materialized, so they stay stable after executor loss. Duplicate
    rows are indistinguishable until they have row ids, so the first pass resolves only singletons.
    """
    encoded_text = text_bytes("text")
    df = df.withColumn("digit", substring(encoded_text, offset + 1, width))
    groups_df = workspace.store(
        df.groupBy("group", "digit")
        .agg(count("*").alias("group_size"), F.max(struct("id", "row")).alias("keeper"))
        .filter(col("group_size") > 1)
        .withColumn("subgroup", monotonically_increasing_id())
    )
    is_singleton = isnull("subgroup")
    is_fully_compared = isnotnull("row") & (length(encoded_text) <= offset + width)
    result_columns = {
        "decided": is_singleton | is_fully_compared,
        "keep_id": when(is_singleton, col("id")).otherwise(col("keeper.id")),
        "group_size": coalesce("group_size", lit(1)),
        "kept": is_singleton | (col("row") == col("keeper.row")),
    }
    return (
        sparse_lookup_join(df, groups_df, ["group", "digit"])
        .withColumns(result_columns)
        .withColumns({"group": col("subgroup"), "row": monotonically_increasing_id()})
        .drop("digit", "keeper", "subgroup")
    )
