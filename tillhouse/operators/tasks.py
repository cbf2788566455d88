"""Partition sizing by row count, for data whose size in bytes is misleading.

Spark partitions scans and shuffles by compressed size. A row of small numbers and nulls takes two
to ten bytes compressed, but a hundred or more in a sort or a hash table.
"""

from math import ceil

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str | Column
) -> DataFrame:
    """Repartition up to `row_count` rows by `keys`, targeting at most `ROWS_PER_TASK` per task.

    Spark does not coalesce these partitions, and an aggregation or join on the keys reuses them
    without another shuffle. If the rows fit in a single task, `df` is returned unchanged.
    """
    partition_count = ceil(row_count / ROWS_PER_TASK)
    return df.repartition(partition_count, *keys) if partition_count > 1 else df
