"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: timedelta,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing `sum_columns`.

    All intervals for a key go to one task, so pre-aggregate events to a few intervals per key.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    merge_cutoff = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        intervals.withColumn("_opens", col(start) > merge_cutoff)
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(c).alias(c) for c in sum_columns]
        )
        .drop("_run")
    )
