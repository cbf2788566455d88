"""Single-pass detection of frequent values (heavy hitters), without shuffling by value."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    spark_partition_id,
)

_MERGE_TASKS = 128


def frequent_values(
    df: DataFrame, value: Column, share: float, error: float
) -> DataFrame:
    """Return the values estimated to account for at least `share` of the rows.

    The result has `value`, `estimated_rows` and the exact `total_rows`. Estimates are off by at most
    `error` times the total. Each task builds a fixed-size sketch. Sketches are merged in groups,
    since a single task could not merge them all for a very large scan.
    """
    top_k = ceil(1 / error)
    sketch = call_function("approx_top_k", col("value"), lit(top_k), lit(8 * top_k))
    merge_group = (spark_partition_id() % _MERGE_TASKS).alias("group")
    candidates = F.filter("top", lambda entry: entry["count"] > col("rows") * error / 2)
    summary = (
        df.select(value.alias("value"), merge_group)
        .groupBy("group")
        .agg(sketch.alias("top"), count("*").alias("rows"))
        .agg(
            flatten(collect_list(candidates)).alias("top"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        summary.select("total_rows", inline("top"))
        .groupBy(col("item").alias("value"), "total_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(col("estimated_rows") >= col("total_rows") * share)
        .select("value", "estimated_rows", "total_rows")
    )
