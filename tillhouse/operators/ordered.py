"""Row numbering, running aggregates, quantiles and as-of joins over groups of any size.

A window function processes each group in one task. Groups too large for that are range-partitioned
instead. Each partition is aggregated independently, then adjusted by the carry-over from the
group's preceding partitions. Only groups that cross a partition boundary have a carry-over, so the
adjustments are at most two rows per partition and can be broadcast.

Rows that tie on the full sort key stay in one partition, so the sort key should be unique.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import can_broadcast, hash_keys, find_hot_keys
from tillhouse.sources.scratch import materialize

Order = Sequence[str | Column]


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Add sequential numbers in the given order, like an identity column, using one shuffle."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_id").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_stats.select(
        "_range", (rows_before - col("first")).alias("_shift")
    )
    row_number = (col("_id") + col("_shift")) * step + start
    return partitioned.join(broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """For each column c, add the inclusive running sum `c_so_far` and the group total `c_in_all`.

    Without `keys` the whole table is one group. The columns must not be null.
    """
    new_columns = {}
    for column in columns:
        preceding_sum, following_sum = (
            coalesce(f"_{column}_{s}", lit(0)) for s in ("earlier", "later")
        )
        new_columns[f"{column}_so_far"] = col(f"_{column}_so_far") + preceding_sum
        new_columns[f"{column}_in_all"] = (
            col(f"_{column}_in_range") + preceding_sum + following_sum
        )
    aggregated = _aggregate_over_ranges(df, keys, order_by, columns, F.sum)
    return aggregated.withColumns(new_columns).select(*df.columns, *new_columns)


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `column` per group, including the current row, ignoring nulls."""
    max_value = greatest(f"_{column}_so_far", f"_{column}_earlier")
    aggregated = _aggregate_over_ranges(df, keys, order_by, [column], F.max)
    return aggregated.select(*df.columns, max_value.alias(output_col))


def add_previous_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the `order_by` columns of the group's previous row as a struct, like `lag`."""
    with_position = df.withColumn("position", struct(*order_by))
    aggregated = _aggregate_over_ranges(
        with_position, keys, order_by, ["position"], F.max
    )
    previous = greatest("_position_before", "_position_earlier")
    return aggregated.select(*df.columns, previous.alias(output_col))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact discrete quantiles per group, with one column per named probability.

    Each is the smallest value whose cumulative frequency reaches the probability, so 1/2 gives the
    lower median. Equal values are aggregated before sorting. The column must not be null.
    """
    value_counts = df.groupBy(*keys, column).agg(count("*").alias("rows"))
    cumulative = running_sums(value_counts, keys, [column], ["rows"])

    def quantile(probability: Fraction) -> Column:
        meets_threshold = (
            col("rows_so_far") * probability.denominator
            >= col("rows_in_all") * probability.numerator
        )
        return F.min(when(meets_threshold, col(column)))

    return cumulative.groupBy(*keys).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the key's latest `history` row at or before `time_col` as the struct `output_col`.

    The first column of `history_order` is compared with `time_col`; the others break ties in favour
    of the greater value. The struct is null if there is no match. Both sides are unioned into one
    timeline, which avoids the fan-out of a range join.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, *history_order)
    ]
    entries = history.select(
        *keys,
        col(history_order[0]).alias(time_col),
        struct(*history_order, *value_cols).alias("_entry"),
    )
    timeline = df.unionByName(entries, allowMissingColumns=True)
    order_by = [time_col, isnull("_entry"), xxhash64(*timeline.columns)]
    matched = running_max(timeline, keys, order_by, "_entry", output_col)
    return matched.filter(isnull("_entry")).drop("_entry")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark's window group limit optimization applies the limit before the shuffle, so each map task
    emits at most `limit` rows per group. Raises ValueError if `limit` is too high for it to apply.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"raise {conf_key} to keep {limit} rows per group")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def _aggregate_over_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each column c over several window frames of the row's group, as `_c_FRAME`.

    Within the row's range partition, the frames are `before` (preceding rows), `so_far` (through
    the current row) and `in_range` (all rows). `earlier` and `later` cover the preceding and
    following partitions. Spark prunes the columns that the caller does not use.
    """
    range_window = Window.partitionBy("_range", *keys)
    group_window = Window.partitionBy(*keys)
    frame_start = Window.unboundedPreceding

    def aggregate_over(**frames: WindowSpec) -> list[Column]:
        return [
            agg_func(column).over(frame).alias(f"_{column}_{suffix}")
            for column in columns
            for suffix, frame in frames.items()
        ]

    local_aggs = aggregate_over(
        before=range_window.orderBy(*order_by).rowsBetween(frame_start, -1),
        so_far=range_window.orderBy(*order_by).rowsBetween(frame_start, 0),
        in_range=range_window,
    )
    small_groups, large_groups = _split_by_group_size(df, keys)
    range_key = struct("_range", *keys).alias("_piece")
    cross_range_aggs = aggregate_over(
        earlier=group_window.orderBy("_range").rowsBetween(frame_start, -1),
        later=group_window.orderBy(desc("_range")).rowsBetween(frame_start, -1),
    )
    partitioned = small_groups.limit(0).withColumn("_range", lit(0))
    if large_groups is not None:
        # Range bounds are resampled on every evaluation, so materialize before reading twice.
        repartitioned = large_groups.repartitionByRange(*keys, *order_by)
        partitioned = materialize(
            repartitioned.withColumn("_range", spark_partition_id())
        )
    carry_overs = (
        partitioned.groupBy("_range", *keys)
        .agg(*[agg_func(column).alias(column) for column in columns])
        .select(
            range_key, count("*").over(group_window).alias("_ranges"), *cross_range_aggs
        )
        .filter(col("_ranges") > 1)
    )
    all_groups = partitioned.unionByName(small_groups.withColumn("_range", lit(-1)))
    local_results = all_groups.select(*df.columns, range_key, *local_aggs)
    return local_results.join(broadcast(carry_overs), "_piece", "left")


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none)."""
    if not keys:
        return df.limit(0), df
    df, key_hash = materialize(df), hash_keys(df, keys)
    if can_broadcast(df) or (hot_keys := find_hot_keys(df, key_hash)).isEmpty():
        return df, None
    hot_keys = broadcast(hot_keys)
    is_hot = key_hash == col("_key_hash")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
