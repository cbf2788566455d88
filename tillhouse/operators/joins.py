"""Skew-tolerant joins for data with hot keys, such as the walk-in customer."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillhouse.operators.frequent import frequent_values
from tillhouse.operators.tasks import repartition_by_row_count

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 10_000
_BITMAP_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` that has few rows per key.

    `how` is left, inner, left_semi or left_anti. A table within the session's broadcast threshold
    is broadcast. Otherwise one pass detects the hot keys; their rows are salted by content hash,
    and their lookup rows are replicated once per salt. `df` should therefore contain only the
    required columns, including an id: exact duplicates are left to Spark's skew join handling.

    `skewed_like` is a cheaper DataFrame to scan for hot keys, such as the source table of `df`.
    If `row_count` is given, a shuffle join is repartitioned to bound the rows per task.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if can_broadcast(table):
        return df.join(broadcast(table), keys, how)

    key_hash = hash_keys(df, keys)
    hot_keys = broadcast(
        find_hot_keys(df if skewed_like is None else skewed_like, key_hash)
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged = side_df.join(hot_keys, key_hash == col("_key_hash"), "left")
        return flagged.select(*side_df.columns, salt.alias("_salt"))

    # Unlike a random salt, a content hash is deterministic across task retries.
    salted = add_salt(df, pmod(xxhash64(*df.columns), salt_count))
    replicated = add_salt(table, explode(sequence(lit(0), salt_count - 1)))
    repartitioned = repartition_by_row_count(salted, row_count, *keys, "_salt")
    return repartitioned.join(replicated, [*keys, "_salt"], how).drop("_salt")


def sparse_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join`, shuffling only the rows that may have a match.

    Useful when rows are wide and few of them match. Both sides are read more than once.
    """
    if can_broadcast(table):
        return lookup_join(df, table, keys)
    flagged = _with_bitmap_test(df, table, keys)
    joined = lookup_join(flagged.filter("_possible").drop("_possible"), table, keys)
    return union_all(joined, flagged.filter(~col("_possible")).drop("_possible"))


def filter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left_semi or left_anti join, shuffling only the rows that may have a match.

    Useful when few rows match. `table` is read more than once, so it should be materialized.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a {how} join is no filter")
    if can_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    flagged = _with_bitmap_test(df, table, keys)
    joined = flagged.filter("_possible").drop("_possible").join(table, list(keys), how)
    if how == "left_semi":
        return joined
    return joined.unionByName(flagged.filter(~col("_possible")).drop("_possible"))


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `table`, plus some false positives, without shuffling `df`."""
    return _with_bitmap_test(df, table, keys).filter("_possible").drop("_possible")


def _with_bitmap_test(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag possible matches using a bitmap of `table`'s key hashes, up to `_BITMAP_WORDS` words."""
    key_hash = hash_keys(df, keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn("_possible", might_match).drop("_word", "_bits")


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in `df`, so hashes match across tables."""
    schema = df.schema.toNullable()
    return xxhash64(*[col(key).try_cast(schema[key].dataType) for key in keys])


def sum_by_attributes(
    df: DataFrame,
    table: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    how: str = "inner",
    fine_grained: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Replace `key` with its attributes in `table`, and sum `sum_cols` by the remaining columns.

    This takes a single shuffle if the table can be broadcast. Otherwise `df` is pre-aggregated by
    key before the join, so its other columns should have low cardinality, as dates do.

    Set `fine_grained` when there are nearly as many groups as rows, so that map-side aggregation
    helps little. Without a broadcast, the join and both aggregations are then repartitioned to
    bound the rows per task. This triggers a count unless `row_count` is given.
    """
    is_broadcast = can_broadcast(table)
    if is_broadcast or not fine_grained:
        row_count = 0
    elif row_count is None:
        row_count = df.count()

    def sum_by_group(input_df: DataFrame) -> DataFrame:
        group_cols = [column for column in input_df.columns if column not in sum_cols]
        repartitioned = repartition_by_row_count(input_df, row_count, *group_cols)
        return repartitioned.groupBy(*group_cols).agg(
            *[F.sum(column).alias(column) for column in sum_cols]
        )

    join_input = (
        df
        if is_broadcast
        else repartition_by_row_count(sum_by_group(df), row_count, key)
    )
    return sum_by_group(join_input.join(table, key, how).drop(key))


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return hashes of keys too large for one task, with salt counts proportional to frequency.

    There are at most twice `_MAX_SPLITS` of them. They are collected into a local DataFrame so
    that both sides of the join see the same keys.
    """
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_count = min(_SPLITS_PER_PARTITION * partition_count, _MAX_SPLITS)
    hot_keys = frequent_values(
        df, key_hash, share=1 / split_count, error=0.5 / split_count
    ).select(
        col("value").alias("_key_hash"),
        ceil(col("estimated_rows") / col("total_rows") * split_count).alias("_salts"),
    )
    return df.sparkSession.createDataFrame(hot_keys.toArrow())


def get_latest_rows(df: DataFrame, keys: Sequence[str], moment: str) -> DataFrame:
    """Return the rows with the latest `moment` for each key, including ties.

    Ranking sorts every row a task scans, so a large table is first prefiltered, without a shuffle,
    against a bitmap of each key's maximum. The ranking then drops the false positives.

    A hot key could still have many latest rows, so its maximum is broadcast and its rows are
    filtered exactly. The remaining rows all tie, so they can safely be salted for ranking.
    """
    candidates = df.dropna(subset=[*keys, moment])
    partition_cols = list(keys)
    if not can_broadcast(df):
        key_hash = hash_keys(df, keys)
        hot_keys = broadcast(find_hot_keys(df, key_hash))
        # Spark reuses one scan for both uses of the maxima only if their plans match, so apply
        # the null filter inferred from the hot-key join explicitly to both.
        non_null_df = candidates.filter(reduce(and_, map(isnotnull, keys)))
        maxima = non_null_df.groupBy(*keys).agg(F.max(moment).alias(moment))
        hot_key_matches = maxima.join(hot_keys, key_hash == col("_key_hash"))
        hot_maxima = hot_key_matches.select(*keys, col(moment).alias("_latest"))
        candidates = (
            prefilter_by_keys(candidates, maxima, [*keys, moment])
            .join(broadcast(hot_maxima), partition_cols, "left")
            .filter(isnull("_latest") | (col(moment) == col("_latest")))
            .withColumn("_salt", when(isnotnull("_latest"), xxhash64(*df.columns)))
        )
        partition_cols.append("_salt")
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc(moment)))
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") == 1)
        .select(*df.columns)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def priority_union(primary: DataFrame, fallback: DataFrame, key: str) -> DataFrame:
    """Return all `primary` rows, plus the `fallback` rows whose key is not in `primary`."""
    return primary.unionByName(fallback.join(primary, key, "left_anti"))
