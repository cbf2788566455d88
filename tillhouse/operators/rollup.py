"""Hierarchical rollups in one scan and one shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit


def rollup_levels(
    df: DataFrame, levels: Mapping[str, str], *measures: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute subtotals for each hierarchy level and a grand total, labelled by `level`.

    `levels` maps each level name to its column, coarsest first. The `per` columns are in every
    grouping set. The grand total is labelled "all" and is omitted if the input is empty.
    """
    group_cols = [*per, *levels.values()]
    grouping_sets = [
        group_cols[:length] for length in range(len(per), len(group_cols) + 1)
    ]
    level = lit([*reversed(levels), "all"])[bit_count(grouping_id())].alias("level")
    totals = df.groupingSets(grouping_sets, *group_cols).agg(
        *measures, level, count("*").alias("_rows")
    )
    return totals.filter(col("_rows") > 0).select("level", *totals.columns[:-2])
