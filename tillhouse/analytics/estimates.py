"""Approximate aggregations with fixed-size sketches, for when exactness is not worth a full shuffle."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    year,
)

from tillhouse.analytics.products import join_product_category
from tillhouse.functions.money import EXACT_AMOUNT_TYPE, line_value
from tillhouse.operators.frequent import frequent_values
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.ordered import exact_quantiles
from tillhouse.operators.rollup import rollup_levels
from tillhouse.sources.scratch import materialize

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}
# Below this limit, a decimal with scale 4 has at most 15 digits, which fits in double precision.
_MAX_EXACT_DOUBLE_VALUE = 10**11


def best_sellers(
    sales: DataFrame, min_support: float = 0.002, relative_error: float = 0.0005
) -> DataFrame:
    """Return every product whose share of sale lines is at least `min_support`.

    The result may include false positives up to `2 * relative_error` below that threshold.
    The error in `estimated_lines` is at most `relative_error * total_lines`.
    """
    heavy_hitters = frequent_values(
        sales, col("product_id"), min_support - relative_error, relative_error
    )
    return heavy_hitters.toDF("product_id", "estimated_lines", "total_lines")


def customer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build a persistable HyperLogLog sketch of customer ids (`buyers`) per category and month."""
    lines = join_product_category(sales, products, "customer_id", "sold_at")
    return lines.groupBy(
        "category_id", year("sold_at").alias("year"), month("sold_at").alias("month")
    ).agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"))


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category by month, year and all time."""
    estimate = hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_count")
    periods = {"year": "year", "month": "month"}
    return rollup_levels(sketches, periods, estimate, per=["category_id"])


def line_value_quantiles(
    sales: DataFrame, products: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line values per category and year.

    Each estimate is a value from its group, with a rank error of at most `relative_error` times
    the line count. The sketch uses doubles, so groups whose estimates are too large for double
    precision fall back to exact, sort-based quantiles.
    """
    keys = ["category_id", "year"]
    probabilities = [float(p) for p in _QUANTILES.values()]
    lines = join_product_category(
        sales, products, "sold_at", "quantity", "unit_price"
    ).select(
        "category_id",
        year("sold_at").alias("year"),
        line_value().cast(EXACT_AMOUNT_TYPE).alias("value"),
    )
    estimates = percentile_approx("value", probabilities, int(1 / relative_error))
    summary = materialize(
        lines.groupBy(*keys).agg(
            count("*").alias("line_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
    exceeds_precision = greatest(*map(F.abs, _QUANTILES)) >= _MAX_EXACT_DOUBLE_VALUE
    fallback_groups = summary.filter(exceeds_precision).drop(*_QUANTILES)
    if fallback_groups.isEmpty():
        return summary
    fallback_lines = filter_by_keys(lines, fallback_groups, keys, "left_semi")
    exact_summary = fallback_groups.join(
        exact_quantiles(fallback_lines, keys, "value", _QUANTILES), keys
    )
    return summary.filter(~exceeds_precision).unionByName(exact_summary)
