"""Anomaly scoring of sellers for audit, relative to the baseline for their category mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tillhouse.analytics.products import select_product_categories
from tillhouse.functions.dates import day_of
from tillhouse.model.operational import SALE_KEY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import add_row_numbers, add_previous_values
from tillhouse.plans.facts import get_employee_stores
from tillhouse.quality.sale_lines import ENTRY_ORDER, median_prices
from tillhouse.sources.scratch import materialize

SIGNALS = ("returns", "odd_prices", "late_entries")
# A price is an outlier if it is above or below the product's median by more than this factor.
_PRICE_OUTLIER_FACTOR = 1.5
# Residuals are clipped to this bound when estimating their scale, so outliers cannot inflate it.
_CLIP = 3
_NO_CATEGORY = -1


def rank_sellers_for_audit(
    sales: DataFrame, employees: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank all sellers, including unknown ones, most anomalous first, with supporting metrics.

    Expected counts of returns, price outliers and late entries come from applying each category's
    baseline rate to the seller's lines. A signal's score is its Poisson residual, scaled by the
    dispersion across sellers, so a few chance occurrences score lower than many. `audit_score`
    combines the positive scores and `main_signal` names the highest.
    """
    seller_counts = materialize(
        _with_expected_counts(materialize(_signal_counts(sales, products)))
    )
    residuals = {
        name: _freeman_tukey_residual(col(name), col(f"expected_{name}"))
        for name in SIGNALS
    }
    scales = seller_counts.agg(
        *[
            sqrt(avg(least(value * value, lit(_CLIP**2))))
            for value in residuals.values()
        ]
    ).first()
    scores = {
        f"{name}_score": F.round(residuals[name] / max(scale or 0, 1), 4)
        for name, scale in zip(SIGNALS, scales, strict=True)
    }
    audit_score = sqrt(sum(greatest(name, lit(0)) ** 2 for name in scores))
    max_score = greatest(*scores)
    main_signal = coalesce(
        *[when(col(f"{name}_score") == max_score, name) for name in SIGNALS]
    )
    with_stores = seller_counts.join(
        get_employee_stores(employees), "employee_id", "left"
    )
    scored = with_stores.withColumns(scores).select(
        "employee_id",
        "store_id",
        F.round(audit_score, 4).alias("audit_score"),
        when(max_score > 0, main_signal).alias("main_signal"),
        *seller_counts.columns[1:],
        *scores,
    )
    return add_row_numbers(scored, [desc("audit_score"), "employee_id"], "place")


def _signal_counts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count total lines and lines flagged by each signal, per seller and category.

    An entry is late if it is dated before the seller's previous one. Comparing against the running
    maximum date would let a single future date flag all subsequent entries as late.
    """
    price = col("unit_price")
    median = col("median_price")
    is_outlier = (price > median * _PRICE_OUTLIER_FACTOR) | (
        price * _PRICE_OUTLIER_FACTOR < median
    )
    product_lookup = materialize(
        median_prices(sales).join(
            select_product_categories(products), "product_id", "left"
        )
    )
    flagged = lookup_join(sales, product_lookup, "product_id", "inner").select(
        *SALE_KEY,
        coalesce("category_id", lit(_NO_CATEGORY)).alias("category_id"),
        day_of("sold_at").alias("sold_on"),
        (col("quantity") < 0).alias("returns"),
        is_outlier.alias("odd_prices"),
    )
    return (
        add_previous_values(flagged, ["employee_id"], ENTRY_ORDER, "previous")
        .withColumn("late_entries", col("sold_on") < col("previous.sold_on"))
        .groupBy("employee_id", "category_id")
        .agg(
            count("*").alias("line_count"),
            *[count_if(name).alias(name) for name in SIGNALS],
        )
    )


def _with_expected_counts(counts: DataFrame) -> DataFrame:
    """Return each seller's observed counts and the counts expected from category baseline rates."""
    rates = counts.groupBy("category_id").agg(
        *[(F.sum(name) / F.sum("line_count")).alias(f"{name}_rate") for name in SIGNALS]
    )
    expected = [
        F.round(F.sum(col("line_count") * col(f"{name}_rate")), 4).alias(
            f"expected_{name}"
        )
        for name in SIGNALS
    ]
    return (
        lookup_join(counts, rates, "category_id", "inner")
        .groupBy("employee_id")
        .agg(*[F.sum(name).alias(name) for name in ("line_count", *SIGNALS)], *expected)
    )


def _freeman_tukey_residual(observed: Column, expected: Column) -> Column:
    """Return the Freeman-Tukey residual, roughly standard normal even for small Poisson counts."""
    return sqrt(observed) + sqrt(observed + 1) - sqrt(4 * expected + 1)
