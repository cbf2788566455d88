"""Seasonal demand forecasting and price elasticity estimation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    log,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    when,
)

from tillhouse.analytics.products import select_product_categories
from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import sum_by_attributes
from tillhouse.sources.scratch import materialize

_SEASONAL_LAG_DAYS = 364
_LEVEL_DAYS = 56
# Line count at which a category's estimate and the chain-wide prior are weighted equally.
_PRIOR_LINES = 2000
# Line count at which the chain's seasonal factor and a prior of no change are weighted equally.
_CHAIN_PRIOR_LINES = 500


def demand_forecast(
    sales: DataFrame, products: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return daily forecast and actual line counts per category for `days` days from `cutoff`.

    The forecast is the product of the recent daily level, a seasonal factor from the same weeks of
    the previous year, and a weekday factor. For small categories, both factors are shrunk toward
    the chain-wide estimates. Only lines before the cutoff are used to forecast.
    """
    if not 1 <= days <= _SEASONAL_LAG_DAYS:
        raise ValueError(f"a forecast covers 1 to {_SEASONAL_LAG_DAYS} days")
    offset = datediff(day_of("sold_at"), lit(cutoff)).alias("offset")
    lines = sales.filter(day_of("sold_at") < cutoff + timedelta(days))
    lines = lines.select("product_id", offset, lit(1).alias("lines"))
    daily_counts = materialize(
        sum_by_attributes(
            lines, select_product_categories(products), "product_id", ["lines"]
        )
    )
    history = daily_counts.filter(col("offset") < 0)
    category_profile = col("own")
    chain_profile = col("chain")
    profiles = history.groupBy("category_id").agg(_demand_profile(days).alias("own"))
    horizon = profiles.withColumn(
        "chain", history.agg(_demand_profile(days)).scalar()
    ).withColumn("offset", explode(sequence(lit(0), lit(days - 1))))

    def seasonal_factor(
        profile: Column, prior: Column | float, prior_weight: int
    ) -> Column:
        expected = profile["level_year_before"] * days
        estimate = _smoothed_ratio(
            profile["lines_year_before"], expected, prior, prior_weight
        )
        return when(
            profile["age"] >= _SEASONAL_LAG_DAYS + _LEVEL_DAYS, estimate
        ).otherwise(prior)

    def weekday_share(
        profile: Column, prior: Column | float, prior_weight: int
    ) -> Column:
        weekday_lines = profile["weekday_lines"][col("offset") % 7]
        return _smoothed_ratio(
            weekday_lines, profile["year_lines"], prior, prior_weight
        )

    forecast = (
        category_profile["level"]
        * seasonal_factor(
            category_profile,
            seasonal_factor(chain_profile, 1.0, _CHAIN_PRIOR_LINES),
            _PRIOR_LINES,
        )
        * weekday_share(
            category_profile, weekday_share(chain_profile, 1 / 7, 7), _PRIOR_LINES
        )
        * 7
    )
    return horizon.join(daily_counts, ["category_id", "offset"], "left").select(
        "category_id",
        date_add(lit(cutoff), "offset").alias("sale_date"),
        coalesce("lines", lit(0)).alias("actual_lines"),
        forecast.alias("forecast_lines"),
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's slope of log units on log price, with product fixed effects.

    Within-product moments are combined in one pass, which avoids joining means back to the lines.
    The slope is null if no product in the category was sold at more than one price.
    """
    log_price = log("unit_price")
    log_units = log("quantity")
    # Merging moments across tasks introduces floating-point error where the true variance is zero.
    price_varies = F.min("unit_price") < F.max("unit_price")
    product_moments = (
        sales.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            when(price_varies, regr_sxy(log_units, log_price)).alias("covariation"),
            when(price_varies, regr_sxx(log_units, log_price)).alias("variation"),
        )
    )
    return (
        product_moments.join(products, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )


def _demand_profile(days: int) -> Column:
    """Aggregate daily `lines` into a struct of forecast inputs. `offset` is days from cutoff."""
    offset = col("offset")

    def sum_lines(start: int, length: int, condition: Column | bool = True) -> Column:
        in_window = offset.between(start, start + length - 1) & condition
        return F.sum(when(in_window, col("lines")).otherwise(0))

    history_days = -F.min(offset)
    weekday_lines = [
        sum_lines(-_SEASONAL_LAG_DAYS, _SEASONAL_LAG_DAYS, pmod(offset, lit(7)) == day)
        for day in range(7)
    ]
    return struct(
        history_days.alias("age"),
        (
            sum_lines(-_LEVEL_DAYS, _LEVEL_DAYS) / least(history_days, lit(_LEVEL_DAYS))
        ).alias("level"),
        (sum_lines(-_SEASONAL_LAG_DAYS - _LEVEL_DAYS, _LEVEL_DAYS) / _LEVEL_DAYS).alias(
            "level_year_before"
        ),
        sum_lines(-_SEASONAL_LAG_DAYS, days).alias("lines_year_before"),
        sum_lines(-_SEASONAL_LAG_DAYS, _SEASONAL_LAG_DAYS).alias("year_lines"),
        array(*weekday_lines).alias("weekday_lines"),
    )


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column | float, prior_weight: int
) -> Column:
    """Shrink `numerator / denominator` toward `prior`, using `prior_weight` as a pseudocount."""
    return (numerator + prior * prior_weight) / (denominator + prior_weight)
