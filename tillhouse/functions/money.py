"""Exact decimal arithmetic: values are summed at four decimal places and rounded once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    try_divide,
    try_sum,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
EXACT_AMOUNT_TYPE = "decimal(38,4)"
COST_TYPE = "decimal(38,2)"


def line_value() -> Column:
    """Return a sale line's quantity times its unit price, unrounded."""
    return col("quantity") * col("unit_price")


def purchase_value() -> Column:
    """Return a purchase's quantity times its unit cost. The result needs no rounding."""
    return col("quantity") * col("unit_cost")


def sum_exact_amount() -> Column:
    """Sum the unrounded sale line values as `exact_amount`."""
    return F.sum(line_value()).alias("exact_amount")


def checked_cast(value: Column, data_type: str) -> Column:
    """Cast to `data_type`, raising if a value does not fit, even with ANSI mode disabled."""
    error_message = concat(value.cast("string"), lit(f" does not fit {data_type}"))
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )


def checked_sum(column: str) -> Column:
    """Sum a column, raising on overflow, even with ANSI mode disabled."""
    overflow_error = raise_error(lit(f"the sum of {column} does not fit its type"))
    return coalesce(try_sum(column), when(count(column) > 0, overflow_error))


def to_cents(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return checked_cast(value, AMOUNT_TYPE)


def with_amount(df: DataFrame) -> DataFrame:
    """Add an `amount` column containing `exact_amount` rounded to the nearest cent."""
    return df.withColumn("amount", to_cents(col("exact_amount")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
