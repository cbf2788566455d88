"""Detect sale lines that pass validation but are likely data entry errors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import EXACT_AMOUNT_TYPE, line_value, to_cents
from tillhouse.functions.text import parse_date
from tillhouse.model.operational import SALE_KEY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import as_of_join, exact_quantiles, running_max
from tillhouse.sources.scratch import materialize

# Dates sort ascending within a sale_id, so lines of one sale are never late relative to each other.
ENTRY_ORDER = ("sale_id", "sold_on", "customer_id", "product_id")
_DEDUP_COLUMNS = (
    "customer_id",
    "product_id",
    "employee_id",
    "sold_at",
    "quantity",
    "unit_price",
)


def find_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Find lines posted under multiple sale ids, with the excess value added by the duplicates."""
    return (
        sales.groupBy(*_DEDUP_COLUMNS)
        .agg(count("*").alias("copies"), F.min("sale_id").alias("first_sale_id"))
        .filter(col("copies") > 1)
        .withColumn(
            "excess_value", ((col("copies") - 1) * line_value()).cast(EXACT_AMOUNT_TYPE)
        )
    )


def deduplicate_lines(sales: DataFrame) -> DataFrame:
    """Deduplicate sale lines, keeping the lowest sale id for each."""
    return (
        sales.groupBy(*_DEDUP_COLUMNS)
        .agg(F.min("sale_id").alias("sale_id"))
        .select(*sales.columns)
    )


def find_late_lines(sales: DataFrame) -> DataFrame:
    """Find lines entered after a later-dated line from the same employee, with `days_late`."""
    lines = sales.select(*SALE_KEY, day_of("sold_at").alias("sold_on"))
    return (
        running_max(lines, ["employee_id"], ENTRY_ORDER, "sold_on", "latest_day_seen")
        .withColumn("days_late", datediff("latest_day_seen", "sold_on"))
        .filter(col("days_late") > 0)
    )


def find_sales_outside_employment(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Find employees credited with sales before their hire date or after their dismissal date."""
    is_before_hire = day_of("sold_at") < day_of("hired_at")
    is_after_dismissal = day_of("sold_at") > day_of("dismissed_at")
    lines = sales.select("sale_id", "employee_id", "sold_at", "quantity", "unit_price")
    employment_periods = employees.select(
        "employee_id", "store_id", "hired_at", "dismissed_at"
    )
    return (
        lookup_join(lines, employment_periods, "employee_id", "inner")
        .filter(is_before_hire | is_after_dismissal)
        .groupBy("employee_id", "store_id")
        .agg(
            count_if(is_before_hire).alias("lines_before_hire"),
            count_if(~is_before_hire).alias("lines_after_dismissal"),
            to_cents(F.sum(line_value())).alias("amount"),
        )
    )


def find_swapped_dates(feed: DataFrame) -> DataFrame:
    """Find feed lines whose date is plausible only when parsed in day-first format.

    A date is plausible if it is valid and no later than the day the line was sent.
    """
    parsed_dates = {
        "month_first": parse_date(col("sold_on")),
        "day_first": parse_date(col("sold_on"), day_first=True),
    }
    sent_on = day_of("sent_at")
    return (
        feed.withColumns(parsed_dates)
        .filter(col("day_first") <= sent_on)
        .filter(isnull("month_first") | (col("month_first") > sent_on))
        .select("line_no", "sold_on", *parsed_dates)
        .distinct()
    )


def median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's exact `median_price`, using the lower median for even line counts."""
    return exact_quantiles(
        sales, ["product_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )


def price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Find lines priced more than `factor` times above or below their product's median."""
    price = col("unit_price")
    median = col("median_price")
    lines = sales.select(*SALE_KEY, "unit_price")
    return (
        lookup_join(lines, materialize(median_prices(sales)), "product_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*lines.columns, median)
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return."""
    join_keys = ["customer_id", "product_id"]
    returns = sales.filter(col("quantity") < 0).select(*SALE_KEY, "sold_at")
    purchases = sales.filter(col("quantity") > 0).select(
        *SALE_KEY, "sold_at", "unit_price"
    )
    # Returns are rare, so a semi join filters out most sales before the sort.
    candidates = lookup_join(
        purchases, returns.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    order_by = ["sold_at", "sale_id", "employee_id"]
    return as_of_join(
        returns, candidates, join_keys, "sold_at", order_by, "original"
    ).select(
        *SALE_KEY,
        col("original.sale_id").alias("original_sale_id"),
        col("original.unit_price").alias("original_price"),
        datediff(day_of("sold_at"), day_of("original.sold_at")).alias("days_after"),
    )
