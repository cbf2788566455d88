"""Parse the raw sales feed into typed sale lines and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse.functions.text import parse_date, parse_price, parse_quantity
from tillhouse.model.operational import OPERATIONAL_TABLES, SALE_FEED
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Snapshot, Target, quarantine_name

SALES = "sales"
QUARANTINE = quarantine_name(SALES)


def validate_feed(
    feed: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Deduplicate the raw feed and add `reason`: the first invalid column, or null if valid.

    An ID is invalid if it is missing from its parent table; a date, quantity or price is invalid
    if it cannot be parsed. Redelivered lines are assumed to be exact duplicates, so the result has
    one row per `line_no`, with its raw values unchanged.
    """
    parents = {
        "customer_id": customers,
        "product_id": products,
        "employee_id": employees,
    }
    lines = feed.distinct()
    for key, parent in parents.items():
        parent_keys = parent.select(key, lit(True).alias(f"known_{key}"))
        lines = lookup_join(lines, parent_keys, key, skewed_like=feed)
    required_values = {
        key: col(f"known_{key}") for key in parents
    } | _parse_feed_columns()
    reason = coalesce(
        *[when(value.isNull(), column) for column, value in required_values.items()]
    )
    return lines.select(*SALE_FEED.columns, reason.alias("reason"))


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return valid rows as typed sale lines, with `line_no` in place of `sale_id`."""
    parsed_columns = _parse_feed_columns()
    return validated.filter(isnull("reason")).select(
        "line_no",
        "customer_id",
        "product_id",
        "employee_id",
        parsed_columns["sold_on"].cast("timestamp_ntz").alias("sold_at"),
        parsed_columns["quantity"].alias("quantity"),
        parsed_columns["unit_price"].alias("unit_price"),
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return invalid rows with their raw values and rejection `reason`."""
    return validated.filter(isnotnull("reason"))


def load_sales_feed(
    feed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    target: Target,
) -> Snapshot:
    """Replace the tables `sales` and `sales_quarantine` with the accepted and rejected lines.

    `sale_id` is assigned sequentially from 1 in `line_no` order, so reruns produce the same IDs.
    """
    validated = materialize(validate_feed(feed, customers, products, employees))
    draft = target.draft()
    draft.replace(QUARANTINE, rejected_lines(validated))
    identity_column = OPERATIONAL_TABLES["retail_sales"].identity
    draft.replace(
        SALES, add_row_numbers(accepted_lines(validated), ["line_no"], identity_column)
    )
    return draft.publish()


def _parse_feed_columns() -> dict[str, Column]:
    return {
        "sold_on": parse_date(col("sold_on")),
        "quantity": parse_quantity(col("quantity")),
        "unit_price": parse_price(col("unit_price")),
    }
