"""Line-level sales outputs: the detail table, ID assignment and the last-purchase export."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.codes import product_type
from tillhouse.functions.dates import Calendar, date_key_within, day_of, days_since
from tillhouse.functions.money import EXACT_AMOUNT_TYPE, line_value
from tillhouse.model.operational import SALE_KEY
from tillhouse.operators.joins import get_latest_rows, lookup_join
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.plans.dimensions import all_customers

# Spark pads part-file numbers to five digits; beyond that, names no longer sort in partition order.
_MAX_SORTED_FILES = 99_999


def star_detail(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
    legacy_customers: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Enrich every sale line with date key, category, type, store and customer name, if known."""
    lookups = {
        "product_id": products.select("product_id", "category_id"),
        "employee_id": employees.select("employee_id", "store_id"),
        "customer_id": all_customers(customers, legacy_customers),
    }
    enriched = sales
    for join_key, lookup in lookups.items():
        enriched = lookup_join(enriched, lookup, join_key, skewed_like=sales)
    return enriched.select(
        *SALE_KEY,
        date_key_within(day_of("sold_at"), calendar).alias("date_key"),
        "category_id",
        product_type(),
        "store_id",
        "customer_name",
        "quantity",
        line_value().cast(EXACT_AMOUNT_TYPE).alias("line_value"),
    )


def assign_sale_ids(sales: DataFrame, start: int = 1, step: int = 1) -> DataFrame:
    """Map each line's key to a sequential `new_sale_id`, ordered by sale time, then original key."""
    sort_columns = ["sold_at", "sale_id", "employee_id", "customer_id", "product_id"]
    return add_row_numbers(
        sales.select(*SALE_KEY, "sold_at"), sort_columns, "new_sale_id", start, step
    )


def export_last_purchases(
    sales: DataFrame, path: str, as_of: date | None = None
) -> None:
    """Write each customer's latest sale lines, with their exact value and days elapsed to `as_of`.

    `path` must not exist. The output is globally sorted by customer when read in file name order.
    """
    shuffle_partitions = int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Range-partition on extra columns so a customer with many tied lines can span several files.
    range_columns = ["customer_id", "sale_id", "product_id"]
    latest = get_latest_rows(sales, ["customer_id"], "sold_at")
    if shuffle_partitions > _MAX_SORTED_FILES:
        partitioned = latest.repartitionByRange(_MAX_SORTED_FILES, *range_columns)
    else:
        partitioned = latest.repartitionByRange(*range_columns)
    partitioned.sortWithinPartitions("customer_id").select(
        "customer_id",
        "product_id",
        line_value().cast(EXACT_AMOUNT_TYPE).alias("line_value"),
        "sold_at",
        days_since(day_of("sold_at"), as_of).alias("days_elapsed"),
    ).write.parquet(path)
