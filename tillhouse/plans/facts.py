"""Builders for the five grains of the sales fact table.

All line items count, including returns and duplicate postings. Totals are aggregated map-side, so
a hot key such as the walk-in customer or a best-selling product shuffles one row per task. Each
grain scans only its own columns, which is faster than one scan that feeds several aggregations.

The grain builders return the fact columns plus two that keep later merges exact: `exact_amount`,
the unrounded amount, and `moment`, the timestamp that `date_key` is derived from. Every date gets
a date key, unless a `calendar` is given and the date falls outside it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when, xxhash64

from tillhouse.functions.dates import Calendar, date_key_within, day_of, is_midnight
from tillhouse.functions.money import (
    EXACT_AMOUNT_TYPE,
    checked_sum,
    sum_exact_amount,
    line_value,
    to_cents,
)
from tillhouse.model.warehouse import FACT
from tillhouse.operators.joins import (
    get_latest_rows,
    lookup_join,
    sum_by_attributes,
    union_all,
)
from tillhouse.operators.tasks import repartition_by_row_count

_COLUMN_TYPES = {field.name: field.data_type.simpleString() for field in FACT.fields}
_COLUMN_TYPES |= {"exact_amount": EXACT_AMOUNT_TYPE, "moment": "timestamp_ntz"}


def totals_by(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the total `quantity` and `exact_amount` of the line items per key."""
    return sales.groupBy(*keys).agg(
        checked_sum("quantity").alias("quantity"), sum_exact_amount()
    )


def get_employee_stores(employees: DataFrame) -> DataFrame:
    """Map each `employee_id` to its current `store_id`, to which all its sales are attributed."""
    return employees.select("employee_id", "store_id")


def store_day_visits(
    sales: DataFrame, employees: DataFrame, line_count: int | None = None
) -> DataFrame:
    """Count line items, as `visits`, per `store_id` and `sale_date`.

    Pass the row count of `sales` as `line_count`, if known, to avoid an extra scan.
    """
    lines = sales.select("employee_id", day_of("sold_at").alias("sale_date"))
    lines = lines.withColumn("visits", lit(1))
    employee_stores = get_employee_stores(employees)
    counts = sum_by_attributes(
        lines,
        employee_stores,
        "employee_id",
        ["visits"],
        fine_grained=True,
        row_count=line_count,
    )
    return counts.select("store_id", "sale_date", "visits")


def product_grain(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units and revenue for each product found in `products`."""
    totals = totals_by(sales, "product_id").join(products, "product_id", "left_semi")
    return _to_fact_layout("product", totals)


def customer_grain(sales: DataFrame) -> DataFrame:
    """Aggregate lifetime revenue per `customer_id`, including ids with no customer record."""
    return _to_fact_layout(
        "customer", sales.groupBy("customer_id").agg(sum_exact_amount())
    )


def employee_store_grain(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate units and revenue for each employee found in `employees`, with their store."""
    totals = totals_by(sales, "employee_id").join(
        get_employee_stores(employees), "employee_id"
    )
    return _to_fact_layout("employee_store", totals)


def store_day_grain(
    sales: DataFrame,
    employees: DataFrame,
    calendar: Calendar | None = None,
    line_count: int | None = None,
) -> DataFrame:
    """Count line items per store and day. Days outside the calendar remain separate rows."""
    counts = store_day_visits(sales, employees, line_count).toDF(
        "store_id", "moment", "quantity"
    )
    return _to_fact_layout("store_day", counts, calendar)


def last_purchase_grain(
    sales: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Return the amount of every line item at each customer's latest sale timestamp."""
    projected = sales.select("customer_id", "sold_at", "quantity", "unit_price")
    latest_lines = get_latest_rows(projected, ["customer_id"], "sold_at").select(
        "customer_id",
        col("sold_at").alias("moment"),
        line_value().alias("exact_amount"),
    )
    return _to_fact_layout("last_purchase", latest_lines, calendar)


def all_grains(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Union the five grains, keeping `exact_amount` and `moment`."""
    line_count = sales.count()
    store_days = store_day_grain(sales, employees, calendar, line_count)
    return union_all(
        _undated_grains(sales, products, employees),
        _dated_grains(sales, store_days, calendar, line_count),
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Build the fact table in its published schema.

    Revenue is repeated in three grains, so sum within one grain to avoid double counting.
    """
    return all_grains(sales, products, employees, calendar).select(*FACT.columns)


def fact_sales_untagged(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Build the fact table in its legacy schema, for consumers that infer the grain from nulls.

    It has no `grain` column, counts a store's line items per timestamp rather than per day, and
    sets `date_key` only for sales recorded at midnight.
    """
    lines = sales.select("sale_id", "employee_id", col("sold_at").alias("moment"))
    store_counts = (
        lookup_join(lines, get_employee_stores(employees), "employee_id", "inner")
        .groupBy("store_id", "moment")
        .agg(count("*").alias("quantity"))
    )
    combined = union_all(
        _undated_grains(sales, products, employees),
        _dated_grains(
            sales,
            _to_fact_layout("store_day", store_counts, calendar),
            calendar,
            sales.count(),
        ),
    )
    with_date_key = combined.withColumn(
        "date_key", when(is_midnight("moment"), col("date_key"))
    )
    return with_date_key.select(*FACT.columns).drop("grain")


def _undated_grains(
    sales: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    return union_all(
        product_grain(sales, products),
        customer_grain(sales),
        employee_store_grain(sales, employees),
    )


def _dated_grains(
    sales: DataFrame, store_days: DataFrame, calendar: Calendar | None, line_count: int
) -> DataFrame:
    """Union the two largest grains, each computed in its own stage and repartitioned by row count.

    A union allocates tasks by compressed size, and these grains have the most rows in the fewest
    bytes. Without repartitioning, a few tasks would both compute them and sort them for writing.
    """
    grains = (store_days, last_purchase_grain(sales, calendar))
    row_hash = xxhash64(*FACT.columns)
    return union_all(
        *[repartition_by_row_count(df, line_count, row_hash) for df in grains]
    )


def _to_fact_layout(
    grain: str, df: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Conform to the common schema: add `grain`, derive `amount` and `date_key`, pad with nulls."""
    column_exprs = {name: col(name) for name in df.columns} | {"grain": lit(grain)}
    if "exact_amount" in column_exprs:
        column_exprs["amount"] = to_cents(column_exprs["exact_amount"])
    if "moment" in column_exprs:
        column_exprs["date_key"] = date_key_within(day_of("moment"), calendar)
    null = lit(None)
    return df.select(
        [
            column_exprs.get(name, null).cast(data_type).alias(name)
            for name, data_type in _COLUMN_TYPES.items()
        ]
    )
