"""The five management reports, built from warehouse tables without reading source sale lines."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit

from tillhouse.functions.dates import days_since
from tillhouse.functions.money import to_cents
from tillhouse.operators.constraints import names_that_hold
from tillhouse.operators.joins import can_broadcast, lookup_join, union_all
from tillhouse.operators.merge import current_table, current_tables
from tillhouse.operators.tasks import repartition_by_row_count
from tillhouse.session import run_concurrently
from tillhouse.sources.target import Snapshot, Target

# The null columns that identify each report's rows when the fact table has no grain column.
NULL_PATTERNS = {
    "category": ("customer_id", "store_id", "employee_id", "date_key"),
    "customer": ("quantity", "store_id", "employee_id", "date_key"),
    "employee": ("product_id", "date_key", "customer_id"),
    "visits": ("amount", "product_id", "customer_id", "employee_id"),
    "last_purchase": ("quantity", "product_id", "store_id", "employee_id"),
}
_GRAIN_OF_REPORT = {
    "category": "product",
    "customer": "customer",
    "employee": "employee_store",
    "visits": "store_day",
    "last_purchase": "last_purchase",
}


def rows_for(report: str, fact: DataFrame) -> DataFrame:
    """Filter fact rows for a report by grain, or by null pattern if there is no grain column."""
    if "grain" in fact.columns:
        return fact.filter(col("grain") == _GRAIN_OF_REPORT[report])
    return fact.filter(_has_null_pattern(report))


def rows_by_null_pattern(fact: DataFrame) -> DataFrame:
    """Return each untagged fact row once per matching `report`, in a single pass.

    This exposes the ambiguity that the grain column prevents: with a null date key, a last
    purchase matches the customer pattern, and a visit count matches the employee pattern.
    """
    matching_reports = names_that_hold(
        {report: _has_null_pattern(report) for report in NULL_PATTERNS}
    )
    return fact.select(explode(matching_reports).alias("report"), "*")


def sales_by_category(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_category: DataFrame,
    dim_type: DataFrame,
) -> DataFrame:
    """Sum quantity and revenue by type and category, using the rounded per-product amounts."""
    totals = (
        rows_for("category", fact)
        .join(dim_product, "product_id")
        .groupBy("type_id", "category_id")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            to_cents(F.sum("amount")).alias("total_amount"),
        )
    )
    enriched = totals.join(dim_category, "category_id").join(dim_type, "type_id")
    return enriched.select(
        "type_id",
        "type_name",
        "category_id",
        "category_name",
        "total_quantity",
        "total_amount",
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """Return each customer's lifetime spend."""
    return rows_for("customer", fact).select(
        "customer_id", col("amount").alias("total_amount")
    )


def employee_sales(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Return revenue and quantity by employee, with the store and its address (null if unknown)."""
    totals = rows_for("employee", fact).select(
        "employee_id", "store_id", "amount", "quantity"
    )
    return lookup_join(
        totals, dim_store.select("store_id", "address"), "store_id"
    ).select(
        "employee_id",
        "store_id",
        "address",
        col("amount").alias("total_amount"),
        col("quantity").alias("total_quantity"),
    )


def store_visits(
    fact: DataFrame,
    dim_store: DataFrame,
    dim_date: DataFrame,
    most_rows: int | None = None,
) -> DataFrame:
    """Return sale line counts by store address and day, without merging stores at one address.

    If the address table is too large to broadcast, the join is repartitioned to limit rows per
    task. This requires counting the store-day rows, unless `most_rows` provides an upper bound.
    """
    counts = rows_for("visits", fact).select("store_id", "date_key", "quantity")
    addresses = dim_store.select("store_id", "address")
    row_count = 0 if can_broadcast(addresses) else most_rows or counts.count()
    counts_with_dates = lookup_join(counts, dim_date, "date_key", row_count=row_count)
    return (
        repartition_by_row_count(counts_with_dates, row_count, "store_id")
        .join(addresses, "store_id", "left")
        .select("address", col("quantity").alias("visits"), "calendar_date")
    )


def last_purchase(
    fact: DataFrame, dim_date: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each customer's last purchase lines and the days elapsed to `as_of` (default: today).

    Customers whose last purchase falls outside the calendar are excluded.
    """
    lines = rows_for("last_purchase", fact).select("customer_id", "date_key", "amount")
    return lookup_join(lines, dim_date, "date_key", "inner").select(
        col("calendar_date").alias("last_purchase_date"),
        "amount",
        "customer_id",
        days_since(col("calendar_date"), as_of).alias("days_elapsed"),
    )


def all_reports(
    warehouse: Mapping[str, DataFrame],
    as_of: date | None = None,
    facts: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name, from a published load or other warehouse tables.

    `facts` optionally maps each report to its `rows_for` result, for cases where those rows are
    cheaper to read than the full fact table.
    """
    facts = facts or dict.fromkeys(_GRAIN_OF_REPORT, warehouse["fact_sales"])
    stores = warehouse["dim_store"]
    dates = warehouse["dim_date"]
    product_hierarchy = [
        warehouse[name] for name in ("dim_product", "dim_category", "dim_type")
    ]
    return {
        "report_sales_by_category": sales_by_category(
            facts["category"], *product_hierarchy
        ),
        "report_customer_totals": customer_totals(facts["customer"]),
        "report_employee_sales": employee_sales(facts["employee"], stores),
        "report_store_visits": store_visits(facts["visits"], stores, dates),
        "report_last_purchase": last_purchase(facts["last_purchase"], dates, as_of),
    }


def publish_reports(
    warehouse: Target, output: Target, as_of: date | None = None
) -> Snapshot:
    """Publish the five reports, each in its own folder, replacing the previous versions.

    All five read the same warehouse snapshot, even if a load or merge is published while they run.
    """
    snapshot = warehouse.published()
    as_of = as_of or date.today()
    facts = {
        report: current_table(snapshot, "fact_sales", partial(rows_for, report))
        for report in _GRAIN_OF_REPORT
    }
    reports = all_reports(current_tables(snapshot), as_of, facts)
    draft = output.draft()
    run_concurrently(
        output.spark, lambda name: draft.replace(name, reports[name]), reports
    )
    draft.notes.update(as_of=as_of.isoformat(), warehouse_version=snapshot.version)
    return draft.publish()


def control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count, amount, quantity and non-null date count to compare runs."""

    def resolve_column(df: DataFrame, *candidates: str) -> Column:
        matches = [col(name) for name in candidates if name in df.columns]
        return matches[0] if matches else lit(None).cast("bigint")

    return union_all(
        *[
            df.agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                to_cents(F.sum(resolve_column(df, "total_amount", "amount"))).alias(
                    "total_amount"
                ),
                F.sum(resolve_column(df, "total_quantity", "visits")).alias(
                    "total_quantity"
                ),
                count(resolve_column(df, "calendar_date", "last_purchase_date")).alias(
                    "dated_rows"
                ),
            )
            for name, df in reports.items()
        ]
    )


def _has_null_pattern(report: str) -> Column:
    conditions = [isnull(column) for column in NULL_PATTERNS[report]]
    if report == "last_purchase":
        conditions.append(isnotnull("date_key"))
    return reduce(and_, conditions)
