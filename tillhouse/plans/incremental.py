"""Incremental updates to stored tables, without reprocessing the full history."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from tillhouse.functions.dates import Calendar
from tillhouse.functions.money import checked_sum, with_amount
from tillhouse.model.warehouse import FACT
from tillhouse.operators.joins import get_latest_rows
from tillhouse.operators.merge import MERGED_BATCHES, MergedTable, publish_once
from tillhouse.plans.dimensions import derive_calendar, dim_date
from tillhouse.plans.facts import all_grains
from tillhouse.plans.warehouse_load import build_dimensions
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import briefly_materialized
from tillhouse.sources.target import Draft, Snapshot, Target, quarantine_name

CUSTOMERS = "customers"
_FACT_IDS = ["grain", "product_id", "store_id", "customer_id", "employee_id"]
_LINE_COLUMNS = [
    "customer_id",
    "product_id",
    "employee_id",
    "sold_at",
    "quantity",
    "unit_price",
]


def initialize_warehouse(
    source: Mapping[str, DataFrame], target: Target, calendar: Calendar | None = None
) -> Snapshot:
    """Replace any existing load with all eight tables, unvalidated and ready for `merge_sales`."""
    draft = target.draft(from_scratch=True)
    dimensions = build_dimensions(target.spark, source)
    run_concurrently(
        target.spark, lambda name: draft.replace(name, dimensions[name]), dimensions
    )
    _write_fact(
        draft, source["retail_sales"], source["products"], source["employees"], calendar
    )
    return draft.publish()


def start_fact(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    target: Target,
    calendar: Calendar | None = None,
) -> Snapshot:
    """Replace the target's fact table with an unvalidated one that supports incremental merges.

    `dim_date` is also replaced; all other tables are unchanged. An explicit `calendar` is never
    extended. By default, the calendar covers the full years spanned by the sales and is extended
    as batches are merged.
    """
    draft = target.draft()
    draft.withdraw(FACT.name, quarantine_name(FACT.name))
    _write_fact(draft, sales, products, employees, calendar)
    return draft.publish()


def merge_sales(
    batch: DataFrame,
    batch_id: str,
    products: DataFrame,
    employees: DataFrame,
    target: Target,
) -> Snapshot:
    """Merge new and late-arriving sale lines into the fact table, at most once per `batch_id`.

    The result matches a full rebuild as long as products and employees are unchanged. Earlier
    lines are not reprocessed, so they keep their original store if an employee transfers.

    The batch is materialized once in a temporary table: it may be filtered or parsed from a much
    larger source, and each grain scans it separately.
    """

    def merge_batch(draft: Draft) -> None:
        if "calendar" not in draft.notes:
            raise ValueError(f"{target.folder.path} holds no fact made by start_fact")
        calendar = stored_calendar = Calendar(
            *map(date.fromisoformat, draft.notes["calendar"])
        )
        with briefly_materialized(batch.select(*_LINE_COLUMNS)) as lines:
            if not draft.notes.get("calendar_is_fixed"):
                calendar = stored_calendar.extended_to(derive_calendar(lines))
            if calendar != stored_calendar:
                _write_calendar(draft, calendar)
            _mergeable_fact().merge(
                draft, all_grains(lines, products, employees, calendar)
            )

    return publish_once(target, batch_id, merge_batch)


def read_merged_fact(snapshot: Snapshot) -> DataFrame:
    """Read the current rows of a mergeable fact table, excluding internal merge columns."""
    return _mergeable_fact().read(snapshot)


def upsert_customers(customers: DataFrame, target: Target) -> Snapshot:
    """Upsert into the `customers` table by ID, overwriting existing names and deleting no rows.

    `outcome` records each row's result in the latest upsert: inserted, updated, unchanged or kept
    (absent from the input).
    """
    draft = target.draft()
    incoming = customers.select("customer_id", "customer_name")
    existing = draft[CUSTOMERS] if CUSTOMERS in draft else incoming.limit(0)
    old = existing.select("customer_id", struct("customer_name").alias("old"))
    new = incoming.select("customer_id", struct("customer_name").alias("new"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(
            col("old.customer_name").eqNullSafe(col("new.customer_name")), "unchanged"
        )
        .otherwise("updated")
    )
    customer_name = coalesce("new", "old")["customer_name"].alias("customer_name")
    merged = old.join(new, "customer_id", "full")
    draft.replace(
        CUSTOMERS, merged.select("customer_id", customer_name, outcome.alias("outcome"))
    )
    return draft.publish()


def _write_fact(
    draft: Draft,
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    calendar: Calendar | None,
) -> None:
    draft.notes.update({"calendar_is_fixed": calendar is not None, MERGED_BATCHES: []})
    calendar = calendar or derive_calendar(sales)
    _write_calendar(draft, calendar)
    _mergeable_fact().replace(draft, all_grains(sales, products, employees, calendar))


def _write_calendar(draft: Draft, calendar: Calendar) -> None:
    draft.replace("dim_date", dim_date(draft.spark, calendar))
    draft.notes["calendar"] = [
        calendar.first_day.isoformat(),
        calendar.last_day.isoformat(),
    ]


def _mergeable_fact() -> MergedTable:
    merge_key = [*_FACT_IDS, "CASE WHEN grain = 'store_day' THEN moment END"]
    return MergedTable(
        FACT.name, merge_key, _merge_fact_rows, ("exact_amount", "moment"), "grain"
    )


def _merge_fact_rows(rows: DataFrame) -> DataFrame:
    """Sum the aggregate rows by key and keep each customer's latest purchase lines."""
    is_last_purchase = col("grain") == "last_purchase"
    sum_exprs = [
        checked_sum(column).alias(column) for column in ("quantity", "exact_amount")
    ]
    totals = (
        rows.filter(~is_last_purchase)
        .groupBy(*_FACT_IDS, "date_key", "moment")
        .agg(*sum_exprs)
    )
    latest = get_latest_rows(rows.filter(is_last_purchase), ["customer_id"], "moment")
    return with_amount(totals).unionByName(latest)
