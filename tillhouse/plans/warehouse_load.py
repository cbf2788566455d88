"""Full load: build eight warehouse tables from ten operational tables and publish them atomically.

A `source` is any mapping from table name to DataFrame: a folder of extracts, a published snapshot
of the operational tables, or tables read from the database. The `calendar` defaults to the full
years spanned by the sales, so that every sale has a date key.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import Calendar
from tillhouse.model.spec import TableSpec
from tillhouse.model.warehouse import FACT, WAREHOUSE_TABLES
from tillhouse.operators.constraints import REASONS
from tillhouse.plans import dimensions, facts
from tillhouse.plans.load_rules import check_table, count_violations
from tillhouse.session import run_with_dependencies
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Draft, Snapshot, Target

SOURCE_TABLES = (
    "retail_sales",
    "products",
    "categories",
    "customers",
    "legacy_customers",
    "employees",
    "stores",
    "addresses",
    "cities",
    "states",
)
# Generated tables need no validation; expensive tables require a join or an aggregation to build.
_GENERATED_TABLES = ("dim_date", "dim_type")
_EXPENSIVE_TABLES = ("dim_store", "dim_customer", "fact_sales")


@dataclass(frozen=True)
class StrictLoadResult:
    """Result of a strict load: the violation count per rule and whether it was published."""

    violations: dict[str, int]
    published: bool


def build_dimensions(
    spark: SparkSession, source: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the six dimensions that do not depend on sales, without validating or writing them."""
    store_sources = [
        source[name] for name in ("stores", "addresses", "cities", "states")
    ]
    return {
        "dim_type": dimensions.dim_type(spark),
        "dim_category": dimensions.dim_category(source["categories"]),
        "dim_product": dimensions.dim_product(source["products"]),
        "dim_store": dimensions.dim_store(*store_sources),
        "dim_customer": dimensions.dim_customer(
            source["customers"], source["legacy_customers"]
        ),
        "dim_employee": dimensions.dim_employee(source["employees"]),
    }


def build_warehouse(
    spark: SparkSession,
    source: Mapping[str, DataFrame],
    calendar: Calendar | None = None,
) -> dict[str, DataFrame]:
    """Build the eight warehouse tables, keyed by name, without validating or writing them."""
    sales = source["retail_sales"]
    calendar = calendar or dimensions.derive_calendar(sales)
    return {
        "dim_date": dimensions.dim_date(spark, calendar),
        **build_dimensions(spark, source),
        "fact_sales": facts.fact_sales(
            sales, source["products"], source["employees"], calendar
        ),
    }


def load_warehouse(
    source: Mapping[str, DataFrame],
    target: Target,
    calendar: Calendar | None = None,
    apply_rules: bool = True,
    load_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> Snapshot:
    """Build and publish the warehouse, replacing the previous load.

    With `apply_rules`, invalid rows and the rows that reference them are quarantined with their
    rejection reasons. `on_written` is called with each table's name once it has been written.

    To resume an interrupted load, call this again with the same `load_id`, which identifies one
    version of the source data. Completed tables are reused and only the rest are written.
    """
    calendar = calendar or dimensions.derive_calendar(source["retail_sales"])
    config_tag = f"{calendar.first_day}_{calendar.last_day}_{'checked' if apply_rules else 'all'}"
    draft = target.draft(
        from_scratch=True, resume_id=load_id and f"{load_id}_{config_tag}"
    )
    _write_tables(
        draft, build_warehouse(target.spark, source, calendar), apply_rules, on_written
    )
    return draft.publish()


def load_warehouse_strictly(
    source: Mapping[str, DataFrame], target: Target, calendar: Calendar | None = None
) -> StrictLoadResult:
    """Publish the warehouse only if every row is valid; otherwise leave the target unchanged.

    All rules run against the written files. The fact table must also fit the narrow measure types.
    """
    draft = target.draft(from_scratch=True)
    _write_tables(
        draft, build_warehouse(target.spark, source, calendar), apply_rules=False
    )
    violations = count_violations(draft)
    if any(violations.values()):
        draft.discard()
        return StrictLoadResult(violations, published=False)
    draft.publish()
    return StrictLoadResult(violations, published=True)


def _write_tables(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    apply_rules: bool,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Write pending tables concurrently. Only the validation step waits for a table's parents."""
    pending = [
        spec for spec in WAREHOUSE_TABLES.values() if spec.name not in draft.written
    ]

    def write_table(spec: TableSpec, await_parents: Callable[[], None]) -> None:
        df = tables[spec.name]
        partition_by = "grain" if spec is FACT else None
        if apply_rules and spec.name not in _GENERATED_TABLES:
            # Validation scans the data several times, so materialize to avoid recomputation.
            df = materialize(df, partition_by) if spec.name in _EXPENSIVE_TABLES else df
            await_parents()
            checked_df = check_table(df, spec, draft)
            draft.replace_with_quarantine(spec.name, checked_df, REASONS, partition_by)
        else:
            draft.replace(spec.name, df, partition_by)
        if on_written:
            on_written(spec.name)

    dependencies = {
        spec: [
            other
            for other in pending
            if any(fk.parent == other.name for fk in spec.foreign_keys)
        ]
        for spec in pending
    }
    run_with_dependencies(draft.spark, write_table, dependencies)
