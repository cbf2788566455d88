"""Entry points that run each data-quality job on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillhouse.functions.codes import product_type
from tillhouse.functions.dates import REPORTING_CALENDAR
from tillhouse.plans import dimensions, facts
from tillhouse.plans.queries import (
    EXTRACTED_TABLES,
    FACT_SOURCES,
    dim_customer,
    dim_employee,
    dim_product,
    dim_store,
)
from tillhouse.quality import checks, identities, key_ranges, reconciliation, sale_lines
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.scratch import scratch_target

# Candidate keys as (table, columns), indexed by the name used in reports.
CANDIDATE_KEYS = {
    "sale_id": ("retail_sales", ["sale_id"]),
    "sale_key": ("retail_sales", checks.REPORTED_SALE_KEY),
    "purchase_id": ("purchases", ["purchase_id"]),
    "city_id": ("cities", ["city_id"]),
    "feed_key": ("sale_feed", ["line_no", "employee_id", "customer_id", "product_id"]),
}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary key violations in the single-column and composite candidate keys."""
    tables = Extracts(spark, folder)
    return checks.find_primary_key_conflicts(
        {
            name: (tables[table], columns)
            for name, (table, columns) in CANDIDATE_KEYS.items()
        }
    )


def check_unique_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores and employees that violate the warehouse's unique constraint on tax id."""
    return checks.find_duplicate_tax_ids(
        *read_extracts(spark, folder, "stores", "employees")
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls that a load would write to required columns."""
    tables = read_extracts(spark, folder, "sale_feed", "legacy_customers", "customers")
    return checks.find_missing_required_values(*tables)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values in the operational tables that have no parent row."""
    return checks.find_missing_parents(Extracts(spark, folder).pick(*EXTRACTED_TABLES))


def source_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan operational rows, with each row's key and its unmatched foreign key."""
    extra_tables = ("suppliers", "roles", "employee_roles", "product_items")
    return checks.find_orphans(
        Extracts(spark, folder).pick(*EXTRACTED_TABLES, *extra_tables)
    )


def check_source_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Profile operational columns against their declared widths and count rows over the limit."""
    return checks.profile_column_widths(Extracts(spark, folder).pick(*EXTRACTED_TABLES))


def check_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension values that are too long for their warehouse columns."""
    return checks.find_overlong_text(
        {
            "dim_customer": dim_customer(spark, folder),
            "dim_employee": dim_employee(spark, folder),
            "dim_store": dim_store(spark, folder),
        }
    )


def check_fact_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose measures would overflow a warehouse with narrow column types."""
    tables = read_extracts(spark, folder, *FACT_SOURCES)
    return checks.find_fact_overflow(facts.fact_sales(*tables, REPORTING_CALENDAR))


def check_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Report warehouse key ranges and count the keys that would overflow a 32-bit column."""
    tables = {
        "dim_category": dimensions.dim_category(
            *read_extracts(spark, folder, "categories")
        ),
        "dim_product": dim_product(spark, folder),
        "dim_store": dim_store(spark, folder),
        "dim_employee": dim_employee(spark, folder),
        "fact_sales": facts.fact_sales(*read_extracts(spark, folder, *FACT_SOURCES)),
    }
    return key_ranges.check_key_ranges(tables, scratch_target(spark, "keys"))[
        key_ranges.KEY_RANGES
    ]


def check_restricted_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Find dismissed employees and untyped products whose deletion a foreign key would block."""
    tables = Extracts(spark, folder)
    deletes = {
        "employees": tables["employees"].filter(isnotnull("dismissed_at")),
        "products": tables["products"].filter(product_type().isNull()),
    }
    child_tables = {name: tables[name] for name in ("retail_sales", "purchases")}
    return checks.find_restricted_deletes(deletes, child_tables)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the fact table totals against the source sale lines."""
    tables = read_extracts(spark, folder, *FACT_SOURCES)
    return reconciliation.reconcile_fact(facts.fact_sales(*tables), *tables)


def unloadable_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the lines and revenue that fail a dimension lookup, by month and reason."""
    tables = Extracts(spark, folder)
    return reconciliation.unloadable_revenue(
        tables["retail_sales"],
        tables["products"],
        dimensions.all_customers(tables["customers"], tables["legacy_customers"]),
        tables["employees"],
        dim_store(spark, folder),
        REPORTING_CALENDAR,
    )


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sale lines and the excess revenue they add."""
    return sale_lines.find_duplicate_lines(
        *read_extracts(spark, folder, "retail_sales")
    )


def late_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving lines, which determine the lookback window for incremental loads."""
    return sale_lines.find_late_lines(*read_extracts(spark, folder, "retail_sales"))


def sales_outside_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees credited with sales before they were hired or after they left."""
    return sale_lines.find_sales_outside_employment(
        *read_extracts(spark, folder, "retail_sales", "employees")
    )


def swapped_day_month(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw sale dates that were probably entered in day-first format."""
    return sale_lines.find_swapped_dates(*read_extracts(spark, folder, "sale_feed"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sale lines priced above three times or below one third of their product's median."""
    return sale_lines.price_outliers(*read_extracts(spark, folder, "retail_sales"))


def returns_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to its most likely original sale, if any."""
    return sale_lines.match_returns(*read_extracts(spark, folder, "retail_sales"))


def legacy_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find legacy customers who are probably current customers under another id."""
    return identities.match_legacy_customers(
        *read_extracts(spark, folder, "legacy_customers", "customers")
    )


def customer_households(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into households, linking them transitively by shared phone numbers."""
    return identities.assign_households(*read_extracts(spark, folder, "customers"))
