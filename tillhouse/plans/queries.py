"""Entry points that run each warehouse table build, load and report on a folder of extracts.

Jobs that persist data write to a scratch target and return results read back from it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import CLOSING_DAY, REPORTING_CALENDAR
from tillhouse.model.spec import TableSpec
from tillhouse.model.warehouse import FACT, GRAIN_COLUMNS
from tillhouse.plans import (
    dimensions,
    facts,
    incremental,
    reports,
    sale_lines,
    sales_feed,
)
from tillhouse.plans.load_totals import summarize_load, rejection_reasons
from tillhouse.plans.purchasing import load_purchasing_mart, purchase_details
from tillhouse.plans.source_refresh import refresh_source, profile_tables
from tillhouse.plans.transfer import transfer
from tillhouse.plans.warehouse_load import (
    SOURCE_TABLES,
    load_warehouse,
    load_warehouse_strictly,
)
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.inline import inline_table
from tillhouse.sources.scratch import materialize, scratch_path, scratch_target

EXTRACTED_TABLES = (*SOURCE_TABLES, "purchases")
FACT_SOURCES = ("retail_sales", "products", "employees")
FEED_SOURCES = ("sale_feed", "customers", "products", "employees")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension for the full years spanned by sales, so every sale has a key."""
    calendar = dimensions.derive_calendar(*read_extracts(spark, folder, "retail_sales"))
    return dimensions.dim_date(spark, calendar)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from products whose category maps to a type."""
    return dimensions.dim_product(*read_extracts(spark, folder, "products"))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension, with address, city and state concatenated into one string."""
    tables = read_extracts(spark, folder, "stores", "addresses", "cities", "states")
    return dimensions.dim_store(*tables)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from current and legacy-only customers."""
    return dimensions.dim_customer(
        *read_extracts(spark, folder, "customers", "legacy_customers")
    )


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Build the employee dimension with each employee's name and tax ID."""
    return dimensions.dim_employee(*read_extracts(spark, folder, "employees"))


def fact_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quantity and revenue by product."""
    fact = facts.product_grain(
        *read_extracts(spark, folder, "retail_sales", "products")
    )
    return fact.select(*GRAIN_COLUMNS["product"])


def fact_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by customer."""
    fact = facts.customer_grain(*read_extracts(spark, folder, "retail_sales"))
    return fact.select(*GRAIN_COLUMNS["customer"])


def fact_employee_store(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quantity and revenue by employee, including each employee's store."""
    fact = facts.employee_store_grain(
        *read_extracts(spark, folder, "retail_sales", "employees")
    )
    return fact.select(*GRAIN_COLUMNS["employee_store"])


def fact_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count sale lines by store and day."""
    tables = read_extracts(spark, folder, "retail_sales", "employees")
    return facts.store_day_grain(*tables, REPORTING_CALENDAR).select(
        *GRAIN_COLUMNS["store_day"]
    )


def fact_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line amounts of each customer's latest sale."""
    fact = facts.last_purchase_grain(
        Extracts(spark, folder)["retail_sales"], REPORTING_CALENDAR
    )
    return fact.select(*GRAIN_COLUMNS["last_purchase"])


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the fact table with all five grains, partitioned by grain."""
    fact = facts.fact_sales(
        *read_extracts(spark, folder, *FACT_SOURCES), REPORTING_CALENDAR
    )
    return scratch_target(spark, "fact").store(FACT.name, fact, partition_by="grain")


def fact_sales_untagged(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legacy fact layout: no grain column, and date keys only for sales at midnight."""
    return facts.fact_sales_untagged(
        *read_extracts(spark, folder, *FACT_SOURCES), REPORTING_CALENDAR
    )


def report_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report quantity and revenue by product type and category."""
    tables = Extracts(spark, folder)
    return reports.sales_by_category(
        facts.product_grain(tables["retail_sales"], tables["products"]),
        dimensions.dim_product(tables["products"]),
        dimensions.dim_category(tables["categories"]),
        dimensions.dim_type(spark),
    )


def report_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report each customer's lifetime spend."""
    fact = facts.customer_grain(*read_extracts(spark, folder, "retail_sales"))
    return reports.customer_totals(fact)


def report_employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue and quantity by employee, with the store and its address."""
    fact = facts.employee_store_grain(
        *read_extracts(spark, folder, "retail_sales", "employees")
    )
    return reports.employee_sales(fact, materialize(dim_store(spark, folder)))


def report_store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Report sale line counts by store and day, with the store's address."""
    sales, employees = read_extracts(spark, folder, "retail_sales", "employees")
    fact = facts.store_day_grain(sales, employees, REPORTING_CALENDAR)
    dates = dimensions.dim_date(spark, REPORTING_CALENDAR)
    return reports.store_visits(
        fact, dim_store(spark, folder), dates, most_rows=sales.count()
    )


def report_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Report each customer's last purchase value and the days elapsed as of `CLOSING_DAY`."""
    fact = facts.last_purchase_grain(
        Extracts(spark, folder)["retail_sales"], REPORTING_CALENDAR
    )
    return reports.last_purchase(
        fact, dimensions.dim_date(spark, REPORTING_CALENDAR), CLOSING_DAY
    )


def reports_by_null_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return the untagged fact rows that match each report's null pattern."""
    return reports.rows_by_null_pattern(fact_sales_untagged(spark, folder))


def management_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a warehouse and its five reports, and return the reports' control totals."""
    warehouse = scratch_target(spark, "warehouse")
    load_warehouse(
        Extracts(spark, folder), warehouse, REPORTING_CALENDAR, apply_rules=False
    )
    snapshot = reports.publish_reports(
        warehouse, scratch_target(spark, "reports"), CLOSING_DAY
    )
    return reports.control_totals(snapshot).drop("dated_rows")


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full load, quarantining invalid rows, and return loaded and rejected totals."""
    target = scratch_target(spark, "warehouse")
    return summarize_load(
        load_warehouse(Extracts(spark, folder), target, REPORTING_CALENDAR)
    )


def warehouse_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full load and return the row count and revenue rejected by each rule."""
    target = scratch_target(spark, "warehouse")
    return rejection_reasons(
        load_warehouse(Extracts(spark, folder), target, REPORTING_CALENDAR)
    )


def warehouse_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run an all-or-nothing load and return the violation count for each rule."""
    target = scratch_target(spark, "warehouse")
    result = load_warehouse_strictly(
        Extracts(spark, folder), target, REPORTING_CALENDAR
    )
    rows = [
        (rule, count, result.published) for rule, count in result.violations.items()
    ]
    return inline_table(
        spark, "rule_name string, violations bigint, published boolean", rows
    )


def purchasing_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the purchasing mart and return its fact rows with suppliers and product types."""
    mart = load_purchasing_mart(
        Extracts(spark, folder), scratch_target(spark, "purchasing")
    )
    return purchase_details(mart)


def source_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational tables, refresh them, and return their row and null counts."""
    extracts = Extracts(spark, folder).pick(*EXTRACTED_TABLES)
    target = scratch_target(spark, "operational")
    refresh_source(extracts, target)
    snapshot = refresh_source(extracts, target)
    return profile_tables({name: snapshot[name] for name in extracts})


def source_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw feed into a typed sales table with consecutive IDs."""
    tables = read_extracts(spark, folder, *FEED_SOURCES)
    return sales_feed.load_sales_feed(*tables, scratch_target(spark, "sales"))[
        sales_feed.SALES
    ]


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw sale rows, recording the first column that fails validation."""
    validated = sales_feed.validate_feed(*read_extracts(spark, folder, *FEED_SOURCES))
    rejected = sales_feed.rejected_lines(validated)
    quarantined = scratch_target(spark, "sales").store(sales_feed.QUARANTINE, rejected)
    return quarantined.select("line_no", "reason", "sold_on", "quantity", "unit_price")


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the customers table with legacy customers, then upsert the current ones."""
    tables = Extracts(spark, folder)
    target = scratch_target(spark, "customers")
    target.store(incremental.CUSTOMERS, tables["legacy_customers"])
    return incremental.upsert_customers(tables["customers"], target)[
        incremental.CUSTOMERS
    ]


def sales_star_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Write every sale line with its date, product, store and customer attributes."""
    tables = read_extracts(
        spark, folder, *FACT_SOURCES, "customers", "legacy_customers"
    )
    detail = sale_lines.star_detail(*tables, REPORTING_CALENDAR)
    return scratch_target(spark, "detail").store("sales_detail", detail)


def sale_identity_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new consecutive IDs to all sale lines in chronological order."""
    return sale_lines.assign_sale_ids(*read_extracts(spark, folder, "retail_sales"))


def last_purchase_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each customer's latest sale lines to files sorted by customer."""
    path = scratch_path(spark, "last-purchases")
    sale_lines.export_last_purchases(
        Extracts(spark, folder)["retail_sales"], path, CLOSING_DAY
    )
    return spark.read.parquet(path)


def transfer_with_row_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Copy purchases through a row hook that adds the purchase date and total cost."""

    def enrich_purchase(row: dict) -> dict:
        bought_at = row["bought_at"]
        quantity = row["quantity"]
        unit_cost = row["unit_cost"]
        return row | {
            "bought_on": None if bought_at is None else bought_at.date(),
            "total_cost": (
                None if None in (quantity, unit_cost) else quantity * unit_cost
            ),
        }

    return transfer(
        Extracts(spark, folder)["purchases"],
        partial(scratch_target(spark, "purchases").store, "costed_purchases"),
        enrich_purchase,
        "supplier_id bigint, product_id bigint, purchase_id bigint, quantity bigint,"
        " bought_on date, total_cost decimal(38,2)",
    )
