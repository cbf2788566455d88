"""Key constraint and column limit checks for the operational database and the warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tillhouse.functions.text import concat_key
from tillhouse.model.operational import OPERATIONAL_TABLES, SALE_FEED
from tillhouse.model.spec import Field
from tillhouse.model.warehouse import DIMENSIONS, NARROW_FACT
from tillhouse.operators import constraints, foreign_keys
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.extracts import EXTRACT_SPECS

# Sale line key columns, in the order used in reports.
REPORTED_SALE_KEY = ("sale_id", "employee_id", "customer_id", "product_id")


def find_primary_key_conflicts(
    candidates: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Find duplicate or null-containing values of candidate keys, given as name: (df, columns)."""
    return union_all(
        *[
            constraints.key_conflicts(df, columns).select(
                lit(name).alias("key_name"),
                concat_key(*columns).alias("key_value"),
                "row_count",
                "has_null",
            )
            for name, (df, columns) in candidates.items()
        ]
    )


def find_duplicate_tax_ids(stores: DataFrame, employees: DataFrame) -> DataFrame:
    """Find stores and employees whose tax id has an exact duplicate in the same table."""

    def find_duplicates(table_name: str, df: DataFrame, id_column: str) -> DataFrame:
        duplicates = constraints.shared_values(df, ["tax_id"])
        return lookup_join(
            df.select(id_column, "tax_id"), duplicates, "tax_id", "inner"
        ).select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("row_id"),
            "tax_id",
            "sharers",
        )

    return union_all(
        find_duplicates("stores", stores, "store_id"),
        find_duplicates("employees", employees, "employee_id"),
    )


def find_missing_required_values(
    feed: DataFrame, legacy_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find nulls that a load would write to required columns.

    A legacy customer's name is required only if they are not also a current customer.
    """
    feed_nulls = constraints.null_cells(feed, "line_no", SALE_FEED.columns).distinct()
    legacy_only = legacy_customers.join(customers, "customer_id", "left_anti")
    legacy_nulls = constraints.null_cells(legacy_only, "customer_id", ["customer_name"])
    return union_all(
        feed_nulls.select(lit("sale_feed").alias("table_name"), "*"),
        legacy_nulls.select(lit("legacy_customers").alias("table_name"), "*"),
    )


def find_missing_parents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values with no parent row across the operational `tables`."""
    specs = [spec for spec in OPERATIONAL_TABLES.values() if spec.name in tables]
    return foreign_keys.find_missing_keys(specs, tables)


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphan rows in the extracts, with each row's key and its unmatched foreign key."""
    sales_spec = replace(EXTRACT_SPECS["retail_sales"], key=REPORTED_SALE_KEY)
    specs = EXTRACT_SPECS | {sales_spec.name: sales_spec}
    return foreign_keys.find_orphan_rows(
        [specs[name] for name in specs if name in tables], tables
    )


def find_restricted_deletes(
    deletes: Mapping[str, DataFrame], child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find rows in the pending `deletes` that are still referenced by `child_tables`.

    Only parent tables with a single-column key are supported.
    """
    return union_all(
        *[
            foreign_keys.find_referenced_keys(
                deletes[fk.parent], child_df, fk.columns
            ).select(
                lit(fk.parent).alias("parent_table"),
                col(fk.columns[0]).alias("parent_id"),
                lit(child_name).alias("child_table"),
                "child_rows",
            )
            for child_name, child_df in child_tables.items()
            for fk in OPERATIONAL_TABLES[child_name].foreign_keys
            if fk.parent in deletes
        ]
    )


def find_overlong_text(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find dimension values that exceed the maximum length of their warehouse column."""
    return union_all(
        *[
            constraints.overlong_cells(df, DIMENSIONS[name]).select(
                lit(name).alias("table_name"),
                col(DIMENSIONS[name].key[0]).cast("bigint").alias("row_id"),
                "column_name",
                "actual_length",
                "max_length",
            )
            for name, df in dimensions.items()
        ]
    )


def profile_column_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the maximum length and overflow count of each width-limited operational column.

    This shows what the database would reject and warns before a counter runs out of digits.
    """

    def build_width_stats(field: Field) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.width).alias("max_length"),
            F.max(constraints.used_width(field)).alias("longest"),
            count_if(constraints.exceeds_limit(field)).alias("rows_over"),
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        bounded_fields = [
            field for field in OPERATIONAL_TABLES[name].fields if field.width
        ]
        stats = df.agg(array(*map(build_width_stats, bounded_fields)).alias("columns"))
        return stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(*[profile_table(name, df) for name, df in tables.items()])


def find_fact_overflow(fact: DataFrame) -> DataFrame:
    """Find fact rows whose amount or quantity would overflow the narrow measure types."""
    fields = {field.name: field for field in NARROW_FACT.fields}
    return fact.select(
        "*",
        constraints.exceeds_limit(fields["amount"]).alias("amount_overflow"),
        constraints.exceeds_limit(fields["quantity"]).alias("quantity_overflow"),
    ).filter(col("amount_overflow") | col("quantity_overflow"))
