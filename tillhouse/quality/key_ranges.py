"""Check whether ten-digit source keys fit a warehouse database with 32-bit key columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from tillhouse.operators.joins import union_all
from tillhouse.sources.inline import inline_table
from tillhouse.sources.scratch import briefly_materialized
from tillhouse.sources.target import Snapshot, Target

KEY_RANGES = "key_ranges"
MISFIT_KEYS = "misfit_keys"
NARROW_KEYS = {
    "dim_category": ["category_id"],
    "dim_product": ["product_id"],
    "dim_store": ["store_id"],
    "dim_employee": ["employee_id"],
    "fact_sales": ["product_id", "store_id", "employee_id"],
}
_COLUMN_KEY = ["table_name", "column_name"]


def check_key_ranges(warehouse: Mapping[str, DataFrame], target: Target) -> Snapshot:
    """Publish `key_ranges` (per-column summary) and `misfit_keys` (row count per overflowing key).

    Nulls are ignored. The min and max show how close a column is to the limit before it overflows.
    """

    def count_keys(table: str, columns: list[str]) -> DataFrame:
        keys = warehouse[table].unpivot([], columns, "column_name", "key").dropna()
        labeled_keys = keys.withColumn("table_name", lit(table))
        return labeled_keys.groupBy(*_COLUMN_KEY, "key").agg(
            count("*").alias("row_count")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    is_out_of_range = isnotnull("key") & col("key").try_cast("int").isNull()
    key_columns = [
        (table, column) for table, columns in NARROW_KEYS.items() for column in columns
    ]
    key_columns_df = inline_table(
        target.spark, "table_name string, column_name string", key_columns
    )
    draft = target.draft()
    with briefly_materialized(
        union_all(*[count_keys(*pair) for pair in NARROW_KEYS.items()])
    ) as key_counts:
        by_column = union_all(key_columns_df, key_counts).groupBy(*_COLUMN_KEY)
        summary = by_column.agg(
            count_rows_where(isnotnull("key")).alias("checked_rows"),
            F.min("key").alias("least_key"),
            F.max("key").alias("greatest_key"),
            count_rows_where(is_out_of_range).alias("misfit_rows"),
            count_if(is_out_of_range).alias("misfit_keys"),
        )
        draft.replace(KEY_RANGES, summary)
        draft.replace(MISFIT_KEYS, key_counts.filter(is_out_of_range))
    return draft.publish()
