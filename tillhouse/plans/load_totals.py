"""Control totals for a published load: loaded rows, quarantined rows and rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tillhouse.functions.money import to_cents
from tillhouse.model.warehouse import DIMENSIONS, FACT, GRAIN_COLUMNS, WAREHOUSE_TABLES
from tillhouse.operators.constraints import REASONS
from tillhouse.operators.joins import union_all
from tillhouse.sources.inline import inline_table
from tillhouse.sources.target import Snapshot, quarantine_name


def summarize_load(load: Snapshot) -> DataFrame:
    """Return loaded and rejected row counts and amounts for each dimension and fact grain."""
    sections = [(name,) for name in [*DIMENSIONS, *GRAIN_COLUMNS]]
    combined = union_all(
        inline_table(load.spark, "section string", sections),
        *[
            _select_section_amounts(name, load[name], rejected=lit(False))
            for name in WAREHOUSE_TABLES
        ],
        *[
            _select_section_amounts(name, df, rejected=lit(True))
            for name, df in _read_quarantine_tables(load)
        ],
    )
    is_rejected = col("rejected")
    return combined.groupBy("section").agg(
        count_if(~is_rejected).alias("loaded_rows"),
        count_if(is_rejected).alias("rejected_rows"),
        to_cents(F.sum(when(~is_rejected, col("amount")))).alias("loaded_amount"),
        to_cents(F.sum(when(is_rejected, col("amount")))).alias("rejected_amount"),
    )


def rejection_reasons(load: Snapshot) -> DataFrame:
    """Aggregate a validated load's rejected rows and amounts by reason and dimension or grain.

    A row with multiple reasons is counted once per reason.
    """
    reason = explode(REASONS)
    rejected_dfs = [
        _select_section_amounts(name, df, reason=reason)
        for name, df in _read_quarantine_tables(load)
    ]
    by_reason = union_all(*rejected_dfs).groupBy("section", "reason")
    return by_reason.agg(
        count("*").alias("rejected_rows"),
        to_cents(F.sum("amount")).alias("rejected_amount"),
    )


def grain_totals(fact: DataFrame) -> DataFrame:
    """Return the row count, total quantity and total amount for each grain of a fact table."""
    return fact.groupBy("grain").agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        to_cents(F.sum("amount")).alias("amount"),
    )


def _read_quarantine_tables(load: Snapshot) -> list[tuple[str, DataFrame]]:
    table_names = [name for name in WAREHOUSE_TABLES if quarantine_name(name) in load]
    return [(name, load[quarantine_name(name)]) for name in table_names]


def _select_section_amounts(
    table_name: str, df: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Select `section` (dimension name or grain), `amount` for fact rows, and `extra_columns`."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    if table_name == FACT.name:
        return df.select(col("grain").alias("section"), "amount", *aliased_columns)
    return df.select(lit(table_name).alias("section"), *aliased_columns)
