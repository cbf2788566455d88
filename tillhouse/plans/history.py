"""Sales history, partitioned by month so that each month can be reloaded independently."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import line_value, to_cents
from tillhouse.sources.target import Snapshot, Target

HISTORY = "sales_history"


def store_history(sales: DataFrame, target: Target) -> Snapshot:
    """Publish all sale lines as the table `sales_history`, partitioned by `month_start`."""
    draft = target.draft()
    draft.replace(HISTORY, _partition_by_month(sales), "month_start")
    return draft.publish()


def reload_month(extract: DataFrame, month: date, target: Target) -> Snapshot:
    """Overwrite the partition containing the date `month` with `extract`.

    Other partitions are not rewritten. An extract with rows from another month is rejected, and
    an empty extract clears the partition.
    """
    draft = target.draft()
    draft.replace_partitions(
        HISTORY, _partition_by_month(extract), "month_start", [month.replace(day=1)]
    )
    return draft.publish()


def monthly_totals(history: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and revenue by month."""
    return history.groupBy("month_start").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        to_cents(F.sum(line_value())).alias("amount"),
    )


def _partition_by_month(sales: DataFrame) -> DataFrame:
    # Rebalance to avoid small files while still splitting large months across multiple tasks.
    return sales.withColumn("month_start", month_of("sold_at")).hint(
        "rebalance", "month_start"
    )
