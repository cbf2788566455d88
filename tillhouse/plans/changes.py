"""Change data capture between two fact table loads, for consumers that maintain their own copy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, nullif, when

from tillhouse.functions.money import checked_cast, to_cents
from tillhouse.model.warehouse import FACT
from tillhouse.operators.joins import union_all
from tillhouse.operators.merge import current_tables
from tillhouse.operators.tasks import repartition_by_row_count
from tillhouse.sources.target import Snapshot, Target

FACT_CHANGES = "fact_changes"
_ENTRY_KEY = (
    "grain",
    "product_id",
    "store_id",
    "date_key",
    "customer_id",
    "employee_id",
)
_SIDES = ("old", "new")
_MEASURES = ("quantity", "amount")


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed entries as inserts, updates or deletes, with both loads' row counts and sums.

    An entry is all rows with the same grain and keys, including null keys. It is an update if the
    count of any (quantity, amount) pair changed, even if the sums match. The loads are unioned and
    aggregated instead of joined, so an entry may have any number of rows.
    """
    change_type = (
        when(F.sum("old") == 0, "insert")
        .when(F.sum("new") == 0, "delete")
        .when(bool_or("differs"), "update")
    )
    return (
        _compare_entry_parts(old, new)
        .groupBy(*_ENTRY_KEY)
        .agg(
            change_type.alias("change"),
            *[F.sum(side).alias(f"{side}_rows") for side in _SIDES],
            *[
                checked_cast(F.sum(c), "bigint").alias(c)
                for c in ("old_quantity", "new_quantity")
            ],
            *[to_cents(F.sum(c)).alias(c) for c in ("old_amount", "new_amount")],
        )
        .filter(isnotnull("change"))
    )


def publish_fact_changes(old: Snapshot, new: Snapshot, target: Target) -> DataFrame:
    """Write the `fact_changes` between any two published snapshots and return the stored table."""
    facts = [current_tables(snapshot)[FACT.name] for snapshot in (old, new)]
    return target.store(FACT_CHANGES, fact_changes(*facts))


def _compare_entry_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both loads' row counts and sums per bucket of the entries that may have changed.

    A last purchase can have any number of line items, so it is bucketed by a hash of the measures.
    Any other entry is a single bucket, and is filtered out if unchanged.
    """

    def sum_measure(side: str, measure: str) -> Column:
        row_count = nullif(col(side), lit(0)).cast("decimal(19,0)")
        return F.sum(row_count * col(measure)).alias(f"{side}_{measure}")

    bucket = when(col("grain") == "last_purchase", F.hash(*_MEASURES))
    combined = union_all(old.withColumn("old", lit(1)), new.withColumn("new", lit(1)))
    return (
        repartition_by_row_count(
            combined.withColumn("part", bucket), combined.count(), *_ENTRY_KEY, "part"
        )
        .groupBy(*_ENTRY_KEY, "part", *_MEASURES)
        .agg(*[count(side).alias(side) for side in _SIDES])
        .groupBy(*_ENTRY_KEY, "part")
        .agg(
            bool_or(col("old") != col("new")).alias("differs"),
            *[sum_measure(side, measure) for side in _SIDES for measure in _MEASURES],
            *[F.sum(side).alias(side) for side in _SIDES],
        )
        .filter(col("differs") | isnotnull("part"))
    )
