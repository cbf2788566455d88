"""Employee role history (SCD Type 2). An employee holds each role at most once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, isnull, lead, row_number

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import MergedTable, publish_once
from tillhouse.sources.target import Snapshot, Target


def role_versions(promotions: DataFrame) -> DataFrame:
    """Add `version`, `valid_from` and `valid_to` (null for an employee's latest version).

    A role is valid from the date of `promoted_at` through the day before the next role starts.
    Only the latest promotion per employee and day is kept, with ties going to the highest `role_id`.
    """
    employee_window = Window.partitionBy("employee_id").orderBy(
        "promoted_at", "role_id"
    )
    return (
        promotions.withColumn("valid_from", day_of("promoted_at"))
        .withColumn("valid_to", date_sub(lead("valid_from").over(employee_window), 1))
        .filter(isnull("valid_to") | (col("valid_to") >= col("valid_from")))
        .withColumn("version", row_number().over(employee_window))
    )


def _build_history_rows(promotions: DataFrame) -> DataFrame:
    version_columns = ["employee_id", "version", "valid_from", "valid_to"]
    role_columns = ["role_id", "role_name", "salary", "commission_rate"]
    return role_versions(promotions).select(
        *version_columns, *role_columns, "promoted_at"
    )


ROLE_HISTORY = MergedTable(
    "role_history", ["employee_id"], _build_history_rows, hidden=["promoted_at"]
)


def merge_promotions(
    batch: DataFrame, batch_id: str, roles: DataFrame, target: Target
) -> Snapshot:
    """Merge `employee_roles` rows into the history table, creating it on the first batch.

    A late-arriving record shortens the validity period it falls into. Only employees in the batch
    are rewritten, and the result matches a full rebuild.
    """
    updates = _build_history_rows(lookup_join(batch, roles, "role_id"))
    return publish_once(
        target, batch_id, lambda draft: ROLE_HISTORY.merge(draft, updates)
    )
