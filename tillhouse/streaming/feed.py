"""Streaming validation and type casting of raw sale rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import prefilter_by_keys, union_all
from tillhouse.plans.sales_feed import (
    QUARANTINE,
    SALES,
    accepted_lines,
    rejected_lines,
    validate_feed,
)
from tillhouse.sources.scratch import briefly_materialized
from tillhouse.sources.target import Draft, Snapshot, Target
from tillhouse.streaming.sink import publish_batches

_APPENDS_PER_COMPACTION = 16
_MAX_LINE_RANGES = 32


def ingest_feed(
    feed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    target: Target,
    every: str | None = None,
) -> StreamingQuery:
    """Append each `line_no` of a feed stream exactly once, to `sales` or `sales_quarantine`."""

    def append_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_lines = _drop_ingested_lines(
            validate_feed(batch_df, customers, products, employees), batch_df, draft
        )
        with briefly_materialized(new_lines) as validated_lines:
            draft.append(SALES, accepted_lines(validated_lines).hint("rebalance"))
            draft.append(QUARANTINE, rejected_lines(validated_lines).hint("rebalance"))
        _compact_if_needed(draft)

    return publish_batches(feed, target, append_batch, every)


def line_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return all ingested lines with an `accepted` flag; only accepted lines have typed values."""
    id_cols = ["customer_id", "product_id", "employee_id"]
    value_cols = ["sold_at", "quantity", "unit_price"]
    return union_all(
        snapshot[SALES].select(
            "line_no", lit(True).alias("accepted"), *id_cols, *value_cols
        ),
        snapshot[QUARANTINE].select("line_no", lit(False).alias("accepted"), *id_cols),
    )


def build_line_range_filter(batch_df: DataFrame) -> Column:
    """Build a filter of `line_no` ranges covering the batch, for Parquet row group pruning.

    A redelivered old line gets its own range, so it does not widen the batch's range to include
    everything ingested since.
    """
    bounds = F.min("line_no"), F.max("line_no")
    min_line_no, max_line_no = batch_df.agg(*bounds).first()
    if min_line_no is None:
        return lit(False)
    relative_offset = (col("line_no").cast("double") - min_line_no) / float(
        max_line_no - min_line_no + 1
    )
    bucket_bounds = (
        batch_df.dropna(subset="line_no")
        .groupBy(floor(relative_offset * _MAX_LINE_RANGES))
        .agg(*bounds)
    )
    predicates = [
        col("line_no").between(low, high) for _, low, high in bucket_bounds.collect()
    ]
    return reduce(operator.or_, predicates)


def _compact_if_needed(draft: Draft) -> None:
    """Run tiered compaction to limit small files.

    Every 16 appends are merged into one write, every 16 of those are merged again, and so on.
    """
    append_count = draft.notes["appends"] = draft.notes.get("appends", 0) + 1
    while append_count % _APPENDS_PER_COMPACTION == 0:
        for table in (SALES, QUARANTINE):
            draft.compact(table, _APPENDS_PER_COMPACTION)
        append_count //= _APPENDS_PER_COMPACTION


def _drop_ingested_lines(
    lines: DataFrame, batch_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Drop lines that have already been ingested.

    Only the batch's `line_no` ranges are scanned, and only candidate matches are shuffled.
    """
    if SALES not in snapshot:
        return lines
    ingested = line_outcomes(snapshot).filter(build_line_range_filter(batch_df))
    return lines.join(
        prefilter_by_keys(ingested, batch_df, ["line_no"]), "line_no", "left_anti"
    )
