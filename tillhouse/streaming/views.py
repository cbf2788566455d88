"""Incrementally maintained materialized views of the sales stream.

Each view aggregates a micro-batch independently, then merges the result with the stored rows that
have the same keys. The merge functions are commutative and associative, so results do not depend
on arrival order, batch sizes or restarts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import (
    checked_sum,
    sum_exact_amount,
    line_value,
    to_cents,
    with_amount,
)
from tillhouse.model.operational import SALE_KEY
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import get_latest_rows
from tillhouse.operators.merge import MergedTable
from tillhouse.plans import facts
from tillhouse.sources.target import Draft, Target
from tillhouse.streaming.sink import publish_batches

_UNROUNDED_COLUMNS = ("exact_amount",)


@dataclass(frozen=True)
class LiveView:
    """A materialized view: `condense` aggregates a batch of sale lines into updates to `table`."""

    table: MergedTable
    condense: Callable[[DataFrame], DataFrame]

    def start(
        self, sales: DataFrame, target: Target, every: str | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of sale lines, resuming from any checkpoint."""

        def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
            self.table.merge(draft, self.condense(batch_df))

        return publish_batches(sales, target, merge_batch, every)

    def read(self, target: Target) -> DataFrame:
        """Return the latest published version of the table."""
        return self.table.read(target.published())


def store_day_visits(employees: DataFrame) -> LiveView:
    """Build a view of sale line counts per store and day.

    A late-arriving line updates the count for its sale date, however old.
    """
    key_cols = ["store_id", "sale_date"]

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key_cols).agg(F.sum("visits").alias("visits"))

    def aggregate_batch(sales: DataFrame) -> DataFrame:
        return facts.store_day_visits(sales, employees)

    return LiveView(
        MergedTable("store_day_visits", key_cols, merge_counts), aggregate_batch
    )


def product_totals(products: DataFrame) -> LiveView:
    """Build a view of units and revenue per known product.

    A product's category is refreshed whenever it has new sales.
    """

    def with_category(totals: DataFrame) -> DataFrame:
        joined = totals.join(products.select("product_id", "category_id"), "product_id")
        return with_amount(
            joined.select("product_id", "category_id", "quantity", "exact_amount")
        )

    def merge_totals(totals: DataFrame) -> DataFrame:
        sum_exprs = [
            checked_sum(column).alias(column) for column in ("quantity", "exact_amount")
        ]
        return with_category(totals.groupBy("product_id").agg(*sum_exprs))

    def aggregate_batch(sales: DataFrame) -> DataFrame:
        return with_category(facts.totals_by(sales, "product_id"))

    return LiveView(
        MergedTable("product_totals", ["product_id"], merge_totals, _UNROUNDED_COLUMNS),
        aggregate_batch,
    )


def last_purchases() -> LiveView:
    """Build a view of each customer's latest sale lines, including ties across batches."""

    def get_latest_lines(lines: DataFrame) -> DataFrame:
        return get_latest_rows(lines, ["customer_id"], "sold_at")

    def aggregate_batch(sales: DataFrame) -> DataFrame:
        return get_latest_lines(sales).select(
            *SALE_KEY, "sold_at", to_cents(line_value()).alias("amount")
        )

    return LiveView(
        MergedTable("last_purchases", ["customer_id"], get_latest_lines),
        aggregate_batch,
    )


def customer_spells(gap_days: int = 30) -> LiveView:
    """Build a view that sessionizes each customer's purchases into activity periods.

    A new period starts after more than `gap_days` days without a purchase, so lines in the same
    bucket of `gap_days` days always share a period. Pre-aggregating by bucket leaves only about a
    dozen rows per year to merge at the default gap, even for the high-volume walk-in customer.
    """
    bound_cols = ("first_sold_at", "last_sold_at")
    sum_cols = ["line_count", "exact_amount"]

    def merge_periods(periods: DataFrame) -> DataFrame:
        gap = timedelta(days=gap_days)
        return with_amount(
            merge_intervals(periods, "customer_id", *bound_cols, gap, sum_cols)
        )

    def aggregate_batch(sales: DataFrame) -> DataFrame:
        date_bucket = floor(unix_date(day_of("sold_at")) / gap_days)
        return merge_periods(
            sales.groupBy("customer_id", date_bucket).agg(
                F.min("sold_at").alias("first_sold_at"),
                F.max("sold_at").alias("last_sold_at"),
                count("*").alias("line_count"),
                sum_exact_amount(),
            )
        )

    return LiveView(
        MergedTable(
            "customer_spells", ["customer_id"], merge_periods, _UNROUNDED_COLUMNS
        ),
        aggregate_batch,
    )
