"""Streaming queries that process all available data in a folder of extracts, then stop.

Each query writes to a scratch target and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.scratch import scratch_target
from tillhouse.streaming import feed, views


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and cast incoming raw sale rows, storing each exactly once."""
    target = scratch_target(spark, "feed")
    reference_tables = read_extracts(
        spark, folder, "customers", "products", "employees"
    )
    feed_stream = Extracts(spark, folder).stream("sale_feed")
    feed.ingest_feed(feed_stream, *reference_tables, target).awaitTermination()
    return feed.line_outcomes(target.published())


def stream_store_day_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each store's daily count of sale lines."""
    view = views.store_day_visits(*read_extracts(spark, folder, "employees"))
    return _refresh_and_read_view(view, spark, folder)


def stream_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain total units and revenue per product."""
    view = views.product_totals(*read_extracts(spark, folder, "products"))
    return _refresh_and_read_view(view, spark, folder)


def stream_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Track each customer's latest purchase as sales arrive out of order."""
    return _refresh_and_read_view(views.last_purchases(), spark, folder)


def stream_customer_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Track each customer's activity periods, split by more than 30 days without a purchase."""
    return _refresh_and_read_view(views.customer_spells(), spark, folder)


def _refresh_and_read_view(
    view: views.LiveView, spark: SparkSession, folder: str
) -> DataFrame:
    target = scratch_target(spark, view.table.name)
    view.start(
        Extracts(spark, folder).stream("retail_sales"), target
    ).awaitTermination()
    return view.read(target)
