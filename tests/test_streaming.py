"""Streaming results must match batch results despite out-of-order data, crashes and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparison import assert_matches_sql
from tillhouse.expected import load_expected_sql
from tillhouse.plans.sales_feed import QUARANTINE
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.target import Draft
from tillhouse.streaming import feed, views

VIEWS = {
    "stream_store_day_visits": lambda tables: views.store_day_visits(
        tables["employees"]
    ),
    "stream_product_totals": lambda tables: views.product_totals(tables["products"]),
    "stream_last_purchase": lambda tables: views.last_purchases(),
    "stream_customer_spells": lambda tables: views.customer_spells(),
}


@pytest.fixture
def deliver_roughly(spark, tmp_path, monkeypatch):
    """Stream a table as four out-of-order files, crashing once before and once after a publish."""
    original_publish = Draft.publish

    def crash_before_publish(draft):
        raise OSError("made-up crash")

    def crash_after_publish(draft):
        original_publish(draft)
        raise OSError("made-up crash")

    def stream_with_failures(name: str, start_query) -> None:
        rows = made_up.make_edge_case_tables()[name]
        random.Random(4).shuffle(rows)
        input_dir = Path(tmp_path, "inbox", f"{name}.parquet")
        input_dir.mkdir(parents=True)

        def process_available_files() -> None:
            start_query(
                Extracts(spark, str(input_dir.parent)).stream(name, 1)
            ).awaitTermination()

        for i, failing_publish in enumerate(
            [None, crash_before_publish, crash_after_publish, None]
        ):
            pq.write_table(
                made_up.to_arrow_table(name, rows[i::4]), input_dir / f"{i}.parquet"
            )
            if failing_publish is None:
                process_available_files()
                continue
            with monkeypatch.context() as patch:
                patch.setattr(Draft, "publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    process_available_files()

    return stream_with_failures


@pytest.mark.parametrize("name", VIEWS)
def test_view_processes_each_row_exactly_once(
    spark, awkward_folder, target, deliver_roughly, name
):
    view = VIEWS[name](Extracts(spark, awkward_folder))
    deliver_roughly("retail_sales", lambda sales: view.start(sales, target))
    assert target.published().version == 4
    assert_matches_sql(view.read(target), load_expected_sql(name), awkward_folder)


@pytest.mark.parametrize(("appends_per_compaction", "folders"), [(16, 4), (2, 1)])
def test_feed_deduplicates_across_batches(
    spark,
    awkward_folder,
    target,
    deliver_roughly,
    monkeypatch,
    appends_per_compaction,
    folders,
):
    monkeypatch.setattr(feed, "_APPENDS_PER_COMPACTION", appends_per_compaction)
    parents = read_extracts(spark, awkward_folder, "customers", "products", "employees")
    deliver_roughly(
        "sale_feed", lambda feed_df: feed.ingest_feed(feed_df, *parents, target)
    )
    stored = target.published()
    assert len(stored.paths(QUARANTINE)) == folders
    rejected = stored[QUARANTINE].select(
        "line_no", "reason", "sold_on", "quantity", "unit_price"
    )
    assert_matches_sql(rejected, load_expected_sql("feed_quarantine"), awkward_folder)
    outcomes = feed.line_outcomes(stored)
    assert_matches_sql(
        outcomes, load_expected_sql("stream_feed_ingest"), awkward_folder
    )


def test_stream_restart_fails_when_checkpoint_is_missing(spark, awkward_folder, target):
    draft = target.draft()
    draft.notes["last_batch"] = 5
    draft.publish()
    with pytest.raises(RuntimeError, match="checkpoint"):
        views.last_purchases().start(
            Extracts(spark, awkward_folder).stream("retail_sales"), target
        )
