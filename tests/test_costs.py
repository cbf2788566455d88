"""Tests that bound the rows jobs read and shuffle, treating tables as too large to broadcast."""

from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    xxhash64,
)

from tests.comparison import bag
from tests.work_done import work_of
from tillhouse.catalog import QUERIES
from tillhouse.operators import joins
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.plans import facts, incremental, reports
from tillhouse.plans.load_totals import rejection_reasons
from tillhouse.plans.warehouse_load import load_warehouse, load_warehouse_strictly
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.feed import build_line_range_filter

pytestmark = pytest.mark.usefixtures("as_if_large")

BUYERS = 500
SHORT_HISTORY = 30_000
LONG_HISTORY = 3_000_000


@pytest.fixture
def work(spark, tmp_path):
    return partial(work_of, spark, tmp_path)


def test_small_merge_and_read_do_not_shuffle_stored_fact(
    spark, sample_folder, target, work
):
    sales, *dimensions = read_extracts(
        spark, sample_folder, "retail_sales", "products", "employees"
    )
    fact_count = incremental.read_merged_fact(
        incremental.start_fact(sales, *dimensions, target)
    ).count()
    first_batch, second_batch = (
        materialize(sales.offset(n).limit(10)) for n in (0, 1000)
    )
    incremental.merge_sales(first_batch, "first", *dimensions, target)

    merge_metrics = work(
        lambda: incremental.merge_sales(second_batch, "second", *dimensions, target)
    )
    assert (
        0 < merge_metrics.shuffled < fact_count / 10
        and merge_metrics.read < 1.2 * fact_count
    )
    read_metrics = work(
        lambda: incremental.read_merged_fact(target.published()).collect()
    )
    assert read_metrics.shuffled < fact_count / 20


def test_merge_scans_batch_source_once(spark, sample_folder, target, work):
    sales, *dimensions = read_extracts(
        spark, sample_folder, "retail_sales", "products", "employees"
    )
    bucket = pmod(xxhash64("sale_id"), lit(1000))
    incremental.start_fact(sales.filter(bucket == 0), *dimensions, target)
    merge = partial(
        incremental.merge_sales, sales.filter(bucket == 1), "a", *dimensions, target
    )
    assert sales.count() <= work(merge).read < 2 * sales.count()
    assert work(merge).read == 0


@pytest.mark.parametrize(
    ("name", "rows_per_line"),
    [
        ("fact_last_purchase", 0.5),
        ("unloadable_revenue", 0.5),
        ("source_orphan_rows", 0.5),
        ("late_sale_lines", 1.2),
    ],
)
def test_shuffled_rows_per_sale_line(spark, sample_folder, work, name, rows_per_line):
    line_count = Extracts(spark, sample_folder)["retail_sales"].count()
    shuffled_rows = work(lambda: QUERIES[name](spark, sample_folder).collect()).shuffled
    assert 0 < shuffled_rows < rows_per_line * line_count


def test_fact_sales_computes_line_count_and_max_timestamps_once(
    spark, sample_folder, work
):
    sales, *dimensions = read_extracts(
        spark, sample_folder, "retail_sales", "products", "employees"
    )
    # Eight scans: five grains, the row count, hot key detection and the latest timestamp per customer.
    metrics = work(lambda: facts.fact_sales(sales, *dimensions).collect())
    assert metrics.read // sales.count() == 8


def test_latest_rows_needs_no_extra_scan_for_hot_keys_with_nulls_and_duplicates(
    spark, work
):
    hot_rows = [
        (key, n % 3 or None) for key in (None, "", "walk-in") for n in range(300)
    ]
    other_rows = [*[("undated", None)] * 300, ("rare", 1), ("rare", 5), ("rare", 5)]
    df = materialize(spark.createDataFrame(hot_rows + other_rows, "key string, at int"))

    def check_latest_rows() -> None:
        expected = {("", 2): 100, ("walk-in", 2): 100, ("rare", 5): 2}
        assert bag(joins.get_latest_rows(df, ["key"], "at")) == expected

    assert 0 < work(check_latest_rows).read <= 3 * df.count()
    assert joins.get_latest_rows(materialize(df.limit(0)), ["key"], "at").isEmpty()


def test_latest_rows_memory_does_not_grow_with_history(spark, work):
    def measure_peak_memory(row_count: int) -> int:
        df = spark.range(0, row_count, numPartitions=1).withColumn(
            "key", col("id") % BUYERS
        )

        def check_latest_rows() -> None:
            latest_df = joins.get_latest_rows(df, ["key"], "id")
            assert bag(latest_df) == {
                (n, n % BUYERS): 1 for n in range(row_count - BUYERS, row_count)
            }

        return work(check_latest_rows).most_memory

    assert (
        0 < measure_peak_memory(LONG_HISTORY) < 1.2 * measure_peak_memory(SHORT_HISTORY)
    )


def test_latest_rows_excludes_false_positives_from_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    history = [(key, ts) for key in (None, *range(300)) for ts in (None, 1, 2, 3, 3)]
    hot_rows = [(-1, n % 4) for n in range(1000)]
    null_ts_rows = [(-2, None)]
    df = spark.createDataFrame(history + hot_rows + null_ts_rows, "key int, at int")
    expected = {(key, 3): 2 for key in range(300)} | {(-1, 3): 250}
    assert bag(joins.get_latest_rows(df, ["key"], "at")) == expected


def test_itemset_shuffle_scales_linearly_with_basket_size(spark, work):
    def count_shuffled_rows(basket_size: int) -> int:
        # Each item shares two small baskets with its neighbour, plus one large basket with all items.
        small_basket_ids = [floor(col("id") / 2) * 2 + offset for offset in (0, 1)]
        basket_id = explode(array(lit(-1), *small_basket_ids)).alias("basket")
        items = materialize(
            spark.range(basket_size).select(basket_id, col("id").alias("item"))
        )

        def mine_itemsets() -> None:
            sizes = frequent_sets(items, min_baskets=3).select(
                size("members"), "baskets"
            )
            assert bag(sizes) == {(1, 3): basket_size, (2, 3): basket_size // 2}

        return work(mine_itemsets).shuffled

    assert count_shuffled_rows(4000) < 2.2 * count_shuffled_rows(2000)


def test_old_line_in_batch_does_not_trigger_full_history_scan(spark, work):
    history_df = materialize(spark.range(0, 20_000, numPartitions=20).toDF("line_no"))
    batch_df = spark.range(19_990, 20_050).union(spark.range(3, 4)).toDF("line_no")
    filtered_df = history_df.filter(build_line_range_filter(batch_df))
    assert set(bag(filtered_df)) == {(line,) for line in (3, *range(19_990, 20_000))}
    assert work(filtered_df.collect).read <= 2000
    assert history_df.filter(build_line_range_filter(batch_df.limit(0))).isEmpty()


@pytest.fixture
def memory_growth(spark, source, work):
    """Return a function that computes the ratio of a job's peak task memory on long vs. short history."""

    def measure_peak_memory(job: Callable[[dict], None], row_count: int) -> int:
        tables = source(customers=[{"customer_id": n} for n in range(BUYERS)])
        template_df = tables["retail_sales"]
        columns = {
            name: lit(value) for name, value in template_df.first().asDict().items()
        } | {
            "sale_id": col("id"),
            "customer_id": col("id") % BUYERS,
            "sold_at": expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01')"),
        }
        sales = (
            spark.range(0, row_count, numPartitions=1)
            .withColumns(columns)
            .to(template_df.schema)
        )
        return work(lambda: job(tables | {"retail_sales": sales})).most_memory

    return lambda job: measure_peak_memory(job, LONG_HISTORY) / measure_peak_memory(
        job, SHORT_HISTORY
    )


def test_report_memory_does_not_grow_with_history(memory_growth, target):
    def run_report(tables: dict) -> None:
        warehouse = load_warehouse(tables, target, apply_rules=False)
        assert reports.all_reports(warehouse)["report_last_purchase"].count() == BUYERS

    assert memory_growth(run_report) < 1.2


def test_load_restart_memory_does_not_grow_with_history(memory_growth, target):
    def stop_after_fact(table: str) -> None:
        if table == "fact_sales":
            raise InterruptedError

    def restart_load(tables: dict) -> None:
        load = partial(load_warehouse, tables, target, apply_rules=False, load_id="a")
        with pytest.raises(InterruptedError):
            load(on_written=stop_after_fact)
        assert load()["fact_sales"].filter("grain = 'last_purchase'").count() == BUYERS

    assert memory_growth(restart_load) < 1.2


def test_strict_load_memory_does_not_grow_with_history(memory_growth, target):
    def load(tables: dict) -> None:
        assert load_warehouse_strictly(tables, target).published

    assert memory_growth(load) < 1.2


def test_row_rejection_memory_does_not_grow_with_history(memory_growth, target):
    def reject_orphan_rows(tables: dict) -> None:
        empty_customer_tables = {
            name: tables[name].limit(0) for name in ("customers", "legacy_customers")
        }
        reasons = rejection_reasons(
            load_warehouse(tables | empty_customer_tables, target)
        )
        assert bag(reasons["section", "reason", "rejected_rows"]) == {
            (grain, "parent:customer_id", BUYERS): 1
            for grain in ("customer", "last_purchase")
        }

    assert memory_growth(reject_orphan_rows) < 1.2
