"""Incremental merges and reloads must match a full load without recomputing everything."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.comparison import assert_matches_sql, bag
from tillhouse.expected import load_expected_sql
from tillhouse.functions.dates import REPORTING_CALENDAR
from tillhouse.operators.joins import union_all
from tillhouse.plans import history, incremental, reports
from tillhouse.plans.warehouse_load import build_warehouse, load_warehouse
from tillhouse.sources.extracts import read_extracts
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Target


@pytest.mark.usefixtures("as_if_large")
def test_batch_merges_are_idempotent_and_match_full_fact(spark, awkward_folder, target):
    sales, *parents = read_extracts(
        spark, awkward_folder, "retail_sales", "products", "employees"
    )
    batches = [sales.filter(pmod(xxhash64("sale_id"), lit(4)) == n) for n in range(4)]
    incremental.start_fact(batches[0], *parents, target, REPORTING_CALENDAR)
    for index in (1, 2, 2, 3, 1):
        merged = incremental.merge_sales(
            batches[index], f"batch {index}", *parents, target
        )
    assert merged.version == 4
    assert_matches_sql(
        incremental.read_merged_fact(merged),
        load_expected_sql("fact_sales"),
        awkward_folder,
    )


def test_reports_match_full_load_after_merge_across_years(
    spark, source, target, tmp_path
):
    old_rows = [{"sold_at": "2024-12-31"}, {"customer_id": 2}]
    new_rows = [{"sold_at": "2025-01-02"}, {"sold_at": "2023-05-01", "customer_id": 3}]
    tables = source(retail_sales=new_rows)
    incremental.initialize_warehouse(source(retail_sales=old_rows), target)
    batch, *parents = (
        tables[name] for name in ("retail_sales", "products", "employees")
    )
    merged = incremental.merge_sales(batch, "new year", *parents, target)
    assert merged["dim_date"].count() == 365 + 366 + 365

    as_of = date(2025, 1, 15)
    stored = reports.publish_reports(
        target, Target(spark, str(tmp_path / "reports")), as_of
    )
    rebuilt = reports.all_reports(
        build_warehouse(spark, source(retail_sales=old_rows + new_rows)), as_of
    )
    assert all(bag(stored[name]) == bag(df) for name, df in rebuilt.items())
    assert stored["report_last_purchase"].count() == 3


@pytest.mark.usefixtures("as_if_large")
def test_reports_match_full_load_after_merging_nulls_duplicates_and_empty_batch(
    spark, source, target, tmp_path
):
    tables = source(retail_sales=[{}, {}, {"customer_id": 2, "sold_at": "2024-06-01"}])
    valid_df, *parents = (
        tables[name] for name in ("retail_sales", "products", "employees")
    )
    null_dfs = [
        valid_df.withColumn(c, lit(None).cast(dtype)) for c, dtype in valid_df.dtypes
    ]
    dirty_df = materialize(union_all(valid_df, *null_dfs))
    incremental.initialize_warehouse(tables | {"retail_sales": dirty_df}, target)
    incremental.merge_sales(dirty_df.limit(0), "empty", *parents, target)
    incremental.merge_sales(dirty_df, "odd", *parents, target)

    as_of = date(2025, 1, 15)
    stored = reports.publish_reports(
        target, Target(spark, str(tmp_path / "reports")), as_of
    )
    warehouse = build_warehouse(
        spark, tables | {"retail_sales": dirty_df.union(dirty_df)}
    )
    for name, df in reports.all_reports(warehouse, as_of).items():
        assert bag(stored[name]) == bag(df)


def test_failed_merge_leaves_target_unchanged(table, target):
    parents = table("products", {}), table("employees", {})
    incremental.start_fact(table("retail_sales", {}), *parents, target)
    overflow_df = table(
        "retail_sales", {"quantity": 9_999_999_999, "unit_price": "99999999"}
    )
    with pytest.raises(PySparkException, match="does not fit"):
        incremental.merge_sales(overflow_df, "monday", *parents, target)
    assert (target.published().version, target.published().notes["merged_batches"]) == (
        1,
        [],
    )


def test_merge_requires_initialized_fact(table, target):
    with pytest.raises(ValueError, match="start_fact"):
        incremental.merge_sales(
            table("retail_sales"),
            "monday",
            table("products"),
            table("employees"),
            target,
        )


def test_repeated_upsert_preserves_ids_and_names(table, target):
    target.store(
        incremental.CUSTOMERS, table("legacy_customers", {}, {"customer_id": 2})
    )
    current_df = table("customers", {"customer_name": ""}, {"customer_id": 3})
    incremental.upsert_customers(current_df, target)
    assert set(
        bag(incremental.upsert_customers(current_df, target)[incremental.CUSTOMERS])
    ) == {
        (1, "", "unchanged"),
        (2, "Buyer", "kept"),
        (3, "Buyer", "unchanged"),
    }


def test_reload_month_overwrites_only_that_partition(table, target):
    march = {"sold_at": "2024-03-31T23:59"}
    april = {"sold_at": "2024-04-01"}
    stored = history.store_history(table("retail_sales", march, april, april), target)

    def reload_april(*rows: dict):
        return history.reload_month(
            table("retail_sales", *rows), date(2024, 4, 15), target
        )

    for _ in range(2):
        reloaded = reload_april(april | {"quantity": 7})
    assert bag(reloaded[history.HISTORY].select("quantity")) == {(1,): 1, (7,): 1}
    with pytest.raises(ValueError, match="2024-03-01"):
        reload_april(march, april)
    assert target.published().version == reloaded.version
    assert reload_april().paths(history.HISTORY) == stored.paths(history.HISTORY)[:1]
