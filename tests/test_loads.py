"""Tests for full loads: publishing, quarantine, validation and restart after failure."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import bag, read_all_files
from tillhouse.functions.dates import Calendar
from tillhouse.model.operational import OPERATIONAL_TABLES
from tillhouse.model.spec import group_by_dependency_level
from tillhouse.model.warehouse import WAREHOUSE_TABLES
from tillhouse.plans import reports, sale_lines, sales_feed
from tillhouse.plans.source_refresh import (
    ORPHAN_ROWS,
    InvalidExtractsError,
    refresh_source,
)
from tillhouse.plans.warehouse_load import load_warehouse, load_warehouse_strictly
from tillhouse.quality.checks import find_missing_parents
from tillhouse.sources.extracts import Extracts, read_extracts
from tillhouse.sources.target import Target


class SimulatedCrash(Exception):
    pass


def crash_after(last_table: str):
    def on_written(table: str) -> None:
        if table == last_table:
            raise SimulatedCrash

    return on_written


def test_operational_model_is_complete_and_loads_parents_first():
    specs = OPERATIONAL_TABLES.values()
    levels = {
        spec.name: n
        for n, group in enumerate(group_by_dependency_level(specs))
        for spec in group
    }
    foreign_keys = [(spec, key) for spec in specs for key in spec.foreign_keys]
    assert (
        len(levels),
        len(foreign_keys),
        sum(bool(spec.identity) for spec in specs),
    ) == (19, 18, 13)
    for spec, key in foreign_keys:
        assert levels[key.parent] < levels[spec.name]
        assert key.columns == OPERATIONAL_TABLES[key.parent].key


def test_quarantine_records_all_reasons_and_cascades_to_facts(source, target):
    customer = {"customer_id": 123456789012}
    tables = source(
        legacy_customers=[customer | {"customer_name": None}],
        retail_sales=[{}, customer],
    )
    warehouse = load_warehouse(tables, target)

    [rejected] = warehouse["dim_customer_quarantine"].collect()
    assert tuple(rejected) == (
        "123456789012",
        None,
        ["null:customer_name", "width:customer_id"],
    )
    assert sorted(
        warehouse["fact_sales_quarantine"].select("grain", "reasons").collect()
    ) == [
        ("customer", ["parent:customer_id"]),
        ("last_purchase", ["parent:customer_id"]),
    ]
    assert warehouse["fact_sales"].count() == 5
    assert all(
        warehouse[name].schema == spec.schema for name, spec in WAREHOUSE_TABLES.items()
    )

    one_day_calendar = Calendar(date(2024, 3, 1), date(2024, 3, 1))
    reloaded = load_warehouse(tables, target, one_day_calendar, apply_rules=False)
    assert set(reloaded) == set(WAREHOUSE_TABLES)
    assert (reloaded["fact_sales"].count(), reloaded["dim_date"].count()) == (7, 1)


@pytest.mark.parametrize("load_id", [None, "2025-01-15T02:00"])
def test_interrupted_load_is_not_published_and_can_restart(source, target, load_id):
    initial = load_warehouse(source(), target, apply_rules=False)
    new_tables = source(
        customers=[{}, {"customer_id": 2}], retail_sales=[{}, {"customer_id": 2}]
    )
    with pytest.raises(SimulatedCrash):
        load_warehouse(
            new_tables, target, load_id=load_id, on_written=crash_after("dim_product")
        )
    published = target.published()
    assert all(
        published.paths(name) == initial.paths(name) for name in WAREHOUSE_TABLES
    )

    written = []
    restarted = load_warehouse(
        new_tables, target, load_id=load_id, on_written=written.append
    )
    assert sorted(written) == (["fact_sales"] if load_id else sorted(WAREHOUSE_TABLES))
    assert (restarted["dim_customer"].count(), restarted["fact_sales"].count()) == (
        2,
        7,
    )


def test_strict_load_publishes_valid_data_and_discards_invalid_load(source, target):
    accepted = load_warehouse_strictly(source(), target)
    assert accepted.published and set(accepted.violations.values()) == {0}
    assert set(target.published()) == set(WAREHOUSE_TABLES)

    files_before = read_all_files(target.folder.path)
    invalid_tables = source(
        products=[{"category_id": 9}],
        categories=[{}, {}],
        employees=[{}, {"employee_id": 2, "employee_name": "x" * 101}],
    )
    rejected = load_warehouse_strictly(invalid_tables, target)
    assert not rejected.published
    assert {rule: count for rule, count in rejected.violations.items() if count} == {
        "employee_name_width": 1,
        "employee_tax_id_unique": 2,
        "fact_reference": 1,
        "dim_category unique:category_id": 2,
    }
    assert read_all_files(target.folder.path) == files_before


def test_default_calendar_covers_all_sale_dates(source, target):
    tables = source(retail_sales=[{"sold_at": "2019-12-31"}, {"sold_at": "2025-06-01"}])
    report_dfs = reports.all_reports(load_warehouse(tables, target))
    assert report_dfs["report_last_purchase"].first().last_purchase_date == date(
        2025, 6, 1
    )
    assert report_dfs["report_store_visits"].dropna().count() == 2


def test_publish_reports_replaces_previous_reports(spark, source, target, tmp_path):
    output = Target(spark, str(tmp_path / "reports"))
    load_warehouse(source(), target, apply_rules=False)
    reports.publish_reports(target, output, date(2024, 3, 2))
    stored = reports.publish_reports(target, output, date(2024, 3, 11))
    assert [df.count() for df in stored.values()] == [1] * 5
    assert stored["report_last_purchase"].first().days_elapsed == 10
    assert stored.notes == {"as_of": "2024-03-11", "warehouse_version": 1}


def test_refresh_preserves_values_and_reports_orphans(
    spark, source, awkward_folder, target
):
    refresh_source(source(), target)
    extracts = Extracts(spark, awkward_folder)
    stored = refresh_source(extracts, target)
    for name, spec in OPERATIONAL_TABLES.items():
        assert stored[name].schema == spec.schema
        assert bag(stored[name]) == (bag(extracts[name]) if name in extracts else {})

    orphan_counts = {
        (name, key): n for name, key, n in find_missing_parents(extracts).collect()
    }
    assert orphan_counts and bag(stored[ORPHAN_ROWS].drop("row_key")) == orphan_counts


def test_refresh_rejects_duplicate_keys_and_nulls_in_required_columns(table, target):
    refresh_source({"states": table("states", {})}, target)
    files_before = read_all_files(target.folder.path)
    invalid = {
        "states": table("states", {}, {}),
        "cities": table("cities", {"city_name": None}),
    }
    with pytest.raises(InvalidExtractsError) as exc_info:
        refresh_source(invalid, target)
    assert exc_info.value.problems == {
        "states: repeated key": 1,
        "cities: null in city_name": 1,
    }
    assert read_all_files(target.folder.path) == files_before


def test_refresh_truncates_table_without_extract_only_on_request(table, target):
    refresh_source({"states": table("states", {})}, target)
    partial_extracts = {"categories": table("categories", {})}
    with pytest.raises(InvalidExtractsError, match="states: rows without an extract"):
        refresh_source(partial_extracts, target)
    assert target.published()["states"].count() == 1
    assert refresh_source(partial_extracts, target, empty_absent=True)[
        "states"
    ].isEmpty()


def test_every_feed_line_is_loaded_or_quarantined_unchanged(
    spark, awkward_folder, target
):
    table_names = ("sale_feed", "customers", "products", "employees")
    feed, *parents = read_extracts(spark, awkward_folder, *table_names)
    first_load = sales_feed.load_sales_feed(feed, *parents, target)
    second_load = sales_feed.load_sales_feed(feed.repartition(5), *parents, target)
    assert bag(second_load[sales_feed.SALES]) == bag(first_load[sales_feed.SALES])

    loaded_line_nos = {row.line_no for row in second_load[sales_feed.SALES].collect()}
    expected_quarantine = Counter(
        line for line in bag(feed) if line[0] not in loaded_line_nos
    )
    assert bag(second_load[sales_feed.QUARANTINE].drop("reason")) == expected_quarantine


@pytest.mark.usefixtures("as_if_large")
def test_export_is_globally_sorted_across_files(spark, sample_folder, tmp_path):
    path = tmp_path / "export"
    sale_lines.export_last_purchases(
        Extracts(spark, sample_folder)["retail_sales"], str(path)
    )
    files = sorted(Path(path).glob("*.parquet"))
    customer_ids = [
        key for file in files for key in pq.read_table(file)["customer_id"].to_pylist()
    ]
    assert len(files) > 1
    assert customer_ids == sorted(customer_ids)
