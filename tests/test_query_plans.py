"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tillhouse.catalog import QUERIES
from tillhouse.operators.near_text import join_within_one_edit
from tillhouse.plans import facts, reports
from tillhouse.plans.warehouse_load import load_warehouse
from tillhouse.sources.extracts import read_extracts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_sales_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each retail_sales scan in the plan."""
    schemas = re.findall(
        r"retail_sales\.parquet\].*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_each_grain_prunes_unused_columns(spark, sample_folder, plan_of):
    tables = read_extracts(
        spark, sample_folder, "retail_sales", "products", "employees"
    )
    assert get_sales_scan_columns(plan_of(facts.fact_sales(*tables))) == [
        {"product_id", "quantity", "unit_price"},
        {"customer_id", "quantity", "unit_price"},
        {"employee_id", "quantity", "unit_price"},
        {"employee_id", "sold_at"},
        {"customer_id", "sold_at", "quantity", "unit_price"},
    ]


def test_each_report_prunes_fact_to_one_partition(source, target, plan_of):
    warehouse = load_warehouse(source(), target)
    for report in reports.all_reports(warehouse).values():
        assert re.search(r"PartitionFilters: .*\(grain#\d+ = \w+\)", plan_of(report))


@pytest.mark.parametrize(
    "name",
    [
        "report_sales_by_category",
        "fact_reconciliation",
        "check_foreign_keys",
        "visits_time_rollup",
        "store_moving_visits",
        "product_stock_balance",
        "price_elasticity",
    ],
)
def test_plan_avoids_unscalable_operators(
    spark, sample_folder, as_if_large, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert not re.search("Broadcast|CartesianProduct|Python|SinglePartition", plan)


def test_fuzzy_join_keys_are_not_broadcast(table, plan_of):
    names = table("customers", {}).select("customer_name")
    assert "Broadcast" not in plan_of(
        join_within_one_edit(names, names, "customer_name")
    )


def test_top_customers_per_month_applies_limit_before_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(QUERIES["top_customers_per_month"](spark, sample_folder))
    assert "row_number(), 10, Partial" in plan


def test_approx_best_sellers_avoids_shuffle_by_product(spark, sample_folder, plan_of):
    plan = plan_of(QUERIES["approx_best_sellers"](spark, sample_folder))
    assert get_sales_scan_columns(plan) == [{"product_id"}]
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["group"]
