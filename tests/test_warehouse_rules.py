"""Edge-case tests for the dimensions, fact table and reports, using small inline datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import made_up
from tests.comparison import bag
from tillhouse.functions.dates import REPORTING_CALENDAR, Calendar
from tillhouse.plans import dimensions, facts, reports
from tillhouse.plans.warehouse_load import build_warehouse
from tillhouse.quality import checks
from tillhouse.quality.reconciliation import reconcile_fact

ADDRESS = "Northland, Milltown, Centre, High Street "
AS_OF = date(2024, 3, 2)


@pytest.fixture
def report(spark, source):
    def run_report(name: str, **overrides: list[dict]):
        warehouse = build_warehouse(spark, source(**overrides))
        return reports.all_reports(warehouse, AS_OF)[f"report_{name}"]

    return run_report


def test_dim_date_includes_both_bounds_and_is_empty_for_reversed_range(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    assert list(bag(dimensions.dim_date(spark, Calendar(start, end)))) == [
        (20240228, start, 28, 2, 2024),
        (20240229, date(2024, 2, 29), 29, 2, 2024),
        (20240301, end, 1, 3, 2024),
    ]
    assert dimensions.dim_date(spark, Calendar(end, start)).isEmpty()


def test_address_join_requires_matching_city_and_state(spark, source):
    tables = source(
        states=[{}, {"state_code": "BB", "state_name": "Southland"}],
        cities=[{}, {"state_code": "BB", "city_name": "Portside"}],
        addresses=[
            {},
            {"address_id": 2, "state_code": "BB", "complement": "Flat 2"},
            {"address_id": 3, "state_code": "aa"},
        ],
        stores=[{"store_id": n, "address_id": n or None} for n in range(4)],
    )
    assert bag(
        build_warehouse(spark, tables)["dim_store"].select("store_id", "address")
    ) == {
        (1, ADDRESS): 1,
        (2, "Southland, Portside, Centre, High Street Flat 2"): 1,
    }


@pytest.mark.parametrize(("second_product", "total"), [(1, "2.01"), (2, "2.02")])
def test_revenue_is_rounded_once_per_product(report, second_product, total):
    by_category = report(
        "sales_by_category",
        products=[{}, {"product_id": 2}],
        retail_sales=[
            {"product_id": key, "unit_price": "1.005"} for key in (1, second_product)
        ],
    )
    assert bag(by_category) == {(1, "Alimento", 1, "Groceries", 2, Decimal(total)): 1}


def test_visits_count_daily_lines_separately_for_stores_with_same_address(report):
    visits = report(
        "store_visits",
        stores=[{}, {"store_id": 2}],
        employees=[{}, {"employee_id": 2, "store_id": 2, "dismissed_at": "2021-01-01"}],
        retail_sales=[
            {
                "employee_id": employee_id,
                "quantity": 5,
                "sold_at": f"2024-03-01T{hour}:00",
            }
            for employee_id in (1, 2)
            for hour in ("09", "15")
        ],
    )
    assert bag(visits) == {(ADDRESS, 2, date(2024, 3, 1)): 2}


def test_last_purchase_keeps_ties_and_elapsed_days_ignore_time_of_day(report):
    latest_line = {"sold_at": "2024-03-01T23:59", "quantity": -1, "unit_price": "1.005"}
    result = report(
        "last_purchase",
        retail_sales=[latest_line, latest_line, {"sold_at": "2024-03-01T23:58"}],
    )
    assert bag(result) == {(date(2024, 3, 1), Decimal("-1.01"), "1", 1): 2}


def test_grain_column_excludes_undated_rows_from_other_reports(spark, source):
    tables = source(retail_sales=[{}, {"sold_at": "2025-06-01"}])
    warehouse = dict(build_warehouse(spark, tables, REPORTING_CALENDAR))
    inputs = [tables[name] for name in ("retail_sales", "products", "employees")]

    def count_report_rows(fact) -> list[int]:
        results = reports.all_reports(warehouse | {"fact_sales": fact})
        names = ("customer_totals", "employee_sales", "last_purchase")
        return [results[f"report_{name}"].count() for name in names]

    assert count_report_rows(facts.fact_sales(*inputs, REPORTING_CALENDAR)) == [1, 1, 0]
    assert count_report_rows(
        facts.fact_sales_untagged(*inputs, REPORTING_CALENDAR)
    ) == [2, 2, 0]


def test_amount_overflow_is_detected_after_rounding(table):
    sales = table(
        "retail_sales",
        {"customer_id": 1, "unit_price": "99999999.9949"},
        {"customer_id": 2, "unit_price": "99999999.9950"},
    )
    overflow_rows = checks.find_fact_overflow(facts.customer_grain(sales))
    assert bag(overflow_rows.select("customer_id", "amount")) == {
        ("2", Decimal(100_000_000)): 1
    }


def test_fact_write_fails_on_amount_overflow(table, target):
    sales = table("retail_sales", {"quantity": 9_999_999_999, "unit_price": "99999999"})
    fact = facts.fact_sales(sales, table("products", {}), table("employees", {}))
    with pytest.raises(PySparkException, match="does not fit"):
        target.store("fact_sales", fact)
    assert not target.published()


SALE_LINES = st.fixed_dictionaries(
    {
        "customer_id": st.integers(1, 3),
        "product_id": st.integers(1, 2),
        "employee_id": st.integers(1, 2),
        "sold_at": st.datetimes(datetime(2022, 1, 1), datetime(2026, 1, 1)),
        "quantity": st.integers(-1000, 1000),
        "unit_price": st.decimals(0, 1000, places=4),
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(SALE_LINES, max_size=30))
def test_fact_reconciles_with_source_lines(spark, lines):
    tables = [
        made_up.table(spark, "retail_sales", *lines),
        made_up.table(spark, "products", {}),
        made_up.table(spark, "employees", {}),
    ]
    for row in reconcile_fact(facts.fact_sales(*tables), *tables).collect():
        max_fact_rows = 3 if row.grain == "customer" else 1
        assert abs(row.residual) <= (
            Decimal("0.005") * max_fact_rows if row.measure == "amount" else 0
        )
