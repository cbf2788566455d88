"""Query tests with hand-calculated results, covering error-prone ties and boundary conditions.

In input tables and expected results, `;` separates rows and `-` represents null.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests import made_up
from tillhouse.catalog import QUERIES


def rows(columns: str, text: str) -> list[dict]:
    def parse_value(token: str) -> int | str | None:
        return (
            None
            if token == "-"
            else int(token) if token.lstrip("-").isdigit() else token
        )

    parsed_rows = [map(parse_value, row.split()) for row in text.split(";")]
    return [dict(zip(columns.split(), row, strict=True)) for row in parsed_rows]


def written(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="minutes")
    return (
        "-"
        if value is None
        else f"{value:.4g}" if isinstance(value, float) else str(value)
    )


def make_basket_rows(*baskets: str) -> list[dict]:
    return [
        {"customer_id": customer_id, "product_id": int(product_id)}
        for customer_id, product_ids in enumerate(baskets)
        for product_id in product_ids.split()
    ]


OFFICES = rows(
    "store_id head_office_id", "1 -; 2 1; 3 2; 4 99; 5 4; 6 7; 7 6; 8 7; 9 9"
)

CASES = {
    "product_fifo_cost": (
        "1 2024-01-01 3 3 7.00; 1 2024-02-01 -2 -2 -6.00; 1 2024-04-01 9 3 11.00",
        dict(
            purchases=rows(
                "purchase_id bought_at quantity unit_cost",
                "2 2024-03-01 2 5; 1 2024-03-01 2 1; 3 2023-01-01 -4 9; 4 - 4 9",
            ),
            retail_sales=rows(
                "sold_at quantity", "2024-01-31 3; 2024-02-01 -2; 2024-04-09 9"
            ),
        ),
    ),
    "product_gross_margin": (
        "1 2 1 20.01 7.00 13.01; 2 0 1 0.00 0.00 0.00",
        dict(
            purchases=rows(
                "purchase_id supplier_id bought_at unit_cost",
                "1 9 2024-03-01T12:00 1; 2 1 2024-03-01T12:00 2; 2 2 2024-03-01T12:00 3;"
                "3 1 2024-03-02 4; 4 1 2024-03-03 -",
            ),
            retail_sales=rows(
                "product_id sold_at unit_price",
                "1 2024-03-01T11:59 10; 1 2024-03-01T12:00 10.0025; 1 2024-03-04 10.0025;"
                "2 2024-03-04 10",
            ),
        ),
    ),
    "returns_matching": (
        "4 1 1 1 2 3.0000 0; 5 1 1 1 3 4.0000 1; 6 1 1 1 - - -",
        dict(
            retail_sales=rows(
                "sale_id employee_id sold_at quantity unit_price",
                "1 9 2024-03-01 1 1; 2 1 2024-03-01 1 2; 2 2 2024-03-01 1 3; 9 1 2024-03-01 0 9;"
                "3 1 2024-03-01T23:59 1 4; 4 1 2024-03-01 -1 1; 5 1 2024-03-02 -1 1;"
                "6 1 2024-02-29 -1 1",
            )
        ),
    ),
    "product_abc_classes": (
        "1 80.00 1 A; 2 15.00 2 B; 3 2.50 3 C; 4 2.50 4 C; 5 0.00 5 none; 6 -9.00 6 none",
        dict(
            products=rows("product_id", "1; 2; 3; 4; 5; 6"),
            retail_sales=rows(
                "product_id unit_price", "1 80; 2 15; 4 2.5; 3 2.495; 6 -9; 7 500"
            ),
        ),
    ),
    "customer_recency_frequency_value": (
        "1 0 1 2.00 4 1 1; 2 14 2 2.00 1 4 1; 3 14 1 9.00 1 1 4",
        dict(
            retail_sales=rows(
                "customer_id sold_at unit_price",
                "1 2025-01-15 1; 1 2025-01-15T10:00 1; 2 2025-01-01 1; 2 2024-01-01 1;"
                "3 2025-01-01T23:59 9",
            )
        ),
    ),
    "late_sale_lines": (
        "3 1 1 1 2024-03-04 2024-03-05 1",
        dict(
            retail_sales=rows(
                "sale_id product_id employee_id sold_at",
                "1 1 1 2024-03-05T18:00; 1 2 1 2024-03-01; 2 1 1 2024-03-05;"
                "3 1 1 2024-03-04T23:59; 4 1 2 2024-01-01",
            )
        ),
    ),
    "top_customers": (
        "1 1 Buyer 5.00; 2 9 Former 5.00; 3 10 - 5.00",
        dict(
            legacy_customers=rows("customer_id customer_name", "1 Old; 9 Former"),
            retail_sales=rows("customer_id unit_price", "10 5.004; 9 5; 1 4.995"),
        ),
    ),
    "top_customers_per_month": (
        "; ".join(f"2024-03-01 {n} {n} 1.00" for n in range(1, 11))
        + "; 2024-04-01 1 11 -1.00",
        dict(
            retail_sales=[{"customer_id": n} for n in range(1, 12)]
            + rows("customer_id sold_at quantity", "11 2024-04-01 -1")
        ),
    ),
    "customer_cumulative_spend": (
        "1 2024-01-01 1.01 1.01; 1 2024-03-01 1.01 2.01",
        dict(
            retail_sales=rows(
                "sold_at unit_price", "2024-01-31T23:59 1.005; 2024-03-01 1.005"
            )
        ),
    ),
    "customer_leaders_by_period": (
        "week 2024-02-26 1 1 5.00 5.00; week 2024-03-04 1 1 0.00 5.00;"
        "week 2024-03-04 2 2 5.00 5.00;"
        + ";".join(
            f"{period} {n} {n} 5.00 5.00"
            for period in ("month 2024-03-01", "quarter 2024-01-01", "year 2024-01-01")
            for n in (1, 2)
        ),
        dict(
            retail_sales=rows(
                "customer_id sold_at unit_price", "1 2024-03-03 5; 2 2024-03-04 5"
            )
        ),
    ),
    "customer_cohort_retention": (
        "2023-12-01 0 2 2 1; 2023-12-01 2 1 2 0.5; 2024-02-01 0 1 1 1",
        dict(
            retail_sales=rows(
                "customer_id sold_at",
                "1 2024-02-01; 1 2024-02-29; 1 2023-12-31; 2 2023-12-01; 3 2024-02-01",
            )
        ),
    ),
    "product_hierarchy_rollup": (
        "product 1 1 1 1 1.01; product 1 1 2 1 1.01; category 1 1 - 2 2.02; type 1 - - 2 2.02;"
        "all - - - 2 2.02",
        dict(
            categories=rows("category_id", "1; 9"),
            products=rows("product_id category_id", "1 1; 2 1; 3 9; 4 2"),
            retail_sales=rows(
                "product_id unit_price", "1 1.005; 2 1.005; 3 7; 4 7; 5 7"
            ),
        ),
    ),
    "category_month_growth": (
        "1 2023-02-01 2.00 - -; 1 2023-12-01 4.00 - -; 1 2024-01-01 0.00 0 -; 1 2024-02-01 6.00 - 3",
        dict(
            retail_sales=rows(
                "sold_at unit_price",
                "2023-02-28 2; 2023-12-01 4; 2024-01-01 0.004; 2024-02-29 6",
            )
        ),
    ),
    "sales_cube": (
        "0 - 1 2024 1 1 1.00; 1 - 1 - 1 1 1.00; 2 - - 2024 1 1 1.00; 3 - - - 1 1 1.00;"
        "4 - 1 2024 1 1 1.00; 5 - 1 - 1 1 1.00; 6 - - 2024 1 1 1.00; 7 - - - 1 1 1.00",
        dict(retail_sales=rows("product_id", "99")),
    ),
    "visits_time_rollup": (
        "day 1 2024 3 1 2; day 1 2024 4 1 1; month 1 2024 3 - 2; month 1 2024 4 - 1;"
        "year 1 2024 - - 3; store 1 - - - 3; all - - - - 3",
        dict(
            retail_sales=rows(
                "employee_id sold_at quantity",
                "1 2024-03-01 7; 1 2024-03-01T23:59 -1; 1 2024-04-01 1; 99 2024-04-01 1",
            )
        ),
    ),
    "store_moving_visits": (
        "1 2023-01-01 0 1 2; 1 2023-01-02 1 1 2; 1 2023-01-03 0 1 2",
        dict(
            retail_sales=rows(
                "sold_at", "2022-12-04; 2022-12-05; 2022-12-26; 2023-01-02"
            )
        ),
        "calendar_date < '2023-01-04'",
    ),
    "location_hierarchy_rollup": (
        "store AA 1 1 1 1 1.01; store AA 1 2 1 1 1.01; city AA 1 - 2 1 2.01;"
        "state AA - - 2 1 2.01; all - - - 2 1 2.01",
        dict(
            addresses=rows("address_id state_code", "1 AA; 2 aa"),
            stores=rows("store_id address_id", "1 1; 2 1; 3 2"),
            employees=rows("employee_id store_id", "1 1; 2 2; 3 3"),
            retail_sales=rows("employee_id unit_price", "1 1.005; 2 1.005; 3 7"),
        ),
    ),
    "employee_rank_in_store": (
        "1 2024 1 2.00 1 0.6667; 1 2024 2 2.00 1 0.6667; 1 2024 3 -1.00 3 -0.3333; 2 2024 4 0.00 1 -",
        dict(
            employees=rows("employee_id store_id", "1 1; 2 1; 3 1; 4 2"),
            retail_sales=rows("employee_id unit_price", "1 2; 2 2.004; 3 -1; 4 0; 5 9"),
        ),
    ),
    "store_head_office_roots": (
        "1 1 0 complete; 2 1 1 complete; 3 1 2 complete; 4 4 0 broken; 5 4 1 broken;"
        "6 - - loop; 7 - - loop; 8 - - loop; 9 - - loop",
        dict(stores=OFFICES),
    ),
    "head_office_rollup": (
        "1 3 1 1.00; 2 2 1 1.00; 3 1 1 1.00; 4 2 0 0.00; 5 1 0 0.00;"
        "6 3 1 2.00; 7 3 1 2.00; 8 1 0 0.00; 9 1 0 0.00",
        dict(
            stores=OFFICES,
            employees=rows("employee_id store_id", "1 3; 2 6; 3 99"),
            retail_sales=rows("employee_id unit_price", "1 1; 2 2; 3 4"),
        ),
    ),
    "product_stock_balance": (
        "1 2024-01-01 10 7 3 -2; 1 2024-03-01 0 -1 4 4",
        dict(
            purchases=rows(
                "bought_at quantity", "2024-01-02T18:00 10; - 50; 2024-02-01 -"
            ),
            retail_sales=rows(
                "sold_at quantity", "2024-01-01 2; 2024-01-02 5; 2024-03-09 -1"
            ),
        ),
    ),
    "products_bought_together": (
        "1 2 3 1.25",
        dict(
            retail_sales=make_basket_rows("1 2 2", "1 2 3", "1 2 3", "1", "4")
            + rows("customer_id product_id quantity", "0 3 -1")
        ),
    ),
    "frequent_product_sets": (
        "9 1 10; 10 1 11; 9,10 2 10",
        dict(retail_sales=make_basket_rows(*["10 9 3"] * 9, "9 10", "10")),
    ),
    "repeated_sale_lines": (
        "1 1 1 2024-03-01T00:00 -2 1.0000 3 2 -4.0000",
        dict(
            retail_sales=rows(
                "sold_at quantity",
                "2024-03-01T00:01 -2; 2024-03-01 -2; 2024-03-01 -2; 2024-03-01 -2",
            )
        ),
    ),
    "sales_outside_employment": (
        "1 1 1 1 9.00",
        dict(
            employees=rows("hired_at dismissed_at", "2024-03-02T12:00 2024-03-03"),
            retail_sales=rows(
                "sold_at unit_price",
                "2024-03-01T23:59 1; 2024-03-02 2; 2024-03-03T23:59 4; 2024-03-04 8",
            ),
        ),
    ),
    "swapped_day_month": (
        "1 30/11/2024 - 2024-11-30; 2 12/11/2024 2024-12-11 2024-11-12",
        dict(
            sale_feed=rows(
                "sold_on", "30/11/2024; 12/11/2024; 12/1/2024; 13/12/2024; 30/2/2024"
            )
        ),
    ),
    "price_outliers": (
        "1 1 1 1 0.9999 3.0000; 6 1 1 1 9.0001 3.0000",
        dict(retail_sales=rows("unit_price", "0.9999; 1; 3; 4; 9; 9.0001")),
    ),
    "employee_commissions": (
        "1 2024-03-01 - - 1 10.00 0.00; 1 2024-03-01 1 Clerk 1 10.10 0.51; 1 2024-03-01 4 - 1 -10.00 -2.00",
        dict(
            employee_roles=rows(
                "role_id promoted_at commission_rate",
                "2 2024-03-02 0.5; 1 2024-03-02T18:00 0.05; 3 2024-03-09 0.1; 4 2024-03-09 0.2",
            ),
            retail_sales=rows(
                "sold_at unit_price", "2024-03-01 10; 2024-03-02 10.1; 2024-03-09 -10"
            ),
        ),
    ),
    "list_price_discounts": (
        "1 2024-03-01 2.00 3 1 7.00 0.01; 2 2024-03-01 - 1 - 1.00 -",
        dict(
            product_items=rows("product_id list_price", "1 0; 1 2; 1 3; 2 -"),
            retail_sales=rows("product_id unit_price", "1 2; 1 1.995; 1 3; 2 1"),
        ),
    ),
    "stock_near_expiry": (
        "1 2 1 2 2025-01-15",
        dict(
            product_items=rows(
                "product_id family expires_at",
                "1 food 2025-01-14T23:59; 1 food 2025-01-15; 1 food 2025-02-14T23:59;"
                "1 food 2025-02-15; 1 apparel 2025-01-01; 2 food 2025-01-01",
            ),
            purchases=rows("bought_at quantity", "2025-01-15T23:59 3; 2025-01-16 9"),
        ),
    ),
    "supplier_price_comparison": (
        "1 - 2 5.00 2 1 1.00; 2 - 2 11.00 1 0 1.00; 3 - 0 0.00 0 0 0.00",
        dict(
            suppliers=rows("supplier_id", "1; 3"),
            purchases=rows(
                "supplier_id bought_at unit_cost",
                "1 2024-01-01 1; 1 2024-01-02 4; 2 2024-01-31 2; 2 2024-02-01 9",
            ),
        ),
    ),
    "check_key_ranges": (
        "dim_employee employee_id 3 -2147483648 2147483648 1 1; fact_sales store_id 2 -2147483649"
        " -2147483649 2 1",
        dict(
            employees=rows(
                "employee_id store_id",
                "-2147483648 1; 2147483647 -2147483649; 2147483648 1",
            ),
            retail_sales=rows("employee_id", "2147483647"),
        ),
        "misfit_rows > 0",
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield futures of their formatted rows."""
    root = tmp_path_factory.mktemp("worked")

    def run_query(name: str) -> list[str]:
        _, tables, *filters = CASES[name]
        extract_dir = made_up.write_extracts(
            root / name, made_up.make_valid_tables(**tables)
        )
        result = QUERIES[name](spark, extract_dir).filter(*filters or ["true"])
        return sorted(" ".join(map(written, row)) for row in result.collect())

    selected = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, request, name):
    expected = sorted(row.strip() for row in CASES[name][0].split(";"))
    assert answers[request.node.name].result() == expected
