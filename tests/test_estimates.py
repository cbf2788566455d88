"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from tests.comparison import create_duckdb_connection
from tillhouse.analytics import estimates, queries


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_best_sellers(actual, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    estimated_counts = {row.product_id: row.estimated_lines for row in actual}
    assert len(estimated_counts) == len(actual)
    assert {row.total_lines for row in actual} == {total}
    assert {
        product for product, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for product, count in estimated_counts.items():
        assert exact_counts[product] >= 0.001 * total
        assert abs(count - exact_counts[product]) <= 0.0005 * total


def test_best_sellers(spark, folder):
    exact = create_duckdb_connection(folder).sql(
        "SELECT product_id, count(*) FROM retail_sales GROUP BY ALL"
    )
    actual = queries.approx_best_sellers(spark, folder).collect()
    assert_best_sellers(actual, dict(exact.fetchall()))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    line_id = col("id")
    product = when(line_id % 10 == 0, floor(sqrt(line_id / 10 % 4000))).otherwise(
        line_id + 100
    )
    sales = spark.range(0, 400_000, numPartitions=4).select(product.alias("product_id"))
    exact = sales.groupBy("product_id").count().toArrow().to_pydict()
    actual = estimates.best_sellers(sales).collect()
    assert len(actual) > 10
    assert_best_sellers(
        actual, dict(zip(exact["product_id"], exact["count"], strict=True))
    )


def test_distinct_customers(spark, folder):
    exact = create_duckdb_connection(folder).sql(
        """SELECT ['month', 'year', NULL, 'all'][1 + grouping(y, m)], category_id, y, m,
                  count(DISTINCT customer_id)
           FROM (SELECT *, year(sold_at) AS y, month(sold_at) AS m FROM retail_sales)
           JOIN products USING (product_id)
           GROUP BY category_id, ROLLUP (y, m)"""
    )
    expected = {row[:4]: row[4] for row in exact.fetchall()}
    actual = {
        row[:4]: row[4]
        for row in queries.approx_distinct_customers(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_line_value_quantiles(spark, folder):
    exact = create_duckdb_connection(folder).sql(
        """SELECT category_id, year(sold_at), list_sort(list(quantity * unit_price))
           FROM retail_sales JOIN products USING (product_id) GROUP BY ALL"""
    )
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    actual = queries.approx_line_value_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row[:2]]
        assert row.line_count == len(values)
        assert values[0] <= row.p50 <= row.p90 <= row.p99 <= values[-1]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_quantiles_preserve_values_exceeding_double_precision(table):
    lines = [
        {"quantity": 7891234567 + offset, "unit_price": "1234.5679"}
        for offset in [-1, 1] + [0] * 998
    ]
    sales = table("retail_sales", *lines, {"sold_at": "2023-01-01"})
    result = (
        estimates.line_value_quantiles(sales, table("products", {}))
        .orderBy("year")
        .collect()
    )
    assert [(row.line_count, str(row.p50), str(row.p99)) for row in result] == [
        (1, "1.0000", "1.0000"),
        (1000, "9742264887788.5993", "9742264887788.5993"),
    ]
