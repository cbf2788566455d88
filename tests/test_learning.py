"""Evaluate the models on holdout data against simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import bag, create_duckdb_connection
from tillhouse.learning import (
    demand,
    product_types,
    queries,
    recommendations,
    segments,
    sellers,
)
from tillhouse.learning.queries import HOLDOUT_START
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.sources.extracts import Extracts


def filter_before_holdout(sales):
    return sales.where(col("sold_at").cast("date") < HOLDOUT_START)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def products_per_customer(folder: str, condition: str) -> dict[int, set[int]]:
    query = f"SELECT customer_id, product_id FROM retail_sales WHERE quantity > 0 {condition}"
    purchases = defaultdict(set)
    for customer, product in create_duckdb_connection(folder).sql(query).fetchall():
        purchases[customer].add(product)
    return purchases


def test_segments_are_compact_and_ordered_by_spend(spark, sample_folder):
    result = (
        queries.customer_segments(spark, sample_folder)
        .toPandas()
        .sort_values("customer_id")
    )
    expected = create_duckdb_connection(sample_folder).sql(
        """SELECT DATE '2025-01-15' - max(sold_at)::DATE, ln(1 + count(DISTINCT sold_at::DATE)),
                  ln(1 + greatest(sum(quantity * unit_price), 0))
           FROM retail_sales GROUP BY customer_id ORDER BY customer_id"""
    )
    features = result[list(segments.FEATURES)]
    np.testing.assert_allclose(features, expected.fetchall())

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    squared_errors = squared_distances[np.arange(len(result)), result.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.log_spend.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert squared_errors.sum() <= 0.35 * (scaled**2).to_numpy().sum()


def test_identical_customers_share_one_segment(table):
    sales = table("retail_sales", {"customer_id": 1}, {"customer_id": 2})
    assert bag(segments.segment_customers(sales).select("segment")) == {(0,): 2}


def test_repeat_purchase_beats_baselines_without_data_leakage(spark, sample_folder):
    result = queries.repeat_purchase_model(spark, sample_folder).toPandas()
    result = result.sort_values("customer_id")
    expected = create_duckdb_connection(sample_folder).sql("""SELECT customer_id,
                  DATE '2024-10-01' - (max(sold_at) FILTER (sold_at < '2024-10-01'))::DATE AS days,
                  bool_or(sold_at >= '2024-10-01' AND sold_at < '2025-01-01')
           FROM retail_sales WHERE quantity > 0
           GROUP BY customer_id HAVING days IS NOT NULL ORDER BY customer_id""")
    assert (
        list(result.drop(columns="probability").itertuples(False, None))
        == expected.fetchall()
    )

    labels = result.bought_again
    probabilities = result.probability
    assert probabilities.between(0, 1).all()
    assert area_under_roc(probabilities, labels) > area_under_roc(
        -result.recency_days, labels
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)

    train_df = filter_before_holdout(Extracts(spark, sample_folder)["retail_sales"])
    no_holdout = (
        predict_repeat_purchase(train_df, HOLDOUT_START)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(no_holdout.probability) == list(probabilities)


def test_repeat_purchase_probability_is_half_without_training_labels(table):
    sales = table("retail_sales", {"sold_at": "2024-09-30"})
    assert bag(predict_repeat_purchase(sales, HOLDOUT_START)) == {(1, 1, False, 0.5): 1}


def test_forecast_beats_trailing_mean_without_data_leakage(spark, sample_folder):
    result = queries.category_demand_forecast(spark, sample_folder).collect()
    counts = create_duckdb_connection(sample_folder).sql(
        """SELECT category_id, sold_at::DATE, count(*)
           FROM retail_sales JOIN products USING (product_id) GROUP BY ALL"""
    )
    actuals = Counter(
        {(category, day): count for category, day, count in counts.fetchall()}
    )
    categories = {category for category, day in actuals if day < HOLDOUT_START}
    horizon = [HOLDOUT_START + timedelta(days) for days in range(28)]
    assert {(row.category_id, row.sale_date): row.actual_lines for row in result} == {
        (category, day): actuals[category, day]
        for category in categories
        for day in horizon
    }

    baseline = {
        c: sum(actuals[c, day - timedelta(28)] for day in horizon) / 28
        for c in categories
    }
    error = sum(abs(row.forecast_lines - row.actual_lines) for row in result)
    assert error < sum(
        abs(baseline[row.category_id] - row.actual_lines) for row in result
    )

    tables = Extracts(spark, sample_folder)
    train_df = filter_before_holdout(tables["retail_sales"])
    no_holdout = demand.demand_forecast(
        train_df, tables["products"], HOLDOUT_START
    ).drop("actual_lines")
    assert bag(no_holdout) == Counter((*row[:2], row.forecast_lines) for row in result)


def test_forecast_is_finite_for_short_and_inactive_series(table):
    products = table("products", {"product_id": 1}, {"product_id": 2, "category_id": 2})
    sales = table(
        "retail_sales",
        {"sold_at": "2024-09-30"},
        {"product_id": 2, "sold_at": "2020-01-01"},
    )
    forecast = demand.demand_forecast(sales, products, HOLDOUT_START).toPandas()
    assert len(forecast) == 56
    assert forecast.forecast_lines.between(0, 2).all()


def test_elasticity_is_null_for_constant_prices_regardless_of_partitioning(table):
    products = table(
        "products", *[{"product_id": n, "category_id": n} for n in range(1, 30)]
    )
    sale_lines = [
        {"product_id": product, "unit_price": f"{product}.37", "quantity": 1 + i % 7}
        for product in range(1, 30)
        for i in range(40 + product)
    ]
    result = demand.price_elasticity(
        table("retail_sales", *sale_lines).repartition(5), products
    )
    assert bag(result.select("elasticity")) == {(None,): 29}


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    result = queries.product_recommendations(spark, sample_folder).collect()
    train = products_per_customer(sample_folder, "AND sold_at < '2024-10-01'")
    holdout = products_per_customer(sample_folder, "AND sold_at >= '2024-10-01'")
    assert all(
        row.bought_later == (row.product_id in holdout[row.customer_id])
        for row in result
    )

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular if p not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )
    assert len(result) == 10 * len(train)
    assert sum(row.bought_later for row in result) > 1.5 * baseline_hits


def test_recommends_ten_unpurchased_products_or_all_remaining_per_customer(
    spark, awkward_folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE_LENGTH", 4)
    train = products_per_customer(awkward_folder, "AND sold_at < '2024-10-01'")
    all_products = set().union(*train.values())
    recommended = defaultdict(dict)
    for row in queries.product_recommendations(spark, awkward_folder).collect():
        recommended[row.customer_id][row.product_id] = row.place

    assert set(recommended) <= set(train)
    for customer, purchased in train.items():
        candidates = all_products - purchased
        assert set(recommended[customer]) <= candidates
        assert sorted(recommended[customer].values()) == list(
            range(1, min(10, len(candidates)) + 1)
        )


def test_classifier_learns_product_types_from_names(spark, sample_folder):
    result = queries.product_type_classifier(spark, sample_folder).toPandas()
    labeled = result.dropna()
    assert len(result) == Extracts(spark, sample_folder)["products"].count()
    assert result.predicted_type_id.isin([1, 2, 3]).all()
    baseline_errors = (labeled.type_id != labeled.type_id.mode()[0]).sum()
    assert (labeled.type_id != labeled.predicted_type_id).sum() <= baseline_errors / 2


def test_type_prediction_ignores_own_label_case_and_whitespace(table):
    train_rows = [
        {
            "product_id": 10 + n,
            "category_id": category,
            "product_name": f"{keyword} size{n}",
        }
        for n, (category, keyword) in enumerate(
            [(1, "oats"), (3, "kettle"), (6, "shirt")] * 12
        )
    ]

    names = {1: "singular", 2: "kettle", 3: "  KETTLE ", 4: ""}

    def predict(relabeled_id: int | None = None) -> dict[int, int]:
        test_rows = [
            {
                "product_id": key,
                "category_id": 6 if key == relabeled_id else 1,
                "product_name": name,
            }
            for key, name in names.items()
        ]
        rows = product_types.predict_types(
            table("products", *test_rows, *train_rows)
        ).collect()
        return {row.product_id: row.predicted_type_id for row in rows}

    baseline = predict()
    assert baseline[2] == baseline[3] == 2
    for product in names:
        assert predict(relabeled_id=product)[product] == baseline[product]


@pytest.mark.usefixtures("as_if_large")
def test_audit_ranks_injected_anomalies_above_sellers_of_high_return_products(table):
    rng = random.Random(0)
    anomaly_rates = {
        1: {"returns": 0.3},
        2: {"odd_prices": 0.3},
        3: {"late_entries": 0.3},
    }
    clothing_sellers = range(4, 12)

    def make_sale_line(seller: int, day: int) -> dict:
        rates = anomaly_rates.get(
            seller, {"returns": 0.3} if seller in clothing_sellers else {}
        )
        has_signal = {
            signal: rng.random() < rates.get(signal, 0.02) for signal in sellers.SIGNALS
        }
        return {
            "employee_id": seller,
            "product_id": 2 if seller in clothing_sellers else 1,
            "sold_at": str(
                date(2024, 2, 1) + timedelta(day - 20 * has_signal["late_entries"])
            ),
            "quantity": -1 if has_signal["returns"] else 1,
            "unit_price": "2" if has_signal["odd_prices"] else "10",
        }

    sale_lines = [
        make_sale_line(seller, day) for day in range(100) for seller in range(1, 41)
    ]
    sale_lines.append({"employee_id": 99, "quantity": -1, "unit_price": "10"})
    products = table("products", {"product_id": 1}, {"product_id": 2, "category_id": 6})
    ranking = sellers.rank_sellers_for_audit(
        table("retail_sales", *sale_lines), table("employees", {}), products
    )
    rows = ranking.orderBy("place").collect()

    assert [row.place for row in rows] == list(range(1, 42))
    assert {row.employee_id: row.main_signal for row in rows[:3]} == {
        seller: signal for seller, rates in anomaly_rates.items() for signal in rates
    }
    assert rows[3].audit_score < rows[2].audit_score / 2
    assert sum(row.line_count for row in rows) == len(sale_lines)
