"""Tests for MaxScore search against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import bag
from tests.llm.corpus import with_clashing_columns
from tillhouse.llm.search import max_score_search, quantize, top_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    def filter_valid(records):
        return [
            (i, tuple(v))
            for i, v in records
            if i is not None and v is not None and None not in v
        ]

    results = Counter()
    for query_id, query in set(filter_valid(queries)):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid(rows)
            if i != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results.update((query_id, rank, i, -score) for rank, (score, i) in top_k)
    return results


@pytest.mark.parametrize(
    ("low", "high"), [(-1, 2), (-120, 120), (0, 9), (-(2**28), 2**28)]
)
def test_shard_search_returns_exact_top_k_and_breaks_ties_by_lowest_id(low, high):
    rng = np.random.default_rng(high)
    vectors = rng.integers(low, high, (5000, 24)) * (rng.random((5000, 24)) < 0.7)
    vectors[::3] = vectors[0]
    weights = np.vstack([vectors[:40], -vectors[:5], 0 * vectors[:1]])
    ids = np.arange(5000)
    scores, top_ids = max_score_search(weights, ids[:46], vectors.T.copy(), ids, 5)
    all_scores = weights @ vectors.T
    all_scores[ids[:46], ids[:46]] = -(2**62)
    expected = np.argsort(-all_scores, axis=1, kind="stable")[:, :5]
    assert (top_ids == expected).all() and (
        scores == np.take_along_axis(all_scores, expected, 1)
    ).all()


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-3, 3) for _ in range(6)]) for n in range(300)]
    rows += rows[:20] + [(0, [9] * 6), (None, [9] * 6), (400, None), (410, [9, None])]
    rows += [(420, []), (430, [2] * 500)]
    queries = [row for row in rows if not (row[0] or 0) % 10]
    dfs = [
        with_clashing_columns(spark.createDataFrame(data, SCHEMA))
        for data in (queries, rows)
    ]
    result_df = top_inner_products(*dfs, k=5, shard_rows=70, block_queries=16)
    assert bag(result_df) == brute_force_top_k(queries, rows, 5)


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    rows = [(1, [1]), (2, [-1])]
    for queries, candidates in (rows, rows), (rows, []), ([], rows):
        dfs = [spark.createDataFrame(data, SCHEMA) for data in (queries, candidates)]
        assert bag(top_inner_products(*dfs, k=5)) == brute_force_top_k(
            queries, candidates, 5
        )


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(values,)], "v array<float>")
    assert df.select(quantize(col("v"), 256)).first()[0] == [128, -1, None, None, None]


def test_raises_when_score_overflows_int64():
    large_vectors = np.array([[2**40]])
    with pytest.raises(OverflowError):
        max_score_search(large_vectors, np.array([0]), large_vectors, np.array([1]), 1)
