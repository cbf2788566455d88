"""Test source mixing and Pfair guarantees, using a sequential scheduler as the reference."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.comparison import bag
from tests.llm.corpus import with_clashing_columns
from tillhouse.llm import pfair
from tillhouse.llm.mixing import (
    mix_sources,
    temperature_scaled_blocks,
    to_integer_shares,
)

SCHEMA = "doc_id long, text string, source string"


def create_source_docs(spark, source_sizes):
    names = [name for name, size in source_sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        [(n, f"text {n}", name) for n, name in enumerate(names)], SCHEMA
    )


def assert_within_one_block(source_order, weights):
    block_counts = Counter()
    for elapsed, source in enumerate(source_order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * elapsed) < 1
            for name, weight in weights.items()
        )


def sequential_schedule(shares, slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = [0] * len(shares)
    for slot in range(slots):
        next_blocks = [
            (
                ceil((block_counts[n] + 1) / weight),
                n,
                block_counts[n],
                floor(block_counts[n] / weight),
            )
            for n, weight in enumerate(weights)
        ]
        deadline, source, block, release = min(
            candidate for candidate in next_blocks if candidate[-1] <= slot
        )
        block_counts[source] += 1
        yield slot, min(deadline, 2**63 - 1), source, block, release


def assert_fair_schedule(spark, shares, slots, stretch_slots):
    schedule = sorted(
        pfair.pfair_schedule(spark, shares, slots, stretch_slots).collect()
    )
    assert schedule == list(sequential_schedule(shares, slots))
    weights = {n: Fraction(share, sum(shares)) for n, share in enumerate(shares)}
    assert_within_one_block([row.source for row in schedule], weights)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=7),
    st.integers(0, 50),
    st.integers(1, 8),
)
def test_partitioned_schedule_matches_sequential_with_bounded_lag(
    spark, shares, extra_slots, num_partitions
):
    slots = sum(shares) + extra_slots
    assert_fair_schedule(spark, shares, slots, ceil(slots / num_partitions))


@pytest.mark.parametrize(
    "shares", [[900, 70, 3, 1, 1, 2], [1] * 90, [10**30 + 7, 3 * 10**29, 1]]
)
def test_block_windows_can_span_many_partitions(spark, shares):
    assert_fair_schedule(spark, shares, slots=600, stretch_slots=25)


def test_partition_size_grows_to_limit_cross_partition_blocks(spark, monkeypatch):
    monkeypatch.setattr(pfair, "MOST_STRADDLING", 12)
    assert pfair.pfair_schedule(spark, [17, 5, 2], 500, 1).rdd.getNumPartitions() == 4
    assert_fair_schedule(spark, [17, 5, 2], slots=500, stretch_slots=1)


def test_weights_are_never_rounded():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([Fraction(1, 3), 2]) == [1, 6]
    assert to_integer_shares([1e-9, 1, 3]) == [1, 10**9, 3 * 10**9]


def test_long_stream_has_exact_block_count_per_source(spark):
    block_counts = {"web": 200_003, "code": 50_001, "rare": 6}
    source_col = (
        when(col("id") < 6, "rare").when(col("id") < 60_000, "code").otherwise("web")
    )
    docs_df = spark.range(300_000).select(
        col("id").alias("doc_id"), source_col.alias("source")
    )
    mixed_df = mix_sources(
        docs_df, block_counts, 1, sum(block_counts.values()), shuffle_by=["doc_id"]
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == block_counts


def test_duplicate_rows_get_distinct_positions(spark, as_if_large):
    docs_df = spark.createDataFrame([(1, "same", "a")] * 500, SCHEMA)
    assert [row.position for row in mix_sources(docs_df, {"a": 1}).collect()] == list(
        range(500)
    )


def test_stream_follows_weights_until_a_source_is_exhausted(spark, as_if_large):
    docs_df = create_source_docs(
        spark, {"web": 600, "code": 90, None: 200, "unwanted": 10}
    )
    weights = {"web": Fraction(1, 2), "code": Fraction(3, 10), None: Fraction(1, 5)}
    stream = mix_sources(
        docs_df, weights | {"absent": 5, "unwanted": 0}, block_rows=3
    ).collect()
    assert [row.position for row in stream] == list(range(len(stream)))
    assert Counter(row.source for row in stream) == {"web": 153, "code": 90, None: 60}
    assert len({row.doc_id for row in stream}) == len(stream)
    assert all(row.release <= row.slot < row.deadline for row in stream)
    assert_within_one_block([row.source for row in stream[::3]], weights)
    assert (
        mix_sources(docs_df.repartition(5), weights, block_rows=3).collect() == stream
    )


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    docs_df = create_source_docs(spark, {"web": 100, "books": 4})
    stream = mix_sources(
        docs_df, {"web": 1, "books": 1}, block_rows=1, slots=40, epochs=3
    ).collect()
    assert Counter((row.source, row.epoch) for row in stream) == {
        ("web", 0): 20,
        **{("books", epoch): 4 for epoch in range(3)},
    }


def test_temperature_scaling_downsamples_only_sources_above_mean_size(spark):
    docs_df = create_source_docs(spark, {"a": 400, "b": 40, "c": 40, "d": 19, None: 1})
    assert temperature_scaled_blocks(docs_df) == {
        "a": 50,
        "b": 10,
        "c": 10,
        "d": 5,
        None: 1,
    }


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 300_000, None)]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert bag(mix_sources(docs_df, {"a": 1, None: 1}, with_schedule=False)) == bag(
        docs_df
    )
    assert bag(mix_sources(docs_df, {"a": 1, None: 1}).select("slot")) == {
        (0,): 2,
        (1,): 2,
    }


def test_handles_empty_input(spark):
    docs_df = create_source_docs(spark, {})
    assert mix_sources(docs_df, temperature_scaled_blocks(docs_df)).collect() == []
