"""Compare operators with brute-force results on skewed data (one key has a third of the rows)."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, product
from math import ceil

import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparison import bag
from tillhouse.operators import chains, components, itemsets, joins, near_text, ordered
from tillhouse.sources.inline import inline_table

pytestmark = pytest.mark.usefixtures("as_if_large")


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(previous_row[j + 1] + 1, current_row[j] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.fixture
def events() -> list[tuple]:
    """Return (key, position, value) rows with a hot key, a null key and many duplicate values."""
    rng = random.Random(1)
    keys = [1] * 10 + [None, *range(2, 21)]
    return [
        (rng.choice(keys), pos, rng.randint(-5, 9))
        for pos in rng.sample(range(5000), 900)
    ]


@pytest.fixture
def frame(spark, events):
    return inline_table(spark, "key bigint, at bigint, value bigint", events)


def group_events(events: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1]):
        groups[event[0]].append(event)
    return list(groups.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [1, 2], ids=["hot key listed", "hot key missing"])
def test_salted_lookup_join_matches_plain_join(spark, frame, how, first_key):
    names = inline_table(
        spark, "key int, name string", [(k, f"n{k}") for k in range(first_key, 9)]
    )
    assert bag(joins.lookup_join(frame, names, "key", how)) == bag(
        frame.join(names, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, frame):
    joined = joins.lookup_join(frame, spark.range(30).toDF("key"), "key")
    partition_counts = bag(joined.select("key", spark_partition_id()))
    hot_key_counts = [count for (key, _), count in partition_counts.items() if key == 1]
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_lookup_join_rejects_join_types_incompatible_with_salting(frame):
    with pytest.raises(ValueError):
        joins.lookup_join(frame, frame, "key", "full")


def test_get_latest_rows_spreads_tied_rows_across_partitions(spark, setting):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.shuffle.partitions", "64")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 90_000, numPartitions=6).select(
        key, xxhash64("id"), key.alias("at")
    )
    latest = joins.get_latest_rows(df, ["key"], "at").withColumn(
        "task", spark_partition_id()
    )
    hot_key_counts = Counter(row.task for row in latest.collect() if row.key == 0)
    assert hot_key_counts.total() == 30_000
    assert max(hot_key_counts.values()) <= 10_000


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    frame, events, partitions
):
    df = frame.repartition(partitions)
    numbered = ordered.add_row_numbers(
        df, [desc("value"), "at"], "id", start=10, step=5
    )
    sorted_events = sorted(events, key=lambda event: (-event[2], event[1]))
    assert bag(numbered) == Counter(
        (10 + 5 * n, *event) for n, event in enumerate(sorted_events)
    )


def test_running_sums(frame, events):
    assert bag(ordered.running_sums(frame, ["key"], ["at"], ["value"])) == Counter(
        (*event, running_sum, sum(value for *_, value in group))
        for group in group_events(events)
        for event, running_sum in zip(group, accumulate(value for *_, value in group))
    )


def test_running_max(frame, events):
    assert bag(ordered.running_max(frame, ["key"], ["at"], "value", "most")) == Counter(
        (*event, running_max)
        for group in group_events(events)
        for event, running_max in zip(
            group, accumulate((value for *_, value in group), max)
        )
    )


def test_previous_values(frame, events):
    result = ordered.add_previous_values(frame, ["key"], ["at"], "previous")
    assert bag(result.select("at", "previous.at")) == Counter(
        (event[1], previous and previous[1])
        for group in group_events(events)
        for event, previous in zip(group, [None, *group])
    )


def test_exact_quantiles(frame, events):
    quantiles = {"fifth": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = Counter()
    for group in group_events(events):
        values = sorted(value for *_, value in group)
        expected[
            group[0][0],
            *(values[ceil(q * len(values)) - 1] for q in quantiles.values()),
        ] += 1
    assert bag(ordered.exact_quantiles(frame, ["key"], "value", quantiles)) == expected


def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, events):
    rows = [(key or 0, pos // 250, pos) for key, pos, _ in events[:600]] * 2
    history = [(key or 0, pos // 250, pos, value) for key, pos, value in events[600:]]
    joined = ordered.as_of_join(
        inline_table(spark, "key bigint, day bigint, id bigint", rows),
        inline_table(
            spark, "key bigint, since bigint, entry bigint, value bigint", history
        ),
        ["key"],
        "day",
        ["since", "entry"],
        "match",
    )
    assert bag(joined) == Counter(
        (
            *row,
            max(
                (h[1:] for h in history if h[0] == row[0] and h[1] <= row[1]),
                default=None,
            ),
        )
        for row in rows
    )


def test_top_per_group_rejects_limit_that_would_shuffle_entire_groups(frame):
    with pytest.raises(ValueError):
        ordered.top_per_group(frame, ["key"], ["at"], 1_000_000)


@pytest.fixture
def parents() -> dict[int, int | None]:
    """Map shuffled ids to parents: a long chain, a long cycle with a tail, a star, random edges."""
    rng = random.Random(2)
    edges = {0: None, 39: 70, 70: 40, 80: 80, 81: 999}
    edges = (
        {node: node - 1 for node in range(1, 39)}
        | {n: n + 1 for n in range(40, 70)}
        | edges
    )
    edges |= {node: node - 1 for node in range(71, 80)}
    edges |= {
        node: rng.choice([20, *rng.sample(range(150), 2)]) for node in range(82, 150)
    }
    shuffled_ids = dict(enumerate(rng.sample(range(500), 150)))
    return {
        shuffled_ids[node]: shuffled_ids.get(parent, parent)
        for node, parent in edges.items()
    }


def get_ancestor_chain(node: int, parents: dict) -> list[int]:
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_find_roots(spark, parents):
    def get_expected_root(node: int) -> tuple:
        *path, root = get_ancestor_chain(node, parents)
        if parents[root] in parents:
            return node, None, None, None
        return node, root, len(path), parents[root] is not None

    edges = inline_table(spark, "node bigint, parent bigint", parents.items())
    assert bag(chains.find_roots(edges)) == Counter(map(get_expected_root, parents))


def test_sum_subtrees_counts_each_node_once(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents), node + 1))
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    edges = inline_table(spark, "node bigint, parent bigint, weight bigint", rows)
    assert bag(chains.sum_subtrees(edges, ["weight"])) == Counter(expected.items())


def test_connected_components(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    members = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = members[src] | members[dst]
        members.update(dict.fromkeys(merged, merged))
    result = components.connected_components(
        inline_table(spark, "a bigint, b bigint", edges * 2)
    )
    assert bag(result) == Counter(
        (n, min(group)) for n, group in members.items() if n > min(group)
    )


@pytest.mark.parametrize("most_gaps", [3, near_text.MAX_GAPS])
def test_join_within_one_edit_matches_brute_force(spark, most_gaps):
    texts = [
        "".join(word) for size in range(1, 5) for word in product("a1:😀", repeat=size)
    ]
    left = inline_table(spark, "text string", [(text,) for text in texts[::3]])
    right = inline_table(
        spark, "text string, other string", [(t, t) for t in texts[::2]]
    )
    pairs = [(a, b, edit_distance(a, b)) for a in texts[::3] for b in texts[::2]]
    result = near_text.join_within_one_edit(left, right, "text", most_gaps)
    assert bag(result) == Counter(pair for pair in pairs if pair[2] <= 1)


def test_join_within_one_edit_compares_long_strings_in_full(spark):
    text = "".join(random.Random(5).choices("abc", k=100_000))
    variants = [
        text,
        text + "x",
        text[:70_001] + text[70_002:],
        text[:-1] + "x",
        text[:-2] + "xx",
    ]
    left = inline_table(spark, "text string", [(text,)])
    right = inline_table(spark, "other bigint, text string", enumerate(variants))
    result = near_text.join_within_one_edit(left, right, "text")
    assert sorted(bag(result.select("other", "edits"))) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


@pytest.fixture
def baskets() -> list[list[int]]:
    rng = random.Random(3)
    sizes = [40, 25, 25, 12, 12, 12, 9, 7, *[1, 2, 3, 4] * 25]
    bundles = [[2, 3, 5, 10, 11]] * 3 + [[2, 3, 10, 11]] * 2
    return [
        sorted(rng.sample(range(max(size + 3, 20)), size)) for size in sizes
    ] + bundles


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return inline_table(spark, "basket bigint, item bigint", rows)


@pytest.mark.parametrize(("min_baskets", "narrow"), [(3, 100), (3, 4), (1, 4), (5, 10)])
def test_frequent_pairs(spark, baskets, min_baskets, narrow):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    result = itemsets.frequent_pairs(
        create_basket_items_df(spark, baskets), min_baskets, narrow
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    assert bag(result) == Counter(
        (
            a,
            b,
            pair_count,
            pair_count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= min_baskets
    )


def test_large_baskets_are_counted_without_exploding_into_pairs(spark):
    basket_ids = array(lit(-1), lit(-2), col("id") + 1)
    skewed_items = spark.range(100_000).select(explode(basket_ids), "id")
    items = create_basket_items_df(spark, [[5, 7]]).union(skewed_items)
    assert bag(itemsets.frequent_pairs(items, 3).drop("lift")) == {(5, 7, 3): 1}


def test_frequent_sets(spark, baskets):
    expected, level = {}, [()]
    while level:
        candidates = [
            (*base, item)
            for base in level
            for item in range(max(base, default=-1) + 1, 43)
        ]
        support = {
            itemset: sum(set(itemset) <= set(b) for b in baskets)
            for itemset in candidates
        }
        level = [itemset for itemset in candidates if support[itemset] >= 6]
        expected |= {itemset: support[itemset] for itemset in level}
    result = itemsets.frequent_sets(create_basket_items_df(spark, baskets), 6).collect()
    assert max(map(len, expected)) >= 4
    assert sorted((tuple(itemset), n) for itemset, n in result) == sorted(
        expected.items()
    )
