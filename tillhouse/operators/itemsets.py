"""Frequent pair and itemset mining for baskets of any size.

The input has the columns `basket` and `item`, must be deduplicated, and should be materialized
because it is read more than once. All counts are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ordered import top_per_group
from tillhouse.sources.scratch import Workspace, materialize

MAX_NARROW_BASKET_SIZE = 128
# Capping the deferred baskets per item only adds candidate pairs; no frequent pair is lost.
_MAX_DEFERRED_ITEMS = 16
_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    items: DataFrame, min_baskets: int, max_narrow_size: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    `baskets` is the support count, and `lift` is its ratio to that expected for independent items.

    Baskets of up to `max_narrow_size` items generate candidate pairs locally, at a bounded cost
    per item. Wide baskets are pruned by prefix filtering (Chaudhuri et al., 2006): a pair found in
    n baskets occurs in one that is not among the n - 1 widest of either item. Each item's widest
    baskets are therefore deferred and only probed for candidates generated elsewhere, so a very
    large basket generates none. The remaining items of wide baskets are paired in tiles.
    """
    basket_sizes = materialize(items.groupBy("basket").agg(count("*").alias("width")))
    wide_baskets = materialize(basket_sizes.filter(col("width") > max_narrow_size))
    item_counts = _frequent_items(items, min_baskets)
    # An infrequent item cannot be part of a frequent pair.
    items = lookup_join(items, item_counts, "item", "left_semi")
    if wide_baskets.isEmpty():
        pair_counts = _sum_pair_counts(_narrow_basket_pairs(items))
    else:
        pair_counts = _count_with_wide_baskets(
            items, wide_baskets, min_baskets, max_narrow_size
        )

    pairs = materialize(pair_counts.filter(col("baskets") >= min_baskets))
    scored = lookup_join(pairs, item_counts.toDF("item_a", "with_a"), "item_a", "inner")
    scored = lookup_join(
        scored,
        item_counts.toDF("item_b", "with_b"),
        "item_b",
        "inner",
        skewed_like=pairs,
    )
    support_product = col("with_a").cast("double") * col("with_b")
    lift = col("baskets") * float(basket_sizes.count()) / support_product
    return scored.select(*pairs.columns, lift.alias("lift"))


def frequent_sets(
    items: DataFrame, min_baskets: int, max_narrow_size: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return all itemsets found in at least `min_baskets` baskets.

    `members` is the itemset as a sorted array, and `baskets` is its support count.

    Itemsets grow by one item per pass. A basket is represented by a frequent itemset, `prefix`,
    and a `tail` of later items that may extend it; identical rows are merged and weighted. Items
    are ordered by ascending support, so very common items rarely appear in a prefix. Unlike
    FP-growth, no task ever holds all the baskets of one item.

    Baskets of more than `max_narrow_size` items are never collected or expanded in full. Their
    tails hold only the items that form a frequent pair with the prefix, per `frequent_pairs`.
    """
    item_counts = _frequent_items(items, min_baskets)
    itemsets = [item_counts.select(array("item").alias("members"), "baskets")]
    with Workspace(items.sparkSession) as workspace:
        basket_sizes = items.groupBy("basket").agg(count("*").alias("width"))
        wide_baskets = workspace.store(
            basket_sizes.filter(col("width") > max_narrow_size)
        )
        if wide_baskets.isEmpty():
            tails = _narrow_basket_tails(items, item_counts)
        else:
            pairs = workspace.store(
                frequent_pairs(items, min_baskets, max_narrow_size).select(
                    *_PAIR_COLUMNS
                )
            )
            wide_items = workspace.store(
                lookup_join(items, wide_baskets, "basket", "left_semi")
            )
            tails = union_all(
                _narrow_basket_tails(
                    workspace.store(
                        lookup_join(items, wide_baskets, "basket", "left_anti")
                    ),
                    item_counts,
                ),
                _wide_basket_tails(wide_items, pairs, item_counts),
            )
        tails = workspace.store(tails)
        while True:
            level_counts = workspace.keep(
                tails.select("prefix", explode("tail").alias("item"), "baskets")
                .groupBy("prefix", "item")
                .agg(F.sum("baskets").alias("baskets"))
                .filter(col("baskets") >= min_baskets)
            )
            if level_counts.isEmpty():
                return union_all(*itemsets)
            members = sort_array(array_append("prefix", col("item")))
            itemsets.append(level_counts.select(members.alias("members"), "baskets"))
            extensions = level_counts.groupBy("prefix").agg(
                collect_list("item").alias("frequent")
            )
            extended = lookup_join(
                tails.filter(size("tail") > 1), extensions, "prefix", "inner"
            )
            pruned = extended.withColumn("tail", array_intersect("tail", "frequent"))
            previous_tails, tails = tails, workspace.store(_extend_prefixes(pruned))
            workspace.release(previous_tails)


def _collect_items_by_support() -> Column:
    return sort_array(collect_list(struct("baskets", "item")))["item"].alias("tail")


def _narrow_basket_tails(narrow_items: DataFrame, item_counts: DataFrame) -> DataFrame:
    baskets = (
        lookup_join(narrow_items, item_counts, "item", "inner")
        .groupBy("basket")
        .agg(_collect_items_by_support())
    )
    empty_prefix = F.slice("tail", 1, 0).alias("prefix")
    return _extend_prefixes(
        baskets.select(empty_prefix, "tail", lit(1).alias("baskets"))
    )


def _wide_basket_tails(
    wide_items: DataFrame, pairs: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Build each item's tail from later items in its basket that form a frequent pair with it."""
    ranked_pairs = pairs
    for item_col in _PAIR_COLUMNS:
        ranks = item_counts.select(
            col("item").alias(item_col), struct("baskets", "item")
        )
        ranked_pairs = lookup_join(
            ranked_pairs,
            ranks.toDF(item_col, f"{item_col}_rank"),
            item_col,
            "inner",
            pairs,
        )
    rank_cols = [f"{item_col}_rank" for item_col in _PAIR_COLUMNS]
    edges = ranked_pairs.select(
        least(*rank_cols)["item"].alias("item"), greatest(*rank_cols).alias("later")
    )
    probes = lookup_join(wide_items, materialize(edges), "item", "inner").select(
        "basket", array("item").alias("prefix"), "later.*"
    )
    matched = probes.join(wide_items, ["basket", "item"], "left_semi")
    tails = matched.groupBy("basket", "prefix").agg(_collect_items_by_support())
    return tails.select("prefix", "tail", lit(1).alias("baskets"))


def _frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    item_counts = items.groupBy("item").agg(count("*").alias("baskets"))
    return materialize(item_counts.filter(col("baskets") >= min_baskets))


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend each prefix by each item of its tail, keeping the subsequent items as the new tail."""
    return (
        tails.select("*", posexplode("tail").alias("position", "item"))
        .filter(col("position") + 1 < size("tail"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _count_with_wide_baskets(
    items: DataFrame, wide_baskets: DataFrame, min_baskets: int, max_narrow_size: int
) -> DataFrame:
    wide_items = materialize(lookup_join(items, wide_baskets, "basket", "inner"))
    deferred_count = min(min_baskets - 1, _MAX_DEFERRED_ITEMS)
    widest_first = [desc("width"), desc("basket")]
    deferred = materialize(
        top_per_group(wide_items, ["item"], widest_first, deferred_count)
    )
    candidates = union_all(
        _narrow_basket_pairs(lookup_join(items, wide_baskets, "basket", "left_anti")),
        _wide_basket_pairs(
            wide_items.join(deferred, ["basket", "item"], "left_anti"), max_narrow_size
        ),
    )
    pair_counts = materialize(_sum_pair_counts(candidates))
    return _sum_pair_counts(
        union_all(pair_counts, _find_deferred_pairs(pair_counts, deferred, wide_items))
    )


def _narrow_basket_pairs(narrow_items: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("position") + 2, size("items"))
    return (
        narrow_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("position", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"), lit(1).alias("baskets"))
    )


def _wide_basket_pairs(wide_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate the item pairs of wide baskets with a tiled self-join.

    Each basket is hashed into chunks of about `chunk_size` items. Each pair of chunks is a tile,
    processed by a single task.
    """
    chunk_count = ceil(col("width") / chunk_size)
    chunks = wide_items.groupBy(
        "basket",
        chunk_count.alias("chunks"),
        pmod(xxhash64("item"), chunk_count).alias("own"),
    ).agg(collect_list("item").alias("items"))
    chunk_id = col("own")
    row_chunks = chunks.select(
        "basket", chunk_id, explode(sequence(chunk_id, col("chunks") - 1)), "items"
    )
    column_chunks = chunks.select(
        "basket", explode(sequence(lit(0), chunk_id)), chunk_id, "items"
    )
    tile_keys = ["basket", "row", "column"]
    return (
        row_chunks.toDF(*tile_keys, "row_items")
        .join(column_chunks.toDF(*tile_keys, "column_items").hint("merge"), tile_keys)
        .select("row", "column", "column_items", explode("row_items").alias("x"))
        .select("row", "column", "x", explode("column_items").alias("y"))
        .filter((col("row") < col("column")) | (col("x") < col("y")))
        .select(least("x", "y"), greatest("x", "y"), lit(1))
        .toDF(*_PAIR_COLUMNS, "baskets")
    )


def _find_deferred_pairs(
    pairs: DataFrame, deferred: DataFrame, wide_items: DataFrame
) -> DataFrame:
    """Return a row for each basket that contains both items of a pair but was deferred for either.

    An item's deferred baskets are all those above some width threshold. Only the deferred baskets
    of the item with the lower threshold therefore need to be probed for the other item.
    """
    threshold = F.min(struct("width", "basket"))
    deferred_by_item = deferred.groupBy("item").agg(
        struct(threshold, collect_list("basket").alias("baskets"), "item")
    )
    probes = pairs.select(*_PAIR_COLUMNS)
    for item_col in _PAIR_COLUMNS:
        probes = lookup_join(
            probes,
            deferred_by_item.toDF(item_col, f"{item_col}_held"),
            item_col,
            skewed_like=pairs,
        )
    probe_side = least("item_a_held", "item_b_held")
    other_item = when(probe_side["item"] == col("item_a"), col("item_b")).otherwise(
        col("item_a")
    )
    basket = explode(probe_side["baskets"]).alias("basket")
    probes = probes.select(*_PAIR_COLUMNS, basket, other_item.alias("item"))
    matched = lookup_join(
        probes, wide_items.drop("width"), ["basket", "item"], "left_semi"
    )
    return matched.select(*_PAIR_COLUMNS, lit(1).alias("baskets"))
