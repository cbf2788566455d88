"""Product recommendations based on the purchases of customers with similar preferences.

Customers are clustered by purchase history, and all products in each cluster are ranked. There is
no customer-product cross join and no self-join of a customer's products, so the cost scales only
with the number of purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_sums, top_per_group
from tillhouse.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
_CANDIDATE_LIST_KEYS = ["fallback", "taste"]
_PAGE_LENGTH = 32


def recommend(sales: DataFrame, top_k: int = 10, num_iterations: int = 1) -> DataFrame:
    """Recommend `top_k` unpurchased products per buyer, ranked by `place` (1 is best).

    Products are ranked by buyer count in the customer's cluster, falling back to overall buyer
    count. Fewer than `top_k` are returned only if the customer has bought all the others.
    """
    purchases = materialize(
        sales.filter(col("quantity") > 0).groupBy(*_CUSTOMER_PRODUCT_KEYS).count()
    )
    clusters = cluster_by_preference(purchases, num_iterations)
    # With n products purchased, the first n + `top_k` of a list include at least `top_k` new ones.
    required_pages = clusters.select(
        "customer_id", inline(_candidate_lists()), (col("owned") + top_k).alias("reach")
    ).withColumn("page", explode(sequence(lit(0), _page_index("reach"))))
    candidates = (
        lookup_join(
            required_pages,
            _rank_candidate_pages(purchases, clusters),
            [*_CANDIDATE_LIST_KEYS, "page"],
            "inner",
        )
        .select("customer_id", "fallback", "reach", inline("entries"))
        .filter(col("rank") <= col("reach"))
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.min(when(~col("fallback"), col("rank"))).alias("rank_in_group"),
            F.min("rank").alias("rank"),
        )
        .join(purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti")
    )
    sort_order = [asc_nulls_last("rank_in_group"), "rank"]
    top_candidates = top_per_group(candidates, ["customer_id"], sort_order, top_k)
    return top_candidates.select("customer_id", "place", "product_id")


def backtest(sales: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Generate recommendations from sales before `cutoff` and flag hits in `bought_later`."""
    before_cutoff = day_of("sold_at") < cutoff
    holdout = (
        sales.filter(~before_cutoff & (col("quantity") > 0))
        .select(*_CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )
    recommendations = recommend(sales.filter(before_cutoff), top_k)
    return recommendations.join(
        holdout.withColumn("bought", lit(True)), _CUSTOMER_PRODUCT_KEYS, "left"
    ).select(*recommendations.columns, isnotnull("bought").alias("bought_later"))


def cluster_by_preference(purchases: DataFrame, num_iterations: int) -> DataFrame:
    """Return each customer's cluster label (`taste`) and distinct product count (`owned`).

    Runs bipartite label propagation (Barber and Clark, 2009) on (customer, product, count) rows.
    Customers are initially labelled with their most purchased product. Each iteration propagates
    labels from customers to products and back.
    """
    edge_count = purchases.count()
    initial_label = F.max(struct("count", "product_id"))["product_id"].alias("taste")
    customer_labels = materialize(
        purchases.groupBy("customer_id").agg(initial_label, count("*").alias("owned"))
    )
    for _ in range(num_iterations):
        product_labels = _propagate_labels(
            purchases, customer_labels, "customer_id", "product_id", edge_count
        )
        customer_labels = _propagate_labels(
            purchases, product_labels, "product_id", "customer_id", edge_count
        )
    return customer_labels


def _candidate_lists() -> Column:
    """Return keys for the cluster and global lists a customer contributes to and draws from."""
    return array(
        struct(lit(False).alias("fallback"), col("taste")),
        struct(lit(True).alias("fallback"), lit(0).cast("bigint").alias("taste")),
    )


def _page_index(rank_column: str) -> Column:
    return floor(col(rank_column) / _PAGE_LENGTH)


def _rank_candidate_pages(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rank each list's products by buyer count and paginate them as (rank, product) entries."""
    buyer_counts = (
        lookup_join(purchases, clusters, "customer_id", "inner")
        .select(inline(_candidate_lists()), "product_id")
        .groupBy(*_CANDIDATE_LIST_KEYS, "product_id")
        .agg(count("*").alias("buyers"), lit(1).alias("products"))
    )
    return materialize(
        running_sums(
            buyer_counts,
            _CANDIDATE_LIST_KEYS,
            [desc("buyers"), "product_id"],
            ["products"],
        )
        .withColumnRenamed("products_so_far", "rank")
        .groupBy(*_CANDIDATE_LIST_KEYS, _page_index("rank").alias("page"))
        .agg(collect_list(struct("rank", "product_id")).alias("entries"))
    )


def _propagate_labels(
    purchases: DataFrame,
    labels: DataFrame,
    source_key: str,
    target_key: str,
    edge_count: int,
) -> DataFrame:
    """Assign each target node the neighbour label whose count most exceeds its expected count."""
    label_shares = labels.groupBy("taste").agg(
        (F.sum("owned") / edge_count).alias("share")
    )
    degrees = purchases.groupBy(target_key).agg(count("*").alias("owned"))
    weighted_labels = lookup_join(labels.drop("owned"), label_shares, "taste", "inner")
    votes = lookup_join(
        purchases.select(*_CUSTOMER_PRODUCT_KEYS), weighted_labels, source_key, "inner"
    ).groupBy(target_key, "taste", "share")
    excess_votes = col("count") - col("owned") * col("share")
    return materialize(
        lookup_join(votes.count(), degrees, target_key, "inner", skewed_like=purchases)
        .groupBy(target_key, "owned")
        .agg(F.max(struct(excess_votes, "taste"))["taste"].alias("taste"))
    )
