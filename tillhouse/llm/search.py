"""Exact top-k inner product search with MaxScore pruning.

Based on Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Each dimension
is a term, and a shard's values in that dimension are its postings, whose min and max bound the
term's contribution to a score. A query's lowest-bound terms, which together cannot reach its current
k-th best score, are non-essential. Only essential postings are traversed; the rest are probed in
descending order of bound while a row could still enter the top k. Spark merges the per-shard top k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import sizes_to_segment_ids, ranges
from tillhouse.operators.ordered import top_per_group

_NO_SCORE = np.iinfo(np.int64).min
_QUERIES_PER_STEP = 256
_MAX_WINDOW_ROWS = 2048
_MIN_SHARD_ROWS = 1024
# A probe costs far more than a posting traversed in bulk. Cap the non-essential terms' contribution
# at the threshold divided by this value, so that few rows need probing.
_THRESHOLD_DIVISOR = 3


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x). Null and non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` rows, excluding its own id: `query_id`, `rank`, id and `score`.

    Vectors are integer arrays, zero-padded to equal length. Ranks start at 1 and ties go to the
    smaller id. Each task searches about `shard_rows` rows for about `block_queries` queries.

    Rows with a null id, vector or component are dropped. Queries are deduplicated, while duplicate
    corpus rows each get a rank. Other columns are ignored, and the result is empty if either input
    is empty. The job fails if values are large enough that a score could overflow a long.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def select_valid(df: DataFrame) -> DataFrame:
        vectors = df.select(
            col(id_column).cast("long"), col(vector_column).cast("array<long>")
        )
        return vectors.toDF("id", "vector").filter(
            isnotnull("id") & forall("vector", isnotnull)
        )

    def assign_tiles(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket_id = pmod(xxhash64("id", "vector"), lit(num_buckets)).cast("int")
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.select(
            "*", bucket_id.alias(bucket_column), replica_ids.alias(replica_column)
        )

    row_count = corpus.count()
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1, ceil(row_count / shard_rows), min(cores, row_count // _MIN_SHARD_ROWS)
    )
    num_blocks = max(1, ceil(queries.count() / block_queries))

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((4, 0), np.int64)]
        if len(query_block) and len(shard):
            results += _search_tile(query_block, shard.sort_by("id"), k)
        return pa.table(
            list(np.hstack(results)), ["query_id", "variant", "id", "score"]
        )

    distinct_queries = (
        select_valid(queries).distinct().withColumn("variant", xxhash64("vector"))
    )
    shard_top_k = (
        assign_tiles(distinct_queries, "block", num_blocks, "shard", num_shards)
        .groupBy("shard", "block")
        .cogroup(
            assign_tiles(
                select_valid(corpus), "shard", num_shards, "block", num_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(search, "query_id long, variant long, id long, score long")
    )
    ranked = top_per_group(
        shard_top_k, ["query_id", "variant"], [desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _search_tile(
    query_block: pa.Table, shard: pa.Table, k: int
) -> Iterator[np.ndarray]:
    lengths = [
        pc.list_value_length(table["vector"]).to_numpy()
        for table in (query_block, shard)
    ]
    num_terms = max(1, *[sizes.max() for sizes in lengths])

    def to_matrix(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
        values = np.zeros((len(table), num_terms), np.int64)
        indices = sizes_to_segment_ids(sizes), ranges(np.zeros_like(sizes), sizes)
        values[indices] = pc.list_flatten(table["vector"]).to_numpy()
        return values

    weights = to_matrix(query_block, lengths[0])
    postings = to_matrix(shard, lengths[1]).T.copy()
    ids, query_ids, variants = (
        c.to_numpy() for c in (shard["id"], query_block["id"], query_block["variant"])
    )
    for start in range(0, len(query_block), _QUERIES_PER_STEP):
        batch = slice(start, start + _QUERIES_PER_STEP)
        scores, top_rows = max_score_search(
            weights[batch], query_ids[batch], postings, ids, k
        )
        has_score = scores != _NO_SCORE
        query = start + np.nonzero(has_score)[0]
        yield np.stack(
            [
                query_ids[query],
                variants[query],
                ids[top_rows[has_score]],
                scores[has_score],
            ]
        )


def max_score_search(
    weights: np.ndarray,
    query_ids: np.ndarray,
    postings: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` scores and row indices from a term-by-row matrix sorted by id.

    Rows are scanned in growing windows, and the thresholds are raised after each window. A later row
    never has a smaller id, so it must strictly exceed the threshold, which prunes large groups of
    identical vectors.
    """
    extrema = postings.min(axis=1), postings.max(axis=1)
    score_bound = (
        np.abs(weights.astype(float)) @ np.abs(np.array(extrema, float)).max(axis=0)
    ).max()
    if score_bound >= 2**62:
        raise OverflowError("a score could exceed 64 bits")
    # Matrix multiplication is much faster in float64, and exact while all sums stay below 2 ** 53.
    dtype = np.float64 if score_bound < 2**52 else np.int64

    upper_bounds = np.maximum(np.maximum(weights * extrema[0], weights * extrema[1]), 0)
    terms_by_bound = np.argsort(upper_bounds, axis=1)
    term_ranks = np.argsort(terms_by_bound, axis=1)
    cum_bounds = np.pad(np.sort(upper_bounds, axis=1).cumsum(axis=1), ((0, 0), (1, 0)))
    all_queries = np.arange(len(weights))
    scores = np.full((len(weights), k), _NO_SCORE)
    top_rows = np.zeros((len(weights), k), np.int64)

    start = 0
    while start < len(ids):
        stop = start + min(max(start, 2 * k), _MAX_WINDOW_ROWS)
        thresholds = scores[:, -1]
        num_non_essential = (
            cum_bounds[:, 1:] <= thresholds[:, None] // _THRESHOLD_DIVISOR
        ).sum(axis=1)
        essential_weights = np.where(
            term_ranks >= num_non_essential[:, None], weights, 0
        )
        partial_scores = essential_weights.astype(dtype) @ postings[
            :, start:stop
        ].astype(dtype)
        cutoffs = thresholds - cum_bounds[all_queries, num_non_essential]
        query, row = np.nonzero(
            (partial_scores > cutoffs[:, None])
            & (query_ids[:, None] != ids[start:stop])
        )
        score = partial_scores[query, row].astype(np.int64)
        row = row + start
        terms_left = num_non_essential[query]

        active = np.flatnonzero(terms_left)
        while len(active):
            terms_left[active] -= 1
            active_query = query[active]
            term = terms_by_bound[active_query, terms_left[active]]
            score[active] += weights[active_query, term] * postings[term, row[active]]
            competitive = (
                score[active] + cum_bounds[active_query, terms_left[active]]
                > thresholds[active_query]
            )
            active = active[competitive & (terms_left[active] > 0)]

        qualifies = (terms_left == 0) & (score > thresholds[query])
        query = np.append(np.repeat(all_queries, k), query[qualifies])
        score = np.append(scores, score[qualifies])
        row = np.append(top_rows, row[qualifies])
        order = np.lexsort((row, ~score, query))
        top_k = order[
            np.searchsorted(query[order], all_queries)[:, None] + np.arange(k)
        ]
        scores = score[top_k]
        top_rows = row[top_k]
        start = stop
    return scores, top_rows
