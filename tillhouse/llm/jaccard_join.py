"""Cluster near duplicates with an exact Jaccard join on word shingles and adaptive prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles sorted by
ascending frequency, two similar sets share at least one shingle in their prefixes. Extending each
prefix by m - 1 guarantees m shared shingles. m is chosen per text from the estimated candidate
cost, and a pair is verified only if its prefix overlap reaches the smaller of the two m values.

This module builds the prefixes; `prefix_links` joins them.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    monotonically_increasing_id,
    when,
)

from tillhouse.llm.arrays import TokenizedTexts, mix64, sequence_hashes
from tillhouse.llm.columns import alias_by_position
from tillhouse.llm.packing import Columns
from tillhouse.llm.prefix_links import find_linked_components
from tillhouse.llm.shards import (
    SHARD_BYTES,
    KeyFrequencyCounter,
    Shards,
    text_bytes,
    text_digest,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

_SIGNATURE_SCHEMA = (
    "id long, digest binary, size long, shared binary, prefix array<long>, frequencies array<long>,"
    " skipped long, matches int, typicality double"
)
_MAX_MATCHES = 8
# Cost of comparing one shingle during verification, relative to shuffling and joining one posting.
_VERIFICATION_COST = 0.05


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: Fraction = Fraction(3, 4),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the minimum id in its cluster.

    Texts are read in full, split on ASCII whitespace and lowercased (A-Z only). Each becomes a set
    of 64-bit shingle hashes; a text shorter than `shingle_words` is one shingle. Two texts match if
    their Jaccard similarity is at least `threshold`, and clusters are the connected components.

    Null or blank texts match nothing, not even their exact duplicates. Duplicate rows get identical
    results. Each distinct text is represented by its minimum id, and texts with the same
    representative id share a cluster. Rows with a null id are not clustered and get null results.
    Other columns are ignored. Empty input produces empty output.
    """
    clusters_df = _compute_clusters(
        docs, threshold, shingle_words, id_column, text_column, shard_bytes
    )
    return clusters_df.select(col("id").alias(id_column), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: Fraction = Fraction(3, 4),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_near_duplicates` cluster, with all columns.

    Identical rows are deduplicated. Among rows with a null id, one is kept per distinct text.
    """
    clusters_df = _compute_clusters(
        docs, threshold, shingle_words, id_column, text_column, shard_bytes
    )
    duplicates_df = clusters_df.where(col("id") != col("component_id"))
    aliased_columns = alias_by_position(docs.columns)
    keyed_df = docs.select(
        *aliased_columns.values(),
        col(id_column).cast("long").alias("id"),
        text_digest(text_bytes(text_column)).alias("digest"),
    )
    deduped_df = keyed_df.join(
        duplicates_df, ["id", "digest"], "left_anti"
    ).dropDuplicates(["id", "digest"])
    return deduped_df.select(*aliased_columns).toDF(*docs.columns)


def _compute_clusters(
    docs: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    id_column: str,
    text_column: str,
    shard_bytes: int,
) -> DataFrame:
    threshold = Fraction(threshold).limit_denominator()
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle must have a word"
        )
    with Workspace(docs.sparkSession) as workspace:
        shards = Shards.of_distinct_texts(
            docs, id_column, text_column, shard_bytes, workspace
        )
        signatures_df = _build_signatures(shards, threshold, shingle_words)
        workspace.release(shards.table)
        components_df = find_linked_components(
            signatures_df.where(isnotnull("matches")), threshold, workspace
        )
        cluster_lookup_df = signatures_df.join(components_df, "id", "left").select(
            "digest", "size", coalesce("component", "id").alias("least_id")
        )
        doc_keys_df = workspace.store(
            docs.select(
                col(id_column).cast("long").alias("id"),
                text_digest(text_bytes(text_column)).alias("digest"),
            )
        )
        component_id = when(col("size") > 0, col("least_id")).otherwise(col("id"))
        return workspace.keep(
            lookup_join(doc_keys_df, cluster_lookup_df, "digest").select(
                "id",
                "digest",
                when(isnotnull("id"), col("size")).alias("n_shingles"),
                when(isnotnull("id"), component_id).alias("component_id"),
            )
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their text indices, ordered by text."""
    tokens = TokenizedTexts(texts, fold_case=True)
    token_hashes = tokens.hashes()
    shingle_sizes = np.minimum(tokens.counts, shingle_words)
    starts = np.flatnonzero(
        tokens.places() <= (tokens.counts - shingle_sizes)[tokens.owners]
    )
    text_indices = tokens.owners[starts]
    shingles = np.empty(len(starts), np.uint64)
    for size in np.unique(shingle_sizes[shingle_sizes > 0]):
        size_mask = (shingle_sizes == size)[text_indices]
        shingles[size_mask] = sequence_hashes(token_hashes, starts[size_mask], size)
    is_first_occurrence = ~pd.Index(shingles + mix64(text_indices)).duplicated()
    return shingles[is_first_occurrence], text_indices[is_first_occurrence]


def choose_match_count(frequencies: np.ndarray, set_size: int, min_overlap: int) -> int:
    """Choose the number of required prefix matches that minimizes the estimated join cost.

    `frequencies` holds the frequencies of the set's shared shingles in ascending order, and a
    similar set must contain `min_overlap` of those shingles. Each extra match adds a posting list
    to read, but the candidate count is bounded by the total postings divided by the match count.
    Verifying a candidate costs one pass over the set.
    """
    match_counts = np.arange(1, min(_MAX_MATCHES, min_overlap) + 1)
    postings = np.cumsum(frequencies - 1)[
        len(frequencies) - min_overlap + match_counts - 1
    ]
    return int(
        match_counts[
            np.argmin(
                postings + postings / match_counts * set_size * _VERIFICATION_COST
            )
        ]
    )


def _build_signatures(
    shards: Shards, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Build a signature per text, with a `node` id and, if it shares enough shingles, a prefix.

    Shingles unique to one text sort first. They are omitted from the prefix and counted in `skipped`.
    """
    frequency_counter = KeyFrequencyCounter(shards)

    def build_shard_signatures(shard: Columns, shard_counts: np.ndarray) -> Columns:
        ids, digests, texts = shard
        shingles, text_indices = _hash_shingles(texts, shingle_words)
        frequencies = frequency_counter.counts(shingles, shard_counts)
        sizes = np.bincount(text_indices, minlength=len(ids))
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        is_shared = frequencies > 1
        shingles = shingles[is_shared].view(np.int64)
        frequencies = frequencies[is_shared]
        offsets = np.searchsorted(text_indices[is_shared], np.arange(len(ids) + 1))

        signatures = [(None,) * 6] * len(ids)
        for i in np.flatnonzero(np.diff(offsets) >= np.maximum(min_overlaps, 1)):
            text_slice, size, min_overlap = (
                slice(*offsets[i : i + 2]),
                sizes[i],
                min_overlaps[i],
            )
            order = np.lexsort((shingles[text_slice], frequencies[text_slice]))
            sorted_shingles, counts = (
                shingles[text_slice][order],
                frequencies[text_slice][order],
            )
            match_count = choose_match_count(counts, size, min_overlap)
            prefix = [
                column[: len(order) - min_overlap + match_count]
                for column in (sorted_shingles, counts)
            ]
            signatures[i] = (
                sorted_shingles.tobytes(),
                *prefix,
                size - len(order),
                match_count,
                counts.sum() / size,
            )
        return ids, digests, sizes, *map(list, zip(*signatures))

    shingle_counts = frequency_counter.take(
        shards, lambda texts: _hash_shingles(texts, shingle_words)
    )
    signatures_df = shards.rows(
        build_shard_signatures, _SIGNATURE_SCHEMA, shingle_counts
    )
    return shards.workspace.store(
        signatures_df.withColumn("node", monotonically_increasing_id())
    )
