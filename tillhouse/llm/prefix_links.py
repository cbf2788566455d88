"""Find connected components of similar texts by prefix filtering, without enumerating all pairs.

Each text is first compared with one candidate, a pivot from its prefix shingles' posting lists,
which connects most of a near-duplicate cluster in linear time. A posting list that then falls in a
single component is resolved, since another edge within it would change nothing. Texts in unresolved
lists are partitioned into tiles of bounded size, and each text outside a list's largest component
probes that list's tiles. No connection is missed, and candidates are counted and verified within
the tile's task, so those candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, prefilter_by_keys, union_all
from tillhouse.sources.scratch import Workspace

Numbers = TypeVar("Numbers", Column, np.ndarray)

_POSTING_COLUMNS = ("node", "component", "size", "matches", "place")
_SIGNATURE_COLUMNS = ("component", "size", "matches", "skipped", "prefix", "shared")
_POSTINGS_PER_SALT = 256
_SHINGLES_PER_TILE = 100_000
# Shuffling one posting for another pivot round costs about as much as this many probes.
_PROBES_PER_POSTING = 200


def find_linked_components(
    signatures: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the `component` of each `id` connected to a smaller id, given `jaccard_join` signatures.

    Pivot rounds are repeated with different pivots while the probes saved justify the cost.
    """
    probe_budget = _PROBES_PER_POSTING * (
        signatures.agg(F.sum(size("prefix"))).first()[0] or 0
    )
    labelled = signatures.withColumn("component", col("id"))
    edges = []
    prev_probes = float("inf")
    for iteration in count():
        priority = xxhash64("node", lit(iteration)) if iteration else col("typicality")
        candidates = workspace.store(
            _find_pivot_candidates(_build_postings(labelled), priority, threshold)
        )
        edges.append(
            workspace.store(_verify_candidates(candidates, signatures, threshold))
        )
        components = connected_components(union_all(*edges)).toDF("id", "component")
        joined = signatures.join(components, "id", "left")
        labelled = workspace.store(
            joined.withColumn("component", coalesce("component", "id"))
        )
        unresolved_lists = workspace.store(
            _find_unresolved_lists(_build_postings(labelled))
        )
        num_probes = unresolved_lists.agg(F.sum("probes")).first()[0]
        if not num_probes:
            return components
        if num_probes <= probe_budget or 2 * num_probes > prev_probes:
            break
        prev_probes = num_probes

    tiled = workspace.store(_assign_tiles(labelled, unresolved_lists))
    edges.append(workspace.store(_probe_tiles(tiled, threshold)))
    if edges[-1].isEmpty():
        return components
    return connected_components(union_all(*edges)).toDF("id", "component")


def _meets_threshold(
    overlap: Numbers, size_sum: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Explode to one row per prefix shingle, salting each posting list by its known frequency."""
    entries = posexplode(arrays_zip("prefix", "frequencies")).alias("nth", "entry")
    num_salts = ceil(col("entry.frequencies") / _POSTINGS_PER_SALT)
    return signatures.select("*", entries).withColumns(
        {
            "shingle": col("entry.prefix"),
            "place": col("skipped") + col("nth"),
            "salts": num_salts,
            "salt": pmod(xxhash64("node"), num_salts),
        }
    )


def _join_by_shingle(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    replicated = list_stats.withColumn("salt", all_salts).drop("salts").hint("merge")
    return postings.join(replicated, ["shingle", "salt"])


def _find_pivot_candidates(
    postings: DataFrame, priority: Column, threshold: Fraction
) -> DataFrame:
    """Pair each text with the pivot sharing the most prefix shingles, if they share enough.

    Applies a positional filter: in a similar pair, the first m common shingles must occur early
    enough to leave room for the rest of the required overlap. Later matches in either set are
    therefore not counted.
    """
    pivot = F.max(struct(priority.alias("priority"), *_POSTING_COLUMNS)).alias("other")
    min_matches = least("matches", "other.matches")
    remaining = least(
        col("size") - col("place"), col("other.size") - col("other.place")
    )
    max_overlap = least("size", "other.size", remaining + min_matches)
    return (
        _join_by_shingle(postings, postings.groupBy("shingle", "salts").agg(pivot))
        .where(col("component") != col("other.component"))
        .where(
            _meets_threshold(max_overlap, col("size") + col("other.size"), threshold)
        )
        .groupBy("node", col("other.node").alias("partner"))
        .agg(F.count("*").alias("common"), F.min(min_matches).alias("needed"))
        .where(col("common") >= col("needed"))
        .groupBy("node")
        .agg(F.max(struct("common", "partner"))["partner"].alias("partner"))
    )


def _verify_candidates(
    candidates: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the id pairs of candidates whose full shingle sets meet the Jaccard threshold."""

    @arrow_udf("long")
    def count_common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
        counts = []
        for pair in zip(left, right):
            sets = [np.frombuffer(packed.as_py(), np.int64) for packed in pair]
            counts.append(len(np.intersect1d(*sets, assume_unique=True)))
        return pa.array(counts, pa.int64())

    sets = signatures.select("node", struct("id", "size", "shared").alias("own"))
    pairs = lookup_join(
        candidates.join(sets, "node"),
        sets.toDF("partner", "other"),
        "partner",
        "inner",
        candidates,
    )
    overlap = count_common_shingles("own.shared", "other.shared")
    is_similar = _meets_threshold(
        overlap, col("own.size") + col("other.size"), threshold
    )
    return pairs.where(is_similar).select("own.id", "other.id").toDF("one", "other")


def _find_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists spanning multiple components, with their `tiles` and `parties` counts.

    Texts outside the `largest` component probe the tiles in batches (`parties`), which are also
    bounded in size.
    """
    component_stats = postings.groupBy("shingle", "salts", "component").agg(
        F.count("*").alias("texts"), F.sum("size").alias("weight")
    )
    list_stats = component_stats.groupBy("shingle", "salts").agg(
        F.sum("texts").alias("texts"),
        F.sum("weight").alias("weight"),
        F.max(struct("weight", "texts", "component")).alias("top"),
    )
    num_probe_texts = col("texts") - col("top.texts")
    return list_stats.where(num_probe_texts > 0).select(
        "shingle",
        "salts",
        "weight",
        col("top.component").alias("largest"),
        ceil(col("weight") / _SHINGLES_PER_TILE).alias("tiles"),
        ceil((col("weight") - col("top.weight")) / _SHINGLES_PER_TILE).alias("parties"),
        (num_probe_texts * col("texts").cast("double")).alias("probes"),
    )


def _assign_tiles(signatures: DataFrame, unresolved_lists: DataFrame) -> DataFrame:
    """Assign each text in an unresolved posting list to one `tile` of its highest-weight list.

    The `open` column holds all of the text's unresolved lists.
    """
    postings = prefilter_by_keys(
        _build_postings(signatures), unresolved_lists, ["shingle"]
    )
    tile_index = pmod(xxhash64("node"), col("tiles")).alias("piece")
    outside_largest = (col("component") != col("largest")).alias("outside")
    assignments = (
        _join_by_shingle(postings, unresolved_lists)
        .groupBy("node")
        .agg(
            F.max(struct("weight", "shingle", tile_index)).alias("tile"),
            collect_list(struct("shingle", "parties", outside_largest)).alias("open"),
        )
    )
    return signatures.join(assignments, "node").select(
        "node", "tile", "open", struct(*_SIGNATURE_COLUMNS).alias("text")
    )


def _probe_tiles(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the edges between components found by probing the tiles.

    Each text outside a posting list's largest component probes every tile with a text of that list.
    """
    entries = tiled.select("node", "tile", inline("open"))
    all_batch_ids = explode(sequence(lit(0), col("parties") - 1)).alias("party")
    target_tiles = (
        entries["shingle", "parties", "tile"]
        .distinct()
        .select("shingle", "tile", all_batch_ids)
    )
    batch_id = pmod(xxhash64("node"), col("parties")).alias("party")
    probe_batches = (
        entries.where("outside")
        .select("node", "shingle", "parties", batch_id)
        .join(target_tiles.hint("merge"), ["shingle", "party"])
        .groupBy("node", "tile")
        .agg(F.max(struct("parties", "party")).alias("party"))
        .join(tiled["node", "text"], "node")
        .groupBy("tile", "party")
        .agg(collect_list("text").alias("visitors"))
    )
    tiles = tiled.groupBy("tile").agg(collect_list("text").alias("members"))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["members"], batch["visitors"])
            tile_edges = [
                _find_tile_links(members.as_py(), probes.as_py(), threshold)
                for members, probes in rows
            ]
            endpoints = np.array(
                [edge for edges in tile_edges for edge in edges], np.int64
            ).reshape(-1, 2)
            yield pa.record_batch(list(endpoints.T), ["one", "other"])

    probe_inputs = probe_batches.join(tiles, "tile")["members", "visitors"].hint(
        "rebalance"
    )
    return probe_inputs.mapInArrow(find_edges, "one long, other long")


def _find_tile_links(
    members: list[dict], probes: list[dict], threshold: Fraction
) -> list[tuple]:
    """Probe an inverted index of the tile members' prefixes. Returns at most one edge per text."""
    components, sizes, matches, skipped = (
        np.array([m[n] for m in members]) for n in _SIGNATURE_COLUMNS[:4]
    )
    lengths = np.array([len(member["prefix"]) for member in members])
    keys = np.concatenate([member["prefix"] for member in members])
    order = np.argsort(keys)
    keys, member_ids, positions = (
        keys[order],
        sizes_to_segment_ids(lengths)[order],
        ranges(skipped, lengths)[order],
    )
    codes, vocab = pd.factorize(
        np.frombuffer(b"".join(m["shared"] for m in members), np.int64)
    )
    vocab = pd.Index(vocab)
    shared_sizes = sizes - skipped
    offsets = sizes_to_offsets(shared_sizes)

    edges = []
    for probe in probes:
        starts, stops = (
            np.searchsorted(keys, probe["prefix"], side) for side in ("left", "right")
        )
        hits = ranges(starts, stops - starts)
        hit_ids = member_ids[hits]
        probe_positions = probe["skipped"] + sizes_to_segment_ids(stops - starts)
        min_matches = np.minimum(matches, probe["matches"])
        size_sums = sizes + probe["size"]
        max_overlap = (
            np.minimum(
                sizes[hit_ids] - positions[hits], probe["size"] - probe_positions
            )
            + min_matches[hit_ids]
        )
        counts = np.bincount(
            hit_ids[_meets_threshold(max_overlap, size_sums[hit_ids], threshold)],
            minlength=len(members),
        )
        candidates = np.flatnonzero(
            (counts >= min_matches) & (components != probe["component"])
        )

        # The trailing sentinel absorbs writes for shingles that no member has (index -1).
        probe_mask = np.zeros(len(vocab) + 1, np.int8)
        probe_mask[vocab.get_indexer(np.frombuffer(probe["shared"], np.int64))] = 1
        in_probe = probe_mask[
            codes[ranges(offsets[candidates], shared_sizes[candidates])]
        ]
        overlap = np.add.reduceat(
            in_probe, sizes_to_offsets(shared_sizes[candidates])[:-1], dtype=np.int64
        )
        matched = np.unique(
            components[
                candidates[_meets_threshold(overlap, size_sums[candidates], threshold)]
            ]
        )
        edges += [(probe["component"], component) for component in matched.tolist()]
        components[np.isin(components, matched)] = probe["component"]
    return edges
