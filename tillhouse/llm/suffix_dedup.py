"""Deduplicate byte sequences across documents by sorting suffixes with prefix doubling.

Based on Manber and Myers, "Suffix Arrays" (1993), with the discarding technique of Dementiev et
al., "Better External Memory Suffix Array Construction" (2008). A suffix's initial rank is its first
few bytes. Each pass pairs every rank with the one at a growing offset, range-partitions and sorts
the pairs, and assigns new ranks. A suffix is discarded once its prefix is unique to its text. When
the ranked prefixes reach the minimum match length, suffixes share a rank exactly when they match.

Two optimizations reduce the sorting. Identical texts are deduplicated first. Identical windows also
have the same minimizer (the minimum hash of their substrings), so windows whose minimizer occurs in
no other text are filtered out up front. Hashes are only a prefilter; ranks alone decide equality.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    texts_to_bytes,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_start_mask,
)
from tillhouse.llm.packing import Columns
from tillhouse.llm.shards import SHARD_BYTES, KeyFrequencyCounter, Shards
from tillhouse.llm.spans import (
    SPANS_BY_TEXT_SCHEMA,
    merge_windows,
    remove_spans,
    spans_by_text,
)
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.sources.scratch import Workspace

_BYTES_IN_FIRST_RANK = 7
_SAMPLES_PER_RANGE = 32
# Caps the broadcast of range boundaries at 256 MB.
_MAX_RANGES = 1 << 24
_UNIQUE = 0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: its id, `n_bytes`, `n_removed`, the maximal removed `spans`
    (zero-based start and stop byte offsets) and `kept`, the remaining bytes. `kept` is binary
    because a span may split a character. Texts are encoded as UTF-8, matches never cross document
    boundaries, and all windows are matched against the original input.

    Null texts are treated as empty, and long texts are never truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get identical results. Rows with a null
    id keep all their bytes and are excluded from matching. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must be at least two bytes long")
    lengths = _prefix_lengths(min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        shards = Shards.of_distinct_texts(
            docs, id_column, text_column, shard_bytes, workspace
        )
        shards = _drop_unique_windows(shards, min_bytes)
        for prefix_len, target_len in zip(lengths, lengths[1:-1]):
            shards = _rerank_prefixes(shards, prefix_len, target_len)
        spans_df = workspace.keep(_find_duplicate_spans(shards, *lengths[-2:]))
    deduped_df = remove_spans(
        docs, id_column, text_column, spans_df, min_bytes, in_words=False
    )
    return deduped_df.toDF(id_column, "n_bytes", "n_removed", "spans", "kept")


class _Passages(NamedTuple):
    """A shard's text ids and digests, and its candidate duplicate passages with a rank per byte."""

    ids: np.ndarray
    digests: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    # Holds the raw bytes until the first pass.
    ranks: np.ndarray

    def pairs(
        self, prefix_len: int, target_len: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active positions, each with two `prefix_len` ranks covering `target_len` bytes."""
        ranks = self.ranks
        offset = target_len - prefix_len
        is_active = _valid_window_mask(self.sizes, target_len)
        if ranks.dtype == np.uint8:
            ranks = (
                sliding_uint64_view(ranks, ">") >> np.uint64(64 - 8 * prefix_len)
            ).view(np.int64)
            positions = np.flatnonzero(is_active)
            non_overlap_mask = (1 << 8 * offset) - 1
            return (
                positions,
                ranks[positions],
                ranks[offset:][positions] & non_overlap_mask,
            )
        is_active[:-offset] &= (ranks[:-offset] != _UNIQUE) & (
            ranks[offset:] != _UNIQUE
        )
        positions = np.flatnonzero(is_active)
        return positions, ranks[positions], ranks[offset:][positions]


class _SortedPairs:
    """A shard's sorted rank pairs, grouped into runs so each distinct pair is shuffled once."""

    def __init__(self, passages: _Passages, prefix_len: int, target_len: int):
        positions, first, second = passages.pairs(prefix_len, target_len)
        order, self.heads, self.sizes = _sort_pairs(first, second)
        self.positions, distinct_idx = positions[order], order[self.heads]
        self.first = first[distinct_idx]
        self.second = second[distinct_idx]
        self._passages = passages

    def ids(self) -> np.ndarray:
        """Return the document id of each pair."""
        passages = self._passages
        return np.repeat(passages.ids[passages.owners], passages.sizes)[self.positions]

    def reduced(self, ids: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Return the min or max id per run. Most runs are singletons and skip the reduction."""
        result = ids[self.heads]
        multi_runs = np.flatnonzero(self.sizes > 1)
        run_ids = ids[ranges(self.heads[multi_runs], self.sizes[multi_runs])]
        result[multi_runs] = reducer.reduceat(
            run_ids, sizes_to_offsets(self.sizes[multi_runs])[:-1]
        )
        return result

    def ranges(self, bounds: np.ndarray) -> np.ndarray:
        """Return the range partition id of each run."""
        split_points = np.searchsorted(
            _encode_sort_keys(self.first, self.second), bounds
        )
        return sizes_to_segment_ids(
            np.diff(split_points, prepend=0, append=len(self.heads))
        )


def _prefix_lengths(min_bytes: int) -> list[int]:
    """Return prefix lengths that at most double, from one that fits an int64 up to `min_bytes`."""
    lengths = [(min_bytes + 1) // 2, min_bytes]
    while lengths[0] > _BYTES_IN_FIRST_RANK:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _rerank_prefixes(shards: Shards, prefix_len: int, target_len: int) -> Shards:
    """Run one prefix-doubling pass. A new rank packs the range id and the rank in that range."""
    bounds = _sample_range_bounds(shards, prefix_len, target_len)

    def partition_pairs(shard: Columns) -> tuple[np.ndarray, Columns]:
        pairs = _SortedPairs(_Passages(*shard), prefix_len, target_len)
        ids = pairs.ids()
        is_shared = pairs.reduced(ids, np.minimum) != pairs.reduced(ids, np.maximum)
        return pairs.ranges(bounds.value), [
            pairs.first,
            pairs.second,
            is_shared.view(np.uint8),
        ]

    def rank_pairs(
        range_id: int, first: np.ndarray, second: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        order, run_starts, sizes = _sort_pairs(first, second)
        is_repeated = (sizes > 1) | (is_shared[order[run_starts]] == 1)
        # Flag unique pairs in the lowest bit so the responses stay ascending and compress well.
        flagged_ranks = ((range_id << 32) + np.cumsum(is_repeated)) << 1 | ~is_repeated
        responses = np.empty(len(order), np.int64)
        responses[order] = np.repeat(flagged_ranks, sizes)
        return responses

    def update_ranks(shard: Columns, responses: np.ndarray) -> Columns:
        passages = _Passages(*shard)
        pairs = _SortedPairs(passages, prefix_len, target_len)
        ranks = np.full(len(passages.ranks), _UNIQUE, np.int64)
        new_ranks = np.where(responses & 1, _UNIQUE, responses >> 1)
        ranks[pairs.positions] = np.repeat(new_ranks, pairs.sizes)
        return passages._replace(ranks=ranks)

    return shards.advance(
        update_ranks,
        shards.exchange(len(bounds.value) + 1, partition_pairs, rank_pairs),
    )


def _find_duplicate_spans(
    shards: Shards, prefix_len: int, target_len: int
) -> DataFrame:
    """Run the final doubling pass and return the spans that also occur under a smaller id."""
    bounds = _sample_range_bounds(shards, prefix_len, target_len)

    def partition_pairs(shard: Columns) -> tuple[np.ndarray, Columns]:
        pairs = _SortedPairs(_Passages(*shard), prefix_len, target_len)
        min_ids = pairs.reduced(pairs.ids(), np.minimum)
        return pairs.ranges(bounds.value), [pairs.first, pairs.second, min_ids]

    def flag_duplicates(
        _: int, first: np.ndarray, second: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        order, run_starts, sizes = _sort_pairs(first, second)
        flags = np.empty(len(order), np.uint8)
        ids = ids[order]
        flags[order] = ids > np.repeat(np.minimum.reduceat(ids, run_starts), sizes)
        return flags

    def build_spans(shard: Columns, flags: np.ndarray) -> Columns:
        passages = _Passages(*shard)
        pairs = _SortedPairs(passages, prefix_len, target_len)
        ids = pairs.ids()
        is_duplicate = np.zeros(len(passages.ranks), bool)
        is_local_dup = ids > np.repeat(pairs.reduced(ids, np.minimum), pairs.sizes)
        is_duplicate[pairs.positions] = is_local_dup | np.repeat(
            flags == 1, pairs.sizes
        )
        positions = np.flatnonzero(is_duplicate)
        passage_idx = sizes_to_segment_ids(passages.sizes)[positions]
        starts = (
            positions
            + (passages.starts - sizes_to_offsets(passages.sizes)[:-1])[passage_idx]
        )
        text_idx = passages.owners[passage_idx]
        return spans_by_text(
            passages.ids, passages.digests, text_idx, starts, target_len
        )

    flags_df = shards.exchange(len(bounds.value) + 1, partition_pairs, flag_duplicates)
    return shards.rows(build_spans, SPANS_BY_TEXT_SCHEMA, flags_df)


def _sample_range_bounds(shards: Shards, prefix_len: int, target_len: int) -> Broadcast:
    """Broadcast range boundaries from a seeded sample, sized so one task can sort each range."""
    pairs_per_range = shards.shard_bytes // 2
    fraction = min(1.0, _SAMPLES_PER_RANGE / pairs_per_range)

    def sample_pairs(shard: Columns) -> Columns:
        _, first, second = _Passages(*shard).pairs(prefix_len, target_len)
        rng = np.random.default_rng(mix64(shard[0][:1]))
        sample_idx = rng.choice(len(first), rng.binomial(len(first), fraction))
        return np.unique(np.stack([first[sample_idx], second[sample_idx]]), axis=1)

    sample_df = shards.workspace.store(
        shards.rows(sample_pairs, "first long, second long")
    )
    if sample_df.count() > _MAX_RANGES * _SAMPLES_PER_RANGE:
        raise ValueError("a corpus of this size needs larger shards")
    numbered_df = add_row_numbers(sample_df, sample_df.columns, "nth")
    boundary_pairs = (
        numbered_df.filter(col("nth") % _SAMPLES_PER_RANGE == 0).drop("nth").toArrow()
    )
    bounds = np.sort(
        _encode_sort_keys(*[column.to_numpy() for column in boundary_pairs.columns])
    )
    return sample_df.sparkSession.sparkContext.broadcast(bounds)


def _encode_sort_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode rank pairs as order-preserving byte strings."""
    return np.column_stack([first, second]).astype(">i8").view("S16").ravel()


def _sort_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the pairs, and the start and size of each run of equal pairs."""
    # NumPy uses radix sort for 16-bit digits, several times faster than sorting 64-bit integers.
    digits = [
        ranks.view(np.uint16)[n::4].copy()
        for ranks in (second, first)
        for n in range(4)
    ]
    order = np.lexsort(
        [digit for digit in digits if (digit != digit[:1]).any()] or digits[:1]
    )
    run_starts = np.flatnonzero(run_start_mask(first[order], second[order]))
    return order, run_starts, np.diff(run_starts, append=len(order))


def _drop_unique_windows(shards: Shards, length: int) -> Shards:
    """Keep only the passages covered by windows whose minimizer also occurs in another text."""
    counter = KeyFrequencyCounter(shards)

    def extract_passages(shard: Columns, responses: np.ndarray) -> Columns:
        ids, digests, texts = shard
        keys, text_idx, run_starts, sizes = _find_minimizer_runs(texts, length)
        is_shared = counter.counts(keys, responses) > 1
        starts = ranges(run_starts[is_shared], sizes[is_shared])
        text_idx, starts, stops = merge_windows(
            text_idx[is_shared].repeat(sizes[is_shared]), starts, length
        )
        data, offsets = texts_to_bytes(texts)
        content = data[ranges(starts, stops - starts)]
        return _Passages(
            ids, digests, text_idx, starts - offsets[text_idx], stops - starts, content
        )

    counts_df = counter.take(
        shards, lambda texts: _find_minimizer_runs(texts, length)[:2]
    )
    return shards.advance(extract_passages, counts_df)


def _find_minimizer_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Return (key, text index, start, size) for each run of windows that share a minimizer."""
    data, offsets = texts_to_bytes(texts)
    ngram_len = min(8, length)
    hashes = sliding_uint64_view(data)[: len(data)] * np.uint64(
        (_HASH_MULTIPLIER << 64 - 8 * ngram_len) % 2**64
    )
    hashes ^= hashes >> np.uint64(32)
    while 3 * ngram_len <= length:
        hashes[:-ngram_len] += hashes[ngram_len:] * np.uint64(
            pow(_HASH_MULTIPLIER, ngram_len + 1, 2**64)
        )
        ngram_len *= 2
    ngrams_covered = 1
    ngrams_per_window = length - ngram_len + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        hashes[:-step] = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered += step

    is_valid = _valid_window_mask(np.diff(offsets), length)
    run_starts = np.flatnonzero(run_start_mask(hashes, is_valid))
    starts = run_starts[is_valid[run_starts]]
    sizes = np.diff(run_starts, append=len(data))[is_valid[run_starts]]
    return (
        mix64(hashes[starts]),
        np.searchsorted(offsets, starts, "right") - 1,
        starts,
        sizes,
    )


def _valid_window_mask(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return whether a window of `length` at each position stays within its segment."""
    valid_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([valid_counts, sizes - valid_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)
