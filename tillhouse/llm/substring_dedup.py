"""Deduplicate word sequences across documents using difference-cover anchors.

A difference cover is a set of residues whose differences take every value modulo its period
(Burkhardt and Kärkkäinen, 2003). Wherever two copies of a window start, both reach a covered
residue at the same offset within one period. So only the shorter windows at covered positions, the
anchors, are hashed and counted. Occurrences of an anchor shared by several texts are then shuffled
to one bucket with their context and extended left and right, word by word. Extension refines a
whole group at a time, so its cost is linear in the occurrences, and it compares words, not hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import TokenizedTexts, factorize_pairs, sequence_hashes
from tillhouse.llm.packing import Columns
from tillhouse.llm.shards import SHARD_BYTES, KeyFrequencyCounter, Shards
from tillhouse.llm.spans import SPANS_BY_TEXT_SCHEMA, remove_spans, spans_by_text
from tillhouse.sources.scratch import Workspace

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
_SHARDS_PER_BUCKET = 3


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: its id, `n_words`, `n_removed`, the maximal removed `spans`
    (zero-based start and stop word offsets) and `kept_text`, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared without normalization, and all windows
    are matched against the original input. An anchor that occurs more than `crowd` times is
    distributed across tasks to avoid skew, which does not affect the result.

    Null texts are treated as empty, and long texts are never truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get identical results. Rows with a null
    id keep all their words and are excluded from matching. Other columns are ignored, and empty
    input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    # Anchors shorter than half a window would often match by chance.
    cover = _DifferenceCover(
        window, max(p for p in DIFFERENCE_COVERS if p <= (window + 1) // 2)
    )
    with Workspace(docs.sparkSession) as workspace:
        shards = Shards.of_distinct_texts(
            docs, id_column, text_column, shard_bytes, workspace
        )
        spans_df = workspace.keep(_find_repeated_spans(shards, cover, crowd))
    deduped_df = remove_spans(
        docs, id_column, text_column, spans_df, window, in_words=True
    )
    decoded_df = deduped_df.withColumn("kept", deduped_df["kept"].cast("string"))
    return decoded_df.toDF(id_column, "n_words", "n_removed", "spans", "kept_text")


class _DifferenceCover(NamedTuple):
    window: int
    period: int

    @property
    def reach(self) -> int:
        """Total number of context words, left plus right, that extend an anchor to a window."""
        return self.period - 1

    @property
    def anchor_words(self) -> int:
        return self.window - self.reach

    def anchors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index of each anchor's first word, skipping texts shorter than a window."""
        positions = words.places()
        sizes = words.counts[words.owners]
        is_covered = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_valid = (positions + self.anchor_words <= sizes) & (sizes >= self.window)
        return np.flatnonzero(is_covered[positions % self.period] & is_valid)


class _AnchorOccurrences(NamedTuple):
    """Anchor start indices, with the number of context words available before and after each."""

    anchors: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def fill(self, cover: _DifferenceCover, offset: int) -> np.ndarray:
        """Return whether each anchor can extend to the window starting `offset` words before it."""
        return (self.before >= offset) & (self.after >= cover.reach - offset)

    def extended(self, codes: np.ndarray, cover: _DifferenceCover) -> tuple[list, list]:
        """Group identical occurrences after extending by 0, 1, 2, ... words, as (left, right)."""
        groups = np.zeros(len(self.anchors), np.int32)
        for step in range(cover.anchor_words):
            groups = factorize_pairs(groups, codes[self.anchors + step])

        def refine_groups(
            edge: np.ndarray, direction: int, limit: np.ndarray
        ) -> Iterator[np.ndarray]:
            refined = groups
            yield refined
            for step in range(1, cover.period):
                word = codes.take(edge + direction * step, mode="clip")
                refined = factorize_pairs(
                    refined, np.where(step <= limit, word, 0)
                ).astype(np.int32)
                yield refined

        last = self.anchors + cover.anchor_words - 1
        return list(refine_groups(self.anchors, -1, self.before)), list(
            refine_groups(last, 1, self.after)
        )


class _SharedAnchors:
    """A shard's occurrences of anchors that also appear in other texts.

    Occurrences with identical context are deduplicated and sent with their minimum id. To avoid
    skew, a hot anchor is expanded into its windows, each bucketed by its own hash.
    """

    def __init__(
        self,
        shard: Columns,
        responses: np.ndarray,
        counter: KeyFrequencyCounter,
        cover: _DifferenceCover,
        crowd: int,
        bucket_count: int,
    ):
        self.words = words = TokenizedTexts(shard[-1])
        hashes = words.hashes()
        anchors = cover.anchors(words)
        keys = sequence_hashes(hashes, anchors, cover.anchor_words)
        counts = counter.counts(keys, responses)
        text_idx = words.owners[anchors]
        before = np.minimum(anchors - words.firsts[text_idx], cover.reach)
        after = np.minimum(
            words.firsts[text_idx + 1] - anchors - cover.anchor_words, cover.reach
        )
        occurrences = _AnchorOccurrences(
            anchors, before.astype(np.uint8), after.astype(np.uint8)
        )

        is_regular = (counts > 1) & (counts <= crowd)
        parts = [[column[is_regular] for column in (keys, *occurrences)]]
        for offset in range(cover.period):
            hot = anchors[(counts > crowd) & occurrences.fill(cover, offset)]
            limits = [
                np.full(len(hot), size, np.uint8)
                for size in (offset, cover.reach - offset)
            ]
            parts.append(
                [sequence_hashes(hashes, hot - offset, cover.window), hot, *limits]
            )
        keys, *columns = map(np.concatenate, zip(*parts))
        self.all = _AnchorOccurrences(*columns)
        self.ids = shard[0][words.owners[self.all.anchors]]

        left, right = self.all.extended(words.codes(), cover)
        context_groups = factorize_pairs(left[-1], right[-1])
        distinct_idx = np.unique(context_groups, return_index=True)[1]
        buckets = (keys[distinct_idx] % np.uint64(bucket_count)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[order]
        self.sent = _AnchorOccurrences(
            *[column[distinct_idx[order]] for column in self.all]
        )
        self.sent_as = np.argsort(order)[context_groups]
        self.sent_ids = _min_id_by_group(self.sent_as, self.ids, len(distinct_idx))


def _find_repeated_spans(
    shards: Shards, cover: _DifferenceCover, crowd: int
) -> DataFrame:
    counter = KeyFrequencyCounter(shards)
    bucket_count = shards.count // _SHARDS_PER_BUCKET + 1
    settings = counter, cover, crowd, bucket_count

    def hash_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        anchors = cover.anchors(words)
        return (
            sequence_hashes(words.hashes(), anchors, cover.anchor_words),
            words.owners[anchors],
        )

    def extract_contexts(
        shard: Columns, counts: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        shared = _SharedAnchors(shard, counts, *settings)
        anchors, before, after = shared.sent
        sizes = before.astype(np.int64) + cover.anchor_words + after
        phrases = shared.words.phrases(anchors - before, sizes)
        return shared.buckets, [shared.sent_ids, before, phrases]

    def flag_duplicates(
        _bucket: int, ids: np.ndarray, before: np.ndarray, phrases: pa.Array
    ) -> np.ndarray:
        """Return bitmasks with bit b set if a smaller id has the window starting at anchor - b."""
        words = TokenizedTexts(phrases)
        after = words.counts - before - cover.anchor_words
        occurrences = _AnchorOccurrences(words.firsts[:-1] + before, before, after)
        left, right = occurrences.extended(words.codes(), cover)
        flags = np.zeros(len(ids), np.int32)
        for offset in range(cover.period):
            groups = factorize_pairs(left[offset], right[cover.reach - offset])
            is_duplicate = ids > _min_id_by_group(groups, ids, len(ids))[groups]
            flags |= (is_duplicate & occurrences.fill(cover, offset)).astype(
                np.int32
            ) << offset
        return flags

    def build_spans(shard: Columns, counts: np.ndarray, flags: np.ndarray) -> Columns:
        shared = _SharedAnchors(shard, counts, *settings)
        words, flags = shared.words, flags[shared.sent_as]
        is_local_dup = shared.ids > shared.sent_ids[shared.sent_as]
        is_duplicate = np.zeros(len(words.owners), bool)
        for offset in range(cover.period):
            is_match = (is_local_dup | (flags >> offset & 1 == 1)) & shared.all.fill(
                cover, offset
            )
            is_duplicate[shared.all.anchors[is_match] - offset] = True
        text_idx = words.owners[is_duplicate]
        starts = words.places()[is_duplicate]
        return spans_by_text(*shard[:2], text_idx, starts, cover.window)

    counts_df = counter.take(shards, hash_anchors)
    flags_df = shards.exchange(
        bucket_count, extract_contexts, flag_duplicates, counts_df
    )
    return shards.rows(build_spans, SPANS_BY_TEXT_SCHEMA, counts_df, flags_df)


def _min_id_by_group(
    groups: np.ndarray, ids: np.ndarray, group_count: int
) -> np.ndarray:
    min_ids = np.full(group_count, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids
