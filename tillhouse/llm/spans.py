"""Merge duplicate windows into spans and remove those spans from documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, isnotnull

from tillhouse.llm.arrays import run_start_mask, slice_texts
from tillhouse.llm.shards import text_bytes, text_digest

SPANS_BY_TEXT_SCHEMA = "id long, digest binary, starts array<long>, stops array<long>"

_SLICE_BYTES = 4 << 20


def merge_windows(
    text_idx: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows sorted by text and start into maximal spans: (text index, start, stop)."""
    is_start = run_start_mask(text_idx)
    is_start[1:] |= starts[1:] > starts[:-1] + length
    return text_idx[is_start], starts[is_start], starts[np.roll(is_start, -1)] + length


def spans_by_text(
    ids: np.ndarray,
    digests: pa.Array,
    text_idx: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> Sequence:
    """Build the `SPANS_BY_TEXT_SCHEMA` columns for a shard's texts from their duplicate windows."""
    text_idx, *bounds = merge_windows(text_idx, starts, length)
    offsets = np.searchsorted(text_idx, np.arange(len(ids) + 1)).astype(np.int32)
    return (
        ids,
        digests,
        *[pa.ListArray.from_arrays(offsets, b.astype(np.int64)) for b in bounds],
    )


def remove_spans(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    spans_df: DataFrame,
    length: int,
    in_words: bool,
) -> DataFrame:
    """Remove spans from each row, returning `id`, `size`, `n_removed`, `spans` and `kept` bytes.

    `spans_df` has one row per distinct text, keyed by its minimum id. An unmatched row with a
    non-null id is therefore an exact duplicate, and its entire text is removed unless it is shorter
    than the window `length`.
    """

    def remove_from_text(
        data: bytes, has_id: bool, starts: list | None, stops: list | None
    ) -> tuple:
        tokens = data.split() if in_words else data
        if starts is None:
            starts, stops = (
                ([0], [len(tokens)]) if has_id and len(tokens) >= length else ([], [])
            )
        segments = [
            tokens[a:b] for a, b in zip([0, *stops], [*starts, len(tokens)]) if a < b
        ]
        remaining = (
            b" ".join(map(b" ".join, segments)) if in_words else b"".join(segments)
        )
        return len(tokens), sum(stops) - sum(starts), starts, stops, remaining

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [
            pa.int64(),
            pa.int64(),
            pa.list_(pa.int64()),
            pa.list_(pa.int64()),
            pa.binary(),
        ]
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                ids, *inputs = batch[chunk].columns
                results = zip(
                    *map(remove_from_text, *[column.to_pylist() for column in inputs])
                )
                columns = [ids, *map(pa.array, results, types)]
                yield pa.record_batch(
                    columns, ["id", "size", "n_removed", "start", "stop", "kept"]
                )

    return (
        docs.select(col(id_column).cast("long"), text_bytes(text_column))
        .toDF("id", "text")
        .withColumn("digest", text_digest(col("text")))
        .join(spans_df, ["id", "digest"], "left")
        .select("id", "text", isnotnull("id").alias("has_id"), "starts", "stops")
        .mapInArrow(
            process_batches,
            "id long, size long, n_removed long, start array<long>, stop array<long>, kept binary",
        )
        .select(
            "id",
            "size",
            "n_removed",
            arrays_zip("start", "stop").alias("spans"),
            "kept",
        )
    )
