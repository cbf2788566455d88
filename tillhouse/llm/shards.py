"""Batched shuffles for records too numerous to store as rows, such as one per byte of a corpus.

The corpus is stored as shards of bounded size. In an exchange, every shard sends its distinct
records to buckets, packed as one compressed row per bucket. Spark groups the messages by bucket,
each bucket computes one response per record, and Spark shuffles the responses back. Responses are
matched to records by position, so records need no id. A hot key costs one record per shard,
regardless of its frequency.

A very large bucket count would produce too many tiny messages. In that case they are routed through
intermediate shuffles, each of which merges the messages of several shards and splits them into
finer bucket ranges. Responses follow the reverse route. This keeps the message size stable, at the
cost of one extra shuffle per 256-fold increase in the bucket count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import texts_to_bytes, run_start_mask, slice_by_size
from tillhouse.llm.packing import Columns, pack, pack_parts, unpack, unpack_and_concat
from tillhouse.sources.scratch import Workspace

# Peak task memory is up to about 100x this value. Larger shards fit more records in each message.
SHARD_BYTES = 2 << 20

_MESSAGE_SCHEMA = "shard long, bucket long, payload binary"
_ROUTING_KEYS = ("shard", "bucket")
_FAN_OUT_BITS = 8
_ROW_OVERHEAD_BYTES = 48
# Payloads are large and already compressed, so use small row groups and skip further encoding.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def text_digest(data: Column) -> Column:
    """Return the SHA-256 digest used as the join key between a text's results and its rows."""
    return unhex(sha2(data, 256))


@dataclass(frozen=True)
class Shards:
    """A materialized table with one row per shard, each holding a payload of packed columns."""

    table: DataFrame
    count: int
    shard_bytes: int
    workspace: Workspace

    @classmethod
    def of_distinct_texts(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        shard_bytes: int,
        workspace: Workspace,
    ) -> Self:
        """Deduplicate and shard the texts as columns (min id, digest, text), skipping null ids."""
        distinct_df = (
            docs.select(
                col(id_column).cast("long").alias("id"), text_bytes(text_column)
            )
            .toDF("id", "text")
            .where(isnotnull("id"))
            .groupBy("text")
            .agg(F.min("id").alias("id"))
            .select("id", text_digest(col("text")).alias("digest"), "text")
        )

        def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, digests, texts in (batch.columns for batch in batches):
                sizes = np.diff(texts_to_bytes(texts)[1]) + _ROW_OVERHEAD_BYTES
                for chunk in slice_by_size(sizes, shard_bytes):
                    payload = pack(
                        [ids[chunk].to_numpy(), digests[chunk], texts[chunk]]
                    )
                    yield pa.record_batch({"payload": [payload]})

        packed_df = distinct_df.mapInArrow(pack_shards, "payload binary")
        # Hashing a long is collision-free and distributes the shard ids' high bits uniformly.
        shards_df = packed_df.withColumn(
            "shard", xxhash64(monotonically_increasing_id())
        )
        table = workspace.store(shards_df, **_PACKED_WRITE_OPTIONS)
        return cls(table, table.count(), shard_bytes, workspace)

    def rows(
        self, func: Callable[..., Sequence], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Build a DataFrame from the columns `func` returns for each shard and its `responses`."""
        return self._visit(lambda _shard_id, *inputs: func(*inputs), schema, responses)

    def advance(self, func: Callable[..., Columns], *responses: DataFrame) -> Self:
        """Transform each shard with `func`, then release the old shards and the responses."""
        updated_df = self._visit(
            lambda shard_id, *inputs: ([pack(func(*inputs))], [shard_id]),
            "payload binary, shard long",
            responses,
        )
        table = self.workspace.store(updated_df, **_PACKED_WRITE_OPTIONS)
        self.workspace.release(self.table, *responses)
        return replace(self, table=table)

    def exchange(
        self,
        bucket_count: int,
        request_func: Callable[..., tuple[np.ndarray, Columns]],
        response_func: Callable[..., np.ndarray],
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Shuffle every shard's records to their buckets and materialize the responses.

        `request_func` returns the bucket ids of a shard's records, in ascending order, and the
        records' columns. `response_func` takes a bucket id and the columns of all its records, and
        returns one integer per record. Each shard later receives its responses in request order.
        """
        hops = _plan_shuffle_hops(self.count, bucket_count)
        is_multi_hop = len(hops) > 1

        def build_messages(shard_id: int, *inputs: Columns) -> Sequence:
            buckets, records = request_func(*inputs)
            buckets = buckets.astype(np.int64)
            routing = [np.full(len(buckets), shard_id), buckets] if is_multi_hop else []
            destinations, payloads = _pack_by_destination(
                buckets >> hops[0][1], [*routing, *records]
            )
            return [shard_id] * len(payloads), destinations, payloads

        def process_bucket(messages: pa.Table) -> pa.Table:
            columns, offsets = unpack_and_concat(messages["payload"].to_pylist())
            senders, records = (
                (columns[:1], columns[2:]) if is_multi_hop else ([], columns)
            )
            values = response_func(messages["bucket"][0].as_py(), *records)
            payloads = pa.array(pack_parts([*senders, values], offsets))
            return messages.drop_columns("payload").append_column("payload", payloads)

        messages_df = self._visit(build_messages, _MESSAGE_SCHEMA, prior_responses)
        for hop, next_hop in pairwise(hops):
            messages_df = _reshuffle_messages(messages_df, hop, next_hop, refined=1)
        messages_df = messages_df.groupBy("bucket").applyInArrow(
            process_bucket, _MESSAGE_SCHEMA
        )
        for hop, next_hop in pairwise(reversed(hops)):
            messages_df = _reshuffle_messages(messages_df, hop, next_hop, refined=0)
        return self.workspace.store(messages_df, **_PACKED_WRITE_OPTIONS)

    def _visit(
        self, func: Callable[..., Sequence], schema: str, responses: Sequence[DataFrame]
    ) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        exchange_count = len(responses)

        def process_shard(shard: dict, *shard_responses: np.ndarray) -> pa.Table:
            columns = func(
                shard["shard"], *unpack([shard["payload"]]), *shard_responses
            )
            return pa.table(list(columns), schema=arrow_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from process_shard(
                        batch.slice(row, 1).to_pylist()[0]
                    ).to_batches()

        def process_cogroup(shard: pa.Table, messages: pa.Table) -> pa.Table:
            parts = [[np.empty(0, np.int64)] for _ in range(exchange_count)]
            ordered = (
                messages.sort_by("bucket").select(["exchange", "payload"]).to_pydict()
            )
            for index, (*_senders, values) in zip(
                ordered["exchange"], unpack(ordered["payload"])
            ):
                parts[index].append(values)
            return process_shard(shard.to_pylist()[0], *map(np.concatenate, parts))

        if not responses:
            return self.table.mapInArrow(process_batches, spark_schema)
        responses_df = responses[0].withColumn("exchange", lit(0))
        for index, df in enumerate(responses[1:], 1):
            responses_df = responses_df.union(df.withColumn("exchange", lit(index)))
        cogrouped = self.table.groupBy("shard").cogroup(responses_df.groupBy("shard"))
        return cogrouped.applyInArrow(process_cogroup, spark_schema)


class KeyFrequencyCounter:
    """Estimates the frequency of the texts' 64-bit keys across all shards.

    A key's count is 1 only if it occurs in a single text. Before the shuffle, keys are truncated to
    ten bits more than are needed to index the corpus's bytes, so collisions occasionally inflate a
    count but never reduce it.
    """

    _SHARDS_PER_BUCKET = 4

    def __init__(self, shards: Shards):
        self._bits = min(
            63, max(32, (shards.count * shards.shard_bytes).bit_length() + 10)
        )
        self._buckets = max(1, ceil(shards.count / self._SHARDS_PER_BUCKET))
        self._bucket_width = np.uint64(-(-(1 << self._bits) // self._buckets))

    def take(
        self,
        shards: Shards,
        key_func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Run the counting exchange. `key_func` returns a shard's keys and their text indices."""

        def count_local_keys(shard: Columns) -> tuple[np.ndarray, Columns]:
            keys, text_idx = key_func(shard[-1])
            order, prefixes, starts = self._sorted(keys)
            text_idx = text_idx[order]
            is_shared = np.minimum.reduceat(text_idx, starts) != np.maximum.reduceat(
                text_idx, starts
            )
            counts = np.where(
                is_shared, np.diff(starts, append=len(prefixes)), 1
            ).astype(np.int32)
            return prefixes[starts] // self._bucket_width, [prefixes[starts], counts]

        def sum_counts(
            _bucket: int, keys: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            groups = np.unique(keys, return_inverse=True)[1]
            totals = np.minimum(np.bincount(groups, counts), np.iinfo(np.int32).max)
            return totals.astype(np.int32)[groups]

        return shards.exchange(self._buckets, count_local_keys, sum_counts)

    def counts(self, keys: np.ndarray, responses: np.ndarray) -> np.ndarray:
        """Return the global count for each of a shard's keys, given that shard's responses."""
        order, _, run_starts = self._sorted(keys)
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(responses, np.diff(run_starts, append=len(keys)))
        return counts

    def _sorted(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefixes = keys >> np.uint64(64 - self._bits)
        order = np.argsort(prefixes)
        prefixes = prefixes[order]
        return order, prefixes, np.flatnonzero(run_start_mask(prefixes))


def _plan_shuffle_hops(shard_count: int, bucket_count: int) -> list[tuple[int, int]]:
    """Return, for each hop, how many low bits of the shard and bucket ids its routing ignores."""
    bucket_bits = (bucket_count - 1).bit_length()
    hops = max(1, ceil(bucket_bits / _FAN_OUT_BITS))
    step = ceil(bucket_bits / hops)
    spare_bits = 64 - shard_count.bit_length()
    return [
        (i and min(63, spare_bits + i * step), (hops - 1 - i) * step)
        for i in range(hops)
    ]


def _reshuffle_messages(
    messages_df: DataFrame,
    hop: tuple[int, int],
    next_hop: tuple[int, int],
    refined: int,
) -> DataFrame:
    """Merge messages on one routing key and split them on the other, whose index is `refined`.

    Record order is preserved within each shard, because responses are matched by position.
    """
    merge_key = _ROUTING_KEYS[1 - refined]
    coarse_key = shiftright(merge_key, next_hop[1 - refined] - hop[1 - refined])

    def regroup(group: pa.Table) -> pa.Table:
        columns, _ = unpack_and_concat(
            group.sort_by("arrived_as")["payload"].to_pylist()
        )
        fine_keys = columns[refined] >> next_hop[refined]
        order = np.argsort(fine_keys, kind="stable")
        destinations, payloads = _pack_by_destination(
            fine_keys[order], [column.take(order) for column in columns]
        )
        group_keys = np.full(len(payloads), group[merge_key][0].as_py())
        return pa.table(
            {
                merge_key: group_keys,
                _ROUTING_KEYS[refined]: destinations,
                "payload": payloads,
            }
        )

    rekeyed_df = messages_df.withColumns(
        {"arrived_as": col(merge_key), merge_key: coarse_key}
    )
    return rekeyed_df.groupBy(*_ROUTING_KEYS).applyInArrow(regroup, _MESSAGE_SCHEMA)


def _pack_by_destination(
    destinations: np.ndarray, columns: Columns
) -> tuple[np.ndarray, list[bytes]]:
    starts = np.flatnonzero(run_start_mask(destinations))
    return destinations[starts], pack_parts(
        columns, [*starts.tolist(), len(destinations)]
    )
