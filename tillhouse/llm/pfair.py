"""Distributed proportionate-fair (Pfair) scheduling of a stream's blocks.

Based on Baruah et al., "Proportionate Progress" (1996). Block j (zero-based) of a source with
weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is
assigned to a released block by earliest deadline first (EDF), which meets all deadlines.

EDF is sequential, but the stream can be partitioned into slot ranges without changing the result.
At most one block per source spans a partition boundary, and it has lower priority than every block
due before that boundary. Boundary blocks therefore only get the slots left idle by the interior
blocks, which are released and due within one partition:

1. Find the idle slots in each partition.
2. Assign these few slots to the boundary blocks, which determines each block's partition.
3. Schedule each partition's interior blocks together with its assigned boundary blocks.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

STRETCH_SLOTS = 16_384
# Partitions grow to keep boundary blocks within this limit, which bounds step 2 and its broadcast.
MOST_STRADDLING = 1_000_000

_ROWS_PER_BATCH = 10_000
_LATEST_DEADLINE = np.iinfo(np.int64).max


class _Block(NamedTuple):
    """A block to schedule. Field order defines priority: deadline first, then source index."""

    deadline: int
    source: int
    block: int
    release: int


def pfair_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    slots: int,
    stretch_slots: int = STRETCH_SLOTS,
) -> DataFrame:
    """Return the `source`, `block`, `release` and `deadline` for each `slot` below `slots`.

    `source` is an index into `shares`, which are positive integers of any size. The result does not
    depend on the target partition size `stretch_slots`, and task memory depends only on the number
    of sources. The result is empty if there are no shares or no slots.
    """
    if (
        stretch_slots < 1
        or len(shares) > MOST_STRADDLING
        or any(share < 1 for share in shares)
    ):
        raise ValueError(
            f"stretches and up to {MOST_STRADDLING} shares must be positive"
        )
    sources, slots = _Sources(shares), max(slots, 0) if shares else 0
    num_partitions = max(
        1, min(-(-slots // stretch_slots), MOST_STRADDLING // max(len(shares), 1))
    )

    def get_start_slot(partition_id: int) -> int:
        return slots * partition_id // num_partitions

    def map_slot_ranges(
        func: Callable[[int, int], Iterator[tuple]], *columns: str
    ) -> DataFrame:
        def generate_batches(
            id_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in id_batches
            ):
                rows = func(
                    get_start_slot(partition_id), get_start_slot(partition_id + 1)
                )
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.record_batch(
                        [pa.array(c, pa.int64()) for c in zip(*chunk)], columns
                    )

        schema = ", ".join(f"{column} long" for column in columns)
        return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
            generate_batches, schema
        )

    def find_idle_slots(start: int, stop: int) -> Iterator[tuple]:
        schedule = _earliest_deadline_first(
            sources.inner(start, stop), range(start, stop)
        )
        return ((slot,) for slot, block in schedule if block is None)

    idle_slots = np.sort(
        map_slot_ranges(find_idle_slots, "slot").toArrow()["slot"].to_numpy()
    )
    slot_ranges = pairwise(map(get_start_slot, range(num_partitions + 1)))
    boundary_blocks = chain.from_iterable(
        sources.outlasting(*bounds) for bounds in slot_ranges
    )
    assignments = _earliest_deadline_first(boundary_blocks, map(int, idle_slots))
    assignments_bc = spark.sparkContext.broadcast(
        np.fromiter(
            ((slot, b.source, b.block) for slot, b in assignments), (np.int64, 3)
        ).T.copy()
    )

    def schedule_partition(start: int, stop: int) -> Iterator[tuple]:
        assigned = assignments_bc.value[
            1:, slice(*np.searchsorted(assignments_bc.value[0], [start, stop]))
        ]
        assigned_blocks = sorted(
            map(sources.block, *assigned.tolist()), key=_release_slot
        )
        blocks = heapq.merge(
            sources.inner(start, stop), assigned_blocks, key=_release_slot
        )
        for slot, block in _earliest_deadline_first(blocks, range(start, stop)):
            yield slot, min(block.deadline, _LATEST_DEADLINE), *block[1:]

    return map_slot_ranges(schedule_partition, "slot", *_Block._fields)


class _Sources:
    """Generates the blocks released in a slot range, ordered by release slot."""

    def __init__(self, shares: Sequence[int]):
        self._shares = list(shares)
        self._total = sum(shares)

    def block(self, source: int, index: int) -> _Block:
        share, total = self._shares[source], self._total
        return _Block(
            -(-(index + 1) * total // share), source, index, index * total // share
        )

    def inner(self, start: int, stop: int) -> Iterator[_Block]:
        """Return the blocks that are both released and due within the slot range."""
        blocks_by_source = [
            self._run(source, self._released(share, start), self._due(share, stop))
            for source, share in enumerate(self._shares)
        ]
        return heapq.merge(*blocks_by_source, key=_release_slot)

    def outlasting(self, start: int, stop: int) -> list[_Block]:
        """Return the blocks that are released within the slot range but due after it."""
        blocks = []
        for source, share in enumerate(self._shares):
            first = max(self._released(share, start), self._due(share, stop))
            blocks += self._run(source, first, self._released(share, stop))
        return sorted(blocks, key=_release_slot)

    def _run(self, source: int, first: int, stop: int) -> Iterator[_Block]:
        return (self.block(source, index) for index in range(first, stop))

    def _released(self, share: int, before: int) -> int:
        return -(-before * share // self._total)

    def _due(self, share: int, before: int) -> int:
        return before * share // self._total


def _release_slot(block: _Block) -> int:
    return block.release


def _earliest_deadline_first(
    blocks: Iterator[_Block], slots: Iterable[int]
) -> Iterator[tuple[int, _Block | None]]:
    """Yield each slot with its EDF block, or None. Expects sorted slots and release-ordered blocks."""
    ready_queue, next_block = [], next(blocks, None)
    for slot in slots:
        while next_block is not None and next_block.release <= slot:
            heapq.heappush(ready_queue, next_block)
            next_block = next(blocks, None)
        yield slot, heapq.heappop(ready_queue) if ready_queue else None
