"""Interleave sources by target weight using the proportionate-fair schedule from `pfair`.

After any number of slots, each source is less than one block from its target share, so a training
run can stop at any point. Only row keys are numbered and joined to the schedule. The full rows are
materialized in a scratch table and joined back once their positions are known.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, gcd, lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tillhouse.llm.columns import alias_by_position, named, exclude_columns
from tillhouse.llm.pfair import pfair_schedule
from tillhouse.operators.ordered import add_row_numbers
from tillhouse.sources.scratch import freeing_shuffles, materialize

SCHEDULE_COLUMNS = (
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
)
# Limits the size of the source lookup table, which is broadcast.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float | Fraction]

_SOURCE_TYPES = {"name": pa.string(), "target_weight": pa.float64()}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    slots: int | None = None,
    epochs: int = 1,
    seed: int = 0,
    source_column: str = "source",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    with_schedule: bool = True,
) -> DataFrame:
    """Return the interleaved rows sorted by `position`, with `SCHEDULE_COLUMNS` if `with_schedule`.

    Each source is shuffled by a hash of `seed` and `shuffle_by`, read up to `epochs` times, and
    split into blocks of `block_rows` rows; its last block may be partial. The output ends at the
    first slot whose source is exhausted. If `slots` is given, it ends after that many slots instead,
    and exhausted sources leave their slots empty. Weights are relative and are never rounded.

    Null is a valid source. Sources without a positive weight are excluded, and the weight of empty
    sources is redistributed. Duplicate rows and null or long texts get no special handling. Input
    columns with the same names as added columns are replaced. Empty input produces empty output.
    """
    if block_rows < 1 or epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "blocks and epochs must be positive, and no weight may be negative"
        )
    _check_source_count(len(weights))
    spark = docs.sparkSession
    added_columns = SCHEDULE_COLUMNS if with_schedule else ()
    columns = exclude_columns(docs.columns, added_columns)
    aliased_columns = alias_by_position(columns)

    def build_source_lookup(**column_values: Sequence) -> DataFrame:
        fields = [(name, _SOURCE_TYPES.get(name, pa.int64())) for name in column_values]
        return broadcast(
            spark.createDataFrame(pa.table(column_values, pa.schema(fields)))
        )

    active_sources = [name for name, weight in weights.items() if weight > 0]
    source_ids_df = build_source_lookup(
        name=active_sources, origin=range(len(active_sources))
    )
    keyed_df = docs.select(
        *aliased_columns.values(),
        named(source_column).cast("string").alias("source"),
        xxhash64(lit(seed), *map(named, shuffle_by)).alias("draw"),
    )
    keyed_df = keyed_df.join(source_ids_df, col("source").eqNullSafe(col("name"))).drop(
        "source", "name"
    )
    # The materialized row id distinguishes duplicate rows, spreading them across tasks to avoid skew.
    staged_df = materialize(
        keyed_df.withColumn("row", monotonically_increasing_id()), compression="zstd"
    )

    row_counts = dict(sorted(staged_df.groupBy("origin").count().collect()))
    names = [active_sources[source_id] for source_id in row_counts]
    sizes = list(row_counts.values())
    shares = to_integer_shares([weights[name] for name in names])
    total_shares = sum(shares)
    block_counts = [-(-size * epochs // block_rows) for size in sizes]
    # The deadline of each source's first missing block.
    exhaustion_deadlines = [
        -(-(count + 1) * total_shares // share)
        for count, share in zip(block_counts, shares)
    ]
    horizon = (
        min(exhaustion_deadlines, default=0)
        if slots is None
        else min(slots, max(exhaustion_deadlines, default=0))
    )
    required_rows = [
        -(-horizon * share // total_shares) * block_rows for share in shares
    ]
    sources_df = build_source_lookup(
        origin=list(row_counts),
        source=range(len(names)),
        first=list(accumulate(sizes, initial=0))[:-1],
        size=sizes,
        blocks=block_counts,
        last_epoch=[
            min(epochs - 1, count // size) for count, size in zip(required_rows, sizes)
        ],
        target_weight=[share / total_shares for share in shares],
    )

    schedule_df = materialize(pfair_schedule(spark, shares, horizon))
    if slots is None:
        empty_slots_df = schedule_df.join(sources_df, "source").filter(
            col("block") >= col("blocks")
        )
        schedule_df = schedule_df.filter(
            col("slot") < (empty_slots_df.agg(F.min("slot")).first()[0] or 0)
        )
    with freeing_shuffles(spark):
        keys_df = staged_df.select("origin", "draw", "row")
        numbered_df = add_row_numbers(keys_df, keys_df.columns, "number", start=0)
        positions_df = materialize(
            numbered_df.join(sources_df, "origin")
            .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
            .withColumn("nth", expr("epoch * size + number - first"))
            .withColumn("block", expr(f"nth div {block_rows}"))
            .join(schedule_df.hint("merge"), ["source", "block"])
            .withColumn("position", expr(f"slot * {block_rows} + nth % {block_rows}"))
            .select("row", *(added_columns or ["position"]))
        )
    # Force sort-merge joins: the schedule and positions grow with the corpus, and compress so well
    # that their file sizes could mislead Spark into broadcasting them.
    mixed_df = staged_df.select("row", *aliased_columns).join(
        positions_df.hint("merge"), "row"
    )
    return (
        mixed_df.orderBy("position")
        .select(*aliased_columns, *added_columns)
        .toDF(*columns, *added_columns)
    )


def temperature_scaled_blocks(
    docs: DataFrame,
    block_rows: int = 4,
    exponent: float = 0.5,
    source_column: str = "source",
) -> dict[str | None, int]:
    """Return mixing weights as block counts per source, scaled so large sources do not dominate.

    Sources up to the mean size are used in full. A source r times the mean is downsampled to
    r ** `exponent` times the mean, so none needs repeating. Use the sum of the weights as `slots`.
    """
    counts_df = docs.groupBy(named(source_column).cast("string")).count()
    sizes = dict(counts_df.limit(MAX_SOURCES + 1).collect())
    _check_source_count(len(sizes))
    mean_size = sum(sizes.values()) / max(len(sizes), 1)
    return {
        name: ceil(
            min(sizes[name], mean_size * (sizes[name] / mean_size) ** exponent)
            / block_rows
        )
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def to_integer_shares(weights: Sequence[float | Fraction]) -> list[int]:
    """Convert positive weights to the smallest integers with the same ratios.

    Floats are interpreted by their decimal representation, so 0.1 is exactly 1/10.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = lcm(*[weight.denominator for weight in exact_weights])
    shares = [int(weight * scale) for weight in exact_weights]
    common_divisor = gcd(*shares)
    return [share // common_divisor for share in shares]


def _check_source_count(count: int) -> None:
    if count > MAX_SOURCES:
        raise ValueError(
            f"a mixture has room for {MAX_SOURCES} sources; group them first"
        )
