"""Prefix deduplication and chat template rendering of logged conversations for training.

A service that logs the full history with every request stores many snapshots of each conversation,
each a prefix of the next. A rolling hash identifies every prefix of every conversation, and an anti
join drops conversations whose full hash matches a proper prefix. Deduplication shuffles only
hashes; the text is shuffled once, for rendering.

Conversations are split into parts, each covering a bounded range of turn numbers, so that no task
holds all of a very long one. Positions and hashes carry over from the preceding parts.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import Workspace

_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters inserted before a turn's role, between the role and text, and after the text."""

    opening: str
    separator: str
    closing: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    target_role: str = "assistant",
    part_turns: int = 4096,
) -> DataFrame:
    """Render the `maximal_conversations` of a table of (conv_id, turn, role, text).

    Returns `conv_id`, `part`, `n_turns`, `text` and `loss_spans`: the zero-based code point offsets
    of each `target_role` text, including its closing delimiter. Part n starts at turn number
    n * `part_turns`, so only very long conversations span several rows, to be concatenated in order.
    """
    retained_turns = _normalize_turns(turns, part_turns).join(
        maximal_conversations(turns, part_turns), _PART_KEYS
    )
    parts = retained_turns.groupBy(*_PART_KEYS).agg(
        array_sort(collect_set(struct("turn", "digest", "role", "text"))).alias("turns")
    )

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["role"], lit(template.separator))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.closing))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(render_header(turn))
        stop = start + length(render_body(turn))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["role"] == target_role, appended).otherwise(acc["spans"])
        return struct(stop.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    spans = F.aggregate(
        "turns", struct(lit(0).alias("end"), empty_spans.alias("spans")), add_span
    )
    rendered = transform(
        "turns", lambda turn: concat(render_header(turn), render_body(turn))
    )
    return parts.select(
        *_PART_KEYS,
        size("turns").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        spans["spans"].alias("loss_spans"),
    )


def maximal_conversations(turns: DataFrame, part_turns: int = 4096) -> DataFrame:
    """Return the (conv_id, part) keys of conversations that are not a prefix of a longer one.

    Conversations are compared by a 128-bit hash of their roles and full texts in `turn` order,
    regardless of the actual turn numbers. Among duplicates, the lowest conv_id is kept. Ties on
    `turn` are broken by content digest, and duplicate rows count once. A null role or text is
    treated as empty. Rows with a null conv_id or turn cannot be positioned and are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    with Workspace(turns.sparkSession) as workspace:
        digests = (
            _normalize_turns(turns, part_turns)
            .select(*_PART_KEYS, "turn", "digest")
            .distinct()
        )
        unit_counts = workspace.store(digests).withColumn("position", lit(1))
        turn_hashes = _with_running_aggregates(
            unit_counts, ["position"], F.sum, operator.add
        ).withColumns(
            {name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS}
        )
        rolling_hashes = _with_running_aggregates(
            workspace.store(turn_hashes),
            _HASH_COLUMNS,
            bit_xor,
            lambda a, b: a.bitwiseXOR(b),
        )
        prefixes = workspace.store(rolling_hashes)

        prefix_keys = ["position", *_HASH_COLUMNS]
        distinct_conversations = (
            prefixes.groupBy("conv_id")
            .agg(F.max(struct(*prefix_keys)).alias("last"))
            .groupBy(*[col("last")[name].alias(name) for name in prefix_keys])
            .agg(F.min("conv_id").alias("conv_id"))
        )
        # XOR out each turn's own hash to recover the hash of the preceding prefix.
        proper_prefixes = prefixes.select(
            (col("position") - 1).alias("position"),
            *[
                col(name)
                .bitwiseXOR(xxhash64(lit(name), "position", "digest"))
                .alias(name)
                for name in _HASH_COLUMNS
            ],
        ).distinct()
        maximal = distinct_conversations.join(proper_prefixes, prefix_keys, "left_anti")
        parts = prefixes.select(*_PART_KEYS).distinct()
        return workspace.keep(parts.join(maximal, "conv_id", "left_semi"))


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    content = concat(length(role).cast("string"), lit(":"), role, text)
    return turns.filter(isnotnull("conv_id") & isnotnull("turn")).select(
        "conv_id",
        expr(f"turn div {part_turns}").alias("part"),
        "turn",
        unhex(sha2(content, 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_running_aggregates(
    turns: DataFrame,
    columns: list[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each column with its running aggregate per conversation, current turn included."""
    frame_start = Window.unboundedPreceding
    preceding_parts_window = (
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(frame_start, -1)
    )
    part_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "digest")
        .rowsBetween(frame_start, 0)
    )
    carry_columns = [
        coalesce(aggregate(c).over(preceding_parts_window), lit(0)).alias(c)
        for c in columns
    ]
    carry_df = (
        turns.groupBy(*_PART_KEYS)
        .agg(*[aggregate(column).alias(column) for column in columns])
        .select(*_PART_KEYS, struct(*carry_columns).alias("carried"))
    )
    running_aggregates = {
        c: combine(col("carried")[c], aggregate(c).over(part_window)) for c in columns
    }
    return (
        turns.join(carry_df, _PART_KEYS).withColumns(running_aggregates).drop("carried")
    )
