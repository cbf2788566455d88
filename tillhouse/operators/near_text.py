"""Fuzzy join that finds all strings within edit distance 1, without a cross join.

A single edit leaves everything before and after it unchanged. Each string therefore gets one
blocking key per gap, formed by deleting that segment, and matching strings always share a key.
Unlike prefix or n-gram blocking, this avoids hot keys: strings sharing one agree outside the gap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
)

# A gap is one character. Long strings get wider gaps instead of more, so their cost stays linear.
MAX_GAPS = 64


def join_within_one_edit(
    left: DataFrame, right: DataFrame, text_col: str, max_gaps: int = MAX_GAPS
) -> DataFrame:
    """Join rows whose `text_col` differs by at most one inserted, deleted or replaced code point.

    The strings on each side must be distinct and non-empty. The result has the left string, the
    other columns of both sides, and `edits` (0 or 1). The left side should be the smaller one.
    """
    probes = _explode_gap_keys(left, text_col, [-1, 0, 1], max_gaps)
    indexed = (
        _explode_gap_keys(right, text_col, [0], max_gaps)
        .drop(text_col)
        .withColumnRenamed("_cut", "_other")
    )
    left_segment = col("_cut")
    right_segment = col("_other")
    # Force a sort-merge join: Spark's estimates ignore the explode and could trigger a broadcast.
    return (
        probes.join(indexed.hint("merge"), "_key")
        .withColumn(
            "edits",
            when(left_segment == right_segment, 0).otherwise(
                levenshtein(left_segment, right_segment)
            ),
        )
        .filter(col("edits") <= 1)
        .drop("_key", "_cut", "_other")
        .distinct()
    )


def _explode_gap_keys(
    df: DataFrame, text_col: str, length_deltas: list[int], max_gaps: int
) -> DataFrame:
    """Emit one row per gap for each target length, the string's length plus one of the deltas.

    `_key` is the blocking key built from the text outside the gap; `_cut` is the text inside it.
    """
    length = col("_length")
    gap_index = col("_gap")
    gap_count = least(length, lit(max_gaps))
    prefix_len = floor(gap_index * length / gap_count)
    suffix_len = length - floor((gap_index + 1) * length / gap_count)
    key = concat_ws(
        ":",
        concat(F.left(text_col, prefix_len), F.right(text_col, suffix_len)),
        length,
        gap_index,
    )
    segment = substr(
        text_col, prefix_len + 1, F.length(text_col) - prefix_len - suffix_len
    )
    lengths = array(
        *[F.length(text_col).cast("bigint") + delta for delta in length_deltas]
    )
    return (
        df.withColumn("_length", explode(lengths))
        .filter(length > 0)
        .withColumn("_gap", explode(sequence(lit(0), gap_count - 1)))
        .select(*df.columns, key.alias("_key"), segment.alias("_cut"))
    )
