"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: each iteration doubles the distance of the `jump` pointer, so a
chain of a million edges takes twenty iterations. They keep one row per node rather than one per
ancestor. The input has columns `node` and `parent`; a node with a null or missing parent is a root.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its root (`top`), its `depth` and a `dangles` flag.

    `dangles` is true if the root references a missing parent. All three are null if the node is in
    a cycle or leads into one.
    """
    with_jump = _add_jump_pointer(edges)
    is_root = isnull("jump")
    initial_state = with_jump.select(
        "node",
        coalesce("jump", "node").alias("jump"),
        (~is_root).cast("bigint").alias("depth"),
        when(is_root, isnotnull("parent")).alias("dangles"),
    )
    with Workspace(edges.sparkSession) as workspace:
        state, prev_resolved = workspace.store(initial_state), 0
        # Depths are contiguous, so once an iteration resolves no new nodes, the rest never reach a root.
        while True:
            num_resolved, num_nodes = state.agg(count("dangles"), count("*")).first()
            if num_resolved in (prev_resolved, num_nodes):
                break
            prev_state, state, prev_resolved = (
                state,
                workspace.store(_double_jump_pointers(state)),
                num_resolved,
            )
            workspace.release(prev_state)
        state = workspace.keep(state)
    has_root = isnotnull("dangles")
    return state.select(
        "node",
        when(has_root, col("jump")).alias("top"),
        when(has_root, col("depth")).alias("depth"),
        "dangles",
    )


def sum_subtrees(edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum `columns` over each `node` and all of its descendants.

    Values must be non-null integers or decimals with up to four decimal places.
    """
    # Sums on a cycle keep doubling until they are replaced at the end, so they need a wide type.
    widened_columns = [
        col(column).cast("decimal(38,4)").alias(column) for column in columns
    ]
    node_values = materialize(
        _add_jump_pointer(edges).select("node", "jump", *widened_columns)
    )
    initial_state = node_values.withColumns(
        {"least": col("node"), "reached": lit(True)}
    )
    with Workspace(edges.sparkSession) as workspace:
        state, prev_reached = (
            workspace.store(_double_subtree_depth(initial_state, columns)),
            None,
        )
        while True:
            num_reached, num_lowered = state.agg(
                count_if("reached"), count_if("lowered")
            ).first()
            # Nodes reached by jumps of every length are on a cycle, and `least` becomes the cycle id.
            if num_reached in (prev_reached, 0) and not num_lowered:
                break
            prev_state, state = state, workspace.store(
                _double_subtree_depth(state, columns)
            )
            workspace.release(prev_state)
            prev_reached = num_reached
        state = workspace.keep(state)

    cycle_nodes = state.filter("reached").select("node", col("least").alias("loop"))
    values_with_jump = node_values.drop("jump").join(
        state.select("node", "jump"), "node"
    )
    sum_exprs = [F.sum(column).alias(column) for column in columns]
    target_totals = values_with_jump.groupBy(col("jump").alias("node")).agg(*sum_exprs)
    cycle_totals = (
        target_totals.join(cycle_nodes, "node").groupBy("loop").agg(*sum_exprs)
    )
    output_columns = [
        "node",
        *[col(c).cast(edges.schema[c].dataType).alias(c) for c in columns],
    ]
    cycle_node_totals = lookup_join(cycle_nodes, cycle_totals, "loop", "inner").select(
        *output_columns
    )
    return (
        state.filter(~col("reached"))
        .select(*output_columns)
        .unionByName(cycle_node_totals)
    )


def _add_jump_pointer(edges: DataFrame) -> DataFrame:
    """Add a `jump` column holding the parent if it exists as a node, otherwise null."""
    nodes = edges.select(col("node").alias("parent"), col("node").alias("jump"))
    return lookup_join(edges, nodes, "parent")


def _double_jump_pointers(state: DataFrame) -> DataFrame:
    jump_targets = state.toDF("jump", "next_jump", "next_depth", "next_dangles")
    return lookup_join(state, jump_targets, "jump", "inner").select(
        "node",
        col("next_jump").alias("jump"),
        (col("depth") + col("next_depth")).alias("depth"),
        col("next_dangles").alias("dangles"),
    )


def _double_subtree_depth(state: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Double the jump distance from d to 2d, extending sums to descendants fewer than 2d edges away.

    `least` is the minimum node id on the path to the jump target.
    """
    incoming_sums = (
        state.filter(isnotnull("jump"))
        .groupBy(col("jump").alias("node"))
        .agg(
            struct(*[F.sum(column).alias(column) for column in columns]).alias(
                "arriving"
            )
        )
    )
    jump_targets = state.select(
        col("node").alias("jump"), struct("jump", "least").alias("ahead")
    )
    is_reached = isnotnull("arriving")
    return (
        lookup_join(state, jump_targets, "jump")
        .join(incoming_sums, "node", "left")
        .select(
            "node",
            col("ahead.jump").alias("jump"),
            least("least", "ahead.least").alias("least"),
            (is_reached & (col("ahead.least") < col("least"))).alias("lowered"),
            is_reached.alias("reached"),
            *[(col(c) + coalesce(f"arriving.{c}", lit(0))).alias(c) for c in columns],
        )
    )
