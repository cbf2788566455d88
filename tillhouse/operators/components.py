"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the iteration count scales with the logarithm of a component's size, not its diameter.
Neighbour lists are never collected; only their minimum is needed, which is pre-aggregated map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node id in its `component`.

    The minimum node itself and isolated nodes are omitted from the result.
    """
    high = greatest(*edges.columns).alias("high")
    low = least(*edges.columns).alias("low")
    distinct_edges = (
        edges.select(high, low).filter(col("high") != col("low")).distinct()
    )
    with Workspace(edges.sparkSession) as workspace:
        state = workspace.store(distinct_edges)
        while True:
            current_edges = state.select("high", "low")
            prev_state, state = state, workspace.store(
                _small_star(_large_star(current_edges), current_edges)
            )
            workspace.release(prev_state)
            if state.filter("moved").isEmpty():
                return workspace.keep(
                    state.select("high", "low").toDF("node", "component")
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame, skew_reference: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that one."""
    is_reconnected = col("low") != col("least")
    return (
        lookup_join(edges, _min_neighbours(edges), "high", "inner", skew_reference)
        .groupBy(
            when(is_reconnected, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
        )
        .agg(F.max(col("moved") | is_reconnected).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
