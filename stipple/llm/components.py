"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipple.llm.frames import stored
from stipple.operators.skew import salted_join


def _with_min_neighbour(
    edges: DataFrame, node_column: str, neighbour_column: str
) -> DataFrame:
    """Add ``lowest``, the minimum id among the node in ``node_column`` and its neighbours.

    The join is salted to handle skew from high-degree nodes.
    """
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined_df = salted_join(
        edges,
        min_neighbours.withColumnRenamed("node", node_column),
        node_column,
        [neighbour_column],
        "left",
    )
    return joined_df.withColumn("lowest", F.coalesce("lowest", node_column))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low", "high").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_min_neighbour(edges, "high", "low")
    return joined_df.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Check the two conditions that keep the graph from being a set of stars.

    Return whether any node has multiple smaller neighbours, and whether any node has both a
    smaller and a larger neighbour.
    """
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), F.count("*").alias("all")
    )
    is_internal = (F.col("down") > 0) & (F.col("all") > F.col("down"))
    return tuple(
        map(
            bool,
            degrees.agg(F.bool_or(F.col("down") > 1), F.bool_or(is_internal)).first(),
        )
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, given edges with columns ``a`` and ``b``.

    A component is labelled by its minimum id, and that node is omitted from the result. Every
    step is a distributed join or aggregation, and the number of steps grows logarithmically with
    component size.
    """
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = stored(
        input_edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    step = None
    while any(violations := _check_star_violations(edges)):
        needed_steps = [
            star_step
            for star_step, is_violated in zip(
                (_small_star_step, _large_star_step), violations
            )
            if is_violated
        ]
        step = needed_steps[-1] if step is _small_star_step else needed_steps[0]
        edges = stored(step(edges).distinct())
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
