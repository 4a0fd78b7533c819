"""Connected components of a graph given as edges, in alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import drop_scratch, scratch_path, store_table


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``: comparable ids) its smallest reachable id.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node.  Self-loops, repeated edges and edges with a null end add
    nothing.  Each round points neighbours at the smallest id seen so far, first
    from every node to its larger neighbours, then among its smaller ones, which
    settles in a logarithmic number of rounds.  A round is written as a table
    and the one before it removed; only a checksum reaches the driver.
    """
    current = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
               .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    path = scratch_path(spark, "components")
    current = store_table(spark, current, path)
    state = _checksum(current)
    while True:
        next_path = scratch_path(spark, "components")
        following = store_table(spark, _small_star(_large_star(current)), next_path)
        drop_scratch(spark, path)
        current, path = following, next_path
        previous, state = state, _checksum(current)
        if state == previous:
            return current


def _checksum(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    smallest = (both.groupBy("node").agg(F.min("component").alias("low"))
                .select("node", F.least("node", "low").alias("low")))
    return (both.where("component > node").join(smallest, "node")
            .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = (edges.join(smallest, "node").where("component <> low")
             .select(F.col("component").alias("node"), F.col("low").alias("component")))
    return moved.unionByName(smallest.withColumnRenamed("low", "component")).distinct()
