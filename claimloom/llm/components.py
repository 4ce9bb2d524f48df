"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from claimloom.llm.frames import aggregate_for_join
from claimloom.session import MaterializedFrame
from claimloom.sources.scratch import ScratchSpace


def connected_components(links: DataFrame, scratch: ScratchSpace) -> MaterializedFrame:
    """Return `(node, root)` for each linked non-root node; `root` is its component's minimum id.

    `links` has two id columns. Self-loops, duplicate edges and edges with a null id are ignored.
    The number of iterations is polylogarithmic and the edge count never grows. No task collects a
    node's neighbours: their minimum is aggregated and joined back.
    """
    src, dst = (links[name] for name in links.columns)
    edges = links.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        materialized = scratch.keep(_small_star(_large_star(edges)))
        edges = materialized.frame
        if not materialized.rows or _is_star_forest(edges):
            return materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_join(
        edges, ["node"], F.min("root").alias("least")
    ).toDF("root", "least")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate_for_join(edges, ["node"], F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(child, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter((col("hangs") == 1) & (col("edges") > 1)).count() == 0
