"""Connected components, using pointer jumping within a task and star contraction across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.runtime import prepare_for_skew_join, materialize, get_shared_folder
from hourcast.sources.files import ManagedFolder


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Roots themselves are omitted.

    ``edges`` holds its endpoints in the ``node`` and ``root`` columns. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014). This takes about log n iterations and never increases the edge count. Neighbours
    are aggregated and joined rather than collected into arrays, so node degree is not limited.
    """
    spark = edges.sparkSession
    node, root = F.col("node"), F.col("root")
    edges = edges.filter(node != root).select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    # Write each iteration to Parquet. A checkpoint would keep the plan's size estimate, which each iteration multiplies.
    staging_dir = ManagedFolder(spark, get_shared_folder(spark), "components")
    try:
        previous_dir = None
        while True:
            current_dir = ManagedFolder(spark, staging_dir.path, "links")
            edges.distinct().write.parquet(current_dir.path)
            edges = spark.read.schema(edges.schema).parquet(current_dir.path)
            if previous_dir:
                previous_dir.remove()
            if _is_star_forest(edges):
                return materialize(edges)
            edges, previous_dir = _small_star(_large_star(edges)), current_dir
    finally:
        staging_dir.remove()


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    nodes_with_roots = nodes.join(
        connected_components(edges), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return nodes_with_roots.join(prepare_for_skew_join(component_ids), "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("node").alias(join_key)).agg(
            F.min("root").alias("smallest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum of its neighbourhood."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.select(new_node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots, and that no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").count() == 0
