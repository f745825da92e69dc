"""Connected components of an edge list, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.groups import with_group_aggregates
from payrisk.sources.scratch import store, temporary_tables

EDGE_SCHEMA = "id long, other long"
EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (``id``, ``other``), label each vertex with its component's minimum id as ``component_id``.

    The minimum vertex itself is omitted. Each task first contracts a bounded partition of the edges locally, which
    reduces the work left for the large-star and small-star iterations.
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.where("id <> other"))
        partition_id = F.pmod(
            F.xxhash64("id", "other"),
            F.lit(math.ceil(max(edges.count(), 1) / edges_per_task)),
        )
        edges = checkpoint(
            edges.withColumn("share", partition_id)
            .groupBy("share")
            .applyInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        return store(edges.withColumnRenamed("other", "component_id"))


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Connect each non-root vertex to the minimum id in its local component, using hooking and pointer jumping."""
    ids, endpoints = np.unique(
        np.stack([edges["id"], edges["other"]]), return_inverse=True
    )
    parent = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[parent]
    return pa.table({"id": ids[is_leaf], "other": ids[parent[is_leaf]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("id", "other").union(edges.select("other", "id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.count("*").alias("n_links"), F.min("other").alias("least"))
    )
    return degrees.where("least < id AND n_links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum id among the vertex and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["id"], "other", least=(F.min, "other")
    ).where("other > id")
    return neighbours.select(
        F.col("other").alias("id"), F.least("least", "id").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum id among them."""
    neighbours = with_group_aggregates(edges, ["id"], "other", least=(F.min, "other"))
    new_edges = neighbours.select(
        F.explode(F.array("id", "other")).alias("id"), F.col("least").alias("other")
    )
    return new_edges.where("id <> other").distinct()
