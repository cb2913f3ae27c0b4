"""Partition a graph into regions with balanced edge counts, co-locating neighbours regardless of their ids.

In each coarsening pass, every node points to the node with the lowest hash among itself and its neighbours, and
joins the cluster reached by following two such pointers. The clusters become the nodes of a graph that is several
times smaller. Sorting the nodes by cluster, coarsest level first, keeps neighbours adjacent; regions are range
partitions of that order. The passes shrink geometrically, so their total cost is less than twice that of the first.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize
from roadpulse.settings import REGION_EDGES

MIN_REGIONS = 4
# Capped because one row per region may be collected or broadcast.
MAX_REGIONS = 500_000


def choose_region_count(
    edges: DataFrame, n_edges: int, min_regions: int = MIN_REGIONS
) -> int:
    return min(
        MAX_REGIONS, max(min_regions, math.ceil(n_edges / REGION_EDGES.of(edges)))
    )


def _run_clustering_passes(edges: DataFrame, n_regions: int) -> list[DataFrame]:
    """Coarsen the graph until the cluster count nears `n_regions`, returning each pass's `node`-to-`cluster` map."""
    adjacency = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    levels = []
    while True:
        min_hash = F.least(F.xxhash64("node"), F.min(F.xxhash64("other")))
        pointers = materialize(adjacency.groupBy("node").agg(min_hash.alias("target")))
        next_hops = pointers.select(
            F.xxhash64("node").alias("target"), F.col("target").alias("cluster")
        )
        levels.append(
            assignments := materialize(
                pointers.join(next_hops, "target").drop("target")
            )
        )
        # A pass reduces a path graph to about a third of its nodes, and denser graphs even further.
        if pointers.count() <= 4 * n_regions:
            return levels
        for _ in ("node", "other"):
            adjacency = join_lookup(adjacency, assignments, ["node"]).selectExpr(
                "other AS node", "cluster AS other"
            )
        adjacency = materialize(adjacency.where("node != other").distinct())


def with_regions(edges: DataFrame) -> DataFrame:
    """Add a `region` column to `edges` (`src`, `dst`). A node's outgoing edges are assigned to consecutive regions."""
    n_regions = choose_region_count(edges, edges.count())
    *finer_levels, coarsest_level = _run_clustering_passes(edges, n_regions)
    sort_keys = coarsest_level.select("node", F.array("cluster").alias("place"))
    for assignments in reversed(finer_levels):
        joined = assignments.join(
            sort_keys.withColumnRenamed("node", "cluster"), "cluster", "left"
        )
        sort_keys = joined.select(
            "node",
            F.array_append(F.coalesce("place", F.array()), F.col("cluster")).alias(
                "place"
            ),
        )
    keyed_edges = join_lookup(
        edges, materialize(sort_keys.withColumnRenamed("node", "src")), ["src"]
    )
    partitioned = keyed_edges.repartitionByRange(
        n_regions, "place", "src", F.xxhash64(*edges.columns)
    )
    return materialize(
        partitioned.select(*edges.columns, F.spark_partition_id().alias("region"))
    )
