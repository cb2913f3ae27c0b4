"""Shortest paths in a weighted directed graph, for many searches at once.

A road network has a diameter of thousands of links, so one shuffle per hop would be impractical. Instead, the edges
are partitioned into connected regions of bounded size. In each superstep, every region that received an offer (a
candidate cost) relaxes its edges until convergence and writes only the improved costs; those of nodes in other
regions become the next offers. The number of supersteps depends on the regions that a path crosses, not on its
links, and each superstep reads only its active regions.

`edges` has `edge` (a string id), `src`, `dst` and a non-negative `cost`. It is read several times, so materialize
it first if it is expensive to compute.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.operators.ranking import first_per_key
from roadpulse.operators.regions import with_regions
from roadpulse.scratch import materialize, materialize_and_clean_up, scratch_path

# A region with more active searches than this splits them across several tasks.
SEARCHES_PER_TASK = 1000
# Number of (search, node) costs that a task holds in memory per batch. A batch always fits at least one search.
_COSTS_AT_A_TIME = 4_000_000
# The edges of a node with a higher out-degree than this are not replicated to adjacent regions.
_MAX_SHARED_DEGREE = 8

_COST = "search string, goal bigint, node bigint, cost double, via string"
# A label holds the cost at which a search reaches a node, and the range of regions containing the node's edges.
_LABEL = f"{_COST}, first int, last int, author int"
_ADDRESSED_LABEL = f"{_COST}, region int, is_offer boolean, step int"


def find_shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, max_cost: float = math.inf
) -> DataFrame:
    """Return every `node` within `max_cost` for each `search`, with its minimum `cost` and predecessor edge `via`.

    `start_nodes` has `search` (a string id), `node` and the initial `cost`.
    """

    def compute_best_labels() -> DataFrame:
        labels = compute_label_updates(
            edges, start_nodes.withColumn("goal", F.lit(None)), max_cost
        )
        # Break cost ties by the earliest step, so that zero-cost edges cannot create a cycle in `via`.
        labels = labels.select("search", "node", "cost", "step", "via")
        return first_per_key(
            labels, ["node", "search"], F.struct("cost", "step", "via")
        ).drop("step")

    return materialize_and_clean_up(edges.sparkSession, compute_best_labels)


def find_shortest_detours(
    edges: DataFrame, closed_edges: DataFrame, max_cost: float
) -> DataFrame:
    """Return each closed `edge`'s minimum `cost` from `src` to `dst` over the other edges, if within `max_cost`."""

    def compute_detour_costs() -> DataFrame:
        start_nodes = closed_edges.selectExpr(
            "edge AS search", "src AS node", "0 AS cost", "dst AS goal"
        )
        goal_labels = compute_label_updates(edges, start_nodes, max_cost).where(
            "node = goal"
        )
        return goal_labels.groupBy(F.col("search").alias("edge")).agg(
            F.min("cost").alias("cost")
        )

    return materialize_and_clean_up(edges.sparkSession, compute_detour_costs)


def _add_halo_edges(edges: DataFrame) -> DataFrame:
    """Replicate the edges just outside each region into it, so a path along a boundary avoids one superstep per hop."""
    boundary_edges = edges.where(
        f"degree <= {_MAX_SHARED_DEGREE} AND region NOT BETWEEN first AND last"
    )
    halo_edges = (
        boundary_edges.selectExpr("region", "dst AS src")
        .distinct()
        .join(edges.drop("region"), "src")
    )
    return edges.unionByName(halo_edges).drop("degree")


def compute_label_updates(
    edges: DataFrame, start_nodes: DataFrame, max_cost: float
) -> DataFrame:
    """Run the searches from `start_nodes` and return the labels written in each `step`.

    A search with a `goal` excludes the edge whose id equals the search id.
    """
    region_edges = with_regions(
        edges.selectExpr("edge", "bigint(src)", "bigint(dst)", "double(cost)")
    )
    node_aggs = (
        F.min("region").alias("first"),
        F.max("region").alias("last"),
        F.count("*").alias("degree"),
    )
    node_regions = materialize(
        region_edges.groupBy(F.col("src").alias("node")).agg(*node_aggs)
    )
    edges = _add_halo_edges(
        join_lookup(
            region_edges, node_regions.withColumnRenamed("node", "dst"), ["dst"], "left"
        )
    )
    edges = materialize(edges.repartition("region").sortWithinPartitions("region"))

    start_nodes = start_nodes.selectExpr(
        "search", "bigint(goal)", "bigint(node)", "double(cost)", "string(NULL) AS via"
    )
    updates = join_lookup(start_nodes, node_regions, ["node"], "left").withColumn(
        "author", F.lit(None).cast("int")
    )
    labels_dir = scratch_path(edges.sparkSession, "labels")
    reader = edges.sparkSession.read.schema(_ADDRESSED_LABEL)
    for step in itertools.count():
        _route_labels(updates).write.parquet(f"{labels_dir}/step={step}")
        labels = reader.parquet(labels_dir)
        is_new_offer = F.col("is_offer") & (F.col("step") == step)
        n_buckets = F.ceil(
            F.approx_count_distinct("search", 0.2) / SEARCHES_PER_TASK
        ).alias("lanes")
        active_regions = (
            labels.where(is_new_offer).groupBy("region").agg(n_buckets).toArrow()
        )
        if not active_regions.num_rows:
            return labels
        updates = _search_active_regions(
            edges, labels.withColumn("is_offer", is_new_offer), active_regions, max_cost
        )


def _route_labels(labels: DataFrame) -> DataFrame:
    """Route each label to the `region` that produced it and, as an offer, to all others with edges from its node."""
    recipients = F.array_union(
        F.coalesce(F.sequence("first", "last"), F.array()),
        F.array_compact(F.array("author")),
    )
    routed = labels.withColumn("region", F.explode_outer(recipients))
    routed = routed.withColumn("is_offer", F.expr("NOT region <=> author"))
    return routed.drop("first", "last", "author").sortWithinPartitions("region")


def _search_active_regions(
    edges: DataFrame, labels: DataFrame, active_regions: pa.Table, max_cost: float
) -> DataFrame:
    """Run one superstep, hashing each active region's searches into `lanes` buckets that are processed separately."""
    is_active = F.expr(
        f"region IN ({', '.join(map(str, active_regions['region'].to_pylist()))})"
    )

    def group_by_bucket(df: DataFrame, bucket: str) -> GroupedData:
        n_buckets = F.broadcast(df.sparkSession.createDataFrame(active_regions))
        return (
            df.where(is_active)
            .join(n_buckets, "region")
            .withColumn("lane", F.expr(bucket))
            .groupBy("region", "lane")
        )

    grouped_labels = group_by_bucket(
        labels.drop("via"), "pmod(xxhash64(search), lanes)"
    )
    cogrouped = group_by_bucket(edges, "explode(sequence(0, lanes - 1))").cogroup(
        grouped_labels
    )
    return cogrouped.applyInArrow(
        lambda edge_table, labels: _search_region(edge_table, labels, max_cost), _LABEL
    )


class _RegionGraph:
    """In-memory adjacency list for one region, with edges sorted by source and nodes indexed from 0."""

    def __init__(self, edges: pa.Table):
        self.edges = edges.sort_by("src").combine_chunks()
        sources, targets, self.costs = (
            self.edges[name].to_numpy() for name in ("src", "dst", "cost")
        )
        self.nodes = np.union1d(sources, targets)
        self.targets = self.nodes.searchsorted(targets)
        self.first_edge, self.end_edge = (
            sources.searchsorted(self.nodes, side) for side in ("left", "right")
        )

    def places(self, nodes: pa.ChunkedArray) -> np.ndarray:
        """Return the local indices of `nodes`. Null or unknown nodes map to the sentinel `len(self.nodes)`."""
        return (
            pc.index_in(nodes, pa.array(self.nodes))
            .fill_null(len(self.nodes))
            .to_numpy()
        )

    def spread(self, labels: pa.Table, max_cost: float) -> pa.Table:
        """Relax the outgoing edges of improved nodes until convergence, for all searches in `labels` at once."""
        searches = (
            labels.group_by(["search", "goal"], use_threads=False)
            .aggregate([])
            .combine_chunks()
        )
        stride = len(self.nodes) + 1
        goals = self.places(searches["goal"])
        closed_edges = pc.if_else(
            searches["goal"].is_valid(),
            pc.index_in(searches["search"], self.edges["edge"]),
            None,
        )
        closed_edges = closed_edges.fill_null(-1).to_numpy()
        dist = np.full(len(searches) * stride, np.inf)
        via = np.full(len(searches) * stride, -1)

        node_idx = self.places(labels["node"])
        costs = labels["cost"].to_numpy()
        is_offer = labels["is_offer"].to_numpy()
        flat_idx = (
            pc.index_in(labels["search"], searches["search"])
            .to_numpy()
            .astype(np.int64)
            * stride
            + node_idx
        )
        costs = np.where(node_idx < len(self.nodes), costs, np.inf)
        np.minimum.at(dist, flat_idx[~is_offer], costs[~is_offer])
        frontier = np.unique(flat_idx[costs < dist[flat_idx]])
        np.minimum.at(dist, flat_idx, costs)
        while len(frontier):
            search, node = np.divmod(frontier, stride)
            degrees = self.end_edge[node] - self.first_edge[node]
            edge = np.arange(degrees.sum()) + np.repeat(
                self.end_edge[node] - degrees.cumsum(), degrees
            )
            search = np.repeat(search, degrees)
            new_dist = np.repeat(dist[frontier], degrees) + self.costs[edge]
            flat_idx = search * stride + self.targets[edge]
            upper_bound = np.minimum(
                dist[flat_idx], dist[search * stride + goals[search]]
            )
            is_better = (
                (new_dist < upper_bound)
                & (new_dist <= max_cost)
                & (edge != closed_edges[search])
            )
            np.minimum.at(dist, flat_idx[is_better], new_dist[is_better])
            is_best = is_better & (new_dist == dist[flat_idx])
            via[flat_idx[is_best]] = edge[is_best]
            frontier = np.unique(flat_idx[is_best])

        improved = np.flatnonzero(via >= 0)
        via_edges = self.edges.take(via[improved])
        search = searches.take(improved // stride)
        columns = [
            *search.columns,
            via_edges["dst"],
            dist[improved],
            *via_edges.select(["edge", "first", "last", "region"]),
        ]
        return pa.table(
            columns,
            ["search", "goal", "node", "cost", "via", "first", "last", "author"],
        )


def _search_region(edges: pa.Table, labels: pa.Table, max_cost: float) -> pa.Table:
    graph = _RegionGraph(edges)
    active_searches = labels["search"].filter(labels["is_offer"]).unique()
    batch_size = _COSTS_AT_A_TIME // len(graph.nodes) + 1
    batches = (
        active_searches[start : start + batch_size]
        for start in range(0, len(active_searches) + 1, batch_size)
    )
    label_batches = (
        labels.filter(pc.is_in(labels["search"], batch)) for batch in batches
    )
    return pa.concat_tables(
        graph.spread(label_batch, max_cost) for label_batch in label_batches
    )
