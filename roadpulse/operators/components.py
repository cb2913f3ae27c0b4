"""Connected and strongly connected components using graph contraction.

Each task merges the nodes of each component within one bounded range partition of the edges. Spark then builds the
much smaller contracted graph, and the process repeats on it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import join_lookup
from roadpulse.operators.paths import find_shortest_paths
from roadpulse.operators.ranking import number_rows
from roadpulse.operators.regions import MIN_REGIONS, choose_region_count
from roadpulse.scratch import materialize

# Contraction has stalled when more than this fraction of the edges remains after a pass.
_STALL_RATIO = 0.75


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct([(name, pa.int64()) for name in names]))
    )


def _dfs_postorder(start, adjacency: dict, visited: set) -> list:
    """Return the unvisited nodes reachable from `start` in depth-first postorder, adding them to `visited`."""
    postorder = []
    stack = [] if start in visited else [(start, iter(adjacency.get(start, ())))]
    visited.add(start)
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_node)
            stack.append((next_node, iter(adjacency.get(next_node, ()))))
    return postorder


def _find_local_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    adjacency = defaultdict(list)
    for scope, src, dst in _iter_tuples(batches):
        adjacency[scope, src].append((scope, dst))
        adjacency[scope, dst].append((scope, src))
    visited = set()
    rows = [
        (*member, root[1])
        for root in sorted(adjacency)
        for member in _dfs_postorder(root, adjacency, visited)
    ]
    yield _to_record_batch(rows, "scope", "node", "root")


def _find_local_strong_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Kosaraju's algorithm and map each node to its component's smallest node, omitting self-mappings."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in _iter_tuples(batches):
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited = set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited = set()
    components = (
        sorted(_dfs_postorder(start, predecessors, visited))
        for start in reversed(postorder)
    )
    yield _to_record_batch(
        [(node, component[0]) for component in components for node in component[1:]],
        "node",
        "root",
    )


def _range_partition_edges(
    edges: DataFrame, count: int, *partition_cols: Column | str
) -> DataFrame:
    """Range-partition the edges, or coalesce if `count` is 1: the final pass must see all edges in one partition."""
    return (
        edges.coalesce(1)
        if count == 1
        else edges.repartitionByRange(count, *partition_cols)
    )


def _relabel(
    df: DataFrame, node_col: str, merges: DataFrame, *scope_cols: str
) -> DataFrame:
    mapping = merges.select(
        *scope_cols, F.col("node").alias(node_col), F.col("component").alias("_new")
    )
    joined = join_lookup(df, mapping, [*scope_cols, node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).select(df.columns)


def connected_components(edges: DataFrame, min_regions: int = MIN_REGIONS) -> DataFrame:
    """Label each `node` with its connected `component`, identified by the component's smallest node.

    `edges` is undirected, with non-null integer columns `scope`, `one` and `other`. Each scope is a separate graph.
    """
    edges = materialize(
        edges.selectExpr(
            "scope", "greatest(one, other) AS one", "least(one, other) AS other"
        )
    )
    n_regions = choose_region_count(edges, edges.count(), min_regions)
    partitioned = _range_partition_edges(edges, n_regions, *edges.columns)
    roots = materialize(
        partitioned.mapInArrow(
            _find_local_connected_components, "scope bigint, node bigint, root bigint"
        )
    )
    if n_regions == 1:
        return roots.withColumnRenamed("root", "component")

    # A node that appears in several regions connects its local roots.
    min_roots = roots.groupBy("scope", "node").agg(F.min("root").alias("component"))
    root_edges = roots.join(min_roots, ["scope", "node"]).where("root != component")
    merges = connected_components(
        root_edges.selectExpr("scope", "root AS one", "component AS other").distinct(),
        1,
    )
    return materialize(_relabel(min_roots, "component", merges, "scope"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return materialize(
        _relabel(_relabel(edges, "src", merges), "dst", merges)
        .where("src != dst")
        .distinct()
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _split_by_pivots(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find components whose cycles span regions. Return their merges and the edges that may be in other components.

    Nodes are ranked by hash, then labelled with the minimum rank among their ancestors and among their descendants.
    A node whose two labels are equal is in the same component as the pivot with that rank. Nodes that differ in
    either label are in different components.
    """
    ranked = number_rows(
        _distinct_nodes(edges), [F.xxhash64("node"), "node"], "cost"
    ).withColumn("search", F.lit(""))
    ancestors, descendants = (
        find_shortest_paths(
            edges.selectExpr(
                "'' AS edge", f"{src_col} AS src", f"{dst_col} AS dst", "0 AS cost"
            ),
            ranked,
        )
        for src_col, dst_col in (("src", "dst"), ("dst", "src"))
    )
    labels = ancestors.selectExpr("node", "cost AS above").join(
        descendants.selectExpr("node", "cost AS below"), "node"
    )
    labels = materialize(labels)
    pivots = ranked.selectExpr("double(cost) AS above", "node AS component")
    merges = materialize(
        join_lookup(labels.where("above = below"), pivots, ["above"]).select(
            "node", "component"
        )
    )
    for endpoint in ("src", "dst"):
        unresolved = labels.where("above != below").selectExpr(
            f"node AS {endpoint}", f"struct(above, below) AS {endpoint}_marks"
        )
        edges = join_lookup(edges, unresolved, [endpoint])
    return merges, materialize(
        edges.where("src_marks = dst_marks").select("src", "dst")
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its strongly connected `component`, identified by a representative node.

    `edges` is directed, with columns `src` and `dst`.
    """
    assignments = _distinct_nodes(edges).withColumn("component", F.col("node"))
    edges = materialize(edges.select("src", "dst").where("src != dst").distinct())
    n_edges, min_regions = edges.count(), MIN_REGIONS
    while n_edges:
        n_regions = choose_region_count(edges, n_edges, min_regions)
        # Partition by the sorted endpoints to keep both directions of a two-way street in one region.
        partitioned = _range_partition_edges(
            edges, n_regions, F.least("src", "dst"), F.greatest("src", "dst")
        )
        roots = partitioned.mapInArrow(
            _find_local_strong_components, "node bigint, root bigint"
        )
        merges = materialize(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        assignments = materialize(_relabel(assignments, "component", merges))
        if n_regions == 1:
            break
        edges = _contract_edges(edges, merges)
        prev_n_edges = n_edges
        n_edges = edges.count()
        min_regions = 1
        if (
            n_edges > _STALL_RATIO * prev_n_edges
            and choose_region_count(edges, n_edges, 1) > 1
        ):
            merges, edges = _split_by_pivots(edges)
            assignments = materialize(_relabel(assignments, "component", merges))
            n_edges = edges.count()
    return assignments
