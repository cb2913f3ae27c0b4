"""Test the graph operators against brute-force results on multi-region graphs with shuffled node IDs."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse import scratch
from roadpulse.network.queries import fastest_routes, network_speed_map
from roadpulse.operators import paths
from roadpulse.operators.components import connected_components, strong_components
from roadpulse.scratch import materialize
from roadpulse.settings import REGION_EDGES
from tests.support import assert_same_rows, collect_rows, run_sql

EDGE_SCHEMA = "edge string, src bigint, dst bigint, cost double"


def _compute_shortest_path_costs(edges, start, max_cost=math.inf):
    costs, changed = {start: 0.0}, True
    while changed:
        changed = False
        for source, target, cost in edges:
            total = costs.get(source, math.inf) + cost
            if total <= max_cost and total < costs.get(target, math.inf):
                costs[target], changed = total, True
    return costs


def _find_reachable_nodes(edges, start):
    return set(_compute_shortest_path_costs([(*edge, 0) for edge in edges], start))


def test_batched_searches_with_max_cost_match_brute_force(cramped, monkeypatch):
    monkeypatch.setattr(paths, "SEARCHES_PER_TASK", 4)
    rng = random.Random(0)
    edges = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(25), float(rng.randrange(5)))
        for _ in range(70)
    ]
    edges_df = cramped.createDataFrame(
        edges, "src bigint, dst bigint, cost double"
    ).withColumn("edge", F.lit("any"))
    starts_df = cramped.range(25).selectExpr(
        "string(id) AS search", "id AS node", "0 AS cost"
    )
    expected = [
        (str(start), *label)
        for start in range(25)
        for label in _compute_shortest_path_costs(edges, start, 6).items()
    ]
    assert_same_rows(
        paths.find_shortest_paths(edges_df, starts_df, max_cost=6).drop("via"), expected
    )


def test_search_converges_on_long_cycle_with_shuffled_ids(spark):
    nodes = random.Random(0).sample(range(10**6), 5000)
    cycle = [
        (str(index), node, nodes[(index + 1) % len(nodes)], 1.0)
        for index, node in enumerate(nodes)
    ]
    edges_df = spark.createDataFrame(
        [*cycle, ("shortcut", nodes[0], nodes[-1], 9.0)], EDGE_SCHEMA
    )
    shortcut_df = edges_df.where("edge = 'shortcut'")
    paths_df = paths.find_shortest_paths(
        edges_df, shortcut_df.selectExpr("'' AS search", "src AS node", "0 AS cost")
    )
    assert_same_rows(
        paths_df.select("node", "cost"), zip(nodes, [*map(float, range(4999)), 9.0])
    )
    assert_same_rows(
        paths.find_shortest_detours(edges_df, shortcut_df, max_cost=4999),
        [("shortcut", 4999.0)],
    )


def test_search_on_shuffled_grid_converges_in_few_steps_and_writes_only_improvements(
    spark,
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(REGION_EDGES.key, "500")
    ids = dict(
        zip(itertools.product(range(40), repeat=2), rng.sample(range(10**6), 1600))
    )
    edges = [
        (ids[x, y], ids[neighbour], float(rng.randint(5, 9)))
        for x, y in ids
        for neighbour in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1))
        if neighbour in ids
    ]
    edges_df = materialize(
        session.createDataFrame(
            [(str(n), *edge) for n, edge in enumerate(edges)], EDGE_SCHEMA
        )
    )
    start_df = session.range(1).selectExpr(
        "'' AS search", f"{ids[0, 0]} AS node", "0 AS cost", "NULL AS goal"
    )
    labels = (
        paths.compute_label_updates(edges_df, start_df, math.inf)
        .orderBy("step", "is_offer")
        .collect()
    )
    assert labels[-1].step <= 20, "the far corner is 78 links away"

    region_costs, best_costs = {}, {}
    for label in labels:
        assert label.is_offer or label.cost < region_costs.get(
            (label.region, label.node), math.inf
        )
        region_costs[label.region, label.node] = min(
            label.cost, region_costs.get((label.region, label.node), math.inf)
        )
        best_costs[label.node] = min(label.cost, best_costs.get(label.node, math.inf))
    assert len({region for region, _ in region_costs}) == 13
    assert best_costs == _compute_shortest_path_costs(edges, ids[0, 0])


def test_search_cleans_up_intermediate_scratch_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    edges_df = spark.createDataFrame(
        [(str(n), n, n + 1, 0.0) for n in range(20)] + [("back", 3, 1, 0.0)],
        EDGE_SCHEMA,
    )
    paths_df = paths.find_shortest_paths(
        edges_df, spark.range(1).selectExpr("'' AS search", "id AS node", "0 AS cost")
    )
    assert_same_rows(
        paths_df.select("node", "via"),
        [(0, None), *((n + 1, str(n)) for n in range(20))],
    )
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample_dir"), ("cramped", "awkward_dir")]
)
def test_speed_map_matches_linear_system_solution(request, session, data):
    data_dir = request.getfixturevalue(data)
    speed_ratios_sql = """
        SELECT link_id, from_node, to_node, speed_limit, (
            SELECT median(avg_speed) FROM traffic_data t WHERE t.link_id = r.link_id AND isfinite(avg_speed)
                AND avg_speed > 0 AND "timestamp" >= (SELECT max("timestamp") - 3600 FROM traffic_data)) / speed_limit
        FROM road_links r WHERE speed_limit > 0"""
    links, starts, ends, limits, ratios = zip(
        *collect_rows(run_sql(data_dir, speed_ratios_sql))
    )
    measured_mask = np.array([ratio is not None for ratio in ratios])
    adjacency = np.array(
        [[end is not None and end == start for start in starts] for end in ends]
    )
    neighbours = (
        (adjacency | adjacency.T)
        & ~np.eye(len(links), dtype=bool)
        & ~measured_mask[:, None]
    )
    observed = np.array(ratios, float)
    solution = np.linalg.solve(
        np.diag(neighbours.sum(1) + 1) - neighbours,
        np.where(measured_mask, observed, np.nanmean(observed)),
    )

    actual = {
        row[0]: row[1:]
        for row in collect_rows(
            network_speed_map(request.getfixturevalue(session), data_dir)
        )
    }
    assert len(actual) == len(links) and 0 < measured_mask.sum() < len(links)
    for link, is_measured, ratio, limit in zip(links, measured_mask, solution, limits):
        assert actual[link][0] == ("measured" if is_measured else "estimated")
        assert actual[link][1:] == pytest.approx((ratio, ratio * limit), rel=1e-3)


def test_connected_components_of_chain_star_and_random_graphs(cramped):
    rng = random.Random(0)
    chain = rng.sample(range(-50, 500), 150)
    edges_by_scope = {
        1: list(zip(chain, chain[1:])),
        2: [(1000, leaf) for leaf in range(60)],
        3: [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(99, 99)],
    }
    edge_rows = [
        (scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges
    ]
    expected = {
        (
            scope,
            node,
            min(_find_reachable_nodes(edges + [edge[::-1] for edge in edges], node)),
        )
        for scope, edges in edges_by_scope.items()
        for node in {node for edge in edges for node in edge}
    }
    edges_df = cramped.createDataFrame(
        edge_rows, "scope bigint, one bigint, other bigint"
    )
    assert_same_rows(connected_components(edges_df), expected)


def test_strong_components_with_cycles_spanning_regions(cramped):
    nodes = random.Random(0).sample(range(100), 22)
    cycles = [nodes[:8], nodes[8:14], nodes[14:20]]
    edges = [edge for cycle in cycles for edge in zip(cycle, cycle[1:] + cycle[:1])]
    edges += [
        (nodes[0], nodes[8]),
        (nodes[9], nodes[20]),
        (nodes[20], nodes[14]),
        (nodes[21], nodes[21]),
    ]
    components_df = strong_components(
        cramped.createDataFrame(edges, "src bigint, dst bigint")
    )
    groups_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        groups_df, [(sorted(group),) for group in [*cycles, nodes[20:21], nodes[21:]]]
    )


@pytest.mark.parametrize(
    ("data", "origin"), [("sample_dir", None), ("awkward_dir", 0), ("awkward_dir", 404)]
)
def test_fastest_routes_form_shortest_path_tree_from_origin(
    request, spark, data, origin
):
    data_dir = request.getfixturevalue(data)
    link_costs_sql = """
        SELECT link_id, from_node, to_node, coalesce(
            (SELECT arg_max(travel_time, "timestamp") FROM traffic_data t
             WHERE t.link_id = r.link_id AND travel_time > 0),
            CASE WHEN length_m > 0 AND speed_limit > 0 THEN 3.6::DOUBLE * length_m / speed_limit END)
        FROM road_links r"""
    links = {
        row[0]: row[1:]
        for row in collect_rows(run_sql(data_dir, link_costs_sql))
        if None not in row
    }
    start = min(source for source, _, _ in links.values()) if origin is None else origin
    expected = _compute_shortest_path_costs(links.values(), start)

    routes = collect_rows(fastest_routes(spark, data_dir, origin))
    assert_same_rows([route[:2] for route in routes], expected.items())
    for node, seconds, via in routes:
        assert (via is None) == (node == start)
        if via is not None:
            source, target, cost = links[via]
            assert (target, expected[source] + cost) == (node, pytest.approx(seconds))
