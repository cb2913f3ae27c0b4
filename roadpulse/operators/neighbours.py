"""Approximate nearest neighbour search using an inverted file (IVF) index with a calibrated probe count.

The vector space is partitioned into about sqrt(n) cells around randomly sampled points. Each point is indexed in its
nearest cell and probes its few nearest cells for neighbours. The number of probes needed depends on the data, so it
is first estimated from the exact neighbours of a few hundred sample points.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.ranking import top_per_key
from roadpulse.operators.skew import SALT, with_salts
from roadpulse.scratch import materialize

# Cap the number of cells because their centres are broadcast.
MAX_CELLS = 65_536
TRIAL_POINTS = 512
_MAX_DISTANCES_PER_BLOCK = 4_000_000

_MATCH_SCHEMA = "id string, neighbour string, distance double"


def _find_nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's `count` nearest candidates, nearest first. Runs in blocks to bound memory."""
    count = min(count, len(candidates))
    squared_norms = np.square(candidates).sum(axis=1)
    block_size = max(1, _MAX_DISTANCES_PER_BLOCK // len(candidates))
    indices = []
    for start in range(0, len(queries), block_size):
        scores = squared_norms - 2 * queries[start : start + block_size] @ candidates.T
        top_k = np.argpartition(scores, count - 1, axis=1)[:, :count]
        indices.append(
            np.take_along_axis(
                top_k, np.take_along_axis(scores, top_k, axis=1).argsort(axis=1), axis=1
            )
        )
    return np.concatenate(indices)


def _find_matches(
    seekers: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Find the `count` + 1 nearest `members` and their cells for each query in `seekers`, then drop self-matches."""
    if seekers.empty or members.empty:
        return pd.DataFrame(columns=["id", "neighbour", "distance", "cell"])
    query_vectors = np.stack(seekers["vector"])
    member_vectors = np.stack(members["vector"])
    indices = _find_nearest_indices(query_vectors, member_vectors, count + 1)
    query_idx = np.repeat(np.arange(len(query_vectors)), indices.shape[1])
    member_idx = indices.ravel()
    matches = pd.DataFrame(
        {
            "id": seekers["id"].to_numpy()[query_idx],
            "neighbour": members["id"].to_numpy()[member_idx],
            "distance": np.linalg.norm(
                query_vectors[query_idx] - member_vectors[member_idx], axis=1
            ),
            "cell": members["cell"].to_numpy()[member_idx],
        }
    )
    return matches[matches["id"] != matches["neighbour"]]


def _assign_cells(points: DataFrame, centres: Broadcast, n_probes: int) -> DataFrame:
    @F.pandas_udf("array<int>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _find_nearest_indices(
                    np.stack(vectors), centres.value, n_probes
                ).astype("int32")
            )
        )

    return points.withColumn("cell", F.explode_outer(nearest_cells("vector")))


def _estimate_search_depth(
    sample: pd.DataFrame,
    members: DataFrame,
    centres: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach the target `recall` on the `sample` points."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(partial(_find_matches, sample, count=count), batches)

    candidates = members.mapInPandas(search_partition, f"{_MATCH_SCHEMA}, cell int")
    ground_truth = (
        top_per_key(candidates, ["id"], ["distance", "neighbour"], count)
        .select("id", "cell")
        .collect()
    )
    vectors_by_id = dict(zip(sample["id"], sample["vector"]))
    probe_counts = []
    for point_id, cell in ground_truth:
        centre_distances = np.linalg.norm(centres - vectors_by_id[point_id], axis=1)
        probe_counts.append(
            np.count_nonzero(centre_distances <= centre_distances[cell])
        )
    return max(1, int(np.quantile(probe_counts or [1], recall, method="higher")))


def find_nearest_neighbours(
    points: DataFrame, count: int, recall: float = 0.98
) -> DataFrame:
    """Return `count` approximate nearest neighbours per point, ranked by `position`, with their exact `distance`.

    `points` has a string `id` and a `vector`. `recall` is the target fraction of results that are true nearest
    neighbours. A point gets fewer than `count` only if there are not enough other points.
    """
    points = materialize(points)
    n_points = points.count()
    if n_points == 0:
        return points.selectExpr(
            "id", "id AS neighbour", "0D AS distance", "0 AS position"
        )

    # Identical vectors are interchangeable as neighbours, so keep at most `count` + 1 of each to avoid skewed cells.
    capped_points = materialize(top_per_key(points, ["vector"], ["id"], count + 1))
    n_cells = min(MAX_CELLS, math.isqrt(n_points) + count + 1)
    centre_rows = (
        capped_points.where("position = 1")
        .orderBy(F.xxhash64("id"), "id")
        .limit(n_cells)
        .select("vector")
        .collect()
    )
    centres = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in centre_rows])
    )
    members = materialize(_assign_cells(capped_points.drop("position"), centres, 1))

    sample = points.orderBy(F.hash("id"), "id").limit(TRIAL_POINTS).toPandas()
    # Each cell contains at least its centre, so probing `count` + 1 cells always yields enough neighbours.
    n_probes = max(
        count + 1, _estimate_search_depth(sample, members, centres.value, count, recall)
    )
    queries, members = with_salts(
        materialize(_assign_cells(points, centres, n_probes)), members, ["cell"]
    )
    cogrouped = queries.groupBy("cell", SALT).cogroup(members.groupBy("cell", SALT))
    candidates = cogrouped.applyInPandas(
        lambda left, right: _find_matches(left, right, count),
        f"{_MATCH_SCHEMA}, cell int",
    )
    return top_per_key(
        candidates.drop("cell"), ["id"], ["distance", "neighbour"], count
    )
