"""Evaluate the models on held-out data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.analytics.sql import SPEEDS_CTE
from roadpulse.fusion.sql import INCIDENTS_CTE
from roadpulse.models import detector, forecast, imputation, queries, rhythms
from roadpulse.models.linear import fit_least_squares, fit_logistic, read_scalars
from roadpulse.operators.neighbours import find_nearest_neighbours
from roadpulse.schemas import READING_SCHEMA
from roadpulse.serving.readings import get_latest_timestamp
from roadpulse.sources.datasets import load
from tests.support import assert_same_rows, collect_rows, run_sql

FORECAST_ROWS_SQL = f"""
WITH {SPEEDS_CTE}
SELECT link_id, hour_start, avg(avg_speed), lag(avg(avg_speed)) OVER (PARTITION BY link_id ORDER BY hour_start) AS last
FROM speeds GROUP BY link_id, hour_start
QUALIFY last IS NOT NULL AND hour_start > (SELECT (floor(max("timestamp") / 3600) - 24) * 3600 FROM traffic_data)"""

IMPUTATION_ROWS_SQL = """
WITH marked AS (
    SELECT *, coalesce(isfinite(avg_speed) AND avg_speed > 0, false) AS usable,
           usable AND floor("timestamp") % 10 <> 0 AS known
    FROM traffic_data)
SELECT link_id, "timestamp", if(usable, 'held_out', 'unusable'), if(usable, avg_speed, NULL),
       avg(avg_speed) FILTER (known) OVER (PARTITION BY link_id) AS link_mean
FROM marked QUALIFY NOT known AND link_mean IS NOT NULL"""

DETECTOR_ROWS_SQL = f"""
WITH {SPEEDS_CTE}, {INCIDENTS_CTE}
SELECT link_id, "timestamp",
       EXISTS (FROM incidents i
               WHERE i.link_id = s.link_id AND started_at <= "timestamp" AND "timestamp" < ended_at)::INT
FROM speeds s WHERE "timestamp" >= (SELECT max("timestamp") - 172800 FROM traffic_data)"""

PROFILE_ROWS_SQL = f"""
WITH {SPEEDS_CTE},
hours AS (SELECT link_id, hour_of_day, avg(avg_speed) AS speed FROM speeds GROUP BY ALL)
SELECT link_id, base, list(speed / base ORDER BY hour_of_day)
FROM (SELECT *, avg(speed) OVER (PARTITION BY link_id) AS base FROM hours) GROUP BY ALL HAVING count(*) = 24"""


def _mean_absolute_error(pdf, prediction_col: str) -> float:
    return (pdf[prediction_col] - pdf["actual_speed"]).abs().mean()


def _perturb_readings(readings_df, condition):
    """Alter speeds and travel times where `condition` holds, then repartition to change the row order."""
    perturbed_cols = {
        name: F.when(condition, F.col(name) / 3).otherwise(F.col(name))
        for name in ("avg_speed", "travel_time")
    }
    return readings_df.withColumns(perturbed_cols).repartition(3)


@pytest.mark.parametrize(
    ("n_examples", "slope", "fitted"), [(30, 2, 2), (30, -1, -1), (0, 2, 0.5)]
)
def test_least_squares_fits_small_samples_and_falls_back_to_priors(
    spark, n_examples, slope, fitted
):
    features = ["id / 10 AS x", "sin(id) AS a", "cos(id) AS b", "0D AS unseen"]
    train_df = spark.range(n_examples).selectExpr(
        *features, f"{slope} * id / 10 AS label"
    )
    weights = fit_least_squares(train_df, {"x": 0.5, "a": 0.0, "b": 0.0, "unseen": 7.0})
    assert weights == pytest.approx(
        {"intercept": 0, "x": fitted, "a": 0, "b": 0, "unseen": 7}, abs=0.01
    )


def test_logistic_fit_handles_small_feature_differences(spark):
    """The odds are 1 to 3 at -0.007 and 3 to 1 at 0.007."""
    train_df = spark.range(400_000).selectExpr(
        "(id % 2 - 0.5D) * 0.014 AS x", "int(id % 8 IN (0, 1, 3, 5)) AS label"
    )
    assert fit_logistic(train_df, {"x": -1.0}) == pytest.approx(
        {"intercept": 0, "x": np.log(3) / 0.007}, rel=0.01
    )


def test_logistic_fit_warns_on_single_class(spark, caplog):
    weights = fit_logistic(
        spark.range(9).selectExpr("0D AS x", "0 AS label"), {"x": -1.0}
    )
    assert (
        weights["x"] == -1
        and weights["intercept"] < -3
        and "both labels" in caplog.text
    )


def test_forecast_outperforms_last_speed_baseline(spark, sample_dir, tmp_path):
    result_df = queries.speed_forecast(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result_df.drop("predicted_speed"), run_sql(sample_dir, FORECAST_ROWS_SQL)
    )
    pdf = result_df.toPandas()
    assert len(pdf) >= 1000 and _mean_absolute_error(
        pdf, "predicted_speed"
    ) <= 0.9 * _mean_absolute_error(pdf, "last_speed")
    expected = {
        "model_error": _mean_absolute_error(pdf, "predicted_speed"),
        "last_error": _mean_absolute_error(pdf, "last_speed"),
    }
    assert read_scalars(spark, f"{tmp_path}/metrics") == pytest.approx(expected)


def test_forecast_does_not_leak_data_from_target_hour_or_later(
    spark, awkward_dir, tmp_path
):
    readings_df = load(spark, awkward_dir, "traffic_data")
    cutoff = (get_latest_timestamp(readings_df) // 3600 - 10) * 3600
    original_df = forecast.backtest(readings_df, f"{tmp_path}/honest")
    perturbed_df = forecast.backtest(
        _perturb_readings(readings_df, F.col("timestamp") >= cutoff),
        f"{tmp_path}/tampered",
    )
    assert_same_rows(
        original_df.drop("predicted_speed"), run_sql(awkward_dir, FORECAST_ROWS_SQL)
    )
    assert all(0 < row.predicted_speed < np.inf for row in original_df.collect())
    up_to_cutoff = [
        df.where(F.col("hour_start") <= cutoff) for df in (original_df, perturbed_df)
    ]
    original_rows, perturbed_rows = (
        sorted(collect_rows(df.drop("actual_speed", "last_speed")))
        for df in up_to_cutoff
    )
    assert original_rows == perturbed_rows != []


def test_imputation_halves_error_of_link_mean_baseline(spark, sample_dir):
    result_df = queries.speed_imputation(spark, sample_dir)
    assert_same_rows(
        result_df.drop("estimated_speed"), run_sql(sample_dir, IMPUTATION_ROWS_SQL)
    )
    pdf = result_df.where("kind = 'held_out'").toPandas()
    assert len(pdf) >= 1000 and _mean_absolute_error(
        pdf, "estimated_speed"
    ) <= 0.5 * _mean_absolute_error(pdf, "link_mean")


def test_imputation_does_not_leak_held_out_values(spark, awkward_dir):
    readings_df = load(spark, awkward_dir, "traffic_data")
    original_df = imputation.estimate_speeds(readings_df)
    perturbed_df = imputation.estimate_speeds(
        _perturb_readings(readings_df, F.floor("timestamp") % 10 == 0)
    )
    assert_same_rows(
        original_df.drop("estimated_speed"), run_sql(awkward_dir, IMPUTATION_ROWS_SQL)
    )
    columns = ["link_id", "timestamp", "estimated_speed"]
    original_rows, perturbed_rows = (
        sorted(collect_rows(df.select(columns))) for df in (original_df, perturbed_df)
    )
    assert original_rows == perturbed_rows and all(
        0 < estimate < np.inf for _, _, estimate in original_rows
    )


def test_detector_meets_roc_auc_threshold(spark, sample_dir, tmp_path):
    result_df = queries.incident_detector(spark, sample_dir, str(tmp_path))
    assert_same_rows(result_df.drop("score"), run_sql(sample_dir, DETECTOR_ROWS_SQL))
    pdf = result_df.toPandas()
    positive_scores, negative_scores = (
        pdf.score[pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    assert len(positive_scores) >= 100 and auc >= 0.9
    assert read_scalars(spark, f"{tmp_path}/metrics") == pytest.approx(
        {"area_under_roc": auc}
    )


def test_detector_does_not_leak_future_readings_or_reports(
    spark, awkward_dir, tmp_path
):
    readings_df = load(spark, awkward_dir, "traffic_data")
    reports_df = load(spark, awkward_dir, "incident_reports")
    now = get_latest_timestamp(readings_df)
    masked_reports_df = reports_df.withColumn(
        "link_id",
        F.when(F.col("started_at") < now - detector.TEST_SECONDS, F.col("link_id")),
    )
    after_cutoff = F.col("timestamp") > now - 86400
    original_df = detector.backtest(readings_df, reports_df, f"{tmp_path}/honest")
    perturbed_df = detector.backtest(
        _perturb_readings(readings_df, after_cutoff),
        masked_reports_df,
        f"{tmp_path}/tampered",
    )
    assert_same_rows(original_df.drop("score"), run_sql(awkward_dir, DETECTOR_ROWS_SQL))
    original_rows, perturbed_rows = (
        sorted(collect_rows(df.where(~after_cutoff).drop("label")))
        for df in (original_df, perturbed_df)
    )
    assert original_rows == perturbed_rows != [] and all(
        0 <= score <= 1 for _, _, score in original_rows
    )


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir, tmp_path):
    result_df = queries.link_profile_clusters(
        spark, sample_dir, output=f"{tmp_path}/means"
    )
    assert_same_rows(
        result_df.drop("cluster", "distance"), run_sql(sample_dir, PROFILE_ROWS_SQL)
    )
    pdf = result_df.toPandas()
    profiles = np.stack(pdf.profile)
    centroids = np.array(
        [profiles[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(pdf)), pdf.cluster])
    assert (pdf.distance <= distances.min(axis=1) + 0.001).all()
    assert (
        len(pdf) >= 50
        and (pdf.distance**2).sum()
        <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    saved_pdf = spark.read.parquet(f"{tmp_path}/means").orderBy("cluster").toPandas()
    assert np.allclose(np.stack(saved_pdf.mean_profile), centroids)

    rerun_df = rhythms.cluster_profiles(
        load(spark, sample_dir, "traffic_data").repartition(7), f"{tmp_path}/again"
    )
    assert_same_rows(
        rerun_df.select("link_id", "cluster"), result_df.select("link_id", "cluster")
    )


@pytest.mark.parametrize("shapes", [2, 4])
def test_no_cluster_is_empty_while_distinct_profiles_remain(spark, tmp_path, shapes):
    """Cluster forty flat profiles plus up to three links with a one-hour speed spike of decreasing size."""
    spikes = [0.0] * 40 + [50.0, 1e-3, 2e-6][: shapes - 1]
    readings = [
        (str(n), 30 + spike * (hour == 8), 1, hour * 3600.0)
        for n, spike in enumerate(spikes)
        for hour in range(24)
    ]
    assignments_df = rhythms.cluster_profiles(
        spark.createDataFrame(readings, READING_SCHEMA), f"{tmp_path}/means"
    )
    assert sorted(
        count for _, count in assignments_df.groupBy("cluster").count().collect()
    ) == [1] * (shapes - 1) + [40]


def test_clustering_skips_link_with_overflowing_speeds(spark, tmp_path):
    speeds = {"sound": 30.0, "broken": 1e308}
    readings = [
        (link, speed, 1, hour * 3600.0)
        for link, speed in speeds.items()
        for hour in range(24)
    ]
    assignments_df = rhythms.cluster_profiles(
        spark.createDataFrame(readings, READING_SCHEMA), f"{tmp_path}/means"
    )
    assert collect_rows(assignments_df.select("link_id", "cluster", "distance")) == [
        ("sound", 0, 0.0)
    ]


def _assert_nearest_neighbours(actual, vectors: dict, count: int = 5) -> None:
    ids = list(vectors)
    points = np.array(list(vectors.values()))
    count = min(count, len(ids) - 1)
    actual = sorted(actual)
    assert [row[:2] for row in actual] == [
        (point_id, rank) for point_id in sorted(ids) for rank in range(1, count + 1)
    ]
    assert len(
        {
            (point_id, neighbour_id)
            for point_id, _, neighbour_id, _ in actual
            if point_id != neighbour_id
        }
    ) == len(actual)
    kth_distances = {
        point_id: np.sort(np.linalg.norm(points - vectors[point_id], axis=1))[count]
        for point_id in ids
    }
    distances = np.array([row[3] for row in actual])
    assert np.allclose(
        distances,
        [
            np.linalg.norm(np.subtract(vectors[row[0]], vectors[row[2]]))
            for row in actual
        ],
    )
    assert (np.diff(distances.reshape(len(ids), count)) >= 0).all()
    assert sum(
        distance <= kth_distances[point_id] + 1e-9
        for point_id, _, _, distance in actual
    ) >= 0.9 * len(actual)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_similar_links(request, spark, data):
    data_dir = request.getfixturevalue(data)
    profiles = {
        link: profile
        for link, _, profile in collect_rows(run_sql(data_dir, PROFILE_ROWS_SQL))
    }
    _assert_nearest_neighbours(
        collect_rows(queries.approx_similar_links(spark, data_dir)), profiles
    )


@pytest.mark.parametrize("n_points", [1, 3, 3000])
def test_nearest_neighbours_on_random_vectors_with_duplicates(spark, n_points):
    points = np.random.default_rng(0).normal(size=(n_points, 24))
    points[::3] = points[0]
    vectors = {str(index): point for index, point in enumerate(points.tolist())}
    neighbours_df = find_nearest_neighbours(
        spark.createDataFrame(vectors.items(), "id string, vector array<double>"), 5
    )
    _assert_nearest_neighbours(
        collect_rows(neighbours_df.select("id", "position", "neighbour", "distance")),
        vectors,
    )
