from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.analytics import queries, sketches
from roadpulse.sources.datasets import load
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_percentile_rank_error_is_within_two_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT link_id, list(avg_speed) FROM traffic_data WHERE isfinite(avg_speed) AND avg_speed > 0 GROUP BY 1"
    speeds = {
        link: np.array(values)
        for link, values in collect_rows(run_sql(data_dir, query))
    }
    estimates = collect_rows(queries.approx_speed_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(link, len(values)) for link, values in speeds.items()],
    )
    for link, _, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.15, 0.5, 0.85), values):
            assert (speeds[link] < value).mean() <= quantile + 0.02
            assert (speeds[link] <= value).mean() >= quantile - 0.02


def test_sketches_stay_small_and_accurate_for_high_volume_link(spark):
    readings_df = spark.range(1, 500_001).selectExpr(
        "'a' link_id", "double(id) avg_speed", "double(id) timestamp"
    )
    sketches_df = sketches.build_daily_speed_sketches(readings_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 32_000
    estimates = sketches.estimate_speed_percentiles(sketches_df).first()
    assert estimates[2:] == pytest.approx([75_000, 250_000, 425_000], abs=10_000)


def test_estimates_distinct_links_per_hour_and_trailing_day(spark):
    links_by_hour = {
        hour: range(hour * 900, hour * 900 + 12_000) for hour in (0, 1, 23, 24, 60)
    } | {100: [""]}
    rows = [
        (str(link), hour * 3600 + 0.5)
        for hour, links in links_by_hour.items()
        for link in links
    ] * 2
    estimates = collect_rows(
        sketches.estimate_active_links(
            spark.createDataFrame(rows, "link_id string, timestamp double")
        )
    )
    assert sorted(row[0] // 3600 for row in estimates) == list(links_by_hour)
    for hour_start, n_readings, hourly_estimate, daily_estimate in estimates:
        hour = hour_start // 3600
        day_links = {
            link
            for h, links in links_by_hour.items()
            if hour - 24 < h <= hour
            for link in links
        }
        assert n_readings == 2 * len(links_by_hour[hour])
        assert (hourly_estimate, daily_estimate) == pytest.approx(
            (len(links_by_hour[hour]), len(day_links)), rel=0.05
        )


def test_per_link_sample_is_uniform_complete_and_deterministic(spark, sample_dir):
    rows_by_link = defaultdict(list)
    for link, *values in collect_rows(
        run_sql(sample_dir, 'FROM traffic_data ORDER BY "timestamp"')
    ):
        rows_by_link[link].append(repr(values))
    sample = collect_rows(
        queries.sample_per_link(spark, sample_dir).orderBy("link_id", "draw_no")
    )

    relative_ranks = defaultdict(list)
    for link, draw_no, *values, n_stored in sample:
        relative_ranks[link].append(rows_by_link[link].index(repr(values)) / n_stored)
        assert (draw_no, n_stored) == (
            len(relative_ranks[link]),
            len(rows_by_link[link]),
        )
    for link, rows in rows_by_link.items():
        assert relative_ranks[link] == sorted(set(relative_ranks[link])) and len(
            relative_ranks[link]
        ) == min(20, len(rows))
    in_older_half = [
        rank < 0.5
        for link, ranks in relative_ranks.items()
        for rank in ranks
        if len(rows_by_link[link]) >= 100
    ]
    assert len(in_older_half) >= 1000 and 0.43 <= np.mean(in_older_half) <= 0.57

    shuffled_df = load(spark, sample_dir, "traffic_data").repartition(5)
    assert_same_rows(sketches.sample_readings_per_link(shuffled_df), sample)
    assert (
        sketches.sample_readings_per_link(shuffled_df, seed=1)
        .subtract(sketches.sample_readings_per_link(shuffled_df))
        .count()
        > 1000
    )
