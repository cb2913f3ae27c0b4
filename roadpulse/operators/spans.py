"""Find a small set of time ranges covering a DataFrame, so that lookups can prune the rest of a long history."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import HOUR, period_index

MAX_SPANS = 32
_MAX_PERIODS = 10_000


def find_covering_spans(
    df: DataFrame, seconds: Column, margin: float = 0
) -> list[tuple[float, float]]:
    """Return up to `MAX_SPANS` sorted, disjoint, closed intervals covering each row's time plus or minus `margin`.

    Intervals are split at the largest gaps longer than an hour, so an outlier timestamp adds only one narrow interval.
    """
    period, bounds = HOUR, None
    while bounds is None or len(bounds) > _MAX_PERIODS:
        grouped = df.where(seconds.isNotNull()).groupBy(period_index(seconds, period))
        bounds = (
            grouped.agg(F.min(seconds) - margin, F.max(seconds) + margin)
            .limit(_MAX_PERIODS + 1)
            .collect()
        )
        period *= 1000.0
    if not bounds:
        return []
    _, starts, ends = zip(*sorted(bounds))
    gaps = sorted((starts[i] - ends[i - 1], i) for i in range(1, len(bounds)))
    split_points = sorted(i for gap, i in gaps[-(MAX_SPANS - 1) :] if gap > HOUR)
    return [
        (starts[first], ends[end - 1])
        for first, end in zip([0, *split_points], [*split_points, len(bounds)])
    ]


def within(seconds: Column, spans: list[tuple[float, float]]) -> Column:
    return reduce(
        operator.or_, (seconds.between(*span) for span in spans), F.lit(False)
    )
