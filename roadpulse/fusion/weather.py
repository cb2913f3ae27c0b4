"""Point-in-time rain forecasts and the effect of rain on speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.analytics.speeds import filter_valid_speeds
from roadpulse.functions.clock import HOUR, hour_start
from roadpulse.functions.numbers import is_finite
from roadpulse.operators.joins import join_lookup
from roadpulse.scratch import materialize

HEAVY_RAIN_MM = 2.5

DISTRICT_HOUR_KEYS = ["district", "hour_start"]


def build_forecast_intervals(forecasts: DataFrame) -> DataFrame:
    """Split each forecast district-hour into validity intervals [`known_from`, `known_until`).

    The intervals cover the hour without overlap. Each holds the latest issued `rain_mm`, or null before the first
    forecast. Forecasts issued before the hour collapse into one interval, so an hour has multiple intervals only if
    forecasts were issued during it, and at most one per second. Ties on issue time resolve to the larger `rain_mm`.
    """
    valid_forecasts = forecasts.where(is_finite("rain_mm")).where(
        f"district IS NOT NULL AND rain_mm >= 0 AND hour_start % {HOUR} = 0 AND issued_at < try_add(hour_start, {HOUR})"
    )
    forecast_versions = valid_forecasts.selectExpr(
        *DISTRICT_HOUR_KEYS,
        "stack(2, hour_start, NULL, greatest(issued_at, hour_start), struct(issued_at, rain_mm)) (known_from, issue)",
    )
    intervals = forecast_versions.groupBy(*DISTRICT_HOUR_KEYS, "known_from").agg(
        F.max("issue")["rain_mm"].alias("rain_mm")
    )
    superseded_at = F.lead("known_from").over(
        Window.partitionBy(*DISTRICT_HOUR_KEYS).orderBy("known_from")
    )
    return intervals.withColumn(
        "known_until", F.coalesce(superseded_at, F.col("hour_start") + HOUR)
    )


def get_rain_as_of(forecasts: DataFrame, now: float) -> DataFrame:
    """Return each district's `rain_mm` for the hour containing `now`, using the latest forecast as of that time."""
    intervals = build_forecast_intervals(
        forecasts.where(F.col("hour_start") == now // HOUR * HOUR)
    )
    return intervals.where(
        (F.col("known_from") <= now) & (F.col("known_until") > now)
    ).select("district", "rain_mm")


def compute_speed_by_weather(
    readings: DataFrame, road_links: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each link's mean speed per rain category (dry, light, heavy, unknown) and its ratio to the dry mean."""
    readings_with_district = join_lookup(
        filter_valid_speeds(readings),
        road_links.select("link_id", "district"),
        ["link_id"],
        "left",
    )
    intervals = materialize(build_forecast_intervals(forecasts))
    rain_category = F.expr(f"""
        CASE WHEN rain_mm IS NULL THEN 'unknown'
             WHEN rain_mm = 0 THEN 'dry'
             WHEN rain_mm < {HEAVY_RAIN_MM} THEN 'light'
             ELSE 'heavy'
        END""")
    mean_speeds = (
        join_lookup(
            readings_with_district.withColumn("hour_start", hour_start()),
            intervals,
            DISTRICT_HOUR_KEYS,
            "left",
        )
        .where(
            "known_from IS NULL OR (timestamp >= known_from AND timestamp < known_until)"
        )
        .groupBy("link_id", rain_category.alias("weather"))
        .agg(F.count("*").alias("n_readings"), F.avg("avg_speed").alias("mean_speed"))
    )
    dry_speed = F.max(F.expr("if(weather = 'dry', mean_speed, NULL)")).over(
        Window.partitionBy("link_id")
    )
    return mean_speeds.withColumn("ratio_to_dry", F.try_divide("mean_speed", dry_speed))
