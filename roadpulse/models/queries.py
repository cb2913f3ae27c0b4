"""Train and evaluate models on the tables in a data directory. `output` is a new directory for the saved model."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models import detector, forecast, imputation, rhythms
from roadpulse.scratch import scratch_path
from roadpulse.sources.datasets import load


def speed_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each link's mean speed one hour ahead, backtesting on the last day."""
    return forecast.backtest(
        load(spark, data_dir, "traffic_data"),
        output or scratch_path(spark, "forecast-model"),
    )


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid speeds, along with a held-out sample for evaluation."""
    return imputation.estimate_speeds(load(spark, data_dir, "traffic_data"))


def incident_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the incident probability of each reading in the last two days, using reports only as labels."""
    readings = load(spark, data_dir, "traffic_data")
    reports = load(spark, data_dir, "incident_reports")
    return detector.backtest(
        readings, reports, output or scratch_path(spark, "detector-model")
    )


def link_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, output: str | None = None
) -> DataFrame:
    """Cluster links by daily profile, for example into morning-peak and evening-peak roads."""
    readings = load(spark, data_dir, "traffic_data")
    return rhythms.cluster_profiles(
        readings, output or scratch_path(spark, "cluster-means"), clusters
    )


def approx_similar_links(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each link's approximate nearest neighbours by daily profile, as fallbacks if its sensor fails."""
    return rhythms.find_similar_links(load(spark, data_dir, "traffic_data"), count)
