"""Queries that train and apply the models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.layers.from_dataset import read_trips
from meterlake.models import anomalies, forecast, trip_models, zone_kinds


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip fares from the 25th of each month onward, training on earlier days."""
    return trip_models.held_out_fares(read_trips(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations from the 25th of each month onward, training on earlier days."""
    return trip_models.held_out_durations(read_trips(spark, data_dir))


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a 25%+ tip on card trips from the 25th of each month onward."""
    return trip_models.held_out_tips(read_trips(spark, data_dir))


def infer_unrecorded_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute card or cash for each trip with an unrecorded payment type."""
    return trip_models.infer_payments(read_trips(spark, data_dir))


def inferred_card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly card versus cash share, weighting unrecorded payments by probability."""
    return trip_models.card_share_by_month(read_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each zone's daily pickup forecast against actuals for the last four weeks."""
    return forecast.backtest_demand(read_trips(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profiles."""
    return zone_kinds.cluster_zones(read_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing feature for each valid trip."""
    return anomalies.score_trips(read_trips(spark, data_dir))
