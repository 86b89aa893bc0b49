"""Anomaly detection, machine learning models and approximate aggregations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periapsis.models import magnitudes, novelty
from periapsis.operators import anomalies, sketches
from periapsis.plans import training
from periapsis.queries.common import observations
from periapsis.sources.warehouse import Warehouse


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each date's volume, mean velocity and mean distance deviate sharply from the previous four weeks."""
    return anomalies.daily_anomalies(observations(spark, data_dir))


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity and distance outliers within each orbiting body."""
    return anomalies.measurement_outliers(observations(spark, data_dir))


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and distance baselines per orbiting body, removing outliers by sigma clipping."""
    return anomalies.sigma_clipped_baselines(observations(spark, data_dir))


def hazard_prediction(
    spark: SparkSession, data_dir: str, first_new_date: date = date(2025, 8, 1)
) -> DataFrame:
    """Predict the probability that each new object is hazardous, using a model trained on earlier objects."""
    return training.score_new_objects(
        Warehouse.temporary(spark), observations(spark, data_dir), first_new_date
    )


def magnitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing magnitudes from each row's estimated diameter."""
    return magnitudes.impute_magnitudes(observations(spark, data_dir))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each row from its magnitude, diameter, velocity and distance."""
    return novelty.anomaly_scores(observations(spark, data_dir))


def approx_unique_objects_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct object counts per week, per month and overall from stored daily sketches."""
    sketch_table = Warehouse.temporary(spark).daily_sketches
    sketch_table.append(sketches.daily_sketches(observations(spark, data_dir)))
    return sketches.period_rollup(sketch_table.read())


def approx_rolling_unique_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct object counts over the 7-day and 30-day rolling windows ending on each date."""
    return sketches.rolling_objects(
        sketches.daily_sketches(observations(spark, data_dir))
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of distance, velocity and diameter per date."""
    return sketches.daily_quantiles(observations(spark, data_dir))


def approx_frequent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: objects that account for a large share of the table's rows."""
    return sketches.frequent_objects(observations(spark, data_dir))
