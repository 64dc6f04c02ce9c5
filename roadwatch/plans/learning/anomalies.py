"""Anomaly scoring for tracks, to detect faults that no explicit rule covers."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    is_stationary,
    displacement_metres,
    seconds_between,
    fraction_where,
)
from roadwatch.schema import TRACK_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_EPSILON = 1e-12


def score_track_anomalies(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Score each track by its squared Mahalanobis distance from the mean. The average score is 5.

    The features are the mean and standard deviation of speed, the fraction of stationary reports,
    and the log distance (metres) and log duration (seconds). Scores are null if the feature
    covariance matrix is singular.
    """
    features = {
        "mean_spd": F.avg("spd"),
        "sd_spd": F.stddev_pop("spd"),
        "standing_share": fraction_where(is_stationary()),
        "log_metres": F.log1p(displacement_metres(F.min("pos"), F.max("pos"))),
        "log_seconds": F.log1p(seconds_between(F.min("time_s"), F.max("time_s"))),
    }
    tracks = checkpoint_to_table(
        reports.groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("n_reports"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(F.col("n_reports") >= min_reports)
    )
    score = _squared_mahalanobis_distance(tracks, list(features))
    return tracks.select(*TRACK_KEY, "n_reports", score.cast("double").alias("score"))


def _squared_mahalanobis_distance(df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the feature means and covariance, and return each row's squared distance as a column."""
    n_rows, means, covariance = df.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_cols)),
        F.array(
            *(F.array(*(F.covar_pop(a, b) for b in feature_cols)) for a in feature_cols)
        ),
    ).first()
    if n_rows <= len(feature_cols):
        return F.lit(None)
    stddevs = np.sqrt(np.diag(covariance))
    if np.any(stddevs <= _EPSILON * np.abs(means)):
        return F.lit(None)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() <= _EPSILON:
        return F.lit(None)
    centred = [F.col(name) - mean for name, mean in zip(feature_cols, means)]
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    return sum(
        sum(value * weight for value, weight in zip(centred, weights)) ** 2
        for weights in whitening_matrix.tolist()
    )


def run_track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each track."""
    return score_track_anomalies(read_reports(spark, data_dir))
