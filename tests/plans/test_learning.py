"""Tests that the models beat naive baselines on held-out data without leaking future data."""

import numpy as np
import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadwatch.plans.learning.anomalies import score_track_anomalies
from roadwatch.plans.learning.forecasts import (
    predict_section_travel_times,
    forecast_segment_speeds,
)
from roadwatch.plans.learning.models import TRAIN_TEST_SPLIT_S
from roadwatch.plans.learning.stop_causes import classify_stop_causes
from roadwatch.plans.learning.vehicles import cluster_driving_styles, classify_vehicles
from roadwatch.plans.sections.traversals import find_timed_traversals
from roadwatch.sources.tables import SCHEMAS, read_reports, read_table
from tests.support import archive, assert_rows, make_segment_crossing_reports, frame

NOW_S = 12_000


def with_perturbed_future(reports):
    """Overwrite speeds from ``NOW_S`` onward with a low constant to expose data leakage."""
    return reports.withColumn(
        "spd", F.when(F.col("time_s") < NOW_S, F.col("spd")).otherwise(3)
    )


def assert_same_predictions(left, right, keys, column):
    left, right = (
        pdf.sort_values(keys, ignore_index=True)[column] for pdf in (left, right)
    )
    assert len(left) > 20
    pd.testing.assert_series_equal(left, right)


def accuracy_gain_over_baseline(result, label_col, baseline_class):
    assert result.predicted.notna().all() and result.confidence.between(0, 1).all()
    labeled = result.dropna(subset=label_col)
    return (labeled.predicted == labeled[label_col]).mean() - (
        labeled[label_col] == baseline_class
    ).mean()


def test_stop_cause_classifier_beats_baseline_without_leakage(spark, medium_data):
    reports = read_reports(spark, medium_data)
    calls = read_table(spark, medium_data, "patrol_calls")
    calls_pdf = calls.where("vid IS NOT NULL").toPandas()
    result = classify_stop_causes(reports, calls).toPandas()
    assert sorted(result.call_id) == sorted(
        calls_pdf[calls_pdf.time_s >= TRAIN_TEST_SPLIT_S].call_id
    )
    assert (
        accuracy_gain_over_baseline(
            result,
            "finding",
            calls_pdf[calls_pdf.time_s < TRAIN_TEST_SPLIT_S].finding.mode()[0],
        )
        >= 0.2
    )

    masked_cols = {
        "finding": F.when(F.col("time_s") < TRAIN_TEST_SPLIT_S, F.col("finding")),
        "note": F.lit(""),
    }
    masked_calls = calls.withColumns(masked_cols)
    perturbed = classify_stop_causes(
        with_perturbed_future(reports), masked_calls
    ).toPandas()
    past_calls = calls_pdf[calls_pdf.time_s < NOW_S][["call_id"]]
    assert_same_predictions(
        result.merge(past_calls), perturbed.merge(past_calls), "call_id", "confidence"
    )


def test_vehicle_classifier_beats_baseline(spark, medium_data):
    records = read_table(spark, medium_data, "vehicle_records")
    result = classify_vehicles(read_reports(spark, medium_data), records).toPandas()
    assert accuracy_gain_over_baseline(result, "vehicle_class", "car") >= 0.04


def test_classifier_handles_single_class_or_empty_training_set(spark):
    # Once a session has observed metrics, models that reference it cannot be serialized for tasks.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    reports = archive(
        spark,
        [{"vid": 1}, {"vid": 2, "time_s": TRAIN_TEST_SPLIT_S, "spd": -1, "lane": 9}],
    )
    records = frame(spark, [(1, 1, 0, None, "bus", None)], SCHEMAS["vehicle_records"])
    assert_rows(classify_vehicles(reports, records), [(2, None, "bus", 1.0)])
    assert_rows(classify_vehicles(reports, records.limit(0)), [])


def test_segment_speed_forecast_beats_baseline_without_leakage(spark, medium_data):
    reports = read_reports(spark, medium_data)
    result = forecast_segment_speeds(reports).toPandas()
    keys = ["xway", "dir", "seg", "window_start"]
    reports_pdf = reports.toPandas().assign(
        window_start=lambda pdf: pdf.time_s // 300 * 300
    )
    mean_speeds = reports_pdf.groupby(keys).spd.mean().reset_index()
    window_pairs = mean_speeds.assign(
        window_start=mean_speeds.window_start + 300
    ).merge(mean_speeds, on=keys)
    expected = window_pairs[
        window_pairs.window_start >= TRAIN_TEST_SPLIT_S
    ].sort_values(keys)
    np.testing.assert_allclose(
        result.sort_values(keys).drop(columns="predicted_spd"), expected
    )

    def rmse(column):
        return np.sqrt(((result[column] - result.actual_spd) ** 2).mean())

    assert result.predicted_spd.between(0, 150).all()
    assert rmse("predicted_spd") <= 0.92 * rmse("previous_spd")
    perturbed = forecast_segment_speeds(with_perturbed_future(reports)).toPandas()
    past_filter = f"window_start <= {NOW_S}"
    assert_same_predictions(
        result.query(past_filter), perturbed.query(past_filter), keys, "predicted_spd"
    )


def test_travel_time_prediction_beats_baseline_without_leakage(spark, medium_data):
    reports = read_reports(spark, medium_data)
    result = predict_section_travel_times(reports).toPandas()
    traversals = find_timed_traversals(reports).toPandas()
    median_s = (
        traversals[traversals.time2 < TRAIN_TEST_SPLIT_S].eval("time2 - time1").median()
    )
    assert len(result) == (traversals.time1 >= TRAIN_TEST_SPLIT_S).sum()
    mae_s = (result.predicted_s - result.actual_s).abs().mean()
    assert mae_s <= 0.9 * (median_s - result.actual_s).abs().mean()
    perturbed = predict_section_travel_times(with_perturbed_future(reports)).toPandas()
    past_filter = f"time1 < {NOW_S}"
    keys = ["vid", "xway", "dir", "time1"]
    assert_same_predictions(
        result.query(past_filter), perturbed.query(past_filter), keys, "predicted_s"
    )


def test_travel_time_prediction_handles_no_training_data_and_invalid_speed(spark):
    reports = archive(
        spark,
        make_segment_crossing_reports(
            range(TRAIN_TEST_SPLIT_S, TRAIN_TEST_SPLIT_S + 150, 30), spd=-1
        ),
    )
    (traversal,) = predict_section_travel_times(reports).collect()
    assert traversal.actual_s == 120 and 0 < traversal.predicted_s < 3600


def test_driving_style_clusters_are_compact_and_ordered_by_speed(spark, medium_data):
    result = cluster_driving_styles(read_reports(spark, medium_data)).toPandas()
    features = result[["mean_spd", "sd_spd", "speeding_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.cluster_no).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.mean_spd.is_monotonic_increasing
    )
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == result.cluster_no).mean() >= 0.97
    assert (
        squared_distances[result.index, result.cluster_no].sum() <= 0.42 * scaled.size
    )


def test_driving_styles_with_fewer_vehicles_than_clusters(spark):
    reports = archive(
        spark, [{"vid": 1, "spd": 80}, {"vid": 2, "spd": 40}] * 10 + [{"vid": 3}] * 9
    )
    assert_rows(
        cluster_driving_styles(reports),
        [(1, 80.0, 0.0, 0.0, 1), (2, 40.0, 0.0, 0.0, 0)],
    )
    assert_rows(
        cluster_driving_styles(reports.where("vid = 1")), [(1, 80.0, 0.0, 0.0, 0)]
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, messy_data):
    reports = read_reports(spark, messy_data)
    keys = ["vid", "xway", "dir"]
    features = np.array(
        [
            [
                track.spd.mean(),
                track.spd.std(ddof=0),
                (track.spd == 0).mean(),
                *(
                    np.log1p(float(int(v.max()) - int(v.min())))
                    for v in (track.pos, track.time_s)
                ),
            ]
            for _, track in reports.toPandas().groupby(keys)
            if len(track) >= 10
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    expected = (scaled @ np.linalg.inv(np.cov(scaled.T, bias=True)) * scaled).sum(
        axis=1
    )
    scores = score_track_anomalies(reports).toPandas().sort_values(keys).score
    np.testing.assert_allclose(scores, expected, rtol=1e-7)

    moving_only_scores = score_track_anomalies(reports.where("spd > 0"))
    assert_rows(moving_only_scores.select("score").distinct(), [(None,)])
