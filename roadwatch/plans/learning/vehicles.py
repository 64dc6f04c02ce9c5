"""Vehicle classification and driving style clustering based on driving behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import is_moving, fraction_where
from roadwatch.plans.learning.models import (
    TRAIN_TEST_SPLIT_S,
    classify,
    repartition_deterministically,
    with_features,
)
from roadwatch.plans.speeding.radar import is_speeding
from roadwatch.schema import PLAUSIBLE_MPH, SHOULDER_LANE
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.workspace import checkpoint_to_table

_CRUISING_MPH = 40
_KMEANS_N_INIT = 3


def classify_vehicles(
    reports: DataFrame, vehicle_records: DataFrame, split_s: int = TRAIN_TEST_SPLIT_S
) -> DataFrame:
    """Predict the class of each vehicle first seen at or after ``split_s``.

    The model is trained on the speed and lane features of vehicles seen earlier.
    ``vehicle_class`` comes from the latest register record, so a high-confidence prediction that
    differs from it indicates a record worth reviewing.
    """
    cruise_spd = F.when(
        F.col("spd").between(_CRUISING_MPH, max(PLAUSIBLE_MPH)), F.col("spd")
    )
    travel_lane = F.when(F.col("lane").between(1, SHOULDER_LANE - 1), F.col("lane"))
    features = {
        "mean_spd": F.avg(cruise_spd),
        "sd_spd": F.stddev_pop(cruise_spd),
        "top_spd": F.max(cruise_spd),
        **{
            f"over_{limit}": fraction_where(cruise_spd > limit)
            for limit in (55, 60, 65, 70, 80, 90)
        },
        **{
            f"in_lane_{lane}": fraction_where(travel_lane == lane)
            for lane in range(1, SHOULDER_LANE)
        },
    }
    vehicle_features = reports.groupBy("vid").agg(
        F.min("time_s").alias("first_s"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    labels = vehicle_records.groupBy("vid").agg(
        F.max_by("vehicle_class", F.struct("valid_from_s", "record_id")).alias(
            "vehicle_class"
        )
    )
    vehicles = checkpoint_to_table(vehicle_features.join(labels, "vid", "left"))
    is_before_split = F.col("first_s") < split_s
    training = vehicles.filter(is_before_split & F.isnotnull("vehicle_class"))
    predictions = classify(
        training,
        vehicles.filter(~is_before_split),
        ["vid"],
        list(features),
        "vehicle_class",
    )
    return predictions.select("vid", "vehicle_class", "predicted", "confidence")


def cluster_driving_styles(
    reports: DataFrame, k: int = 4, min_reports: int = 10
) -> DataFrame:
    """Cluster vehicles by moving speed (mean and standard deviation) and speeding fraction.

    Scales the three features to unit variance, runs k-means with several seeds and keeps the
    lowest-cost model. ``cluster_no`` is ordered by mean speed, with 0 as the slowest cluster.
    """
    features = {
        "mean_spd": F.avg("spd"),
        "sd_spd": F.stddev_pop("spd"),
        "speeding_share": fraction_where(is_speeding()),
    }
    vehicles = checkpoint_to_table(
        reports.filter(is_moving())
        .groupBy("vid")
        .agg(
            *(expr.alias(name) for name, expr in features.items()),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= min_reports)
        .drop("n")
    )
    stddevs = vehicles.agg(*map(F.stddev_pop, features)).first()
    scaled = {
        f"scaled_{name}": F.col(name) / stddev
        for name, stddev in zip(features, stddevs)
        if stddev and stddev > 1e-9
    }
    if not scaled:
        return vehicles.withColumn("cluster_no", F.lit(0))

    training = with_features(
        repartition_deterministically(vehicles, ["vid"]).withColumns(scaled),
        list(scaled),
    )
    training = checkpoint_to_table(training)
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, tol=0.01) for seed in range(_KMEANS_N_INIT)
    ]
    best_model = min(
        (kmeans.fit(training) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(training)
    clusters_by_speed = (
        assignments.groupBy("prediction")
        .agg(F.avg("mean_spd").alias("pace"))
        .sort("pace")
    )
    cluster_order = F.lit(
        [cluster.prediction for cluster in clusters_by_speed.collect()]
    )
    cluster_no = F.array_position(cluster_order, F.col("prediction")).cast("int") - 1
    return assignments.select("vid", *features, cluster_no.alias("cluster_no"))


def run_vehicle_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of newly seen vehicles from their driving behaviour."""
    records = read_table(spark, data_dir, "vehicle_records")
    return classify_vehicles(read_reports(spark, data_dir), records)


def run_driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles."""
    return cluster_driving_styles(read_reports(spark, data_dir))
