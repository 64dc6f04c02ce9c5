"""Detection of vehicles that travel together, such as platoons and road races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import floor_div, is_moving, seconds_between
from roadwatch.operators.graphs import connected_components
from roadwatch.operators.joins import lookup_join, proximity_join, semi_join, anti_join
from roadwatch.operators.ranking import top_n_per_group
from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of, min_of
from roadwatch.schema import LOCATION_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

# A time-position cell with more reports than this is treated as dense rather than normal traffic.
CROWD_SIZE = 64
MIN_SEGMENTS = 6
WITHIN_S = 5
_POINT_COLUMNS = (*LOCATION_KEY, "time_s", "pos")
_VEHICLE_SEGMENT_KEY = ("vid", "xway", "seg")


def find_convoy_links(
    points: DataFrame,
    within_s: int = WITHIN_S,
    within_m: int = 100,
    min_segments: int = MIN_SEGMENTS,
) -> DataFrame:
    """Return vehicle pairs (``a < b``) that are close in at least ``min_segments`` segments.

    Reports are compared only within small time-position cells, but the join is still quadratic in
    dense cells. A pair that matches in six segments must match at least once outside a vehicle's
    five densest segments. Candidate pairs are therefore generated outside those segments, and only
    the candidates are checked inside them. This pruning loses no links.
    """
    tolerances = {"time_s": within_s, "pos": within_m}
    points = points.select(*_POINT_COLUMNS, "vid")
    dense_segments = checkpoint_to_table(
        _find_densest_vehicle_segments(points, tolerances, min_segments - 1)
    )
    match_columns = [
        F.col("a.vid").alias("vid"),
        F.col("b.vid").alias("partner"),
        "xway",
        "seg",
    ]

    sparse_matches = proximity_join(
        anti_join(points, dense_segments, *_VEHICLE_SEGMENT_KEY),
        points,
        LOCATION_KEY,
        tolerances,
    )
    matches = sparse_matches.filter(F.col("a.vid") < F.col("b.vid")).select(
        *match_columns
    )
    if not dense_segments.isEmpty():
        matches = checkpoint_to_table(matches)
        candidate_pairs = (
            semi_join(matches, dense_segments, "vid")
            .select("vid", "partner")
            .distinct()
        )
        candidate_points = lookup_join(
            semi_join(points, dense_segments, *_VEHICLE_SEGMENT_KEY),
            candidate_pairs,
            ["vid"],
        )
        partner_points = points.withColumn("partner", F.col("vid"))
        dense_matches = proximity_join(
            candidate_points, partner_points, [*LOCATION_KEY, "partner"], tolerances
        )
        matches = matches.union(dense_matches.select(*match_columns))
    return (
        matches.groupBy(F.col("vid").alias("a"), F.col("partner").alias("b"))
        .agg(F.count_distinct("xway", "seg").alias("n_segments"))
        .filter(F.col("n_segments") >= min_segments)
    )


def _get_moving_points(reports: DataFrame) -> DataFrame:
    """Return moving vehicles' points, excluding shared ids seen on two highways in one second."""
    highway_ranges = Series.of_distinct(
        reports, ["vid"], ["time_s"], low=min_of("xway"), high=max_of("xway")
    )
    shared_ids = highway_ranges.rows.filter(F.col("low") != F.col("high"))
    moving_points = reports.filter(is_moving()).select(*_POINT_COLUMNS, "vid")
    return anti_join(moving_points, shared_ids, "vid")


def _filter_points_with_neighbours(points: DataFrame, within_s: int) -> DataFrame:
    """Keep distinct points that have another point in the same segment within ``within_s``.

    Isolated points cannot match in the proximity join.
    """
    segment_points = Series.of_distinct(points, LOCATION_KEY, ["time_s", "pos", "vid"])
    gaps = seconds_between("prev_time_s", "time_s"), seconds_between(
        "time_s", "next_time_s"
    )
    with_neighbours = segment_points.with_previous("time_s").with_next("time_s")
    return with_neighbours.rows.filter(F.least(*gaps) <= within_s).select(
        *_POINT_COLUMNS, "vid"
    )


def _find_densest_vehicle_segments(
    points: DataFrame, tolerances: dict[str, int], n: int
) -> DataFrame:
    """Return up to ``n`` segments per vehicle in which it was in a dense cell, densest first."""
    bucket_columns = {
        f"{name}_patch": floor_div(name, tolerance + 1)
        for name, tolerance in tolerances.items()
    }
    bucketed_points = points.withColumns(bucket_columns)
    cell_key = [*LOCATION_KEY, *bucket_columns]
    dense_cells = checkpoint_to_table(
        bucketed_points.groupBy(*cell_key).count().filter(F.col("count") > CROWD_SIZE)
    )
    densities = (
        lookup_join(bucketed_points, dense_cells, cell_key)
        .groupBy(*_VEHICLE_SEGMENT_KEY)
        .agg(F.max("count").alias("size"))
    )
    return top_n_per_group(densities, ["vid"], [F.desc("size"), "xway", "seg"], n)


def find_convoy_groups(
    reports: DataFrame, min_segments: int = MIN_SEGMENTS, **tolerances: int
) -> DataFrame:
    """Return each linked vehicle with its link count and group, labelled by the minimum ``vid``.

    Links are defined by :func:`find_convoy_links`. Vehicles whose non-isolated points are identical
    have the same links, so only one representative is paired and its duplicates are just counted.
    """
    points = checkpoint_to_table(
        _filter_points_with_neighbours(
            _get_moving_points(reports), tolerances.get("within_s", WITHIN_S)
        )
    )
    track_groups = checkpoint_to_table(_group_identical_tracks(points, min_segments))
    is_representative = F.col("vid") == F.col("first")
    representative_points = anti_join(
        points, track_groups.filter(~is_representative), "vid"
    )
    links = checkpoint_to_table(
        find_convoy_links(
            representative_points, min_segments=min_segments, **tolerances
        ).select("a", "b")
    )

    symmetric_links = links.union(links.select("b", "a")).toDF("first", "vid")
    weighted_links = lookup_join(
        symmetric_links,
        track_groups.filter(is_representative).select("vid", "n_twins"),
        ["vid"],
    )
    duplicate_counts = track_groups.filter(
        is_representative & (F.col("n_twins") > 1)
    ).select("first", F.col("n_twins") - 1)
    links_by_representative = (
        weighted_links.select("first", "n_twins")
        .union(duplicate_counts)
        .groupBy("first")
    )
    linked_representatives = checkpoint_to_table(
        links_by_representative.agg(F.sum("n_twins").alias("n_links"))
        .join(connected_components(links).toDF("first", "group_vid"), "first", "left")
        .withColumn("group_vid", F.coalesce("group_vid", "first"))
    )
    members = lookup_join(track_groups, linked_representatives, ["first"])
    group_sizes = members.groupBy("group_vid").agg(F.count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_vid"]).select(
        "vid", "group_vid", "group_size", "n_links"
    )


def _group_identical_tracks(points: DataFrame, min_segments: int) -> DataFrame:
    """Group vehicles seen in at least ``min_segments`` segments by a hash of their points.

    Each vehicle gets its group's minimum ``vid`` as ``first`` and its group's size as ``n_twins``.
    """
    hash_exprs = (
        F.bit_xor(F.xxhash64(F.lit(seed), *_POINT_COLUMNS)) for seed in range(2)
    )
    segment_hashes = (
        points.groupBy(*_VEHICLE_SEGMENT_KEY)
        .agg(*hash_exprs)
        .toDF(*_VEHICLE_SEGMENT_KEY, "low", "high")
    )
    vehicle_hashes = checkpoint_to_table(
        segment_hashes.groupBy("vid")
        .agg(
            *(F.bit_xor(name).alias(name) for name in ("low", "high")),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= min_segments)
    )
    vehicles_by_hash = vehicle_hashes.groupBy("low", "high")
    track_groups = vehicles_by_hash.agg(
        F.min("vid").alias("first"), F.count("*").alias("n_twins")
    )
    return lookup_join(vehicle_hashes, track_groups, ["low", "high"]).select(
        "vid", "first", "n_twins"
    )


def run_convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of vehicles that travel together."""
    return find_convoy_groups(read_reports(spark, data_dir))
