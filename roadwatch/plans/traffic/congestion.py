"""Traffic jam detection using connected components of slow traffic in space and time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import floor_div
from roadwatch.operators.graphs import connected_components
from roadwatch.operators.joins import lookup_join
from roadwatch.schema import CARRIAGEWAY_KEY, LOCATION_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

# (slot, segment) offsets to four of a cell's eight neighbours; symmetry covers the other four.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def congestion_clusters(
    reports: DataFrame, slot_s: int = 300, slow_mph: int = 35, min_reports: int = 3
) -> DataFrame:
    """Return one row per traffic jam, with its extent, cell count and distinct vehicle count.

    A cell is one carriageway segment during one time slot. It is slow if it has at least
    ``min_reports`` reports and their mean speed is below ``slow_mph``. Adjacent slow cells,
    including diagonal neighbours, belong to the same jam.
    """
    cell_key = [*LOCATION_KEY, "slot"]
    slotted_reports = reports.withColumn(
        "slot", floor_div("time_s", slot_s).cast("int")
    )
    slow_cells = checkpoint_to_table(
        slotted_reports.groupBy(*cell_key)
        .agg(F.count("*").alias("n_reports"), F.sum("spd").alias("spd_sum"))
        .filter(F.col("n_reports") >= min_reports)
        .filter(F.col("spd_sum") < slow_mph * F.col("n_reports"))
        .select(*cell_key, _node_at_offset(0, 0).alias("node"))
    )
    neighbours = F.explode(
        F.array(*(_node_at_offset(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = slow_cells.select(
        *CARRIAGEWAY_KEY, F.col("node").alias("a"), neighbours.alias("b")
    ).join(
        slow_cells.withColumnRenamed("node", "b"), [*CARRIAGEWAY_KEY, "b"], "left_semi"
    )
    cluster_cells = slow_cells.join(
        connected_components(edges, CARRIAGEWAY_KEY), [*CARRIAGEWAY_KEY, "node"], "left"
    )
    cluster_cells = checkpoint_to_table(
        cluster_cells.select(
            *cell_key, F.coalesce("component", "node").alias("first_cell")
        )
    )

    cluster_key = [*CARRIAGEWAY_KEY, "first_cell"]
    extents = cluster_cells.groupBy(*cluster_key).agg(
        F.col("first_cell.slot").cast("int").alias("first_slot"),
        F.col("first_cell.seg").cast("int").alias("start_seg"),
        F.max("slot").alias("last_slot"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count("*").alias("n_cells"),
    )
    reports_by_cluster = lookup_join(slotted_reports, cluster_cells, cell_key).groupBy(
        *cluster_key
    )
    vehicle_counts = reports_by_cluster.agg(F.count_distinct("vid").alias("n_vehicles"))
    return extents.join(vehicle_counts, cluster_key).drop("first_cell")


def _node_at_offset(slot_offset: int, segment_offset: int) -> Column:
    return F.struct(
        (F.col("slot").cast("long") + slot_offset).alias("slot"),
        (F.col("seg").cast("long") + segment_offset).alias("seg"),
    )


def run_congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic jams and the segments and five-minute slots that each one covered."""
    return congestion_clusters(read_reports(spark, data_dir))
