"""Speeding fines with a per-vehicle cooldown after each fine.

Each fine depends recursively on the previous one, so a window function cannot compute them. To
avoid skew from a hot vehicle id landing in a single task, each timeline is split into time blocks
that are processed in parallel:

1. A cooldown carried into a block expires within one cooldown period of the block's start, so only
   a few timestamps can be its first fine. Compute the block's fines for each of these candidates.
2. Link each candidate's last fine to the next eligible first fine. Follow the links from the
   vehicle's earliest fine using pointer doubling to select one candidate per block.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import floor_div, wide
from roadwatch.operators.graphs import find_reachable_nodes
from roadwatch.operators.joins import as_of_join
from roadwatch.plans.speeding.radar import (
    FINE_COLUMNS,
    RADAR_LIMIT_MPH,
    compute_fines_with_report_id,
)
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

COOLDOWN_S = 300
_COOLDOWNS_PER_BLOCK = 48
_DETAIL_COLUMNS = ("report_id", "xway", "seg", "dir", "spd")


def compute_speed_fines_with_cooldown(
    reports: DataFrame, limit_mph: int = RADAR_LIMIT_MPH, cooldown_s: int = COOLDOWN_S
) -> DataFrame:
    """Fine a speeding report only if the vehicle's last fine is at least ``cooldown_s`` old.

    Speeding reports during a cooldown are suppressed and do not extend it. ``n_absorbed`` counts
    them, and ``max_spd`` is the maximum speed across them and the fined report. Timestamp ties are
    broken by the lowest report id.
    """
    if cooldown_s < 1:
        raise ValueError("The cooldown must last at least a second")
    violations = checkpoint_to_table(
        compute_fines_with_report_id(reports, limit_mph)
        .groupBy("vid", "time_s")
        .agg(
            *(F.min_by(name, "report_id").alias(name) for name in _DETAIL_COLUMNS),
            F.count("*").alias("n_reports"),
            F.max("spd").alias("max_spd"),
        )
    )
    fine_slot = floor_div("fined_s", cooldown_s)
    cooldowns = _select_fine_times(violations, cooldown_s).withColumn(
        "slot", F.explode(F.array(fine_slot, fine_slot + 1))
    )
    return (
        violations.withColumn("slot", floor_div("time_s", cooldown_s))
        .join(cooldowns, ["vid", "slot"])
        .filter((F.col("time_s") - F.col("fined_s")).between(0, cooldown_s - 1))
        .groupBy("vid", "fined_s")
        .agg(
            *(
                F.min_by(name, "time_s").alias(name)
                for name in (*_DETAIL_COLUMNS, "time_s")
            ),
            (F.sum("n_reports") - 1).alias("n_absorbed"),
            F.max("max_spd").alias("max_spd"),
        )
        .select("report_id", *FINE_COLUMNS, "n_absorbed", "max_spd")
    )


def _select_fine_times(violations: DataFrame, cooldown_s: int) -> DataFrame:
    """Select which of each vehicle's distinct speeding timestamps trigger a fine."""
    block = floor_div("time_s", cooldown_s * _COOLDOWNS_PER_BLOCK).alias("block")
    blocks = violations.groupBy("vid", block).agg(
        F.sort_array(F.collect_list(wide("time_s"))).alias("times")
    )

    def build_fine_sequence(first_fine_s: Column) -> Column:
        def append_if_eligible(acc: Column, time_s: Column) -> Column:
            is_eligible = time_s - F.element_at(acc, -1) >= cooldown_s
            return F.when(is_eligible, F.concat(acc, F.array(time_s))).otherwise(acc)

        return F.aggregate("times", F.array(first_fine_s), append_if_eligible)

    n_in_first_cooldown = F.size(
        F.filter("times", lambda t: t < F.col("times")[0] + cooldown_s)
    )
    sequences = F.transform(
        F.slice("times", 1, n_in_first_cooldown + 1), build_fine_sequence
    )
    candidates = checkpoint_to_table(
        blocks.select("vid", F.explode(sequences).alias("fines"))
    )

    # Negate the timestamps so the as-of join looks forward to the next eligible first fine.
    first_fine_s = F.col("fines")[0]
    node = F.struct("vid", first_fine_s.alias("first_s"))
    expiries = candidates.select(
        "vid", node.alias("node"), -F.element_at("fines", -1) - cooldown_s
    )
    successors = candidates.select(
        "vid", (-first_fine_s).alias("since"), node.alias("successor")
    )
    edges = as_of_join(
        expiries.toDF("vid", "node", "at"), successors, ["vid"], "at", "since"
    )
    start_nodes = (
        candidates.groupBy("vid").agg(F.min(node).alias("node")).select("node")
    )
    reachable = find_reachable_nodes(
        start_nodes, edges.select("node", "successor").dropna()
    )
    selected = candidates.join(reachable, node == F.col("node"), "left_semi")
    return selected.select("vid", F.explode("fines").alias("fined_s"))


def run_speed_fines_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine each speeding vehicle at most once every five minutes."""
    return compute_speed_fines_with_cooldown(read_reports(spark, data_dir))
