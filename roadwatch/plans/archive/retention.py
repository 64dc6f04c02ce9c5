"""Archive retention: purge old reports unless they are evidence for a fine or an accident alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import SECONDS_PER_HOUR, is_stationary
from roadwatch.operators.joins import interval_join, lookup_join
from roadwatch.plans.sections.traversals import CONTROLLED_SECTION, section_speed_fines
from roadwatch.plans.speeding.radar import is_speeding
from roadwatch.plans.stops.episodes import find_stop_episodes
from roadwatch.schema import ARCHIVE_SCHEMA, FIELDS, VEHICLE_DIRECTION_KEY, TRACK_KEY
from roadwatch.sources import files
from roadwatch.sources.batches import AppendTable
from roadwatch.sources.tables import is_complete, read_table
from roadwatch.sources.workspace import (
    checkpoint_to_table,
    resolve_output_folder,
    short_lived_checkpoints,
)


def with_retention_reason(
    archive: DataFrame, retention_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Add the first matching retention ``reason`` to each row, or null if it can be purged.

    A complete report is evidence of ``speed`` if it is over the limit, of a ``section`` fine if it
    belongs to the fined session, and of an ``accident`` if it belongs to a stop. Any report is
    ``recent`` if it was received at most ``retention_s`` before the latest one.
    """
    reports = archive.filter(is_complete())
    interval = ("time1", "time2")

    def find_evidence(
        points: DataFrame, events: DataFrame, keys: list[str], label: str
    ) -> DataFrame:
        points = points.select("report_id", *keys, "time_s")
        matched = interval_join(
            points, events.select(*keys, *interval), keys, "time_s", interval
        )
        return matched.select("report_id", F.lit(label).alias("proves"))

    in_section, stationary = map(
        reports.where, (CONTROLLED_SECTION.holds_report(), is_stationary())
    )
    evidence = find_evidence(
        in_section, section_speed_fines(reports), [*TRACK_KEY], "section"
    ).union(
        find_evidence(
            stationary,
            find_stop_episodes(reports),
            [*VEHICLE_DIRECTION_KEY, "pos"],
            "accident",
        )
    )
    top_reason = F.max_by("proves", F.col("proves") == "section").alias("proves")
    with_evidence = lookup_join(
        archive,
        checkpoint_to_table(evidence.groupBy("report_id").agg(top_reason)),
        ["report_id"],
        "left",
    )
    max_received_s = archive.agg(F.max("received_s")).first()[0] or 0
    reason = F.coalesce(
        F.when(is_complete() & is_speeding(), "speed"),
        "proves",
        F.when(F.col("received_s") >= max_received_s - retention_s, "recent"),
    )
    return with_evidence.withColumn("reason", reason).drop("proves")


class RetainedArchive:
    """An archive stored as versioned snapshots, where the latest complete one is the current table.

    A purge writes a new snapshot, so an interrupted purge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = f"{ARCHIVE_SCHEMA}, reason STRING"
        self._editions = AppendTable(spark, files.join_path(folder, "archive"), schema)

    def create(self, archive: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self._editions.last_batch():
            self._editions.write(
                archive.withColumn("reason", F.lit(None).cast("string"))
            )

    def rows(self) -> DataFrame:
        """Return the current snapshot, with each row's retention ``reason`` from the last purge."""
        return self._editions.read(self._editions.last_batch())

    def purge(self, retention_s: int = SECONDS_PER_HOUR) -> list[int]:
        """Drop rows with no retention reason, and delete older snapshots written by this run.

        Returns the version numbers of older snapshots left by other runs. They are no longer part
        of the table, and their owner is responsible for deleting the ``archive/batch=<n>`` folders.
        """
        version = self._editions.next_batch_no()
        with short_lived_checkpoints(self._spark):
            with_reason = with_retention_reason(self.rows(), retention_s)
            self._editions.write(with_reason.filter(F.isnotnull("reason")), version)
        self._editions.retire(before=version)
        return self._editions.batches()[:-1]


def run_archive_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the archive as a table and purge it, retaining only evidence and the last hour."""
    table = RetainedArchive(spark, resolve_output_folder(spark, output_dir))
    table.create(read_table(spark, data_dir, "position_reports"))
    table.purge()
    per_report = table.rows().groupBy("report_id", *FIELDS, "received_s")
    return per_report.agg(F.count("*").alias("n_rows"), F.min("reason").alias("reason"))
