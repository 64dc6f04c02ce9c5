"""A section speed table updated incrementally, with one small batch run per delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    SECONDS_PER_HOUR,
    hour_no,
    seconds_between,
    wide,
)
from roadwatch.operators.sessions import (
    assign_session_numbers,
    session_aggregates,
    build_time_spans,
)
from roadwatch.operators.totals import max_of, merge_agg_exprs
from roadwatch.plans.sections.traversals import CONTROLLED_SECTION, Section
from roadwatch.schema import TRACK_KEY
from roadwatch.sources import files
from roadwatch.sources.batches import DELETED_COLUMN, SNAPSHOT_INTERVAL, KeyedTable
from roadwatch.sources.tables import list_delivery_numbers, read_reports
from roadwatch.sources.workspace import resolve_output_folder

# Sentinel partition for the few sessions longer than an hour. Others are partitioned by start hour.
_LONG_SESSIONS_PARTITION = -(2**31)


class SectionSpeedTable:
    """A persisted table of a section's sessions, into which deliveries can be merged in any order.

    Incomplete sessions are stored too, because a late report may complete or extend a session, or
    merge two. Merging needs only the session aggregates, so earlier deliveries are never reread,
    and table reads are pruned to the partitions that the new reports can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        section: Section = CONTROLLED_SECTION,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self._spark = spark
        self._section = section
        self._finished = files.join_path(folder, "finished_deliveries")
        self._sessions = KeyedTable(
            spark,
            files.join_path(folder, "sessions"),
            f"{section.session_schema}, last_delivery_no INT, period INT",
            [*TRACK_KEY, "time1", "period"],
            snapshot_every,
            partition_by="period",
        )

    def has_taken_in(self, delivery_no: int) -> bool:
        """Return whether a completion marker exists for the delivery."""
        return files.exists(
            self._spark, files.join_path(self._finished, str(delivery_no))
        )

    def take_in(self, reports: DataFrame, delivery_no: int) -> None:
        """Merge one delivery's reports into the table, skipping it if already processed.

        The merge is idempotent, so a run that fails between the upsert and writing the completion
        marker is safe to retry.
        """
        if self.has_taken_in(delivery_no):
            return
        batch = reports.filter(F.col("delivery_no") == delivery_no)
        self._sessions.write(self._changes(batch.filter(self._section.holds_report())))
        files.write_if_absent(
            self._spark, files.join_path(self._finished, str(delivery_no)), ""
        )

    def traversals(self) -> DataFrame:
        """Return the current section speeds, each with the last delivery that contributed to it."""
        return self._section.traversals(self._sessions.read(), "last_delivery_no")

    def _changes(self, reports: DataFrame) -> DataFrame:
        """Return upserts for sessions with new reports and deletes for the sessions they supersede."""
        gap_s = self._section.gap_s
        aggregates = {
            **self._section.totals(),
            "last_delivery_no": max_of("delivery_no"),
        }
        spans = build_time_spans(reports, TRACK_KEY, gap_s, **aggregates)
        earliest_s = wide("time_s") - gap_s - SECONDS_PER_HOUR
        latest_s = wide("time_s") + gap_s
        affected_hours = reports.select(
            F.explode(F.sequence(hour_no(earliest_s), hour_no(latest_s)))
        )
        partitions = [
            _LONG_SESSIONS_PARTITION,
            *(hour for (hour,) in affected_hours.distinct().collect()),
        ]
        stored_sessions = self._sessions.read(reports.select(*TRACK_KEY), partitions)
        combined_spans = spans.unionByName(
            stored_sessions.withColumn("stored_key", F.struct("time1", "period")),
            allowMissingColumns=True,
        )
        period = F.when(
            seconds_between("time1", "time2") <= SECONDS_PER_HOUR, hour_no("time1")
        )
        session_key = F.struct(
            "time1", period.otherwise(_LONG_SESSIONS_PARTITION).alias("period")
        )
        return (
            assign_session_numbers(combined_spans, TRACK_KEY, gap_s)
            .groupBy(*TRACK_KEY, "session_no")
            .agg(
                *merge_agg_exprs(session_aggregates(**aggregates)),
                F.collect_set("stored_key").alias("stored_keys"),
                F.bool_or(F.isnull("stored_key")).alias("has_news"),
            )
            .filter("has_news")
            .withColumn(
                "key", F.explode(F.array_union("stored_keys", F.array(session_key)))
            )
            .withColumn(DELETED_COLUMN, F.col("key") != session_key)
            .withColumns({"time1": F.col("key.time1"), "period": F.col("key.period")})
        )


def run_incremental_section_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the section speed table incrementally, with one batch run per new delivery."""
    table = SectionSpeedTable(spark, resolve_output_folder(spark, output_dir))
    reports = read_reports(spark, data_dir)
    for delivery_no in list_delivery_numbers(reports):
        table.take_in(reports, delivery_no)
    return table.traversals()
