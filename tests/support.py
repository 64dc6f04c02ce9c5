"""Helpers for building small inputs and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.session import changed_settings
from roadwatch.sources.batches import to_struct_type

DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
}
DEFAULT_REPORT = {
    "time_s": 0,
    "vid": 1,
    "spd": 50,
    "xway": 0,
    "lane": 1,
    "dir": 0,
    "seg": 10,
    "pos": 16100,
}


def temporary_conf(spark, key, value):
    """Override one session config value for the duration of a ``with`` block."""
    return changed_settings(spark, {key: value})


def fill_report_defaults(reports):
    """Return complete archive rows, filling each report's missing fields with defaults."""
    return [
        {
            "report_id": report_id,
            **DEFAULT_REPORT,
            "received_s": 0,
            "delivery_no": 0,
            **report,
        }
        for report_id, report in enumerate(reports, start=1)
    ]


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def archive(spark, reports):
    """Create an archive DataFrame from partial reports using :func:`fill_report_defaults`."""
    return frame(
        spark,
        [report.values() for report in fill_report_defaults(reports)],
        ARCHIVE_SCHEMA,
    )


def generate_reports(spark, n_reports, **columns):
    """Generate a single-partition archive, overriding defaults with expressions over ``id``."""
    defaults = {
        name: F.lit(value) for name, value in fill_report_defaults([{}])[0].items()
    }
    exprs = {**defaults, "report_id": F.col("id"), **columns}
    typed_columns = (
        exprs[f.name].cast(f.dataType).alias(f.name)
        for f in to_struct_type(ARCHIVE_SCHEMA)
    )
    return spark.range(0, n_reports, 1, 1).select(*typed_columns)


def make_stopped_reports(times, **overrides):
    """Build zero-speed reports at a single position, one per timestamp."""
    return [{"time_s": time_s, "spd": 0, **overrides} for time_s in times]


def make_segment_crossing_reports(times, segs=(52, 53, 54, 55, 56), **overrides):
    """Build one report at the start of each segment, at the corresponding timestamp."""
    return [
        {"time_s": time_s, "seg": seg, "pos": seg * 1609, **overrides}
        for time_s, seg in zip(times, segs, strict=True)
    ]


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages this thread ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages.extend(get_stage_metrics(spark, job_group))


def get_stage_metrics(spark, job_group):
    """Yield the metrics for each stage in a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        tracked_stage_ids = filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        )
        yield from map(store.lastStageAttempt, tracked_stage_ids)


def get_input_rows_per_task(spark, job_group):
    """Yield the number of rows read from files by each task in a job group's first job."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    first_job_id = min(tracker.getJobIdsForGroup(job_group))
    for stage_id in tracker.getJobInfo(first_job_id).stageIds:
        tasks = store.taskList(stage_id, 0, 2**31 - 1)
        for i in range(tasks.size()):
            yield tasks.apply(i).taskMetrics().get().inputMetrics().recordsRead()


def query(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection.sql(sql)


def _sort_key(row):
    """Sort on exact values before floats, so rounding errors do not change the row order."""
    exact_keys = [
        (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's schema and rows match a DuckDB query, and return the row count."""
    expected = query(data_dir, sql)
    actual_types = [(name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes]
    expected_types = list(zip(expected.columns, map(str, expected.types)))
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)
