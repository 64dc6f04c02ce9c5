"""Read and write raw feed files and headerless CSV reports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.sources import files


def validate_paths(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    output_names: Iterable[str] = (),
) -> None:
    """Reject blank paths, a missing input, and outputs that would overwrite or add to the input."""
    if not input_path or not input_path.strip():
        raise ValueError("The input path is blank")
    if not output_dir or not output_dir.strip():
        raise ValueError("The output folder is blank")
    if not files.glob_paths(spark, input_path):
        raise FileNotFoundError(f"The input does not exist: {input_path}")
    input_prefix = files.qualify_path(spark, input_path) + "/"
    if (files.qualify_path(spark, output_dir) + "/").startswith(input_prefix):
        raise ValueError(f"The output folder lies within the input: {output_dir}")
    for name in output_names:
        if input_prefix.startswith(
            files.qualify_path(spark, files.join_path(output_dir, name)) + "/"
        ):
            raise ValueError(
                f"The input lies where the job writes {name}: {input_path}"
            )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, into a single ``line`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``line`` rows from text files as they arrive under a folder.

    Each row also has its source path (``file``), modification time (``modified``), input split
    offset (``split``) and ``received_s``, parsed from a ``received_s=<n>`` folder or else null.
    """
    received_str = F.substring_index(
        F.substring_index("_metadata.file_path", "/received_s=", -1), "/", 1
    )
    return spark.readStream.text(folder, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split"),
        received_str.try_cast("int").alias("received_s"),
    )


def write_lines(lines: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite the text folder ``name`` with the ``line`` column and return its path."""
    path = files.join_path(output_dir, name)
    lines.select("line").write.mode("overwrite").text(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless CSV report from a single file or a folder of part files."""
    return spark.read.csv(path, schema, mode="FAILFAST", positiveInf="Infinity")


def write_report(
    df: DataFrame, output_dir: str, name: str, *, single_file: bool = False
) -> DataFrame:
    """Overwrite the CSV report ``name`` and read it back.

    By default the report is a folder of part files, written in parallel. With ``single_file``,
    the rows are still computed in parallel but written by one task, so use it only for small
    reports. If the existing output is a folder, this run does not own it and may not delete it,
    so the report is written as the only part file in that folder.
    """
    spark = df.sparkSession
    path = files.join_path(output_dir, name)
    writer = (
        df.repartition(1).write.option("maxRecordsPerFile", 0)
        if single_file
        else df.write
    )
    if single_file and not files.is_folder(spark, path):
        _write_single_file(spark, writer, output_dir, path)
    else:
        writer.mode("overwrite").csv(path)
    return read_report(spark, path, df.schema)


def _write_single_file(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str, path: str
) -> None:
    staging_dir = files.join_path(output_dir, f"_draft-{uuid.uuid4().hex}")
    tracker = files.FolderTracker(spark)
    tracker.claim(staging_dir)
    try:
        writer.csv(staging_dir)
        (part_file,) = files.glob_paths(spark, files.join_path(staging_dir, "part-*"))
        files.publish_file(spark, part_file, path)
    finally:
        tracker.release(staging_dir)
