"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    """List the numbers of a folder's ``<partition_col>=<number>`` entries in ascending order."""
    paths = glob_paths(spark, join_path(folder, f"{partition_col}=*"))
    return sorted(int(path.rsplit("=", 1)[1]) for path in paths)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def publish_file(spark: SparkSession, staging_path: str, target: str) -> None:
    """Replace ``target`` with a fully written staging file, atomically where supported."""
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1], options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file unless it already exists."""
    if exists(spark, path):
        return
    folder, name = path.rsplit("/", 1)
    staging_path = join_path(folder, f".{name}.draft")
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)


class FolderTracker:
    """Tracks the folders created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, path: str) -> None:
        """Track a folder that is about to be written, unless the path already exists."""
        if not exists(self._spark, path):
            self._created.add(path)

    def release(self, path: str) -> None:
        """Delete a folder only if this run created it."""
        if path in self._created:
            self._created.remove(path)
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)

    def release_all(self) -> None:
        """Delete all tracked folders."""
        for path in list(self._created):
            self.release(path)

    def release_at_exit(self, path: str) -> None:
        """Mark a folder for deletion on application exit if this run created it."""
        if path in self._created:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.deleteOnExit(hadoop_path)
