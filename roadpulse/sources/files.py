"""File and directory operations on any Hadoop file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = get_file_system(spark, path)
    fs.mkdirs(folder)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, glob = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob) or ()]


def child_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `path` that match `pattern` and are not hidden from Spark, or [] if it is missing."""
    fs, folder = get_file_system(spark, path)
    if not fs.exists(folder):
        return []
    statuses = fs.listStatus(folder, _get_hadoop_class(spark, "fs.GlobFilter")(pattern))
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    # Join the paths into one string in the JVM to avoid a Py4J round trip per entry.
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, file = get_file_system(spark, path)
    with closing(fs.create(file, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, file = get_file_system(spark, path)
    with closing(fs.open(file)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. Never overwrites an existing target."""
    fs, destination = get_file_system(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(
        get_file_system(spark, source)[1], destination
    ):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path under `path`, and delete anything left there on exit.

    Unlike a plain append, a staged write never commits orphaned task files from a killed job.
    """
    staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, folder = get_file_system(spark, staging_path)
        fs.delete(folder, True)
