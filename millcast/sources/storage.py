"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme that Spark resolves it to."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path. Other file system errors propagate."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> set[str]:
    """List the entry names in a directory (non-recursive), or return an empty set if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().split("\n")[:-1]


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file via a temporary file and a rename, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    hadoop_fs.FileUtil.rename(file_system, temp_path, hadoop_path, rename_options)
