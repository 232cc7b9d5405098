"""File operations that the DataFrame API lacks, using Spark's Hadoop file system client."""

from __future__ import annotations

from pyspark.sql import SparkSession

PATH_CLASS = "org.apache.hadoop.fs.Path"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so a catalog won't resolve it against its own location."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.getScheme() == "file":
        # Skip the checksum file, which cannot be replaced in the same atomic rename.
        fs = fs.getRawFileSystem()
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
