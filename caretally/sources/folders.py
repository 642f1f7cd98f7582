"""Helpers for listing and creating folders on any Hadoop file system available to the session."""

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in a path, for readers that would expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    stream.write(text.encode())
    stream.close()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to the folder."""
    file_system, glob_path = resolve(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def get_modification_times(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, float]:
    """Map each matching file name in the folder to its modification time in epoch seconds."""
    file_system, glob_path = resolve(spark, f"{literal(folder)}/{pattern}")
    statuses = file_system.globStatus(glob_path) or ()
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the full paths of the non-empty, non-hidden files at a file or folder path."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    files = [
        status.getPath() for status in statuses if status.isFile() and status.getLen()
    ]
    return sorted(
        file.toString() for file in files if not file.getName().startswith(("_", "."))
    )
