"""File utilities for any Hadoop-compatible file system, resolved by URI scheme."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# File names that Spark's readers ignore.
NON_DATA_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")


class DataFile(NamedTuple):
    """Snapshot of a file's path, size and modification time."""

    path: str
    length: int
    modified: int


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    filesystem, path = get_filesystem_and_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    filesystem, path = get_filesystem_and_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_data_files(spark: SparkSession, location: str) -> list[DataFile]:
    """Recursively list the non-empty data files at a file or directory path, sorted by path."""
    filesystem, path = get_filesystem_and_path(spark, location)
    if not filesystem.exists(path):
        raise FileNotFoundError(location)
    data_files = []
    for status in filesystem.listStatus(path):
        entry_path = status.getPath().toString()
        if NON_DATA_FILE_PATTERN.fullmatch(entry_path.rpartition("/")[2]):
            continue
        if status.isDirectory():
            data_files += list_data_files(spark, entry_path)
        elif length := status.getLen():
            data_files.append(
                DataFile(entry_path, length, status.getModificationTime())
            )
    return sorted(data_files)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = get_filesystem_and_path(spark, file_path)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a small file atomically via a temporary file. The target must not already exist."""
    temp_path = f"{file_path}.{uuid.uuid4().hex}.draft"
    filesystem, path = get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, file_path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file within its file system. The destination must not already exist."""
    filesystem, dst_path = get_filesystem_and_path(spark, dst)
    if filesystem.exists(dst_path) or not filesystem.rename(
        get_filesystem_and_path(spark, src)[1], dst_path
    ):
        raise FileExistsError(dst)


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
