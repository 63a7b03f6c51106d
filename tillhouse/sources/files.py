"""File utilities for any Hadoop-compatible file system accessible to Spark."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    file_system, hadoop_path = locate(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is not a single file."""
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of files at or under ``path``, which may be a glob pattern."""
    file_system, hadoop_path = locate(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def first_file(spark: SparkSession, path: str) -> str:
    """Return the first data file, or directory without data, found at or under ``path``."""
    file_system, hadoop_path = locate(spark, path)
    if file_system.isDirectory(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return first_file(spark, f"{path}/{name}")
    return path


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def reveal(spark: SparkSession, staged: str, target: str) -> None:
    """Commit a staged directory by renaming it, so readers never see a partial write."""
    file_system, hadoop_path = locate(spark, staged)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, locate(spark, target)[1]
    ):
        raise OSError(f"cannot rename {staged} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode("utf-8")
