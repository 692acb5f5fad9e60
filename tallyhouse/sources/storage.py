"""Utilities for paths and small control files on any Hadoop file system."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CONCURRENT_MOVES = 8


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the relative paths under ``directory`` that match a glob pattern."""
    prefix_length = (
        len(resolve_hadoop_path(spark, directory)[1].toString().rstrip("/")) + 1
    )
    return [
        status.getPath().toString()[prefix_length:]
        for status in find_statuses(spark, directory, pattern)
    ]


def find_statuses(spark: SparkSession, directory: str, pattern: str):
    """Like `find`, but return a Hadoop ``FileStatus`` array that stays in the JVM until accessed."""
    escaped_dir = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in directory
    )
    file_system, glob = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return file_system.globStatus(glob) or []


def move_files(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move fully written files within one file system, creating parent directories. Destinations must not exist."""
    if not destinations:
        return
    file_system, _ = resolve_hadoop_path(spark, next(iter(destinations)))
    path_class = getattr(spark._jvm, _PATH_CLASS)

    def move_file(source: str) -> None:
        destination = path_class(destinations[source])
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path_class(source), destination):
            raise OSError(f"Could not move {source} to {destinations[source]}")

    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(
            (pool.map if len(destinations) > _CONCURRENT_MOVES else map)(
                move_file, destinations
            )
        )


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.exists(hadoop_path)
        else 0
    )
