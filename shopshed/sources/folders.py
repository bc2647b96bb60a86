"""File and directory helpers built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so the catalog resolves it to the same location."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def on_plain_disk(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a location on the local file system, or None for any other file system."""
    file_system, hadoop_path = resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_first_parquet_footer(spark: SparkSession, path: str) -> bytes | None:
    """Return the footer of the first non-empty Parquet file at or directly under the path, or None if there is none."""
    file_system, hadoop_path = resolve_path(spark, path)
    files = (
        file_system.listFiles(hadoop_path, False)
        if file_system.exists(hadoop_path)
        else None
    )
    while files and files.hasNext():
        file = files.next()
        if re.fullmatch(r"[^_.].*\.parquet", file.getPath().getName()) and (
            file_size := file.getLen()
        ):
            with closing(file_system.open(file.getPath())) as stream:
                # The last eight bytes hold the footer length and the Parquet magic number.
                stream.seek(file_size - 8)
                stream.seek(
                    file_size - 8 - int.from_bytes(stream.readNBytes(4), "little")
                )
                return stream.readAllBytes()
    return None


def move_unless_taken(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename a non-empty directory and return whether it moved. If the target exists, the source stays in place."""
    (file_system, source), (_, destination) = resolve_path(spark, folder), resolve_path(
        spark, target
    )
    if file_system.exists(destination):
        return False
    is_moved = file_system.rename(source, destination)
    if not file_system.exists(destination):
        raise OSError(f"could not rename {folder} to {target}")
    # If a concurrent writer created the target after the check, Hadoop nests the source inside it. Undo that move.
    nested_path = destination.suffix(f"/{source.getName()}")
    if file_system.exists(nested_path):
        file_system.rename(nested_path, source)
        return False
    return is_moved
