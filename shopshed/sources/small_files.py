"""Read and write large numbers of small files, where per-file overhead dominates the cost."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit

from shopshed.partitioning import get_max_parallelism
from shopshed.session import clone_session, small_frame
from shopshed.sources import folders

# Hadoop's local file system writes a hidden checksum next to each file, which makes reads fail once the file is edited.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
OPEN_COST_BYTES = 64 << 10


def write_text_files(
    lines: DataFrame, path: str, partition_cols: Sequence[str], line_sep: str = "\n"
) -> None:
    """Write each ``value`` as a line of text, with one new file per Hive-style partition of ``partition_cols``.

    A file's lines must be contiguous within one Spark partition, and the partition values must not need escaping.

    On the local file system, Hadoop may spawn a process per file and directory to set permissions, and the driver then
    moves the directories serially. To avoid this, tasks write local files directly. Each file is published atomically,
    and task retries are idempotent.
    """
    local_root = folders.on_plain_disk(lines.sparkSession, path)
    file_name = f"part-{uuid.uuid4().hex}.txt"
    if local_root is None:
        writer = lines.select(*partition_cols, "value").write.options(
            **WITHOUT_CHECKSUM_FILES
        )
        writer.partitionBy(*partition_cols).mode("append").text(path, lineSep=line_sep)
        return

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        """Yield each batch's lines per directory, concatenated in Arrow to avoid a Python object per line."""
        for batch in batches:
            runs = pc.run_end_encode(batch["folder"])
            texts = batch["text"]
            grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts)
            joined = pc.binary_join(grouped, pa.scalar(line_sep.encode(), texts.type))
            yield from zip(runs.values.to_pylist(), joined.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        line_sep_bytes = line_sep.encode()
        for folder, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            temp_path = Path(local_root, folder, temp_name)
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(chunk + line_sep_bytes for _, chunk in chunks)
            temp_path.replace(temp_path.with_name(file_name))
        return iter(())

    Path(local_root).mkdir(parents=True, exist_ok=True)
    path_segments = (
        concat(lit(f"{column}="), coalesce(column, lit(NULL_PARTITION_NAME)))
        for column in partition_cols
    )
    output_df = lines.select(
        concat_ws("/", *path_segments), coalesce("value", lit("")).cast("binary")
    )
    output_df.toDF("folder", "text").mapInArrow(
        write_partition, "folder string"
    ).collect()


def read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read all files under ``paths`` with the ``binaryFile`` source, packing many files into each task.

    By default, Spark lists each directory in a separate task and reads only 32 files per task. A scan takes these
    settings from the session that created it, so they are overridden in a cloned session to leave other queries alone.
    """
    scan_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_max_parallelism(
            spark
        ),
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    read_session = clone_session(spark, scan_conf)
    files_df = (
        read_session.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    # A union uses the session of its left side, so this binds the result to the caller's session.
    return small_frame(spark, [], files_df.schema).union(files_df)
