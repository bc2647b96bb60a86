"""Partitioned Parquet tables that support upserts by key from concurrent writers.

An upsert is one copy-on-write Spark job: read the partitions containing the keys, anti join, union, and rewrite them
under ``rows/write=<id>``. A one-line JSON manifest in ``versions`` then records each partition's current directory.
Overwriting in place would delete files that readers are using, and a failure midway would lose other keys' rows.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from shopshed.partitioning import (
    coalesce_if_small,
    filter_by_keys,
    estimate_input_bytes,
    select_distinct_keys,
)
from shopshed.session import clone_session, small_frame
from shopshed.sieve import (
    can_use_bloom_filter,
    bloom_anti_join,
    split_bloom_anti_join,
    prefilter_for_join,
)
from shopshed.sources import folders
from shopshed.sources.schemas import column_types
from shopshed.sources.scratch import materialize
from shopshed.sources.versions import VersionedPath

# Target bucket size, the growth factor that triggers rebucketing, and the maximum bucket count.
BUCKET_BYTES = 32 << 20
OUTGROWN = 4
MOST_BUCKETS = 65_536
# Each upsert may add a file per bucket. Once this average is reached, the next upsert compacts them.
FILES_PER_BUCKET = 8


class Snapshot(NamedTuple):
    """Metadata for one table version: column types, bucketing, and the write ID of each partition."""

    version: int
    columns: dict[str, str]
    buckets: int
    cluster: list[str]
    writes: dict[int, str]
    notes: dict[str, object]


@dataclass(frozen=True)
class SavedTable:
    """A table at ``path`` that supports upserts by ``key``. Rows with a null key are never replaced.

    It is bucketed by the key or the ``cluster`` columns, or else partitioned by the integer expression ``partition``.
    Files are sorted by ``order`` or the key, and have a Bloom filter on the key. Each write commits the ``notes``
    together with its rows, then calls ``on_commit``. ``codec`` overrides the Parquet compression for bucketed writes.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ("scenario_id",)
    order: Sequence[str] = ()
    cluster: Sequence[str] = ()
    least_buckets: int = 1
    partition: str | None = None
    notes: dict[str, object] = field(default_factory=dict)
    on_commit: Callable[[SavedTable], None] | None = None
    codec: str | None = None

    @property
    def versions(self) -> VersionedPath:
        """The versioned JSON manifests that track the table's data directories."""
        return VersionedPath(self.spark, f"{self.path}/versions")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.latest() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version``, or the latest by default. The version is 0 before the first commit."""
        if not (version := version or self.versions.latest()):
            return Snapshot(0, {}, 1, [], {}, {})
        manifest = json.loads(
            folders.read_text(self.spark, f"{self.versions.folder(version)}/table.json")
        )
        writes = {entry["part"]: entry["write"] for entry in manifest.pop("parts")}
        return Snapshot(version, writes=writes, **manifest)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all or selected partitions of the latest snapshot. Later writes do not affect the returned DataFrame."""
        if not (current := self.snapshot()).version:
            raise FileNotFoundError(f"nothing has been saved in {self.path}")
        return self._read(current, partitions)

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the table, or return ``default`` if it does not exist yet."""
        return self.read() if self.exists() else default

    def create(self, rows: DataFrame) -> bool:
        """Create the table from ``rows`` if it does not exist, and return whether it was created."""
        return not self.exists() and self._commit(self._write(rows))

    def overwrite(
        self, rows: DataFrame, expected_bytes: int | None = None
    ) -> SavedTable:
        """Overwrite the table. Without ``expected_bytes``, a large input is materialized first to measure its size."""
        staged = self._write(
            rows,
            (
                None
                if expected_bytes is None or self.partition
                else self._buckets(expected_bytes)
            ),
        )
        while not self._commit(staged._replace(version=self.versions.latest())):
            continue
        return self

    def replace(
        self, rows: DataFrame, delete_keys: DataFrame | None = None
    ) -> SavedTable:
        """Upsert ``rows``, replacing all existing rows for their keys, and delete any other keys in ``delete_keys``.

        ``rows`` must include the key. Missing columns are filled with null, and new columns are added to the table. If
        a concurrent writer changes any of the same partitions, the job is retried against the latest snapshot.
        """
        if self.create(rows):
            return self
        rows, key = materialize(rows), list(self.key)
        keys_df = select_distinct_keys(
            (
                rows
                if delete_keys is None
                else rows.select(key).unionByName(delete_keys.select(key))
            ),
            *key,
        )
        while True:
            base = self.snapshot()
            affected, num_buckets = self._touched(base, rows, keys_df)
            passthrough_df, retained_df = self._kept(
                base, affected, keys_df, same_buckets=num_buckets is not None
            )
            merged_df = retained_df.select(*base.columns).unionByName(
                rows, allowMissingColumns=True
            )
            merged_df = (
                merged_df.coalesce(1)
                if estimate_input_bytes(merged_df) < BUCKET_BYTES
                else merged_df
            )
            staged = self._write(merged_df, num_buckets, passthrough_df)
            while _snapshots_match(base, latest := self.snapshot(), affected):
                writes = {
                    part: write_id
                    for part, write_id in latest.writes.items()
                    if part not in affected
                } | staged.writes
                if self._commit(
                    staged._replace(
                        version=latest.version, writes=writes, notes=latest.notes
                    )
                ):
                    return self

    def ensure(self, schema: str) -> SavedTable:
        """Create the table or add missing columns. Existing rows are not rewritten; their new columns read as null."""
        required_types = column_types(schema)
        self.create(self.spark.read.schema(schema).parquet())
        while required_types.keys() - (latest := self.snapshot()).columns.keys():
            missing = {
                name: dtype
                for name, dtype in required_types.items()
                if name not in latest.columns
            }
            self._commit(latest._replace(columns=latest.columns | missing))
        return self

    def superseded(self) -> list[str]:
        """List the directories referenced only by earlier versions, which a retention policy can expire."""
        *earlier, current = (
            self.snapshot(index + 1) for index in range(self.versions.latest())
        )
        return sorted(
            {folder for snapshot in earlier for folder in self._folders(snapshot)}
            - set(self._folders(current))
        )

    def _folders(
        self, snapshot: Snapshot, partitions: Collection[int] | None = None
    ) -> list[str]:
        selected = (
            snapshot.writes
            if partitions is None
            else snapshot.writes.keys() & partitions
        )
        return [
            f"{self.path}/rows/write={snapshot.writes[part]}/part={part}"
            for part in selected
        ]

    def _read(
        self, snapshot: Snapshot, partitions: Collection[int] | None = None
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in snapshot.columns.items()
        )
        return self.spark.read.schema(schema).parquet(
            *self._folders(snapshot, partitions)
        )

    def _kept(
        self,
        base: Snapshot,
        partitions: Collection[int],
        keys_df: DataFrame,
        same_buckets: bool,
    ) -> tuple[DataFrame | None, DataFrame]:
        """Anti join the partitions with ``keys_df``. Return the rows that need no shuffle (or None), and the rest."""
        existing_df = self._read(base, partitions)
        key = list(self.key)
        is_large = (
            same_buckets
            and base.buckets > 1
            and estimate_input_bytes(existing_df) >= BUCKET_BYTES
        )
        if not (
            is_large
            and can_use_bloom_filter(existing_df, keys_df, key[0])
            and len(existing_df.inputFiles()) < FILES_PER_BUCKET * len(partitions)
        ):
            return None, bloom_anti_join(existing_df, keys_df, key)
        # Each task sorts its output, so cap its input at the target bucket size.
        read_session = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": BUCKET_BYTES}
        )
        scan_df = read_session.read.schema(existing_df.schema).parquet(
            *self._folders(base, partitions)
        )
        return split_bloom_anti_join(
            small_frame(self.spark, [], existing_df.schema).union(scan_df), keys_df, key
        )

    def _buckets(self, size: int) -> int:
        return min(
            max(self.least_buckets, math.ceil(size / BUCKET_BYTES)), MOST_BUCKETS
        )

    def _part(self, num_buckets: int) -> Column:
        return (
            expr(self.partition)
            if self.partition
            else pmod(F.hash(*self.cluster or self.key), lit(num_buckets))
        )

    def _touched(
        self, base: Snapshot, rows: DataFrame, keys_df: DataFrame
    ) -> tuple[set[int], int | None]:
        """Return the partitions to rewrite and the bucket count, which is None if it should be recomputed."""
        if not self.partition:
            is_oversized = (
                estimate_input_bytes(self._read(base))
                > OUTGROWN * base.buckets * BUCKET_BYTES
            )
            if base.buckets == 1 or is_oversized and base.buckets < MOST_BUCKETS:
                return set(range(base.buckets)), None
        if self.partition or self.cluster:
            keys_df = filter_by_keys(
                prefilter_for_join(self._read(base), keys_df, self.key[0]),
                keys_df,
                self.key[0],
            )
        partition_col = self._part(base.buckets).alias("part")
        partitions_df = coalesce_if_small(
            rows.select(partition_col).union(keys_df.select(partition_col))
        ).distinct()
        return {row.part for row in partitions_df.collect()}, base.buckets

    def _write(
        self,
        rows: DataFrame,
        num_buckets: int | None = None,
        passthrough_df: DataFrame | None = None,
    ) -> Snapshot:
        """Write the data files and return an uncommitted snapshot.

        Data without the key columns stays in a single partition and can only be overwritten. ``passthrough_df`` comes
        straight from the existing bucket files and is written alongside ``rows`` without a shuffle.
        """
        has_key = set(self.key) <= set(rows.columns)
        if num_buckets is None and has_key and not self.partition:
            rows = (
                materialize(rows) if estimate_input_bytes(rows) > BUCKET_BYTES else rows
            )
            num_buckets = self._buckets(estimate_input_bytes(rows))
        write_id = f"w{uuid.uuid4().hex}"
        num_buckets = num_buckets or 1
        sort_cols = list(self.order or self.key)
        output_dir = f"{self.path}/rows/write={write_id}"
        bucket_cols = list(self.cluster or self.key)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.key[0]}": has_key,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        if self.partition:
            partitioned_df = rows.withColumn("part", self._part(num_buckets)).hint(
                "rebalance", "part"
            )
            partitioned_df.sortWithinPartitions("part", *sort_cols).write.options(
                **bloom_options
            ).parquet(output_dir, partitionBy="part")
        elif num_buckets > 1:
            partitioned_df = rows.withColumn("part", self._part(num_buckets)).hint(
                "rebalance", "part"
            )
            if passthrough_df is not None:
                partitioned_df = partitioned_df.unionByName(
                    passthrough_df, allowMissingColumns=True
                ).withColumn("part", self._part(num_buckets))
            writer = (
                partitioned_df.write.option("compression", self.codec)
                if self.codec
                else partitioned_df.write
            )
            writer = (
                writer.partitionBy("part")
                .bucketBy(num_buckets, bucket_cols)
                .sortBy(sort_cols)
            )
            # bucketBy requires saveAsTable. Dropping the external table leaves its files in place.
            writer.saveAsTable(
                f"default.{write_id}",
                "parquet",
                path=folders.qualify_path(self.spark, output_dir),
                **bloom_options,
            )
            self.spark.sql(f"DROP TABLE default.{write_id}")
        else:
            (rows.sortWithinPartitions(sort_cols) if has_key else rows).write.options(
                **bloom_options
            ).parquet(f"{output_dir}/part=0")
        partitions = (
            name.removeprefix("part=")
            for name in folders.children(self.spark, output_dir)
            if "=" in name
        )
        return Snapshot(
            0,
            dict(rows.dtypes),
            num_buckets,
            bucket_cols,
            {int(part): write_id for part in partitions},
            {},
        )

    def _commit(self, snapshot: Snapshot) -> bool:
        """Commit the snapshot as ``snapshot.version + 1``. Return False if another writer committed that version first."""
        manifest = snapshot._replace(notes=snapshot.notes | self.notes)._asdict()
        manifest["parts"] = [
            {"part": part, "write": write_id}
            for part, write_id in sorted(manifest.pop("writes").items())
        ]
        next_version = manifest.pop("version") + 1

        def write_manifest(staging_dir: str) -> None:
            folders.write_text(
                self.spark, f"{staging_dir}/table.json", json.dumps(manifest)
            )

        is_committed = self.versions.add(write_manifest, next_version) is not None
        if is_committed and self.on_commit:
            self.on_commit(self)
        return is_committed


def _snapshots_match(
    left: Snapshot, right: Snapshot, partitions: Collection[int]
) -> bool:
    same_layout = (left.columns, left.buckets) == (right.columns, right.buckets)
    return same_layout and all(
        left.writes.get(part) == right.writes.get(part) for part in partitions
    )
