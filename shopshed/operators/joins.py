"""Skew-resistant many-to-many joins for pairing blocks with stores. Hot keys are handled on both sides."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from shopshed.operators.cleaning import drop_null_rows
from shopshed.partitioning import (
    prepare_for_skew_join,
    broadcast_limit,
    get_max_parallelism,
    coalesce_if_small,
    estimate_input_bytes,
    repartition_if_small,
)
from shopshed.session import small_frame
from shopshed.sources.scratch import materialize, get_observed_metric

# A key that produces more than TILE_SIDE**2 output rows is salted into tiles of about that size.
TILE_SIDE = 500
MAX_SALT_BUCKETS = 4_096
# Salt only the largest keys to bound the hot key list. Any other key produces under 1/10,000 of the output rows.
MAX_HOT_KEYS = 10_000
# Maximum number of matches per row to aggregate in a single window partition.
MAX_WINDOW_ROWS = 250_000
# Repetitive data can be far smaller on disk than in memory, so broadcasts are limited by row count as well as bytes.
MAX_BROADCAST_ROWS = 2_000_000

ROW_SLICE = "_row_slice"
PARTNER_SLICE = "_partner_slice"


class SaltedJoin:
    """A join strategy that salts hot keys to distribute the output evenly across tasks.

    Adaptive query execution considers a join's input size, not its output size. Both sides, ``rows`` (left) and
    ``partners`` (right), are therefore counted by key first; cheaper DataFrames with the same keys can be used for
    this. For a hot key, each side is split into salt buckets, and each pair of buckets (a tile) is joined separately.

    If ``together`` is set, right rows that share the key and those columns get the same salt. A left row is then
    joined to all of them in one task, so ``with_row_totals`` can aggregate them without another shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        partners: DataFrame,
        key: Sequence[str],
        together: Sequence[str] | None = None,
    ) -> None:
        self.key, self.together = list(key), together
        hot_keys_df = _profile_hot_keys(rows, partners, self.key, together)
        hot_keys = hot_keys_df.collect()
        self.is_crowded = any(
            hot_key.largest_group > MAX_WINDOW_ROWS for hot_key in hot_keys
        )
        self.slice_columns = [ROW_SLICE, PARTNER_SLICE] if hot_keys else []
        self._slices = (
            small_frame(rows.sparkSession, hot_keys, hot_keys_df.schema)
            if hot_keys
            else None
        )

    def join(
        self, rows: DataFrame, partners: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Inner join two materialized tables, partitioning by ``on`` and the salts. ``on`` must include the key."""
        rows, partners = self.tiled(rows, partners, on)
        return rows.join(partners.hint("merge"), [*on, *self.slice_columns])

    def tiled(
        self, rows: DataFrame, partners: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Salt and repartition both sides for a join on ``on`` and the salt columns, if there are hot keys."""
        if self._slices is None:
            return rows, partners
        # Tiles have small inputs but large outputs, so fix the partition count to stop AQE from coalescing them.
        num_partitions = get_max_parallelism(rows.sparkSession)
        tile_key = [*on, *self.slice_columns]
        partner_hash_cols = (
            partners.columns if self.together is None else [*self.key, *self.together]
        )
        return (
            self._cut(rows, rows.columns, ROW_SLICE, PARTNER_SLICE).repartition(
                num_partitions, *tile_key
            ),
            self._cut(
                partners, partner_hash_cols, PARTNER_SLICE, ROW_SLICE
            ).repartition(num_partitions, *tile_key),
        )

    def split(self, df: DataFrame, how: str) -> DataFrame:
        """Semi join or anti join ``df`` with the hot keys. Requires at least one hot key."""
        return df.join(broadcast(self._slices), self.key, how)

    def with_row_totals(
        self, pairs: DataFrame, row_key: Sequence[str], **values: Column
    ) -> DataFrame:
        """Add the sum of each value over the joined pairs per ``row_key``, which must include the join columns."""
        if self.is_crowded:
            return with_group_totals(pairs, row_key, **values)
        row_window = Window.partitionBy(*row_key, *self.slice_columns)
        return pairs.withColumns(
            {name: F.sum(value).over(row_window) for name, value in values.items()}
        )

    def _cut(
        self, df: DataFrame, hash_cols: Sequence[str], own: str, other: str
    ) -> DataFrame:
        """Assign each row a salt in column ``own`` and replicate it for every salt value of column ``other``.

        The salt is a hash of the row's values, so it is deterministic across task retries.
        """
        one = lit(1).cast("long")
        return (
            df.join(broadcast(self._slices.drop("largest_group")), self.key, "left")
            .withColumn(own, pmod(xxhash64(*hash_cols), coalesce(own, one)) + 1)
            .withColumn(other, explode(sequence(one, coalesce(other, one))))
        )


class LookupJoin:
    """A join strategy for potentially skewed rows and lookup tables with at most one row per key.

    A small lookup table is broadcast. Otherwise, each hot key is salted across several tasks and its lookup row is
    replicated to each of them. The key counts of ``extent`` are computed once and reused across joins.
    """

    def __init__(self, extent: DataFrame, *key: str) -> None:
        self._keys = extent.select(*key)

    @cached_property
    def _tiling(self) -> SaltedJoin:
        return SaltedJoin(self._keys, self._keys.limit(0), self._keys.columns)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join a lookup table. As in ``fan_out_join``, ``rows`` must be deterministic across retries."""
        table = materialize(table)
        key = self._keys.columns
        if fits_broadcast(table):
            return rows.join(broadcast(table), key, how)
        (rows, table), salt_cols = (
            self._tiling.tiled(rows, table, key),
            self._tiling.slice_columns,
        )
        return rows.join(table.hint("merge"), [*key, *salt_cols], how).drop(*salt_cols)


def fan_out_join(rows: DataFrame, partners: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``partners`` if it is small enough and salting hot keys otherwise.

    Salts are derived from row values, so ``rows`` must be deterministic across task retries.
    Unrounded sums of doubles may not be; materialize those first.
    """
    partners = materialize(partners)
    if fits_broadcast(partners):
        return repartition_if_small(rows).join(broadcast(partners), list(on))
    salted_join = SaltedJoin(rows, partners, on)
    if salted_join.slice_columns:
        # Without a surrogate key, duplicate rows would all hash to the same salt bucket.
        rows = with_surrogate_key(rows, "_row_no")
    return salted_join.join(rows, partners, on).drop(
        "_row_no", *salted_join.slice_columns
    )


def bucketed_join(rows: DataFrame, partners: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a fan-out join for ``rows`` bucketed by the join key. On that side, only hot keys are shuffled."""
    partners, on = materialize(partners), list(on)
    salted_join = SaltedJoin(rows, partners, on)
    if not salted_join.slice_columns:
        return rows.join(
            partners.hint("broadcast" if fits_broadcast(partners) else "merge"), on
        )
    hot, cold = (
        [salted_join.split(df, how) for df in (rows, partners)]
        for how in ("left_semi", "left_anti")
    )
    return cold[0].join(cold[1].hint("merge"), on).unionByName(fan_out_join(*hot, on))


def selective_join(
    rows: DataFrame, partners: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a fan-out join for ``partners`` that are cheap to compute and match few rows.

    If ``partners`` is small enough, it is broadcast without being materialized.
    """
    return (
        rows.join(broadcast(partners), list(on))
        if fits_broadcast(partners)
        else fan_out_join(rows, partners, on)
    )


def salted_anti_join(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    condition: Column,
    extent: DataFrame | None = None,
) -> DataFrame:
    """Return the rows with no match in ``partners`` that satisfies ``condition``, salting hot keys if needed.

    ``extent`` is an optional cheaper DataFrame with roughly the same keys as ``rows``, used to detect hot keys.
    """
    partners, salt_cols = materialize(partners), []
    if fits_broadcast(partners):
        partners = broadcast(partners)
    else:
        salted_join = SaltedJoin(
            rows if extent is None else extent, partners, on, together=[]
        )
        (rows, partners), salt_cols = (
            salted_join.tiled(rows, partners, on),
            salted_join.slice_columns,
        )
    aliases = {name: f"_partners_{name}" for name in (*on, *salt_cols)}
    join_conditions = [
        *(col(name) == col(alias) for name, alias in aliases.items()),
        condition,
    ]
    return rows.join(
        partners.withColumnsRenamed(aliases), join_conditions, "left_anti"
    ).drop(*salt_cols)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, based on its estimated input size and row count."""
    if estimate_input_bytes(table) > broadcast_limit(table.sparkSession):
        return False
    row_count = get_observed_metric(table)
    return (
        table.coalesce(1).count() if row_count is None else row_count
    ) <= MAX_BROADCAST_ROWS


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **values: Column
) -> DataFrame:
    """Add the group total of each value. Unlike a window, this does not require a group to fit in one task."""
    totals = rows.groupBy(*group).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return rows.join(prepare_for_skew_join(totals), list(group), "left")


def with_surrogate_key(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a unique numeric ID and materialize the result. The ID is cheaper to sort and group by than a string key."""
    return materialize(rows.withColumn(output_col, monotonically_increasing_id()))


def _profile_hot_keys(
    rows: DataFrame, partners: DataFrame, key: list[str], together: Sequence[str] | None
) -> DataFrame:
    """Return the hot keys with the number of salt buckets for each side."""
    partners = coalesce_if_small(partners)
    groups = (
        partners.selectExpr(*key, "1L")
        if together is None
        else partners.groupBy(*key, *together).count()
    )
    groups = groups.drop(*together or []).toDF(*key, "partners")
    size_aggs = {
        "rows": F.sum("rows"),
        "partners": F.sum("partners"),
        "largest_group": F.max("partners"),
    }
    # An unmatched key produces no output, but its rows are still shuffled, so count the missing side as 1.
    key_counts = (
        drop_null_rows(
            rows.selectExpr(*key, "1L AS rows").unionByName(
                groups, allowMissingColumns=True
            ),
            *key,
        )
        .groupBy(*key)
        .agg(*(coalesce(size, lit(1)).alias(name) for name, size in size_aggs.items()))
    )
    pair_count = col("rows").cast("double") * col("partners")
    max_buckets = lit(MAX_SALT_BUCKETS)
    partner_buckets = least(
        ceil(col("partners") / greatest("largest_group", lit(TILE_SIDE))), max_buckets
    )
    row_buckets = least(
        ceil(pair_count / partner_buckets / TILE_SIDE**2), "rows", max_buckets
    )
    hot_keys = (
        key_counts.where(pair_count > TILE_SIDE**2)
        .orderBy(pair_count.desc())
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(
        *key,
        row_buckets.alias(ROW_SLICE),
        partner_buckets.alias(PARTNER_SLICE),
        "largest_group",
    )
