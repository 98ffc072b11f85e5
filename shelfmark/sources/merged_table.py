"""A merge-on-read table that supports small upserts without a full rewrite each time."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfmark.sources import storage
from shelfmark.sources.versions import VersionStore, read_folders

MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class MergedTable:
    """A Parquet snapshot plus subsequent versioned change sets, merged by ``key`` on read.

    Writes are idempotent per change set version, so replaying a batch is safe.

    Attributes:
        key: primary key columns. If empty, the table is append-only.
        combine: an associative SQL aggregate per column, used to merge rows with the same key. Other columns
            take their value from the latest change set.
        fold_every: compaction interval, in change sets. All changes since the snapshot are compacted into one set.
        rewrite_share: compaction writes a new snapshot instead once the changes reach this fraction of its size.
        partition: integer SQL expression to partition by; rows with the same key must have the same value. Each
            value is written to its own directories, which allows partition pruning on read.
    """

    spark: SparkSession
    root: str
    schema: str
    key: Sequence[str] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    fold_every: int = 32
    rewrite_share: float = 0.1
    partition: str | None = None

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless one already exists. ``df`` must have one row per key."""
        if not self._versions("snapshots").newest():
            self._write("snapshots", 0, df)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one row per changed key at a positive ``version`` (default: the next) and return the written rows."""
        if version is None:
            version = (
                max(
                    self._versions(subdir).last_number()
                    for subdir in ("snapshots", "folded", "changes")
                )
                + 1
            )
        version_dir = self._write("changes", version, changes_df)
        if version % self.fold_every == 0:
            snapshot_dirs, change_dirs = self._folders()
            if self._size(change_dirs) >= self.rewrite_share * self._size(
                snapshot_dirs
            ):
                self._write("snapshots", version, self.read())
            else:
                self._write("folded", version, self._combined(self._scan(change_dirs)))
        return self._scan([version_dir]).drop("_number")

    def read(
        self,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally pruned to ``partitions`` and semi-joined to ``matching`` on its columns.

        If the table has a key, those columns must be part of it. As long as ``matching`` and the changes are
        small enough to broadcast their key hashes, no other stored rows are shuffled.
        """
        snapshot_dirs, change_dirs = self._folders()
        match_filter = _build_match_filter(matching)
        if not self.key or len(snapshot_dirs + change_dirs) < 2:
            return match_filter(
                self._scan(snapshot_dirs + change_dirs, partitions)
            ).drop("_number")
        snapshot_df = match_filter(self._scan(snapshot_dirs, partitions))
        changes_df = match_filter(self._scan(change_dirs, partitions))
        if not snapshot_dirs or changes_df.count() > MAX_BROADCAST_KEYS:
            return self._combined(snapshot_df.union(changes_df))
        # Broadcast hashes instead of full keys. Collisions are harmless: rows are still aggregated by their actual key.
        changed_hashes = broadcast(
            changes_df.select(xxhash64(*self.key).alias("_hash"))
        )
        is_changed = xxhash64(*self.key) == col("_hash")
        merged_df = self._combined(
            snapshot_df.join(changed_hashes, is_changed, "left_semi").union(changes_df)
        )
        return (
            snapshot_df.join(changed_hashes, is_changed, "left_anti")
            .drop("_number")
            .union(merged_df)
        )

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot directory, if any, and the directories covering each later change exactly once."""
        snapshot = self._versions("snapshots").newest()
        compacted = self._versions("folded").newest()
        base_version = snapshot.number if snapshot else 0
        change_dirs = []
        if compacted and compacted.number > base_version:
            base_version = compacted.number
            change_dirs = [compacted.folder]
        change_dirs += self._versions("changes").complete(after=base_version).values()
        return [snapshot.folder] if snapshot else [], change_dirs

    def _versions(self, subdir: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{subdir}")

    def _size(self, directories: list[str]) -> int:
        return sum(
            storage.get_size_in_bytes(self.spark, directory)
            for directory in directories
        )

    def _scan(
        self, directories: list[str], partitions: Collection[int] | None = None
    ) -> DataFrame:
        if self.partition:
            partition_dirs = (
                path
                for directory in directories
                for path in storage.glob(self.spark, f"{directory}/_partition=*")
            )
            directories = [
                path
                for path in partition_dirs
                if partitions is None or int(path.rpartition("=")[2]) in partitions
            ]
        return read_folders(self.spark, directories, f"{self.schema}, _number bigint")

    def _combined(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "_number"]
        if self.key:
            agg_exprs = {
                name: self.combine.get(name, f"max_by({name}, _number)")
                for name in columns
                if name not in self.key
            }
            df = df.groupBy(*self.key).agg(
                *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
            )
        return df.select(*columns)

    def _write(self, subdir: str, version: int, df: DataFrame) -> str:
        writer = (df := df.selectExpr("*", f"{version}L AS _number")).write
        if self.partition:
            df = df.withColumn("_partition", F.expr(self.partition))
            writer = df.hint("rebalance", "_partition").write.partitionBy("_partition")
        with self._versions(subdir).new(version) as version_dir:
            writer.parquet(version_dir)
        return version_dir


def _build_match_filter(matching: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame with a null-safe semi join against ``matching``."""
    if matching is None:
        return lambda df: df
    join_key = struct(*matching.columns)
    keys_df = matching.select(join_key.alias("_wanted")).distinct()
    key_hashes = broadcast(keys_df.select(xxhash64("_wanted").alias("_hash")))
    can_broadcast = matching.count() <= MAX_BROADCAST_KEYS

    def filter_matching_rows(df: DataFrame) -> DataFrame:
        candidates_df = (
            df.join(key_hashes, xxhash64(join_key) == col("_hash"), "left_semi")
            if can_broadcast
            else df
        )
        return candidates_df.join(keys_df, join_key == col("_wanted"), "left_semi")

    return filter_matching_rows
