"""Versioned outputs that become visible to readers only once they are complete."""

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.sql import quoted
from shelfmark.sources import storage

COMPLETE_MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    folder: str

    @classmethod
    def of(cls, folder: str) -> "Version":
        return cls(int(folder.rpartition("/")[2][:8]), folder)

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


@dataclass(frozen=True)
class VersionStore:
    """Stores versions as ``<number>-<attempt>`` subfolders of ``root``. Assumes a single writer at a time.

    Each attempt writes to its own folder and commits by adding a marker file. No rename or delete is needed,
    so this is safe on object stores, and readers never see partial output from an interrupted job.
    """

    spark: SparkSession
    root: str

    def complete(self, after: int = -1) -> dict[int, str]:
        """Return one complete folder per version number greater than ``after``, in ascending order."""
        newer_versions = takewhile(
            lambda version: version.number > after, self._newest_first()
        )
        return dict(sorted(filter(self._is_complete, newer_versions)))

    def newest(self, up_to: float = math.inf) -> Version | None:
        """Return the latest complete version numbered at most ``up_to``, or None if there is none."""
        return next(
            (
                v
                for v in self._newest_first()
                if v.number <= up_to and self._is_complete(v)
            ),
            None,
        )

    def latest(self) -> str:
        """Return the folder of the latest complete version, raising ``FileNotFoundError`` if there is none."""
        if version := self.newest():
            return version.folder
        raise FileNotFoundError(f"{self.root} holds no complete version")

    def last_number(self) -> int:
        return version.number if (version := self.newest()) else 0

    @contextmanager
    def new(self, number: int | None = None) -> Iterator[str]:
        """Yield an output folder and commit it if the block succeeds. ``number`` defaults to the next version."""
        if number is None:
            number = self.last_number() + 1
        folder = f"{self.root}/{number:08d}-{uuid.uuid4().hex[:12]}"
        yield folder
        storage.write_bytes(self.spark, f"{folder}/{COMPLETE_MARKER}", b"")

    def _newest_first(self) -> Iterator[Version]:
        return map(Version.of, storage.glob(self.spark, f"{self.root}/{'[0-9]' * 8}-*"))

    def _is_complete(self, version: Version) -> bool:
        return storage.exists(self.spark, f"{version.folder}/{COMPLETE_MARKER}")


def write_table(
    table: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    options: dict | None = None,
) -> DataFrame:
    """Write Parquet to a new folder and read it back, so downstream steps do not recompute the rows."""
    writer = (table.coalesce(1) if table.isLocal() else table).write.options(
        **options or {}
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*map(quoted, table.columns))
    )


def publish_table(
    table: DataFrame, root: str, number: int | None = None, options: dict | None = None
) -> DataFrame:
    """Write ``table`` as a new version under ``root`` and return the stored rows."""
    with VersionStore(table.sparkSession, root).new(number) as folder:
        return write_table(table, folder, options=options)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest complete version written by ``publish_table`` under ``root``."""
    return spark.read.parquet(VersionStore(spark, root).latest())


def read_folders(
    spark: SparkSession, folders: Collection[str], schema: str
) -> DataFrame:
    """Read Parquet folders as one DataFrame. With no folders, ``limit(0)`` tells the optimizer it is empty."""
    df = spark.read.schema(schema).parquet(*folders)
    return df if folders else df.limit(0)
