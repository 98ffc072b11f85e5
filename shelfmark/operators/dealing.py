"""Shuffle training examples into logical shards for each epoch.

A seeded hash of each example's id determines its shard and its position in that shard. The solver operates on shards,
so they depend only on the data and the config. If there are fewer tasks than shards, each task processes several.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from shelfmark.models.arrays import slices
from shelfmark.operators.draws import random_sort_key
from shelfmark.session import get_task_count
from shelfmark.settings import TrainingConfig


@dataclass(frozen=True)
class Deal:
    """Sharding plan for one training epoch."""

    shards: int
    tasks: int
    seed: int
    epoch: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        num_examples: int,
        config: TrainingConfig,
        epoch: int,
        min_shards: int = 1,
    ) -> "Deal":
        num_shards = max(
            config.shards, min_shards, math.ceil(num_examples / config.shard_rows)
        )
        num_tasks = (
            min(num_shards, config.tasks)
            if config.tasks
            else get_task_count(spark, num_shards)
        )
        return cls(num_shards, num_tasks, config.seed, epoch)

    def with_shard(self, examples: DataFrame) -> DataFrame:
        """Add ``shard`` and the within-shard sort key ``draw``. ``hash_id`` must be non-null and unique."""
        return examples.withColumns(self._places())

    def _places(self) -> dict[str, Column]:
        sort_key = random_sort_key(f"epoch {self.epoch}", self.seed)
        return {"draw": sort_key, "shard": pmod(sort_key, lit(self.shards)).cast("int")}

    def ordered(self, examples: DataFrame) -> DataFrame:
        """Repartition whole shards into one partition per task, sorted by shard and then by the random sort key."""
        sharded_df = self.with_shard(
            examples.repartitionById(self.tasks, self._places()["shard"])
        )
        # Sorting is fast when the leading key resolves nearly all comparisons; the shard alone has too many ties.
        sort_prefix = expr("shiftleft(bigint(shard), 32) + shiftright(draw, 32)")
        return sharded_df.sortWithinPartitions(sort_prefix, "draw", "hash_id").drop(
            "draw"
        )

    def shard_sizes(self, examples: DataFrame) -> np.ndarray:
        counts = self.with_shard(examples).groupBy("shard").count().toArrow()
        return np.bincount(counts["shard"], counts["count"], self.shards).astype(
            np.int64
        )

    def generator(self, shard: int) -> np.random.Generator:
        """Return the seeded RNG for a shard's dropout and class sampling."""
        return np.random.default_rng([self.seed, self.epoch, shard])


def iter_shard_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each shard of a ``Deal.ordered`` partition with its rows in batches of ``batch_size``.

    Only the last batch of a shard may be smaller.
    """

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1)
            ).tolist()
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    for shard, shard_batches in groupby(
        split_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        yield shard, _rebatch(shard_batches, batch_size)


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for batch in batches:
        batch = pa.concat_batches([remainder, batch]) if remainder else batch
        aligned_length = len(batch) - len(batch) % batch_size
        yield from (batch[rows] for rows in slices(aligned_length, batch_size))
        remainder = batch[aligned_length:]
    if remainder:
        yield remainder
