"""Shuffle-based averaging of the parameter deltas from each shard's model replica."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DELTA_SCHEMA = (
    "name string, first_row int, shard int, rows array<int>, change array<float>"
)

# Maximum number of values per block. A single task sums every shard's copy of a block, so blocks are made
# smaller when needed to keep the combined size of those copies within VALUES_PER_TASK.
BLOCK_NUMBERS = 1 << 15
VALUES_PER_TASK = 1 << 25


@dataclass(frozen=True)
class Blocks:
    """Splits parameters with the given ``shapes`` into blocks of whole rows, one ``DELTA_SCHEMA`` record each."""

    shapes: dict[str, tuple[int, ...]]
    numbers: int

    @classmethod
    def of(cls, parameters: dict[str, np.ndarray], shards: int) -> "Blocks":
        shapes = {name: values.shape for name, values in parameters.items()}
        return cls(shapes, min(BLOCK_NUMBERS, VALUES_PER_TASK // shards))

    def cut(
        self, shard: int, name: str, rows: np.ndarray, change: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Split a shard's parameter delta into one record batch per block. ``rows`` must be sorted ascending."""
        height = self._block_shape(name)[0]
        block_ids, starts = np.unique(rows // height, return_index=True)
        for block_id, start, stop in zip(block_ids, starts, [*starts[1:], len(rows)]):
            yield _to_delta_batch(
                name, block_id * height, shard, rows[start:stop], change[start:stop]
            )

    def apply(
        self, parameters: dict[str, np.ndarray], deltas: DataFrame
    ) -> dict[str, np.ndarray]:
        """Return a copy of ``parameters`` with the mean delta added to each row.

        Each row is averaged over only the shards that updated it, so rare words learn as fast as common ones.
        Deltas are summed in shard order, so floating-point rounding does not depend on task scheduling.
        """
        sorted_df = deltas.repartition("name", "first_row").sortWithinPartitions(
            "name", "first_row", "shard"
        )
        updated = {name: values.copy() for name, values in parameters.items()}
        # Averaging leaves one delta per parameter, so this collects at most the size of the model.
        for name, _, rows, delta in _iter_deltas(
            sorted_df.mapInArrow(self.average, DELTA_SCHEMA).toArrow().to_batches()
        ):
            updated[name][rows] += delta.reshape(-1, *self.shapes[name][1:])
        return updated

    def average(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, first_row), records in groupby(
            _iter_deltas(batches), lambda record: record[:2]
        ):
            height, width = self._block_shape(name)
            sums = np.zeros((height, width))
            shard_counts = np.zeros((height, 1))
            for *_, rows, delta in records:
                sums[rows - first_row] += delta.reshape(-1, width)
                shard_counts[rows - first_row] += 1
            offsets = np.flatnonzero(shard_counts)
            yield _to_delta_batch(
                name,
                first_row,
                0,
                first_row + offsets,
                sums[offsets] / shard_counts[offsets],
            )

    def _block_shape(self, name: str) -> tuple[int, int]:
        width = math.prod(self.shapes[name][1:])
        return max(1, self.numbers // width), width


def _to_delta_batch(
    name: str, first_row: int, shard: int, rows: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    keys = {
        "name": [name],
        "first_row": np.int32([first_row]),
        "shard": np.int32([shard]),
    }
    return pa.record_batch(
        keys
        | {
            "rows": [rows.astype(np.int32)],
            "change": [change.astype(np.float32).ravel()],
        }
    )


def _iter_deltas(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for name, first_row, _, rows, delta in zip(*batch.columns):
            yield name.as_py(), first_row.as_py(), rows.values.to_numpy(), delta.values.to_numpy()
