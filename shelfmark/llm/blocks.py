"""Shuffle billions of tiny integer records as compressed blocks, one Spark row for each batch and shard.

A Spark row costs tens of bytes and a microsecond for a record that holds four bytes of information. With blocks,
shuffling every n-gram of a corpus moves less data than the corpus itself. Records are the columns of a matrix of
unsigned 64-bit integers that has one row per field.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from shelfmark.llm.batches import run_starts, sequence_hash, stable_argsort

BLOCK_SCHEMA = "shard bigint, records bigint, block binary"
MAX_FAN_OUT_BITS = 9

_ARROW_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int64(), "records": pa.int64(), "block": pa.binary()}
)


def pack(records: np.ndarray) -> bytes:
    """Compress records into a block. The first field is delta-encoded, so ascending order compresses best.

    Each byte plane (bytes of equal significance) is compressed separately, and constant high planes are omitted.
    """
    bases = records.min(axis=1)
    values = records - bases[:, None]
    values[0, 1:] = np.diff(values[0])
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in values.max(axis=1).tolist()
    ]
    raw_bytes = (
        np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(*values.shape, 8)
    )
    codec = pa.Codec("zstd", 1)
    planes = (
        raw_bytes[field, :, byte_idx].tobytes()
        for field, width in enumerate(widths)
        for byte_idx in range(width)
    )
    header = np.array([*values.shape, *widths, *bases.tolist()], "<u8")
    return header.tobytes() + b"".join(
        codec.compress(plane, asbytes=True) for plane in planes
    )


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block created by ``pack`` into its records."""
    num_fields, num_records = np.frombuffer(block, "<u8", 2).tolist()
    widths, bases = np.frombuffer(block, "<u8", 2 * num_fields, 16).reshape(
        2, num_fields
    )
    field_idx, byte_idx = np.nonzero(np.arange(8) < widths[:, None])
    raw_bytes = np.zeros((num_fields, num_records, 8), np.uint8)
    if len(field_idx):
        planes = pa.decompress(
            block[16 + 16 * num_fields :], len(field_idx) * num_records, "zstd"
        )
        raw_bytes[field_idx, :, byte_idx] = np.frombuffer(planes, np.uint8).reshape(
            -1, num_records
        )
    values = raw_bytes.view("<u8")[..., 0]
    np.cumsum(values[0], out=values[0])
    return values + bases[:, None]


def unpack_blocks(blocks: pa.Table) -> np.ndarray:
    """Unpack one or more blocks and concatenate their records."""
    return np.concatenate(
        [unpack(block) for block in blocks["block"].to_pylist()], axis=1
    )


def sum_by_key(records: np.ndarray, key_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first ``key_fields`` fields and sum the rest; return sorted key hashes and aggregated records."""
    keys = sequence_hash(records[:key_fields])
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    first_indices = order[starts]
    sums = np.empty((len(records), len(starts)), np.uint64)
    for field, values in enumerate(records):
        sums[field] = (
            values[first_indices]
            if field < key_fields
            else np.add.reduceat(values[order], starts)
        )
    return keys[first_indices], sums


def shard_bits(spark: SparkSession, size: int | None, shard_size: int) -> int:
    """Return how many key bits split ``size`` into shards of at most ``shard_size``, with at least one per core."""
    return (
        max(-(-(size or 0) // shard_size), spark.sparkContext.defaultParallelism, 2) - 1
    ).bit_length()


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into shards by the top ``bits`` bits of their keys.

    ``arrange`` maps records to ``(keys, records)`` and may pre-aggregate them. Each shuffle round partitions a batch
    into at most ``2 ** fan_out_bits`` blocks, so that blocks stay large; more shards require additional rounds.
    """

    bits: int
    arrange: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    fan_out_bits: int = MAX_FAN_OUT_BITS

    def deal(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition and pack ``records`` into ``BLOCK_SCHEMA`` rows. Runs on executors."""
        return self._deal(records, min(self.bits, self.fan_out_bits))

    def grouped(self, blocks: DataFrame) -> GroupedData:
        """Group the rows produced by ``deal`` by shard, adding shuffle rounds as needed."""
        for used_bits in range(self.fan_out_bits, self.bits, self.fan_out_bits):
            # A retried task may split its records into different blocks, but they get the same salt.
            salt = pmod(
                xxhash64(spark_partition_id()), lit(1 << (self.bits - used_bits))
            )
            salted_groups = blocks.withColumn("lane", salt).groupBy("shard", "lane")
            blocks = salted_groups.applyInArrow(
                self._next_step(used_bits), BLOCK_SCHEMA
            )
        return blocks.groupBy("shard")

    def _next_step(self, used_bits: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: pa.table(
            self._deal(
                unpack_blocks(blocks), min(self.bits, used_bits + self.fan_out_bits)
            )
        )

    def _deal(self, records: np.ndarray, bits: int) -> pa.RecordBatch:
        if not records.size:
            return pa.RecordBatch.from_pylist([], _ARROW_BLOCK_SCHEMA)
        keys, records = self.arrange(records)
        shard_ids = keys >> (64 - bits)
        first_field = records[0] << (64 - int(records[0].max()).bit_length())
        order = stable_argsort(shard_ids << (64 - bits) | first_field >> bits)
        partitions = np.split(order, run_starts(shard_ids[order])[1:])
        rows = [
            (
                int(shard_ids[indices[0]]),
                len(indices),
                pack(records.take(indices, axis=1)),
            )
            for indices in partitions
        ]
        return pa.record_batch(list(map(list, zip(*rows))), schema=_ARROW_BLOCK_SCHEMA)
