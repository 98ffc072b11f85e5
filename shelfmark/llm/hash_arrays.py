"""Read-only lookup tables from 64-bit hashes to a few counts, stored as sorted arrays in files that tasks memory-map.

The leading bits of a hash select its shard file and the next bits select a bucket, so only the remainder is stored.
Rows of counts are dictionary-encoded. An entry takes five to six bytes, and the false positive rate for missing hashes
is about 1 in 250 million lookups. An ``exact`` shard stores all bits instead.
"""

import io
import mmap
import os
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs

from shelfmark.llm.batches import run_starts, sequence_hash, stable_argsort

_BUCKET_SIZE = 16


def mounted_path(directory: str) -> str | None:
    """Return the path of a directory on a mounted file system, or None if it is in remote storage."""
    uri = urlparse(directory)
    return {"": directory, "file": unquote(uri.path)}.get(uri.scheme)


class _Shard(NamedTuple):
    """The arrays of one shard file, in storage order."""

    bucket_starts: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts for ``keys``, or zeros for missing keys. The shard bits must already be shifted out."""
        bucket, targets = _split(
            keys, (len(self.bucket_starts) - 1).bit_length() - 1, self.remainders.dtype
        )
        pos = self.bucket_starts[bucket].astype(np.int64)
        end = self.bucket_starts[bucket + 1].astype(np.int64)
        for power in reversed(range(int((end - pos - 1).max()).bit_length())):
            probe = pos + (1 << power)
            pos += (
                (probe < end) & (self.remainders.take(probe, mode="clip") <= targets)
            ) * (1 << power)
        found = (pos < end) & (self.remainders.take(pos, mode="clip") == targets)
        return self.counts.take(self.codes.take(pos, mode="clip") * found, axis=0)


def _split(
    keys: np.ndarray, bucket_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> (64 - bucket_bits)).view(np.int64), (
        keys << bucket_bits >> (64 - 8 * dtype.itemsize)
    ).astype(dtype)


def write_shard(
    directory: str,
    shard_bits: int,
    keys: np.ndarray,
    counts: np.ndarray,
    exact: bool = False,
) -> str:
    """Write ascending ``keys`` that share their leading ``shard_bits`` bits, with one column of ``counts`` per key.

    Returns the file name. Every attempt writes a new file, so a task retry cannot corrupt completed output.
    """
    bucket_bits = max(1, (len(keys) // _BUCKET_SIZE).bit_length())
    bucket, remainders = _split(
        keys << shard_bits, bucket_bits, np.dtype(np.uint64 if exact else np.uint32)
    )
    bucket_starts = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1)).astype(
        np.min_scalar_type(len(keys))
    )
    row_hashes = sequence_hash(counts)
    distinct = (sorted_hashes := np.sort(row_hashes))[run_starts(sorted_hashes)]
    codes = np.searchsorted(distinct, row_hashes) + 1
    # Row 0 is reserved as the all-zero result for missing keys.
    distinct_counts = np.zeros((len(distinct) + 1, len(counts)), np.int64)
    distinct_counts[codes] = counts.T
    buffer = io.BytesIO()
    for array in _Shard(
        bucket_starts,
        remainders,
        codes.astype(np.min_scalar_type(len(distinct))),
        distinct_counts,
    ):
        np.save(buffer, array)
        buffer.write(bytes(-buffer.tell() % 8))

    local_path = mounted_path(directory)
    file_system, path = (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(directory)
    )
    file_name = f"{uuid.uuid4().hex}.arrays"
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(buffer.getbuffer())
    return file_name


def _mmap_shard(path: str) -> _Shard:
    with open(path, "rb") as file:
        mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    arrays = []
    for _ in _Shard._fields:
        np.lib.format.read_magic(mapped)
        shape, _, dtype = np.lib.format.read_array_header_1_0(mapped)
        arrays.append(array := np.ndarray(shape, dtype, mapped, mapped.tell()))
        mapped.seek(array.nbytes + -array.nbytes % 8, io.SEEK_CUR)
    return _Shard(*arrays)


def _max_open_mappings() -> int:
    """Return the per-table mapping limit. Each mapping uses a file descriptor, and a process opens several tables."""
    return min(os.sysconf("SC_OPEN_MAX") // 16, 8192)


@dataclass
class MappedTable:
    """A task-local view of a lookup table. ``files`` holds the path of each shard, or None for an empty shard.

    Shards are memory-mapped lazily, and the first ``max_mapped`` mappings are cached. Their pages live in the OS
    page cache, which is shared by all workers on a machine.
    """

    files: list[str | None]
    width: int
    max_mapped: int = field(default_factory=_max_open_mappings)
    _mapped: dict[int, _Shard] = field(default_factory=dict)

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of counts per distinct key (zeros if missing) and the row index for each input key."""
        shard_bits = len(self.files).bit_length() - 1
        order = stable_argsort(keys)
        starts = run_starts(sorted_keys := keys[order])
        distinct_keys = sorted_keys[starts]
        counts = np.zeros((len(distinct_keys), self.width), np.int64)
        shard_ids = distinct_keys >> (64 - shard_bits)
        shard_starts = run_starts(shard_ids).tolist()
        for start, stop in zip(shard_starts, [*shard_starts[1:], len(distinct_keys)]):
            if self.files[shard_id := int(shard_ids[start])]:
                counts[start:stop] = self._shard(shard_id).find(
                    distinct_keys[start:stop] << shard_bits
                )
        row_indices = np.empty(len(keys), np.int64)
        row_indices[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        return counts, row_indices

    def _shard(self, shard_id: int) -> _Shard:
        shard = self._mapped.get(shard_id) or _mmap_shard(self.files[shard_id])
        if len(self._mapped) < self.max_mapped:
            self._mapped[shard_id] = shard
        return shard
