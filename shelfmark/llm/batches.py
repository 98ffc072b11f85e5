"""Executor-side helpers for chunking, tokenizing and hashing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The flat ``codes`` index into ``distinct``; ``lengths`` is the word count per text."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that cover ``weights``. Each sums to at most ``limit`` or has a single element."""
    cumulative = np.cumsum(weights)
    start = 0
    while start < len(cumulative):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` of whole, non-null texts to bound memory regardless of Spark's batch size."""
    return slices_by_weight(pc.binary_length(texts).to_numpy() + 16, max_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], max_bytes)
    )


def chunk_texts(
    columns: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    return (texts[rows] for texts in columns for rows in chunk_slices(texts, max_bytes))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return EncodedWords(
        np.delete(codes, empty),
        encoded.dictionary,
        np.diff(offsets - np.searchsorted(empty, offsets)),
    )


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def sequence_hash(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of equal-length integer columns. The hash depends on column order."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = splitmix64_mix(hashes + column.astype(np.uint64, copy=False))
    return hashes


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, that is, the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit keys, several times faster than NumPy's if their high bits differ.

    Indices are packed into the low bits for a plain sort; a second sort of the nearly sorted keys fixes the rest.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
