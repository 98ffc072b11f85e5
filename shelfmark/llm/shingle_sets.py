"""Compute each document's word shingles and their prefixes under several global orderings, for prefix filtering.

Every ordering puts rarer shingles first, bucketed by floor(log2) of their corpus-wide document frequency, and breaks
ties within a bucket differently. Shingles unique to one document sort first. They cannot match, so they are only
counted, and a document whose prefix contains nothing else is pruned.

Sets of equal size that differ only in unique shingles are *equivalent*: exact duplicates, or one template filled with
different ids. Any other set is equally similar to all of them, so only one representative is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from shelfmark.llm import batches
from shelfmark.llm.blocks import BLOCK_SCHEMA, Exchange, unpack_blocks, shard_bits
from shelfmark.llm.corpus import document_key, coalesce_empty
from shelfmark.llm.workspace import Workspace, scalar

BITMAP_WORDS = 4

_PROFILE_SCHEMA = (
    "doc struct<id: bigint, text_hash: int>, doc_id bigint, member bigint, size bigint, n_shared bigint,"
    " digest struct<low: bigint, high: bigint>, shared array<bigint>, prefix array<bigint>, filters array<array<int>>,"
    " bitmap array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "shingles need a word, the similarity must be 1 to 100 percent, and orders at least 2"
            )


def profile_documents(
    work: Workspace, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one profile per row: a unique ``member`` id, the set ``size`` and the shared shingle count ``n_shared``.

    Equivalent sets that could match another set have the same 128-bit ``digest``; all other rows have a unique one.
    Their representative, the lowest member, also has ``shared`` (the shared shingle hashes), ``prefix`` (their prefix
    in the first ordering), ``filters`` (truncated hashes of their prefixes in the other orderings) and ``bitmap``
    (one bit toggled per shared shingle). These columns may be empty in other rows.
    """
    texts = documents.select(
        document_key().alias("doc"),
        col("doc_id").cast("bigint"),
        coalesce_empty().alias("text"),
    )
    bits = shard_bits(
        texts.sparkSession,
        scalar(texts, F.sum(octet_length("text") + 64)),
        batches.CHUNK_BYTES,
    )
    groups = texts.withColumn("group", pmod(xxhash64("doc"), lit(1 << bits))).groupBy(
        "group"
    )
    # Count frequencies by truncated hash. A collision only inflates a shingle's frequency, equally for all documents.
    hash_shift = max(0, 32 - bits)
    by_shingle = Exchange(bits, lambda records: (records[0] << hash_shift, records))
    by_group = Exchange(bits, lambda records: (records[1] << (64 - bits), records))

    def count_shingles(group: pa.Table) -> pa.Table:
        hashes = (
            _postings(group["text"].combine_chunks(), config.shingle_words)[0]
            >> hash_shift
        )
        starts = batches.run_starts(hashes)
        records = np.empty((3, len(starts)), np.uint64)
        records[0], records[1] = hashes[starts], group["group"][0].as_py()
        records[2] = np.diff(starts, append=len(hashes))
        return pa.table(by_shingle.deal(records))

    def merge_counts(blocks: pa.Table) -> pa.Table:
        records = unpack_blocks(blocks)
        records = records.take(
            batches.stable_argsort(records[0] << (hash_shift + bits)), axis=1
        )
        starts = batches.run_starts(records[0])
        doc_freqs = np.add.reduceat(records[2], starts)
        records[2] = np.repeat(
            np.frexp(doc_freqs)[1] - 1, np.diff(starts, append=records.shape[1])
        )
        return pa.table(by_group.deal(records.compress(records[2] > 0, axis=1)))

    def profile_group(group: pa.Table, blocks: pa.Table) -> pa.Table:
        shingles, doc_indices = _postings(
            group["text"].combine_chunks(), config.shingle_words
        )
        log_freqs = np.zeros_like(shingles)
        if blocks.num_rows:
            hashes, _, shared_log_freqs = unpack_blocks(blocks)
            order = batches.stable_argsort(hashes << hash_shift)
            starts, ends = (
                np.searchsorted(shingles >> hash_shift, hashes[order], side)
                for side in ("left", "right")
            )
            log_freqs[batches.concat_ranges(starts, ends - starts)] = np.repeat(
                shared_log_freqs[order], ends - starts
            )
        return _build_profiles(group, shingles, doc_indices, log_freqs, config)

    freq_blocks = work.store(
        by_shingle.grouped(
            groups.applyInArrow(count_shingles, BLOCK_SCHEMA)
        ).applyInArrow(merge_counts, BLOCK_SCHEMA)
    )
    return work.store(
        groups.cogroup(by_group.grouped(freq_blocks)).applyInArrow(
            profile_group, _PROFILE_SCHEMA
        )
    )


def _postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one sorted array, plus a parallel array of document indices."""
    words = batches.split_words(texts)
    # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
    starts = batches.start_offsets(words.lengths + width)
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[batches.concat_ranges(starts, words.lengths)] = words.distinct_hashes()[
        words.codes
    ]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    window_hashes = batches.sequence_hash(
        padded[offset : len(padded) - width + 1 + offset] for offset in range(width)
    )
    shingles = window_hashes[batches.concat_ranges(starts, counts)]
    order = batches.stable_argsort(shingles)
    shingles = shingles[order]
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), counts
    )[order]
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_distinct], doc_indices[is_distinct]


def _build_profiles(
    group: pa.Table,
    shingles: np.ndarray,
    doc_indices: np.ndarray,
    log_freqs: np.ndarray,
    config: SimilarityConfig,
) -> pa.Table:
    n_rows = group.num_rows
    member_ids = (group["group"][0].as_py() << 32) + np.arange(n_rows)
    sizes = np.bincount(doc_indices, minlength=n_rows)
    n_shared = np.bincount(doc_indices[is_shared := log_freqs > 0], minlength=n_rows)
    min_overlap = -(-sizes * config.percent // 100)
    is_candidate = n_shared >= np.maximum(min_overlap, 1)

    digests = np.stack([sizes, np.where(is_candidate, -1, member_ids)]).view(np.uint64)
    np.add.at(digests[0], doc_indices[is_shared], shingles[is_shared])
    np.add.at(
        digests[1], doc_indices[is_shared], batches.splitmix64_mix(shingles[is_shared])
    )
    is_representative = is_candidate & np.isin(
        np.arange(n_rows), np.unique(digests, axis=1, return_index=True)[1]
    )

    shared_sizes = n_shared * is_representative
    prefix_sizes = (n_shared - min_overlap + 1) * is_representative
    keep_mask = is_shared & is_representative[doc_indices]
    shingles, doc_indices, log_freqs = (
        shingles[keep_mask],
        doc_indices[keep_mask],
        log_freqs[keep_mask],
    )
    bitmaps = np.zeros((n_rows, BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (doc_indices, (shingles >> 6) % BITMAP_WORDS),
        np.uint64(1) << (shingles & 63),
    )

    def sort_shingles(seed: int) -> np.ndarray:
        order = batches.stable_argsort(
            log_freqs << 58 | batches.splitmix64_mix(shingles + np.uint64(seed)) >> 6
        )
        return shingles[order[np.argsort(doc_indices[order], kind="stable")]].view(
            np.int64
        )

    shared, *filter_orderings = map(sort_shingles, range(config.orders))
    starts = batches.start_offsets(shared_sizes)
    filter_starts = (
        starts[:, None] + len(shared) * np.arange(len(filter_orderings))
    ).ravel()
    filter_sizes = np.repeat(prefix_sizes, len(filter_orderings))
    filters = np.concatenate(filter_orderings)[
        batches.concat_ranges(filter_starts, filter_sizes)
    ].astype(np.int32)
    return pa.table(
        {
            "doc": group["doc"].cast(
                pa.struct({"id": pa.int64(), "text_hash": pa.int32()})
            ),
            "doc_id": group["doc_id"],
            "member": member_ids,
            "size": sizes,
            "n_shared": n_shared,
            "digest": batches.struct_array(
                low=digests[0].view(np.int64), high=digests[1].view(np.int64)
            ),
            "shared": _to_list_array(shared, shared_sizes),
            "prefix": _to_list_array(
                shared[batches.concat_ranges(starts, prefix_sizes)], prefix_sizes
            ),
            "filters": _to_list_array(
                _to_list_array(filters, filter_sizes),
                np.full(n_rows, len(filter_orderings)),
            ),
            "bitmap": _to_list_array(
                bitmaps.view(np.int64).ravel(), np.full(n_rows, BITMAP_WORDS)
            ),
        }
    )


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
