"""Build an n-gram count model from a corpus and store it as sorted hash arrays.

Nothing is pruned. Each order takes one shuffle, keyed by the full n-gram and pre-aggregated within each batch, so
even the most frequent word does not create a hot key. The task that writes a shard of one order also derives the
inputs for the next lower order: continuation counts and context statistics.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shelfmark.llm import batches
from shelfmark.llm.blocks import (
    BLOCK_SCHEMA,
    Exchange,
    unpack_blocks,
    shard_bits,
    sum_by_key,
)
from shelfmark.llm.corpus import coalesce_empty
from shelfmark.llm.hash_arrays import MappedTable, mounted_path, write_shard
from shelfmark.llm.workspace import Workspace, scalar, workspace
from shelfmark.sources import storage

MAX_COPIED_BYTES = 64 << 30

# Special token ids precede the word ids. The end-of-text token is counted as a word with a reserved hash.
UNKNOWN, START, FIRST_WORD = 0, 1, 2
_END_HASH = np.uint64(0)

_SHARD_FILE_SCHEMA = "number bigint, file string, tally array<bigint>"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for one table: its shard files in ``folder`` and its count statistics.

    ``with_count`` is the number of entries with a count of 1, 2, 3, 4, and 5 or more. ``total`` sums all counts.
    """

    folder: str
    files: list[str | None]
    width: int
    total: int
    with_count: list[int]

    def opener(self, spark: SparkSession) -> Callable[[], MappedTable]:
        """Return a function that tasks call to memory-map the table.

        A folder on a shared mount is mapped in place, regardless of size. Remote storage cannot be mapped, so Spark
        copies the files to each executor once. Raises ``ValueError`` if that copy would exceed ``MAX_COPIED_BYTES``.
        """
        if not mounted_path(self.folder):
            if (
                size := storage.get_size_in_bytes(spark, self.folder)
            ) > MAX_COPIED_BYTES:
                raise ValueError(
                    f"{self.folder} takes {size:,} bytes, too many to copy; keep it on a shared mount"
                )
            for name in filter(None, self.files):
                spark.sparkContext.addFile(f"{self.folder}/{name}")
        return self._open

    def _open(self) -> MappedTable:
        folder = mounted_path(self.folder) or SparkFiles.getRootDirectory()
        return MappedTable(
            [name and f"{folder}/{name}" for name in self.files], self.width
        )


@dataclass(frozen=True)
class NgramModel:
    """The stored tables of an n-gram model.

    ``vocabulary`` maps each word to its count and id. ``levels[k - 1]`` holds the k-grams of token ids.

    The highest order stores raw counts. Lower orders store the continuation count (distinct preceding tokens) and, for
    the k-gram as a context, the sum of the next order's counts and how many of those are 1, 2, and 3 or more.
    """

    vocabulary: StoredTable
    levels: list[StoredTable]


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model written to ``folder`` by a completed ``count_ngrams`` run."""
    folder = storage.qualify_path(spark, folder)
    manifest = storage.read_json(spark, f"{folder}/model.json")["tables"]
    vocabulary, *levels = (
        StoredTable(**table | {"folder": f"{folder}/{k}"})
        for k, table in enumerate(manifest)
    )
    return NgramModel(vocabulary, levels)


def count_ngrams(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    shard_size: int = 1 << 20,
    exact: bool = False,
) -> NgramModel:
    """Count all n-grams up to ``order`` in the full ``text`` of every row, and write the model to a new ``folder``.

    Texts are tokenized into words, with ASCII letters lowercased, plus one end token. A null or blank text has only
    the end token, duplicate rows are counted each time, and empty input gives an empty model. Executors write directly
    to ``folder``, so it must be on a shared mount or in storage that PyArrow can write to.

    A shard holds ``shard_size`` n-grams, and a task needs about 200 bytes for each. Scoring slows down beyond a few
    thousand shards, so for a large corpus use the largest shards that fit in executor memory.

    Lookups of absent n-grams have a false positive rate of about 1 in 250 million. With ``exact``, the model keeps all
    64 bits of every hash instead, which costs four extra bytes per n-gram.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    # Qualify the path so executors do not mistake one on the cluster's default file system for a local path.
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/model.json"):
        raise FileExistsError(f"{folder} already holds a model")
    for k in range(order + 1):
        storage.make_folder(spark, f"{folder}/{k}")
    texts = documents.select(coalesce_empty().alias("text"))
    with workspace(spark, "ngrams") as work:
        vocabulary = _count_words(work, texts, f"{folder}/0", shard_size)
        bits = shard_bits(spark, vocabulary.total, shard_size)
        blocks, levels = _count_highest_order(texts, vocabulary, order, bits), []
        for k in range(order, 0, -1):
            level_df = work.store(_store_order(blocks, k, bits, f"{folder}/{k}", exact))
            levels.insert(
                0,
                _collect_stored_table(
                    level_df, f"{folder}/{k}", bits, width=1 if k == order else 5
                ),
            )
            blocks = level_df.filter("block IS NOT NULL").select(
                "shard", "records", "block"
            )
    storage.write_json(
        spark,
        f"{folder}/model.json",
        {"tables": list(map(asdict, [vocabulary, *levels]))},
    )
    return NgramModel(vocabulary, levels)


def tokenize(
    texts: pa.Array, vocabulary: MappedTable, order: int
) -> tuple[np.ndarray, ...]:
    """Convert ``texts`` to concatenated token ids, left-padding each text with ``order - 1`` start tokens.

    Returns the ids, the positions and vocabulary counts of the non-padding tokens, and the number of tokens per text.
    """
    words = batches.split_words(texts)
    entries, entry_idx = vocabulary.lookup(
        batches.sequence_hash([np.append(words.distinct_hashes(), _END_HASH)])
    )
    entry_idx = entry_idx[
        np.insert(words.codes, np.cumsum(words.lengths), len(words.distinct))
    ]
    lengths = words.lengths + 1
    positions = np.arange(len(entry_idx)) + (order - 1) * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    token_ids = np.full(len(entry_idx) + (order - 1) * len(lengths), START, np.uint64)
    token_ids[positions] = entries[:, 1][entry_idx]
    return token_ids, positions, entries[:, 0][entry_idx], lengths


def _count_words(
    work: Workspace, texts: DataFrame, folder: str, shard_size: int
) -> StoredTable:
    """Count words and assign ids by descending frequency within each shard, because small ids compress well."""
    # Pre-aggregating each batch leaves about one record per 32 bytes of text.
    bits = shard_bits(
        texts.sparkSession, scalar(texts, F.sum(octet_length("text"))), 32 * shard_size
    )
    exchange = _sum_exchange(bits, 1)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunk_batches(record_batches):
            words = batches.split_words(chunk["text"])
            counts = np.append(
                np.bincount(words.codes, minlength=len(words.distinct)), chunk.num_rows
            )
            records = np.stack(
                [
                    np.append(words.distinct_hashes(), _END_HASH),
                    counts.astype(np.uint64),
                ]
            )
            yield exchange.deal(records.compress(counts > 0, axis=1))

    def write_vocabulary_shard(blocks: pa.Table) -> pa.Table:
        keys, (_, counts) = exchange.arrange(unpack_blocks(blocks))
        shard_id = blocks["shard"][0].as_py()
        ids = np.empty_like(counts)
        ids[np.argsort(~counts, kind="stable")] = (
            FIRST_WORD + shard_id + (np.arange(len(ids)) << bits)
        )
        return _shard_metadata(
            shard_id,
            write_shard(folder, bits, keys, np.stack([counts, ids]), exact=True),
            counts,
        )

    metadata_df = exchange.grouped(
        texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    ).applyInArrow(write_vocabulary_shard, _SHARD_FILE_SCHEMA)
    return _collect_stored_table(work.store(metadata_df), folder, bits, width=2)


def _count_highest_order(
    texts: DataFrame, vocabulary: StoredTable, order: int, bits: int
) -> DataFrame:
    open_vocabulary = vocabulary.opener(texts.sparkSession)
    exchange = _sum_exchange(bits, order)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary_table = open_vocabulary()
        for chunk in batches.chunk_batches(record_batches):
            token_ids, positions, *_ = tokenize(chunk["text"], vocabulary_table, order)
            ngrams = [token_ids[positions - lag] for lag in reversed(range(order))]
            yield exchange.deal(np.stack([*ngrams, np.ones(len(positions), np.uint64)]))

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _store_order(
    blocks: DataFrame, k: int, bits: int, folder: str, exact: bool
) -> DataFrame:
    """Aggregate and write the k-grams. Return a metadata row per shard file, plus the next lower order's blocks."""
    exchange = _sum_exchange(bits, k)
    lower_exchange = _sum_exchange(bits, k - 1)

    def write_ngram_shard(shard_blocks: pa.Table) -> pa.Table:
        keys, records = exchange.arrange(unpack_blocks(shard_blocks))
        file_name = write_shard(folder, bits, keys, records[k:], exact)
        metadata = _shard_metadata(
            shard_blocks["shard"][0].as_py(), file_name, records[k]
        )
        lower_blocks = lower_exchange.deal(
            _lower_order_counts(records[:k], records[k]) if k > 1 else records[:, :0]
        )
        return pa.concat_tables(
            [metadata, pa.table(lower_blocks)], promote_options="default"
        )

    return exchange.grouped(blocks).applyInArrow(
        write_ngram_shard, f"{_SHARD_FILE_SCHEMA}, {BLOCK_SCHEMA}"
    )


def _lower_order_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Derive continuation counts and context statistics for the next lower order.

    Each observed n-gram adds one to its suffix's continuation count and contributes to its context's statistics.
    N-grams made up only of start tokens have a count of zero and contribute nothing.
    """
    k, num_ngrams = len(ngrams) - 1, len(counts)
    records = np.zeros((k + 5, 2 * num_ngrams), np.uint64)
    suffixes = records[:, :num_ngrams]
    contexts = records[:, num_ngrams:]
    suffixes[:k], suffixes[k] = ngrams[1:], counts > 0
    contexts[:k], contexts[k + 1] = ngrams[:-1], counts
    contexts[k + 2 :] = counts == 1, counts == 2, counts > 2
    return records


def _sum_exchange(bits: int, key_fields: int) -> Exchange:
    return Exchange(bits, partial(sum_by_key, key_fields=key_fields))


def _shard_metadata(number: int, file: str, counts: np.ndarray) -> pa.Table:
    count_of_counts = np.bincount(np.minimum(counts, 5).view(np.int64), minlength=6)[1:]
    return pa.table(
        {
            "number": [number],
            "file": [file],
            "tally": [[int(counts.sum()), *count_of_counts.tolist()]],
        }
    )


def _collect_stored_table(
    rows: DataFrame, folder: str, bits: int, width: int
) -> StoredTable:
    """Build a ``StoredTable``, collecting only one small metadata row per shard file to the driver."""
    files = [None] * (1 << bits)
    count_stats = np.zeros(6, np.int64)
    for shard in (
        rows.filter("file IS NOT NULL").select("number", "file", "tally").collect()
    ):
        files[shard.number] = shard.file
        count_stats += shard.tally
    return StoredTable(
        folder, files, width, int(count_stats[0]), count_stats[1:].tolist()
    )
