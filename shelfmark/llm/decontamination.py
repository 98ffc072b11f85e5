"""Find documents that contain a benchmark item or one of its passages, even after edits or reformatting.

The benchmark is the query set. Up to 64 MB of it is broadcast as plain text per corpus scan, so document text is never
shuffled. An index is about 100 times the size of its text, so each task keeps the index for only one benchmark block
in memory at a time and searches several corpus chunks against it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    make_valid_utf8,
    octet_length,
    shiftright,
    sort_array,
    xxhash64,
)

from shelfmark.llm import batches
from shelfmark.llm.corpus import document_key, keyed_rows, coalesce_empty
from shelfmark.llm.passage_filter import PassageIndex, Spans
from shelfmark.llm.qgram_filter import (
    NormalizedTexts,
    PatternIndex,
    fold,
    normalization_table,
)
from shelfmark.llm.workspace import materialize_result, workspace
from shelfmark.operators.ranking import with_running_sums

BLOCK_BYTES = 512 << 10
BLOCKS_PER_SCAN = 128
MAX_ITEM_BYTES = 4 << 20

_SLAB_BYTES, _SLABS_AT_ONCE = 1 << 20, 8
_MATCH_SCHEMA = "doc struct<id: bigint, text_hash: int>, item_id bigint, start bigint, end bigint, edits bigint"


@dataclass(frozen=True)
class MatchingConfig:
    """Leak detection thresholds. Text is lowercased and each run of non-alphanumerics is collapsed to one space.

    An item is leaked if a document contains it, or any of its passages, with at most ``edit_percent`` edits per 100
    characters. A passage can start anywhere and spans ``passage_words`` consecutive words or ``passage_chars``
    characters, whichever is shorter. The edit budget is capped to leave at least one ``q``-gram intact, so the shortest
    items require an exact match. Every item with a letter or digit is searched for, regardless of length. Word
    sequences shorter than ``min_passage_chars`` do not count as passages, because they would match by chance.
    """

    edit_percent: int = 10
    q: int = 8
    passage_chars: int = 128
    min_passage_chars: int = 20
    passage_words: int = 13

    def __post_init__(self):
        if (
            not 1 <= self.q <= min(self.min_passage_chars, self.passage_chars // 2)
            or self.edit_percent < 0
        ):
            raise ValueError(
                "q must fit into the shortest passage and half the longest, and edits cannot be negative"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs at least one word")


DEFAULT_MATCHING = MatchingConfig()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = DEFAULT_MATCHING,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` for every row, given a benchmark of ``item_id`` and ``text``.

    ``leaks`` has one entry per leaked item, sorted by ``item_id``, with the ``start``, ``end`` and ``edits`` of its
    longest match (earliest on ties). Offsets are code points in the original text. If only passages match, overlapping
    ones are merged and their mismatched ends trimmed. Null and blank texts never match, and duplicate items count once.
    An empty benchmark marks every document as clean, and an empty corpus returns no rows.
    """
    doc_keys = documents.select(document_key().alias("doc"), "doc_id")
    joined = doc_keys.join(
        _find_leak_matches(documents, benchmark, matching), "doc", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = DEFAULT_MATCHING,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated."""
    contaminated_keys = _find_leak_matches(documents, benchmark, matching).select("doc")
    return (
        keyed_rows(documents)
        .join(contaminated_keys.hint("shuffle_hash"), "doc", "left_anti")
        .select("row.*")
    )


def contaminated_ids(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = DEFAULT_MATCHING,
) -> DataFrame:
    """Return the ``doc_id`` of each distinct row that ``find_leaks`` flags as contaminated, excluding null IDs."""
    return _find_leak_matches(
        documents.filter("doc_id IS NOT NULL"), benchmark, matching
    ).selectExpr("doc.id AS doc_id")


def _find_leak_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchingConfig
) -> DataFrame:
    texts = documents.select(
        document_key().alias("doc"), make_valid_utf8(coalesce_empty()).alias("text")
    )
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = items.filter("text != ''").distinct()
    if not items.filter(octet_length("text") > MAX_ITEM_BYTES).isEmpty():
        raise ValueError(
            f"a benchmark item exceeds {MAX_ITEM_BYTES:,} bytes, too many to send to every task"
        )
    item_hash = xxhash64("item_id", "text")
    size_exprs = {"filled": "octet_length(text) + 16"}
    items = with_running_sums(
        items, size_exprs, [item_hash, "text"], range_number=shiftright(item_hash, 58)
    )

    with workspace(documents.sparkSession, "leaks") as work:
        items = work.store(
            items.selectExpr("item_id", "text", f"filled DIV {BLOCK_BYTES} AS block")
        )
        scan_col = expr(f"block DIV {BLOCKS_PER_SCAN}")
        scans = [scan for (scan,) in items.select(scan_col).distinct().collect()] or [0]
        match_dfs = [
            work.store(
                _search(texts, items.filter(scan_col == scan).toArrow(), matching)
            )
            for scan in scans
        ]
        longest_match = expr(
            "min_by(struct(item_id, start, end, edits), struct(start - end, start, edits))"
        )
        leaks = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc", "item_id")
            .agg(longest_match.alias("leak"))
        )
        return materialize_result(
            leaks.groupBy("doc").agg(sort_array(collect_list("leak")).alias("leaks")),
            "leaks",
        )


def _search(texts: DataFrame, items: pa.Table, matching: MatchingConfig) -> DataFrame:
    items = items.sort_by("block")
    blocks = list(
        pairwise([*batches.run_starts(items["block"].to_numpy()).tolist(), len(items)])
    )
    items_bc = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = normalization_table()
        chunks = batches.chunk_batches(rows, _SLAB_BYTES)
        buffer_size = min(len(blocks), _SLABS_AT_ONCE)

        @lru_cache(maxsize=1)
        def get_block_indexes(
            start: int, stop: int
        ) -> list[tuple[pa.Array, PatternIndex]]:
            item_ids, item_texts = (
                items_bc.value[name][start:stop].combine_chunks()
                for name in ("item_id", "text")
            )
            return [
                (item_ids.take(pos), index)
                for pos, index in _build_indexes(fold(item_texts, table), matching)
            ]

        while buffered := [
            (chunk["doc"], fold(chunk["text"], table))
            for chunk in islice(chunks, buffer_size)
        ]:
            for block in blocks:
                for (item_ids, index), (docs, normalized) in product(
                    get_block_indexes(*block), buffered
                ):
                    hits = index.search(normalized)
                    columns = [
                        docs.take(hits.text),
                        item_ids.take(hits.pattern),
                        hits.start,
                        hits.end,
                        hits.edits,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc", "item_id", "start", "end", "edits"]
                    )

    return texts.mapInArrow(search_partition, _MATCH_SCHEMA)


def _build_indexes(
    items: NormalizedTexts, matching: MatchingConfig
) -> Iterator[tuple[np.ndarray, PatternIndex]]:
    """Yield (item positions, index) pairs covering all items. An item shorter than q is indexed as a single gram."""
    starts = items.bounds[:-1]
    lengths = np.diff(items.bounds)
    lengths[lengths > 0] -= items.codes[items.bounds[1:][lengths > 0] - 1] == ord(" ")
    for length in range(1, matching.q):
        if len(pos := np.flatnonzero(lengths == length)):
            yield pos, PatternIndex(
                items.codes, starts[pos], lengths[pos], np.zeros_like(pos), length
            )

    def with_edit_budgets(starts: np.ndarray, lengths: np.ndarray) -> Spans:
        return Spans(
            starts,
            lengths,
            np.minimum(
                lengths * matching.edit_percent // 100, lengths // matching.q - 1
            ),
        )

    pos = np.flatnonzero(lengths >= matching.q)
    passages = (
        _passages(items.codes, start, start + size, matching)
        for start, size in zip(starts[pos], lengths[pos])
    )
    passages = np.concatenate([np.empty((2, 0), np.int64), *passages], axis=1)
    passages = with_edit_budgets(*passages[:, np.argsort(passages[0], kind="stable")])
    yield pos, PassageIndex(
        items.codes, with_edit_budgets(starts[pos], lengths[pos]), passages, matching.q
    )


def _passages(
    codes: np.ndarray, start: int, end: int, matching: MatchingConfig
) -> np.ndarray:
    """Return the start offsets and lengths of all passages in the item ``codes[start:end]``."""
    num_chars = matching.passage_chars
    num_words = matching.passage_words
    word_starts = np.concatenate(
        [[start], start + 1 + np.flatnonzero(codes[start:end] == ord(" ")), [end + 1]]
    )
    word_spans = np.stack(
        [
            word_starts[:-num_words],
            word_starts[num_words:] - word_starts[:-num_words] - 1,
        ]
    )
    word_spans = word_spans[
        :, (word_spans[1] >= matching.min_passage_chars) & (word_spans[1] < num_chars)
    ]
    offsets = np.arange(start, end - num_chars + 1)
    return np.concatenate(
        [word_spans, np.stack([offsets, np.full(len(offsets), num_chars)])], axis=1
    )
