"""Train and apply a quality classifier that learns from document labels, using attention to weight passages."""

import logging
import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from shelfmark.llm import batches
from shelfmark.llm.corpus import coalesce_empty, with_fields
from shelfmark.llm.gated_attention import AttentionModel, TrainingConfig, fit_attention
from shelfmark.llm.passages import (
    NUM_FEATURES,
    extract_passage_features,
    passage_counts,
)

log = logging.getLogger(__name__)

DEFAULT_TRAINING_CONFIG = TrainingConfig()

_CHUNK_BYTES = 1 << 20
_FETCH_BYTES = 1 << 19
_SCORE_SCHEMA = (
    "score double, n_passages bigint, top_passage bigint, top_attention double"
)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    learning: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> AttentionModel:
    """Train on a bounded random sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample has at most ``max_documents`` full texts totalling at most ``max_bytes``, and does not depend on
    partitioning. Features come from the text only. Other label values and null ids are ignored, multiple labels for
    an id are averaged, and duplicate rows count once. With no labelled documents, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample_key = xxhash64("doc_id", coalesce_empty(), lit(learning.seed)).alias("lot")
    texts = documents.select("doc_id", sample_key, _sanitized_text().alias("text"))
    labelled_df = (
        texts.select("doc_id", "lot", octet_length("text").alias("n_bytes"))
        .join(mean_labels, "doc_id")
        .distinct()
    )

    sample, remaining_bytes = {}, max_bytes
    for row in labelled_df.orderBy("lot").limit(max_documents).collect():
        if row.n_bytes <= remaining_bytes:
            sample[row.lot], remaining_bytes = row, remaining_bytes - row.n_bytes
    sample_keys = sorted(sample)
    bag_sizes = passage_counts(
        np.array([sample[key].n_bytes for key in sample_keys], np.int64)
    )
    targets = np.array([sample[key].label for key in sample_keys])
    instances, found = _fetch_passages(texts, sample_keys, bag_sizes)
    return fit_attention(instances, bag_sizes[found], targets[found], learning)


def _fetch_passages(
    texts: DataFrame, sample_keys: list[int], bag_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated passage features of the sampled texts, and a mask of the ``sample_keys`` found.

    ``bag_sizes`` is the number of passages per text. Features are streamed in small partitions into a preallocated
    array, so the driver holds only one copy.
    """
    key_table = pa.table(
        {
            "lot": pa.array(sample_keys, pa.int64()),
            "number": np.arange(len(sample_keys)),
        }
    )
    sampled_df = texts.join(
        broadcast(texts.sparkSession.createDataFrame(key_table)), "lot"
    )
    sampled_df = sampled_df.select("number", "text").dropDuplicates(["number"])

    def extract_bags(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunk_batches(record_batches, _CHUNK_BYTES):
            features, counts = extract_passage_features(chunk["text"])
            bags = [
                bag.tobytes()
                for bag in np.split(features.astype(np.float16), np.cumsum(counts)[:-1])
            ]
            yield pa.record_batch({"number": chunk["number"], "bag": bags})

    # Unlike heap memory, an anonymous mmap is returned to the OS as soon as the array is released.
    buffer = mmap.mmap(
        -1, max(int(bag_sizes.sum()) * NUM_FEATURES * np.float16().itemsize, 1)
    )
    instances = np.ndarray((bag_sizes.sum(), NUM_FEATURES), np.float16, buffer)
    starts = batches.start_offsets(bag_sizes)
    found = np.zeros(len(sample_keys), bool)
    bags = sampled_df.mapInArrow(extract_bags, "number bigint, bag binary").repartition(
        instances.nbytes // _FETCH_BYTES + 1
    )
    for idx, bag in bags.toLocalIterator():
        instances[starts[idx] : starts[idx] + bag_sizes[idx]] = np.frombuffer(
            bag, np.float16
        ).reshape(-1, NUM_FEATURES)
        found[idx] = True
    return instances if found.all() else instances[np.repeat(found, bag_sizes)], found


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given all passages of the text, to ``documents`` without a shuffle.

    Also adds ``n_passages``, ``top_passage`` (zero-based index of the highest-attention passage, the first on ties)
    and its weight ``top_attention``. Input columns with any of these four names are replaced. A null or empty text is
    scored as one empty passage, duplicate rows get the same score, and empty input gives empty output.
    """
    return with_fields(documents, _make_scorer(model)(_sanitized_text()))


def drop_low_quality(
    documents: DataFrame, model: AttentionModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``. A model fit on no labels keeps every row."""
    if not model.training_bags:
        log.warning(
            "the quality classifier has seen no labelled document, so every document is kept"
        )
        return documents
    return documents.filter(
        _make_scorer(model)(_sanitized_text())["score"] >= threshold
    )


def _sanitized_text() -> Column:
    return make_valid_utf8(coalesce_empty())


def _make_scorer(model: AttentionModel):
    @arrow_udf(_SCORE_SCHEMA)
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.chunk_texts(text_batches, _CHUNK_BYTES):
            features, counts = extract_passage_features(texts)
            scores, weights = model.predict(features, counts)
            starts = batches.start_offsets(counts)
            max_weights = np.maximum.reduceat(weights, starts)
            max_idx = np.flatnonzero(weights == np.repeat(max_weights, counts))
            top_passage = max_idx[np.searchsorted(max_idx, starts)] - starts
            yield batches.struct_array(
                score=scores,
                n_passages=counts,
                top_passage=top_passage,
                top_attention=max_weights,
            )

    return score
