"""Data-parallel training of classifiers by local gradient descent and model averaging.

The examples are tokenized once and randomly reassigned to shards every epoch. Each shard is streamed through
mini-batch Adagrad, starting from the same model, and a shuffle averages the parameter deltas block by block.
See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", NAACL 2010.

This takes a few passes where a full-batch solver takes dozens, and it can warm-start from any model. The weights
depend only on the data and the settings, never on the cluster or on how the input is partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.functions.sql import columns
from shelfmark.functions.text import model_text
from shelfmark.models.arrays import from_matrix, slices, to_lists
from shelfmark.models.classifier import Classifier, Head, cross_entropy
from shelfmark.models.descent import AdagradOptimizer
from shelfmark.models.encoders import TokenAverage
from shelfmark.models.tokenizers import HashingTokenizer
from shelfmark.operators.averaging import DELTA_SCHEMA, Blocks
from shelfmark.operators.dealing import Deal, iter_shard_batches
from shelfmark.operators.encoding import map_batches, to_struct_array, with_model_output
from shelfmark.operators.labels import categories
from shelfmark.operators.lookups import lookup
from shelfmark.operators.scoring import model_dictionary
from shelfmark.operators.shipping import BroadcastHandle, broadcast_once
from shelfmark.session import get_shuffle_partitions
from shelfmark.settings import DEFAULT_SEED, TrackingConfig, TrainingConfig, require
from shelfmark.sources.storage import checkpoint
from shelfmark.sources.tables import collect_model_table
from shelfmark.sources.versions import write_table

MAX_CLASSES = 1_000_000

# Approximate number of rows a task processes at a time, since Arrow's per-call overhead outweighs its per-row cost.
_CHUNK_ROWS = 1 << 13

# Logged batches have one row per product; other batches have a single row listing all their products.
_BATCH_LOG_SCHEMA = """hash_ids array<string>, batch_no int, step bigint, label int,
              cat_id bigint, predicted_cat_id bigint, loss double, logits array<float>"""
# Delta blocks are wide rows. Small row groups limit how many of them a reader holds in memory.
_BATCH_LOG_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
}


def collect_classes(products: DataFrame) -> np.ndarray:
    """Collect the categories of ``products`` in ascending order, which is also their label order."""
    return np.sort(
        collect_model_table(categories(products), MAX_CLASSES, "the label dictionary")[
            "cat_id"
        ].to_numpy()
    )


def init_head(
    classes: np.ndarray, width: int, spread: float = 0.0, seed: int = DEFAULT_SEED
) -> Head:
    """Initialize a head with zero-mean normal weights of standard deviation ``spread``."""
    return Head(
        classes,
        np.random.default_rng(seed).normal(0, spread, (len(classes), width)),
        np.zeros(len(classes)),
    )


def hash_words(text_columns: Sequence[str] = ("source_name",)) -> Column:
    """Hash words into the input for ``init_text_classifier`` models, which can share it as a stored ``slots`` column."""
    return HashingTokenizer().input(model_text(*text_columns))


def init_text_classifier(
    train: DataFrame,
    classes: np.ndarray,
    text_columns: Sequence[str] = ("source_name",),
    width: int = 64,
    seed: int = DEFAULT_SEED,
    slots: str | None = None,
) -> Classifier:
    """Initialize a bag-of-words model with one embedding per hash slot that occurs in ``train``.

    Its size is (slots + classes) times ``width``, not words times classes. See Joulin et al., "Bag of Tricks
    for Efficient Text Classification", EACL 2017.
    """
    tokenizer = HashingTokenizer()
    slots_df = train.select(
        explode(slots or hash_words(text_columns)).alias("slot")
    ).distinct()
    tokenizer = replace(
        tokenizer,
        tokens=np.sort(
            collect_model_table(slots_df, 1 << tokenizer.bits, "the list of slots")[
                "slot"
            ].to_numpy()
        ),
    )
    parameters = {"embeddings": np.zeros((len(tokenizer.tokens), width), np.float32)}
    encoder = TokenAverage(
        tokenizer=tokenizer, text_columns=tuple(text_columns), parameters=parameters
    )
    return Classifier(encoder, init_head(classes, width, spread=1.0, seed=seed))


def extend_head(head: Head, classes: np.ndarray) -> Head:
    """Append missing ``classes``, initialized to the head's mean weights and bias. Existing labels do not change."""
    new_classes = np.setdiff1d(classes, head.categories)
    return Head(
        np.concatenate([head.categories, new_classes]),
        np.vstack(
            [head.weights, np.tile(head.weights.mean(axis=0), (len(new_classes), 1))]
        ),
        np.concatenate([head.bias, np.full(len(new_classes), head.bias.mean())]),
    )


class Examples(NamedTuple):
    """Checkpointed training examples (see ``build_examples``) and their row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(
        cls, products: DataFrame, model: Classifier, input_column: str | None = None
    ) -> "Examples":
        """Build and checkpoint examples. The model must be able to encode every product in one of its classes.

        ``input_column`` names a column that holds the precomputed encoder input.
        """
        labeled_df = _with_label(products, model)
        # Encoding can cost far more than a shuffle, so file sizes should not determine its parallelism.
        partitioned_df = (
            labeled_df
            if input_column
            else labeled_df.repartition(
                get_shuffle_partitions(products.sparkSession), "hash_id"
            )
        )
        examples_df = checkpoint(_encoded(partitioned_df, model, input_column))
        require(
            (row_count := examples_df.count()) > 0,
            "there are no labeled products to train on",
        )
        return cls(examples_df, row_count)


def build_examples(products: DataFrame, model: Classifier) -> DataFrame:
    """Return ``hash_id``, ``features`` and ``label`` for the products in one of the model's classes."""
    return _encoded(_with_label(products, model), model)


def _with_label(products: DataFrame, model: Classifier) -> DataFrame:
    return products.drop("label").join(
        lookup(model_dictionary(products.sparkSession, model.head)), "cat_id"
    )


def _encoded(
    products: DataFrame, model: Classifier, input_column: str | None = None
) -> DataFrame:
    encoder = model.encoder
    encoder_input = col(input_column) if input_column else encoder.input()
    features = map_batches(
        lambda values, local_encoder: local_encoder.features(values),
        encoder_input,
        encoder.feature_type,
        encoder,
    )
    return products.select("hash_id", features.alias("features"), "label")


class TrackedEpoch(NamedTuple):
    """The result of an epoch: the trained ``model``, the log of its ``batches`` and the cumulative ``steps``."""

    model: Classifier
    batches: DataFrame
    steps: int


@dataclass(frozen=True)
class _BatchTracker:
    """Logs an epoch's batches, numbering them round-robin across shards as if the shards ran in lockstep."""

    tracking: TrackingConfig
    batches_per_shard: np.ndarray
    first_step: int

    def learn(
        self, optimizer: AdagradOptimizer, rows: pa.RecordBatch, shard: int, place: int
    ) -> Iterator[pa.RecordBatch]:
        """Train on a shard's batches, starting at batch index ``place``, and yield their log records.

        A logged batch is scored just before its gradient step.
        """
        batch_size = optimizer.settings.batch_size
        log_every = self.tracking.log_every
        batch_counts = self.batches_per_shard[:, None]
        offsets = np.arange(0, len(rows), batch_size)
        local_indices = place + np.arange(len(offsets))
        batch_numbers = np.minimum(batch_counts, local_indices).sum(axis=0) + (
            batch_counts[:shard] > local_indices
        ).sum(axis=0)
        steps = self.first_step + batch_numbers
        trained_rows = 0
        log_mask = (
            (steps + 1) % log_every == 0 if log_every else np.zeros(len(steps), bool)
        )
        for offset, batch_number, step in zip(
            offsets[log_mask].tolist(), batch_numbers[log_mask], steps[log_mask]
        ):
            _train_batches(optimizer, rows[trained_rows:offset])
            batch = rows[offset : offset + batch_size]
            trained_rows = offset
            ones = np.ones(len(batch), np.int64)
            id_columns = {
                "hash_ids": to_lists(batch["hash_id"], ones),
                "batch_no": ones * batch_number,
                "step": ones * step,
            }
            yield pa.record_batch(id_columns | self._scores(optimizer, batch))
        _train_batches(optimizer, rows[trained_rows:])
        if self.tracking.record_steps and not log_mask.all():
            hash_ids = to_lists(rows["hash_id"], np.diff(offsets, append=len(rows)))
            yield pa.record_batch(
                {"hash_ids": hash_ids, "batch_no": batch_numbers, "step": steps}
            ).filter(pa.array(~log_mask))

    def _scores(self, optimizer: AdagradOptimizer, batch: pa.RecordBatch) -> dict:
        logits = optimizer.logits(batch["features"])
        labels = batch["label"].to_numpy()
        true_cat_ids, predicted_cat_ids = optimizer.model.head.categories[
            [labels, logits.argmax(axis=1)]
        ]
        loss = cross_entropy(logits.astype(np.float64), labels)
        scores = {
            "label": labels,
            "cat_id": true_cat_ids,
            "predicted_cat_id": predicted_cat_ids,
            "loss": loss,
        }
        return scores | (
            {"logits": from_matrix(logits)} if self.tracking.dump_scores else {}
        )


def train_epoch(
    model: Classifier, examples: Examples, settings: TrainingConfig, epoch: int
) -> Classifier:
    """Train for one pass over all examples, starting from ``model``."""
    sharding = Deal.of(examples.rows.sparkSession, examples.size, settings, epoch)
    blocks = Blocks.of(model.trainable(settings.frozen), sharding.shards)
    train_partition = partial(
        _train_shards, broadcast_once(model), settings, sharding, blocks, None
    )
    deltas_df = (
        sharding.ordered(examples.rows)
        .drop("hash_id")
        .mapInArrow(train_partition, DELTA_SCHEMA)
    )
    return model.with_parameters(blocks.apply(model.parameters, deltas_df))


def train_tracked_epoch(
    model: Classifier,
    examples: Examples,
    settings: TrainingConfig,
    epoch: int,
    tracking: TrackingConfig,
    first_step: int = 0,
    folder: str | None = None,
) -> TrackedEpoch:
    """Train like ``train_epoch`` and log the batches that the optimizer actually processed.

    Each product in a logged batch has its ``label`` and ``cat_id``, plus its ``predicted_cat_id`` and ``loss`` from
    just before that step; ``dump_scores`` adds its ``logits``. With ``record_steps``, all other products are
    listed too. ``batch_no`` counts from 0 within the epoch, and ``step`` from ``first_step``.

    The batch log is backed by a checkpoint, or by a new ``folder`` if the caller wants to manage cleanup itself.
    """
    sharding = Deal.of(examples.rows.sparkSession, examples.size, settings, epoch)
    blocks = Blocks.of(model.trainable(settings.frozen), sharding.shards)
    tracker = _BatchTracker(
        tracking,
        -(-sharding.shard_sizes(examples.rows) // settings.batch_size),
        first_step,
    )
    train_partition = partial(
        _train_shards, broadcast_once(model), settings, sharding, blocks, tracker
    )
    arrow_schema = to_arrow_schema(
        schema := StructType.fromDDL(f"{DELTA_SCHEMA}, {_BATCH_LOG_SCHEMA}")
    )

    def train_and_align_schema(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in train_partition(rows):
            batch_columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.record_batch(
                [
                    batch_columns.get(field.name, pa.nulls(len(batch), field.type))
                    for field in arrow_schema
                ],
                arrow_schema,
            )

    output_df = sharding.ordered(examples.rows).mapInArrow(
        train_and_align_schema, schema
    )
    output_df = (
        write_table(output_df, folder, options=_BATCH_LOG_WRITE_OPTIONS)
        if folder
        else checkpoint(output_df)
    )
    deltas_df = output_df.where("name IS NOT NULL").select(
        *StructType.fromDDL(DELTA_SCHEMA).names
    )
    trained_model = model.with_parameters(blocks.apply(model.parameters, deltas_df))
    total_steps = first_step + int(tracker.batches_per_shard.sum())
    batch_log_df = output_df.where("name IS NULL").drop(*deltas_df.columns)
    return TrackedEpoch(
        trained_model,
        batch_log_df.selectExpr("explode(hash_ids) AS hash_id", "* EXCEPT (hash_ids)"),
        total_steps,
    )


def _train_shards(
    start: BroadcastHandle,
    settings: TrainingConfig,
    deal: Deal,
    blocks: Blocks,
    watch: _BatchTracker | None,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches_per_chunk = max(1, _CHUNK_ROWS // settings.batch_size)
    for shard, chunks in iter_shard_batches(
        rows, batches_per_chunk * settings.batch_size
    ):
        optimizer = AdagradOptimizer(start.get(), settings, deal.generator(shard))
        for chunk_index, chunk in enumerate(chunks):
            if watch:
                yield from watch.learn(
                    optimizer, chunk, shard, chunk_index * batches_per_chunk
                )
            else:
                _train_batches(optimizer, chunk)
        for delta in optimizer.changes():
            yield from blocks.cut(shard, *delta)


def _train_batches(optimizer: AdagradOptimizer, rows: pa.RecordBatch) -> None:
    features = rows["features"]
    labels = rows["label"].to_numpy()
    for batch in slices(len(rows), optimizer.settings.batch_size):
        optimizer.step(features[batch], labels[batch])


def fit(
    model: Classifier,
    products: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    input_column: str | None = None,
) -> Classifier:
    """Train for ``settings.max_epochs`` epochs without validation. See ``Examples.of`` for ``input_column``."""
    examples = Examples.of(products, model, input_column)
    for epoch in range(settings.max_epochs):
        model = train_epoch(model, examples, settings, epoch)
    return model


def fit_text_classifier(
    products: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    text_columns: Sequence[str] = ("source_name",),
    slots: str | None = None,
) -> Classifier:
    """Fit a new bag-of-words model whose vocabulary and classes come from the labeled ``products``."""
    initial_model = init_text_classifier(
        products,
        collect_classes(products),
        text_columns,
        seed=settings.seed,
        slots=slots,
    )
    return fit(initial_model, products, settings, slots)


def with_logits(model: Classifier, examples: DataFrame) -> DataFrame:
    """Replace each example's ``features`` with its ``logits``, the raw class scores in single precision."""

    def compute_logits(features: pa.Array, model: Classifier) -> pa.Array:
        return from_matrix(
            model.head.logits(model.encoder.encode(features)).astype(np.float32)
        )

    logits = map_batches(compute_logits, col("features"), "array<float>", model)
    return with_model_output(examples, "logits", logits).drop("features")


def outcomes(
    model: Classifier, examples: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and mean loss per (true, predicted) category pair, as input for ``metrics.quality``."""

    def evaluate_batch(rows: pa.StructArray, model: Classifier) -> pa.Array:
        labels = rows.field("label").to_numpy()
        predicted_cat_ids, losses = model.head.outcomes(
            model.encoder.encode(rows.field("features")), labels
        )
        return to_struct_array(
            cat_id=model.head.categories[labels],
            predicted_cat_id=predicted_cat_ids,
            loss=losses,
        )

    return_type = "cat_id bigint, predicted_cat_id bigint, loss double"
    scored_df = with_model_output(
        examples,
        "_outcome",
        map_batches(evaluate_batch, struct("features", "label"), return_type, model),
    )
    grouped = scored_df.select(*by, "_outcome.*").groupBy(
        *by, "cat_id", "predicted_cat_id"
    )
    return grouped.agg(*columns("count(*) AS row_count", "avg(loss) AS mean_loss"))
