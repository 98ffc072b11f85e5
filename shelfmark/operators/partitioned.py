"""Train and apply a ``PartitionedModel``. Its weights move only between executors and storage.

Uses the same solver as ``fitting``, but instead of the full model, each shard receives the vectors of its own terms,
the weights of its own classes, and the weights of a uniform sample of all classes for the sampled softmax. Each shard
returns its trained rows, which are averaged by key to produce the next epoch's tables.

Shards share most of their terms, so each task processes a bundle of shards: it fetches each vector once, trains every
shard from the same initial vectors, and returns only per-term sums. The sums are exact, so bundling does not affect
the weights.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from shelfmark.functions.predictions import prediction_columns
from shelfmark.functions.sql import quoted
from shelfmark.functions.text import term_set
from shelfmark.models.arrays import from_matrix, sizes, slices, to_lists, to_matrix
from shelfmark.models.classifier import Classifier, Head
from shelfmark.models.descent import ClassPool, AdagradOptimizer
from shelfmark.models.encoders import TokenAverage
from shelfmark.models.partitioned import MIN_PARTS, TERM_SCHEMA, PartitionedModel
from shelfmark.models.tokenizers import Tokenizer
from shelfmark.operators.class_blocks import BlockedHead
from shelfmark.operators.dealing import Deal
from shelfmark.operators.labels import label_dictionary
from shelfmark.operators.lookups import lookup, materialize
from shelfmark.operators.sections import (
    Tables,
    estimate_task_count,
    partition_by_bundle,
    map_sections,
    select_non_null,
)
from shelfmark.operators.term_vectors import (
    Bundles,
    encode_terms,
    assign_term_ids,
    spread,
)
from shelfmark.settings import DEFAULT_SEED, PartitioningConfig, TrainingConfig, require
from shelfmark.sources.storage import ManagedFolder, checkpoint, new_scratch_path
from shelfmark.sources.versions import read_folders, write_table

# Size of each shard's class sampling pool, as a multiple of the number of classes sampled per step.
POOL_FACTOR = 8

# Approximate size limit for the examples in one bundle, so that a task can sort them in memory.
_BUNDLE_BYTES = 256 << 20

# Fixed-point sums and the number of contributing shards. Class rows have negative ids.
_TRAINED_SCHEMA = "id bigint, shards bigint, sums array<bigint>, label int, cat_id bigint, bias bigint"
_FIXED_POINT_SCALE = 1 << 30


def init_model(
    products: DataFrame,
    text_columns: Sequence[str] = ("source_name", "attributes"),
    partitioning: PartitioningConfig = PartitioningConfig(),
    seed: int = DEFAULT_SEED,
) -> PartitionedModel:
    """Initialize a model for the categories in ``products``, with no terms and unit-variance class weights."""
    labels_df = materialize(label_dictionary(products))
    width = partitioning.width
    require(
        (class_count := labels_df.count()) > 0,
        "a classifier needs at least one category",
    )
    weights_sql = f"transform(sequence(1, {width}), n -> float(xxhash64({seed}, cat_id, n) / pow(2, 63) * sqrt(3)))"
    classes = labels_df.repartition("label").selectExpr(
        "label", "cat_id", f"{weights_sql} AS weights", "0F AS bias"
    )
    terms = read_folders(products.sparkSession, [], TERM_SCHEMA)
    return PartitionedModel(
        terms, classes, width, class_count, tuple(text_columns), partitioning.part_rows
    )


def dictionary_of(model: PartitionedModel) -> DataFrame:
    """Return the label dictionary as a materialized ``(cat_id, label)`` DataFrame."""
    return materialize(model.classes.select("cat_id", "label"))


def build_examples(products: DataFrame, model: PartitionedModel) -> DataFrame:
    """Return ``hash_id``, ``cat_id``, ``label`` and ``terms`` for products whose category is in ``model``."""
    labeled_df = spread(
        products.drop("label").join(lookup(dictionary_of(model)), "cat_id"), "hash_id"
    )
    return labeled_df.select(
        "hash_id", "cat_id", "label", term_set(*model.text_columns).alias("terms")
    )


class Examples(NamedTuple):
    """Materialized training examples.

    Attributes:
        rows, vocabulary: the DataFrames returned by ``assign_term_ids``.
        count, load: the row count, and the row count plus the number of term occurrences.
        size: the approximate size of the rows in bytes.
        bundles: the minimum number of random bundles for each bundle's rows and distinct terms to fit in one task.
    """

    rows: DataFrame
    vocabulary: DataFrame
    count: int
    load: int
    size: int
    bundles: int

    @classmethod
    def of(cls, products: DataFrame, model: PartitionedModel) -> "Examples":
        bundled = Bundles.of(build_examples(products, model).drop("cat_id"), model)
        require(bundled.rows > 0, "there are no labeled products to train on")
        rows, vocabulary = assign_term_ids(bundled)
        bundle_count = max(
            _min_bundle_count(vocabulary, bundled.uses, model.part_rows),
            math.ceil(bundled.size / _BUNDLE_BYTES),
        )
        return cls(
            rows,
            vocabulary,
            bundled.rows,
            bundled.rows + bundled.uses,
            bundled.size,
            bundle_count,
        )


def _min_bundle_count(vocabulary: DataFrame, uses: int, part_rows: int) -> int:
    """Return the smallest power-of-two number of random bundles with at most ``part_rows`` expected distinct terms each."""
    candidates = [1 << n for n in range((uses // part_rows).bit_length() + 1)]
    expected_terms = vocabulary.selectExpr(
        *(f"nvl(sum(1 - pow(1 - 1 / {n}, uses)), 0)" for n in candidates)
    ).first()
    return next(
        (
            n
            for n, term_count in zip(candidates, expected_terms)
            if term_count <= part_rows
        ),
        candidates[-1],
    )


def fit(
    model: PartitionedModel,
    products: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
) -> PartitionedModel:
    """Train on products whose category is in ``model``. Each of their terms gets a vector, zero-initialized if new.

    Uses at least enough shards to keep each within ``model.part_rows`` terms.
    """
    spark = products.sparkSession
    initial_model = model
    examples = Examples.of(products, model)
    previous_folder = None
    for epoch in range(settings.max_epochs):
        folder = ManagedFolder(spark, new_scratch_path(spark, "weights"))
        model = _train_used_terms(model, examples, settings, epoch, folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return _with_unused_terms(model, initial_model)


def train_epoch(
    model: PartitionedModel,
    examples: Examples,
    settings: TrainingConfig,
    epoch: int,
    folder: str,
) -> PartitionedModel:
    """Run one epoch of ``fit``. The returned model reads from both the new ``folder`` and the folders of ``model``."""
    return _with_unused_terms(
        _train_used_terms(model, examples, settings, epoch, folder), model
    )


def _with_unused_terms(
    trained: PartitionedModel, start: PartitionedModel
) -> PartitionedModel:
    return replace(
        trained,
        terms=trained.terms.unionByName(
            start.terms.join(trained.terms, "term", "left_anti")
        ),
    )


def _train_used_terms(
    model: PartitionedModel,
    examples: Examples,
    settings: TrainingConfig,
    epoch: int,
    folder: str,
) -> PartitionedModel:
    spark = examples.rows.sparkSession
    min_shards = math.ceil(examples.load / model.part_rows)
    deal = Deal.of(spark, examples.count, settings, epoch, min_shards=min_shards)
    parallelism = max(
        settings.tasks or spark.sparkContext.defaultParallelism, MIN_PARTS
    )
    bundle_count = min(
        deal.shards, parallelism * math.ceil(examples.bundles / parallelism)
    )
    task_count = min(
        bundle_count,
        settings.tasks or estimate_task_count(spark, bundle_count, examples.size),
    )

    sharded_df = deal.with_shard(examples.rows)
    classes_df = _fetch_classes(
        sharded_df,
        model,
        deal,
        min(model.class_count, POOL_FACTOR * settings.sampled_classes),
    )
    bundle_columns = {
        "bundle": col("shard") % bundle_count,
        "section": col("shard") + 1,
    }
    sharded_df, classes_df = (
        df.withColumns(bundle_columns).drop("shard", "draw")
        for df in (sharded_df, classes_df)
    )
    terms_df = _fetch_terms(sharded_df, examples.vocabulary, model).withColumn(
        "section", lit(0)
    )
    train_fn = partial(_train_bundle, settings, deal, model.width, model.class_count)
    trained_df = map_sections(
        deal.with_shard(
            partition_by_bundle([terms_df, classes_df, sharded_df], task_count)
        ),
        train_fn,
        _TRAINED_SCHEMA,
    )

    mean_vector = array(*(_fixed_point_mean(f"sums[{n}]") for n in range(model.width)))
    class_keys = (F.max(name).alias(name) for name in ("label", "cat_id"))
    averaged_df = trained_df.groupBy("id").agg(
        *class_keys,
        mean_vector.alias("vector"),
        _fixed_point_mean("bias").alias("bias"),
    )
    averaged_df = averaged_df.join(
        examples.vocabulary.select("id", "term"), "id", "left"
    ).drop("id")
    averaged_df = write_table(
        averaged_df.selectExpr("*", "int(term IS NULL) AS is_class"),
        f"{folder}/rows",
        ("is_class",),
    )
    updates_df = averaged_df.filter("is_class = 1").selectExpr(
        "label", "cat_id", "vector AS weights", "bias"
    )
    classes_df = write_table(
        updates_df.unionByName(model.classes.join(updates_df, "label", "left_anti")),
        f"{folder}/classes",
    )
    return replace(
        model,
        terms=averaged_df.filter("is_class = 0").select("term", "vector"),
        classes=classes_df,
    )


def _fixed_point_mean(value_sql: str) -> Column:
    """Average fixed-point values over shards. Integer sums are exact, so the weights do not depend on task order."""
    return expr(f"float(sum({value_sql}) / sum(shards) / {_FIXED_POINT_SCALE})")


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert to fixed-point integers for ``_fixed_point_mean``. Raises if a weight has diverged."""
    with np.errstate(invalid="raise"):
        return (values.astype(np.float64) * _FIXED_POINT_SCALE).astype(np.int64)


def _fetch_terms(
    dealt: DataFrame, vocabulary: DataFrame, model: PartitionedModel
) -> DataFrame:
    """Return each distinct term ``id`` per ``bundle``, with its ``vector`` if the model has one."""
    term_ids_df = dealt.select("bundle", explode("ids").alias("id")).distinct()
    return term_ids_df.join(
        vocabulary.join(model.terms, "term").select("id", "vector"), "id", "left"
    )


def _fetch_classes(
    dealt: DataFrame, model: PartitionedModel, deal: Deal, pool_size: int
) -> DataFrame:
    """Return each shard's own classes and its sampling pool (``in_pool``): evenly spaced labels from a random offset."""
    offset_sql = f"pmod(xxhash64({deal.seed}, {deal.epoch}, id DIV {pool_size}), {model.class_count})"
    class_count = model.class_count
    pools_df = dealt.sparkSession.range(deal.shards * pool_size).selectExpr(
        f"int(id DIV {pool_size}) AS shard",
        f"int(({offset_sql} + id % {pool_size} * {class_count} DIV {pool_size}) % {class_count})",
        "true",
    )
    labels_df = pools_df.toDF("shard", "label", "in_pool")
    if pool_size < class_count:
        labels_df = labels_df.union(dealt.selectExpr("shard", "label", "false"))
        labels_df = labels_df.groupBy("shard", "label").agg(
            F.max("in_pool").alias("in_pool")
        )
    return labels_df.join(model.classes.withColumnRenamed("weights", "vector"), "label")


def _train_bundle(
    settings: TrainingConfig, deal: Deal, width: int, class_count: int, sections: Tables
) -> Tables:
    """Train a bundle and yield ``_TRAINED_SCHEMA`` rows. Its terms, if any, come first; all other sections are shards."""
    first_section = next(sections)
    term_ids = np.sort(first_section["id"].drop_null().to_numpy())
    known_terms = select_non_null(first_section, "id", "vector").drop_null()
    vectors = np.zeros((len(term_ids), width), np.float32)
    vectors[np.searchsorted(term_ids, known_terms["id"].to_numpy())] = to_matrix(
        known_terms["vector"].combine_chunks(), width
    )
    sums = np.zeros(vectors.shape, np.int64)
    shard_counts = np.zeros(len(term_ids), np.int64)

    for section in chain([first_section], sections):
        examples = select_non_null(section, "ids", "label", "shard", "draw", "hash_id")
        if not len(examples):
            continue
        examples = examples.sort_by([("draw", "ascending"), ("hash_id", "ascending")])
        id_lists = examples["ids"].combine_chunks()
        encoded = id_lists.flatten().dictionary_encode()
        term_indices = np.searchsorted(term_ids, encoded.dictionary.to_numpy())
        positions = to_lists(encoded.indices, sizes(id_lists))
        classes = select_non_null(
            section, "in_pool", "label", "cat_id", "vector", "bias"
        ).sort_by("label")
        trained_vectors, updated_classes = _train_shard(
            settings,
            deal,
            class_count,
            examples,
            positions,
            vectors[term_indices],
            classes,
        )
        sums[term_indices] += _to_fixed_point(trained_vectors)
        shard_counts[term_indices] += 1
        yield updated_classes
    yield pa.table({"id": term_ids, "shards": shard_counts, "sums": from_matrix(sums)})


def _train_shard(
    settings: TrainingConfig,
    deal: Deal,
    class_count: int,
    examples: pa.Table,
    positions: pa.ListArray,
    vectors: np.ndarray,
    classes: pa.Table,
) -> tuple[np.ndarray, pa.Table]:
    """Return the trained vectors and updated classes. ``positions`` holds each example's indices into ``vectors``."""
    weights = to_matrix(classes["vector"].combine_chunks(), vectors.shape[1])
    head = Head(classes["cat_id"].to_numpy(), weights, classes["bias"].to_numpy())
    shard_model = Classifier(
        TokenAverage(tokenizer=Tokenizer(), parameters={"embeddings": vectors}), head
    )

    pool = ClassPool(np.flatnonzero(classes["in_pool"].to_numpy()), class_count)
    optimizer = AdagradOptimizer(
        shard_model, settings, deal.generator(examples["shard"][0].as_py()), pool
    )
    labels = np.searchsorted(classes["label"].to_numpy(), examples["label"].to_numpy())
    for batch in slices(len(labels), settings.batch_size):
        optimizer.step(positions[batch], labels[batch])

    params = optimizer.model.parameters
    class_keys = {
        "id": -1 - classes["label"].to_numpy(),
        "label": classes["label"],
        "cat_id": classes["cat_id"],
    }
    weight_columns = {
        "sums": from_matrix(_to_fixed_point(params["head.weights"])),
        "bias": _to_fixed_point(params["head.bias"]),
    }
    is_updated = (params["head.weights"] != head.weights).any(axis=1) | (
        params["head.bias"] != head.bias
    )
    return params["embeddings"], pa.table(
        class_keys | weight_columns | {"shards": np.ones(len(is_updated), np.int64)}
    ).filter(is_updated)


def predict(
    products: DataFrame,
    model: PartitionedModel,
    k: int = 3,
    vector_column: str | None = None,
) -> DataFrame:
    """Add the columns of ``scoring.predict``, the ``known_terms`` count, and the ``loss`` over all classes.

    The loss is null unless the product's ``cat_id`` is one of the model's classes. Products with the same terms get
    the same scores. If given, ``vector_column`` holds the mean vector of the known terms.
    """
    vector_exprs = [f"embedding AS {quoted(vector_column)}"] if vector_column else []
    return with_predictions(
        products,
        model,
        [*top_k_expressions(k), "known_terms", "loss", *vector_exprs],
        k,
    )


def top_k_expressions(k: int) -> list[str]:
    """Build the ``with_predictions`` expressions for the top ``k`` categories and their confidences."""
    return prediction_columns("get(categories, {rank})", "get(confidences, {rank})", k)


def with_predictions(
    products: DataFrame,
    model: PartitionedModel,
    added: Sequence[str],
    k: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """Append the ``added`` SQL expressions, evaluated on the output of ``encode_terms`` and ``BlockedHead.top``.

    Existing columns with the same names are replaced. Products that do not match ``only`` are not scored and get nulls.
    """
    indexed_df = checkpoint(products.withColumn("_row", monotonically_increasing_id()))
    true_category = expr(
        "cat_id" if "cat_id" in products.columns else "bigint(NULL) AS cat_id"
    )
    to_score_df = spread(
        indexed_df if only is None else indexed_df.filter(only), "_row"
    )
    terms_df = to_score_df.select(
        col("_row").alias("row"),
        true_category,
        term_set(*model.text_columns).alias("terms"),
    )
    predictions_df = _score_top_k(terms_df, model, k).selectExpr("row AS _row", *added)
    passthrough_df = indexed_df.select(
        "_row", *map(quoted, products.drop(*predictions_df.columns).columns)
    )
    return passthrough_df.join(
        predictions_df, "_row", "inner" if only is None else "left"
    ).drop("_row")


def outcomes(
    model: PartitionedModel, rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``mean_loss`` of the examples, grouped by ``by`` and true and predicted category."""
    scored_df = _score_top_k(rows.select(*by, "cat_id", "terms"), model, 1)
    grouped = scored_df.groupBy(
        *by, "cat_id", col("categories")[0].alias("predicted_cat_id")
    )
    return grouped.agg(F.count("*").alias("row_count"), avg("loss").alias("mean_loss"))


def _score_top_k(rows: DataFrame, model: PartitionedModel, k: int) -> DataFrame:
    """Score rows with ``cat_id`` and ``terms``, returning the columns of ``encode_terms`` and ``BlockedHead.top``."""
    head = BlockedHead(
        model.classes,
        model.class_count,
        math.ceil(model.class_count / model.parts(model.class_count)),
    )
    return head.top(encode_terms(rows, model, head.rows_at_once), k)
