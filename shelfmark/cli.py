"""Command-line interface. Each command is a function below, and its parameters are the command's options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import signal
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark import queries
from shelfmark.models.tokenizers import MAX_TOKENS
from shelfmark.operators.classifiers import get_label_dictionary
from shelfmark.operators.releases import filter_accepted_lines
from shelfmark.operators.taxonomy import index_tree
from shelfmark.plans import (
    cross_validation,
    embedding,
    evaluation,
    inference,
    preparation,
    promotion,
    releases,
    self_training,
    staging,
    training,
)
from shelfmark.session import build_session
from shelfmark.settings import Settings, read_settings, require
from shelfmark.sources import model_store, schemas
from shelfmark.sources.model_store import load_any_model
from shelfmark.sources.pretrained import load_transformer
from shelfmark.sources.run_store import Stopped
from shelfmark.sources.tables import (
    read_category_tree,
    read_products,
    read_training_products,
)
from shelfmark.streaming import catalog, feedback, monitors, scoring
from shelfmark.streaming.runner import read_parquet_stream


def stage(spark: SparkSession, sources: list[str], data_dir: str) -> None:
    """Copy datasets, each given as NAME=PATH, into a data directory, skipping those that already exist."""
    require(
        all("=" in source for source in sources),
        "each source must be written as NAME=PATH",
    )
    actions = staging.stage_datasets(
        spark, dict(source.split("=", 1) for source in sources), data_dir
    )
    _print_json(actions)
    if "failed" in actions.values():
        sys.exit(1)


def prepare(
    spark: SparkSession, products: str, output: str, settings: Settings
) -> None:
    """Build a training set: drop rare classes, sample, cap and split."""
    _print_json(
        {
            "folder": preparation.prepare_dataset(
                spark, products, output, settings.preparation
            ).folder
        }
    )


def export_batches(
    spark: SparkSession,
    products: str,
    output: str,
    settings: Settings,
    batch_size: int = 64,
) -> None:
    """Build a training set and export it as batches for an external trainer."""
    epochs = settings.training.max_epochs
    result = preparation.export_training_batches(
        spark, products, output, settings.preparation, batch_size, epochs
    )
    _print_json({"folder": result.folder})


def train(
    spark: SparkSession,
    products: str,
    tree: str,
    run: str,
    settings: Settings,
    registry: str | None = None,
    experiment: str | None = None,
    transformer: str | None = None,
    max_length: int = MAX_TOKENS,
    with_attributes: bool = False,
    stop_after: int | None = None,
    partitioned: bool = False,
) -> None:
    """Train a classifier with early stopping, then test and publish its best epoch. Interrupted runs are resumed."""
    result = training.train(
        spark,
        products,
        tree,
        run,
        settings.preparation,
        settings.training,
        text_columns=(
            ("source_name", "attributes") if with_attributes else ("source_name",)
        ),
        encoder=(
            load_transformer(spark, transformer, max_length) if transformer else None
        ),
        registry=registry,
        experiment=experiment,
        tracking=settings.tracking,
        stop_after=stop_after,
        partitioning=settings.partitioning if partitioned else None,
    )
    _print_json(
        {
            "model": result.model_folder,
            "best_epoch": result.best_epoch,
            **result.test_metrics,
        }
    )


def train_large(
    spark: SparkSession, products: str, registry: str, settings: Settings
) -> None:
    """Train and publish a classifier over all unigrams and bigrams, whose weights need not fit on one machine."""
    _print_json(
        {
            "model": training.train_large_model(
                spark, products, registry, settings.training, settings.partitioning
            )
        }
    )


def cross_validate(
    spark: SparkSession,
    products: str,
    tree: str,
    output: str,
    settings: Settings,
    folds: int = 5,
    min_confidence: float = 0.9,
    partitioned: bool = False,
) -> None:
    """Cross-validate the title classifier and flag labels for manual review."""
    inputs = read_training_products(spark, products), index_tree(
        read_category_tree(spark, tree)
    )
    partitioning = settings.partitioning if partitioned else None
    result = cross_validation.cross_validate(
        *inputs, output, folds, min_confidence, settings.training, partitioning
    )
    _print_json({"folder": result.folder, **result.report})


def self_train(
    spark: SparkSession,
    products: str,
    unlabeled: str,
    holdout: str,
    tree: str,
    registry: str,
    output: str,
    settings: Settings,
    min_confidence: float = 0.9,
    partitioned: bool = False,
) -> None:
    """Retrain with a baseline model's confident pseudo-labels for unlabeled products, compare both, and publish."""
    inputs = (
        read_training_products(spark, products),
        read_products(spark, unlabeled),
        read_products(spark, holdout),
    )
    index = index_tree(read_category_tree(spark, tree))
    partitioning = settings.partitioning if partitioned else None
    result = self_training.self_train(
        *inputs,
        index,
        registry,
        output,
        min_confidence,
        settings.training,
        partitioning,
    )
    _print_json({"folder": result.folder, **result.report})


def infer(
    spark: SparkSession,
    products: str,
    model: str,
    output: str,
    model_name: str | None = None,
    tree: str | None = None,
    top_k: int = 3,
    no_metrics: bool = False,
    no_csv: bool = False,
    max_length: int | None = None,
    uncased: bool | None = None,
    keep_unknown: bool = False,
) -> None:
    """Predict the top-k categories for a file of titles or cached embeddings, and evaluate them if it has labels."""
    options = top_k, not no_metrics, not no_csv, max_length, uncased, keep_unknown
    result = inference.run_inference(
        spark, products, model, output, model_name, tree, *options
    )
    _print_json({"folder": result.folder, **result.report})


def retrain(
    spark: SparkSession,
    products: str,
    holdout: str,
    tree: str,
    registry: str,
    cycle: str,
    settings: Settings,
    partitioned: bool = False,
) -> None:
    """Train a candidate model and promote it if it beats the production model's F1. Interrupted cycles are resumed."""
    inputs = read_training_products(spark, products), read_training_products(
        spark, holdout
    )
    index = index_tree(read_category_tree(spark, tree))
    partitioning = settings.partitioning if partitioned else None
    _print_json(
        promotion.retrain_and_promote(
            *inputs, index, registry, cycle, settings.training, partitioning
        ).report
    )


def promote(spark: SparkSession, registry: str, version: int) -> None:
    """Promote a published model version to production, for example to roll back."""
    model_store.promote(spark, registry, version)


def embed(
    spark: SparkSession,
    products: list[str],
    transformer: str,
    output: str,
    max_length: int = MAX_TOKENS,
) -> None:
    """Write a pretrained transformer's pooled embedding for every product."""
    encoder = load_transformer(spark, transformer, max_length)
    embedding.embed_products(spark, {path: path for path in products}, encoder, output)


def hda(spark: SparkSession, predictions: str, tree: str, output: str) -> None:
    """Report hierarchical distance accuracy for a file with cat_id and predicted_cat_id."""
    _print_json(
        evaluation.run_hda_report(spark, predictions, tree, output).first().asDict()
    )


def release(spark: SparkSession, csv: str, tree: str, output: str) -> None:
    """Parse and validate a new release of the category tree, and merge its valid nodes into the current tree."""
    accepted = filter_accepted_lines(
        releases.load_release(releases.read_lines(spark, csv), f"{output}/lines")
    )
    validation_results = releases.check_release(accepted, f"{output}/check")
    merged = releases.apply_release(
        read_category_tree(spark, tree), accepted, f"{output}/tree", validation_results
    )
    _print_json(dict(merged.groupBy("change_kind").count().collect()))


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a data directory; show the first rows, or write all rows to a new Parquet directory."""
    available_queries = discover_queries()
    require(
        name in available_queries,
        f"no query is named {name}; choose from {', '.join(sorted(available_queries))}",
    )
    result = available_queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def follow_scores(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    model_name: str | None = None,
    every: str | None = None,
) -> None:
    """Classify products from a stream of feed files."""
    events = read_parquet_stream(spark, feed, schemas.PRODUCT_FEED)
    scoring.start_scoring(
        events, load_any_model(spark, model, model_name), output, every=every
    ).awaitTermination()


def follow_catalog(
    spark: SparkSession, feed: str, products: str, output: str, every: str | None = None
) -> None:
    """Upsert a stream of feed files into the labeled catalog."""
    events = read_parquet_stream(spark, feed, schemas.PRODUCT_FEED)
    initial_catalog = read_training_products(
        spark, products, ("source_name", "attributes")
    )
    catalog.start_catalog_upsert(
        events, initial_catalog, output, every
    ).awaitTermination()


def follow_capped_set(
    spark: SparkSession,
    products: str,
    output: str,
    cap: int = 1000,
    every: str | None = None,
) -> None:
    """Maintain a capped training set from a stream of labeled files."""
    product_stream = read_parquet_stream(spark, products, schemas.PRODUCTS)
    catalog.start_capped_set(
        product_stream, output, cap, every=every
    ).awaitTermination()


def follow_quality(
    spark: SparkSession, log: str, tree: str, output: str, every: str | None = None
) -> None:
    """Update each deployment's daily accuracy and HDA as predictions are logged."""
    predictions = read_parquet_stream(spark, log, schemas.PREDICTION_LOG)
    index = index_tree(read_category_tree(spark, tree))
    monitors.start_daily_quality(predictions, index, output, every).awaitTermination()


def follow_unseen(
    spark: SparkSession,
    feed: str,
    model: str,
    tree: str,
    output: str,
    model_name: str | None = None,
    every: str | None = None,
) -> None:
    """Monitor a stream of feed files for categories that the model cannot predict."""
    events = read_parquet_stream(spark, feed, schemas.PRODUCT_FEED)
    labels = get_label_dictionary(spark, load_any_model(spark, model, model_name))
    monitors.start_unseen_categories(
        events, labels, read_category_tree(spark, tree), output, every
    ).awaitTermination()


def follow_feedback(
    spark: SparkSession,
    log: str,
    feed: str,
    tree: str,
    output: str,
    every: str | None = None,
) -> None:
    """Evaluate live predictions against the labels that arrive within a week."""
    predictions = read_parquet_stream(spark, log, schemas.PREDICTION_LOG)
    events = read_parquet_stream(spark, feed, schemas.PRODUCT_FEED)
    index = index_tree(read_category_tree(spark, tree))
    feedback.start_label_feedback(
        predictions, events, index, output, every=every
    ).awaitTermination()


def follow_runs(
    spark: SparkSession,
    log: str,
    output: str,
    patience: int = 3,
    every: str | None = None,
) -> None:
    """Monitor the metric log and flag training runs that have stalled or diverged."""
    metrics = read_parquet_stream(spark, log, schemas.METRIC_LOG)
    monitors.start_run_monitor(metrics, output, patience, every).awaitTermination()


COMMANDS = (
    *(stage, prepare, export_batches, train, train_large, cross_validate, self_train),
    *(infer, retrain, promote, embed, hda, release, query),
    *(
        follow_scores,
        follow_catalog,
        follow_capped_set,
        follow_quality,
        follow_unseen,
        follow_feedback,
        follow_runs,
    ),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _print_json(content: dict) -> None:
    print(json.dumps(content, indent=2, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Sort product catalogs into a category tree."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is Settings:
        parser.add_argument(
            "--config",
            help=f"a TOML file with some of the tables {', '.join(Settings._fields)}",
        )
        parser.add_argument(
            "overrides",
            nargs="*",
            metavar="SECTION.NAME=VALUE",
            help="as in training.patience=5",
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation == bool | None:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    else:
        arg_type = {int: int, int | None: int, float: float}.get(annotation, str)
        nargs = "+" if annotation == list[str] else None
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            required=required,
            default=parameter.default,
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    # Handle SIGTERM like Ctrl-C so that a training run can record that it was killed.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        if "overrides" in options:
            options["settings"] = read_settings(
                options.pop("config"), options.pop("overrides")
            )
        options.pop("command")(build_session(), **options)
    except ValueError as error:
        parser.exit(2, f"shelfmark: {error}\n")
    except Stopped as stop:
        parser.exit(3, f"shelfmark: {stop}\n")
