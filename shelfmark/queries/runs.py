"""Queries over the saved logits and logged metrics of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import dumped_scores, history
from shelfmark.plans.history import load_metric_history, read_metric_history
from shelfmark.queries.inputs import load_tree_index
from shelfmark.sources.storage import new_scratch_path
from shelfmark.sources.tables import load

_SPLIT_KEYS = ("run_id", "epoch", "split")
_CURVE_METRICS = ("row_count", "loss", "accuracy", "f1_score", "hda_score")


def _load_logits_and_heads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "eval_logits"), load(
        spark, data_dir, "classifier_heads"
    )


def softmax_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the saved logits to probabilities with softmax."""
    return dumped_scores.with_probabilities(
        load(spark, data_dir, "eval_logits")
    ).select("example_id", "probabilities")


def top_three_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories and their confidence scores for each saved example."""
    logits, heads = _load_logits_and_heads(spark, data_dir)
    ranked = dumped_scores.with_top_classes(
        logits.select("example_id", "model_name", "logits"), heads
    )
    return ranked.drop("model_name", "logits")


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, macro F1 and HDA per run, epoch and split, plus match statistics for the test split."""
    report = dumped_scores.split_metrics(
        *_load_logits_and_heads(spark, data_dir),
        load_tree_index(spark, data_dir),
        _SPLIT_KEYS,
    )
    test_only_cols = ("exact_match_rate", "partial_match_rate", "mean_level_diff")
    test_only_exprs = (
        f"IF(split = 'test', {name}, NULL) AS {name}" for name in test_only_cols
    )
    return report.selectExpr(*_SPLIT_KEYS, *_CURVE_METRICS, *test_only_exprs)


def training_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy, macro F1 and HDA per training batch."""
    logits, heads = _load_logits_and_heads(spark, data_dir)
    batch_keys = ("run_id", "epoch", "batch_no")
    report = dumped_scores.split_metrics(
        logits.filter("split = 'train'"),
        heads,
        load_tree_index(spark, data_dir),
        batch_keys,
    )
    return report.select(*batch_keys, *_CURVE_METRICS)


def class_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss per true category at the last epoch of each run and split."""
    return dumped_scores.class_cross_entropy(*_load_logits_and_heads(spark, data_dir))


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1, top-2 and top-3 accuracy per run, epoch and split."""
    return dumped_scores.top_k_accuracy(
        *_load_logits_and_heads(spark, data_dir), _SPLIT_KEYS
    )


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric log into a history table with one value per run, step and metric."""
    history_path = new_scratch_path(spark, "history")
    load_metric_history(load(spark, data_dir, "metric_log"), history_path)
    return read_metric_history(spark, history_path)


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch by validation F1, along with its last epoch."""
    return history.best_epochs(load(spark, data_dir, "metric_log"))


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch at which early stopping with a patience of three would end each run."""
    return history.early_stop_epochs(load(spark, data_dir, "metric_log"))


def top_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the checkpoints to retain: each run's top three epochs by validation F1, plus its last epoch."""
    return history.top_checkpoints(load(spark, data_dir, "metric_log"), k=3)


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning rate schedule, halving the rate when validation loss plateaus."""
    return history.learning_rate_schedule(load(spark, data_dir, "metric_log"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by best validation F1 and include their test metrics."""
    return history.run_leaderboard(load(spark, data_dir, "metric_log"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric per epoch across the runs of each experiment."""
    return history.learning_curves(load(spark, data_dir, "metric_log"))
