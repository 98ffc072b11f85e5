"""Retraining cycle: train a candidate on the current catalog and promote it only if it beats the production model."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import classifiers
from shelfmark.operators.labels import labeled
from shelfmark.operators.metrics import evaluate
from shelfmark.operators.products import with_optional_columns
from shelfmark.settings import PartitioningConfig, TrainingConfig
from shelfmark.sources import model_store, storage
from shelfmark.sources.versions import Version, VersionStore, write_table

log = logging.getLogger(__name__)

_ROLES = ("current", "candidate")
_TITLE_COLUMNS = ("hash_id", "source_name", "cat_id")


class PromotionResult(NamedTuple):
    """The labeled holdout products with ``current_label`` and ``candidate_label``, and the saved ``report``."""

    predictions: DataFrame
    report: dict


def retrain_and_promote(
    catalog: DataFrame,
    holdout: DataFrame,
    index: DataFrame,
    registry: str,
    cycle: str,
    training: TrainingConfig = TrainingConfig(),
    partitioning: PartitioningConfig | None = None,
) -> PromotionResult:
    """Publish a title classifier trained on ``catalog``, and promote it if it beats the registry's production model.

    Products in ``holdout`` are excluded from training. Both models are evaluated on all labeled holdout products, and
    the candidate is promoted only if its macro F1 is strictly higher. Each step is recorded in the ``cycle`` folder.
    A rerun with the same folder resumes after the last completed step and never publishes or promotes twice.

    Pass ``partitioning`` to train a partitioned candidate. The production model may be of either type, so a promotion
    can switch the registry to or from partitioned models. Each model reads its own text columns.
    """
    spark = catalog.sparkSession

    def write_training_rows(folder: str) -> dict:
        holdout_ids = holdout.selectExpr("hash_id", "true AS held_out").distinct()
        examples = (
            labeled(catalog)
            .select(*_TITLE_COLUMNS)
            .join(holdout_ids, "hash_id", "left")
        )
        examples = examples.selectExpr(
            "* EXCEPT (held_out)", "IF(held_out, 'held_out', 'train') AS role"
        )
        counts = dict(
            write_table(examples, f"{folder}/rows", ("role",))
            .groupBy("role")
            .count()
            .collect()
        )
        current_version = model_store.get_production_version(spark, registry).number
        # Without any promotion the latest version is served. Pin the current one so the candidate can't go live early.
        if not model_store.list_promoted_versions(spark, registry):
            model_store.promote(spark, registry, current_version)
        split_sizes = {
            f"{role}_rows": counts.get(role, 0) for role in ("train", "held_out")
        }
        return {
            "cycle_id": uuid.uuid4().hex,
            "current_version": current_version,
            **split_sizes,
        }

    data_folder, data_report = _run_step_once(
        spark, f"{cycle}/data", write_training_rows
    )

    def publish_candidate() -> int:
        for version, folder in (
            VersionStore(spark, registry)
            .complete(after=data_report["current_version"])
            .items()
        ):
            if (
                model_store.read_model_metadata(spark, folder).get("cycle_id")
                == data_report["cycle_id"]
            ):
                return version
        train = spark.read.schema(
            "hash_id string, source_name string, cat_id bigint, role string"
        )
        train = train.parquet(f"{data_folder}/rows").filter("role = 'train'")
        model = classifiers.fit_on_titles(train, training, partitioning)
        metadata = data_report | {"training": asdict(training)}
        return Version.of(
            model_store.publish_model(spark, model, registry, metadata)
        ).number

    def compare_models(folder: str) -> dict:
        report = data_report | {"candidate_version": publish_candidate()}
        versions = VersionStore(spark, registry).complete()
        models = {
            role: model_store.load_any_model(spark, versions[report[f"{role}_version"]])
            for role in _ROLES
        }
        input_cols = (
            name
            for model in models.values()
            for name in classifiers.input_columns(model)
        )
        predictions = with_optional_columns(labeled(holdout)).select(
            *dict.fromkeys([*_TITLE_COLUMNS, *input_cols])
        )
        for role, model in models.items():
            predictions = classifiers.with_best_category(
                predictions, f"{role}_label", model
            )
        predictions = predictions.select(
            *_TITLE_COLUMNS, *(f"{role}_label" for role in _ROLES)
        )
        unpivot_sql = "stack(2, 'current', current_label, 'candidate', candidate_label) AS (role, predicted_cat_id)"
        predictions = write_table(predictions, f"{folder}/predictions").selectExpr(
            "cat_id", unpivot_sql
        )
        metrics = {
            row.role: row for row in evaluate(predictions, index, ["role"]).collect()
        }
        for role, row in ((role, metrics.get(role)) for role in _ROLES):
            report |= {
                f"{role}_f1": row and row.f1_score,
                f"{role}_hda": row.hda_score if row else 0.0,
            }
        return report | {
            "promoted": bool(metrics) and report["candidate_f1"] > report["current_f1"]
        }

    decision_folder, report = _run_step_once(spark, f"{cycle}/decision", compare_models)
    if report["promoted"] and report[
        "candidate_version"
    ] not in model_store.list_promoted_versions(spark, registry):
        model_store.promote(spark, registry, report["candidate_version"])
    log.info("retraining cycle %s: %s", cycle, report)
    return PromotionResult(spark.read.parquet(f"{decision_folder}/predictions"), report)


def _run_step_once(
    spark: SparkSession, root: str, work: Callable[[str], dict]
) -> tuple[str, dict]:
    """Run ``work`` in a new version under ``root`` unless it has already completed; return the folder and report."""
    store = VersionStore(spark, root)
    if not store.newest():
        with store.new() as folder:
            storage.write_json(spark, f"{folder}/report.json", work(folder))
    folder = store.latest()
    return folder, storage.read_json(spark, f"{folder}/report.json")
