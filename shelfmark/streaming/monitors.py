"""Streaming monitors for daily prediction quality, unseen categories and training run state.

Each micro-batch is reduced to partial aggregates that can be merged in any order. Only the report rows
affected by the batch are then recomputed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.sql import columns
from shelfmark.operators.history import best_of_run, logged_value
from shelfmark.operators.lookups import lookup, materialize
from shelfmark.operators.metrics import answered, with_hda_scores
from shelfmark.sources.merged_table import MergedTable
from shelfmark.streaming.runner import deduplicate_stream, for_each_batch

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _MonitorTables:
    """A monitor's report and partial aggregate tables. ``report_key`` must be a prefix of ``partial_key``."""

    report_schema: str
    report_key: Sequence[str]
    partial_schema: str
    partial_key: Sequence[str]
    combine: Mapping[str, str]

    def report(self, spark: SparkSession, output: str) -> MergedTable:
        return MergedTable(
            spark, f"{output}/report", self.report_schema, self.report_key
        )

    def start(
        self,
        stream: DataFrame,
        aggregate: Transform,
        finalize: Transform,
        output: str,
        every: str | None,
    ) -> StreamingQuery:
        spark = stream.sparkSession
        partials = MergedTable(
            spark,
            f"{output}/partials",
            self.partial_schema,
            self.partial_key,
            self.combine,
        )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            updated_keys = partials.merge(aggregate(batch_df), batch_number).select(
                *self.report_key
            )
            self.report(spark, output).merge(
                finalize(partials.read(matching=updated_keys)), batch_number
            )

        return for_each_batch(stream, process_batch, output, every)


_DAILY_QUALITY = _MonitorTables(
    report_schema="""deployment string, scored_date date, row_count bigint,
                     accuracy double, hda_score double, no_match_rate double""",
    report_key=("deployment", "scored_date"),
    partial_schema="deployment string, scored_date date, row_count bigint, hits bigint, credit double, misses bigint",
    partial_key=("deployment", "scored_date"),
    combine={
        name: f"sum({name})" for name in ("row_count", "hits", "credit", "misses")
    },
)


def start_daily_quality(
    log: DataFrame, index: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks accuracy, HDA score and no-match rate per deployment and UTC day."""
    utc_date_expr = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400))) AS scored_date"
    predictions = (
        answered(log)
        .filter("scored_at IS NOT NULL")
        .selectExpr(
            "prediction_id", "deployment", utc_date_expr, "cat_id", "predicted_cat_id"
        )
    )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        agg_exprs = columns(
            "count(*) AS row_count",
            "count_if(match_kind = 'exact') AS hits",
            "sum(score) AS credit",
            "count_if(match_kind = 'none') AS misses",
        )
        return (
            with_hda_scores(batch_df, index)
            .groupBy("deployment", "scored_date")
            .agg(*agg_exprs)
        )

    def finalize(daily_totals: DataFrame) -> DataFrame:
        return daily_totals.selectExpr(
            "deployment",
            "scored_date",
            "row_count",
            "hits / row_count AS accuracy",
            "credit / row_count AS hda_score",
            "misses / row_count AS no_match_rate",
        )

    return _DAILY_QUALITY.start(
        deduplicate_stream(predictions, "prediction_id"),
        aggregate,
        finalize,
        output,
        every,
    )


def read_daily_quality(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per deployment and day, including the latest day, which may be incomplete."""
    return _DAILY_QUALITY.report(spark, output).read()


def _get_unseen_categories_table(spark: SparkSession, output: str) -> MergedTable:
    schema = """cat_id bigint, event_count bigint, product_count bigint, marketplace_count bigint,
                first_seen timestamp, last_seen timestamp, in_tree boolean"""
    count_aggs = {
        name: f"sum({name})"
        for name in ("event_count", "product_count", "marketplace_count")
    }
    timestamp_aggs = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}
    return MergedTable(
        spark, f"{output}/counts", schema, ["cat_id"], count_aggs | timestamp_aggs
    )


def start_unseen_categories(
    feed: DataFrame,
    known: DataFrame,
    tree: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks feed labels missing from a model's ``known`` categories, a signal to retrain.

    Each event is unpivoted into three rows for its category: event, product and marketplace. Stateful deduplication
    keeps only the first occurrence of each, so a batch looks up just its own keys and increments the distinct counts.
    """
    known = materialize(known)
    tree_ids = materialize(tree.selectExpr("cat_id", "true AS in_tree").distinct())
    events = feed.filter("is_deleted IS NOT TRUE AND cat_id IS NOT NULL")
    unpivot_expr = """stack(3, 'event', string(event_id), changed_at, 'product', hash_id, NULL,
                         'marketplace', marketplace, NULL) AS (kind, value, changed_at)"""
    occurrences = events.join(
        lookup(known, "cat_id"), "cat_id", "left_anti"
    ).selectExpr("cat_id", unpivot_expr)
    first_occurrences = deduplicate_stream(
        occurrences.filter("value IS NOT NULL"), "cat_id", "kind", "value"
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        count_exprs = (
            f"count_if(kind = '{kind}') AS {kind}_count"
            for kind in ("event", "product", "marketplace")
        )
        agg_exprs = columns(
            *count_exprs,
            "min(changed_at) AS first_seen",
            "max(changed_at) AS last_seen",
        )
        updates = (
            batch_df.groupBy("cat_id")
            .agg(*agg_exprs)
            .join(lookup(tree_ids), "cat_id", "left")
        )
        _get_unseen_categories_table(feed.sparkSession, output).merge(
            updates.fillna({"in_tree": False}), batch_number
        )

    return for_each_batch(first_occurrences, process_batch, output, every)


def read_unseen_categories(spark: SparkSession, output: str) -> DataFrame:
    """Return each unseen category with its counts, first and last timestamps, and whether it is in the tree."""
    return _get_unseen_categories_table(spark, output).read()


_RUN_STATES = _MonitorTables(
    report_schema="""run_id string, call_count bigint, best_epoch int, best_val_f1 double,
                     stale_epochs bigint, should_stop boolean, diverged boolean""",
    report_key=("run_id",),
    partial_schema="""run_id string, epoch int,
                      call_count bigint, latest struct<call_id: bigint, score: double>, diverged boolean""",
    partial_key=("run_id", "epoch"),
    combine={
        "call_count": "sum(call_count)",
        "latest": "max(latest)",
        "diverged": "bool_or(diverged)",
    },
)


def start_run_monitor(
    calls: DataFrame, output: str, patience: int = 3, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks each run's best epoch by ``val_f1`` and flags plateaus and non-finite losses."""
    diverged_expr = """exists(metrics, entry -> entry.metric IN ('train_loss', 'val_loss')
                                           AND NOT abs(entry.num_value) < double('inf')) IS TRUE AS diverged"""
    metrics = calls.select(
        "run_id",
        "call_id",
        "epoch",
        logged_value("val_f1").alias("score"),
        expr(diverged_expr),
    )

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("run_id", "epoch").agg(
            *columns(
                "count(*) AS call_count",
                "max(IF(score IS NULL OR epoch IS NULL, NULL, struct(call_id, score))) AS latest",
                "bool_or(diverged) AS diverged",
            )
        )

    def finalize(epoch_stats: DataFrame) -> DataFrame:
        stale_epochs_expr = "count_if(score IS NOT NULL AND epoch > best.epoch)"
        return (
            epoch_stats.selectExpr("*", "latest.score")
            .selectExpr("*", f"{best_of_run('max')} OVER (PARTITION BY run_id) AS best")
            .groupBy("run_id")
            .agg(
                *columns(
                    "sum(call_count) AS call_count",
                    "max(best.epoch) AS best_epoch",
                    "max(best.score) AS best_val_f1",
                    f"{stale_epochs_expr} AS stale_epochs",
                    f"{stale_epochs_expr} >= {patience} AS should_stop",
                    "bool_or(diverged) AS diverged",
                )
            )
        )

    return _RUN_STATES.start(
        deduplicate_stream(metrics, "run_id", "call_id"),
        aggregate,
        finalize,
        output,
        every,
    )


def read_run_states(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per run. ``stale_epochs`` is the number of scored epochs after the best epoch."""
    return _RUN_STATES.report(spark, output).read()
