"""Flat and hierarchical classification metrics.

Hierarchical distance accuracy (HDA) scores a prediction as ``exp(-d)``, where ``d`` is the distance from the true
category to its lowest common ancestor with the prediction. If there is none, the score and ``d`` are both 0.
The score is asymmetric: a descendant of the true category scores 1, while its parent or sibling scores ``exp(-1)``.

Rows are first reduced to counts per pair of true ``cat_id`` and ``predicted_cat_id``. That is the only step
that scans every row, and it aggregates before the shuffle. All metrics are weighted sums over those pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.sql import columns
from shelfmark.operators.ranking import with_totals
from shelfmark.operators.taxonomy import with_path

QUALITY_METRICS = (
    "accuracy",
    "f1_score",
    "hda_score",
    "exact_match_rate",
    "partial_match_rate",
    "mean_level_diff",
)

_CLASS_F1 = "2 * hits / (true_rows + predicted_rows)"
# Decimal sums are exact in any order, so identical predictions always tie when epochs or models are compared.
_MACRO_F1 = f"try_divide(double(sum(CAST({_CLASS_F1} AS DECIMAL(18, 17)))), count(*))"


def weighted_mean_sql(expr: str) -> str:
    """Build SQL for the mean of a numeric or boolean expression, weighted by ``row_count``."""
    return f"sum(row_count * double({expr})) / sum(row_count)"


def answered(predictions: DataFrame) -> DataFrame:
    """Return the rows that have both a true and a predicted category."""
    return predictions.filter("cat_id IS NOT NULL AND predicted_cat_id IS NOT NULL")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each (true, predicted) category pair within each group."""
    return (
        answered(predictions)
        .groupBy(*by, "cat_id", "predicted_cat_id")
        .agg(*columns("count(*) AS row_count"))
    )


def with_hda_scores(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Score ``predicted_cat_id`` against ``cat_id`` in the taxonomy, for individual rows or confusion counts.

    Adds ``true_path``, the number of ``shared_levels``, the lowest common ancestor ``lca_id``, ``level_diff``,
    the HDA ``score``, and ``match_kind``: 'exact', 'partial' or 'none'.
    """
    paths_df = with_path(
        with_path(pairs, index, name="true_path"),
        index,
        "predicted_cat_id",
        "predicted_path",
    )
    return paths_df.selectExpr(
        "* EXCEPT (predicted_path)",
        "size(array_intersect(true_path, predicted_path)) AS shared_levels",
    ).selectExpr(
        "*",
        "get(true_path, size(true_path) - shared_levels) AS lca_id",
        "IF(shared_levels > 0, size(true_path) - shared_levels, 0) AS level_diff",
        "IF(shared_levels > 0, exp(shared_levels - size(true_path)), 0D) AS score",
        """CASE WHEN cat_id = predicted_cat_id THEN 'exact'
                WHEN shared_levels > 0 THEN 'partial'
                ELSE 'none' END AS match_kind""",
    )


def scored_confusion_counts(
    predictions: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``confusion_counts`` with the columns added by ``with_hda_scores``."""
    return with_hda_scores(confusion_counts(predictions, by), index)


def hda_report(scored_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report HDA, match counts, match rates and level differences. Rates and the mean are null for empty input."""
    match_conditions = {
        "exact": "match_kind = 'exact'",
        "partial": "match_kind = 'partial'",
        "no": "match_kind = 'none'",
    }
    return scored_pairs.groupBy(*by).agg(
        *columns(
            f"coalesce({weighted_mean_sql('score')}, 0) AS hda_score",
            *(
                f"coalesce(sum(IF({condition}, row_count, 0)), 0) AS {kind}_matches"
                for kind, condition in match_conditions.items()
            ),
            *(
                f"{weighted_mean_sql(condition)} AS {kind}_match_rate"
                for kind, condition in match_conditions.items()
            ),
            f"{weighted_mean_sql('level_diff')} AS mean_level_diff",
            "coalesce(max(level_diff), 0) AS max_level_diff",
        )
    )


def _aggregate_per_class(
    pairs: DataFrame, by: Sequence[str], metric_exprs: dict[str, str]
) -> DataFrame:
    """Count true rows, predicted rows and true positives per category, and sum each metric over its true rows."""
    unpivoted_df = pairs.selectExpr(
        "*", "stack(2, cat_id, true, predicted_cat_id, false) AS (class_id, is_truth)"
    )
    return unpivoted_df.groupBy(*by, "class_id").agg(
        *columns(
            "sum(IF(is_truth, row_count, 0)) AS true_rows",
            "sum(IF(is_truth, 0, row_count)) AS predicted_rows",
            "sum(IF(is_truth AND cat_id = predicted_cat_id, row_count, 0)) AS hits",
            *(
                f"sum(IF(is_truth, row_count * double({expr}), 0)) AS {name}"
                for name, expr in metric_exprs.items()
            ),
        )
    )


def quality(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and macro ``f1_score`` per group, in one pass over the confusion counts.

    Pairs with HDA scores also yield the rest of ``QUALITY_METRICS``, and pairs with a ``mean_loss`` yield ``loss``.
    F1 is averaged over all categories that occur as a true or predicted category.
    """
    metric_exprs = {"loss": "mean_loss"} if "mean_loss" in pairs.columns else {}
    if "score" in pairs.columns:
        metric_exprs |= {
            "hda_score": "score",
            "exact_match_rate": "match_kind = 'exact'",
            "partial_match_rate": "match_kind = 'partial'",
            "mean_level_diff": "level_diff",
        }
    return (
        _aggregate_per_class(pairs, by, metric_exprs)
        .groupBy(*by)
        .agg(
            *columns(
                "coalesce(sum(true_rows), 0) AS row_count",
                "sum(hits) / sum(true_rows) AS accuracy",
                f"{_MACRO_F1} AS f1_score",
                *(f"sum({name}) / sum(true_rows) AS {name}" for name in metric_exprs),
            )
        )
    )


def evaluate(
    predictions: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``QUALITY_METRICS`` per group. For empty input, HDA is 0 and other metrics are null."""
    return quality(scored_confusion_counts(predictions, index, by), by).fillna(
        {"hda_score": 0.0}
    )


def evaluate_with_breakdown(
    predictions: DataFrame, index: DataFrame, by: Sequence[str], dimension: str
) -> DataFrame:
    """Evaluate per value of the ``dimension`` column and overall; ``scope`` is the column name or 'all'."""
    scoped_df = scored_confusion_counts(
        predictions, index, [*by, dimension]
    ).selectExpr(
        f"* EXCEPT ({dimension})",
        f"stack(2, '{dimension}', {dimension}, 'all', NULL) AS (scope, {dimension})",
    )
    return quality(scoped_df, [*by, "scope", dimension])


def per_class_f1(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per category, along with the group's ``macro_f1``."""
    class_metrics_df = _aggregate_per_class(
        confusion_counts(predictions, by), by, {}
    ).selectExpr(
        *by,
        "class_id AS cat_id",
        "true_rows",
        "predicted_rows",
        "hits",
        "try_divide(hits, predicted_rows) AS precision_score",
        "try_divide(hits, true_rows) AS recall_score",
        f"{_CLASS_F1} AS f1_score",
    )
    return with_totals(class_metrics_df, {"macro_f1": "avg(f1_score)"}, by)
