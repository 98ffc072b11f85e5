"""Calibration of logged confidences, and threshold selection for accepting predictions without review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from shelfmark.functions.sql import columns
from shelfmark.operators.metrics import with_hda_scores, answered
from shelfmark.operators.ranking import with_running_sums

# Spark treats NaN as greater than any number, so the upper bound also filters out NaN.
_IS_VALID_CONFIDENCE = "confidence >= 0 AND confidence <= 1"


def calibration(
    predictions: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute mean confidence and accuracy per equal-width bin, and each group's expected calibration error."""
    window = Window.partitionBy(*by)
    weighted_error = expr("sum(row_count * abs(accuracy - mean_confidence))")
    return (
        answered(predictions)
        .filter(_IS_VALID_CONFIDENCE)
        .groupBy(
            *by,
            expr(
                f"least(int(floor(confidence * {num_bins})), {num_bins - 1}) AS bin_no"
            ),
        )
        .agg(
            *columns(
                "count(*) AS row_count",
                "avg(confidence) AS mean_confidence",
                "avg(int(cat_id = predicted_cat_id)) AS accuracy",
            )
        )
        .withColumn(
            "calibration_error",
            weighted_error.over(window) / F.sum("row_count").over(window),
        )
    )


def threshold_curve(
    predictions: DataFrame, index: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage, accuracy and HDA for the rows at or above each distinct confidence threshold."""
    per_threshold = (
        with_hda_scores(answered(predictions).filter(_IS_VALID_CONFIDENCE), index)
        .groupBy(*by, expr("confidence AS threshold"))
        .agg(
            *columns(
                "count(*) AS row_count",
                "count_if(cat_id = predicted_cat_id) AS hits",
                "sum(score) AS credit",
            )
        )
    )
    sum_columns = {
        "accepted_rows": "row_count",
        "accepted_hits": "hits",
        "accepted_credit": "credit",
    }
    return with_running_sums(
        per_threshold, sum_columns, [desc("threshold")], by
    ).selectExpr(
        *by,
        "threshold",
        "accepted_rows",
        "accepted_rows / accepted_rows_total AS coverage",
        "accepted_hits / accepted_rows AS accuracy",
        "accepted_credit / accepted_rows AS hda_score",
    )


def approx_quantiles(
    predictions: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 50, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate confidence percentiles per predicted category, with relative rank error at most ``1 / accuracy``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        predictions.filter(f"predicted_cat_id IS NOT NULL AND {_IS_VALID_CONFIDENCE}")
        .groupBy(*by, "predicted_cat_id")
        .agg(
            *columns(
                "count(*) AS row_count",
                f"percentile_approx(confidence, array({fractions}), {accuracy}) AS cuts",
            )
        )
        .selectExpr(
            "* EXCEPT (cuts)",
            *(
                f"cuts[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
