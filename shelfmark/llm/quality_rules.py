"""Filter out documents that are statistical outliers for their language and source. No Python runs on executors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    expr,
    inline,
    lit,
    md5,
    sqrt,
    struct,
    to_json,
    unhex,
)

from shelfmark.llm.corpus import coalesce_empty
from shelfmark.llm.robust_covariance import MinimumCovarianceDeterminant
from shelfmark.llm.text_statistics import text_statistics
from shelfmark.llm.workspace import Workspace, materialize_result, workspace

# Features: mean word length, capital and symbol ratio, and lexical diversity, each transformed to reduce skewness.
# Counts that are zero in most texts are only used indirectly, since any nonzero value would look like an outlier.
COORDINATES = (
    "ln(word_chars / n_words)",
    "sqrt((n_capitals + n_symbols) / word_chars)",
    "ln(n_distinct_words + 1) / ln(n_words + 1)",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for two base rules and for outlier detection on the documents that pass them.

    A document is an outlier if its Mahalanobis distance exceeds ``max_distance``. The default is well above the usual
    normal quantiles because short texts have heavy-tailed statistics. Each (language, source) estimate is shrunk
    towards its language estimate, and that towards the corpus estimate, with a prior worth ``prior_rows`` documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    max_distance: float = 6.0
    prior_rows: float = 20.0

    def __post_init__(self):
        if min(self.min_words, self.max_distance, self.prior_rows) <= 0:
            raise ValueError("min_words, max_distance and prior_rows must be positive")


DEFAULT_RULES = QualityRules()


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``text_statistics`` counts and quality flags for every row.

    ``base_failed`` flags too few words or too many repeated words; null and blank texts fail, with a null distance.
    All other documents contribute to the minimum covariance determinant (MCD) estimate for their language and source,
    regardless of group size, and get their Mahalanobis ``distance`` from it. ``kept`` is true for the inliers.
    A null language or source forms its own group, duplicate rows are all counted, and empty input gives empty output.
    """
    stats = documents.select(
        "doc_id", "lang", "source", inline(array(text_statistics(coalesce_empty())))
    )
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = materialize_result(
        stats.withColumn("base_failed", expr(failed_expr)), "text-statistics"
    )
    scales = (
        stats.filter("NOT base_failed")
        .selectExpr(*(f"(avg({x}), stddev_pop({x}))" for x in COORDINATES))
        .first()
    )
    if scales[0][0] is None:
        return stats.selectExpr("*", "double(NULL) AS distance", "false AS kept")

    z_scores = (
        f"({x} - {mean}D) / {max(stddev, 1e-9)}D"
        for x, (mean, stddev) in zip(COORDINATES, scales)
    )
    points = stats.selectExpr(
        "*", *(f"IF(base_failed, NULL, {x}) AS x{i}" for i, x in enumerate(z_scores))
    )
    points = points.withColumn(
        "groups", array(_group_id(), _group_id("lang"), _group_id("lang", "source"))
    )
    estimator = MinimumCovarianceDeterminant(len(COORDINATES), rules.support)
    with workspace(documents.sparkSession, "quality-rules") as work:
        estimates = _hierarchical_estimates(
            work, estimator, points.filter("NOT base_failed"), rules.prior_rows
        )
        models = materialize_result(estimator.inverted(estimates), "quality-models")

    scored = estimator.with_models(
        points.withColumn("group", element_at("groups", -1)), models, "left"
    )
    scored = scored.select(
        *stats.columns, sqrt(estimator.squared_distance()).alias("distance")
    )
    return scored.withColumn(
        "kept", (col("distance") <= rules.max_distance).eqNullSafe(True)
    )


def _group_id(*key_columns: str) -> Column:
    return unhex(
        md5(to_json(struct(lit(len(key_columns)).alias("level"), *key_columns)))
    )


def _hierarchical_estimates(
    work: Workspace,
    estimator: MinimumCovarianceDeterminant,
    points: DataFrame,
    prior_rows: float,
) -> DataFrame:
    """Fit all ``groups`` together, shrink each towards its parent, and return the (language, source) estimates."""
    group_points = work.store(
        points.select(explode("groups").alias("group"), points.colRegex("`x[0-9]+`"))
    )
    estimates = work.store(estimator.fit(work, group_points))
    hierarchy = work.store(points.select("groups").distinct())

    def get_level_estimates(depth: int) -> DataFrame:
        edges = hierarchy.selectExpr(
            f"groups[{depth}] AS group", f"get(groups, {depth - 1}) AS parent"
        ).distinct()
        return estimates.join(edges, "group")

    # To avoid overfitting a tiny sample, even the corpus level gets a weak prior: its non-robust variances.
    smoothed = estimator.shrunk(
        get_level_estimates(0).select("*", estimator.standard_prior()),
        estimator.dimensions,
    )
    for depth in (1, 2):
        priors = smoothed.selectExpr("group AS parent", "struct(*) AS prior")
        smoothed = estimator.shrunk(
            get_level_estimates(depth).join(priors, "parent"), prior_rows
        )
    return smoothed.drop("parent")
