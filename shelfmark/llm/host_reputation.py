"""Estimate each host's bad-page rate with a hierarchical empirical Bayes model. No Python runs on executors.

Host rates are beta-distributed around the rate of their registered domain, domain rates around that of their public
suffix, and suffix rates around the corpus rate. The dispersion at each level is estimated from the labels. Counts
are aggregated bottom-up, then propagated top-down as priors.

Pages from the same host are correlated, so counts are discounted by the beta-binomial design effect during
aggregation. This bounds a host's influence on its siblings, regardless of how many pages it has.
"""

from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from shelfmark.functions.sql import columns
from shelfmark.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)

LEVELS = ("site", "domain", "suffix", "corpus")

# Common second-level public suffixes under country-code TLDs, such as co.uk.
_COUNTRY_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gov|mil|ne|net|or|org)\.[a-z]{2}\z"
_IP_ADDRESS = r"^([0-9]+(\.[0-9]+){3}|\[.*\])\z"
_USER_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"


@dataclass(frozen=True)
class PriorConfig:
    """Settings for the reputation model. ``confidence`` is the probability that a host's rate exceeds ``lower_bound``.

    A level's strength is the effective sample size of its prior, in pages. The estimate is clamped between
    ``min_strength`` and ``max_strength``, and falls back to ``default_strength`` when dispersion cannot be estimated
    from the labels. ``public_suffixes`` lists extra suffixes, such as hosting provider domains, in addition to
    top-level domains and country suffixes like co.uk.
    """

    confidence: float = 0.95
    min_strength: float = 1.0
    default_strength: float = 10.0
    max_strength: float = 200.0
    public_suffixes: tuple[str, ...] = ()

    def __post_init__(self):
        if (
            not 0.5 <= self.confidence < 1
            or not 0 < self.min_strength <= self.default_strength <= self.max_strength
        ):
            raise ValueError(
                "the confidence must be from 0.5 to below 1, and the strengths positive and ascending"
            )


DEFAULT_PRIOR = PriorConfig()


def host_reputations(
    pages: DataFrame, config: PriorConfig = DEFAULT_PRIOR
) -> DataFrame:
    """Estimate the bad-page rate of each distinct non-null ``host`` in ``pages``.

    The input column ``bad`` is true, false, or null for unlabelled pages. The result has one row per host, with its
    ``domain``, ``suffix``, ``n_labelled`` and ``n_bad``, the Beta(``alpha``, ``beta``) posterior of its rate, the
    posterior mean ``bad_share`` and the ``lower_bound``.

    Hosts that differ only in userinfo, port or trailing dot are normalized to one site and their labels are pooled.
    A host with no labels falls back to the prior from its domain, suffix and the corpus. If the whole corpus is
    unlabelled, the mean is 0.5 and the lower bound is near zero.
    """
    count_aggs = columns("double(count(bad)) AS n", "double(count_if(bad)) AS bad")
    with workspace(pages.sparkSession, "reputations") as work:
        hosts = work.store(
            _with_ancestors(
                pages.filter("host IS NOT NULL").groupBy("host").agg(*count_aggs),
                config,
            )
        )
        sites = _compute_posteriors(
            work, hosts.withColumn("discount", lit(1.0)), config
        )
        sites = sites.selectExpr(
            "site", "bigint(n) AS n_labelled", "bigint(bad) AS n_bad", "alpha", "beta"
        )
        lower_bound = beta_lower_bound(col("alpha"), col("beta"), config.confidence)
        sites = sites.withColumns(
            {"bad_share": expr("alpha / (alpha + beta)"), "lower_bound": lower_bound}
        )
        return materialize_result(
            hosts.select("host", "site", "domain", "suffix")
            .join(sites, "site")
            .drop("site"),
            "reputations",
        )


def _with_ancestors(hosts: DataFrame, config: PriorConfig) -> DataFrame:
    site = col("site")
    custom_suffix_depths = (
        when(substring_index(site, ".", -depth).isin(*config.public_suffixes), depth)
        for depth in {suffix.count(".") + 1 for suffix in config.public_suffixes}
    )
    hosts = hosts.withColumn(
        "site", regexp_replace("host", _USER_PORT_OR_FINAL_DOT, "")
    )
    suffix_depth = greatest(
        lit(1), when(site.rlike(_COUNTRY_SUFFIX), 2), *custom_suffix_depths
    )
    return hosts.withColumns(
        {"labels": suffix_depth, "is_address": site.rlike(_IP_ADDRESS)}
    ).selectExpr(
        *hosts.columns,
        "IF(is_address, site, substring_index(site, '.', -labels - 1)) AS domain",
        "IF(is_address, '[address]', substring_index(site, '.', -labels)) AS suffix",
        "'' AS corpus",
    )


def _compute_posteriors(
    work: Workspace, counts: DataFrame, config: PriorConfig
) -> DataFrame:
    """Return the counts (``n``, ``bad``) and posterior parameters (``alpha``, ``beta``) for each site."""
    weighted_sums = columns("sum(n * discount) AS n", "sum(bad * discount) AS bad")
    level_counts = {}
    strengths = {}
    for depth, (level, parent) in enumerate(pairwise(LEVELS)):
        counts = work.store(counts.groupBy(*LEVELS[depth:]).agg(*weighted_sums))
        strengths[level] = strength = prior_strength(counts, parent, config)
        level_counts[level] = counts = counts.withColumn(
            "discount", (strength + 1) / (strength + col("n"))
        )

    posteriors = work.store(counts.groupBy("corpus").agg(*weighted_sums))
    posteriors = posteriors.selectExpr("*", "1 + bad AS alpha", "1 + n - bad AS beta")
    for level, parent in reversed(list(pairwise(LEVELS))):
        posteriors = broadcast_if_small(
            posteriors.select(parent, "alpha", "beta"), octet_length(parent) + 48
        )
        # Each child's prior is its parent's leave-one-out posterior, widened by the dispersion among siblings.
        leave_one_out = (
            "alpha - bad * discount AS other_bad",
            "beta - (n - bad) * discount AS other_good",
        )
        prior_weight = (
            f"{strengths[level]}D / ({strengths[level]}D + other_bad + other_good + 1)"
        )
        update_exprs = (
            f"{prior_weight} * other_bad + bad AS alpha",
            f"{prior_weight} * other_good + n - bad AS beta",
        )
        children = (
            level_counts[level]
            .join(posteriors, parent)
            .selectExpr(level, "n", "bad", *leave_one_out)
        )
        posteriors = work.store(children.selectExpr(level, "n", "bad", *update_exprs))
    return posteriors


def prior_strength(
    counts: DataFrame, parent_col: str, config: PriorConfig = DEFAULT_PRIOR
) -> float:
    """Estimate the beta concentration (alpha + beta) of the rates ``bad / n`` within ``parent_col`` groups.

    This method-of-moments estimate compares pairwise label disagreement within a row to that between sibling rows.
    Each row has a weight of at most one, so a single very large host cannot dominate the estimate.
    """
    rates = counts.filter("n > 0").selectExpr(
        parent_col, "bad / n AS p", "1 - 1 / n AS weight"
    )
    agg_exprs = (
        "count(*) AS children",
        "sum(p) AS p",
        "sum(p * (1 - p)) AS inside",
        "sum(weight) AS weight",
    )
    parent_stats = (
        rates.groupBy(parent_col).agg(*columns(*agg_exprs)).filter("children > 1")
    )
    disagreement = "(p * (children - p) - inside) / children / (children - 1)"
    within, between = parent_stats.selectExpr(
        "sum(inside)", f"nvl(sum(weight * {disagreement}), 0)"
    ).first()
    if between < 1e-9:
        return config.default_strength
    strength = within / (between - within) if between > within else config.max_strength
    return min(max(strength, config.min_strength), config.max_strength)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, using Paulson's cube-root approximation (1942).

    At 95% confidence the error is below 0.015. The approximation requires ``beta >= 1``, so smaller values are
    clamped to 1, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1.0))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    odds = (
        (((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread)) ** 3
        * alpha
        / beta
    )
    return when(1 - a > z * sqrt(a), odds / (1 + odds)).otherwise(0.0)
