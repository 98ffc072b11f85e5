"""Filter web pages by URL using allow and block rules, falling back to host reputation when no rule matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    octet_length,
    regexp_extract,
    struct,
    when,
)

from shelfmark.llm.corpus import ascii_lower, coalesce_empty, unpack_rows
from shelfmark.llm.host_reputation import DEFAULT_PRIOR, PriorConfig, host_reputations
from shelfmark.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def host_and_path() -> tuple[Column, Column]:
    """Extract the host and path from the ``url`` column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. The path is the rest, up to ``?`` or ``#``.
    The host is ASCII-lowercased and includes any user info and port. Both are empty if the URL has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    max_bad_share: float = 0.5,
    prior: PriorConfig = DEFAULT_PRIOR,
) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of their ``url``, a ``rule``, and the ``verdict`` 'allow' or 'block'.

    ``rules`` is a table of any size of ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with its own. The longest wins, then that with the longer host, and then 'block'. A null path
    fits every URL, and a rule without a host none. ``rule`` is the winner's host and path.

    Where ``rule`` is null, a page is blocked if the ``lower_bound`` of its host's ``bad_share`` exceeds
    ``max_bad_share``. Both are added too. They are learned from ``outcomes``: the ``url`` of each reviewed page, of
    these ``pages`` or of others, and whether it was ``bad``. Without outcomes only rules block.

    Every row is returned, and columns of these six names are replaced. URLs that are null, empty or without ``://``
    share the empty host. Outcomes count each time they are listed, except null ones. No pages give no rows.
    """
    classified = _with_verdicts(pages, rules, outcomes, max_bad_share, prior)
    added_columns = "host", "path", "rule", "verdict", "bad_share", "lower_bound"
    return unpack_rows(classified, {name: col(name) for name in added_columns})


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    max_bad_share: float = 0.5,
    prior: PriorConfig = DEFAULT_PRIOR,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return (
        _with_verdicts(pages, rules, outcomes, max_bad_share, prior)
        .filter("verdict = 'allow'")
        .select("row.*")
    )


def _with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    max_bad_share: float,
    prior: PriorConfig,
) -> DataFrame:
    host, path = host_and_path()
    with workspace(pages.sparkSession, "url-rules") as scratch:
        distinct_urls = scratch.store(pages.select(host, path).distinct())
        rule_matches = materialize_result(
            _match_longest_rules(scratch, distinct_urls, rules), "ruled-urls"
        )
        host_outcomes = outcomes.select(host, "bad").unionByName(
            distinct_urls.select("host"), allowMissingColumns=True
        )
        reputations = host_reputations(host_outcomes, prior).select(
            "host", "bad_share", "lower_bound"
        )

    rows = pages.select(struct("*").alias("row"), host, path)
    rows = rows.join(broadcast_if_small(reputations, octet_length("host") + 48), "host")
    reputation_verdict = when(col("lower_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return rows.join(rule_matches, ["host", "path"], "left").withColumn(
        "verdict", coalesce("verdict", reputation_verdict)
    )


def _match_longest_rules(
    scratch: Workspace, distinct_urls: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    To avoid joining a URL to every rule for its host, first look up the rule path lengths for each host suffix,
    then equi-join on the URL's path prefixes of those lengths.
    """
    rule_key = ascii_lower(col("host")).alias("rule_host"), coalesce_empty(
        "path"
    ).alias("rule_path")
    rules = scratch.store(
        rules.filter("host != ''").select(*rule_key, "verdict").distinct()
    )
    agg_exprs = (
        "nvl(max(size(split(rule_host, '[.]'))), 1)",
        "count_if(nvl(verdict, '') NOT IN ('allow', 'block'))",
    )
    max_labels, n_invalid_verdicts = rules.selectExpr(*agg_exprs).first()
    if n_invalid_verdicts:
        raise ValueError("the verdict of a rule must be 'allow' or 'block'")
    path_lengths = scratch.store(
        rules.groupBy("rule_host").agg(
            collect_set(length("rule_path")).alias("lengths")
        )
    )
    path_lengths = broadcast_if_small(
        path_lengths, expr("octet_length(rule_host) + 4 * size(lengths) + 48")
    )
    rules = broadcast_if_small(
        rules, expr("octet_length(rule_host) + octet_length(rule_path) + 48")
    )

    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    path_prefixes = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates = distinct_urls.selectExpr(
        "*", f"explode({host_suffixes}) AS rule_host"
    ).join(path_lengths, "rule_host")
    matches = candidates.selectExpr("*", f"explode({path_prefixes}) AS rule_path").join(
        rules, ["rule_host", "rule_path"]
    )
    matches = matches.withColumn("rule", concat("rule_host", "rule_path"))
    best_match = expr(
        "max(struct(length(rule) AS length, length(rule_host) AS host_length, verdict, rule))"
    )
    return matches.groupBy("host", "path").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
