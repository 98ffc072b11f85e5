"""Jobs that load, validate and merge a new release of the category tree."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import releases
from shelfmark.operators.ranking import with_rank
from shelfmark.operators.taxonomy import parent_edges
from shelfmark.sources import storage
from shelfmark.sources.versions import VersionStore, publish_table, write_table

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(line_no, line_text)`` rows, including blank lines. Line numbers start at 1."""
    sort_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
    )
    lines = spark.read.text(path).selectExpr("value AS line_text", *sort_exprs)
    return with_rank(
        lines, "line_no", ["file_path", "file_block_start", "place"]
    ).select("line_no", "line_text")


def load_release(lines: DataFrame, output: str) -> DataFrame:
    """Publish the typed ``accepted`` rows and the ``rejected`` lines with their reason; return every line's status."""
    parsed = releases.parse_release(lines)
    with VersionStore(lines.sparkSession, output).new() as folder:
        accepted = write_table(
            releases.filter_accepted_lines(parsed), f"{folder}/accepted"
        )
        rejected = write_table(
            parsed.filter("status <> 'ok'").select("line_no", "status", "line_text"),
            f"{folder}/rejected",
        )
    return rejected.drop("line_text").unionByName(
        accepted.selectExpr("*", "'ok' AS status"), allowMissingColumns=True
    )


def check_release(accepted: DataFrame, output: str) -> DataFrame:
    """Validate a release, publish ``verdicts``, the valid nodes' ``edges`` and ``report.json``, and return the verdicts.

    The report's ``fit_for_metrics`` is false if the release has a conflict or a cycle.
    """
    spark = accepted.sparkSession
    with VersionStore(spark, output).new() as folder:
        verdicts = write_table(
            releases.validate_release(accepted), f"{folder}/verdicts"
        )
        write_table(
            parent_edges(verdicts.filter("level IS NOT NULL")), f"{folder}/edges"
        )
        status_counts = dict(verdicts.groupBy("status").count().collect())
        is_usable = not status_counts.keys() & {"conflict", "cycle"}
        storage.write_json(
            spark,
            f"{folder}/report.json",
            {"fit_for_metrics": is_usable, "categories": status_counts},
        )
    if not is_usable:
        log.warning("the release is unfit for the metrics: %s", status_counts)
    return verdicts


def apply_release(
    tree: DataFrame, accepted: DataFrame, output: str, verdicts: DataFrame | None = None
) -> DataFrame:
    """Merge the release's valid nodes into ``tree``, publish the result as a new version of ``output`` and return it.

    Pass the ``verdicts`` from ``check_release`` to avoid validating the release again.
    """
    verdicts = releases.validate_release(accepted) if verdicts is None else verdicts
    return publish_table(releases.merge_release(tree, accepted, verdicts), output)
