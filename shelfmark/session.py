"""SparkSession helpers. The CLI builds its own session; the library works with any session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "shelfmark",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than many small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Epochs and micro-batches rerun the same query plans, so cache the generated code to compile it only once.
    # Applications are single-user, so per-session class loaders are unnecessary.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session from the defaults and ``settings``. Resources and the master are left to the cluster."""
    return SparkSession.builder.config(map=_DEFAULTS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, num_items: int) -> int:
    """Return the task count: one per work item, capped at the larger of default parallelism and shuffle partitions."""
    return min(
        num_items,
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], object]], at_once: int = 4
) -> list:
    """Run independent ``jobs`` concurrently, up to ``at_once`` at a time, and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each job separately to copy the job group and other local properties, which threads must not share.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
