"""Skew-tolerant ranks, running sums and totals that never process a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from shelfmark.functions.sql import columns
from shelfmark.operators.lookups import gathered
from shelfmark.sources.storage import checkpoint


def with_running_sums(
    df: DataFrame,
    sum_exprs: dict[str, str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    range_number: Column | None = None,
) -> DataFrame:
    """For each ``name: expression``, add the running sum as ``name`` and the group total as ``name_total``.

    ``order_by`` must order each group without ties. A DataFrame known to be small uses a plain window. Otherwise
    it is range-partitioned into roughly equal parts regardless of skew: each range is summed independently and
    offset by the subtotals of the preceding ranges. Callers that know the sort key distribution can avoid a shuffle
    by passing a ``range_number`` that is non-decreasing in the sort order.
    """
    if df.isLocal():
        group_window = Window.partitionBy(*by)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return gathered(df).select(
            "*",
            *(
                F.sum(F.expr(expr)).over(running_window).alias(name)
                for name, expr in sum_exprs.items()
            ),
            *(
                F.sum(F.expr(expr)).over(group_window).alias(f"{name}_total")
                for name, expr in sum_exprs.items()
            ),
        )

    if range_number is None:
        # Range bounds come from a sample, so checkpoint to give both downstream branches the same ranges.
        partitioned_df = df.repartitionByRange(*by, *order_by)
        ranged_df = checkpoint(
            partitioned_df.withColumn(
                "_range", struct(spark_partition_id().alias("_number"), *by)
            )
        )
    else:
        ranged_df = df.withColumn("_range", struct(range_number.alias("_number"), *by))
    group_window = Window.partitionBy(*(f"_range.{name}" for name in by))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
        .select(
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in sum_exprs
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(F.expr(expr)).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return ranged_df.join(offsets_df, "_range").withColumns(running_sums).drop("_range")


def with_rank(
    df: DataFrame, name: str, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``name``, and the group size as ``name_total``."""
    return with_running_sums(df, {name: "1"}, order_by, by)


def with_totals(
    df: DataFrame, totals: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each ``name: aggregate`` to every row, computed over the whole DataFrame or per group.

    The input is read twice. If it is an aggregate and the totals use all of its values, Spark reuses its shuffle.
    """
    agg_exprs = [f"{expr} AS {name}" for name, expr in totals.items()]
    if not by:
        global_totals = df.selectExpr(f"struct({', '.join(agg_exprs)})").scalar()
        return df.withColumn("_totals", global_totals).select(*df.columns, "_totals.*")
    # Wrap the join keys in a struct to make the join null-safe.
    keyed_df = df.withColumn("_group", struct(*by))
    return keyed_df.join(
        keyed_df.groupBy("_group").agg(*columns(*agg_exprs)), "_group"
    ).drop("_group")
