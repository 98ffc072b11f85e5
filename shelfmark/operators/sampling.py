"""Sampling, capping and splitting labeled products, with exact sizes.

How many rows each category gives is worked out on the class counts alone; ``draws`` then picks the rows.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct

from shelfmark.operators.draws import random_sort_key, sample_per_class, with_segment
from shelfmark.operators.labels import class_counts, filter_categories
from shelfmark.operators.lookups import materialize
from shelfmark.operators.ranking import with_running_sums, with_totals
from shelfmark.settings import DEFAULT_SEED, check_split_sizes, require
from shelfmark.sources.storage import checkpoint


def apportion(
    counts: DataFrame, size: str, total: int, places: int, name: str
) -> DataFrame:
    """Share ``places`` among the categories in proportion to ``size``, whose sum is ``total``.

    Each gets the whole part of its share as column ``name``. Places left over go to the largest remainders,
    ties to the lower ``cat_id``.
    """
    if places >= total:
        return counts.withColumn(name, expr(size))
    # The product of two row counts can exceed 64 bits.
    share = f"CAST({size} AS DECIMAL(19, 0)) * {places}"
    remainder = f"bigint({share} % {total})"
    ranked = with_running_sums(
        materialize(counts),
        {"place": "1", "remainder": remainder},
        [expr(remainder).desc(), "cat_id"],
    )
    return ranked.selectExpr(
        *counts.columns,
        f"{share} div {total} + int(place <= remainder_total div {total}) AS {name}",
    )


def sample_quotas(
    counts: DataFrame, size: str, fraction: float, name: str
) -> DataFrame:
    """Apportion ``floor(total * fraction)`` places, or all of them if ``fraction`` is 1 or more."""
    require(fraction >= 0, "fraction must not be negative")
    counts = materialize(counts)
    total = _Pool.of(counts, size).rows
    return apportion(counts, size, total, int(total * fraction), name)


def stratified_sample(
    products: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly ``floor(N * fraction)`` of the N labeled products, keeping each category's share."""
    quotas = sample_quotas(class_counts(products), "row_count", fraction, "quota")
    return sample_per_class(
        products, quotas, "row_count", "quota", random_sort_key("sample", seed)
    )


def capped_size_sql(size: str, cap: int | None) -> str:
    """SQL for what is left of a class size under ``cap``. None, zero or less means no cap."""
    return f"least({size}, {cap})" if cap and cap > 0 else size


def cap_per_class(
    products: DataFrame, cap: int | None = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """At most ``cap`` randomly chosen products of each category."""
    order = random_sort_key("cap", seed)
    return sample_per_class(
        products,
        class_counts(products),
        "row_count",
        capped_size_sql("row_count", cap),
        order,
    )


def extend_capped_sample(
    kept: DataFrame, arrived: DataFrame, cap: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add products to a result of ``cap_per_class``, giving the rows that capping all at once would.

    A product that arrives again, in this batch or a later one, counts once.
    """
    require(cap > 0, "cap must be positive")

    def once(products: DataFrame) -> DataFrame:
        return (
            products.groupBy("hash_id")
            .agg(F.min(struct("*")).alias("product"))
            .select("product.*")
        )

    # Both parts are capped already, so no window holds more than twice the cap.
    order = Window.partitionBy("cat_id").orderBy(
        random_sort_key("cap", seed), "hash_id"
    )
    candidates = once(
        kept.unionByName(cap_per_class(checkpoint(once(arrived)), cap, seed))
    )
    return (
        candidates.withColumn("_place", row_number().over(order))
        .filter(f"_place <= {cap}")
        .drop("_place")
    )


def cap_report(
    products: DataFrame, cap: int | None = 1000, examples: int = 5
) -> DataFrame:
    """What ``cap_per_class`` would keep of each category. The capped ones with the lowest ids are examples."""
    classes = class_counts(products).selectExpr(
        "cat_id",
        "row_count AS total_rows",
        f"{capped_size_sql('row_count', cap)} AS kept_rows",
        "kept_rows < total_rows AS is_capped",
    )
    last_example = (
        classes.filter("is_capped")
        .orderBy("cat_id")
        .limit(examples)
        .selectExpr("max(cat_id)")
        .scalar()
    )
    is_example = (col("is_capped") & (col("cat_id") <= last_example)).eqNullSafe(True)
    totals = {
        "capped_categories": "count_if(is_capped)",
        "total_categories": "count(total_rows)",
    }
    return with_totals(classes, totals).select(
        *classes.columns, is_example.alias("is_example"), *totals
    )


def split_sizes(rows: int, test_size: float, val_size: float) -> tuple[int, int]:
    """The numbers of test and validation rows. Test is drawn first, and both are rounded up."""
    check_split_sizes(test_size, val_size)
    test = math.ceil(rows * test_size)
    return test, math.ceil((rows - test) * (val_size / (1 - test_size)))


def random_split(
    products: DataFrame,
    test_size: float = 0.2,
    val_size: float = 0.1,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``split`` ('train', 'val' or 'test') regardless of category. ``row_count`` saves counting the rows."""
    rows = products.count() if row_count is None else row_count
    test, val = split_sizes(rows, test_size, val_size)
    plan = products.sparkSession.createDataFrame(
        pa.table({"row_count": [rows], "test": [test], "val": [val]})
    )
    return _with_split(products, plan, [], seed)


def stratified_split(
    products: DataFrame,
    test_size: float = 0.2,
    val_size: float = 0.1,
    seed: int = DEFAULT_SEED,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` to the labeled products, in proportion to category, and ``split_method``: 'stratified'.

    If that is impossible, the whole table gets a ``random_split`` of the same sizes and the method is 'random'.
    Passing ``counts`` saves counting the classes, and leaves out the categories that it does not list.
    """
    counts = materialize(class_counts(products) if counts is None else counts)
    pool = _Pool.of(counts, "row_count")
    test, val = split_sizes(pool.rows, test_size, val_size)
    if pool.can_stratify(test):
        plan = materialize(apportion(counts, "row_count", pool.rows, test, "test"))
        rest = _Pool.of(plan, "row_count - test")
        if rest.can_stratify(val):
            plan = apportion(plan, "row_count - test", rest.rows, val, "val")
            return _with_split(products, plan, ["cat_id"], seed).withColumn(
                "split_method", lit("stratified")
            )
    fallback = random_split(
        filter_categories(products, counts), test_size, val_size, seed, pool.rows
    )
    return fallback.withColumn("split_method", lit("random"))


class _Pool(NamedTuple):
    """The rows that a sample or one stage of a split draws from."""

    rows: int
    classes: int
    smallest_class: int | None

    @classmethod
    def of(cls, counts: DataFrame, size: str) -> "_Pool":
        """From settled counts. Those that were small enough to fetch are summed without a job."""
        present = counts.selectExpr(f"{size} AS size").filter("size > 0")
        if not counts.isLocal():
            return cls(
                *present.selectExpr(
                    "coalesce(sum(size), 0)", "count(*)", "min(size)"
                ).first()
            )
        sizes = [row.size for row in present.collect()]
        return cls(sum(sizes), len(sizes), min(sizes, default=None))

    def can_stratify(self, places: int) -> bool:
        """Whether both the drawn rows and the others have room for every class."""
        return places == 0 or (
            self.smallest_class >= 2 and min(places, self.rows - places) >= self.classes
        )


def _with_split(
    products: DataFrame, plan: DataFrame, by: list[str], seed: int
) -> DataFrame:
    segments = with_segment(
        products,
        plan,
        by,
        "row_count",
        ["test", "test + val"],
        random_sort_key("split", seed),
    )
    return segments.withColumn(
        "split", expr("elt(segment + 1, 'test', 'val', 'train')")
    ).drop("segment")
