"""Exact-size random sampling without sorting or shuffling the rows.

A seeded hash of each row's unique id serves as a random sort key that is independent of partitioning and task
retries. Selecting the first ``q`` rows of a group then only requires the hash of the ``q``-th row. Hashes are
uniform, so that row's rank is within a few ``sqrt(q)`` of the rank implied by its hash (Meng, "Scalable
Simple Random Sampling and Stratified Sampling", ICML 2013).

One aggregation counts the rows on either side of this search range and in a fixed number of bins within it. If the
cutoff falls inside a bin, the next aggregation subdivides that bin. One pass almost always finds the exact cutoff;
a group with billions of rows takes two. Tasks only hold a group's histogram, never its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from shelfmark.functions.sql import columns, quoted
from shelfmark.operators.lookups import lookup, materialize

# Half-width of the initial search range, in standard deviations. A cutoff outside it only costs extra passes.
BAND_DEVIATIONS = 6.0
BINS = 1 << 16


def random_sort_key(stage: str, seed: int, *salts: str) -> Column:
    """Return a deterministic, uniform 64-bit key per ``hash_id``, independent across stages and ``salts`` values."""
    return xxhash64(lit(f"{seed}:{stage}"), *salts, "hash_id")


def with_segment(
    rows: DataFrame,
    plan: DataFrame,
    by: Sequence[str],
    size: str,
    cuts: Sequence[str],
    order: Column,
) -> DataFrame:
    """Split each group at ``cuts`` in its random ``order``, and add each row's zero-based ``segment`` index.

    ``plan`` has one row per ``by`` group. ``size`` and the ascending ``cuts`` are SQL expressions over it that evaluate
    to row counts. Rows whose group is not in the plan are dropped. ``hash_id`` must be non-null and unique.
    """
    plan = materialize(plan)
    cut_cols = [f"_cut{i}" for i in range(len(cuts))]
    plan_exprs = [
        *by,
        f"{size} AS _size",
        *(f"{cut} AS {name}" for cut, name in zip(cuts, cut_cols)),
    ]
    null_id_check = expr(
        "IF(hash_id IS NULL, raise_error('random draws need a hash_id on every row'), NULL)"
    )
    keyed_df = rows.withColumn("_draw", coalesce(null_id_check, order))
    if plan.filter(
        " OR ".join(f"{cut} > 0 AND {cut} < {size}" for cut in cuts)
    ).isEmpty():
        joined_df, predicates = _with_plan_columns(keyed_df, plan, by, plan_exprs), [
            f"{cut} = 0" for cut in cut_cols
        ]
    else:
        joined_df = _with_plan_columns(
            keyed_df,
            _compute_cutoffs(keyed_df, plan, by, plan_exprs, cut_cols),
            by,
            ["*"],
        )
        is_after_cutoff = (
            "_draw > {0}_draw OR (_draw = {0}_draw AND hash_id > {0}_id) IS TRUE"
        )
        predicates = [
            f"IF({_is_interior_cut(cut)}, {is_after_cutoff.format(cut)}, {cut} = 0)"
            for cut in cut_cols
        ]
    segment = " + ".join(f"int({predicate})" for predicate in predicates)
    return joined_df.selectExpr(*map(quoted, rows.columns), f"{segment} AS segment")


def sample_per_class(
    rows: DataFrame, plan: DataFrame, size: str, sample_size: str, order: Column
) -> DataFrame:
    """Sample ``sample_size`` of the ``size`` rows for each ``cat_id`` in ``plan``, without replacement."""
    return (
        with_segment(rows, plan, ["cat_id"], size, [sample_size], order)
        .filter("segment = 0")
        .drop("segment")
    )


def _is_interior_cut(cut: str) -> str:
    return f"{cut} > 0 AND {cut} < _size"


def _with_plan_columns(
    rows: DataFrame, plan: DataFrame, by: Sequence[str], plan_exprs: Sequence[str]
) -> DataFrame:
    if by:
        return rows.join(lookup(plan, *plan_exprs), list(by))
    global_plan = plan.selectExpr(*plan_exprs)
    values = zip(global_plan.schema, global_plan.first())
    return rows.withColumns(
        {field.name: lit(value).cast(field.dataType) for field, value in values}
    )


def _compute_cutoffs(
    keyed_df: DataFrame,
    plan: DataFrame,
    by: Sequence[str],
    plan_exprs: Sequence[str],
    cuts: Sequence[str],
) -> DataFrame:
    """Return a materialized DataFrame with each group's ``<cut>_draw``, the sort key of the last row before each cut.

    If a cut separates rows with the same key, ``<cut>_id`` is that row's id, for tie-breaking; otherwise it may be null.
    """

    def build_bound_sql(cut: str, sign: str) -> str:
        fraction = (
            f"try_divide({cut} {sign} {BAND_DEVIATIONS}D * (sqrt({cut}) + 2), _size)"
        )
        return f"bigint(greatest(-1, least(1, 2 * {fraction} - 1)) * {2**63 - 1024}D)"

    bounds = [
        f"{build_bound_sql(cut, sign)} AS {cut}_{suffix}"
        for cut in cuts
        for sign, suffix in (("-", "low"), ("+", "high"))
    ]
    banded = _with_plan_columns(keyed_df, plan, by, [*plan_exprs, *bounds])
    while True:
        cutoffs = materialize(
            _narrow_cutoff_ranges(_histogram(banded, by, cuts), by, cuts), row_bytes=128
        )
        if cutoffs.filter(
            " OR ".join(
                f"{_is_interior_cut(cut)} AND {cut}_draw IS NULL" for cut in cuts
            )
        ).isEmpty():
            return cutoffs
        banded = _with_plan_columns(keyed_df, cutoffs, by, ["*"])


def _histogram(banded: DataFrame, by: Sequence[str], cuts: Sequence[str]) -> DataFrame:
    """Count rows in about ``BINS`` bins from ``<cut>_low`` to ``<cut>_high``, plus one bin per gap outside the ranges.

    Rows with the same sort key are only separated by ``_id`` once a search range has narrowed to that single key.
    """

    def build_bin_sql(cut: str) -> str:
        width = f"((CAST({cut}_high AS DECIMAL(20, 0)) - {cut}_low) DIV {BINS} + 1)"
        offset = f"_draw DIV {width} - {cut}_low DIV {width}"
        return f"CASE WHEN _draw < {cut}_low THEN -1 WHEN _draw > {cut}_high THEN {BINS + 1} ELSE {offset} END"

    bin_id = " + ".join(
        f"IF({_is_interior_cut(cut)}, {build_bin_sql(cut)}, 0)" for cut in cuts
    )
    is_tied = " OR ".join(f"_draw = {cut}_low AND _draw = {cut}_high" for cut in cuts)
    bins = banded.groupBy(
        *by,
        "_size",
        *cuts,
        *columns(f"{bin_id} AS _bin", f"IF({is_tied}, hash_id, NULL) AS _id"),
    )
    return bins.agg(
        *columns("count(*) AS _length", "min(_draw) AS _first", "max(_draw) AS _last")
    )


def _narrow_cutoff_ranges(
    bins: DataFrame, by: Sequence[str], cuts: Sequence[str]
) -> DataFrame:
    """Narrow each cut's search range to the bin containing the last row before the cut.

    The cutoff is resolved if that row is the last in its bin, or the first of two rows with distinct keys.
    """
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy("_first", "_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = bins.withColumn("_end", F.sum("_length").over(cumulative_window))
    agg_exprs = []
    for cut in cuts:
        cutoff_key = f"IF(_end = {cut} OR _id IS NOT NULL, _last, IF(_length = 2 AND _first < _last, _first, NULL))"
        values = {"low": "_first", "high": "_last", "draw": cutoff_key, "id": "_id"}
        contains_cut = f"_end - _length < {cut} AND {cut} <= _end"
        agg_exprs += [
            f"max(IF({contains_cut}, {value}, NULL)) AS {cut}_{name}"
            for name, value in values.items()
        ]
    groups = bins.groupBy(*by, "_size", *cuts).agg(
        *columns(*agg_exprs, "sum(_length) AS _rows")
    )
    return groups.filter(
        "_rows = _size OR boolean(raise_error('a group is not of its planned size'))"
    ).drop("_rows")
