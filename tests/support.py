"""Shared test helpers: DataFrame builders, assertions and brute-force reference implementations."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.models.descent import Candidates, loss_gradients
from shelfmark.sources.schemas import TABLES

# Category tree with two roots and five levels. Parent 70 has no row of its own, and 999 is not in the tree.
PARENTS = {
    1: None,
    2: None,
    10: 1,
    11: 1,
    100: 10,
    101: 10,
    110: 11,
    1000: 100,
    10000: 1000,
    20: 2,
    71: 70,
    72: 70,
}

# The keyword that identifies each category in the small training set.
NOUNS = {100: "чехол", 101: "Кабель", 20: "lamp", 2**40: "стул"}


def make_arrow_table(schema, records):
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in records],
        to_arrow_schema(spark_schema),
    )


def make_df(spark, schema, records):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_labeled_products(spark, class_sizes):
    """Create a labeled products DataFrame with the given number of rows per ``cat_id``."""
    records = [
        (f"{cat_id}-{n}", f"item {n}", None, cat_id)
        for cat_id, size in class_sizes.items()
        for n in range(size)
    ]
    return make_df(spark, TABLES["labeled_products"], records)


def make_metric_log(spark, calls):
    """Create a metric log DataFrame from (call ID, run, experiment, epoch, [(metric, value), ...]) tuples."""

    def make_entries(pairs):
        return pairs and [
            pair and {"metric": pair[0], "num_value": pair[1]} for pair in pairs
        ]

    records = [
        (*call[:4], call[3], datetime(2025, 3, 1), make_entries(call[4]))
        for call in calls
    ]
    return make_df(spark, TABLES["metric_log"], records)


def _row_sort_key(row):
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def _sorted_rows(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return sorted(
        zip(*(map(strip_timezone, column.to_pylist()) for column in table.columns)),
        key=_row_sort_key,
    )


def rows(df, *columns):
    """Collect rows as tuples, sorted with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected):
    """Assert that the rows of ``df`` match ``expected`` in any order, within floating-point tolerance."""
    actual, expected = rows(df), sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def query_duckdb_table(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def query_duckdb_rows(data_dir, sql):
    return _sorted_rows(query_duckdb_table(data_dir, sql))


def assert_agrees_with_sql(df, data_dir, sql):
    expected = query_duckdb_table(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, _sorted_rows(expected))


def get_path_to_root(node, parents=PARENTS):
    return (
        [node]
        if parents.get(node) is None
        else [node, *get_path_to_root(parents[node], parents)]
    )


def credit(label, prediction, parents=PARENTS):
    common_ancestor_hops = [
        hops
        for hops, node in enumerate(get_path_to_root(label, parents))
        if node in get_path_to_root(prediction, parents)
    ]
    return math.exp(-common_ancestor_hops[0]) if common_ancestor_hops else 0.0


def accuracy(pairs):
    labeled_pairs = [
        (label, prediction) for label, prediction in pairs if label is not None
    ]
    return sum(label == prediction for label, prediction in labeled_pairs) / len(
        labeled_pairs
    )


def macro_f1(pairs):
    category_counts = Counter(category for pair in pairs for category in pair)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return sum(
        2 * true_positives[category] / count
        for category, count in category_counts.items()
    ) / len(category_counts)


def assert_same_model(left, right):
    assert left.parameters.keys() == right.parameters.keys()
    for name, values in left.parameters.items():
        np.testing.assert_array_equal(values, right.parameters[name])


def assert_gradients(model, inputs, labels):
    """Compare every parameter's gradient with central differences of the loss along a random direction."""
    rng, eps = np.random.default_rng(0), 1e-6
    gradients, _ = loss_gradients(
        model, model.encoder.features(inputs), Candidates(slice(None), 0, labels)
    )

    def compute_loss(name, values):
        perturbed_model = model.with_parameters(model.parameters | {name: values})
        return perturbed_model.head.outcomes(
            perturbed_model.encoder.vectors(inputs), labels
        )[1].sum()

    for name, values in model.parameters.items():
        direction = rng.normal(size=values.shape)
        slope = (
            compute_loss(name, values + eps * direction)
            - compute_loss(name, values - eps * direction)
        ) / (2 * eps)
        indices, gradient = gradients[name]
        assert math.isclose(
            (gradient * direction[indices]).sum(), slope, rel_tol=1e-4, abs_tol=1e-6
        ), name


def allocate_quotas(sizes, total_quota):
    """Allocate ``total_quota`` by the largest remainder method, breaking ties by the lowest key."""
    total_size = sum(sizes.values())
    quotas = Counter(
        {key: size * total_quota // total_size for key, size in sizes.items()}
    )
    keys_by_remainder = sorted(
        sizes, key=lambda key: (-(sizes[key] * total_quota % total_size), key)
    )
    return quotas + Counter(keys_by_remainder[: total_quota - quotas.total()])
