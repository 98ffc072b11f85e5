"""Tests for the operators that distribute large or skewed inputs across tasks."""

import os
import random
import re
import uuid
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfmark.operators import lookups
from shelfmark.operators.encoding import map_batches
from shelfmark.operators.joins import tiled_join
from shelfmark.operators.ranking import with_running_sums, with_totals
from shelfmark.operators.scoring import predict
from shelfmark.operators.shipping import broadcast_once
from shelfmark.queries import evaluation, inputs, products, runs, scoring
from shelfmark.sources.bounded import collect_within_limits
from shelfmark.sources.tables import collect_model_table, load
from shelfmark.streaming.runner import session_settings, deduplicate_within_batches
from tests.support import assert_rows, rows, make_df


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_TABLE_BYTES", 6400)
    wide_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for lookup_df, is_small in (
            (spark.range(100), True),
            (spark.range(101), False),
            (wide_df, False),
        ):
            materialized_df = lookups.materialize(lookup_df)
            assert lookups.materialize(materialized_df) is materialized_df
            joined_df = spark.range(1000).join(lookups.lookup(materialized_df), "id")
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_small
            assert joined_df.count() == lookup_df.count()


def test_rejects_model_tables_over_row_limit(spark):
    with pytest.raises(ValueError, match="the vocabulary has more than 5 rows"):
        collect_model_table(spark.range(6), 5, "the vocabulary")


@pytest.mark.parametrize(
    "wide", ["text", "array(text)", "struct(id, array(binary(text)))", "map(id, text)"]
)
def test_checks_size_of_wide_rows_before_collecting(spark, monkeypatch, wide):
    df = (
        spark.range(10)
        .selectExpr("id", "repeat('x', 1000 * int(id)) AS text")
        .selectExpr("id", f"{wide} AS wide")
    )
    collected, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    assert collect_within_limits(df, max_rows=10, max_bytes=20_000) is None
    assert sum(table.nbytes for table in collected) < 20_000
    assert (
        collect_within_limits(df, max_rows=100, max_bytes=50_000).to_pylist()
        == to_arrow(df).to_pylist()
    )


def test_input_filters_are_pushed_down_and_output_filters_do_not_repeat_inference(
    spark, data_dir
):
    scored_df = predict(
        load(spark, data_dir, "holdout_products"),
        inputs.load_title_model(spark, data_dir),
    )
    plan = get_executed_plan(
        scored_df.filter("cat_id = 5 AND prediction_confidence > 0.5")
    )
    assert (
        re.search(r"PushedFilters: \[.*EqualTo\(cat_id,5\)", plan)
        and plan.count("ArrowEvalPython") == 1
    )


def test_model_is_broadcast_once_and_built_once_per_worker(spark, data_dir):
    def identify_model_instance(values, model):
        instance_id = vars(model).setdefault("mark", uuid.uuid4().hex)
        return pa.array([{"worker": os.getpid(), "copy": instance_id}] * len(values))

    model = inputs.load_vector_model(spark, data_dir)
    assert broadcast_once(model) is broadcast_once(model)
    instance_col = map_batches(
        identify_model_instance, col("id"), "worker bigint, copy string", model
    )
    instances = rows(
        spark.range(0, 60, 1, 60)
        .select(instance_col.alias("mark"))
        .select("mark.*")
        .distinct()
    )
    assert len(instances) == len(dict(instances)) < 60


def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    values = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randrange(9))
        for position in range(2000)
    ]
    expected = []
    for name in ("hot", "cold", None):
        group = [row for row in reversed(values) if row[0] == name]
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    df = make_df(spark, "name string, place int, amount int", values).repartition(3)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            with_running_sums(df, {"so_far": "amount"}, [desc("place")], ["name"]),
            expected,
        )


def test_computes_global_and_grouped_totals_with_null_keys(spark):
    df = make_df(
        spark, "name string, amount int", [("a", 1), ("a", 2), (None, 4), (None, 8)]
    ).repartition(2)
    assert [row[2] for row in rows(with_totals(df, {"total": "sum(amount)"}))] == [
        15
    ] * 4
    assert [
        row[2] for row in rows(with_totals(df, {"total": "sum(amount)"}, ["name"]))
    ] == [3, 3, 12, 12]


def test_tiled_join_matches_plain_join_and_distributes_skewed_key(spark):
    def make_join_input(column, key_counts):
        values = [
            (key, n // 2) for key, count in key_counts.items() for n in range(count)
        ]
        return make_df(spark, f"key string, {column} int", values)

    left_df = make_join_input(
        "a", {"both": 200, "left": 90, "right": 2, "cold": 3, "alone": 70, None: 50}
    )
    right_df = make_join_input(
        "b", {"both": 150, "left": 1, "right": 80, "cold": 2, None: 50}
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    pairs_per_task = [
        count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_deduplicates_within_batches_without_shuffle(spark):
    input_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "'run' AS name", "IF(id % 3 = 0, -1, id) AS id"
    )
    deduplicated_df = deduplicate_within_batches(input_df, "name", "id")
    assert "Exchange" not in get_executed_plan(deduplicated_df)
    assert deduplicated_df.filter("id = -1").count() == 6
    assert rows(deduplicated_df.distinct()) == rows(input_df.distinct())


@pytest.mark.parametrize(
    ("query", "python_steps", "shuffles"),
    [
        (products.tokenize_names, 1, False),
        (scoring.score_cached_vectors, 1, False),
        (scoring.confident_ancestor, 1, False),
        (scoring.evaluate_checkpoints, 1, True),
        (scoring.estimate_checkpoint_quality, 1, True),
        (scoring.checkpoint_change_report, 1, True),
        (evaluation.match_details, 0, False),
        (runs.top_three_classes, 0, False),
    ],
)
def test_models_run_once_on_pruned_scans(
    spark, data_dir, query, python_steps, shuffles
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("ArrowEvalPython") == python_steps
    assert ("Exchange hashpartitioning" in plan) == shuffles
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|ReadSchema.*attributes", plan
    )
