"""Test streaming jobs with late and duplicate rows, deleting the last checkpoint commit between runs to force replay."""

import math
import os
import re
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from shelfmark.models.classifier import Classifier, Head
from shelfmark.models.encoders import TokenAverage
from shelfmark.models.tokenizers import WordTokenizer
from shelfmark.operators.sampling import cap_per_class
from shelfmark.queries import preparation, streams
from shelfmark.sources import schemas
from shelfmark.sources.merged_table import MergedTable
from shelfmark.streaming import catalog, feedback, monitors, scoring
from shelfmark.streaming.runner import read_parquet_stream, session_settings
from tests.support import (
    assert_rows,
    make_metric_log,
    make_labeled_products,
    rows,
    make_df,
)


def day(offset):
    return None if offset is None else datetime(2025, 3, 1) + timedelta(days=offset)


def make_product_feed(spark, *events):
    """Build a product feed DataFrame from (event ID, product ID, day offset, deleted, title, label) tuples."""
    values = [
        (
            event_id,
            hash_id,
            f"market {event_id % 2}",
            day(day_offset),
            is_deleted,
            title,
            None,
            label,
        )
        for event_id, hash_id, day_offset, is_deleted, title, label in events
    ]
    return make_df(spark, schemas.PRODUCT_FEED, values)


def make_prediction_log(spark, *predictions):
    """Build a prediction log from (prediction ID, deployment, product ID, day offset, label, prediction) tuples."""
    return make_df(
        spark,
        schemas.PREDICTION_LOG,
        [(*row[:3], None, day(row[3]), *row[4:]) for row in predictions],
    )


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that runs a job once per batch. Each batch holds one DataFrame per input stream."""

    def run_batches(job, *batches):
        for batch_id, input_dfs in enumerate(batches):
            # Simulate a crash between the sink write and the checkpoint commit, so the previous batch is replayed.
            for commit_file in (tmp_path / "out/progress/commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
            for n, df in enumerate(input_dfs):
                df.write.parquet(f"{tmp_path}/in/{n}/{batch_id}")
                # Backdate each successive batch by a month to simulate late-arriving files with old modification times.
                for path in (tmp_path / f"in/{n}/{batch_id}").iterdir():
                    os.utime(path, (day(-30 * batch_id).timestamp(),) * 2)
            inputs = [
                read_parquet_stream(spark, f"{tmp_path}/in/{n}", df.schema)
                for n, df in enumerate(input_dfs)
            ]
            spark_conf = {
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.session.timeZone": "Asia/Tokyo",
            }
            with session_settings(spark, spark_conf):
                job(*inputs, output=output).awaitTermination()

    return run_batches


def test_events_are_scored_exactly_once(spark, deliver, output):
    encoder = TokenAverage(
        tokenizer=WordTokenizer(["a", "b"]), parameters={"embeddings": np.eye(2)}
    )
    model = Classifier(encoder, Head(np.array([10, 20]), np.eye(2), np.zeros(2)))
    first = make_product_feed(
        spark, *[(1, "p", 20, False, "b", None)] * 2, (2, "p", 21, True, "a", None)
    )
    second = make_product_feed(
        spark,
        (1, "p", 20, False, "b", None),
        (3, None, None, None, None, 20),
        (4, "p", 0, False, "a", None),
    )
    deliver(partial(scoring.start_scoring, model=model), [first], [second])
    scored = scoring.read_scored_events(spark, output)
    assert rows(
        scored, "event_id", "hash_id", "predicted_label", "top_3_prediction"
    ) == [
        (1, "p", 20, None),
        (3, None, 10, None),
        (4, "p", 10, None),
    ]


def test_late_events_do_not_overwrite_newer_updates_or_deletes(spark, deliver, output):
    snapshot = make_df(
        spark,
        schemas.PRODUCTS,
        [("quiet", "q", "x", 1), ("edited", "e", "x", 2), ("gone", "g", "x", 3)],
    )
    first = make_product_feed(
        spark,
        (5, "edited", 3, None, None, None),
        (6, "gone", 3, True, None, None),
        (7, "back", 2, True, None, 8),
        (8, None, 1, False, "?", 1),
    )
    second = make_product_feed(
        spark,
        (4, "edited", 3, False, "older", None),
        (9, "gone", 2, False, "older", 4),
        (3, "back", 4, False, "again", None),
        (10, "back", 1, False, "first", 7),
        (11, "quiet", None, True, None, None),
    )
    deliver(partial(catalog.start_catalog_upsert, products=snapshot), [first], [second])
    assert rows(catalog.read_catalog(spark, output)) == [
        ("back", "again", None, 8, 3),
        ("edited", None, None, 2, 5),
        ("quiet", "q", "x", 1, None),
    ]
    assert rows(catalog.read_quarantine(spark, output), "event_id") == [(8,), (11,)]


def test_capped_set_matches_batch_cap(spark, deliver, output):
    products = make_labeled_products(spark, {1: 60, 2: 11, 3: 4, None: 5}).drop(
        "attributes"
    )
    batches = (
        [products.filter(f"pmod(hash(hash_id), 2) = {bucket}")] for bucket in range(2)
    )
    deliver(partial(catalog.start_capped_set, cap=10), *batches)
    assert rows(catalog.read_capped_set(spark, output)) == rows(
        cap_per_class(products, 10)
    )
    assert (
        catalog.read_capped_set(spark, output, after_batch=1)
        .filter("cat_id = 1")
        .count()
        == 10
    )


def test_capped_set_deduplicates_redelivered_products(spark, deliver, output):
    products = make_labeled_products(spark, {1: 30, 2: 4}).drop("attributes")
    deliver(
        partial(catalog.start_capped_set, cap=10),
        [products.union(products)],
        [products],
    )
    assert rows(catalog.read_capped_set(spark, output)) == rows(
        cap_per_class(products, 10)
    )


def test_replayed_training_file_matches_batch_cap(spark, data_dir):
    batch_result = preparation.cap_per_class(spark, data_dir).drop("attributes")
    assert rows(streams.stream_cap_per_class(spark, data_dir)) == rows(batch_result)


def test_late_predictions_are_aggregated_by_utc_event_date(
    spark, deliver, output, index
):
    first = make_prediction_log(
        spark,
        (1, None, "p", 0.9, 100, 100),
        (2, "live", "p", 27, 100, 101),
        (3, "live", "p", None, 1, 1),
    )
    second = make_prediction_log(
        spark,
        (1, None, "p", 0.9, 100, 100),
        (4, None, "q", 0, 100, 20),
        (5, None, "q", 0, None, 20),
    )
    deliver(partial(monitors.start_daily_quality, index=index), [first], [second])
    assert_rows(
        monitors.read_daily_quality(spark, output),
        [
            ("live", day(27).date(), 1, 0.0, math.exp(-1), 0.0),
            (None, day(0).date(), 2, 0.5, 0.5, 0.5),
        ],
    )


def test_unseen_categories_count_distinct_values_across_batches(
    spark, deliver, output, tree
):
    first = make_product_feed(
        spark,
        (1, "p", 5, False, "", 101),
        (2, None, None, None, "", 70),
        (3, "p", 1, False, "", 100),
    )
    second = make_product_feed(
        spark,
        (1, "p", 5, False, "", 101),
        (4, "p", 2, False, "", 101),
        (5, "q", 9, True, "", 101),
    )
    known = make_df(spark, "cat_id bigint", [(100,)])
    deliver(
        partial(monitors.start_unseen_categories, known=known, tree=tree),
        [first],
        [second],
    )
    assert rows(monitors.read_unseen_categories(spark, output)) == [
        (70, 1, 0, 1, None, None, False),
        (101, 2, 1, 2, day(2), day(5), True),
    ]


def test_run_states_reflect_metric_corrections(spark, deliver, output):
    early = [
        (epoch, "stalled", None, epoch, [("val_f1", score)])
        for epoch, score in enumerate([0.5, 0.5, 0.9, 0.1])
    ]
    early += [
        (
            20,
            "quiet",
            None,
            0,
            [("val_f1", 0.2), ("val_loss", None), ("test_loss", math.nan)],
        )
    ]
    late = [early[2], (9, "stalled", None, 2, [("val_f1", 0.3)])]
    late += [(30, "broken", None, None, [("val_f1", 1.0), ("val_loss", math.nan)])]
    deliver(
        monitors.start_run_monitor,
        [make_metric_log(spark, early)],
        [make_metric_log(spark, late)],
    )
    assert rows(monitors.read_run_states(spark, output)) == [
        ("broken", 1, None, None, 0, False, True),
        ("quiet", 1, 0, 0.2, 0, False, False),
        ("stalled", 5, 0, 0.5, 3, True, False),
    ]


def test_prediction_label_pairs_are_scored_once_regardless_of_arrival_order(
    spark, deliver, output, index
):
    early_prediction = (1, "live", "p", 3, 999, 100)
    first = [
        make_prediction_log(
            spark,
            early_prediction,
            (2, "shadow", "p", 3, None, 100),
            (3, "live", None, 3, None, 100),
        ),
        make_product_feed(
            spark,
            (1, "p", 3, None, "", 100),
            (2, "p", 2.9999, False, "", 20),
            (3, None, 4, False, "", 100),
        ),
    ]
    second = [
        make_prediction_log(spark, early_prediction, (4, "live", "p", -4, None, 20)),
        make_product_feed(
            spark,
            (1, "p", 3, None, "", 100),
            (4, "p", 10, False, "", 101),
            (5, "p", 10.0001, False, "", 100),
            (6, "p", 5, True, "", 100),
        ),
    ]
    deliver(partial(feedback.start_label_feedback, index=index), first, second)
    assert_rows(
        feedback.read_feedback(spark, output),
        [
            (1, 1, "p", 100, 100, 1.0),
            (1, 4, "p", 101, 100, math.exp(-1)),
            (4, 1, "p", 100, 20, 0.0),
            (4, 2, "p", 20, 20, 1.0),
        ],
    )


class TestASmallBatchAfterALongHistory:
    @pytest.fixture
    def lookups(self, monkeypatch):
        """Capture the DataFrames returned by filtered ``MergedTable.read`` calls."""
        results, original_read = [], MergedTable.read

        def spy_read(table, *filters):
            results.append(original_read(table, *filters))
            return results[-1] if filters else results.pop()

        monkeypatch.setattr(MergedTable, "read", spy_read)
        return results

    @staticmethod
    def assert_filtered_before_any_shuffle(df):
        with session_settings(
            df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
        plan_above_scan = plan.partition("FileScan")[0]
        assert (
            re.findall("Exchange|BroadcastHashJoin", plan_above_scan)[-1]
            == "BroadcastHashJoin"
        )

    def test_feedback_reads_only_partitions_and_products_needed_by_batch(
        self, spark, deliver, output, index, lookups
    ):
        history = make_prediction_log(
            spark, *((n, "live", f"p{n % 50}", n // 10, None, 100) for n in range(1400))
        )
        late = make_product_feed(
            spark, (1, "p0", 1, False, "", 100), (2, "p7", 139, False, "", 100)
        )
        deliver(
            partial(feedback.start_label_feedback, index=index),
            [history, make_product_feed(spark)],
            [make_prediction_log(spark), late],
        )
        assert rows(
            feedback.read_feedback(spark, output), "prediction_id", "event_id"
        ) == [(0, 1), (1357, 2)]
        partitions = {
            match[0]
            for file in lookups[-1].inputFiles()
            if (match := re.search(r"_partition=\d+", file))
        }
        assert len(partitions) <= 6 and {
            hash_id for (hash_id,) in rows(lookups[-1], "hash_id")
        } == {"p0", "p7"}
        self.assert_filtered_before_any_shuffle(lookups[-1])

    def test_unseen_categories_bytes_read_do_not_scale_with_history(
        self, spark, tmp_path, output, tree
    ):
        def get_bytes_read():
            statistics = getattr(
                spark._jvm, "org.apache.hadoop.fs.FileSystem"
            ).getAllStatistics()
            return sum(fs_stats.getBytesRead() for fs_stats in statistics)

        def measure_batch_bytes(start, end):
            events = make_product_feed(
                spark,
                *((n, f"p{n % 19_000}", 5, False, "", 101) for n in range(start, end)),
            )
            events.coalesce(1).write.parquet(f"{tmp_path}/staged/{start}")
            bytes_before = get_bytes_read()
            (tmp_path / f"staged/{start}").rename(tmp_path / f"in/{start}")
            query.processAllAvailable()
            return get_bytes_read() - bytes_before

        (tmp_path / "in").mkdir()
        feed = read_parquet_stream(spark, f"{tmp_path}/in", schemas.PRODUCT_FEED)
        known = make_df(spark, "cat_id bigint", [])
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = monitors.start_unseen_categories(
                feed, known, tree, output, every="100 milliseconds"
            )
        try:
            _, early_bytes, _, late_bytes = [
                measure_batch_bytes(*bounds)
                for bounds in pairwise([0, 2000, 2100, 20_000, 20_100])
            ]
        finally:
            query.stop()
        assert 0 < late_bytes < 1.2 * early_bytes
        assert rows(monitors.read_unseen_categories(spark, output)) == [
            (101, 20_100, 19_000, 2, day(5), day(5), True)
        ]
