"""Check reports against pure-Python reference implementations on edge-case tables, and against hand-computed cases."""

import math
from collections import Counter, defaultdict
from statistics import fmean
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.models.tokenizers import WordPieceTokenizer
from shelfmark.operators import diagnostics, encoding
from shelfmark.queries import evaluation, inputs, preparation, runs, scoring, taxonomy
from shelfmark.sources.schemas import TABLES
from tests.odd_tables import MODELS
from tests.support import (
    accuracy,
    make_arrow_table,
    assert_rows,
    credit,
    macro_f1,
    get_path_to_root,
    make_df,
)


@pytest.fixture(scope="module")
def odd(odd_dir):
    """Load each edge-case table as records, plus a ``parents`` map and the labeled predictions (``answered``)."""
    tables = {
        file.stem: pq.read_table(file).to_pylist()
        for file in Path(odd_dir).glob("*.parquet")
    }
    data = SimpleNamespace(
        **{
            name: [SimpleNamespace(**row) for row in rows]
            for name, rows in tables.items()
        }
    )
    data.parents = {node.cat_id: node.parent_id for node in data.category_tree}
    data.answered = [
        row
        for row in data.prediction_log
        if None not in (row.cat_id, row.predicted_cat_id)
    ]
    for row in data.answered:
        row.pair = row.cat_id, row.predicted_cat_id
        row.true_path, row.predicted_path = (
            get_path_to_root(category, data.parents) for category in row.pair
        )
        row.credit = credit(*row.pair, data.parents)
    return data


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def compute_accuracy_and_hda(rows):
    return accuracy([row.pair for row in rows]), fmean(row.credit for row in rows)


def is_finite_vector(values, length):
    return len(values or ()) == length > 0 and all(
        value is not None and math.isfinite(value) for value in values
    )


def predict_top_class(odd, model, vector):
    """Return the model's top-1 category for a vector and its softmax probability."""
    classes = sorted(
        (row for row in odd.classifier_heads if row.model_name == model),
        key=lambda row: row.label_index,
    )
    logits = [math.fsum(np.multiply(row.weights, vector)) + row.bias for row in classes]
    return classes[logits.index(max(logits))].cat_id, 1 / sum(
        math.exp(logit - max(logits)) for logit in logits
    )


def iter_valid_examples(odd):
    for row in odd.eval_logits:
        classes = MODELS.get(row.model_name, ())
        if is_finite_vector(row.logits, len(classes)) and row.label_index in range(
            len(classes)
        ):
            yield row


@pytest.fixture(scope="module")
def unlabeled_vectors(spark, odd, odd_dir):
    encoder = inputs.vocabulary(spark, odd_dir).encoder
    tokens = encoder.tokenizer(
        pa.array([row.source_name for row in odd.unlabeled_products])
    ).to_pylist()
    return [
        encoder.parameters["embeddings"][token_ids].mean(axis=0) for token_ids in tokens
    ]


def test_accuracy_by_level(spark, odd, odd_dir):
    matches_by_level = grouped(
        ((row.deployment, level), row.predicted_path[::-1][level : level + 1] == [node])
        for row in odd.answered
        for level, node in enumerate(row.true_path[::-1])
    )
    expected = [
        (*key, len(matches), sum(matches), fmean(matches))
        for key, matches in matches_by_level
    ]
    assert_rows(evaluation.accuracy_by_level(spark, odd_dir), expected)


def test_hda_by_subtree(spark, odd, odd_dir):
    subtrees = grouped(
        ((row.deployment, node), row) for row in odd.answered for node in row.true_path
    )
    expected = [
        (
            deployment,
            node,
            len(rows),
            *compute_accuracy_and_hda(rows),
            fmean(node in row.predicted_path for row in rows),
        )
        for (deployment, node), rows in subtrees
    ]
    assert_rows(evaluation.hda_by_subtree(spark, odd_dir), expected)


def test_top_confusions(spark, odd, odd_dir):
    expected = []
    for true_id, rows in grouped((row.cat_id, row) for row in odd.answered):
        counts = Counter(
            row.predicted_cat_id for row in rows if row.predicted_cat_id != true_id
        )
        lost_credit = {
            pred_id: count * (1 - credit(true_id, pred_id, odd.parents))
            for pred_id, count in counts.items()
        }
        top_confused_ids = sorted(
            sorted(lost_credit), key=lost_credit.get, reverse=True
        )[:3]
        for rank, pred_id in enumerate(top_confused_ids, 1):
            expected.append(
                (
                    true_id,
                    rank,
                    pred_id,
                    counts[pred_id],
                    lost_credit[pred_id],
                    counts[pred_id] / len(rows),
                )
            )
    assert_rows(evaluation.top_confusions(spark, odd_dir), expected)


def test_evaluate_predictions_per_marketplace(spark, odd, odd_dir):
    scopes = grouped(
        ((row.deployment, *scope), row)
        for row in odd.answered
        for scope in (("marketplace", row.marketplace), ("all", None))
    )
    expected = []
    for key, rows in scopes:
        exact, hda = compute_accuracy_and_hda(rows)
        partial = fmean(
            row.credit > 0 and row.cat_id != row.predicted_cat_id for row in rows
        )
        distance = fmean(-math.log(row.credit or 1) for row in rows)
        expected.append(
            (
                *key,
                len(rows),
                exact,
                macro_f1([row.pair for row in rows]),
                hda,
                exact,
                partial,
                distance,
            )
        )
    assert_rows(evaluation.evaluate_predictions(spark, odd_dir), expected)


def test_class_size_bucket_boundaries(spark, index):
    sizes = {1: 1, 2: 2, 10: 9, 11: 10, 100: 99, 101: 100, 110: 1000, 20: 1001}
    predictions = [(None, cat_id, cat_id) for cat_id in sizes] + [
        (None, 100, 101),
        (None, 999, 1),
        ("live", 999, 999),
    ]
    log = make_df(
        spark,
        "deployment string, cat_id bigint, predicted_cat_id bigint",
        [*predictions, ("live", 1, None)],
    )
    counts = make_df(spark, "cat_id bigint, row_count bigint", sizes.items())
    assert_rows(
        diagnostics.quality_by_class_size(log, counts, index, ["deployment"]),
        [
            ("live", "0", 1, 1, 1.0, 1.0),
            (None, "0", 1, 1, 0.0, 0.0),
            (None, "1", 1, 1, 1.0, 1.0),
            (None, "2-9", 2, 2, 1.0, 1.0),
            (None, "10-99", 2, 3, 2 / 3, (2 + math.exp(-1)) / 3),
            (None, "100-1000", 2, 2, 1.0, 1.0),
            (None, "1001+", 1, 1, 1.0, 1.0),
        ],
    )


def test_release_moving_a_leaf_only_changes_credit_for_affected_predictions(
    spark, tmp_path
):
    pairs = [
        (None, 3, 4),
        (None, 3, 4),
        (None, 3, 5),
        (None, 4, 4),
        ("live", 999, 3),
        ("live", 4, None),
    ]
    tables = {
        "category_tree": [(1, None), (2, None), (3, 1), (4, 1), (5, 2)],
        "category_csv_lines": enumerate(
            ["cat_id,parent_id,cat_name", "1,,", "2,,", "3,2.0,", "4,1,", "5,2,"], 1
        ),
        "prediction_log": [
            (n, name, None, None, None, *pair) for n, (name, *pair) in enumerate(pairs)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    sibling_credit = math.exp(-1)
    expected = [
        ("live", 1, 0.0, 0.0, 0, 0),
        (None, 4, (1 + 2 * sibling_credit) / 4, (1 + sibling_credit) / 4, 1, 2),
    ]
    assert_rows(taxonomy.release_hda_impact(spark, str(tmp_path)), expected)


def test_category_overlap(spark, odd, odd_dir):
    train, test = (
        Counter(row.cat_id for row in rows)
        for rows in (odd.labeled_products, odd.holdout_products)
    )
    del train[None], test[None]
    totals = len(train), len(test), len(train & test)
    presence = dict.fromkeys(train, "train_only") | dict.fromkeys(test, "test_only")
    presence |= dict.fromkeys(train & test, "both")
    expected = [
        (category, train[category], test[category], status, *totals)
        for category, status in presence.items()
    ]
    assert_rows(preparation.category_overlap(spark, odd_dir), expected)


def test_score_cached_vectors(spark, odd, odd_dir):
    valid_rows = [
        row for row in odd.product_vectors if is_finite_vector(row.embedding, 32)
    ]
    expected = [
        (model, row.hash_id, *predict_top_class(odd, model, row.embedding))
        for model in MODELS
        for row in valid_rows
    ]
    assert_rows(scoring.score_cached_vectors(spark, odd_dir), expected)


def test_checkpoint_change_report(spark, odd, odd_dir, unlabeled_vectors):
    def classify_transition(old, new):
        old_path = get_path_to_root(old, odd.parents)
        new_path = get_path_to_root(new, odd.parents)
        cases = {
            "same": old == new,
            "deeper": old in new_path,
            "shallower": new in old_path,
        }
        return next(
            (
                name
                for name, matches in (
                    cases | {"same_root": old_path[-1] == new_path[-1]}
                ).items()
                if matches
            ),
            None,
        )

    models = "version_6", "version_7"
    transitions = Counter(
        tuple(predict_top_class(odd, model, vector)[0] for model in models)
        for vector in unlabeled_vectors
    )
    expected = [
        (*pair, count, classify_transition(*pair) or "other_root")
        for pair, count in transitions.items()
    ]
    assert_rows(scoring.checkpoint_change_report(spark, odd_dir), expected)


def test_predicted_category_mix(spark, odd, odd_dir, unlabeled_vectors):
    confidences = dict(
        grouped(
            predict_top_class(odd, "version_7", vector) for vector in unlabeled_vectors
        )
    )
    label_counts = Counter(
        row.cat_id for row in odd.labeled_products if row.cat_id is not None
    )
    expected = []
    for category in {*label_counts, *MODELS["version_7"]}:
        scores = confidences.get(category, [])
        shares = label_counts[category] / label_counts.total(), len(scores) / len(
            unlabeled_vectors
        )
        in_model = category in MODELS["version_7"]
        expected.append(
            (
                category,
                in_model,
                label_counts[category],
                len(scores),
                *shares,
                fmean(scores) if scores else None,
            )
        )
    assert_rows(scoring.predicted_category_mix(spark, odd_dir), expected)


def test_token_length_profile_at_max_length_boundary(spark):
    tokenizer = WordPieceTokenizer(
        ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a", "##a"], max_length=4
    )
    titles = [("old", title) for title in (None, " ", "aa", "b ?", "b ?", "a a b")] + [
        ("new", "a")
    ]
    products = make_df(spark, "dataset string, source_name string", titles)
    assert_rows(
        encoding.token_length_profile(products, tokenizer, ["dataset"]),
        [
            ("new", 3, 1, 0, 0, False, 1.0),
            ("old", 2, 2, 0, 0, False, 2 / 6),
            ("old", 4, 3, 2, 4, False, 5 / 6),
            ("old", 5, 1, 1, 1, True, 1.0),
        ],
    )


def test_class_cross_entropy(spark, odd, odd_dir):
    def compute_loss(row):
        max_logit = max(row.logits)
        return math.log(sum(math.exp(logit - max_logit) for logit in row.logits)) + (
            max_logit - row.logits[row.label_index]
        )

    expected = []
    for key, rows in grouped(
        ((row.run_id, row.split), row) for row in iter_valid_examples(odd)
    ):
        last_epoch = max(row.epoch for row in rows)
        classes = grouped(
            (MODELS[row.model_name][row.label_index], compute_loss(row))
            for row in rows
            if row.epoch == last_epoch
        )
        expected += [
            (*key, category, len(losses), fmean(losses), max(losses))
            for category, losses in classes
        ]
    assert_rows(runs.class_cross_entropy(spark, odd_dir), expected)


def test_top_k_accuracy(spark, odd, odd_dir):
    def get_label_rank(row):
        return (
            sorted(range(len(row.logits)), key=lambda label: -row.logits[label]).index(
                row.label_index
            )
            + 1
        )

    groups = grouped(
        ((row.run_id, row.epoch, row.split), get_label_rank(row))
        for row in iter_valid_examples(odd)
    )
    expected = [
        (*key, len(ranks), *(fmean(rank <= k for rank in ranks) for k in (1, 2, 3)))
        for key, ranks in groups
    ]
    assert_rows(runs.top_k_accuracy(spark, odd_dir), expected)


def test_learning_curves(spark, odd, odd_dir):
    latest = {}
    for call in sorted(odd.metric_log, key=lambda call: call.call_id):
        for entry in filter(None, call.metrics or ()):
            if None not in (call.epoch, entry["metric"]) and is_finite_vector(
                [entry["num_value"]], 1
            ):
                latest[call.experiment, entry["metric"], call.epoch, call.run_id] = (
                    entry["num_value"]
                )
    curves = grouped((key[:3], value) for key, value in latest.items())
    expected = [
        (*key, len(values), fmean(values), min(values), max(values))
        for key, values in curves
    ]
    assert_rows(runs.learning_curves(spark, odd_dir), expected)
