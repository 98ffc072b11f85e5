"""Tests for reusing tokenized titles across models."""

from shelfmark.models.tokenizers import HashingTokenizer
from shelfmark.operators.classifiers import score_labels, fit_on_titles
from shelfmark.plans.cross_validation import cross_validate
from shelfmark.settings import TrainingConfig
from tests.support import rows


def test_cross_validation_tokenizes_once_and_matches_separate_models(
    products, index, tmp_path, monkeypatch
):
    original_input = HashingTokenizer.input
    calls = []
    settings = TrainingConfig(max_epochs=1, shards=2)
    monkeypatch.setattr(
        HashingTokenizer,
        "input",
        lambda self, text: calls.append(1) or original_input(self, text),
    )
    actual = cross_validate(
        products, index, str(tmp_path), folds=2, training=settings
    ).predictions
    assert len(calls) == 1
    input_df = actual.select("hash_id", "source_name", "cat_id", "fold")
    expected = score_labels(
        input_df.filter("fold = 0"),
        fit_on_titles(input_df.filter("fold = 1"), settings),
    )
    assert actual.columns == [*expected.columns, "credit", "is_suspect"]
    assert rows(actual.filter("fold = 0"), *expected.columns) == rows(expected)
