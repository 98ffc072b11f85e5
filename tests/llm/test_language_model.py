import math
import zlib
from collections import Counter, defaultdict

import pytest

from shelfmark.llm import ngram_counts, queries
from shelfmark.llm.corpus import load
from shelfmark.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    score_documents,
)
from shelfmark.llm.ngram_counts import count_ngrams, load_model
from tests.llm.support import (
    add_conflicting_columns,
    corpus,
    lower_words,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, rows

START, END = "\t", "\n"


class ReferenceLanguageModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(
            ngram[-1] for text in texts for ngram in self.grams(text)
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(ngram[1:] for ngram in self.counts[k + 1])
        self.discount = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for k, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discount[k] = (
                0,
                *estimate_discounts([count_of_counts[n] for n in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discount[k][min(count, 3)]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + lower_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        discounted = count - self.discount[len(ngram)][min(count, 3)]
        return (
            (discounted + self.freed[context] * backoff_prob) / self.total[context]
            if self.total[context]
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.unigrams[ngram[-1]] for ngram in self.grams(text)]
        total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "exact"), [(1, False), (4, False), (2, True)])
def test_reloaded_model_scores_match_reference_on_edge_cases(
    spark, tmp_path, order, exact
):
    train_docs = make_edge_case_documents(20_000) + [
        (n, prose(n, 80, vocabulary=60)) for n in range(40)
    ]
    eval_docs = train_docs + [(50, prose("unseen", 200)), (51, "never SEEN before")]
    model = count_ngrams(
        add_conflicting_columns(corpus(spark, train_docs)),
        str(tmp_path),
        order,
        exact=exact,
    )
    assert model.vocabulary.folder == f"file:{tmp_path}/0"
    scored_df = score_documents(
        add_conflicting_columns(corpus(spark, eval_docs)),
        load_model(spark, str(tmp_path)),
    )
    reference = ReferenceLanguageModel([row[1] for row in train_docs], order)
    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "perplexity",
        "`with.dot`",
    )
    assert_rows(
        scored_df.select(*columns),
        [(row[0], *reference.scores(row[1]), "clutter") for row in eval_docs],
    )
    with pytest.raises(FileExistsError):
        count_ngrams(corpus(spark, []), str(tmp_path), order)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [prose(n, 80, vocabulary=60) for n in range(40)], 3
    )
    for context in [
        (START, START),
        ("ke", "ke"),
        ("unknown", "di"),
        ("unknown", "unknown"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.unigrams, "unknown"]
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = count_ngrams(corpus(spark, []), str(tmp_path), order=2)
    scored_df = score_documents(corpus(spark, [(1, "two words")]), model)
    assert rows(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
    assert score_documents(corpus(spark, []), model).count() == 0


def test_remote_model_is_copied_to_executors_unless_too_large(
    spark, tmp_path, monkeypatch
):
    documents_df = corpus(spark, [(1, "a b a"), (2, "b c")])
    model = count_ngrams(documents_df, str(tmp_path), order=1)
    expected = rows(score_documents(documents_df, model))
    monkeypatch.setattr(ngram_counts, "mounted_path", lambda folder: None)
    assert rows(score_documents(documents_df, model)) == expected
    monkeypatch.setattr(ngram_counts, "MAX_COPIED_BYTES", 10)
    with pytest.raises(ValueError, match="shared mount"):
        score_documents(documents_df, model)


def test_query_trains_on_90_percent_of_stored_documents(spark, data_dir):
    documents = rows(load(spark, data_dir, "documents"), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in documents if doc_id not in held_out_ids], 3
    )
    scores_by_id = {doc_id: reference.scores(text) for doc_id, text in documents}
    total = reference.unigrams.total()
    expected = [
        (doc_id, doc_id in held_out_ids, *scores[:2], total, *scores[2:])
        for doc_id, scores in scores_by_id.items()
    ]
    assert_rows(queries.language_model_scores(spark, data_dir), expected)
