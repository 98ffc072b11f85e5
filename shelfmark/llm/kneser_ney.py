"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Scoring requires no shuffle or broadcast: tasks memory-map the arrays written by ``ngram_counts``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmark.llm import batches
from shelfmark.llm.corpus import coalesce_empty, with_fields
from shelfmark.llm.hash_arrays import MappedTable
from shelfmark.llm.ngram_counts import NgramModel, tokenize

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Fall back to fixed discounts if the corpus is too small or too uniform for a valid estimate.
    """
    n = counts_of_counts[:4]
    if not all(n):
        return FALLBACK_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    discounts = tuple(
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def score_documents(
    documents: DataFrame, model: NgramModel, smoothing: float = 0.1
) -> DataFrame:
    """Add language model score columns to ``documents``, computed over each full text.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts the tokens seen in training. ``score`` is
    the text's log10 probability, with all out-of-vocabulary words mapped to one token. ``perplexity`` is per token.
    ``base_score`` is the log10 probability under a baseline unigram model with additive ``smoothing``.
    Null or blank text is scored as just the end token. A model trained on an empty corpus scores every text as 0.
    """
    spark = documents.sparkSession
    order = len(model.levels)
    openers = [table.opener(spark) for table in (model.vocabulary, *model.levels)]
    unigram_total = model.vocabulary.total + smoothing * (
        sum(model.vocabulary.with_count) + 1
    )

    @arrow_udf(_SCORE_SCHEMA)
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, *tables = (open_table() for open_table in openers)
        for texts in batches.chunk_texts(text_batches):
            ids, positions, counts, lengths = tokenize(texts, vocabulary, order)
            offsets = batches.start_offsets(lengths)
            log_probability = np.add.reduceat(
                np.log10(_token_probabilities(model, tables, ids, positions)), offsets
            )
            yield batches.struct_array(
                n_tokens=lengths,
                n_known=np.add.reduceat(counts > 0, offsets),
                base_score=np.add.reduceat(
                    np.log10((counts + smoothing) / unigram_total), offsets
                ),
                score=log_probability,
                perplexity=10 ** (-log_probability / lengths),
            )

    return with_fields(documents, score(coalesce_empty()))


def _token_probabilities(
    model: NgramModel, tables: list[MappedTable], ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute token probabilities at ``positions``, interpolating each n-gram order in turn from a uniform base."""
    probs = np.full(len(positions), 1 / (sum(model.vocabulary.with_count) + 1))
    n1, n2, *n3_plus = model.levels[0].with_count
    contexts = np.array([[model.levels[0].total, n1, n2, sum(n3_plus)]])
    context_rows = 0
    for k, (level, table) in enumerate(zip(model.levels, tables), 1):
        discounts = np.array([0, *estimate_discounts(level.with_count)])
        totals = np.maximum(contexts[:, 0], 1)
        backoff_weights = np.where(
            contexts[:, 0] > 0, contexts[:, 1:] @ discounts[1:] / totals, 1
        )
        # entries[rows[i]] describes the k-gram that starts at position i.
        entries, rows = table.lookup(
            batches.sequence_hash(ids[j : len(ids) - k + 1 + j] for j in range(k))
        )
        discounted = entries[:, 0] - discounts[np.minimum(entries[:, 0], 3)]
        probs = (
            discounted[rows[positions - k + 1]] / totals[context_rows]
            + backoff_weights[context_rows] * probs
        )
        contexts = entries[:, 1:]
        context_rows = rows[positions - k]
    return probs
