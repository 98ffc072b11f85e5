"""Document-level text statistics as a single column expression, O(n log n) in the number of words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfmark.llm.corpus import WORD, bind

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    r"""Return a struct of bigint counts for a non-null text. All counts are 0 for an empty text.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: characters matching ``SYMBOLS``.
    - ``n_dup_lines``: ``\n``-delimited lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs at least twice.
    - ``n_lines``: lines that contain a word.
    - ``n_distinct_words``: number of distinct words.
    - ``n_capitals``: number of uppercase letters.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return bind(
            transform(words, lambda word: xxhash64(word)),
            lambda hashes: _bigint_struct(
                n_words=size(words),
                word_chars=length(array_join(words, "")),
                n_symbols=regexp_count(text, lit(SYMBOLS)),
                n_dup_lines=size(lines) - size(array_distinct(lines)),
                n_repeat_words=when(
                    size(words) > REPEAT_WINDOW, _repeated_words(hashes)
                ).otherwise(0),
                n_lines=size(lines),
                n_distinct_words=size(array_distinct(hashes)),
                n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            ),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        struct(
            regexp_extract_all(text, lit(WORD), 0).alias("words"), lines.alias("lines")
        ),
        compute_counts,
    )


def _bigint_struct(**counts: Column) -> Column:
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _repeated_words(hashes: Column, ngram_size: int = 1) -> Column:
    """Count words in repeated n-grams, doubling the size of the hashed n-grams until it reaches ``REPEAT_WINDOW``."""
    if ngram_size == REPEAT_WINDOW:
        return when(
            size(array_distinct(hashes)) < size(hashes), _covered_by_repeats(hashes)
        ).otherwise(0)
    n_pairs = size(hashes) - ngram_size
    pair_hashes = zip_with(
        F.slice(hashes, 1, n_pairs),
        F.slice(hashes, ngram_size + 1, n_pairs),
        lambda a, b: xxhash64(a, b),
    )
    return bind(
        pair_hashes, lambda ngram_hashes: _repeated_words(ngram_hashes, 2 * ngram_size)
    )


def _covered_by_repeats(ngram_hashes: Column) -> Column:
    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        ngram_hashes, lambda x, start: struct(x.alias("hash"), start.alias("start"))
    )
    return bind(
        bind(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words
    )
