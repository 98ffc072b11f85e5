"""Expressions over text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    regexp_extract,
    sort_array,
)

from shelfmark.functions.sql import let, quoted

_CATEGORY_ID = r"\A *(-?[0-9]+)(?:\.0+)? *\z"


def model_text(*text_columns: str) -> Column:
    """Concatenate the columns with single spaces as model input. Nulls are skipped, so the result is never null."""
    return concat_ws(" ", *(col(quoted(name)).cast("string") for name in text_columns))


def term_set(*text_columns: str) -> Column:
    """Return the sorted, distinct word unigrams and bigrams of the columns. Bigrams never span two columns.

    A word is a run of letters and numbers in any script, without normalization. A null text has no words.
    """
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    word_exprs = (
        rf"regexp_extract_all(nvl(string({quoted(name)}), ''), r'[\pL\pN]+', 0)"
        for name in text_columns
    )
    terms = (
        F.expr(let("words", expr, f"concat(words, array_compact({bigrams}))"))
        for expr in word_exprs
    )
    return sort_array(array_distinct(concat(*terms)))


def category_id(text: Column | str) -> Column:
    """Parse ``text`` as an integer, accepting forms like ``12.0``; return null if invalid or beyond 64 bits."""
    return regexp_extract(text, _CATEGORY_ID, 1).try_cast("bigint")
