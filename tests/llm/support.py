"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from shelfmark.llm.corpus import SCHEMAS
from tests.support import make_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row result score key group node root line number place digest tokens block epoch weight position size "
    "n_tokens n_words secrets n_near_lines origin lot x0 own label"
).split() + ["Distance", "with.dot", "with `tick`"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def prose(seed, num_words, vocabulary=3000):
    """Generate text from synthetic words, with frequencies heavily skewed toward low word IDs."""
    rng = random.Random(seed)
    syllables = "ba ke di lo mu na pe ri so tu va we zi ol an er".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    )


def make_edge_case_documents(long_doc_words=60_000):
    """Return (id, text, language, source) rows with nulls, blanks, special characters, a long text and duplicates."""
    return [
        (900, None, "en", "web"),
        (901, "", None, None),
        (902, " \t\r\n\v\f ", "en", None),
        (903, "One", None, "web"),
        (904, "  É\u00a0é 😀\x1cx <|endoftext|> İ\r\n\nTAB\tend\x00 ", "fr", "web"),
        (905, prose("long", long_doc_words), "en", "web"),
        (906, prose("twice", 30), "en", "web"),
        (906, prose("twice", 30), "en", "web"),
        (None, prose("no id", 30), "en", "web"),
        (-907, prose("negative id", 30), "en", "web"),
    ]


def corpus(spark, rows):
    return make_df(spark, SCHEMAS["documents"], rows).repartition(3)


def make_invalid_utf8_document(spark, text):
    """Return a single-document DataFrame with ``text`` prefixed by an invalid UTF-8 byte."""
    return spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'FF'), :text) AS text", {"text": text}
    )


def add_conflicting_columns(df):
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that ``df`` does not already have."""
    return df.select(
        "*",
        *(
            lit("clutter").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def edit_distance(pattern, text, match_substring=False):
    """Return the Levenshtein distance to ``text`` or, if ``match_substring`` is set, to its closest substring."""
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_char != text_char),
                )
            )
    return min(row) if match_substring else row[-1]


def edited(text, num_edits, rng, alphabet="xyq"):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        replacement = rng.choice(
            ["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]]
        )
        text = text[:pos] + replacement + text[pos + 1 :]
    return text
