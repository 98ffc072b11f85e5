"""Detect secrets in text by pattern matching and by estimating how hard candidate credential values are to guess."""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfmark.llm.corpus import document_key, keyed_rows, coalesce_empty, unpack_rows
from shelfmark.llm.guess_cost import GuessCostEstimator, spelling_variants
from shelfmark.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    scalar,
    workspace,
)
from shelfmark.operators.lookups import lookup, materialize
from shelfmark.operators.ranking import with_running_sums

_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[-_ ]?key"
# Must be valid in both Python and Java. Groups 1, 5 and 7 capture the prefix; the others capture the value.
_CREDENTIAL_PATTERN = (
    rf"""((?:{_CREDENTIAL_NAME_PATTERN})["']?(?:[ \t]*+(?:=>|:=|[:=])[ \t]*+|[ ]is[ ](?=["'])))"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))|(?<!\w)(bearer +)([\w.~+/=-]{8,})|(://[^\s:/@]++:)([^\s/@]++)@"""
)
# Once lowercased, every match starts with one of these characters and contains one of these keywords.
_CREDENTIAL_START = "[abcpst:]"
_CREDENTIAL_KEYWORDS = (
    "pass",
    "key",
    "://",
    "secret",
    "token",
    "credent",
    "bearer ",
    "pwd",
)

# Maps each kind to (pattern, minimum secret length, prefilter). The secret is the last matched group, and the cheap
# prefilter must accept every text with a match. Spans cover the whole match, or just the value for "credential".
_SECRET_KINDS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        "(?i)passw|secret|token|api_?key",
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18, "AKIA"),
    "hex": ("([0-9a-f]{16,})", 16, "[0-9a-f]{16}"),
    "credential": (
        f"(?ai){_CREDENTIAL_PATTERN}",
        1,
        f"(?i){_CREDENTIAL_NAME_PATTERN}|bearer |://[^ /@]+@",
    ),
}
_PLACEHOLDER_PATTERN = re.compile(r"\$\{?\w+\}?|\{\{?\w*\}?\}?|<[\w -]+>|%\w+%")
_LETTERS = re.compile(r"[^\W\d_]+")

_SPAN_SCHEMA = "doc struct<id: bigint, text_hash: int>, kind bigint, start bigint, end bigint, value string"


def word_ranks(documents: DataFrame) -> DataFrame:
    """Build an attack dictionary: each ``word`` that occurs more than once in the distinct texts, with its ``rank``.

    A word is a lowercased run of three or more letters, and its rank is the number of words at least as frequent.
    Credential values are excluded so that a frequently leaked secret is not mistaken for a common word.
    The table can be persisted and reused for later scans.
    """
    words = regexp_extract_all("prose", lit(r"\p{L}{3,}+"), 0)
    with workspace(documents.sparkSession, "word-counts") as work:
        counts = (
            _strip_credentials(_distinct_texts(work, documents))
            .select(explode(words).alias("word"))
            .groupBy("word")
            .count()
        )
        # Drop words that occur only once, since they may be part of the secret being scored.
        counts = work.store(counts.filter("count > 1"))
        histogram = materialize(counts.groupBy("count").agg(count("*").alias("words")))
        ranks = materialize(
            with_running_sums(histogram, {"rank": "words"}, [desc("count")])
        )
        return materialize_result(
            counts.join(lookup(ranks), "count").select("word", "rank"), "word-ranks"
        )


def _distinct_texts(work: Workspace, documents: DataFrame) -> DataFrame:
    """Deduplicate on ``text``. If the duplicate hashes can be broadcast, only texts with those hashes are shuffled."""
    texts = documents.select(xxhash64("text").alias("hash"), "text")
    dup_hashes = broadcast_if_small(
        work.store(texts.groupBy("hash").count().filter("count > 1").select("hash")), 32
    )
    return texts.join(dup_hashes, "hash", "left_anti").union(
        texts.join(dup_hashes, "hash", "left_semi").distinct()
    )


def _strip_credentials(texts: DataFrame) -> DataFrame:
    """Return each text as ``prose``, lowercased and with credential values removed.

    Java's regex engine would try every alternative at every character, so skip texts and positions that cannot match.
    """
    has_keyword = reduce(or_, map(col("lowered").contains, _CREDENTIAL_KEYWORDS))
    masked = regexp_replace(
        "text", f"(?i)(?={_CREDENTIAL_START})(?:{_CREDENTIAL_PATTERN})", "$1$5$7 "
    )
    prose = when(has_keyword, lower(masked)).otherwise(col("lowered"))
    return texts.withColumn("lowered", lower("text")).select(prose.alias("prose"))


def scan_secrets(
    documents: DataFrame, ranks: DataFrame | None = None, min_log10_guesses: float = 6.0
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, sorted by start and then by kind in this order:

    - ``assign``: a name such as ``password`` or ``api_key`` together with the 12 or more token characters assigned
      to it;
    - ``access``: a cloud access key id; ``hex``: 16 or more lowercase hexadecimal digits;
    - ``credential``: any value after a credential name, in a bearer header or in URL userinfo that is not a template
      variable and takes at least ``10 ** min_log10_guesses`` attempts to guess. This excludes placeholders such as
      ``changeme`` and ``xxxxxxxx``. These spans also have ``log10_guesses`` and the kinds of their ``segments``.

    ``start`` and ``end`` (exclusive) are code point offsets. Only spans of different kinds can overlap. Null or empty
    texts have no spans, empty input gives empty output, and an existing ``secrets`` column is replaced.
    ``ranks`` is a dictionary table of any size, such as the ``word_ranks`` output. Each distinct value is scored once.
    """
    texts = documents.select(
        document_key().alias("doc"), make_valid_utf8(coalesce_empty()).alias("text")
    )
    with workspace(documents.sparkSession, "secrets") as work:
        spans = work.store(
            texts.mapInArrow(_find_spans, _SPAN_SCHEMA).withColumn(
                "digest", unhex(md5("value"))
            )
        )
        values = work.store(
            spans.filter("value IS NOT NULL").select("digest", "value").distinct()
        )
        strong_values = work.store(
            _estimate_guess_costs(values, ranks).filter(
                col("log10_guesses") >= min_log10_guesses
            )
        )
        spans = spans.join(strong_values, "digest").unionByName(
            spans.filter("value IS NULL"), allowMissingColumns=True
        )
        kind = lit(list(_SECRET_KINDS))[col("kind")].alias("kind")
        span = struct(
            "start",
            "kind",
            struct(kind, "start", "end", "log10_guesses", "segments").alias("span"),
        )
        doc_spans = materialize_result(
            spans.groupBy("doc").agg(
                sort_array(collect_set(span))["span"].alias("found")
            ),
            "secrets",
        )
    joined = keyed_rows(documents).join(doc_spans.hint("shuffle_hash"), "doc", "left")
    return unpack_rows(joined, {"secrets": coalesce("found", array())})


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield all spans, with ``kind`` as an index into ``_SECRET_KINDS``. Only credential spans have a ``value``."""
    for batch in batches:
        spans = [
            (row, i, *span)
            for i, kind in enumerate(_SECRET_KINDS)
            for row, *span in _matches(batch["text"], kind)
        ]
        if spans:
            row_indices, *int_columns, values = zip(*spans)
            columns = [
                batch["doc"].take(list(row_indices)),
                *map(pa.array, int_columns),
                pa.array(values, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc", "kind", "start", "end", "value"])


def _matches(texts: pa.Array, kind: str) -> Iterator[tuple[int, int, int, str | None]]:
    pattern, min_length, prefilter = _SECRET_KINDS[kind]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py()):
            value = match[match.lastindex] if kind == "credential" else None
            if len(match[match.lastindex]) >= min_length and not (
                value and _PLACEHOLDER_PATTERN.fullmatch(value)
            ):
                yield row, *match.span(match.lastindex if value else 0), value


def _estimate_guess_costs(values: DataFrame, ranks: DataFrame | None) -> DataFrame:
    """Return ``log10_guesses`` and ``segments`` per ``digest``, first joining each value to its substrings' ranks."""
    word_lengths = [] if ranks is None else scalar(ranks, collect_set(length("word")))

    def extract_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            runs = {
                run
                for variant in spelling_variants(row["value"])
                for run in _LETTERS.findall(variant)
            }
            if words := {
                run[i : i + n]
                for run, n in product(runs, word_lengths)
                for i in range(len(run) - n + 1)
            }:
                yield pa.record_batch(
                    {"digest": [row["digest"]] * len(words), "word": list(words)}
                )

    def score_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                GuessCostEstimator(dict(row["ranks"] or ())).segment(row["value"])
                for row in batch.to_pylist()
            ]
            kinds = [[segment.kind for segment in segments] for _, segments in results]
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "log10_guesses": [c for c, _ in results],
                    "segments": kinds,
                }
            )

    if word_lengths:
        matched = values.mapInArrow(
            extract_substrings, "digest binary, word string"
        ).join(ranks.hint("merge"), "word")
        matched = matched.groupBy("digest").agg(
            expr("map_from_entries(collect_set(struct(word, rank))) AS ranks")
        )
        values = values.join(matched, "digest", "left")
    else:
        values = values.withColumn("ranks", lit(None).cast("map<string, bigint>"))
    return values.mapInArrow(
        score_values, "digest binary, log10_guesses double, segments array<string>"
    )
