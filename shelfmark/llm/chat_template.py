"""Render a conversation as a single string with a loss mask, in a format that can be parsed back losslessly."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shelfmark.llm.corpus import bind

_PAGE_CHARS = 1024


def _regex_literal(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``{opening} {role}: {text}{closing}`` followed by a newline.

    In roles and texts, backslashes are doubled and one is inserted after the first character of every delimiter:
    ``</turn>`` becomes ``<\/turn>``. No message can therefore open or close a turn, and unescaping restores it.
    """

    opening: str = "###"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(delimiter) < 2 or set(delimiter) & set("\\: \n")
            for delimiter in (self.opening, self.closing)
        ):
            raise ValueError(
                "a control string needs two characters, and no backslash, colon, space or line break"
            )
        if self.closing in self.opening:
            raise ValueError("the opening must not contain the closing")

    def render(self, turns: Column) -> Column:
        """Render an array of turn structs as a struct of ``formatted`` and ``loss_spans``.

        Each turn needs a non-null ``role`` and ``text``. The spans (``start``, ``end``, in 0-based code points, end
        exclusive) cover the escaped text of each turn of a trained role; an empty text has an empty span.
        """
        return bind(transform(turns, self._parts), self._joined)

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of structs with ``role`` and ``text``."""

        def parse_turn(line: Column) -> Column:
            fields = split(substr(line, lit(len(self.opening) + 2)), ": ", 2)
            return bind(
                fields,
                lambda pair: struct(
                    unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
                ),
            )

        return transform(
            F.filter(
                split(formatted, _regex_literal(self.closing + "\n")),
                lambda line: line != "",
            ),
            parse_turn,
        )

    def _parts(self, turn: Column) -> Column:
        head = concat(
            lit(f"{self.opening} "),
            _escape(turn["role"], self.opening, self.closing, ": "),
            lit(": "),
        )
        body = _escape(turn["text"], self.opening, self.closing)
        return struct(
            head.alias("head"),
            body.alias("body"),
            turn["role"].isin(*self.trained_roles).alias("trained"),
        )

    def _joined(self, parts: Column) -> Column:
        suffix = self.closing + "\n"

        def build_loss_span(part: Column, line_end: Column) -> Column:
            end = line_end - len(suffix)
            return when(
                part["trained"],
                struct((end - length(part["body"])).alias("start"), end.alias("end")),
            )

        lines = transform(
            parts, lambda part: concat(part["head"], part["body"], lit(suffix))
        )
        lengths = transform(
            parts,
            lambda part: length(part["head"]) + length(part["body"]) + len(suffix),
        )
        spans = array_compact(
            zip_with(parts, _prefix_sums(lengths, size(parts)), build_loss_span)
        )
        return struct(
            array_join(lines, "").alias("formatted"), spans.alias("loss_spans")
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute the inclusive prefix sums of an array of ``count`` values, doubling the stride on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(
        sequence(lit(0), log2(count + 1).cast("int")),
        values.cast("array<int>"),
        scan_step,
    )


def _escape(text: Column, *delimiters: str) -> Column:
    pattern = "|".join(
        f"{_regex_literal(delimiter[0])}(?={_regex_literal(delimiter[1:])})"
        for delimiter in delimiters
    )
    return regexp_replace(text, rf"\\|{pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            page_indices = sequence(
                *(
                    floor(span[field] / _PAGE_CHARS).cast("int")
                    for field in ("start", "end")
                )
            )
            page_text = array_join(transform(page_indices, lambda i: get(pages, i)), "")
            return substr(
                page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
            )

        return transform(spans, extract_span)

    # Seeking to a code point scans the string from its start, so split long texts into fixed-size pages first.
    pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return unescape(array_join(bind(pages, extract_spans), ""))
