"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence. No Python runs on executors.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). Two lines are one edit apart if and only if
deleting the character at one position from either or both makes them equal. Each deletion variant is hashed into a
join key that includes the position. All lines sharing a key are then within one edit of each other, so an
aggregation finds the earliest without expanding the group into pairs.

Emitting a key for every character would multiply the size of the corpus. Instead, the variants for a range of
positions, called a *gap*, start with a single blocking key: their common text before and after the range. Only gaps
that share a key with another line are split further, down to single variants. This causes no false negatives.

An edit distance threshold of k needs k positions, and so k gaps per key. The number of keys grows exponentially
with k, so they are emitted only for lines that share one of k + 1 segments with another line, as all matches do.
Disjoint gaps are split independently to avoid the Cartesian product of their parts. Templated lines that differ by
whole words share many wide gaps but few variants. A q-gram filter prunes those pairs, and a key is no longer split
once only a few candidate pairs remain to verify.
"""

from functools import reduce
from itertools import accumulate, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    ltrim,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.sql import let
from shelfmark.llm.corpus import WORD, document_key, keyed_rows, unpack_rows
from shelfmark.llm.workspace import Workspace, materialize_result, workspace

GAP_FAN_OUT = 32

# Use a smaller fan-out for the substring inside a gap, which is only a fraction of a line.
_INSIDE_FAN_OUT = 4
# Keys that exceed these limits on rows or candidate pairs per row are split instead of enumerating all pairs.
_LISTED_ROWS = 512
_PAIRS_PER_ROW = 4
_GRAM_SIZES = (1, 2, 3)
_WHITE_SPACE = " \t\v\f\r"
# A gap spans positions `first` to `last` of a variant with `size` characters; `cut` is 1 if a character was deleted.
_GAP_TYPE = "struct<key: bigint, cut: int, size: int, first: int, last: int>"
_HALVES = [(cut, half) for cut in (0, 1) for half in (0, 1)]


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, chars_per_edit: int = 20
) -> DataFrame:
    r"""Remove duplicate lines from ``text`` and count them in ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on ``\n`` and ordered by ``doc_id``, then position. A line is removed if it is within ``max_edits``
    code point insertions, deletions or substitutions of an earlier line in any document, even one that is itself
    removed. Each edit requires ``chars_per_edit`` characters in the shorter line, so ``}`` is not a duplicate of
    ``{``; pass 0 to allow ``max_edits`` at any length. Blank lines are always kept.

    Every row is returned. Null text stays null, and text may become empty. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by hash. If present,
    ``n_chars`` is updated for modified texts. Existing columns with the same names as the counts are overwritten.
    Empty input produces empty output.
    """
    rows = _with_removals(documents, max_edits, chars_per_edit)
    n_removed = zeroifnull(array_size("numbers"))
    n_near = zeroifnull("near")
    return unpack_rows(
        rows,
        _rewritten_columns(documents)
        | {"n_exact_lines": n_removed - n_near, "n_near_lines": n_near},
    )


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 1, chars_per_edit: int = 20
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but omit the counts and drop modified documents that have no words left."""
    updates = _rewritten_columns(documents)
    rows = _with_removals(documents, max_edits, chars_per_edit)
    return unpack_rows(
        rows.filter(isnull("numbers") | updates["text"].rlike(WORD)), updates
    )


def get_original_texts(documents: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, original ``text`` and a ``shortened`` flag for the source rows of ``documents``.

    A source row is a row of ``raw_documents`` that has the document's id and contains all its lines. After line
    deduplication, only the original text still shows that a document is a near duplicate or quotes a whole passage.
    """
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    remaining = documents.select("doc_id", line_hashes.alias("left")).distinct()
    joined = (
        raw_documents.select("doc_id", "text")
        .join(remaining.hint("shuffle_hash"), "doc_id")
        .withColumn("lines", line_hashes)
    )
    originals = joined.filter("size(array_except(left, lines)) = 0")
    return originals.selectExpr(
        "doc_id", "text", "size(left) < size(lines) AS shortened"
    )


def _rewritten_columns(documents: DataFrame) -> dict[str, Column]:
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), numbers), number -> lines[number])"
    deduped_text = expr(
        let("lines", r"split(row.text, '\n')", rf"array_join({retained_lines}, '\n')")
    )
    updates = {"text": deduped_text} | (
        {"n_chars": F.length(deduped_text)} if "n_chars" in documents.columns else {}
    )
    updates = {
        name: value.cast(documents.schema[name].dataType)
        for name, value in updates.items()
    }
    return {
        name: when(isnull("numbers"), col("row")[name]).otherwise(value)
        for name, value in updates.items()
    }


def _with_removals(
    documents: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return each ``row`` with the line ``numbers`` to remove (null if none) and the ``near`` duplicate count."""
    if min(max_edits, chars_per_edit) < 0:
        raise ValueError("max_edits and chars_per_edit cannot be negative")
    texts = documents.select(document_key().alias("doc"), "text")
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    lines = lines.filter(ltrim("line", lit(_WHITE_SPACE)) != "").withColumn(
        "length", F.length("line")
    )
    bands = _length_bands(max_edits, chars_per_edit)
    keys = {
        name: when(band, key)
        for edits, band in bands.items()
        for name, key in _initial_blocking_keys(edits).items()
    }
    # Lines in the lower bands are barely longer than their keys. Keeping them inline avoids shuffling all texts.
    short_lines = [
        when(band, col("line")) for edits, band in bands.items() if edits < max_edits
    ]
    keys |= {"line": coalesce(*short_lines)} if short_lines else {}
    location = struct("doc.id", "doc.text_hash", "number").alias("place")
    lines = lines.withColumns(keys | {"digest": unhex(md5("line"))}).select(
        location, "digest", "length", *keys
    )

    with workspace(documents.sparkSession, "lines") as work:
        lines = work.store(lines)
        distinct_lines = lines.groupBy("digest", "length", *keys).agg(
            F.min("place").alias("place"), F.count("*").alias("n")
        )
        distinct_lines = work.store(
            distinct_lines.withColumn("line_id", monotonically_increasing_id())
        )
        first_occurrences = (
            distinct_lines.filter("n > 1")
            .selectExpr("digest", "place AS earliest")
            .hint("shuffle_hash")
        )
        removals = (
            lines.join(first_occurrences, "digest")
            .filter("place != earliest")
            .selectExpr("place", "true AS exact")
        )
        near_duplicates = distinct_lines.select("place").limit(0)
        for edits, band in bands.items():
            band_lines = (
                distinct_lines.filter(band)
                if edits < max_edits
                else distinct_lines.filter(band).drop("line")
            )
            near_duplicates = near_duplicates.union(
                _find_single_edit_duplicates(work, texts, band_lines)
                if edits == 1
                else _find_duplicates_within_edits(work, texts, band_lines, edits)
            )
        removals = removals.union(
            near_duplicates.distinct().selectExpr("place", "false")
        )
        aggregates = collect_set("place.number").alias("numbers"), count_if(
            ~col("exact")
        ).alias("near")
        removals = materialize_result(
            removals.groupBy(_doc_key_from_location()).agg(*aggregates), "removed-lines"
        )

    return keyed_rows(documents).join(removals.hint("shuffle_hash"), "doc", "left")


def _length_bands(max_edits: int, chars_per_edit: int) -> dict[int, Column]:
    """Map each edit threshold to a length filter for lines that can form a match no higher threshold covers."""
    bands = {
        edits: col("length").between(
            edits * chars_per_edit, (edits + 1) * chars_per_edit - 1 + edits
        )
        for edits in range(1, max_edits)
        if chars_per_edit
    }
    return bands | (
        {max_edits: col("length") >= max_edits * chars_per_edit} if max_edits else {}
    )


def _initial_blocking_keys(edits: int) -> dict[str, Column]:
    """Build the few blocking keys stored with every line. Only lines that share a key are read again."""
    if edits == 1:
        return {
            f"key_{cut}_{half}": _gap_key(*_half_gap_bounds(cut, half))
            for cut, half in _HALVES
        }
    return {f"segments_{edits}": _segment_keys(edits)}


def _segment_keys(edits: int) -> Column:
    """Build an array of blocking keys such that any two lines within ``edits`` edits share at least one.

    If their common variant is split into ``edits + 1`` segments, some segment n has no edits, with at most n before it
    and at most ``edits - n`` after it (Li, Deng, Wang and Feng, 2011). Each segment is therefore located from the
    nearer end of the line, allowing that many shifts. The variant size is rounded down so that one set of segments
    usually covers all variants of a line.
    """
    length, step = col("length"), 8 * edits

    def build_keys(size: Column) -> list[Column]:
        span, keys = (size / (edits + 1)).cast("int"), []
        for n in range(edits + 1):
            for shift in range(min(n, edits - n) + 1):
                start = (
                    n * span + shift
                    if n <= edits - n
                    else length - (edits + 1 - n) * span - shift
                )
                keys.append(xxhash64(size, lit(n), substr("line", start + 1, span)))
        return keys

    max_size, min_size = (
        size - size % step for size in (length, greatest(length - edits, lit(0)))
    )
    return when(max_size == min_size, array(*build_keys(max_size))).otherwise(
        array(*build_keys(max_size), *build_keys(min_size))
    )


def _doc_key_from_location() -> Column:
    return struct("place.id", "place.text_hash").alias("doc")


def _half_gap_bounds(cut: int | Column, half: int) -> tuple[Column, Column, Column]:
    """Return the variant size and the first and last positions of one of the two gaps covering a line's variants."""
    size = col("length") - cut
    middle = shiftright(size, 1)
    return (size, least(middle + 1, size), size) if half else (size, lit(0), middle)


def _gap_key(size: Column, first: Column, last: Column, *scope: str) -> Column:
    return xxhash64(
        *scope, size, first, last, left("line", first), right("line", size - last)
    )


def _filter_shared_gaps(work: Workspace, gaps: DataFrame) -> DataFrame:
    """Keep gaps whose key could match two lines through a deletion from one or both.

    Deleting any character in a run of identical characters gives the same string as deleting the first, so ``repeat``
    gaps are not needed to match a line with no deletion. Without this rule, two long runs would match at every position.
    """
    can_match = "sum(cut) > 1 OR min(cut) = 0 AND max(cut = 1 AND NOT repeat)"
    shared_keys = work.store(
        gaps.groupBy("key")
        .agg(expr(can_match).alias("meets"))
        .filter("meets")
        .select("key")
    )
    return work.store(gaps.drop("repeat").join(shared_keys.hint("shuffle_hash"), "key"))


def _find_shared_variants(
    work: Workspace, gaps: DataFrame, lines: DataFrame, fan_out: int, *scope: str
) -> DataFrame:
    """Split the shared ``gaps`` of ``lines`` into single variants, matching only within the same ``scope``."""
    while not gaps.filter("first < last").isEmpty():
        wide_gaps = gaps.join(lines, "line_id").withColumn(
            "step", expr(f"int((last - first) DIV {fan_out}) + 1")
        )
        parts = wide_gaps.withColumn(
            "first", explode(sequence("first", "last", "step"))
        )
        parts = parts.withColumn("last", expr("least(first + step - 1, last)"))
        is_repeat = "first > 0 AND substr(line, first, last - first + 1) = substr(line, first + 1, last - first + 1)"
        key = _gap_key(col("size"), col("first"), col("last"), *scope)
        parts = parts.withColumns(
            {"key": key, "repeat": expr(f"cut = 1 AND {is_repeat}")}
        )
        gaps = _filter_shared_gaps(
            work, work.store(parts.select(*gaps.columns, "repeat"))
        )
    return gaps


def _find_single_edit_duplicates(
    work: Workspace, texts: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the first location (``place``) of each distinct line that is one edit away from an earlier line."""
    half_gaps = (
        struct(col(f"key_{cut}_{half}"), lit(cut), *_half_gap_bounds(cut, half))
        for cut, half in _HALVES
    )
    half_gaps = array(*(gap.cast(_GAP_TYPE) for gap in half_gaps))
    gaps = _filter_shared_gaps(
        work,
        distinct_lines.select("line_id", inline(half_gaps), lit(False).alias("repeat")),
    )
    candidates = work.store(
        _fetch_lines(
            texts, distinct_lines.join(gaps.select("line_id").distinct(), "line_id")
        )
    )
    gaps = _find_shared_variants(work, gaps, candidates, GAP_FAN_OUT)

    variants = gaps.join(candidates.select("line_id", "place"), "line_id")
    earliest = work.store(
        variants.groupBy("key").agg(min_by("line_id", "place").alias("other_id"))
    )
    pairs = (
        gaps.join(earliest, "key")
        .filter("line_id != other_id")
        .dropDuplicates(["line_id", "other_id"])
    )
    other_lines = candidates.selectExpr("line_id AS other_id", "line AS other")
    pairs = pairs.join(candidates, "line_id").join(other_lines, "other_id")
    # Compare prefixes and suffixes directly so that computing the edit distance stays cheap at any line length.
    affixes_match = "left(line, first) = left(other, first) AND right(line, size - first) = right(other, size - first)"
    substrings = (
        substr(side, col("first") + 1, F.length(side) - col("size"))
        for side in ("line", "other")
    )
    return (
        pairs.filter(expr(affixes_match) & (levenshtein(*substrings) <= 1))
        .select("place")
        .distinct()
    )


def _find_duplicates_within_edits(
    work: Workspace, texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first location (``place``) of each distinct line within ``max_edits`` edits of an earlier line.

    Each line is first compared only with the earliest line in each of its key groups, which is then dropped from the
    group. One match is enough to remove a line, so a matched line stays in a group only as a candidate for later
    unmatched lines. This resolves clusters of similar lines in one pass. Groups of mostly dissimilar lines are left
    to ``_resolve_small_keys``.

    A key is split further only while two of its gaps are in the same part; ``_build_match_keys`` handles disjoint gaps.
    With two edits, a line is therefore split in one range at a time. With more, its gaps can occupy several ranges
    before all are disjoint, so the comparison is repeated on every iteration to prune those keys.

    Lines closer than the threshold would share a key for every placement of their unused gaps. They also share one
    with the unused gaps placed on a real edit, so a key is kept only if its lines differ inside every gap.
    """
    has_multiple_lines = F.min("line_id") != F.max("line_id")
    all_gaps_differ = expr(
        " AND ".join(
            f"min({name}) != max({name})" for name in _distinguishing_columns(max_edits)
        )
    ).alias("differ")
    segments = distinct_lines.select(
        "line_id", explode(f"segments_{max_edits}").alias("key")
    )
    shared_keys = work.store(
        segments.groupBy("key")
        .agg(has_multiple_lines.alias("meets"))
        .filter("meets")
        .select("key")
    )
    candidate_ids = (
        segments.select("line_id", "key")
        .join(shared_keys, "key", "left_semi")
        .select("line_id")
        .distinct()
    )
    lines = work.store(
        _fetch_lines(texts, distinct_lines.join(candidate_ids, "line_id"))
    )
    shifts = array(
        *(
            lit(list(accumulate(deletions)))
            for deletions in product((0, 1), repeat=max_edits)
        )
    )
    wide_gaps = lines.withColumn("shifts", explode(shifts)).withColumn(
        "size", F.length("line") - array_max("shifts")
    )
    wide_gaps = wide_gaps.filter("size >= 0").withColumns(
        {"firsts": lit([0] * max_edits), "width": col("size") + 1}
    )

    matched = lines.select("line_id", "place").limit(0)
    location_bounds = F.min("place").alias("first_place"), F.max(
        when(isnull("matched"), col("place"))
    ).alias("last_open")
    gaps_disjoint = " AND ".join(
        f"firsts[{n}] - firsts[{n - 1}] >= width" for n in range(1, max_edits)
    )
    is_hot_key = (F.count("*") > _LISTED_ROWS).alias("crowded")
    gaps_by_iteration = []
    while True:
        gaps = work.store(_split_gaps(wide_gaps, max_edits))
        earliest = gaps.groupBy("key").agg(
            min_by("line_id", "place").alias("other_id"), all_gaps_differ, is_hot_key
        )
        remaining = gaps.join(
            work.store(earliest.filter("differ").drop("differ")), "key"
        )
        if not gaps_by_iteration or max_edits > 2:
            later_rows = work.store(remaining.filter("line_id != other_id"))
            matched = matched.union(
                work.store(_find_new_matches(later_rows, matched, lines, max_edits))
            )
            flagged = later_rows.filter("width > 1").join(
                matched.selectExpr("line_id", "true AS matched"), "line_id", "left"
            )
            unresolved_keys = (
                flagged.groupBy("key")
                .agg(all_gaps_differ, *location_bounds)
                .filter("differ AND first_place < last_open")
            )
            remaining = later_rows.join(
                work.store(unresolved_keys.select("key", "last_open")), "key"
            ).filter("place <= last_open")
        remaining = work.store(remaining.select(*gaps.columns, "crowded"))
        if not gaps_by_iteration:
            if remaining.isEmpty():
                return matched.select("place")
            lines = lines.join(remaining.select("line_id"), "line_id", "left_semi")
            lines = work.store(lines.withColumn("signature", _qgram_signature()))
        remaining, matched = _resolve_small_keys(
            work, remaining, matched, lines, max_edits
        )
        gaps_by_iteration.append(remaining)
        remaining = remaining.filter(f"width > 1 AND NOT ({gaps_disjoint})")
        if remaining.isEmpty():
            break
        wide_gaps = remaining.select(
            "line_id", "shifts", "size", "firsts", "width"
        ).join(lines, "line_id")

    gaps = reduce(DataFrame.union, gaps_by_iteration)
    variants = gaps.filter("width = 1").selectExpr(
        "line_id", "place", "key AS offered", "key AS sought"
    )
    match_keys = work.store(
        variants.union(
            _build_match_keys(
                work, gaps.filter(f"width > 1 AND {gaps_disjoint}"), lines, max_edits
            )
        )
    )
    earliest = match_keys.groupBy("offered").agg(
        min_by("line_id", "place"), F.min("place")
    )
    earliest = work.store(earliest.toDF("sought", "other_id", "other_place"))
    pairs = match_keys.join(earliest, "sought").filter("other_place < place")
    return matched.union(
        work.store(_find_new_matches(pairs, matched, lines, max_edits))
    ).select("place")


def _distinguishing_columns(edits: int) -> list[str]:
    """Return the columns in which two rows must differ for their shared key to be needed to match their lines."""
    return ["line_id", *(f"inside_{n}" for n in range(edits))]


def _resolve_small_keys(
    work: Workspace, gaps: DataFrame, matched: DataFrame, lines: DataFrame, edits: int
) -> tuple[DataFrame, DataFrame]:
    """Verify keys with few candidate pairs, and return the unresolved ``gaps`` and the updated ``matched`` lines.

    When many lines are similar, the first pass matches most of them and leaves few pairs for the second.
    Hot keys (``crowded``) and keys that still have too many pairs keep all their rows for further splitting.
    """
    for _ in range(2):
        candidates = work.store(
            _list_candidate_pairs(
                gaps.filter("width > 1 AND NOT crowded"), matched, lines, edits
            )
        )
        matched = matched.union(
            work.store(
                _find_new_matches(
                    candidates.select(inline("pairs")), matched, lines, edits
                )
            )
        )
        gaps = work.store(gaps.join(candidates.filter("complete"), "key", "left_anti"))
        if candidates.filter("NOT complete").isEmpty():
            break
    return gaps, matched


def _list_candidate_pairs(
    gaps: DataFrame, matched: DataFrame, lines: DataFrame, edits: int
) -> DataFrame:
    """Return each ``key`` with the candidate ``pairs`` that pass the signature filter.

    A pair is an unmatched ``line_id`` and an earlier ``other_id``. If a key has too many pairs for its row count, only
    the first ``_PAIRS_PER_ROW`` of each row are returned and ``complete`` is false.
    """
    row = struct(
        "place",
        *_distinguishing_columns(edits),
        "matched",
        array_max("shifts").alias("cuts"),
        "signature.*",
    )
    flagged = lines.join(
        matched.selectExpr("line_id", "true AS matched"), "line_id", "left"
    )
    with_signatures = gaps.join(
        flagged.select("line_id", "signature", "matched"), "line_id"
    ).select("key", row.alias("row"))
    groups = with_signatures.groupBy("key").agg(collect_list("row").alias("unordered"))

    pair_condition = " AND ".join(
        [
            _signature_filter_sql(edits),
            *(f"one.{name} != other.{name}" for name in _distinguishing_columns(edits)),
        ]
    )
    earlier_candidates = (
        f"filter(slice(rows, 1, IF(one.matched, 0, n)), other -> {pair_condition})"
    )
    row_pairs = f"transform({earlier_candidates}, other -> struct(one.line_id AS line_id, other.line_id AS other_id))"
    bindings = {
        "rows": "sort_array(unordered)",
        "by_row": f"transform(rows, (one, n) -> {row_pairs})",
        "few": f"size(flatten(by_row)) <= {_PAIRS_PER_ROW} * size(rows)",
    }
    truncated_pairs = f"transform(by_row, each -> slice(each, 1, {_PAIRS_PER_ROW}))"
    pairs_sql = (
        f"struct(few AS complete, flatten(IF(few, by_row, {truncated_pairs})) AS pairs)"
    )
    for name, value in reversed(bindings.items()):
        pairs_sql = let(name, value, pairs_sql)
    return groups.selectExpr("key", f"inline(array({pairs_sql}))")


def _qgram_signature() -> Column:
    """Build a 64-bit signature ``grams_q`` per size q. Each bit is the parity of the line's q-grams hashed to it."""

    def parity_bits_sql(q: int) -> str:
        gram = ", ".join(f"get(chars, n + {offset})" for offset in range(q))
        flipped_bits = f"bits ^ shiftleft(1L, hash({gram}) & 63)"
        return f"aggregate(sequence({1 - q}, size(chars) - 1), 0L, (bits, n) -> {flipped_bits}) AS grams_{q}"

    char_hashes = "transform(split(line, ''), each -> hash(each))"
    return expr(
        let(
            "chars",
            char_hashes,
            f"struct({', '.join(map(parity_bits_sql, _GRAM_SIZES))})",
        )
    )


def _signature_filter_sql(edits: int) -> str:
    """Build a predicate that holds if ``one`` and ``other`` are equal after ``cuts`` deletions at ``edits`` positions.

    Their q-grams then differ only at those positions (Ukkonen, 1992). At each, a line has at most q - 1 q-grams that
    the other lacks, plus one if a character is deleted there. Each such q-gram flips one bit of the signature.
    """
    hamming_distance = "bit_count(one.grams_{0} ^ other.grams_{0})"
    return " AND ".join(
        f"{hamming_distance.format(q)} <= one.cuts + other.cuts + {2 * (q - 1) * edits}"
        for q in _GRAM_SIZES
    )


def _find_new_matches(
    pairs: DataFrame, matched: DataFrame, lines: DataFrame, edits: int
) -> DataFrame:
    """Return ``line_id`` and ``place`` of previously unmatched lines within ``edits`` edits of a paired ``other_id``."""
    pairs = (
        pairs.select("line_id", "other_id")
        .distinct()
        .join(matched, "line_id", "left_anti")
    )
    pairs = pairs.join(lines, "line_id").join(
        lines.selectExpr("line_id AS other_id", "line AS other"), "other_id"
    )
    return (
        pairs.filter(_is_within_edit_distance(edits))
        .select("line_id", "place")
        .distinct()
    )


def _build_match_keys(
    work: Workspace, gaps: DataFrame, lines: DataFrame, count: int
) -> DataFrame:
    """Return ``line_id``, ``place`` and the join keys ``offered`` and ``sought`` for rows with ``count`` disjoint gaps.

    Two lines sharing a gap key match if their substrings are one edit apart in every gap, in which case each has an
    ``offered`` hash equal to a ``sought`` hash of the other. This is a single-edit join on the *distinct* substrings of
    each gap: a substring shared by a whole cluster is split only once, and a row is dropped if any of its substrings
    has no neighbour.
    """
    substring_ids = [xxhash64("key", lit(n), f"inside_{n}") for n in range(count)]
    substrings = []
    for n in range(count):
        prior_deletions = col("shifts")[n - 1] if n else lit(0)
        cut = col("shifts")[n] - prior_deletions
        text = substr(
            "line", col("firsts")[n] + prior_deletions + 1, col("width") - 1 + cut
        )
        fields = {
            "line_id": substring_ids[n],
            "scope": xxhash64("key", lit(n)),
            "cut": cut,
            "line": text,
        }
        substrings.append(
            struct(*(value.alias(name) for name, value in fields.items()))
        )
    substrings = gaps.join(lines.drop("place"), "line_id").select(
        inline(array(*substrings))
    )
    edit_keys = _build_single_edit_keys(
        work,
        work.store(
            substrings.groupBy(*substrings.columns).agg(F.count("*").alias("uses"))
        ),
    )

    rows = gaps.select(
        "line_id",
        "place",
        *(
            substring_id.alias(f"id_{n}")
            for n, substring_id in enumerate(substring_ids)
        ),
    )
    for n in range(count):
        rows = rows.join(edit_keys.toDF(f"id_{n}", f"tie_{n}", f"side_{n}"), f"id_{n}")

    def build_match_key(sign: int) -> Column:
        return xxhash64(
            *(
                part
                for n in range(count)
                for part in (f"tie_{n}", sign * col(f"side_{n}"))
            )
        )

    return rows.select(
        "line_id",
        "place",
        build_match_key(1).alias("offered"),
        build_match_key(-1).alias("sought"),
    )


def _build_single_edit_keys(work: Workspace, substrings: DataFrame) -> DataFrame:
    """Return ``line_id``, the join key ``tie`` and its ``side`` for matching substrings that are one edit apart.

    Within a ``scope``, such substrings share a ``tie`` whose ``side`` values sum to 0.

    Shared variants would work as join keys, but a template shares one with each of its misspellings and would fan them
    all out to every line that ``uses`` it. Instead, the substring with the highest load for each variant becomes its
    hub. A hub has a single join key for all its neighbours, and only the other substrings join on the variant.
    """
    cut = col("cut")
    with_length = substrings.withColumn("length", F.length("line"))
    half_gaps = (
        struct(
            _gap_key(*_half_gap_bounds(cut, half), "scope"),
            cut,
            *_half_gap_bounds(cut, half),
        ).cast(_GAP_TYPE)
        for half in (0, 1)
    )
    gaps = with_length.select(
        "line_id",
        "scope",
        "uses",
        inline(array(*half_gaps)),
        lit(False).alias("repeat"),
    )
    variants = _find_shared_variants(
        work,
        _filter_shared_gaps(work, gaps),
        substrings.select("line_id", "line"),
        _INSIDE_FAN_OUT,
        "scope",
    )

    with_load = variants.withColumn(
        "load", F.sum("uses").over(Window.partitionBy("line_id"))
    )
    hubs = work.store(
        with_load.groupBy("key").agg(
            max_by("line_id", struct("load", "line_id")).alias("hub")
        )
    )
    hub_keys = "array(struct(hub AS tie, -1 AS side))"
    non_hub_keys = "array(struct(hub AS tie, 1 AS side), struct(key AS tie, 0 AS side))"
    edit_keys = variants.join(hubs, "key").selectExpr(
        "line_id", f"inline(IF(line_id = hub, {hub_keys}, {non_hub_keys}))"
    )
    return work.store(edit_keys.distinct())


def _is_within_edit_distance(edits: int) -> Column:
    """Check whether ``line`` and ``other`` are within ``edits`` edits. Requires a threshold of two or more.

    Spark's ``levenshtein`` is slow on long lines even with a threshold, so the common prefix and suffix are stripped
    first. Both ends of the remainder then need an edit, so one of the ``edits - 1`` segments between them must occur
    unchanged in the other remainder.
    """

    def common_bytes_sql(affix_template: str) -> str:
        next_length = "(known + shiftleft(1, bit))"
        affixes_match = " = ".join(
            affix_template.format(f"binary({side})", next_length)
            for side in ("line", "other")
        )
        step = f"IF({next_length} <= most AND {affixes_match}, {next_length}, known)"
        return f"aggregate(sequence(int(log2(most + 1)), 0, -1), 0, (known, bit) -> {step})"

    # Slicing bytes avoids scanning the text. A code point split by a slice boundary counts as part of the remainder.
    prefix_bytes = common_bytes_sql("substr({}, 1, {})")
    suffix_bytes = common_bytes_sql("substr({}, -{})")
    chars_before_suffix = (
        f"length(string(substr(binary(line), 1, octet_length(line) - {suffix_bytes})))"
    )
    bindings = {
        "most": "least(octet_length(line), octet_length(other))",
        "head": f"length(string(substr(binary(line || ' '), 1, {prefix_bytes} + 1))) - 1",
        "tail": f"least(length(line) - {chars_before_suffix}, length(line) - head, length(other) - head)",
        **{
            f"{side}_rest": f"substr({side}, head + 1, length({side}) - head - tail)"
            for side in ("line", "other")
        },
        "piece": f"int(greatest(length(line_rest) - 2, 0) DIV {edits - 1})",
    }
    has_shared_segment = f"exists(sequence(0, {edits - 2}), n -> contains(other_rest, substr(line_rest, 2 + n * piece, piece)))"
    predicate = (
        f"{has_shared_segment} AND levenshtein(line_rest, other_rest, {edits}) >= 0"
    )
    for name, value in reversed(bindings.items()):
        predicate = let(name, value, predicate)
    return expr(predicate)


def _split_gaps(wide: DataFrame, count: int) -> DataFrame:
    """Split each of a row's ``count`` gaps into ``count + 1`` parts and emit a ``key`` per ascending combination.

    Each gap spans ``width`` positions from its entry in ``firsts``; ``shifts`` holds the cumulative deletion counts.
    ``inside_n`` is a hash of the substring that the key excludes at gap n. Gaps in the same part share this hash.
    """
    parts = wide.withColumn("step", expr(f"int((width + {count}) DIV {count + 1})"))
    gap_starts = [col(f"first_{n}") for n in range(count)]
    ascending_choices = lit(
        [
            list(choice)
            for choice in combinations_with_replacement(range(count + 1), count)
        ]
    )
    all_choices = lit(
        [list(choice) for choice in product(range(count + 1), repeat=count)]
    )
    same_start = col("firsts")[0] == col("firsts")[count - 1]
    parts = parts.withColumn(
        "choice", explode(when(same_start, ascending_choices).otherwise(all_choices))
    )
    for n in range(count):
        parts = parts.withColumn(
            f"first_{n}", expr(f"firsts[{n}] + choice[{n}] * step")
        )
        parts = parts.filter(
            f"first_{n} BETWEEN first_{max(n - 1, 0)} AND least(firsts[{n}] + width - 1, size)"
        )
    surrounding_text = [left("line", gap_starts[0])]
    for n, (first, next_start) in enumerate(
        zip(gap_starts, [*gap_starts[1:], col("size")])
    ):
        last = first + col("step") - 1
        surrounding_text.append(
            substr("line", last + col("shifts")[n] + 1, next_start - last)
        )
    updates = {
        "key": xxhash64("size", *gap_starts, *surrounding_text),
        "firsts": array(*gap_starts),
        "width": col("step"),
    }

    def count_deletions_before(position: Column) -> Column:
        return greatest(
            lit(0),
            *(
                when(first < position, col("shifts")[n])
                for n, first in enumerate(gap_starts)
            ),
        )

    for n, first in enumerate(gap_starts):
        start = first + count_deletions_before(first)
        end = first + col("step") - 1 + count_deletions_before(first + 1)
        updates[f"inside_{n}"] = xxhash64(substr("line", start + 1, end - start))
    return parts.withColumns(updates).select(
        "line_id", "place", "shifts", "size", *updates
    )


def _fetch_lines(texts: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Return ``line_id``, ``place`` and ``line`` for ``line_refs``, looking up ``line`` in ``texts`` if it is absent."""
    if "line" in line_refs.columns:
        return line_refs.select("line_id", "place", "line")
    refs_by_doc = line_refs.groupBy(_doc_key_from_location()).agg(
        collect_list(struct("line_id", "place")).alias("wanted")
    )
    joined = texts.join(refs_by_doc.hint("shuffle_hash"), "doc").select(
        split("text", "\n").alias("lines"), "wanted"
    )
    lines = joined.select("lines", inline("wanted")).selectExpr(
        "line_id", "place", "lines[place.number] AS line"
    )
    return lines.dropDuplicates(["line_id"])
