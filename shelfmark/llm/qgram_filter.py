"""Find approximate matches of many patterns in a batch of texts (based on Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a match of an m-character pattern with at most k edits preserves at least m - q + 1 - k * q of
its q-grams, which lie on at most k + 1 adjacent diagonals. Counting hits in overlapping diagonal bands therefore gives
no false negatives, and only the few bands that reach this threshold are aligned.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm import batches

MAX_HITS_AT_ONCE = 1 << 20
MAX_CELLS_PER_BATCH = 1 << 21

_SPACE = np.uint32(ord(" "))
_NO_CHARACTER = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EDIT_COST = 1 << 32
# Penalty per edit in local alignment, where each character scores one point.
_LOCAL_PENALTY = 3


class NormalizedTexts(NamedTuple):
    """Concatenated normalised texts: code points, their offsets in the concatenated originals, and text boundaries."""

    codes: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    original_starts: np.ndarray


class Matches(NamedTuple):
    """Matches as parallel arrays. ``start`` and ``end`` (exclusive) are code point offsets in the original text."""

    text: np.ndarray
    pattern: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Bands(NamedTuple):
    """Spans ``codes[start : start + length]`` to align with a ``text`` on ``width`` diagonals from ``diagonal``."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    diagonal: np.ndarray
    width: np.ndarray


def normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps the rest to a space.

    Code points from U+10000 upwards are left unchanged.
    """
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        ord(char.lower()[0] if char.isalnum() else " ")
        for char in map(chr, range(0x10000))
    ]
    return table


def fold(texts: pa.Array, table: np.ndarray) -> NormalizedTexts:
    """Lowercase ``texts`` and collapse each run of non-alphanumeric characters into a single space."""
    content = batches.utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    codes = table[np.frombuffer(content, np.uint32)]
    offsets = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))
    follows_word = np.append(False, is_word := codes != _SPACE)
    follows_word[offsets] = False
    original_idx = np.flatnonzero(is_word | follows_word[:-1])
    return NormalizedTexts(
        codes[original_idx],
        original_idx,
        np.searchsorted(original_idx, offsets),
        offsets[:-1],
    )


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


class PatternIndex:
    """A q-gram index over the patterns ``codes[start : start + length]``, each allowing up to ``budgets`` edits.

    Edit budgets must leave at least one q-gram intact in every pattern. Hash collisions only add extra hits.
    """

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        q: int,
    ):
        self._codes = codes
        self._starts = starts
        self._lengths = lengths
        self._budgets = budgets
        self._q = q
        self._least_hits = lengths - q + 1 - budgets * q
        positions = batches.concat_ranges(starts, lengths - q + 1)
        pattern_ids = np.repeat(np.arange(len(starts)), lengths - q + 1)
        hashes = _gram_hashes(codes, q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._patterns = pattern_ids[order]
        self._offsets = (positions - starts[pattern_ids])[order]
        slot_bits = min(len(hashes).bit_length() + 2, 24)
        self._shift = np.uint32(32 - slot_bits)
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        self._slot_starts = np.append(0, np.cumsum(slot_sizes)).astype(np.int32)
        self._occupied = slot_sizes > 0

    def search(self, texts: NormalizedTexts) -> Matches:
        """Return the best alignment within the edit budget for each candidate band. A match may appear twice."""
        return self._whole_matches(texts, self._hits(texts))

    def _whole_matches(self, texts: NormalizedTexts, hits: Iterable[tuple]) -> Matches:
        text, pattern, diagonal = self._retained_bands(texts, hits)
        bands = Bands(
            text,
            self._starts[pattern],
            self._lengths[pattern],
            diagonal,
            2 * (self._budgets[pattern] + 1),
        )
        alignments = align(self._codes, texts, bands)
        is_match = alignments[0] <= self._budgets[pattern]
        return to_original_matches(
            texts, text[is_match], pattern[is_match], *alignments[:, is_match]
        )

    def _hits(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield q-gram hits as (text, position, index entry) arrays, in batches of bounded size."""
        hashes = _gram_hashes(texts.codes, self._q)
        positions = np.flatnonzero(self._occupied[slots := hashes >> self._shift])
        text_ids = np.repeat(
            np.arange(len(texts.bounds) - 1),
            np.diff(np.searchsorted(positions, texts.bounds)),
        )
        slot_starts = self._slot_starts[slots[positions]]
        slot_sizes = self._slot_starts[slots[positions] + 1] - slot_starts
        for chunk in batches.slices_by_weight(slot_sizes, MAX_HITS_AT_ONCE):
            entries = batches.concat_ranges(slot_starts[chunk], slot_sizes[chunk])
            probes = np.repeat(np.arange(chunk.start, chunk.stop), slot_sizes[chunk])
            hit_idx = np.flatnonzero(self._hashes[entries] == hashes[positions[probes]])
            yield text_ids[probes[hit_idx]], positions[probes[hit_idx]], entries[
                hit_idx
            ]

    def _retained_bands(
        self, texts: NormalizedTexts, shared: Iterable[tuple]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, pattern and first diagonal of each band that reaches the hit threshold.

        A band covers two bins of k + 1 diagonals.
        """
        margin = int(self._lengths.max(initial=0)) + 1
        num_patterns = max(len(self._starts), 1)
        num_bins = len(texts.codes) + margin + 1
        partial_counts = [np.empty((2, 0), np.int64)]
        for text, position, entry in shared:
            pattern = self._patterns[entry]
            diagonal = position - texts.bounds[text] - self._offsets[entry]
            bin_key = (
                (text * num_patterns + pattern) * num_bins
                + margin
                + diagonal // (self._budgets[pattern] + 1)
            )
            partial_counts.append(np.stack(np.unique(bin_key, return_counts=True)))
        bin_keys, hit_counts = np.concatenate(partial_counts, axis=1)
        order = np.argsort(bin_keys, kind="stable")
        group_starts = batches.run_starts(bin_keys[order])
        bin_keys = bin_keys[order[group_starts]]
        hit_counts = np.add.reduceat(hit_counts[order], group_starts)

        min_hits = self._least_hits[bin_keys // num_bins % num_patterns]
        is_adjacent = np.diff(bin_keys) == 1
        sum_with_next = hit_counts.copy()
        sum_with_prev = hit_counts.copy()
        sum_with_next[:-1] += hit_counts[1:] * is_adjacent
        sum_with_prev[1:] += hit_counts[:-1] * is_adjacent
        pair_key, first_bin = np.divmod(
            np.union1d(
                bin_keys[sum_with_next >= min_hits],
                bin_keys[sum_with_prev >= min_hits] - 1,
            ),
            num_bins,
        )
        text, pattern = np.divmod(pair_key, num_patterns)
        return (
            text,
            pattern,
            texts.bounds[text] + (first_bin - margin) * (self._budgets[pattern] + 1),
        )


def to_original_matches(
    texts: NormalizedTexts,
    text: np.ndarray,
    pattern: np.ndarray,
    edits: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> Matches:
    """Convert alignments in the normalised texts to matches with offsets in the original texts."""
    first = np.maximum(start, texts.bounds[text])
    last = np.minimum(end, texts.bounds[text + 1]) - 1
    text_start = texts.original_starts[text]
    return Matches(
        text,
        pattern,
        edits,
        texts.origins[first] - text_start,
        texts.origins[last] + 1 - text_start,
    )


def align(codes: np.ndarray, texts: NormalizedTexts, bands: Bands) -> np.ndarray:
    """Return the edit distance, start and end of each span's best alignment within its band.

    The dynamic programming (DP) table is computed row by row for many bands at once. Each cell packs its cost into
    the high bits and its path's starting diagonal into the low bits.
    """
    result = np.empty((3, len(bands.text)), np.int64)
    for indices, group in _group_by_length(bands):
        band_penalty = _out_of_band_costs(group)
        cells = np.arange(band_penalty.shape[1]) + band_penalty
        for mismatches in _mismatches(codes, texts, group):
            _advance_dp_row(
                cells[: len(mismatches)], mismatches, band_penalty, _EDIT_COST
            )
        edits, start_offset = np.divmod(cells.min(axis=1), _EDIT_COST)
        result[:, indices] = (
            edits,
            group.diagonal + start_offset,
            group.diagonal + group.length + cells.argmin(axis=1),
        )
    return result


def banded_edit_distances(
    codes: np.ndarray, texts: NormalizedTexts, bands: Bands
) -> np.ndarray:
    """Compute only the edit distances, for bands of equal width.

    This is much faster than ``align`` because the cells use a small dtype and are laid out by diagonal.
    """
    distances = np.empty(len(bands.text), np.int64)
    for indices, group in _group_by_length(bands):
        cells = np.zeros(
            (group.width[0], len(indices)), np.min_scalar_type(group.length[0] + 1)
        )
        for mismatches in _mismatches(codes, texts, group):
            active = cells[:, : len(mismatches)]
            deletion_costs = active[1:] + 1
            active += mismatches.T
            np.minimum(active[:-1], deletion_costs, out=active[:-1])
            for prev_diagonal, diagonal in pairwise(active):
                np.minimum(diagonal, prev_diagonal + 1, out=diagonal)
        distances[indices] = cells.min(axis=0)
    return distances


def trim_bands(codes: np.ndarray, texts: NormalizedTexts, bands: Bands) -> Bands:
    """Trim each span to its best local alignment. A DP cell's low bits hold its path's starting row."""
    trim_start, trim_end = np.empty((2, len(bands.text)), np.int64)
    for indices, group in _group_by_length(bands):
        band_penalty = _out_of_band_costs(group)
        cells, (best_costs, best_ends) = band_penalty.copy(), np.zeros(
            (2, len(indices)), np.int64
        )
        for row, mismatches in enumerate(_mismatches(codes, texts, group)):
            active = cells[: len(mismatches)]
            np.minimum(active, band_penalty[: len(active)] + row, out=active)
            active -= _EDIT_COST
            _advance_dp_row(
                active, mismatches, band_penalty, _LOCAL_PENALTY * _EDIT_COST
            )
            improved = np.flatnonzero(
                (row_min := active.min(axis=1)) < best_costs[: len(active)]
            )
            best_costs[improved], best_ends[improved] = row_min[improved], row + 1
        trim_start[indices], trim_end[indices] = best_costs % _EDIT_COST, best_ends
    return bands._replace(
        start=bands.start + trim_start,
        length=trim_end - trim_start,
        diagonal=bands.diagonal + trim_start,
    )


def _group_by_length(bands: Bands) -> Iterator[tuple[np.ndarray, Bands]]:
    """Yield (indices into ``bands``, group) for similar-length bands to align together, longest span first."""
    order = np.argsort(-bands.length, kind="stable")
    lengths = bands.length[order]
    for group in np.split(
        np.arange(len(order)), batches.run_starts(np.frexp(lengths)[1] // 2)[1:]
    ):
        for chunk in batches.slices_by_weight(lengths[group], MAX_CELLS_PER_BATCH // 4):
            indices = order[group[chunk]]
            yield indices, Bands(*(field[indices] for field in bands))


def _out_of_band_costs(bands: Bands) -> np.ndarray:
    """Return zero for each band's own diagonals and a prohibitive cost for those padding it to the widest band."""
    return (np.arange(bands.width.max()) >= bands.width[:, None]) * (1 << 62)


def _mismatches(
    codes: np.ndarray, texts: NormalizedTexts, bands: Bands
) -> Iterator[np.ndarray]:
    """For each DP row, yield a mask of the diagonals where text and span differ, omitting spans that have ended."""
    max_length = int(bands.length[0])
    max_width = int(bands.width.max())
    positions = bands.diagonal + np.arange(max_length + max_width)[:, None]
    text_codes = texts.codes.take(positions, mode="clip")
    text_codes[
        (positions < texts.bounds[bands.text])
        | (positions >= texts.bounds[bands.text + 1])
    ] = _NO_CHARACTER
    pattern_codes = codes.take(
        bands.start + np.arange(max_length)[:, None], mode="clip"
    )
    for row, num_active in enumerate(
        np.searchsorted(-bands.length, -np.arange(max_length)).tolist()
    ):
        yield (
            text_codes[row : row + max_width, :num_active]
            != pattern_codes[row, :num_active]
        ).T


def _advance_dp_row(
    cells: np.ndarray, mismatches: np.ndarray, band_penalty: np.ndarray, edit_cost: int
) -> None:
    """Advance ``cells`` to the next DP row in place, adding ``edit_cost`` per edit."""
    insertion_costs = np.arange(cells.shape[1]) * edit_cost
    best_costs = cells + mismatches * edit_cost
    np.minimum(best_costs[:, :-1], cells[:, 1:] + edit_cost, out=best_costs[:, :-1])
    cells[:] = (
        np.minimum.accumulate(best_costs - insertion_costs, axis=1) + insertion_costs
    )
    np.copyto(cells, band_penalty[: len(cells)], where=band_penalty[: len(cells)] > 0)
