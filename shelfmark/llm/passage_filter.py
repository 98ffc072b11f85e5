"""Find approximate matches of passages at any offset in a pattern, reusing the full pattern's q-gram index.

The q-gram lemma applies to each passage independently, so hits are counted in a sliding window along each diagonal
band. A passage is aligned only where its window reaches the hit threshold, which gives no false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfmark.llm import batches
from shelfmark.llm.qgram_filter import (
    Bands,
    NormalizedTexts,
    Matches,
    PatternIndex,
    align,
    banded_edit_distances,
    to_original_matches,
    trim_bands,
)

MAX_PASSAGES_AT_ONCE = 1 << 18


class Spans(NamedTuple):
    """Spans ``codes[start : start + length]``, sorted by start, with the maximum edits allowed for each."""

    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray


class PassageIndex(PatternIndex):
    """A q-gram index over disjoint ``patterns`` and the ``passages`` within them.

    Edit budgets must leave at least one q-gram intact in every pattern and passage.
    """

    def __init__(self, codes: np.ndarray, patterns: Spans, passages: Spans, q: int):
        super().__init__(codes, *patterns, q)
        self._passages = passages
        self._last_grams = passages.starts + passages.lengths - q
        self._needed = passages.lengths - q + 1 - passages.budgets * q
        self._bin = int(passages.budgets.max(initial=0)) + 1
        self._reach = int(passages.lengths.max(initial=q)) - q
        self._stride = len(codes) + self._reach + 1
        # For each q-gram, the lowest hit threshold of any passage containing it, or zero if there is none.
        self._fewest = np.zeros(size := len(codes) + 1, np.int32)
        for min_hits in np.unique(self._needed)[::-1]:
            mask = self._needed == min_hits
            start_counts = np.bincount(passages.starts[mask], minlength=size)
            self._fewest[
                np.cumsum(
                    start_counts
                    - np.bincount(self._last_grams[mask] + 1, minlength=size)
                )
                > 0
            ] = min_hits

    def search(self, texts: NormalizedTexts) -> Matches:
        """Return full-pattern matches, plus passage matches for patterns that a text does not contain in full.

        Overlapping passage matches are merged.
        """
        runs = [np.empty((3, 0), np.int64)]

        def iter_hits_and_collect_runs() -> Iterator[tuple]:
            hit_buffer = np.empty((3, 0), np.int64)
            for hit_batch in self._hits(texts):
                hit_buffer = np.concatenate([hit_buffer, np.stack(hit_batch)], axis=1)
                runs.extend(self._retained_runs(texts, *hit_buffer))
                # Keep the trailing hits, since a window may extend into the next batch.
                hit_buffer = hit_buffer[
                    :,
                    hit_buffer[1]
                    >= hit_buffer[1].max(initial=0) - self._reach - self._bin,
                ]
                yield hit_batch

        full_matches = self._whole_matches(texts, iter_hits_and_collect_runs())
        band, first_passage, size = np.concatenate(runs, axis=1)
        pair_keys = band // self._bins(texts) * len(self._starts) + self._pattern_at(
            self._passages.starts[first_passage]
        )
        unmatched = ~np.isin(
            pair_keys, full_matches.text * len(self._starts) + full_matches.pattern
        )
        trimmed = trim_bands(
            self._codes,
            texts,
            self._verified(
                texts, band[unmatched], first_passage[unmatched], size[unmatched]
            ),
        )
        partial_matches = to_original_matches(
            texts,
            trimmed.text,
            self._pattern_at(trimmed.start),
            *align(self._codes, texts, trimmed),
        )
        return Matches(*map(np.concatenate, zip(full_matches, partial_matches)))

    def _pattern_at(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, place, "right") - 1

    def _bins(self, texts: NormalizedTexts) -> int:
        """Return the number of band ids reserved per text."""
        return (len(texts.codes) + len(self._codes)) // self._bin + 2

    def _bands(
        self,
        texts: NormalizedTexts,
        band: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
    ) -> Bands:
        text, bin_idx = np.divmod(band, self._bins(texts))
        diagonal = (
            texts.bounds[text] + start + (bin_idx - 1) * self._bin - len(self._codes)
        )
        return Bands(text, start, length, diagonal, np.full(len(band), 2 * self._bin))

    def _retained_runs(
        self,
        texts: NormalizedTexts,
        text: np.ndarray,
        position: np.ndarray,
        entry: np.ndarray,
    ) -> Iterator:
        """Yield the band, first passage and size of each candidate run.

        A run is a sequence of consecutive passages of one pattern that reach their hit thresholds in the same band.
        """
        offset = self._starts[self._patterns[entry]] + self._offsets[entry]
        band = (
            text * self._bins(texts)
            + (position - texts.bounds[text] - offset + len(self._codes)) // self._bin
        )
        keys = (band * self._stride + offset)[self._fewest[offset] > 0]
        keys = np.sort(np.concatenate([keys, keys + self._stride]))
        band, offset = np.divmod(keys, self._stride)
        padded_keys = np.append(keys, np.full(self._reach + 1, np.iinfo(np.int64).max))
        window_starts = np.flatnonzero(
            padded_keys[np.arange(len(keys)) + self._fewest[offset] - 1]
            <= keys + self._reach
        )

        # A hit is the first hit of the passages that start after the previous hit.
        gaps = np.minimum(
            np.diff(keys, prepend=-self._stride)[window_starts], self._reach + 1
        )
        low, high = np.searchsorted(
            self._passages.starts,
            [offset[window_starts] - gaps, offset[window_starts]],
            "right",
        )
        for chunk in batches.slices_by_weight(
            sizes := high - low, MAX_PASSAGES_AT_ONCE
        ):
            passage = batches.concat_ranges(low[chunk], sizes[chunk])
            hit = np.repeat(window_starts[chunk], sizes[chunk])
            is_candidate = (
                padded_keys[hit + self._needed[passage] - 1]
                <= band[hit] * self._stride + self._last_grams[passage]
            )
            band_ids = band[hit[is_candidate]]
            passage = passage[is_candidate]
            run_keys = np.stack(
                [
                    band_ids,
                    self._pattern_at(self._passages.starts[passage]),
                    passage - np.arange(len(band_ids)),
                ]
            )
            run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1).any(axis=0))
            yield np.stack(
                [
                    band_ids[run_starts],
                    passage[run_starts],
                    np.diff(run_starts, append=len(band_ids)),
                ]
            )

    def _verified(
        self,
        texts: NormalizedTexts,
        band: np.ndarray,
        first_passage: np.ndarray,
        size: np.ndarray,
    ) -> Bands:
        """Return the merged spans of the candidate passages that align within their edit budgets."""
        spans = [np.empty((3, 0), np.int64)]
        for chunk in batches.slices_by_weight(size, MAX_PASSAGES_AT_ONCE):
            passage, band_ids = batches.concat_ranges(
                first_passage[chunk], size[chunk]
            ), np.repeat(band[chunk], size[chunk])
            start, length, max_edits = (field[passage] for field in self._passages)
            is_match = (
                banded_edit_distances(
                    self._codes, texts, self._bands(texts, band_ids, start, length)
                )
                <= max_edits
            )
            spans.append(
                self._joined(band_ids[is_match], start[is_match], length[is_match])
            )
        return self._bands(texts, *self._joined(*np.concatenate(spans, axis=1)))

    def _joined(
        self, band: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Merge overlapping spans within each band, and return the band, start and length of each merged span."""
        order = np.argsort(start_keys := band * self._stride + start)
        start_keys, end_keys = start_keys[order], np.maximum.accumulate(
            (start_keys + length)[order]
        )
        first_idx = np.flatnonzero(start_keys >= np.append(0, end_keys)[:-1])
        return np.stack(
            [
                *np.divmod(start_keys[first_idx], self._stride),
                np.maximum.reduceat(end_keys, first_idx) - start_keys[first_idx],
            ]
        )
