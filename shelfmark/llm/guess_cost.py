"""Estimate how many guesses an attacker who knows common password patterns needs for a value (after Wheeler, 2016).

Costs are log10 of the guess count, so the costs of consecutive segments are additive.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, product
from typing import NamedTuple

# Widely used passwords and placeholders, roughly from the most to the least common.
COMMON_WORDS = (
    "password 123456 qwerty admin 123 1234 abc secret test example changeme default none null true false token key "
    "your my the here pass user root guest login welcome letmein master dummy sample demo placeholder redacted "
    "hidden required todo string value api access private hello iloveyou monkey dragon football baseball sunshine "
    "princess shadow summer winter spring autumn"
).split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}

# Map common leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = str.maketrans("013457@$", "oieastas")

_YEAR_GUESSES = 200
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = {re.compile(f"(?=({_YEAR}))"): _YEAR_GUESSES} | {
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): 3 * 366 * _YEAR_GUESSES
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
}

# The attacker must also guess the pattern type of every segment after the first.
_SEGMENT_PENALTY = math.log10(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def character_cost(character: str) -> float:
    """Return the cost of brute-forcing one character within its character class."""
    charsets = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation + " ",
    )
    return math.log10(
        next((len(charset) for charset in charsets if character in charset), 100)
    )


def spelling_variants(value: str) -> list[str]:
    """Return the forms used for dictionary lookup: lowercased and, if different, with leetspeak decoded."""
    lower = "".join(character.lower()[0] for character in value)
    return list(dict.fromkeys([lower, lower.translate(_LEET_TRANSLATION)]))


class GuessCostEstimator:
    """Models an attacker who tries ``COMMON_WORDS``, then the lowercase words in ``ranks`` (rank 1 is most likely)."""

    def __init__(self, ranks: Mapping[str, int] | None = None):
        self._ranks = {
            word: len(COMMON_WORDS) + rank for word, rank in (ranks or {}).items()
        }
        self._ranks |= {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
        self._word_lengths = set(map(len, self._ranks))
        self._unit_costs = {}

    def segment(self, value: str) -> tuple[float, list[Segment]]:
        """Return the cost and segments of the cheapest split of ``value`` into pattern and brute-force segments.

        Patterns can have any length and position. A repeat takes the guesses of its shortest unit times the repeat
        count. Runtime is nearly linear in the value's length, and at worst quadratic in the length of a repeated unit.
        """
        matches_by_end = defaultdict(list)
        repeats_by_end = defaultdict(list)
        for match in chain(self._words(value), _find_dates(value)):
            matches_by_end[match.end].append(match)
        for start, stop, period in _find_periodic_runs(value):
            starts_by_phase = defaultdict(_StartCandidates)
            for end in range(start + 2 * period, stop + 1):
                repeats_by_end[end].append((period, starts_by_phase[end % period]))

        prefix_costs = [-_SEGMENT_PENALTY]
        last_segments = [Segment("", 0, 0, 0)]
        brute_force = Segment("brute", 0, 0, 0.0)
        walks = _find_keyboard_walks(value, prefix_costs)
        for end, character in enumerate(value, 1):
            if (
                prefix_costs[end - 1]
                < prefix_costs[brute_force.start] + brute_force.cost
            ):
                brute_force = Segment("brute", end - 1, end - 1, 0.0)
            brute_force = brute_force._replace(
                end=end, cost=brute_force.cost + character_cost(character)
            )
            candidates = [brute_force, *matches_by_end.pop(end, ()), *next(walks)]
            for period, start_candidates in repeats_by_end.pop(end, ()):
                start = start_candidates.cheapest(
                    end - 2 * period, prefix_costs[end - 2 * period], end
                )
                cost = self._unit_cost(value[end - period : end]) + math.log10(
                    (end - start) / period
                )
                candidates.append(Segment("repeat", start, end, cost))
            last_segments.append(
                min(
                    candidates,
                    key=lambda segment: prefix_costs[segment.start] + segment.cost,
                )
            )
            prefix_costs.append(
                prefix_costs[last_segments[end].start]
                + _SEGMENT_PENALTY
                + last_segments[end].cost
            )
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = last_segments[end].start
        return max(prefix_costs[-1], 0.0), segments[::-1]

    def _unit_cost(self, unit: str) -> float:
        if unit not in self._unit_costs:
            self._unit_costs[unit] = self.segment(unit)[0]
        return self._unit_costs[unit]

    def _words(self, value: str) -> Iterator[Segment]:
        lower, *_ = spellings = spelling_variants(value)
        for spelling, length in product(spellings, self._word_lengths):
            for start, end in enumerate(range(length, len(value) + 1)):
                if (word := spelling[start:end]) in self._ranks:
                    original = value[start:end]
                    case_bits = (
                        1
                        if original.istitle() or original.isupper()
                        else sum(map(str.isupper, original))
                    )
                    variant_bits = case_bits + sum(
                        map(str.__ne__, word, lower[start:end])
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log10(self._ranks[word] * 2**variant_bits),
                    )


class _StartCandidates:
    """Candidate start positions for a pattern match that is still being extended.

    Each candidate costs a fixed ``base_cost`` plus the log of the match length. Because the log is concave, a later
    start that is not cheaper now never will be, so most candidates can be pruned.
    """

    def __init__(self):
        self._kept: list[tuple[int, float]] = []

    def cheapest(self, new_start: int, base_cost: float, end: int) -> int:
        """Add ``new_start`` as a candidate and return the cheapest start for a match ending at ``end``."""
        candidates = [
            *(c for c in self._kept if c[1] < base_cost),
            (new_start, base_cost),
        ]
        min_cost = math.inf
        self._kept = []
        for start, fixed_cost in candidates:
            if (cost := fixed_cost + math.log10(end - start)) < min_cost:
                self._kept.append((start, fixed_cost))
                min_cost = cost
        return self._kept[-1][0]


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERNS.items():
        yield from (
            Segment("date", *match.span(1), math.log10(guesses))
            for match in pattern.finditer(value)
        )


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Return the start, end and shortest period of each maximal run that contains its unit at least twice.

    Such a run matches itself shifted by one period for at least a full period, so one probe per period finds it.
    """
    length = len(value)
    reversed_value = value[::-1]
    period_by_span = {}
    for period in range(1, length // 2 + 1):
        pos = 0
        while pos + period < length:
            if value[pos] == value[pos + period]:
                start = pos - _common_prefix_length(
                    reversed_value, length - pos - period, period
                )
                pos += _common_prefix_length(value, pos, period)
                if pos - start >= period:
                    period_by_span.setdefault((start, pos + period), period)
            pos += period
    return ((*span, period) for span, period in period_by_span.items())


def _common_prefix_length(text: str, start: int, shift: int) -> int:
    """Return the length of the longest common prefix of ``text[start:]`` and ``text[start + shift:]``."""
    pos, step = start, 1
    while step:
        if text.startswith(text[pos : pos + step], pos + shift):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos - start


def _find_keyboard_walks(
    value: str, prefix_costs: list[float]
) -> Iterator[list[Segment]]:
    """For each end position, yield the cheapest walk of three or more adjacent keys (if any), given ``prefix_costs``.

    The attacker must guess the first key, the length, and the direction at each turn.
    """
    turn_cost = math.log10(len(_ADJACENT_KEY_OFFSETS))
    keys = [_KEY_POSITIONS.get(character) for character in value]
    start_candidates = _StartCandidates()
    turns = []
    prev_direction = None
    for end, (prev_key, key) in enumerate(zip([None, *keys], keys), 1):
        direction = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        turns.append(turns[-1] + (direction != prev_direction) if turns else 0)
        if (
            direction in _ADJACENT_KEY_OFFSETS
            and prev_direction in _ADJACENT_KEY_OFFSETS
        ):
            start = start_candidates.cheapest(
                end - 3, prefix_costs[end - 3] - turns[end - 2] * turn_cost, end
            )
            cost = (
                math.log10(len(_KEY_POSITIONS) / 2 * (end - start))
                + (1 + turns[-1] - turns[start + 1]) * turn_cost
            )
            yield [Segment("walk", start, end, cost)]
        else:
            start_candidates = _StartCandidates()
            yield []
        prev_direction = direction
