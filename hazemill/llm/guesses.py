"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation (Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so they are additive across segments.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from itertools import chain

# Passwords and placeholders that an attacker tries first, ordered from most to least common.
COMMON_PASSWORDS = (
    "password 123456 qwerty admin welcome letmein iloveyou secret changeme login root test guest default master "
    "dragon monkey football baseball sunshine princess shadow superman hello freedom summer winter spring autumn "
    "user pass example sample dummy placeholder your here token key none null true false string value required "
    "optional missing invalid incorrect correct expired unknown hidden redacted removed encrypted stored changed"
).split()

# QWERTY keyboard rows, unshifted and shifted.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Maps leetspeak characters back to letters.
LEET_SUBSTITUTIONS = str.maketrans("4@31!0$57", "aaeiiosst")

BRUTE_FORCE = "brute_force"
BRUTE_FORCE_COST = 1.0
SEGMENT_COST = 0.5
YEAR_SEARCH_SPACE = 200

# Maximum length of a word, a single walk or a repeated unit; longer ones are scored as multiple segments.
MAX_PATTERN_LENGTH = 24

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERN = re.compile("|".join("[-./_]?".join(order) for order in _DATE_ORDERS))

Match = tuple[int, float, str]


def _match_dates(value: str, start: int) -> Iterator[Match]:
    if value[start].isdigit():
        if re.fullmatch("(19|20)[0-9]{2}", value[start : start + 4]):
            yield start + 4, math.log10(YEAR_SEARCH_SPACE), "date"
        for end in range(start + 5, min(start + 10, len(value)) + 1):
            if _DATE_PATTERN.fullmatch(value, start, end):
                yield end, math.log10(365 * YEAR_SEARCH_SPACE), "date"


def _match_keyboard_walks(value: str, start: int) -> Iterator[Match]:
    """Match runs of adjacent keys. The cost covers the first key, the length and each turn's direction and position."""
    turns, direction = 0, None
    for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
        prev_pos = _KEY_POSITIONS.get(value[end - 2])
        curr_pos = _KEY_POSITIONS.get(value[end - 1])
        step = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            return
        turns = turns + (step != direction)
        direction = step
        guesses = (
            len(_KEY_POSITIONS)
            * (end - start)
            * math.comb(end - start - 2, turns - 1)
            * len(_ADJACENT_KEY_OFFSETS) ** turns
        )
        yield end, math.log10(guesses), "keyboard_walk"


def _match_sequences(value: str, start: int) -> Iterator[Match]:
    """Match ascending or descending runs of consecutive characters, such as "abc" or "321"."""
    for direction in (1, -1):
        for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
            if ord(value[end - 1]) - ord(value[end - 2]) != direction:
                break
            yield end, math.log10(2 * 26 * (end - start)), "sequence"


def _match_repeats(value: str, start: int) -> Iterator[Match]:
    """Match repetitions of a substring that ends at `start`, provided it is the first occurrence in its run."""
    for length in range(1, min(start, MAX_PATTERN_LENGTH) + 1):
        if value[start - length] == value[start]:
            unit, end = value[start - length : start], start
            while value.startswith(unit, end) and not value.endswith(
                unit, 0, start - length
            ):
                end += length
            if end > start:
                yield end, math.log10(end - start + length), "repeat"


def _iter_word_variants(value: str, start: int) -> Iterator[tuple[int, str, int]]:
    """Yield (end, word, guess multiplier) for the lowercase, reversed and leet-decoded substrings at `start`."""
    for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
        lower = value[start:end].lower()
        yield from (
            (end, lower, 1),
            (end, lower[::-1], 2),
            (end, lower.translate(LEET_SUBSTITUTIONS), 4),
        )


def get_candidate_words(value: str) -> set[str]:
    """Return every alphabetic string whose dictionary rank can affect the cost of `value`."""
    return {
        word
        for start in range(len(value))
        for _, word, _ in _iter_word_variants(value, start)
        if word.isalpha()
    }


class GuessModel:
    """Model of an attacker who knows the patterns above and tries `words` in the given order."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys(chain(COMMON_PASSWORDS, words)), 1
            )
        }
        self._rarer: Mapping[str, int] = {}

    def with_rarer(self, word_ranks: Mapping[str, int]) -> "GuessModel":
        """Return a copy with extra words, given by their 1-based ranks in a list that is tried after `words`."""
        extended = copy(self)
        extended._rarer = {
            word: len(self._ranks) + rank for word, rank in word_ranks.items()
        }
        return extended

    def _words(self, value: str, start: int) -> Iterator[Match]:
        for end, word, variant_multiplier in _iter_word_variants(value, start):
            if rank := self._ranks.get(word) or self._rarer.get(word):
                original = value[start:end]
                lower = original.lower()
                has_common_casing = original in (lower.upper(), lower.capitalize())
                case_multiplier = (
                    1
                    if original == lower
                    else 2 if has_common_casing else 2 ** len(original)
                )
                yield end, math.log10(
                    rank * variant_multiplier * case_multiplier
                ), "word"

    def matches(self, value: str, start: int) -> Iterator[Match]:
        """Return the end offset, cost and name of every pattern that matches at `start`."""
        return chain.from_iterable(
            matcher(value, start)
            for matcher in (
                self._words,
                _match_dates,
                _match_keyboard_walks,
                _match_sequences,
                _match_repeats,
            )
        )

    def cheapest(self, value: str) -> tuple[float, list[str]]:
        """Return the cost and patterns of the minimum-cost segmentation of `value`, in time linear in its length.

        Uses dynamic programming: `best[i]` holds the minimum cost of `value[:i]` and the start and pattern of
        its last segment. `best_brute_force` tracks the best segmentation ending in an extendable brute-force span.
        """
        best = [(0.0, 0, ""), *[(math.inf, 0, "")] * len(value)]
        best_brute_force = (math.inf, 0)
        for start in range(len(value)):
            base_cost = best[start][0] + (SEGMENT_COST if start else 0.0)
            prefix_cost, brute_force_start = min(best_brute_force, (base_cost, start))
            best_brute_force = (prefix_cost + BRUTE_FORCE_COST, brute_force_start)
            best[start + 1] = min(best[start + 1], (*best_brute_force, BRUTE_FORCE))
            for end, cost, pattern in self.matches(value, start):
                best[end] = min(best[end], (base_cost + cost, start, pattern))
        patterns, end = [], len(value)
        while end:
            _, end, pattern = best[end]
            patterns.append(pattern)
        return best[-1][0], patterns[::-1]
