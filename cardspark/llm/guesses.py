"""How many guesses a password withstands.

A value is cut into the cheapest sequence of segments: common words, dates,
repeats, keyboard or alphabet walks, and brute force for the rest.  Costs are
base-10 logarithms of guesses, so segments add up.
"""

from __future__ import annotations

import re
from math import log10

from cardspark.llm.word_ranks import WORDS

# Common parts of passwords, most common first.
COMMON_WORDS = (
    "password 123456 qwerty welcome admin letmein monkey dragon master login hello freedom sunshine princess "
    "football baseball shadow superman batman trustno1 iloveyou starwars secret changeme default guest root test "
    "user system server oracle summer winter spring autumn love angel michael jordan thomas daniel soccer hockey "
    "killer pepper cookie ginger charlie computer internet example sample demo temp backup public private access "
    "pass word key token none null true false required optional unknown your here value string text redacted hidden "
    "encoded encrypted decrypted generated hashed supplied provided expired invalid auto base64 url case sensitive plain"
).split()
# Three letters turn up in random text too often to be taken for a word.
_RANKS = {word: rank for rank, word in enumerate(dict.fromkeys(COMMON_WORDS + [w for w in WORDS if len(w) > 3]), 1)}
_LONGEST_WORD = max(map(len, _RANKS))
# Digits and signs that stand for letters.
_LOOKALIKES = str.maketrans("0134578@$!", "oieastbasi")

_DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d"
    r"|(?:19|20)\d\d"
)
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
_WALKS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb")
_NEXT = {a + b for row in _WALKS for a, b in zip(row + row[::-1], (row + row[::-1])[1:]) if a != b}

SEGMENT = log10(2)  # each further segment doubles the guesses


def brute_force(value: str) -> list[float]:
    """The cost of each character by itself: the size of its alphabet, of 10
    digits, 26 small or 26 capital letters, or 33 signs."""
    return [log10(10 if c.isdecimal() else 26 if c.isalnum() else 33) for c in value]


def _segments(value: str) -> dict[int, list[tuple[int, float]]]:
    """Recognised segments by their end: (start, cost)."""
    found: dict[int, list[tuple[int, float]]] = {}
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(_LOOKALIKES)
    for start in range(len(value)):
        for end in range(start + 3, min(len(value), start + _LONGEST_WORD) + 1):
            word = lower[start:end]
            rank = _RANKS.get(word) or _RANKS.get(plain[start:end])
            if rank:
                changed = (word not in _RANKS) + (value[start:end] != word)
                found.setdefault(end, []).append((start, log10(rank) + changed * log10(4)))
    for m in _DATE.finditer(value):
        found.setdefault(m.end(), []).append((m.start(), log10(120 * (365 if len(m[0]) > 4 else 1))))
    for m in _REPEAT.finditer(value):
        if len(m[0]) > 2:
            found.setdefault(m.end(), []).append((m.start(), sum(brute_force(m[1])) + log10(len(m[0]) // len(m[1]))))
    start = 0
    for end in range(1, len(value) + 1):
        if end == len(value) or lower[end - 1:end + 1] not in _NEXT:
            if end - start > 2:
                found.setdefault(end, []).append((start, log10(47 * (end - start))))
            start = end
    return found


def guess_cost(value: str) -> float:
    """The base-10 logarithm of the guesses that ``value`` withstands; 0 for
    an empty value.  Time grows in proportion to the length."""
    single, segments = brute_force(value), _segments(value)
    # The least cost up to each place, ending in brute force or in anything.
    brute, best = [float("inf")], [0.0]
    for end in range(1, len(value) + 1):
        brute.append(min(brute[-1], best[-1] + (SEGMENT if end > 1 else 0)) + single[end - 1])
        best.append(min([brute[-1], *(best[start] + cost + (SEGMENT if start else 0) for start, cost in segments.get(end, ()))]))
    return best[-1]
