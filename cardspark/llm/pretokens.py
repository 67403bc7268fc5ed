"""Cutting texts into the pieces that byte-pair encoding treats separately.

The pieces are the matches of this pattern, found with array operations over
many texts at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import unicodedata

import numpy as np

_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BLANK, _QUOTE = 0x20, 0x27


def character_kinds() -> np.ndarray:
    """By code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    kinds = np.array([{"L": 1, "N": 2}.get(unicodedata.category(chr(i))[0], 3) for i in range(0x110000)], np.uint8)
    kinds[_SPACES] = 0
    return kinds


def piece_starts(codes: np.ndarray, firsts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in ``codes``, the code points of texts that begin at
    the places ``firsts``."""
    n = len(codes)
    kind = kinds[codes].astype(np.int8)
    new_text = np.zeros(n + 1, bool)
    new_text[firsts] = True
    new_text[n] = True
    none = np.array([-1], np.int8)
    before = np.concatenate((none, kind[:-1]))
    before[new_text[:n]] = -1
    after = np.concatenate((kind[1:], none))
    after[new_text[1:]] = -1
    space = kind == 0
    blank_before = np.concatenate(([False], codes[:-1] == _BLANK)) & ~new_text[:n]
    # White space starts a piece at its first character and, before a word, at
    # its last; a word starts its own piece unless a blank joins it.
    start = np.where(space, (before != 0) | (after > 0), (before != kind) & ~blank_before)

    # A contraction starts at a quote that no blank or sign precedes.
    quotes = np.flatnonzero((codes == _QUOTE) & start & (after == 1))
    ends = np.minimum(np.append(firsts, n)[np.searchsorted(firsts, quotes, side="right")], n)
    one = codes[quotes + 1]
    two = np.where(quotes + 2 < ends, codes[np.minimum(quotes + 2, n - 1)], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for chosen, length in ((short, 2), (long, 3)):
        at, end = quotes[chosen], ends[chosen]
        start[at + 1] = False
        rest = at[at + length < end] + length
        start[rest[kind[rest] == 1]] = True
    return np.flatnonzero(start)
