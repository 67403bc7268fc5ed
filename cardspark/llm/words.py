"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

Texts come as Arrow batches inside Spark tasks.  A batch is cut into pieces
of bounded size, and each piece is handled with a fixed number of array
operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4_000_000

# White space is the blank and the characters 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pieces(batch: pa.RecordBatch, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch of (id, text, ...) into runs of rows with up to ``most``
    bytes of text (or one row), with their texts in UTF-8.  A null text counts
    as empty."""
    texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield batch.slice(first, i - first), texts[first:i]
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the runs of ``values`` that begin at ``starts`` (the first at 0)
    and end where the next begins.  Zeros at the end of a run do not count."""
    offset = np.arange(len(values), dtype=np.int32)
    offset -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(values)))
    powers = np.full(int(offset.max()) + 1, MULTIPLIER)
    np.multiply.accumulate(powers, out=powers)
    weights = powers[offset]
    weights *= values
    return mixed(np.add.reduceat(weights, starts))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, in order, and the number of words
    of each text.  Words are runs of anything but white space."""
    codes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = IS_SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    values = codes.astype(np.uint64) + np.uint64(1)
    values[space] = 0
    return run_hashes(values[starts[0]:], starts - starts[0]), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and their number in each text.
    A text with fewer words has one shingle, its whole word sequence; one
    without words has none."""
    ends = np.repeat(np.cumsum(counts), counts)
    firsts = np.repeat(np.cumsum(counts) - counts, counts)
    at = np.arange(len(words))
    total, factor = np.zeros(len(words), np.uint64), np.array([MULTIPLIER])
    for j in range(size):
        part = words[j:] * factor
        part[at[j:] >= ends[: len(part)]] = 0
        total[: len(part)] += part
        factor = factor * MULTIPLIER
    keep = (at + size <= ends) | (at == firsts)
    return mixed(total[keep]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


def distinct_shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Letters A to Z count
    as lower case."""
    hashes, counts = shingle_hashes(*word_hashes([t.lower() for t in texts]), size)
    return [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])] if texts else []
