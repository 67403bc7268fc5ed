"""Documents that contain passages of a benchmark, with words replaced or not.

Every run of ``SPAN`` words is hashed under several masks; each mask ignores
some places of the run, so a replaced word in such a place changes nothing.
Benchmark items and documents are joined on these hashes.  Around each hit the
two word sequences are laid side by side, and the best stretch counts when it is
long enough: one in which more than four words agree for each that differs.

Shorter items must be repeated word for word.  They are joined on a hash of the
whole item; those of fewer than ``SHORTEST`` words, which turn up in any text,
only with documents that say nothing else.

Words are letters, digits and signs outside ASCII; case and punctuation do not
count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.storage import stored
from cardspark.llm.words import MULTIPLIER, mixed, pieces, word_hashes
from cardspark.sources.tables import read_table

MASKS = ("1101110101", "1110010111", "1011101011")
SPAN = len(MASKS[0])
SHORTEST = 5  # words of an item that is looked for within documents
LEAST_WORDS = 12  # aligned words of a leak; a shorter item must agree whole
MISMATCH = 4  # a differing word outweighs four that agree
MOST_FILTERED = 2_000_000  # benchmark hashes up to which documents are filtered before the join

_TO_WORDS = bytes(
    c if 97 <= c < 123 or 48 <= c < 58 or c > 127 else 32 for c in range(256)
)


def seed_hashes(words: np.ndarray, masks: Iterable[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every mask: its length, the starts of all runs of so many words, and
    the hashes of the words that it does not ignore."""
    for k, mask in enumerate(masks):
        n = max(len(words) - len(mask) + 1, 0)
        factors = np.multiply.accumulate(np.full(len(mask), MULTIPLIER))
        used = [words[j:j + n] * factors[j] for j, c in enumerate(mask) if c == "1"]
        salt = k if len(mask) == SPAN else len(MASKS) + len(mask)
        yield len(mask), np.arange(n), mixed(sum(used, np.full(n, salt + 1, np.uint64)))


def seed_filter(seeds: np.ndarray) -> np.ndarray:
    """A table that holds True at two places of every given hash."""
    size = 1 << int(np.clip(np.ceil(np.log2(len(seeds) * 256 + 1)), 16, 26))
    table = np.zeros(size, bool)
    table[seeds & np.uint64(size - 1)] = True
    table[seeds >> np.uint64(64 - size.bit_length() + 1)] = True
    return table


def passes(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the hashes that ``table`` may hold; it misses none."""
    at = np.flatnonzero(table[seeds & np.uint64(len(table) - 1)])
    return at[table[seeds[at] >> np.uint64(64 - len(table).bit_length() + 1)]]


def seeded(frame: DataFrame, lengths: Iterable[int], table: np.ndarray | None = None, whole: bool = False) -> DataFrame:
    """Rows (id, text in lower case) with at least one seed: id, words (their hashes), and
    starts and seeds as arrays, only those that ``table`` may hold.

    Besides the masks, runs of the given shorter ``lengths`` are seeds: all of
    them, or with ``whole`` only those that are a whole text."""
    masks = [*MASKS, *("1" * n for n in sorted(lengths))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch):
                hashes, counts = word_hashes([t.translate(_TO_WORDS) for t in texts])
                ends = np.cumsum(counts)
                found = []
                for length, at, seeds in seed_hashes(hashes, masks):
                    if table is not None:
                        at = passes(seeds, table)
                        seeds = seeds[at]
                    row = np.searchsorted(ends, at, side="right")
                    inside = at + length <= ends[row]  # not across two texts
                    if length < SPAN and (whole or length < SHORTEST):
                        inside &= counts[row] == length
                    found.append((at[inside], seeds[inside], row[inside]))
                at, seeds, row = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(row, kind="stable")
                rows, firsts = np.unique(row[order], return_index=True)
                out = {"id": part.column(0).take(pa.array(rows)).to_pylist(), "words": [], "starts": [], "seeds": []}
                for k, mine in zip(rows, np.split(order, firsts[1:]) if len(rows) else []):
                    begin = ends[k] - counts[k]
                    out["words"].append(hashes[begin:ends[k]].tobytes())
                    out["starts"].append(at[mine] - begin)
                    out["seeds"].append(seeds[mine].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["id"], pa.int64()), pa.array(out["words"], pa.binary()),
                     pa.array(out["starts"], pa.list_(pa.int64())), pa.array(out["seeds"], pa.list_(pa.int64()))],
                    names=list(out),
                )

    return frame.mapInArrow(find, "id long, words binary, starts array<long>, seeds array<long>")


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start in the document, length and agreeing words of the best stretch,
    with the item's first word at place ``shift`` of the document."""
    low, high = max(shift, 0), min(shift + len(item), len(document))
    same = document[low:high] == item[low - shift:high - shift]
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -MISMATCH))))
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[: end + 1].argmin())
    return low + start, end - start, int(same[start:end].sum())


def _overlaps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for row in frame.itertuples(index=False):
            document, item = np.frombuffer(row.words, np.uint64), np.frombuffer(row.item_words, np.uint64)
            start, length, same = max((best_overlap(document, item, s) for s in sorted(row.shifts)), key=lambda x: x[2])
            if length >= min(LEAST_WORDS, len(item)):
                found.append((row.id, row.item, start, length, same))
        yield pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "n_words", "n_same"])


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find documents that contain a passage of a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns one row
    per document and item: doc_id, item_id, first_word (place in the document,
    from 0), n_words (length of the stretch) and n_same (words that agree).
    Null texts and those without words match nothing.  Repeated rows are reported once, rows without an id under null.
    """
    tests = seeded(items.select(F.col("item_id").cast("long"), F.lower("text")), range(1, SPAN), whole=True)
    tests = stored(tests.select(F.col("id").alias("item"), F.col("words").alias("item_words"), "starts", "seeds"), "benchmark-leaks")
    test_seeds = tests.select("item", "item_words", F.explode(F.arrays_zip("starts", "seeds")).alias("s")).select(
        "item", "item_words", F.col("s.starts").alias("item_start"), F.col("s.seeds").alias("seed")
    )
    known = test_seeds.select("seed").distinct().limit(MOST_FILTERED + 1).toPandas()["seed"].to_numpy(np.int64)
    table = seed_filter(known.view(np.uint64)) if len(known) <= MOST_FILTERED else None

    n_words = (F.octet_length("item_words") / 8).cast("int").alias("n")
    short = [r["n"] for r in tests.select(n_words).where(F.col("n") < SPAN).distinct().collect()]
    near = seeded(docs.select(F.col("doc_id").cast("long"), F.lower("text")), short, table)
    near = stored(near.withColumn("row", F.xxhash64("id", "words")), "benchmark-leaks")
    hits = (
        near.select("row", F.explode(F.arrays_zip("starts", "seeds")).alias("s"))
        .select("row", F.col("s.starts").alias("start"), F.col("s.seeds").alias("seed"))
        .join(test_seeds.drop("item_words"), "seed")
        .groupBy("row", "item")
        .agg(F.collect_set(F.col("start") - F.col("item_start")).alias("shifts"))
    )
    return (
        hits.join(near.select("row", "id", "words").dropDuplicates(["row"]), "row")
        .join(tests.select("item", "item_words").distinct(), "item")
        .select("id", "item", "words", "item_words", "shifts")
        .mapInPandas(_overlaps, "doc_id long, item_id long, first_word long, n_words long, n_same long")
    )


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the data set that contain benchmark passages."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
