"""Phrases whose words occur together far more often than by chance.

Frequent phrases of up to five words are found by dynamic itemset counting.
The corpus is dealt over a few shards, which are scanned in turn, over and over.
Words are counted from the first scan.  A longer phrase is counted as soon as
both phrases that lack its last or its first word have reached the threshold,
and it is counted until every shard has been scanned once since.  So lengths
are counted side by side, and no phrase is counted that cannot be frequent.

Most of what a scan counts is rare, so counts travel packed: a task lists the
hashed slots of its phrases in order, and only the distances between them are
written.  The lists of a scan are merged once, and later scans add to the sum.  Scans need to know which phrases have reached the threshold.  They get
that as a bitmap of fixed size, whatever the number of phrases.  Two phrases on
one slot or bit only mean that some phrase is counted in vain.  A last scan
spells the frequent phrases and counts them by their words, so no hash decides
a count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardspark.llm.storage import stored
from cardspark.llm.words import MULTIPLIER, mixed, pieces, run_hashes
from cardspark.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
SHARDS = 3
RANGE_BITS = 22  # of the 32 bits of a slot; a tally holds one range of slots at a time
MAP_BITS = 1 << 26
UNKNOWN = "und"
PARTS = 64  # of a language's phrases, ranked by themselves first

_BITMAP = 32_768  # bits of one of Spark's bitmaps
_SPACE, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(MAP_BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of some texts, with what tells phrases apart."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        codes = np.frombuffer(b"\n".join(t.lower() for t in texts) + b"\n", np.uint8)
        kind = _KIND[codes]
        word = kind == 0
        before = np.concatenate(([False], word[:-1]))
        self.starts, self.ends = np.flatnonzero(word & ~before), np.flatnonzero(~word & before)
        self.piece = np.cumsum(kind == _BREAK, dtype=np.int32)[self.starts]
        self.counts = np.diff(np.searchsorted(self.starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
        self.salts = np.repeat(np.array([xxh64_intdigest(x) for x in langs], np.uint64), self.counts)
        self.codes, self.word, self.hashes = codes, word, np.empty(0, np.uint64)
        if len(self.starts):
            values = codes.astype(np.uint64) + np.uint64(1)
            values[~word] = 0
            self.hashes = run_hashes(values[self.starts[0]:], self.starts - self.starts[0])

    def phrases(self, known: np.ndarray, recent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the phrases whose parts are all known: their length,
        first words, keys, and whether a part of any length is recent.  The bit of
        a part can be set before the part itself can be counted, by another phrase
        on the same bit, so the two longest parts don't tell by themselves."""
        at, due = np.arange(len(self.starts)), np.zeros(len(self.starts), bool)
        total, factor = self.hashes * MULTIPLIER, np.array([MULTIPLIER])
        for length in range(1, MOST_WORDS + 1):
            keys = mixed(total + self.salts[at] + np.uint64(length))
            yield length, at, keys, due
            is_known, is_recent = np.zeros((2, len(self.starts) + 1), bool)
            is_known[at], is_recent[at] = _has(known, keys), _has(recent, keys) | due
            keep = is_known[at] & is_known[at + 1]
            keep[keep] = self.piece[at[keep]] == self.piece[at[keep] + 1]
            at, factor = at[keep], factor * MULTIPLIER
            total = total[keep] + self.hashes[at + length] * factor
            due = is_recent[at] | is_recent[at + 1]

    def spelled(self, first: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words that begin at the words ``first``."""
        text = self.codes.tobytes()
        return [b" ".join(text[a:b].split()) for a, b in zip(self.starts[first], self.ends[first + length - 1])]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part, texts in pieces(batch):
            yield part, Words(texts, part.column(0).to_pylist())


def _packed(bitmap: np.ndarray) -> bytes:
    """A bitmap as it travels to tasks: small while it has few bits set."""
    return zlib.compress(bitmap, 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def _pack(places: np.ndarray, counts: np.ndarray) -> bytes:
    """Distinct places in order and their counts, compressed."""
    both = np.concatenate((np.diff(places, prepend=0), counts)).astype("<u4")
    # Bytes of equal weight side by side: the higher ones are nearly all zero.
    return zstandard.compress(both.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    gaps, counts = np.ascontiguousarray(planes.T).view("<u4").reshape(2, -1)
    return np.cumsum(gaps, dtype=np.int64), counts


def packed_slots(keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """How often each slot occurs among phrases, by range of slots."""
    slots = np.sort(keys.astype(np.uint32))
    firsts = np.flatnonzero(np.concatenate((np.ones(min(len(slots), 1), bool), slots[1:] != slots[:-1])))
    counts, slots = np.diff(firsts, append=len(slots)), slots[firsts].astype(np.int64)
    ranges, places = slots >> RANGE_BITS, slots & ((1 << RANGE_BITS) - 1)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    for first, end in zip(starts, np.append(starts[1:], len(slots))):
        yield int(ranges[first]), _pack(places[first:end], counts[first:end])


def merged_slots(rows: Iterator[tuple[int, bool, bytes]], least: int) -> Iterator[tuple[int, bytes | None, np.ndarray]]:
    """Add up packed slots, given in order of range and, within one, the new
    before the earlier ones.  Gives for each range the sum of the new ones, with
    counts up to ``least``, and the slots that reach ``least`` over all."""
    tally = np.zeros(1 << RANGE_BITS, np.uint32)
    for number, of_range in groupby(rows, lambda row: row[0]):
        met, merged = np.empty(0, np.int64), None
        for earlier, parts in groupby(of_range, lambda row: row[1]):
            fresh = [met]
            for _, _, packed in parts:
                places, counts = _unpack(packed)
                fresh.append(places[tally[places] == 0])
                tally[places] += counts
            met = np.sort(np.concatenate(fresh))
            if not earlier:
                merged = _pack(met, np.minimum(tally[met], least))
        full = met[tally[met] >= least]
        tally[met] = 0
        yield number, merged, (number << RANGE_BITS) + full


def _scan(shard: DataFrame, earlier: list[DataFrame], known: np.ndarray, recent: np.ndarray, with_words: bool, least: int) -> DataFrame:
    """Count the phrases of a shard that are due: by range, their packed slots
    and the slots that reach the threshold together with earlier scans."""
    maps = shard.sparkSession.sparkContext.broadcast((_packed(known), _packed(recent)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, recent = map(_unpacked, maps.value)
        for _, words in _words(batches):
            due = [keys if length == 1 and with_words else keys[now] for length, _, keys, now in words.phrases(known, recent)]
            rows = list(packed_slots(np.concatenate(due)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], names=["range", "slots"]
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, slots, full in merged_slots(rows, least):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([slots], pa.binary()), pa.array([full], pa.list_(pa.int64()))],
                names=["range", "slots", "full"],
            )

    new = shard.select("lang", "text").mapInArrow(listed, "range int, slots binary").select("range", F.lit(False).alias("earlier"), "slots")
    old = [scan.where("slots is not null").select("range", F.lit(True).alias("earlier"), "slots") for scan in earlier]
    rows = reduce(DataFrame.union, old, new).repartition("range").sortWithinPartitions("range", "earlier")
    scan = stored(rows.mapInArrow(merged, "range int, slots binary, full array<long>"), "phrases")
    maps.destroy()
    return scan


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of all keys.  Spark builds it; its size is fixed."""
    place = (F.col("key").bitwiseAND(F.lit(MAP_BITS - 1)) + 1).alias("place")
    parts = keys.select(place).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bitmap = np.zeros((MAP_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for part, bits in parts.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _spell(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Count the known phrases by their words.  The empty phrase of length 0
    counts all words."""
    packed = docs.sparkSession.sparkContext.broadcast(_packed(known))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(packed.value)
        for part, words in _words(batches):
            langs = np.array(part.column(0).to_pylist(), object)
            of_word = np.repeat(np.arange(len(langs)), words.counts)
            rows = [(langs, [b""] * len(langs), np.zeros(len(langs), int), words.counts)]
            for length, at, keys, _ in words.phrases(known, known):
                hit = _has(known, keys)
                _, first, n = np.unique(keys[hit], return_index=True, return_counts=True)
                first = at[hit][first]
                rows.append((langs[of_word[first]], words.spelled(first, length), np.full(len(first), length), n))
            for lang, phrase, length, n in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(length, pa.int32()), pa.array(n, pa.int64())],
                    names=["lang", "phrase", "length", "n"],
                )

    found = docs.select("lang", "text").mapInArrow(spelled, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """All phrases of one to five words that occur at least ``least`` times in a
    language: lang, phrase, length, n.  The empty phrase of length 0 counts the
    words of the language."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"))
    dealt = stored(rows.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")), "phrases", "shard")
    known, recent = np.zeros((2, MAP_BITS // 8), np.uint8)
    scans, maps = [], []
    # Each length is complete one cycle after the length before it.
    for turn in range(shards * MOST_WORDS):
        if maps:
            recent = reduce(np.bitwise_or, maps[-shards:])
        if turn >= shards and not recent.any():
            break
        # A scan and those before it cover each shard once, so nothing is counted twice.
        earlier = scans[max(0, turn - shards + 1):]
        scans.append(_scan(dealt.where(F.col("shard") == turn % shards), earlier, known, recent, turn < shards, least))
        maps.append(_bitmap(scans[-1].select(F.explode("full").alias("key"))) & ~known)
        known = known | maps[-1]
    return _spell(dealt, known).where((F.col("n") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, most: int, least: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` best phrases of two to five words in each language.

    ``docs`` has the columns lang and text; others are ignored.  A null lang is
    'und', and a null or blank text has no words.  Letters A to Z count as lower
    case; phrases never cross a punctuation mark or line end.

    Returns lang, rank, phrase, a (its count), l and r (the counts of the parts
    at its weakest cut), n (all words of the language) and score, which is
    1000 a n / (l r), rounded down.  Ties go to the more frequent phrase, then to
    the first in byte order.  A phrase that only ever occurs within a longer one
    is left out.
    """
    found = stored(frequent_phrases(docs, least), "phrases")
    phrases = found.where("length >= 2")
    within = found.where("length >= 3").select(
        "lang", "n", F.explode(F.expr("array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length))")).alias("phrase")
    )
    whole = phrases.join(within, ["lang", "phrase", "n"], "left_anti")
    cuts = whole.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - length)").alias("right"),
    )
    left, right = (found.where("length > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    words = found.where("length = 0").select("lang", "n")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
    rows = weakest.select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score").withColumn("part", F.xxhash64("phrase") % PARTS)
    # The best of each part first, so that no task ranks all phrases of a language.
    for group in ("lang, part", "lang"):
        rows = rows.withColumn(
            "rank", F.expr(f"row_number() over (partition by {group} order by score desc, a desc, phrase)").cast("long")
        ).where(F.col("rank") <= most)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of the data set."""
    return collocations(read_table(spark, folder, "documents"), 2000)
