"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles.  Documents are
linked when their sets' Jaccard similarity is at least 0.75, and a group is
what links connect.

1. Every text gets a MinHash signature.  Documents with equal sets are one
   class, and only the class's first document goes on.
2. Signatures are cut into bands.  Documents that agree on a whole band share
   a bucket; a pair at the least similarity misses all of them with a
   probability of about 5e-5.
3. Each member of a bucket is paired with the bucket's first member, so a
   bucket of any size gives as many pairs as members.
4. Pairs are compared signature batch by signature batch.  After each batch,
   a pair is dropped when the posterior probability that it reaches the
   least similarity falls under ``MISS``.  What survives is verified on the
   full shingle sets.
5. Only buckets whose members are then still in several groups need more:
   their members are compared in blocks, block against block, spread over
   tasks, by the same test and on the full sets.  A task returns only as many
   links as join groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.storage import stored
from cardspark.llm.words import distinct_shingles, pieces
from cardspark.operators.links import linked_components
from cardspark.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 50, 6
BAND_MASK = 63  # bits of a bucket's key that hold the number of its band
BATCH = 50  # signature values compared before each look at the posterior
MISS = 1e-6  # probability at which a pair is given up
BLOCK = 1024  # members of a bucket compared with each other in one piece

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 2**62, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(size: int, batch: int, similar: float, miss: float) -> list[int]:
    """How many of the first ``batch``, 2 ``batch``, ... values must agree for
    a pair to stay.

    With a uniform prior, the similarity after m agreements in n values has a
    Beta(m + 1, n - m + 1) posterior.  It exceeds ``similar`` with the
    probability that n + 1 draws of that chance give at most m successes.
    """
    least = []
    for n in range(batch, size + 1, batch):
        above, m = 0.0, -1
        while above < miss:
            m += 1
            above += comb(n + 1, m) * similar**m * (1 - similar) ** (n + 1 - m)
        least.append(m)
    return least


_LEAST = least_matches(BANDS * BAND_ROWS, BATCH, SIMILAR_PERCENT / 100, MISS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, 100_000 // len(values))
    return np.concatenate([
        (values * _FACTORS[i:i + step, None] + _OFFSETS[i:i + step, None]).min(axis=1)
        for i in range(0, len(_FACTORS), step)
    ])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in pieces(batch):
            sizes, keys, bands, bits = [], [], [], []
            for shingles in distinct_shingles(texts, SHINGLE_WORDS):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), bands.append(None), bits.append(None)
                    continue
                mins = signature(shingles)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                mixed = (mins.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                mixed = mixed ^ (mixed >> np.uint64(31))
                bands.append((mixed & ~np.uint64(BAND_MASK) | np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                bits.append((mins >> np.uint32(24) ^ mins & np.uint32(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["node", "n_shingles", "set_key", "bands", "bits"],
            )


def _surviving(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two signature matrices pass every look at the posterior."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for k, least in enumerate(_LEAST):
        if not len(alive):
            break
        cut = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[alive, cut] == b[alive, cut]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _matrix(bits: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)


def _probable(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield frame.iloc[_surviving(_matrix(frame["bits_a"]), _matrix(frame["bits_b"]))][["a", "b"]]


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted shingle sets are similar enough."""
    both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both)


def _links_between_groups(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks of a bucket's members, as many as it takes to
    join the groups that have any."""
    i, j = frame["i"].iloc[0], frame["j"].iloc[0]
    frame = frame.sort_values(["block", "node"], ignore_index=True)
    nodes, bits, group = frame["node"].tolist(), _matrix(frame["bits"]), frame["group"].to_numpy(copy=True)
    sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
    bands, band = np.stack(frame["bands"].to_list()), int(frame["bucket"].iloc[0]) & BAND_MASK
    middle, links = int((frame["block"] == i).sum()), []
    for q in range(middle):
        other = np.arange(q + 1 if i == j else middle, len(nodes))
        other = other[group[other] != group[q]]
        # A pair is compared only in the first of the buckets that it shares.
        other = other[~(bands[other, :band] == bands[q, :band]).any(axis=1)]
        for o in other[_surviving(np.broadcast_to(bits[q], (len(other), bits.shape[1])), bits[other])].tolist():
            if group[o] != group[q] and _similar(sets[q], sets[o]):
                links.append((nodes[q], nodes[o]))
                group[group == group[o]] = group[q]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in pieces(batch):
            sets = [x.tobytes() for x in distinct_shingles(texts, SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(frame["set_a"], frame["set_b"])]
        yield frame.loc[np.array(keep, bool), ["a", "b"]]


def _sets_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The full shingle sets of some documents."""
    chosen = texts.join(nodes.distinct(), "node", "left_semi")
    return stored(chosen.mapInArrow(_shingle_sets, "node long, shingles binary").dropDuplicates(["node"]), "near-duplicates")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its
    shingle set), component_id (the least id of its group) and kept (whether
    it is that document).  Letters A to Z count as lower case.  A null or
    blank text has no shingles and stays alone.  Rows that repeat an id are
    one document, linked by any of their texts.  A row without an id links
    nothing and is kept.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).cast("string").alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures, "node long, n_shingles long, set_key binary, bands array<long>, bits binary"),
        "near-duplicates",
    )
    known = signed.where("node is not null and n_shingles > 0")
    classes = known.groupBy("set_key", "n_shingles").agg(F.min("node").alias("first"))
    copies = known.select("node", "set_key", "n_shingles").join(classes, ["set_key", "n_shingles"])
    copies = stored(copies.select("node", "first").distinct(), "near-duplicates")
    firsts = copies.where("node = first").select("node")
    signed_firsts = known.join(firsts, "node", "left_semi")

    # Buckets of two members or more, with their first member.
    banded = signed_firsts.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = stored(banded.join(buckets.select("bucket", "least"), "bucket").distinct(), "near-duplicates")

    bits = signed_firsts.select("node", "bits")
    bits_a, bits_b = (bits.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    first_pairs = members.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    probable = first_pairs.join(bits_a, "a").join(bits_b, "b").select("a", "b", "bits_a", "bits_b")
    probable = stored(probable.mapInPandas(_probable, "a long, b long"), "near-duplicates")
    sets = _sets_of(probable.select(F.explode(F.array("a", "b")).alias("node")), texts)
    set_a, set_b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    links = stored(probable.join(set_a, "a").join(set_b, "b").mapInPandas(_linked, "a long, b long"), "near-duplicates")

    # Members of buckets that still hold several groups, first member aside.
    groups = linked_components(links, "a", "b")
    grouped = members.join(groups, "node", "left").select(
        "bucket", "node", "least", F.coalesce("component", "node").alias("group")
    )
    open_buckets = (
        grouped.where("node > least")
        .groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
        .where("low < high")
        .select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    spread = (
        grouped.where("node > least")
        .join(open_buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "node", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    spread = stored(spread, "near-duplicates")
    compared = spread.join(signed_firsts.select("node", "bits", "bands"), "node").join(_sets_of(spread.select("node"), texts), "node")
    more = compared.groupBy("bucket", "i", "j").applyInPandas(_links_between_groups, "a long, b long")
    # An id that repeats with different texts links their classes.  Other copies
    # take no part in the search for groups, however many there are.
    least = copies.groupBy("node").agg(F.min("first").alias("a"))
    repeats = copies.join(least, "node").where("first > a").select("a", F.col("first").alias("b"))
    links = links.union(stored(more, "near-duplicates")).union(repeats)

    of_class = linked_components(links, "a", "b").withColumnRenamed("node", "first")
    groups = copies.join(of_class, "first", "left").groupBy("node").agg(F.min(F.coalesce("component", "first")).alias("component"))
    return (
        signed.select("node", "n_shingles")
        .join(groups, "node", "left")
        .select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
            F.coalesce(F.col("node") == F.coalesce("component", "node"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the data set."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
