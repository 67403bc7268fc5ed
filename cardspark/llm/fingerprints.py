"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits: bit i is set when it is set in over half
the hashes of the document's four-word shingles.  Documents whose fingerprints
differ in at most four bits are linked, and a group is what links connect.

Fingerprints are cut into seven blocks of bits.  Four changed bits leave at
least three blocks untouched, so a close pair agrees on three blocks and meets
in one of 35 buckets.  There, Hamming distances decide.

Equal fingerprints are one before the search.  In a bucket, a fingerprint is
compared with those that nothing has reached yet, and gives links enough to
connect what is close, not all pairs.  Large buckets are cut into parts that are
compared two by two in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardspark.llm.storage import stored
from cardspark.llm.words import pieces
from cardspark.operators.links import linked_components
from cardspark.sources.tables import read_table

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4  # most differing bits of linked fingerprints
BLOCK_BITS = (10, 9, 9, 9, 9, 9, 9)
PART = 20_000  # members of a bucket compared with each other in one piece


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text in UTF-8.  Letters A to Z count as lower case;
    a text without words has fingerprint 0."""
    words = text.lower().split()  # bytes split at the blank and the characters 9 to 13
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE_WORDS - 1:] or ends[-1:])), "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in pieces(batch):
            prints = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints)], names=["node", "print"])


def bucket_keys(bits: Column | str) -> Column:
    """The buckets of a fingerprint: an array of (number, key), one for each
    choice of blocks that a close fingerprint may have kept."""
    lows = [0, *accumulate(BLOCK_BITS)]
    masks = [(1 << high) - (1 << low) for low, high in zip(lows, lows[1:])]
    chosen = [sum(c) for c in combinations(masks, len(masks) - DISTANCE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    column = F.col(bits) if isinstance(bits, str) else bits
    return F.array(*[F.struct(F.lit(i).alias("number"), column.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])


def spanning_links(prints: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links between close fingerprints, as many as connect all that are."""
    links, left, queue = [], np.arange(1, len(prints)), [0]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= DISTANCE
        if near.any():
            found, left = left[near], left[~near]
            links += [(int(nodes[at]), int(x)) for x in nodes[found]]
            queue.extend(found)
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by bucket.  Only the last
    bucket of a batch is held until the next one comes."""

    def links_of(columns: list[np.ndarray], cuts: np.ndarray) -> pa.RecordBatch:
        prints, nodes = columns[-2].view(np.uint64), columns[-1]
        found = [x for a, b in zip(cuts, cuts[1:]) for x in spanning_links(prints[a:b], nodes[a:b])]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        changes = np.any([c[1:] != c[:-1] for c in columns[:-2]], axis=0)
        cuts = np.concatenate(([0], np.flatnonzero(changes) + 1))
        yield links_of(columns, cuts)
        held = [c[cuts[-1]:] for c in columns]
    if held:
        yield links_of(held, np.array([0, len(held[0])]))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect every two rows of ``prints`` (node, print) whose
    fingerprints are close.  Fingerprints must be distinct."""
    keyed = prints.select("node", "print", F.explode(bucket_keys("print")).alias("bucket")).select("bucket.*", "print", "node")
    # Most buckets have one member; counting comes first, and only shared ones go on.
    sizes = keyed.groupBy("number", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes.hint("merge"), ["number", "key"]).withColumn("parts", F.ceil(F.col("size") / PART).cast("int"))
    spread = shared.withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    place = ["number", "key", "i", "j"]
    pairs = spread.select("number", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "print", "node")
    return pairs.repartition(*place).sortWithinPartitions(*place).mapInArrow(_bucket_links, "a long, b long")


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by their fingerprints.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the least id of its group.  A null or blank text
    has fingerprint 0 and is linked like any other.  Rows that repeat an id are
    one document, linked by any of their texts.  A row without an id links
    nothing and has no component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).cast("string").alias("text"))
    printed = stored(texts.mapInArrow(_fingerprints, "node long, print long"), "fingerprints")
    known = printed.where("node is not null")
    firsts = stored(known.groupBy("print").agg(F.min("node").alias("node")), "fingerprints")
    # An id that repeats with different texts links their fingerprints.
    classes = known.join(firsts.withColumnRenamed("node", "first").hint("merge"), "print").select("node", "first")
    least = classes.groupBy("node").agg(F.min("first").alias("a"))
    repeats = classes.join(least.hint("merge"), "node").where("first > a").select("a", F.col("first").alias("b"))
    links = stored(close_links(firsts).union(repeats), "fingerprints")
    groups = linked_components(links, "a", "b").withColumnRenamed("component", "linked")
    labelled = firsts.join(groups.hint("merge"), "node", "left").select("print", F.coalesce("linked", "node").alias("component"))
    return printed.join(labelled.hint("merge"), "print", "left").select(
        F.col("node").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("node").isNotNull(), F.col("component")).alias("component_id"),
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of every document of the data set."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
