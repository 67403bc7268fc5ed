"""Byte-level byte-pair encoding of a whole corpus, and decoding.

Most of a corpus is the same words again and again, so each distinct word is
encoded once:

1. Documents are read in blocks.  A block lists its distinct words once and
   notes, for every position of its texts, which word stands there.
2. The distinct words of all blocks are shuffled by word.  The task that gets
   a word encodes it once, for every block that has it.
3. Token ids go back to their blocks, where positions put the texts together.

A frequent word costs one entry per block, so no key is hot.  Decoding looks
ids up in the table of token bytes, which is as large as the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.pretokens import character_kinds, piece_starts
from cardspark.llm.words import pieces, run_hashes
from cardspark.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

BLOCK_BYTES = 3_000_000  # of text; larger blocks share more words but take more memory

_WORDS = "block long, part int, sizes binary, words binary"
_BLOCKS = "block long, doc_ids array<long>, n_words array<int>, slots binary"
_CODES = "block long, part int, sizes binary, ids binary"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file: a token's bytes in base 64 and its id on each line."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r["value"].split() for r in lines if r["value"].strip())}


def _packed(values) -> bytes:
    """Numbers as compressed bytes, the bytes of equal weight side by side."""
    return zstandard.compress(np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _block(rows: pa.RecordBatch, texts: list[bytes], kinds: np.ndarray, parts: int):
    """A block's key, words per text, the word number at each position, and its
    distinct words by part, numbered in that order."""
    strings = [t.decode() for t in texts]
    joined = "".join(strings)
    key = hashlib.blake2b(repr(rows.column(0).to_pylist()).encode(), digest_size=8)
    key.update(b"".join(texts))
    block = int.from_bytes(key.digest(), "little", signed=True)
    if not joined:
        return block, [0] * len(texts), np.empty(0, np.uint32), []
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(s) for s in strings])
    firsts = np.unique(np.concatenate(([0], ends[:-1])))
    firsts = firsts[firsts < len(codes)]
    starts = piece_starts(codes, firsts, kinds)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    slots, hashes = pd.factorize(run_hashes(codes.astype(np.uint64) + np.uint64(1), starts))
    where = np.empty(len(hashes), np.int64)
    where[slots[::-1]] = np.arange(len(slots))[::-1]  # a place of each distinct word
    until = np.append(starts[1:], len(codes))
    words = [joined[a:b] for a, b in zip(starts[where].tolist(), until[where].tolist())]
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    by_part, numbered = [], []
    for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        mine = sorted(mine.tolist(), key=words.__getitem__)  # neighbours share letters and compress well
        by_part.append((int(part[mine[0]]), [words[k].encode() for k in mine]))
        numbered += mine
    number = np.empty(len(order), np.uint32)
    number[numbered] = np.arange(len(order))
    return block, counts, number[slots], by_part


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Encode the words of some parts, one part after the other, each distinct
    word once."""
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    part, known = None, {}
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:  # no later row has words of the last part
                part, known = row["part"], {}
            sizes, ids, at, words = [], [], 0, zstandard.decompress(row["words"])
            for size in _unpacked(row["sizes"]).tolist():
                word = words[at:at + size]
                at += size
                if word not in known:
                    known[word] = encoding.encode_ordinary(word.decode())
                sizes.append(len(known[word]))
                ids += known[word]
            out.append({"block": row["block"], "part": row["part"], "sizes": _packed(sizes), "ids": _packed(ids)})
        if out:
            yield pa.RecordBatch.from_pylist(out, batch.schema.set(3, pa.field("ids", pa.binary())))


def _assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Put the texts of one block together from the ids of its words."""
    # Equal blocks have asked for the same words; one answer does.
    by_part = sorted({r["part"]: r for r in words.to_pylist()}.items())
    sizes = np.concatenate([np.empty(0, np.int64), *(_unpacked(r["sizes"]).astype(np.int64) for _, r in by_part)])
    ids = np.concatenate([np.empty(0, np.uint32), *(_unpacked(r["ids"]) for _, r in by_part)])
    firsts = np.cumsum(sizes) - sizes
    doc_ids, tokens = [], []
    for row in blocks.to_pylist():
        slots = _unpacked(row["slots"])
        if len(slots) and (not len(sizes) or slots.max() >= len(sizes)):
            raise RuntimeError("the documents changed between two reads; write them to storage before encoding")
        for doc_id, mine in zip(row["doc_ids"], np.split(slots, np.cumsum(row["n_words"])[:-1])):
            length = sizes[mine]
            skip = np.repeat(firsts[mine] - (np.cumsum(length) - length), length)
            doc_ids.append(doc_id)
            tokens.append(ids[skip + np.arange(len(skip))].tobytes())
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(tokens, pa.binary())})


def encode_corpus(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode the text of every document by byte-pair ranks.

    ``docs`` has doc_id and text, and is read twice: it must come from files or
    a table, so that both reads give the same rows.  Returns one row per row
    of ``docs``: doc_id and ids, the token ids as little-endian unsigned 32-bit
    integers.  A null text counts as empty and has no ids.  Text that looks
    like a special token is ordinary text.
    """
    spark = docs.sparkSession
    kinds = spark.sparkContext.broadcast(character_kinds())
    shared = spark.sparkContext.broadcast(ranks)
    # Parts grow with the corpus, so that the distinct words of one fit in a task.
    parts = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in pieces(batch, BLOCK_BYTES):
                block, _, _, by_part = _block(rows, data, kinds.value, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(by_part), pa.int64()), pa.array([p for p, _ in by_part], pa.int32()),
                     pa.array([_packed([len(w) for w in ws]) for _, ws in by_part], pa.binary()),
                     pa.array([zstandard.compress(b"".join(ws)) for _, ws in by_part], pa.binary())],
                    names=["block", "part", "sizes", "words"],
                )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in pieces(batch, BLOCK_BYTES):
                block, counts, slots, _ = _block(rows, data, kinds.value, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([list(map(int, counts))], pa.list_(pa.int32())), pa.array([_packed(slots)], pa.binary())],
                    names=["block", "doc_ids", "n_words", "slots"],
                )

    asked = texts.mapInArrow(words, _WORDS).repartition(parts // 2, "part").sortWithinPartitions("part")
    encoded = asked.mapInArrow(lambda batches: _encode_words(batches, shared.value), _CODES)
    return (
        texts.mapInArrow(blocks, _BLOCKS)
        .groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(_assemble, "doc_id long, ids binary")
    )


def decode_tokens(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes of encoded text; null for null ids."""
    shared = SparkSession.active().sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return column.map(lambda x: None if x is None else b"".join(map(token, np.frombuffer(x, np.uint32).tolist())))

    return decode(ids)


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them.  The rank file is in ``tokenizer_dir``, or else in the
    folder that TOKENIZER_DIR names."""
    ranks = read_ranks(spark, os.path.join("file://" + (tokenizer_dir or os.environ["TOKENIZER_DIR"]), RANK_FILE))
    encoded = encode_corpus(read_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_tokens("ids", ranks), 256).alias("decoded_sha256"),
    )
