"""Exact search for the highest inner products.

Vectors are rotated so that the first components carry most of their length,
and are processed in blocks by descending length.  For a query, a vector can
score no more than the product of their lengths, and after the first rotated
components no more than the sum so far plus the product of the lengths that
remain (Cauchy-Schwarz).  Vectors whose bound is under the query's k-th best
score so far are skipped; the others are scored exactly on integers.

The longest vectors are searched first, and each query takes its k-th best
score from there to the other blocks.  Queries are only sent to blocks whose
longest vector could still reach that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspark.llm.storage import stored
from cardspark.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SAMPLE_ROWS = 10_000  # vectors that the rotation is fitted on; it affects speed only
FIRST = 0.25  # share of the rotated components summed before the check

_BLOCK = "block long, longest double, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column | str) -> Column:
    """Components as floor(256 * x); null for a null vector and for one with a
    null or non-finite component."""
    value = F.col(vector) if isinstance(vector, str) else vector
    doubles = value.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(doubles, lambda x: F.floor(x * SCALE)))


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of a bounded sample, strongest first."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    matrix = _matrix(sample, size).astype(float)
    return np.linalg.svd(matrix.T @ matrix)[0]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Rows (block, vec_id, vector) packed into blocks of up to ``rows``."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, own in frame.groupby("block", sort=False):
                for i in range(0, len(own), rows):
                    part = own.iloc[i:i + rows]
                    yield pd.DataFrame({
                        "block": [block], "longest": [np.sqrt(part["length"].max())], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                        "vectors": [_matrix(part["vector"], size).tobytes()],
                    })

    return vectors.select("block", "vec_id", "vector", "length").mapInPandas(pack, _BLOCK)


def blocks_in_reach(lengths: np.ndarray, least: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Places of the blocks whose ``longest`` vector can reach the ``least``
    score of some query, given the queries' lengths."""
    bar = np.full(len(least), -np.inf)
    np.divide(least - 1e-6, lengths * (1 + 1e-6), out=bar, where=lengths > 0)
    return np.flatnonzero(longest >= bar.min())


def _query_blocks(queries: DataFrame, size: int, blocks: np.ndarray, longest: np.ndarray) -> DataFrame:
    """Queries (block, vec_id, vector, length, least) packed by block, once for
    each vector block that they have to search."""

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        reach = blocks[blocks_in_reach(np.sqrt(own["length"].to_numpy(float)), own["least"].to_numpy(float), longest)]
        return pd.DataFrame({
            "searched": [reach], "query_ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
            "queries": [_matrix(own["vector"], size).tobytes()], "least": [own["least"].to_numpy(float).tobytes()],
        })

    queries = queries.select("block", "vec_id", "vector", "length", "least")
    packed = queries.groupBy("block").applyInPandas(pack, "searched array<long>, query_ids binary, queries binary, least binary")
    return packed.select(F.explode("searched").alias("block"), "query_ids", "queries", "least")


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, scores) of the ``k`` best vectors of a block for
    each query, those under the query's ``least`` score aside."""
    order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors), kind="stable")
    vectors, ids = vectors[order], ids[order]
    first = max(1, int(rotation.shape[1] * FIRST))
    turned, turned_queries = vectors @ rotation, queries @ rotation
    lengths = np.sqrt((turned**2).sum(axis=1))
    rest, query_rest = (np.sqrt((x[:, first:] ** 2).sum(axis=1)) for x in (turned, turned_queries))
    for q, query in enumerate(queries):
        bar, slack = least[q], 1e-6 * (1 + np.sqrt(float(query @ query)) * (lengths[0] if len(lengths) else 0))
        found_ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
        own = np.sqrt((turned_queries[q] ** 2).sum())
        for start in range(0, len(vectors), 512):
            if own * lengths[start] + slack < bar:
                break  # all further vectors are shorter
            stop = start + 512
            bound = turned[start:stop, :first] @ turned_queries[q, :first] + rest[start:stop] * query_rest[q]
            near = start + np.flatnonzero((bound + slack >= bar) & (ids[start:stop] != query_ids[q]))
            scores = vectors[near] @ query
            found_ids, found = np.concatenate((found_ids, ids[near])), np.concatenate((found, scores))
            best = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[best], found[best]
            if len(found) == k:
                bar = max(bar, found[-1])
        keep = found >= least[q]
        yield query_ids[q], found_ids[keep], found[keep]


def _search(pairs: DataFrame, rotation: np.ndarray, size: int, k: int) -> DataFrame:
    """Search pairs of a query block and a vector block."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                queries, vectors = (np.frombuffer(x, np.int64).reshape(-1, size) for x in (row.queries, row.vectors))
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                found = list(best_in_block(queries, query_ids, np.frombuffer(row.least), vectors, ids, rotation, k))
                yield pd.DataFrame({
                    "query_id": np.repeat([q for q, _, _ in found], [len(near) for _, near, _ in found]),
                    "vec_id": np.concatenate([near for _, near, _ in found]),
                    "score": np.concatenate([scores for _, _, scores in found]),
                })

    return pairs.select("query_ids", "queries", "least", "ids", "vectors").mapInPandas(search, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query vector.

    ``vectors`` has vec_id and embedding; the rows where ``is_query`` holds are
    searched against all rows but those with their own id.  Components count
    as floor(256 * x).  Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id.  Rows without an id and vectors that are null or
    hold null or non-finite components take no part.  Shorter vectors count as
    filled up with zeros.
    """
    spark = vectors.sparkSession
    known = stored(
        vectors.select("vec_id", whole_numbers("embedding").alias("vector"), is_query.alias("is_query"))
        .where("vec_id is not null and vector is not null")
        .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)),
        "inner-products",
    )
    rows, queries, size = known.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    if not queries or not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(known, size)
    by_length = known.repartitionByRange(-(-rows // BLOCK_ROWS), F.desc("length"), "vec_id")
    blocks = stored(_blocks(by_length.withColumn("block", F.spark_partition_id().cast("long")), size, BLOCK_ROWS), "inner-products")

    query_blocks = -(-queries // QUERY_ROWS)
    asked = known.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))

    # One number for each block; the first block has the longest vectors.
    sizes = sorted(blocks.groupBy("block").agg(F.max("longest")).collect())
    numbers, longest = np.array([r[0] for r in sizes]), np.array([r[1] for r in sizes])

    def search(asked: DataFrame, chosen: slice) -> DataFrame:
        # Tasks of a given number: these rows are few but take long.
        tasks = min(len(numbers[chosen]), int(spark.conf.get("spark.sql.shuffle.partitions"))) or 1
        queries = _query_blocks(asked, size, numbers[chosen], longest[chosen]).repartition(tasks, "block")
        return _search(queries.join(blocks.drop("longest").repartition(tasks, "block"), "block"), rotation, size, k)

    first = stored(search(asked.withColumn("least", F.lit(float("-inf"))), slice(0, 1)), "inner-products")
    least = _ranked(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    asked = asked.join(least, "vec_id", "left").fillna(float("-inf"), ["least"])
    found = first.union(search(asked, slice(1, None)))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def top_inner_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of each fiftieth vector of the data set."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
