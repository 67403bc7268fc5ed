"""Document quality learned from preferences.

Labelled documents are paired, a good one against a bad one.  A Bradley-Terry
model gives each document a score, linear in features of its text, such that
the difference of two scores is the log-odds that the first is preferred; it
is fitted by logistic loss on feature differences.  The score quantile at the
share of bad labels is the threshold.  Scores are then moved so that the
threshold comes to ``THRESHOLD`` on a scale from 0 to 1.

Features say how a text is written, in any language: how often characters of
one class follow those of another, and how often words and word triples
repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.sampling import held_out
from cardspark.llm.storage import stored
from cardspark.llm.words import shingle_hashes, word_hashes
from cardspark.sources.tables import read_table

THRESHOLD = 0.3
PARTNERS = 4  # pairs that each labelled document is in, at least
GROUP = 5_000  # labelled documents that are paired in one task
LEAST_IN_GROUP = 50  # of these, documents of the rarer kind

# Classes of bytes: other signs, small letters and letters outside ASCII,
# capitals, digits, blanks, line ends, sentence marks, table and markup signs.
_CLASSES = np.zeros(256, np.int64)
for _class, _members in enumerate(
    [[*range(97, 123), *range(128, 256)], range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:'\"()-?", b"|<>{}[]=/\\_"], 1
):
    _CLASSES[list(_members)] = _class
N_FEATURES = 64 + 4


def features(text: str | None) -> np.ndarray:
    """The features of one text, each between 0 and 1 or a small number."""
    data = (text or "").encode()
    row = np.zeros(N_FEATURES)
    if len(data) > 1:
        classes = _CLASSES[np.frombuffer(data, np.uint8)]
        row[:64] = np.sqrt(np.bincount(classes[:-1] * 8 + classes[1:], minlength=64) / (len(data) - 1))
    words, counts = word_hashes([data])
    if len(words):
        triples = shingle_hashes(words, counts, 3)[0]
        row[64:] = len(np.unique(words)) / len(words), len(np.unique(triples)) / len(triples), np.log1p(len(words)) / 10, len(words) / len(data)
    return row


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the score at the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Scores from 0 to 1; the threshold is at ``THRESHOLD``."""
        raw = np.array([features(t) @ self.weights for t in texts]).reshape(len(texts)) - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def paired(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Good rows minus others.  Every row is in ``PARTNERS`` pairs or more."""
    chosen, most = np.random.default_rng(7), max(good.sum(), (~good).sum())

    def dealt(kind: np.ndarray) -> np.ndarray:
        return rows[np.concatenate([np.resize(chosen.permutation(kind), most) for _ in range(PARTNERS)])]

    return dealt(np.flatnonzero(good)) - dealt(np.flatnonzero(~good))


def _pair_sums(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the logistic loss, summed over pairs, and the
    number of pairs in each field of the last line."""
    lost = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
    curve = (differences * (lost * (1 - lost))[:, None]).T @ differences
    return np.vstack([curve, differences.T @ lost, np.full(len(weights), len(differences))])


def _fitted(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float = 1e-4) -> np.ndarray:
    """Weights that minimise the penalised logistic loss, by Newton steps."""
    weights = np.zeros(size)
    for _ in range(25):
        *curve, slope, pairs = sums(weights)
        step = np.linalg.solve(np.array(curve) / pairs + penalty * np.eye(size), slope / pairs - penalty * weights)
        weights = weights + step * min(1, 3 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_preferences(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit a model to feature rows and whether each is good.  Without rows of
    both kinds nothing is preferred, and every text passes."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(rows.shape[1]), -1.0)
    scale = rows.std(axis=0) + 1e-6
    differences = paired(rows, good) / scale
    weights = _fitted(lambda w: _pair_sums(differences, w), rows.shape[1]) / scale
    ranked, cut = np.sort(rows @ weights), int((~good).sum())
    return QualityModel(weights, float(ranked[cut - 1] + ranked[cut]) / 2)


def _unpacked(rows: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES).astype(float)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t).astype(np.float32).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["doc_id", "row"])


def _pair_rows(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "row"])
    good = group["good"].to_numpy(bool)
    found = paired(_unpacked(group["row"]), good) if good.any() and not good.all() else np.empty((0, N_FEATURES))
    return pd.DataFrame({"row": [x.tobytes() for x in found.astype(np.float32)]})


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of`` over all packed rows; a task sends one small array."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_unpacked(batch.column(0).to_pylist())) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return sum(np.frombuffer(x[0]).reshape(-1, N_FEATURES) for x in rows.select("row").mapInArrow(part, "total binary").collect())


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn quality from all labelled documents outside the held-out fifth.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0
    bad).  Documents are dealt over groups, and pairs are made within each.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    learned = docs.where(~held_out("doc_id") & F.col("doc_id").isNotNull()).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(learned.mapInArrow(_feature_rows, f"doc_id {kind}, row binary").join(known, "doc_id"), "quality")
    counts = dict(rows.groupBy("good").count().collect())
    if len(counts) < 2:
        return fit_preferences(np.empty((0, N_FEATURES)), np.empty(0, bool))
    n, fewer = sum(counts.values()), min(counts, key=counts.get)
    groups = -(-n // GROUP)
    # Rows of the rarer kind go to several groups if need be, so that none lacks them.
    copies = min(groups, -(-LEAST_IN_GROUP * groups // counts[fewer]))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == fewer, copies - 1).otherwise(0)))
    dealt = rows.select("*", copy.alias("copy")).withColumn("group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)))
    pairs = stored(dealt.groupBy("group").applyInPandas(_pair_rows, "row binary"), "quality")

    total, squares = _summed(rows, lambda x: np.array([x.sum(axis=0), (x * x).sum(axis=0)])) / n
    scale = np.sqrt(np.maximum(squares - total * total, 0)) + 1e-6
    weights = _fitted(lambda w: _summed(pairs, lambda x: _pair_sums(x / scale, w)), N_FEATURES) / scale

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_unpacked(batch.column(0).to_pylist()) @ weights)], names=["score"])

    # The scores on both sides of the share of bad labels.
    shares = [(counts[False] - 0.5) / n, (counts[False] + 0.5) / n]
    around = rows.select("row").mapInArrow(scores, "score double").agg(F.percentile_approx("score", shares, 1_000_000)).first()[0]
    return QualityModel(weights, sum(around) / 2)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The quality of a text from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
