"""The language of a text by cross-parsing.

Sample text of each language becomes a suffix automaton, which accepts every
passage of the sample.  A text is read through each automaton in the longest
phrases that the sample contains.  The language whose sample needs the fewest
phrases wins: the phrase count, times the bits that name a place in the
sample, measures how well the sample describes the text.

Letters count in lower case; everything between letters is one kind of gap.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspark.llm.sampling import held_out
from cardspark.sources.tables import read_table

SAMPLE_CHARS = 30_000  # of sample text for each language
SAMPLE_DOCS = 80  # for each language, in equal shares
ALPHABET = 64  # numbers of letters; the most frequent have their own, others share one with a few
SEGMENT = 256  # phrases end here at the latest, in every language
PIECE_CHARS = 2_000_000
UNKNOWN = "und"


def _automaton(sample: np.ndarray) -> np.ndarray:
    """Next state by state and letter, of all passages of ``sample``; 0 is the
    start, and also means that no passage goes on so."""
    moves, suffix, length, last = [{}], [-1], [0], 0
    for letter in sample.tolist():
        new = len(moves)
        moves.append({}), suffix.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = suffix[at]
        if at >= 0:
            target = moves[at][letter]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target])), suffix.append(suffix[target]), length.append(length[at] + 1)
                suffix[target] = copy
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = suffix[at]
                target = copy
            suffix[new] = target
        last = new
    table = np.zeros((len(moves), ALPHABET), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


def _parser(sample: np.ndarray) -> np.ndarray:
    """The automaton's moves, doubled, with 1 added where a phrase ends and the
    next one starts with the letter just read."""
    table = _automaton(sample)
    return np.where(table > 0, table * 2, table[0] * 2 + 1).astype(np.int32).ravel()


@dataclass(frozen=True)
class LanguageModel:
    """The letters' numbers by code point and the languages' parsers."""

    letters: np.ndarray
    languages: list[str]
    parsers: list[np.ndarray]
    bits: list[float]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and the number of letters by text."""
        codes = self.letters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        letters = np.diff(np.concatenate(([0], np.cumsum(codes > 0)))[ends], prepend=0)
        cuts = -(-sizes // SEGMENT)
        text = np.repeat(np.arange(len(texts)), cuts)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * SEGMENT
        size = np.minimum(sizes[text] - first, SEGMENT)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], (first + (ends - sizes)[text])[order], size[order]
        active = np.searchsorted(-size, -np.arange(SEGMENT), side="left")
        columns = [codes[start[:n] + i] for i, n in enumerate(active) if n]
        counts = np.zeros((len(texts), len(self.parsers)), np.int64)
        for k, parser in enumerate(self.parsers):
            state, ended = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
            for column in columns:
                move = parser[state[: len(column)] * ALPHABET + column]
                ended[: len(column)] += move & 1
                state[: len(column)] = move >> 1
            counts[:, k] = np.bincount(text, ended, minlength=len(texts))
        return counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text, and its share of the likelihood."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        counts, letters = self.phrases(texts)
        bits = counts * self.bits
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.clip(bits.min(axis=1)[:, None] - bits, -1000, 0)).sum(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0).tolist()


def fit_languages(samples: dict[str, str]) -> LanguageModel:
    """Build the model from one sample text per language."""
    lower = {name: text.lower() for name, text in sorted(samples.items())}
    frequent = Counter(c for text in lower.values() for c in text if c.isalpha()).most_common(ALPHABET - 2)
    numbers = {c: i for i, (c, _) in enumerate(frequent, 2)}
    letters = np.array(
        [numbers.get(chr(i).lower(), i % (ALPHABET - 1) + 1) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint8
    )
    parsers = [_parser(letters[np.frombuffer(t.encode("utf-32-le"), np.uint32)]) for t in lower.values()]
    return LanguageModel(letters, list(lower), parsers, [float(np.log2(len(t) + 2)) for t in lower.values()])


def language_samples(docs: DataFrame) -> dict[str, str]:
    """Sample text per language from documents outside the held-out fifth: the
    ``SAMPLE_DOCS`` documents with the least id hashes, cut to what it takes to
    fill ``SAMPLE_CHARS``."""
    known = docs.where(~held_out("doc_id") & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    chosen = (
        known.select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .withColumn("at", F.row_number().over(order))
        .where(F.col("at") <= SAMPLE_DOCS)
    )
    # Short documents leave their share to the others, so the shares grow until the sample is full.
    texts = chosen.groupBy("lang").agg(F.collect_list("text").alias("texts")).withColumn(
        "share", F.expr(f"""aggregate(array_sort(transform(texts, x -> length(x))), named_struct('left', {SAMPLE_CHARS}L, 'texts', size(texts), 'share', 0L),
            (s, n) -> named_struct('left', s.left - least(n, s.left div s.texts), 'texts', s.texts - 1, 'share', s.left div s.texts), s -> s.share)""")
    )
    rows = texts.select("lang", F.expr("array_join(transform(texts, x -> substring(x, 1, int(share))), '\n')").alias("text")).collect()
    return {r["lang"]: r["text"] for r in rows}


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """The language of a text: a struct of lang_pred and score.  A null text
    and one without letters are ``und``, with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # bounded by SAMPLE_CHARS for each language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts, found, piece, held = texts.fillna("").tolist(), [], [], 0
        for t in [*texts, None]:
            if t is None or piece and held + len(t) > PIECE_CHARS:
                found += zip(*shared.value.predict(piece)) if piece else []
                piece, held = [], 0
            if t is not None:
                piece.append(t)
                held += len(t)
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(language_samples(docs))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
