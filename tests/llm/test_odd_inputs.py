"""Every operator on empty tables and on rows with nulls, empty and very long
texts, repeats, and columns whose names could clash with its own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardspark.llm.benchmark_leaks import benchmark_leaks
from cardspark.llm.byte_pairs import RANK_FILE, encode_corpus, read_ranks
from cardspark.llm.chat_format import format_chats, turns_as_replies
from cardspark.llm.language import fit_languages, language_of, language_samples
from cardspark.llm.licenses import find_licenses
from cardspark.llm.near_duplicates import near_duplicate_groups
from cardspark.llm.quality import fit_quality, quality_score
from cardspark.llm.secrets import mask_secrets, secrets
from cardspark.llm.top_inner_products import top_inner_products
from cardspark.llm.web_archives import normalise_archives, read_archives, write_archives

LONG = "one two three four five six seven " * 20_000
# Made-up rows; ``node``, ``row``, ``group`` and ``block`` are names that operators use inside.
ROWS = [
    (1, None, "en", "a", None), (2, "", None, "b", 0), (3, LONG, "en", None, 5), (4, "same words here", "fr", "c", 1),
    (4, "same words here", "fr", "c", 1), (5, "same words here", "fr", "c", 1), (None, "no id", "en", "c", 1), (6, " \n\t", "en", "c", 3),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(request, spark, tmp_path_factory):
    frame = spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)
    for name in ("node", "row", "group", "block", "found", "kept"):
        frame = frame.withColumn(name, F.lit("x"))
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    frame.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def test_near_duplicates(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    want = {(1, 0, 1, True), (2, 0, 2, True), (3, 7, 3, True), (4, 1, 4, True), (5, 1, 4, False), (None, 1, None, True), (6, 0, 6, True)}
    assert got == (want if docs.count() else set())


def test_one_row_per_document(docs, ranks, spark):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    quality = fit_quality(docs, labels)
    languages = fit_languages(language_samples(docs))
    out = docs.select("*", secrets("text").alias("secrets"), mask_secrets("text").alias("masked"),
                      quality_score("text", quality).alias("score"), language_of("text", languages).alias("language")).collect()
    assert len(out) == docs.count()
    for r in out:
        assert r["secrets"] == [] and r["masked"] == r["text"] and 0 <= r["score"] <= 1
        assert (r["language"]["lang_pred"] == "und") == (not (r["text"] or "").strip())
    assert find_licenses(docs).count() == docs.count()
    assert set(docs.columns) < set(find_licenses(docs).columns)


def test_encoding(docs, ranks):
    got = sorted((r["doc_id"] or 0, len(r["ids"])) for r in encode_corpus(docs, ranks).collect())
    assert [i for i, _ in got] == sorted(r["doc_id"] or 0 for r in docs.collect())
    assert all((size == 0) == (i in (1, 2)) for i, size in got)


def test_benchmark_leaks(docs, spark):
    items = spark.createDataFrame([(1, LONG[:200]), (2, None), (3, "short"), (1, LONG[:200])], "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()]
    assert set(got) == ({(3, 1)} if docs.count() else set())
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_pipeline_stages(docs, spark, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder)
    ids = sorted(r["doc_id"] or 0 for r in got.collect())
    assert ids == ([0, 1, 2, 3, 4, 6] if docs.count() else [])


def test_archives(docs, scratch):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a b\n").alias("url"), F.col("text").alias("html"), "row")
    index = normalise_archives(write_archives(pages, f"{scratch}/a", "2024-01-01T00:00:00Z"), f"{scratch}/b")
    got = {(r["page_id"], r["record_type"], r["refers_to"]) for r in read_archives(index).collect()}
    want = {(1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "revisit", 5), (5, "response", None),
            (None, "response", None), (6, "response", None)}
    assert got == (want if docs.count() else set())


def test_chats(docs):
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(None).cast("long").alias("turn"), F.col("lang").alias("role"), "text", "row")
    got = {r["conv_id"] for r in format_chats(turns_as_replies(turns)).collect()}
    assert got == {r["doc_id"] for r in docs.collect() if r["doc_id"]}


def test_inner_products(spark):
    # Made-up vectors: null, with a null, not finite, too short, and repeated.
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [3.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("block", F.lit("x"))
    got = sorted(tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0, 3).collect())
    unit = 256 * 256
    assert got == [(0, 1, 6, 5 * unit), (0, 2, 7, 5 * unit), (0, 3, 5, 3 * unit)]
    assert top_inner_products(vectors.limit(0), F.lit(True)).count() == 0
