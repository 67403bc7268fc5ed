"""Prepare a document corpus for training.

Stages run in order; each gets the documents that the one before it kept,
reread from storage:

* quality: documents under the quality threshold go;
* near duplicates: one document of each near-duplicate group stays;
* benchmark leaks: documents that contain benchmark passages go;
* secrets: passwords and keys in texts are replaced by their kind;
* tokens: texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.benchmark_leaks import benchmark_leaks
from cardspark.llm.byte_pairs import RANK_FILE, encode_corpus, read_ranks
from cardspark.llm.near_duplicates import near_duplicate_groups
from cardspark.llm.quality import THRESHOLD, fit_quality, quality_score
from cardspark.llm.secrets import mask_secrets
from cardspark.llm.storage import stored
from cardspark.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", model) >= THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group.  Documents without an
    id stay; of rows that repeat an id, one stays."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted anew."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document.  The rank file is in the folder that
    TOKENIZER_DIR names."""
    ranks = read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    return encode_corpus(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the data set in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
