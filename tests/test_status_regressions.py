"""Moves back of a card's automatic workflow status between versions, on
card rows built for the test from one real row of the small data set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardspark.plans.profiles import STATUS_REGRESSIONS_SQL, status_regressions
from tests.conftest import duck, row_bag

NOT_STARTED, IN_PROGRESS, PARTIAL, COMPLETE, UNKNOWN = 100000000, 100000001, 100000002, 100000003, 100000054


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, 12, 0, tzinfo=dt.timezone.utc)


# (card GUID, version, load day, status)
VERSIONS = [
    # complete, then in progress: one move back
    ("a", 1, 1, COMPLETE),
    ("a", 2, 2, IN_PROGRESS),
    # a move back across an unknown code and a missing status
    ("b", 1, 1, PARTIAL),
    ("b", 2, 2, UNKNOWN),
    ("b", 3, 3, None),
    ("b", 4, 4, NOT_STARTED),
    # version 2 loaded twice: the later load (complete) counts, so no move back
    ("c", 1, 1, PARTIAL),
    ("c", 2, 2, NOT_STARTED),
    ("c", 2, 5, COMPLETE),
    # forward only
    ("d", 1, 1, NOT_STARTED),
    ("d", 2, 2, IN_PROGRESS),
    ("d", 3, 3, COMPLETE),
    # a move back, but the card is deleted
    ("e", 1, 1, COMPLETE),
    ("e", 2, 2, NOT_STARTED),
    # versions loaded out of order: ordered by version, not by load
    ("f", 2, 1, IN_PROGRESS),
    ("f", 1, 2, COMPLETE),
    # a row without a version number is ignored
    ("g", 1, 1, COMPLETE),
    ("g", None, 2, NOT_STARTED),
]


def build(spark, data_root, folder):
    source = f"{data_root}/sf0.001"
    template = spark.read.parquet(f"{source}/card.parquet").limit(1)
    rows = spark.createDataFrame(
        [(g, v, t(d), s) for g, v, d, s in VERSIONS],
        "g string, v long, loaded timestamp, s int",
    )
    card = rows.crossJoin(template).select(
        *[
            F.col("g").alias(c) if c == "survey_cardid"
            else F.col("v").alias(c) if c == "versionnumber"
            else F.col("loaded").alias(c) if c in ("load_date_time", "modifiedon")
            else F.col("s").alias(c) if c == "survey_autostatus"
            else F.col(c)
            for c in template.columns
        ]
    )
    card.write.parquet(f"{folder}/card.parquet")
    deletions = spark.read.parquet(f"{source}/card_deletions.parquet").limit(1)
    deletions.select(
        *[
            F.lit("e").alias(c) if c == "cardidlookup" else F.lit(t(9)).alias(c) if c == "deletedon" else F.col(c)
            for c in deletions.columns
        ]
    ).write.parquet(f"{folder}/card_deletions.parquet")
    for name in ("option_labels", "structure", "province_state"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_status_regressions_on_built_versions(spark, data_root, scratch):
    build(spark, data_root, scratch)
    got = status_regressions(spark, scratch)
    found = sorted((r.survey_cardid, r.from_version, r.from_status, r.to_version, r.to_status) for r in got.collect())
    assert found == [
        ("a", 1, "Complete data", 2, "In progress"),
        ("b", 1, "Partial data", 4, "Not started"),
        ("f", 1, "Complete data", 2, "In progress"),
    ]
    want = duck(scratch).execute(STATUS_REGRESSIONS_SQL)
    assert got.columns == [d[0] for d in want.description]
    assert row_bag(got.collect()) == row_bag(want.fetchall())
