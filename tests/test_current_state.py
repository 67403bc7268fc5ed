"""Current state of cards: the tables as they are, their record batch by batch and
the streamed record agree, whatever the order and repetition of batches."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardspark.operators.current import current_state
from cardspark.sinks.loads import CardLoads
from cardspark.streaming.jobs import read_counts_by_year, run_counts_by_year, run_loads
from cardspark.streaming.sources import table_stream
from tests.conftest import row_bag

CARD_SCHEMA = "survey_cardid string, versionnumber bigint, modifiedon timestamp, load_date_time timestamp, note string"
DELETION_SCHEMA = "cardidlookup string, deletedon timestamp, load_date_time timestamp"


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


def cards(spark):
    rows = [
        ("a", 1, t(1), t(2), "a1"),
        ("a", 2, t(3), t(4), "a2"),
        ("a", 2, t(3), t(4), "a2"),  # exact repeat
        ("b", 5, t(1), t(2), "b-early"),
        ("b", 5, t(1), t(6), "b-late"),  # same version, later load wins
        ("c", 1, t(1), t(2), "c1"),  # deleted after its change
        ("d", 1, t(9), t(10), "d1"),  # deletion dated before its change
        ("e", 1, t(1), t(2), "e1"),
    ]
    return spark.createDataFrame(rows, CARD_SCHEMA)


def deletions(spark):
    rows = [
        ("c", t(5), t(5)),
        ("c", t(5), t(5)),  # repeated deletion acts once
        ("d", t(8), t(8)),
        ("zz", t(8), t(8)),  # unknown card
    ]
    return spark.createDataFrame(rows, DELETION_SCHEMA)


EXPECTED = {("a", 2, "a2"), ("b", 5, "b-late"), ("d", 1, "d1"), ("e", 1, "e1")}


def summary(df):
    return {(r["survey_cardid"], r["versionnumber"], r["note"]) for r in df.collect()}


def test_current_state_rules(spark):
    assert summary(current_state(cards(spark), deletions(spark))) == EXPECTED


def current(loads):
    return current_state(loads.card, loads.card_deletions)


def test_a_repeated_batch_changes_nothing(spark, scratch):
    loads = CardLoads(spark, f"{scratch}/loads")
    for _ in range(2):
        loads.add_cards(cards(spark), "crm", 0)
        loads.add_deletions(deletions(spark), "crm", 0)
        assert loads.card.count() == cards(spark).count()
        assert summary(current(loads)) == EXPECTED
    loads.add_cards(cards(spark), "crm", 1)  # the same rows loaded anew
    assert summary(current(loads)) == EXPECTED
    assert current(loads).columns == cards(spark).columns


@pytest.mark.parametrize("order", [1, -1])
def test_batches_may_come_in_any_order(spark, scratch, order):
    loads = CardLoads(spark, f"{scratch}/loads")
    c, d = cards(spark), deletions(spark)
    for batch, (lo, hi) in enumerate([(1, 3), (3, 7), (7, 28)][::order]):
        window = (F.col("load_date_time") >= F.lit(t(lo))) & (F.col("load_date_time") < F.lit(t(hi)))
        loads.add_cards(c.where(window), "crm", batch)
        loads.add_deletions(d.where(window), "crm", batch)
    assert summary(current(loads)) == EXPECTED


def test_batches_of_different_sources_all_count(spark, scratch):
    loads = CardLoads(spark, f"{scratch}/loads")
    loads.add_cards(cards(spark).where("survey_cardid = 'a'"), "crm", 0)
    loads.add_cards(cards(spark).where("survey_cardid != 'a'"), "stream", 0)
    assert summary(current(loads)) == EXPECTED | {("c", 1, "c1")}  # no deletions have arrived yet
    loads.add_deletions(deletions(spark), "stream", 0)
    assert summary(current(loads)) == EXPECTED


def test_empty_loads_give_no_cards(spark, scratch):
    loads = CardLoads(spark, f"{scratch}/loads")
    loads.add_cards(cards(spark).limit(0), "crm", 0)
    loads.add_deletions(deletions(spark).limit(0), "crm", 0)
    assert current(loads).count() == 0


def test_counts_by_year_are_updated_in_place(spark, scratch):
    schema = "survey_sahsrsyear int, survey_autostatus int"
    for i, rows in enumerate([[(2023, 1), (2024, 1), (None, None)], [(2024, 1), (2024, 2), (None, None)]]):
        _add_files(spark.createDataFrame(rows, schema), f"{scratch}/stage-{i}", f"{scratch}/feed", str(i))
        run_counts_by_year(table_stream(spark, f"{scratch}/feed", "*.parquet"), f"{scratch}/out")
    expected = [(2023, 1, 1), (2024, 1, 2), (2024, 2, 1), (None, None, 2)]
    assert row_bag(read_counts_by_year(spark, f"{scratch}/out").collect()) == row_bag(expected)
    # The table itself holds each key once.
    assert spark.read.parquet(f"{scratch}/out/counts").count() == len(expected)


def test_streamed_loads_survive_a_restart(spark, scratch):
    c, d = cards(spark), deletions(spark)
    feed = f"{scratch}/feed"
    loads = CardLoads(spark, f"{scratch}/loads")
    checkpoint = f"{scratch}/checkpoint"

    def deliver(stage: str, loaded):
        _add_files(c.where(loaded), f"{scratch}/{stage}-cards", f"{feed}/cards", stage)
        _add_files(d.where(loaded), f"{scratch}/{stage}-deletions", f"{feed}/deletions", stage)

    def run():
        run_loads(
            table_stream(spark, f"{feed}/cards", "*.parquet", max_files_per_trigger=1),
            table_stream(spark, f"{feed}/deletions", "*.parquet", max_files_per_trigger=1),
            loads,
            checkpoint,
        )

    # the first run sees the early loads; the second, started again on the
    # same checkpoint, sees only the files that arrived since
    deliver("early", F.col("load_date_time") < F.lit(t(5)))
    run()
    assert summary(current(loads)) == {("a", 2, "a2"), ("b", 5, "b-early"), ("c", 1, "c1"), ("e", 1, "e1")}
    deliver("late", F.col("load_date_time") >= F.lit(t(5)))
    run()
    assert summary(current(loads)) == EXPECTED


def _add_files(df, stage: str, target: str, prefix: str) -> None:
    """Write ``df`` to its own folder, then place its files in the fed folder
    under new names, as a loader would."""
    df.coalesce(1).write.parquet(stage)
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(stage, name), os.path.join(target, f"{prefix}-{name}"))
