"""Card history: periods follow the rules, do not depend on the order of loads,
and agree with the current state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspark.operators.current import current_state
from cardspark.operators.history import card_periods
from cardspark.plans.extract import CardData
from cardspark.sinks.loads import CardLoads

CARD_SCHEMA = "survey_cardid string, versionnumber bigint, modifiedon timestamp, load_date_time timestamp"


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


CARDS = [
    ("a", 1, t(1), t(1)),
    ("a", 2, t(5), t(6)),
    ("a", 2, t(5), t(6)),  # exact repeat
    ("b", 1, t(1), t(1)),  # deleted, then revived by version 2
    ("b", 2, t(9), t(9)),
    ("c", 1, t(8), t(8)),  # never valid: version 2 is older in time
    ("c", 2, t(3), t(9)),
    ("d", 1, t(4), t(4)),  # deleted at the moment it became valid
    ("e", 1, t(2), t(2)),  # reloaded later with another time of change
    ("e", 1, t(3), t(7)),
    ("f", 1, t(6), t(6)),  # deletion dated before the card
]
DELETIONS = [("b", t(4)), ("b", t(6)), ("b", t(4)), ("d", t(4)), ("f", t(5)), ("unknown", t(5))]
EXPECTED = {
    ("a", 1, t(1), t(5), "replaced"),
    ("a", 2, t(5), None, None),
    ("b", 1, t(1), t(4), "deleted"),
    ("b", 2, t(9), None, None),
    ("c", 2, t(3), None, None),
    ("e", 1, t(3), None, None),
    ("f", 1, t(6), None, None),
}


def periods(df):
    rows = df.select("survey_cardid", "versionnumber", "valid_from", "valid_to", "ended_by").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_periods_follow_replacements_and_deletions(spark):
    deletions = spark.createDataFrame(DELETIONS, "cardidlookup string, deletedon timestamp")
    assert periods(card_periods(spark.createDataFrame(CARDS, CARD_SCHEMA), deletions)) == EXPECTED


@pytest.mark.parametrize("step", [1, -1])
def test_history_takes_loads_in_any_order(spark, scratch, step):
    loads = CardLoads(spark, f"{scratch}/loads")
    cards, deletions = CARDS[::step], DELETIONS[::step]
    for i in range(3):
        loads.add_cards(spark.createDataFrame(cards[i * 4:i * 4 + 4], CARD_SCHEMA), "crm", i)
        loads.add_deletions(spark.createDataFrame(deletions[i * 2:i * 2 + 2], "cardidlookup string, deletedon timestamp"), "crm", i)
    assert periods(card_periods(loads.card, loads.card_deletions)) == EXPECTED


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_open_periods_are_the_current_cards(spark, data_root, data_set):
    data = CardData(spark, f"{data_root}/{data_set}")
    history = card_periods(data.card, data.card_deletions)
    assert set(history.columns) == {*data.card.columns, "valid_from", "valid_to", "ended_by"}
    key = ["survey_cardid", "versionnumber"]
    assert sorted(history.where(F.col("valid_to").isNull()).select(key).collect()) == sorted(
        current_state(data.card, data.card_deletions).select(key).collect()
    )
