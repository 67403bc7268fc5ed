"""Long-form answers, non-response weights and the next survey's list, each
against a plain computation over collected rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cardspark.operators.raking import raking_weights
from cardspark.plans.extract import CardData, current_extract
from cardspark.plans.surveys import card_answers, next_survey_frame, nonresponse_weights

DATA_SETS = ["sf0.001", "odd"]


def current(spark, folder):
    return [r.asDict() for r in current_extract(CardData(spark, folder)).collect()]


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_answers_restore_the_extract(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    want = {
        (card["survey_cardid"], card["surveyyear"], int(re.findall(r"\d+", c)[0]), c, str(value))
        for card in current(spark, folder)
        for c, value in card.items()
        if re.match(r"q\d+_", c) and value is not None
    }
    got = [tuple(r) for r in card_answers(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_weights_equal_raking_card_by_card(spark):
    # Made-up cards: (id, year, province, dwelling type, complete).
    cards = [
        (i, 2024 if i % 3 else None, [None, "10", "35", "59"][i % 4], ["House", "Flat", None][i // 2 % 3], i % 5 < 3 and i % 4 != 3)
        for i in range(120)
    ]
    want = {c[0]: 1.0 for c in cards if c[4]}
    for year in (2024, None):
        for _ in range(20):
            for by in (2, 3):
                for value in {c[by] for c in cards}:
                    here = [c for c in cards if c[1] == year and c[by] == value]
                    have = sum(want[c[0]] for c in here if c[4])
                    for c in here:
                        if c[4]:
                            want[c[0]] *= len(here) / have
    df = spark.createDataFrame(cards, "id int, year int, province string, dwelling string, complete boolean")
    got = {r["id"]: r["weight"] for r in raking_weights(df, "year", ["province", "dwelling"], F.col("complete")).collect()}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_every_complete_card_has_a_weight(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    got = nonresponse_weights(spark, folder).collect()
    complete = [c["survey_cardid"] for c in current(spark, folder) if c["auto_status"] == "Complete data"]
    assert sorted(r["survey_cardid"] for r in got) == sorted(complete)
    assert all(r["weight"] > 0 for r in got)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_next_survey_is_prefilled_from_latest_values(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    kept = {}
    for card in sorted(current(spark, folder), key=lambda c: (c["modifiedon"], c["survey_cardid"])):
        if card["structidlookup"] is not None and card["surveyyear"] is not None:
            kept.setdefault(card["structidlookup"], {})[card["surveyyear"]] = card

    def latest(surveys, column, valid=lambda v: v.strip(" ") != ""):
        found = [surveys[y][column] for y in sorted(surveys) if surveys[y][column] is not None and valid(surveys[y][column])]
        return found[-1] if found else None

    want = set()
    for s in CardData(spark, folder).structure.where("statecode = 0").collect():
        surveys = kept.get(s["structure_guid"], {})
        address, units = latest(surveys, "address"), latest(surveys, "q18_totutct", lambda v: True)
        want.add((
            s["structure_guid"], s["structure_number"], max(surveys, default=None),
            s["street_address"] if address is None else address,
            latest(surveys, "q2_contact_primary"), latest(surveys, "dweltype"),
            latest(surveys, "q11_buildyear", lambda v: 1800 <= v <= 2026),
            s["total_units"] if units is None else units,
        ))
    got = [tuple(r) for r in next_survey_frame(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
