"""Completion curves, town rates and margins of error against plain computations."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardspark.operators.history import card_periods
from cardspark.operators.resampling import weighted_totals
from cardspark.plans.estimates import survey_total_margins, town_vacancy_rates
from cardspark.plans.extract import CardData, current_extract
from cardspark.plans.history import completion_curve
from cardspark.plans.surveys import nonresponse_weights

DATA_SETS = ["sf0.001", "odd"]


def code(provinceid):
    return provinceid if provinceid and re.fullmatch("[0-9]{2}", provinceid) else None


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_completion_curve_counts_open_cards_while_observed(spark, data_root, data_set):
    data = CardData(spark, f"{data_root}/{data_set}")
    complete = data.option_labels.where("entity = 'card' and attribute = 'survey_autostatus' and lang = 1033 and label = 'Complete data'").first()["code"]
    start, newest = {}, {}
    for r in data.card.select("survey_cardid", "createdon", "versionnumber", "load_date_time", "survey_sahsrsyear").collect():
        start[r[0]] = min(start.get(r[0], r[1]), r[1])
        newest[r[0]] = max(newest.get(r[0], (r[2], r[3])), (r[2], r[3], r[4]), key=lambda x: x[:2] + (len(x),))
    history = defaultdict(list)
    for r in card_periods(data.card, data.card_deletions).select("survey_cardid", "versionnumber", "valid_from", "valid_to", "survey_autostatus").collect():
        history[r[0]].append(r)
    last = max(r["valid_from"] for versions in history.values() for r in versions)
    observed = defaultdict(list)
    for card, versions in history.items():
        done = min((r["valid_from"] for r in versions if r["survey_autostatus"] == complete), default=None)
        end = done or max(versions, key=lambda r: r["versionnumber"])["valid_to"] or last
        observed[newest[card][2]].append((max((end - start[card]) // dt.timedelta(days=1), 0), done is not None))
    want = {}
    for year, cards in observed.items():
        still_open = 1.0
        for days in sorted({d for d, done in cards if done}):
            at_risk, completed = sum(d >= days for d, _ in cards), sum(d == days and done for d, done in cards)
            still_open *= 1 - completed / at_risk
            want[year, days] = (at_risk, completed, pytest.approx(1 - still_open))
    assert {(r["surveyyear"], r["days"]): tuple(r)[2:] for r in completion_curve(spark, data.base).collect()} == want


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_town_rates(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    towns = defaultdict(lambda: [0, 0])
    for r in current_extract(CardData(spark, folder)).collect():
        town = " ".join(r["address"].rpartition(",")[2].split()).lower() or None if "," in (r["address"] or "") else None
        for units, vacant in zip(("q20_bachunit", "q20_bed1unit", "q20_bed2unit", "q20_bed3unit", "q20_bed4unit"),
                                 ("q24_vunitbach", "q24_vunit1bed", "q24_vunit2bed", "q24_vunit3bed", "q24_vunit4bed")):
            if r[units] is not None and r[vacant] is not None and r[units] >= 0 and r[vacant] >= 0:
                towns[r["surveyyear"], code(r["provinceid"]), town][0] += r[units]
                towns[r["surveyyear"], code(r["provinceid"]), town][1] += r[vacant]
    areas = defaultdict(list)
    for key, (n, v) in towns.items():
        if n > 0:
            areas[key[:2]].append((key, n, v))
    want = {}
    for found in areas.values():
        units = sum(n for _, n, _ in found)
        mean = sum(v for _, _, v in found) / units
        real = max(sum(n * (v / n - mean) ** 2 for _, n, v in found) / units - mean * len(found) / units, 0)
        for key, n, v in found:
            rate = mean + (v / n - mean) * real / (real + mean / n) if real else mean
            want[key] = (n, v, pytest.approx(v / n), pytest.approx(rate, abs=1e-9))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in town_vacancy_rates(spark, folder).collect()} == want


def test_margins_equal_those_of_drawing_respondents_one_by_one(spark):
    # Made-up cards: (id, year, province, dwelling type, complete, units).
    random = np.random.default_rng(5)
    cards = [
        (i, 2024, ["10", "35", None][i % 3], ["House", "Flat"][i // 3 % 2], bool(i % 4), int(random.gamma(2, 20)) if i % 7 else None) for i in range(300)
    ]
    people = [c for c in cards if c[4]]

    def totals(drawn):
        weight = {(p, d): 1.0 for _, _, p, d, _, _ in cards}
        for _ in range(20):
            for by in (0, 1):
                for value in {k[by] for k in weight}:
                    have = sum(weight[c[2:4]] for c in drawn if c[2 + by] == value)
                    wanted = sum(c[2 + by] == value for c in cards)
                    for k in weight:
                        if k[by] == value and have:
                            weight[k] *= wanted / have
        return [sum(weight[c[2:4]] * (c[5] or 0) for c in drawn if c[2] == p) for p in ("10", "35", None)]

    draws = np.array([totals([people[i] for i in random.integers(len(people), size=len(people))]) for _ in range(300)])
    frame = spark.createDataFrame(cards, "id long, year int, province string, dwelling string, complete boolean, units int")
    got = {r["province"]: r for r in weighted_totals(frame, "year", ["province", "dwelling"], F.col("complete"), ["units"], "id").collect()}
    for province, estimate, margin in zip(("10", "35", None), totals(people), 1.96 * draws.std(axis=0)):
        assert got[province]["estimate"] == pytest.approx(estimate)
        assert got[province]["margin"] == pytest.approx(margin, rel=0.2)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_weighted_totals_use_the_weights_of_complete_cards(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    weights = {r["survey_cardid"]: r["weight"] for r in nonresponse_weights(spark, folder).collect()}
    want = defaultdict(float)
    for r in current_extract(CardData(spark, folder)).collect():
        if r["survey_cardid"] in weights:
            for measure, column in (("units", "q18_totutct"), ("subsidised_units", "q19_totsbzutct"), ("new_households", "q22_totoccupiednewhh")):
                want[r["surveyyear"], code(r["provinceid"]), measure] += weights[r["survey_cardid"]] * (r[column] or 0)
    got = {tuple(r)[:3]: r["estimate"] for r in survey_total_margins(spark, folder).collect()}
    assert got == pytest.approx(dict(want))
