"""Checks and profiles of the card tables, each against a plain computation
over the rows of the tables or rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cardspark.operators.checks import codebook_problems, schema_problems
from cardspark.operators.current import CURRENT_CARDS_SQL
from cardspark.plans import profiles
from tests.conftest import duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def plain(text: str | None) -> str | None:
    return None if text is None else " ".join(text.split()).lower()


def test_estimates_of_distinct_structures_are_close(spark, folder):
    want = duck(folder).execute(
        "SELECT survey_sahsrsyear, count(*), count(DISTINCT survey_structureid) FROM card GROUP BY ALL"
    ).fetchall()
    got = {r["surveyyear"]: r for r in profiles.distinct_structures_approx(spark, folder).collect()}
    assert set(got) == {year for year, _, _ in want}
    for year, rows, structures in want:
        assert got[year]["n_rows"] == rows
        assert abs(got[year]["approx_structures"] - structures) <= max(1, 0.05 * structures)


def test_top_other_answers(spark, folder):
    columns = profiles.OTHER_TEXT_COLUMNS
    want = set()
    rows = duck(folder).execute(f"SELECT {', '.join(columns)} FROM ({CURRENT_CARDS_SQL})").fetchall()
    for column, values in zip(columns, zip(*rows)):
        counts = Counter(filter(None, map(plain, values)))
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:3]
        want |= {(column, rank, value, n) for rank, (value, n) in enumerate(best, 1)}
    assert want
    assert {tuple(r) for r in profiles.other_answer_top_values(spark, folder, top=3).collect()} == want


def test_cards_without_a_structure_match_by_address(spark, folder):
    con, at = duck(folder), defaultdict(list)
    for guid, address in con.execute("SELECT structure_guid, street_address FROM structure").fetchall():
        at[plain(address)].append(guid)
    cards = con.execute(
        f"SELECT survey_cardid, survey_address FROM ({CURRENT_CARDS_SQL}) WHERE survey_structureid IS NULL AND survey_address IS NOT NULL"
    ).fetchall()
    want = Counter((card, guid, len(at[plain(address)])) for card, address in cards for guid in at[plain(address)])
    assert Counter(tuple(r) for r in profiles.card_address_match(spark, folder).collect()) == want


def test_codebook_problems(spark):
    # Made-up labels: 1033 is English, 1036 French.
    labels = [("card", "a", 1, 1033, "Yes"), ("card", "a", 1, 1033, "No"), ("card", "a", 2, 1036, "Oui"), ("card", "A", 3, 1033, "Maybe"),
              ("card", "gone", 1, 1033, "Yes"), ("structure", "other", 1, 1033, "Yes"), ("card", "a", 4, 1033, "Same"), ("card", "a", 4, 1033, "Same")]
    rows = spark.createDataFrame(labels, "entity string, attribute string, code int, lang int, label string")
    assert {tuple(r) for r in codebook_problems(rows, ["A", "b"]).collect()} == {
        ("card", "a", 1, 1033, "conflict"), ("card", "a", 2, None, "no_english"), ("card", "gone", None, None, "unused_attribute")}


def test_schema_problems(spark, folder):
    assert profiles.card_schema_check(spark, folder).count() == 0
    card = spark.read.parquet(f"{folder}/card.parquet")
    broken = card.drop("survey_address").withColumn("survey_sahsrsyear", card["survey_sahsrsyear"].cast("boolean"))
    assert {(c, p) for c, p, _ in schema_problems(broken.schema)} == {("survey_address", "missing"), ("survey_sahsrsyear", "type")}


def test_card_changes(spark, folder):
    inside = "load_date_time > TIMESTAMP '2024-01-01' AND load_date_time <= TIMESTAMP '2025-01-01'"
    want = duck(folder).execute(f"""
        SELECT survey_cardid, 'upsert', max(versionnumber) FROM card WHERE {inside} GROUP BY ALL
        UNION ALL SELECT DISTINCT cardidlookup, 'delete', NULL FROM card_deletions WHERE {inside}""").fetchall()
    assert want
    got = profiles.card_changes_since(spark, folder).select("survey_cardid", "change", "versionnumber").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_repeated_rows_are_found_without_joining_wide_rows(spark, data_root):
    repeats = profiles.exact_repeat_rows(spark, f"{data_root}/sf0.001")
    assert "Join" not in repeats._jdf.queryExecution().optimizedPlan().toString()
