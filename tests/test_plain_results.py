"""Jobs over many columns and streaming jobs, each against a plain computation
over the rows of the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from functools import cache

import pytest

from cardspark.operators.current import CURRENT_CARDS_SQL
from cardspark.plans import extract_jobs, profiles, reports
from cardspark.plans.extract_jobs import PROVINCE_CODE_CASE_SQL
from cardspark.streaming import queries as streams
from tests.conftest import duck, normal

VACANT = ["studio", "1bed", "2bed", "3bed", "4bed"]
DAY = dt.timedelta(days=1)


class Tables:
    """The tables of a data set as plain rows."""

    def __init__(self, folder: str):
        self.con = duck(folder)
        self.cards = self.rows("SELECT * FROM card")
        self.columns = list(self.cards[0])
        labels = self.rows("SELECT * FROM option_labels WHERE entity = 'card'")
        self.english = {(r["attribute"], r["code"]): r for r in labels if r["lang"] == 1033}
        self.french = {(r["attribute"], r["code"]): r["label"] for r in labels if r["lang"] == 1036}
        self.coded = [c for c in self.columns if any(c == r["attribute"] for r in labels)]
        self.flags = [
            c
            for c in self.columns
            if c.startswith("survey_is") and c not in ("survey_issocialaffordable", "survey_isprojectname")
            or c in (
                "survey_appropriatedoorhardwareaccessfeat",
                "survey_otherrentmechanismspecifyquestion31",
                "survey_rentgridisvalid",
            )
        ]

    def rows(self, sql: str) -> list[dict]:
        found = self.con.execute(sql)
        names = [d[0] for d in found.description]
        return [dict(zip(names, row)) for row in found.fetchall()]

    def label(self, column: str, code: int | None) -> str | None:
        known = self.english.get((column, code))
        return known["label"] if known else None if code is None else str(code)

    @cache
    def current(self) -> list[dict]:
        code = PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="c.survey_provinceorstateid")
        return self.rows(
            f"SELECT c.*, {code} AS province_code FROM ({CURRENT_CARDS_SQL}) c "
            "LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)"
        )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    return Tables(folder)


def raw_text(value) -> str | None:
    return str(value).lower() if isinstance(value, bool) else value


def flag_label(value) -> str | None:
    text = raw_text(value)
    return text if text is None else {"true": "Yes", "false": "No"}.get(text.lower(), text.lower())


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def test_projection_keeps_every_value_in_order(spark, folder, tables):
    projected = extract_jobs.project_rename(spark, folder)
    assert len(set(projected.columns)) == 191
    assert bag(projected.collect()) == bag(list(c.values())[:191] for c in tables.cards)
    kept = [i for i, name in enumerate(projected.columns) if name not in ("cardidlookup", "owner")]
    dropped = extract_jobs.drop_columns(spark, folder)
    assert dropped.columns == [projected.columns[i] for i in kept]
    assert bag(dropped.collect()) == bag([list(c.values())[i] for i in kept] for c in tables.cards)


def cells(tables, columns, value):
    return bag((c["survey_cardid"], c["survey_cardidnum"], name, value(name, c[name])) for c in tables.cards for name in columns)


def test_every_code_is_decoded(spark, folder, tables):
    assert len(tables.coded) == 33
    assert bag(extract_jobs.decode_all(spark, folder).collect()) == cells(tables, tables.coded, tables.label)


def test_every_flag_is_normalised_and_labelled(spark, folder, tables):
    assert len(tables.flags) == 95
    lower = cells(tables, tables.flags, lambda _, v: None if v is None else raw_text(v).lower())
    assert bag(extract_jobs.normalize_flags_job(spark, folder).collect()) == lower
    assert bag(extract_jobs.label_flags_job(spark, folder).collect()) == cells(tables, tables.flags, lambda _, v: flag_label(v))


def test_profiles_of_codes_flags_and_nulls(spark, folder, tables):
    codes = Counter((name, c[name]) for c in tables.cards for name in tables.coded)
    want = [(name, code, tables.english.get((name, code), {}).get("label"), n) for (name, code), n in codes.items()]
    assert bag(profiles.code_coverage(spark, folder).collect()) == bag(want)

    flags = Counter((name, raw_text(c[name])) for c in tables.cards for name in tables.flags)
    want = [(name, value, flag_label(value), n) for (name, value), n in flags.items()]
    assert bag(profiles.flag_value_profile(spark, folder).collect()) == bag(want)

    years = Counter(c["survey_sahsrsyear"] for c in tables.cards)
    nulls = Counter((name, c["survey_sahsrsyear"]) for c in tables.cards for name, v in c.items() if v is None)
    want = [(name, year, n, nulls[name, year]) for name in tables.columns for year, n in years.items()]
    assert bag(profiles.null_profile(spark, folder).collect()) == bag(want)


def test_dictionary_has_every_english_label(spark, folder, tables):
    names = dict(zip(tables.columns, extract_jobs.project_rename(spark, folder).columns))
    want = [
        (names[a], a, code, row["label"], tables.french.get((a, code)), row["display_order"])
        for (a, code), row in tables.english.items()
        if a in tables.coded
    ]
    assert bag(profiles.label_dictionary(spark, folder).collect()) == bag(want)


FLAG_REPORTS = [
    (reports.clientele_by_province, "q9_", "province_code"),
    (reports.repair_needs_by_condition, "q17_", "q16_buildingcondition"),
    (reports.accessibility_by_province, "q14_", "province_code"),
    (reports.heating_mix_by_province, "q13_", "province_code"),
    (reports.owner_type_by_province, "q5_", "province_code"),
]


@pytest.mark.parametrize("job, prefix, by", FLAG_REPORTS)
def test_flag_reports_count_answers(spark, folder, tables, job, prefix, by):
    names = dict(zip(tables.columns, extract_jobs.project_rename(spark, folder).columns))
    source = {name: source for source, name in names.items()}.get(by)
    groups = defaultdict(list)
    for c in tables.current():
        groups[c["survey_sahsrsyear"], tables.label(source, c[source]) if source else c[by]].append(c)
    flags = [f for f in tables.flags if names[f].startswith(prefix)]
    assert flags
    want = []
    for key, cards in groups.items():
        for f in flags:
            answers = Counter(flag_label(c[f]) for c in cards)
            want.append((*key, names[f], answers["Yes"], answers["Yes"] + answers["No"], len(cards)))
    assert bag(job(spark, folder).collect()) == bag(want)


def test_build_decades(spark, folder, tables):
    names = {name: source for source, name in zip(tables.columns, extract_jobs.project_rename(spark, folder).columns)}
    year, basis = names["q11_buildyear"], names["q11_buildyear_actual_estimate"]
    groups = defaultdict(lambda: [0, 0])
    for c in tables.current():
        valid = c[year] is not None and 1800 <= c[year] <= 2026
        group = groups[c[year] // 10 * 10 if valid else None, tables.label(basis, c[basis])]
        group[0] += 1
        group[1] += c[year] is not None and not valid
    assert bag(reports.build_decade_profile(spark, folder).collect()) == bag((*k, *v) for k, v in groups.items())


def test_rent_mechanism_units(spark, folder, tables):
    names = {name: source for source, name in zip(tables.columns, extract_jobs.project_rename(spark, folder).columns)}
    counted = [
        names[c]
        for c in (
            "q23_rentoperationalcots",
            "q23_rentgearedtoincome",
            "q23_rentsetagainstmarket",
            "q23_rentfixedexternal",
            "q23_otherrentmechanismnumb",
            "q18_totutct",
        )
    ]
    groups = defaultdict(list)
    for c in tables.current():
        groups[c["survey_sahsrsyear"], c["province_code"]].append([c[name] for name in counted])
    want = []
    for key, cards in groups.items():
        answers = [[v for v in column if v is not None] for column in zip(*cards)]
        want.append((*key, len(cards), *(sum(a) if a else None for a in answers)))
    assert bag(reports.rent_mechanism_units(spark, folder).collect()) == bag(want)


def test_lookup_summaries(spark, folder, tables):
    structures = {r["structure_guid"] for r in tables.rows("SELECT structure_guid FROM structure")}
    provinces = {r["g"]: r["name_en"] for r in tables.rows("SELECT lower(province_guid) AS g, name_en FROM province_state")}
    code = PROVINCE_CODE_CASE_SQL.format(name="name_en", id="'none'")
    recoded = {r["name_en"] for r in tables.rows(f"SELECT name_en FROM province_state WHERE {code} <> 'none'")}
    assert len(recoded) == 13
    years, misses = defaultdict(Counter), defaultdict(lambda: [0, 0])
    for c in tables.cards:
        structure, province = c["survey_structureid"], c["survey_provinceorstateid"]
        name = provinces.get((province or "").lower())
        years[c["survey_sahsrsyear"]].update(
            rows=1,
            no_structure=structure is None,
            structure=structure in structures,
            no_province=province is None,
            province=name is not None,
            recoded=name in recoded,
        )
        if name not in recoded:
            misses[name][0] += 1
            misses[name][1] += province is None
    assert bag(profiles.lookup_match_summary(spark, folder).collect()) == bag((y, *n.values()) for y, n in years.items())
    assert bag(profiles.province_recode_misses(spark, folder).collect()) == bag((k, *n) for k, n in misses.items())


def test_owner_portfolios(spark, folder, tables):
    cards = Counter(c["survey_structureid"] for c in tables.current())
    owners = defaultdict(list)
    for s in tables.rows("SELECT * FROM structure"):
        owners[s["owner_guid"]].append((s["total_units"], cards[s["structure_guid"]]))
    want = []
    for owner, held in owners.items():
        units = [u for u, _ in held if u is not None]
        want.append((owner, len(held), sum(units) if units else None, sum(n for _, n in held)))
    assert bag(profiles.owner_portfolio_summary(spark, folder).collect()) == bag(want)


def test_stream_monitors(spark, folder, tables):
    counts = Counter((c["survey_sahsrsyear"], c["survey_autostatus"]) for c in tables.cards)
    assert bag(streams.stream_card_counts_by_year(spark, folder).collect()) == bag((*k, n) for k, n in counts.items())

    numbers = Counter(c["survey_cardidnum"] for c in tables.cards)
    want = [(number, n) for number, n in numbers.items() if n > 1]
    assert bag(streams.stream_duplicate_card_numbers(spark, folder).collect()) == bag(want)

    days, late = defaultdict(list), []
    for c in tables.cards:
        loaded = c["load_date_time"].replace(tzinfo=dt.timezone.utc) if c["load_date_time"].tzinfo is None else c["load_date_time"]
        lag = c["load_date_time"] - c["modifiedon"]
        day = loaded.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
        days[day].append((c["survey_cardid"], lag > 14 * DAY))
        if lag > 14 * DAY:
            late.append((c["survey_cardid"], c["versionnumber"], c["survey_sahsrsyear"], lag // DAY))
    want = [(day, len(rows), sum(is_late for _, is_late in rows), len({card for card, _ in rows})) for day, rows in days.items()]
    assert bag(streams.stream_daily_loads(spark, folder).collect()) == bag(want)
    assert bag(streams.stream_late_rows(spark, folder).collect()) == bag(late)
