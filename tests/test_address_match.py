"""Fuzzy address matching: cleaning, and the prefix-filtered similarity join
against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from cardspark.operators.address_match import address_tokens, cleaned_addresses, most_similar_addresses, similar_addresses
from tests.conftest import shuffled_rows

# made-up addresses for the test
STRUCTURES = [
    "12 Main Street, Lakemont",
    "14 Main Street, Lakemont",
    "12 Maple Avenue, Lakemont",
    "300 Boulevard des Pins, Fairhill",
    "7 Harbour Way",
    "7 Harbour Way",
    "88 North Road, Eastbrook",
    None,
    "",
]
CARDS = [
    "12 MAIN ST., LAKEMONT",  # abbreviation and case
    "12 Mian Street Lakemont",  # typo
    "Lakemont, 12 Main Street, Unit 4",  # reordered, with a unit
    "300 boul. des Pins Fairhill",
    "88 N Rd Eastbrook",
    "15 Main Street, Lakemont",  # no such civic number
    None,
]


def test_cleaning_writes_abbreviations_out(spark):
    df = spark.createDataFrame([("12 MAIN ST., Apt 4",)], "a string")
    assert df.select(address_tokens("a")).first()[0] == ["12", "main", "street", "apartment", "4"]


def jaccard(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b)


def brute_force(left, right, threshold):
    return {
        (lc, rc)
        for lc, lk, lg in left
        for rc, rk, rg in right
        if lk == rk and jaccard(lg, rg) >= threshold
    }


def test_small_cases(spark):
    left = cleaned_addresses(spark.createDataFrame([(a,) for a in CARDS], "a string"), "a")
    right = cleaned_addresses(spark.createDataFrame([(a,) for a in STRUCTURES], "a string"), "a")
    got = {(r[0], r[1]) for r in similar_addresses(left, right, 0.5).collect()}
    assert ("12 main street lakemont", "12 main street lakemont") in got
    assert ("12 mian street lakemont", "12 main street lakemont") in got
    assert ("lakemont 12 main street unit 4", "12 main street lakemont") in got
    assert ("300 boulevard des pins fairhill", "300 boulevard des pins fairhill") in got
    assert ("88 north road eastbrook", "88 north road eastbrook") in got
    assert not any(lc.startswith("15 ") for lc, _ in got)
    assert not any(rc.startswith("14 ") or "maple" in rc for _, rc in got)


def test_prefix_filtering_finds_every_pair_above_the_threshold(spark):
    rng = random.Random(11)
    streets = ["main", "maple", "birch", "harbour", "meadow", "prospect", "willow", "cedar"]
    kinds = ["street", "st", "avenue", "ave", "road", "rd", "way"]
    towns = ["lakemont", "fairhill", "oakridge", "eastbrook"]

    def address():
        words = [str(rng.randint(1, 6)), rng.choice(streets), rng.choice(kinds), rng.choice(towns)]
        if rng.random() < 0.3:
            w = list(words[1])
            i = rng.randrange(len(w) - 1)
            w[i], w[i + 1] = w[i + 1], w[i]
            words[1] = "".join(w)
        if rng.random() < 0.3:
            rng.shuffle(words)
        return " ".join(words)

    left = cleaned_addresses(spark.createDataFrame([(address(),) for _ in range(150)], "a string"), "a")
    right = cleaned_addresses(spark.createDataFrame([(address(),) for _ in range(150)], "a string"), "a")
    for threshold in (0.4, 0.5, 0.7):
        got = {(r[0], r[1]) for r in similar_addresses(left, right, threshold).collect()}
        want = brute_force([tuple(r) for r in left.collect()], [tuple(r) for r in right.collect()], threshold)
        assert got == want


def test_pairs_of_addresses_with_one_number_are_not_shuffled(spark):
    rng = random.Random(5)
    # made-up streets that share only their last words
    sides = [[(f"5 {''.join(rng.choices('abcdefghijklm', k=12))} street lakemont",) for _ in range(200)] for _ in "lr"]
    left, right = (cleaned_addresses(spark.createDataFrame(side, "a string"), "a") for side in sides)
    found = similar_addresses(left, right, 0.5)
    assert len(found.collect()) < 100
    assert shuffled_rows(found) < 200 * 200 / 10


def test_the_most_similar_address_is_the_best_of_all_pairs(spark):
    rng = random.Random(3)
    # made-up addresses, some without a number
    words = ["main", "mian", "maine", "maple", "street", "st", "road", "lakemont", "unit 3", "5b"]
    sides = [[(" ".join([rng.choice(["", "1", "2"]), *rng.sample(words, 3)]),) for _ in range(120)] for _ in "lr"]
    left, right = (cleaned_addresses(spark.createDataFrame(side, "a string"), "a") for side in sides)
    rows = [[tuple(r) for r in side.collect()] for side in (left, right)]
    want = {}
    for clean, key, grams in rows[0]:
        pairs = [(-jaccard(grams, g), c) for c, k, g in rows[1] if k == key and jaccard(grams, g) >= 0.4]
        if pairs:
            want[clean] = (min(pairs)[1], -min(pairs)[0])
    got = most_similar_addresses(left, right, 0.4).collect()
    assert len(got) == len(want) and {r[0]: (r[1], r[2]) for r in got} == want


def test_letters_of_any_script_are_told_apart(spark):
    # made-up addresses; some letters take more than 16 bits
    texts = ["5 Œuvre", "5 œuvrée", "5 北京路", "5 北京街", "5 𠮷野通", "5 𠮷野町", "5 野通"]
    side = cleaned_addresses(spark.createDataFrame([(t,) for t in texts], "a string"), "a")
    rows = [tuple(r) for r in side.collect()]
    got = {(r[0], r[1]) for r in similar_addresses(side, side, 0.2).collect()}
    assert got == brute_force(rows, rows, 0.2) and len(got) > len(texts)


def test_link_repairs_find_the_current_cards_once(spark, data_root, monkeypatch):
    from cardspark.plans import extract, structures

    found = []
    current_state = extract.current_state
    monkeypatch.setattr(extract, "current_state", lambda *tables: found.append(tables) or current_state(*tables))
    structures.structure_link_repairs(spark, f"{data_root}/sf0.001")
    assert len(found) == 1


def test_link_repairs_apply_unambiguous_proposals_to_the_extract(spark, data_root):
    from cardspark.plans.extract import CardData, current_extract
    from cardspark.plans.structures import address_fuzzy_match, structure_link_repairs

    folder = f"{data_root}/sf0.01"
    data = CardData(spark, folder)
    matches = [
        r
        for r in address_fuzzy_match(spark, folder).collect()
        if r["link_status"] in ("missing", "conflict") and r["n_structures"] == 1
    ]
    extract = {r["survey_cardid"]: r for r in current_extract(data).collect()}
    numbers = {r["structure_guid"]: r["structure_number"] for r in data.structure.collect()}
    want = sorted(
        (
            m["survey_cardid"],
            extract[m["survey_cardid"]]["cardid"],
            extract[m["survey_cardid"]]["surveyyear"],
            m["link_status"],
            extract[m["survey_cardid"]]["structidlookup"],
            extract[m["survey_cardid"]]["structid"],
            m["proposed_structure_guid"],
            numbers.get(m["proposed_structure_guid"]),
        )
        for m in matches
    )
    got = sorted(
        (
            r["survey_cardid"],
            r["cardid"],
            r["surveyyear"],
            r["link_status"],
            r["structidlookup_before"],
            r["structid_before"],
            r["structidlookup_after"],
            r["structid_after"],
        )
        for r in structure_link_repairs(spark, folder).collect()
    )
    assert got == want and len(got) > 0
