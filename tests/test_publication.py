"""Published tables and files keep small groups secret."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardspark.operators.suppression import hidden_groups
from cardspark.plans.extract import CardData, current_extract
from cardspark.plans.publication import disclosure_safe_units, research_file

DATA_SETS = ["sf0.001", "odd"]


def known(hidden: list[tuple]) -> set[int]:
    """Hidden groups whose value follows from the equations of lines and columns."""
    if not hidden:
        return set()
    ends = sorted({x for link in hidden for x in link}, key=repr)
    equations = np.zeros((len(ends), len(hidden)))
    for i, link in enumerate(hidden):
        for end in link:
            equations[ends.index(end), i] = 1
    rank = np.linalg.matrix_rank(equations)
    return {i for i in range(len(hidden)) if np.linalg.matrix_rank(np.vstack([equations, np.eye(len(hidden))[i]])) == rank}


def test_hidden_groups_are_safe_and_none_is_hidden_needlessly():
    rng = random.Random(3)
    for _ in range(60):
        lines, columns = range(rng.randint(1, 4)), range(rng.randint(1, 4))
        cells = [(("l", a), ("c", b)) for a in lines for b in columns if rng.random() < 0.7]
        totals = {(("l", None), ("c", None))} | {(a, ("c", None)) for a, _ in cells} | {(("l", None), b) for _, b in cells}
        links = [*sorted(totals, key=repr), *cells]
        small = [rng.random() < 0.2 for _ in links]
        hidden = sorted(hidden_groups(links, small))
        assert {i for i, x in enumerate(small) if x} <= set(hidden)
        assert not known([links[i] for i in hidden])
        # Showing one of the others, and all that follows from it, gives a small group away.
        for shown in (i for i in hidden if not small[i]):
            left = [i for i in hidden if i != shown]
            assert any(small[left[j]] for j in known([links[i] for i in left]))


def code(provinceid):
    return provinceid if provinceid and len(provinceid) == 2 and provinceid.isdigit() else None


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_shown_units_are_true_and_small_groups_hidden(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    n, units = Counter(), Counter()
    for r in current_extract(CardData(spark, folder)).collect():
        year, p, d = r["surveyyear"], code(r["provinceid"]), r["dweltype"]
        for group in ((year, "cell", p, d), (year, "province", p, None), (year, "dweltype", None, d), (year, "year", None, None)):
            n[group] += 1
            units[group] += r["q18_totutct"] or 0
    got = {tuple(r)[:4]: r["units"] for r in disclosure_safe_units(spark, folder).collect()}
    assert set(got) == set(n)
    assert all(shown is None if n[g] < 5 else shown in (None, units[g]) for g, shown in got.items())
    hidden = defaultdict(list)
    for (year, level, p, d), shown in got.items():
        if shown is None:
            hidden[year].append((("p", level in ("dweltype", "year"), p), ("d", level in ("province", "year"), d)))
    assert not any(known(links) for links in hidden.values())


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_research_file_equals_hiding_card_by_card(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    cards = []
    for r in current_extract(CardData(spark, folder)).collect():
        built, units = r["q11_buildyear"], r["q18_totutct"]
        size = max((s for s in (1, 6, 20, 50, 100) if units is not None and units >= s), default=None)
        decade = built // 10 * 10 if built is not None and 1800 <= built <= 2026 else None
        cards.append([r["surveyyear"], code(r["provinceid"]), r["dweltype"], decade, size])
    for column in (3, 4, 2, 1, 0):
        alike = Counter(map(tuple, cards))
        for card in cards:
            if alike[tuple(card)] < 5:
                card[column] = None
        # all cards of a pass are judged by the counts before it
    alike = Counter(map(tuple, cards))
    assert Counter(tuple(r) for r in research_file(spark, folder).collect()) == {k: v for k, v in alike.items() if v >= 5}
