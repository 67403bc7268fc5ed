"""Corrections of contradicting counts: rules hold afterwards, and no smaller set
of changes would do."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from cardspark.operators.corrections import Card, Counts


def keeps_rules(card: dict, counts: Counts) -> bool:
    def known(*names):
        return all(card[n] is not None for n in names)

    def total(names):
        return sum(card[n] for n in names)

    return (
        all(v is None or v >= 0 for v in card.values())
        and (not known(counts.all_units, *counts.units) or total(counts.units) == card[counts.all_units])
        and (not known(counts.all_households, *counts.households) or total(counts.households) == card[counts.all_households])
        and (not known(counts.all_units, counts.subsidised) or card[counts.subsidised] <= card[counts.all_units])
        and (not known(counts.all_units, *counts.mechanisms) or total(counts.mechanisms) <= card[counts.all_units])
        and all(
            not known(part, u) or card[part] <= card[u]
            for parts in (counts.households, counts.vacant)
            for part, u in zip(parts, counts.units)
        )
    )


def test_no_smaller_set_of_changes_would_do():
    # Two bedroom types and one mechanism, so that every value up to 6 can be tried.
    small = Counts("t", "s", "n", ["u1", "u2"], ["h1", "h2"], ["v1", "v2"], ["m1"])
    names, rng, seen = small.names(), random.Random(7), set()
    for _ in range(250):
        values = [rng.choice([None, -1, 0, 0, 1, 1, 2, 3]) for _ in names]
        before = dict(zip(names, values))
        if keeps_rules(before, small):
            continue
        card = Card(values, 2)
        changed = card.fewest_changes()
        after = {n: (int(x) if v is not None else None) for n, v, x in zip(names, values, card.corrected(changed))}
        assert keeps_rules(after, small), (before, after)
        assert {n for n in names if before[n] != after[n]} == {n for n, c in zip(names, changed) if c}
        size = int(changed.sum())
        seen.add(size)
        answered = [n for n in names if before[n] is not None]
        for fewer in combinations(answered, min(size - 1, 2)):
            assert not any(keeps_rules(before | dict(zip(fewer, new)), small) for new in product(range(7), repeat=len(fewer)))
    assert len(seen) > 2
