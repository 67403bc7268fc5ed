"""The fewest answers to change so that the counts of a card agree.

A card counts its units, its new households and its vacant units by bedroom type,
and its units by rent mechanism.  The rules tie these to each other and to the
card's totals:

* no count is negative;
* units add up to all units, new households to all new households;
* subsidised units, and the units of all rent mechanisms, are at most all units;
* of each bedroom type, new households and vacant units are at most its units.

A rule with an unanswered count does not apply.

Whether some answers can be changed so that all rules hold needs no search for
values.  For one bedroom type, possible units and households form a polygon with
bounds on units, on households and on their difference.  The sums over all types
form the polygon with the sums of these bounds, and every whole point of it can be
reached.  So sets of answers are tested by size, the smallest first, many at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspark.functions.sql import ident

ANY = 1 << 40  # stands for no upper bound


@dataclass(frozen=True)
class Counts:
    """The names of the columns that hold the counts."""

    all_units: str
    subsidised: str
    all_households: str
    units: Sequence[str]
    households: Sequence[str]
    vacant: Sequence[str]
    mechanisms: Sequence[str]

    def names(self) -> list[str]:
        return [self.all_units, self.subsidised, self.all_households, *self.units, *self.households, *self.vacant, *self.mechanisms]

    def broken(self) -> str:
        """SQL that is true for a card that breaks a rule."""
        def total(names: Sequence[str]) -> str:
            return "(" + " + ".join(f"cast({ident(c)} as long)" for c in names) + ")"

        rules = [f"{ident(c)} < 0" for c in self.names()]
        rules += [f"{total(self.units)} <> {ident(self.all_units)}", f"{total(self.households)} <> {ident(self.all_households)}"]
        rules += [f"{ident(self.subsidised)} > {ident(self.all_units)}", f"{total(self.mechanisms)} > {ident(self.all_units)}"]
        rules += [f"{ident(part)} > {ident(u)}" for parts in (self.households, self.vacant) for part, u in zip(parts, self.units)]
        return f"coalesce(array_contains(array({', '.join(rules)}), true), false)"


@lru_cache(maxsize=64)
def _choices(among: int, size: int) -> np.ndarray:
    """All sets of ``size`` out of ``among`` things, one line each."""
    picked = list(combinations(range(among), size))
    picked = np.array(picked, int).reshape(len(picked), size)
    sets = np.zeros((len(picked), among), bool)
    sets[np.arange(len(picked))[:, None], picked] = True
    return sets


class Card:
    """The counts of one card; unanswered ones are None."""

    def __init__(self, values: Sequence[int | None], types: int):
        self.value = np.array([0 if v is None else v for v in values], np.int64)
        self.answered = np.array([v is not None for v in values])
        ends = np.cumsum([0, 1, 1, 1, types, types, types])
        self.total, self.subsidised, self.all_households = 0, 1, 2
        self.units, self.households, self.vacant = (slice(a, b) for a, b in zip(ends[3:], ends[4:]))
        self.mechanisms = slice(ends[-1], len(values))
        has = self.answered
        self.units_add_up = has[self.units].all() and has[0]
        self.households_add_up = has[self.households].all() and has[2]
        self.mechanisms_count = has[self.mechanisms].all() and has[0]

    def bounds(self, free: np.ndarray) -> dict[str, np.ndarray]:
        """Bounds of the counts when those marked in ``free`` can take any value,
        one line for each set."""
        least, most = np.where(free, 0, self.value), np.where(free, ANY, self.value)
        units_least, units_most = np.maximum(least[:, self.units], least[:, self.vacant]), most[:, self.units]
        units_least = np.maximum(units_least, least[:, self.households])
        total_least = least[:, self.total]
        if self.answered[0]:
            total_least = np.maximum(total_least, least[:, self.subsidised])
            if self.mechanisms_count:
                total_least = np.maximum(total_least, least[:, self.mechanisms].sum(axis=1))
        return {
            "units_least": units_least, "units_most": units_most,
            "households_least": least[:, self.households], "households_most": np.minimum(most[:, self.households], units_most),
            "apart": np.maximum(units_least - most[:, self.households], 0),
            "total_least": total_least, "total_most": most[:, self.total],
            "all_households_least": least[:, self.all_households], "all_households_most": most[:, self.all_households],
        }

    def sums(self, b: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Bounds of the sums of units and of households, and how far apart they are at least."""
        u1, u2, h1, h2 = (b[x].sum(axis=-1) for x in ("units_least", "units_most", "households_least", "households_most"))
        if self.units_add_up:
            u1, u2 = np.maximum(u1, b["total_least"]), np.minimum(u2, b["total_most"])
        if self.households_add_up:
            h1, h2 = np.maximum(h1, b["all_households_least"]), np.minimum(h2, b["all_households_most"])
        return u1, u2, h1, h2, b["apart"].sum(axis=-1)

    def possible(self, changed: np.ndarray) -> np.ndarray:
        """Which sets of changed answers let all rules hold."""
        free = changed | ~self.answered
        b = self.bounds(free)
        u1, u2, h1, h2, apart = self.sums(b)
        return (
            (free | (self.value >= 0)).all(axis=1)
            & (b["units_least"] <= b["units_most"]).all(axis=1)
            & (b["households_least"] <= b["households_most"]).all(axis=1)
            & (b["total_least"] <= b["total_most"])
            & (u1 <= u2) & (h1 <= h2) & (u2 - h1 >= apart)
        )

    def fewest_changes(self) -> np.ndarray:
        """A smallest set of answers to change."""
        wrong = self.answered & (self.value < 0)
        others = np.flatnonzero(self.answered & ~wrong)
        for size in range(len(others) + 1):
            sets = np.tile(wrong, (len(_choices(len(others), size)), 1))
            sets[:, others] = _choices(len(others), size)
            found = np.flatnonzero(self.possible(sets))
            if len(found):
                return sets[found[0]]
        raise AssertionError("changing every answer always helps")

    def corrected(self, changed: np.ndarray) -> np.ndarray:
        """Counts that keep all rules, as near to the old ones as the totals allow."""
        new = self.value.copy()
        b = {name: bound[0] for name, bound in self.bounds((changed | ~self.answered)[None]).items()}
        u1, u2, h1, h2, apart = (int(x) for x in self.sums(b))
        wanted_units = self.value[0] if self.answered[0] else new[self.units].sum()
        wanted_households = self.value[2] if self.answered[2] else new[self.households].sum()
        households = min(max(wanted_households, h1), h2, u2 - apart)
        units = min(max(wanted_units, u1, households + apart), u2)
        new[self.all_households] = households
        new[self.total] = units if self.units_add_up else max(b["total_least"], min(self.value[0], b["total_most"]))
        # Deal both sums over the types, leaving the rest what it needs.
        for i in range(len(b["apart"])):
            rest = {name: int(b[name][i + 1:].sum()) for name in ("units_least", "units_most", "households_least", "households_most", "apart")}
            gap = units - households - rest["apart"]  # the most by which units of this type may exceed its households
            low_h, high_h = max(b["households_least"][i], households - rest["households_most"]), min(b["households_most"][i], households - rest["households_least"])
            low_u, high_u = max(b["units_least"][i], units - rest["units_most"], low_h), min(b["units_most"][i], units - rest["units_least"], high_h + gap)
            u = min(max(new[self.units][i], low_u), high_u)
            h = min(max(new[self.households][i], low_h, u - gap), high_h, u)
            new[self.units][i], new[self.households][i] = u, h
            units, households = units - u, households - h
        new[self.subsidised] = max(0, min(self.value[1], new[0])) if self.answered[0] else max(0, self.value[1])
        limit = np.where(self.answered[self.units], new[self.units], ANY)
        new[self.vacant] = np.clip(new[self.vacant], 0, limit)
        room = new[0] - np.where(changed, 0, self.value)[self.mechanisms].sum() if self.mechanisms_count else ANY
        for i in np.flatnonzero(changed[self.mechanisms]):
            new[self.mechanisms][i] = min(max(new[self.mechanisms][i], 0), room)
            room -= new[self.mechanisms][i]
        return np.where(changed, new, self.value)


def fewest_corrections(rows: DataFrame, key: str, counts: Counts) -> DataFrame:
    """For each row that breaks a rule: its key, n_changes, the least number of
    answers to change, and changes, one such set with new values."""
    names = counts.names()

    def correct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame, found = frame[frame["__wrong"]], []
            for values in frame[names].astype("Int64").itertuples(index=False, name=None):
                card = Card([None if pd.isna(v) else int(v) for v in values], len(counts.units))
                changed = card.fewest_changes()
                new = card.corrected(changed)
                found.append({names[i]: int(new[i]) for i in np.flatnonzero(changed)})
            yield pd.DataFrame({key: frame[key], "n_changes": [len(x) for x in found], "changes": found})

    # A filter on so many renamed columns would keep Spark's optimizer busy for ages,
    # so Spark only marks the rows.
    marked = rows.select(key, *names, F.expr(counts.broken()).alias("__wrong"))
    return marked.mapInPandas(correct, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_changes int, changes map<string,int>")
