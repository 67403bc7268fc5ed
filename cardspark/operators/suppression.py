"""Hiding small groups in a published cross-table so that nobody can work them out.

A table with totals is a square of groups: cells, totals of the lines, totals of
the columns, and the grand total.  Every line and every column, totals included,
gives one equation.  Seen as a graph, each group links its line to its column, and
a hidden value follows from the shown ones exactly when its link lies on no
cycle of hidden links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Link = tuple[Hashable, Hashable]


def bridges(links: Sequence[Link]) -> set[int]:
    """The places of the links that lie on no cycle."""
    beside = defaultdict(list)
    for i, (a, b) in enumerate(links):
        beside[a].append((b, i))
        beside[b].append((a, i))
    order: dict[Hashable, int] = {}
    least: dict[Hashable, int] = {}
    found = set()
    for root in beside:
        if root in order:
            continue
        order[root] = least[root] = len(order)
        path = [(root, None, iter(beside[root]))]
        while path:
            node, via, rest = path[-1]
            for other, i in rest:
                if i == via:
                    continue
                if other in order:
                    least[node] = min(least[node], order[other])
                else:
                    order[other] = least[other] = len(order)
                    path.append((other, i, iter(beside[other])))
                    break
            else:
                path.pop()
                if path:
                    above = path[-1][0]
                    least[above] = min(least[above], least[node])
                    if least[node] > order[above]:
                        found.add(via)
    return found


def hidden_groups(links: Sequence[Link], small: Sequence[bool]) -> set[int]:
    """The places of the groups to hide: all small ones, and others as long as
    one is needed.  Groups at the front of the list are shown first."""
    hidden = set(range(len(links)))
    for i in range(len(links)):
        if i in hidden and not small[i]:
            left = sorted(hidden - {i})
            known = {left[j] for j in bridges([links[j] for j in left])}
            # Without this group, these values would be known, so they can be shown too.
            if not any(small[j] for j in known):
                hidden = set(left) - known
    return hidden


def hide_small_groups(rows: DataFrame, table: str, line: str, column: str, value: str, least: int) -> DataFrame:
    """Cross-tables of ``value``, summed over ``rows``, with small groups hidden.

    Each value of ``table`` gives one table of ``line`` by ``column``, with
    totals; null is a value of all three.  Groups of fewer than ``least`` rows are
    hidden, and as many others as keep them secret.  Returns table, line, column,
    level (cell, line, column or table) and value, null where hidden.

    Spark sums up the groups; one task gets the groups of one table, not its rows."""
    sums = rows.groupingSets([[table, line, column], [table, line], [table, column], [table]], table, line, column).agg(
        F.grouping(line).cast("int").alias("all_lines"), F.grouping(column).cast("int").alias("all_columns"),
        F.count("*").alias("n"), F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0)).alias("value"),
    )

    def hide(groups: pd.DataFrame) -> pd.DataFrame:
        # Totals first, then large groups: what readers look for is shown if possible.
        groups = groups.assign(totals=groups["all_lines"] + groups["all_columns"])
        groups = groups.sort_values(["totals", "n", line, column], ascending=False, ignore_index=True)

        def side(name: str, is_total: str) -> list[tuple]:
            return [(name, None if total else (None if pd.isna(x) else x,)) for x, total in zip(groups[name], groups[is_total])]

        hidden = hidden_groups(list(zip(side(line, "all_lines"), side(column, "all_columns"))), (groups["n"] < least).tolist())
        groups["value"] = groups["value"].astype("Int64").mask(groups.index.isin(hidden))
        return groups[[table, line, column, "all_lines", "all_columns", "value"]]

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (table, line, column))
    shown = sums.groupBy(table).applyInPandas(hide, f"{kinds}, all_lines int, all_columns int, value long")
    level = F.expr("case when all_lines = 0 and all_columns = 0 then 'cell' when all_lines = 0 then 'line' when all_columns = 0 then 'column' else 'table' end")
    return shown.select(table, line, column, level.alias("level"), F.col("value").alias(value))
