"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from cardspark.operators.components import connected_components
from cardspark.operators.links import _to_least


def brute_force(nodes):
    parent = {n: n for n, _, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key in (1, 2):
        first = {}
        for row in nodes:
            if row[key] is None:
                continue
            if row[key] in first:
                a, b = find(row[0]), find(first[row[key]])
                parent[max(a, b)] = min(a, b)
            else:
                first[row[key]] = row[0]
    groups = {}
    for n, _, _ in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_equal_union_find(spark):
    rng = random.Random(7)
    nodes = []
    for i in range(300):
        a = rng.choice([None, *range(60)])
        b = rng.choice([None, *range(90)])
        nodes.append((f"s{i:04d}", None if a is None else f"a{a}", None if b is None else f"b{b}"))
    df = spark.createDataFrame(nodes, "id string, addr string, owner string")
    got = {r["id"]: r["component"] for r in connected_components(df, "id", ["addr", "owner"]).collect()}
    assert got == brute_force(nodes)


def test_long_chain_is_one_component(spark):
    nodes = [(f"n{i:04d}", f"k{i // 2}", f"j{(i + 1) // 2}") for i in range(1000)]
    df = spark.createDataFrame(nodes, "id string, addr string, owner string")
    got = {r["component"] for r in connected_components(df, "id", ["addr", "owner"]).collect()}
    assert got == {"n0000"}


def test_links_are_never_broadcast(spark, capsys):
    for larger in (True, False):
        moved = _to_least(spark.createDataFrame([(2, 1), (3, 2)], "hi long, lo long"), larger)
        assert moved.count() and moved.collect()
        moved.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
