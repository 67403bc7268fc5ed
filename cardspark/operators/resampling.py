"""Margins of error of weighted survey totals, by drawing the survey again.

A draw takes as many respondents as there are, at random with replacement, and
weights them anew.  Only two things about a draw matter: how often each cell of
the cross-table was drawn, and what its respondents answered in total.

Respondents are dealt into blocks of bounded size.  First it is drawn how many
of each block are taken, then which ones, block by block in tasks of their own;
together that is one draw from all.  One task weights all draws of a group from
the sums of its cells, however many respondents there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardspark.operators.raking import cell_weights

DRAWS = 1000
BLOCK = 200_000
CONFIDENCE = 1.96  # standard deviations on either side that hold 95% of draws


def weighted_totals(
    rows: DataFrame, group: str, dimensions: Sequence[str], responded: Column, answers: Sequence[str], key: str, draws: int = DRAWS
) -> DataFrame:
    """Weighted totals of ``answers`` (null adds 0) for each value of ``group``
    and of the first dimension with respondents, and their margins of error.

    Weights are those of ``raking_weights``.  ``key`` tells rows apart.  Returns
    group, first dimension, measure (the answer's name), estimate and margin."""
    cells = ["__group", *dimensions]
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in dimensions)
    # Grouped joins need a key that is never null.
    rows = rows.withColumn("__group", F.coalesce(F.col(group).cast("string"), F.lit("")))
    rows = rows.withColumn("__responded", F.coalesce(responded, F.lit(False)))
    wanted = rows.groupBy(*cells).agg(F.count("*").alias("n"))
    taking_part = rows.where("__responded").select(*cells, key, *[F.coalesce(a, F.lit(0)).cast("double").alias(a) for a in answers])
    sizes = taking_part.groupBy("__group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = taking_part.join(sizes, "__group").withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int")).drop("blocks")

    def block_draws(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("block")
        random = np.random.default_rng(int(sizes["seed"].iloc[0]))
        taken = random.multinomial(sizes["n"].sum(), sizes["n"] / sizes["n"].sum(), draws)
        return sizes[["__group", "block"]].assign(taken=list(taken.T), seed=random.integers(2**62, size=len(sizes)))

    blocks = dealt.groupBy("__group", "block").agg(F.count("*").alias("n"))
    blocks = blocks.withColumn("seed", F.crc32("__group"))
    taken = blocks.groupBy("__group").applyInPandas(block_draws, "`__group` string, block int, taken array<long>, seed long")

    measures = ["drawn", *answers]

    def cell_sums(people: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
        people = people.sort_values(key, ignore_index=True)
        cell = people.groupby(list(dimensions), dropna=False, sort=False).ngroup().to_numpy()
        first = people.loc[np.unique(cell, return_index=True)[1], cells]
        values = [np.ones(len(people)), *(people[a].to_numpy() for a in answers)]
        random = np.random.default_rng(int(taken["seed"].iloc[0]))
        sums = np.zeros((len(measures), draws + 1, len(first)))
        sums[:, 0] = [np.bincount(cell, v) for v in values]  # draw 0 is the survey itself
        for draw, n in enumerate(taken["taken"].iloc[0], 1):
            times = np.bincount(random.integers(len(people), size=n), minlength=len(people))
            sums[:, draw] = [np.bincount(cell, v * times) for v in values]
        place = np.tile(np.arange(len(first)), draws + 1)
        out = first.iloc[place].reset_index(drop=True).assign(draw=np.repeat(np.arange(draws + 1), len(first)))
        return out.assign(**{m: x.reshape(-1) for m, x in zip(measures, sums)})

    sums_schema = ", ".join(f"`{m}` double" for m in measures)
    sums = (
        dealt.groupBy("__group", "block")
        .cogroup(taken.groupBy("__group", "block"))
        .applyInPandas(cell_sums, f"`__group` string, {kinds}, draw int, {sums_schema}")
        .groupBy(*cells, "draw")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )

    def totals(wanted: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        names = list(dimensions)
        wanted = wanted.assign(cell=np.arange(len(wanted)))
        at = sums.merge(wanted[[*names, "cell"]], on=names)  # pandas joins null with null
        table = np.zeros((len(measures), draws + 1, len(wanted)))
        table[:, at["draw"], at["cell"]] = at[measures].to_numpy().T
        weight = cell_weights(wanted["n"].to_numpy(float), table[0], [wanted[d] for d in names])
        codes, values = pd.factorize(wanted[names[0]], use_na_sentinel=False)
        member = np.eye(len(values))[codes]
        answered = np.flatnonzero(table[0, 0] @ member > 0)
        frames = []
        for answer, drawn in zip(answers, table[1:]):
            found = (weight * drawn) @ member
            frames.append(pd.DataFrame({
                "__group": wanted["__group"].iloc[0], names[0]: values[answered], "measure": answer,
                "estimate": found[0, answered], "margin": CONFIDENCE * found[1:, answered].std(axis=0),
            }))
        return pd.concat(frames)

    first = f"`{dimensions[0]}` {rows.schema[dimensions[0]].dataType.simpleString()}"
    found = wanted.groupBy("__group").cogroup(sums.groupBy("__group")).applyInPandas(
        lambda a, b: totals(a, b) if len(a) and len(b) else pd.DataFrame(),
        f"`__group` string, {first}, measure string, estimate double, margin double",
    )
    kind = rows.schema[group].dataType.simpleString()
    return found.selectExpr(f"cast(nullif(`__group`, '') as {kind}) as `{group}`", f"`{dimensions[0]}`", "measure", "estimate", "margin")
