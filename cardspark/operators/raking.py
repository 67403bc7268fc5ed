"""Survey weights by raking: respondents are weighted so that their totals
match known totals along several dimensions at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROUNDS = 20


def cell_weights(wanted: np.ndarray, responded: np.ndarray, dimensions: Sequence[pd.Series], rounds: int = ROUNDS) -> np.ndarray:
    """The weight of the respondents in each cell of a cross-table.

    ``wanted`` holds the number of rows in each cell, ``responded`` that of
    respondents, with one line per sample if there are several, and ``dimensions``
    each cell's value along every dimension.  Values without respondents are
    skipped; null is a value like any other."""
    weight = np.ones(responded.shape)
    members = [np.eye(codes.max() + 1)[codes] for codes in (pd.factorize(d, use_na_sentinel=False)[0] for d in dimensions)]
    for _ in range(rounds):
        for member in members:
            have = (weight * responded) @ member
            weight *= np.divide(np.broadcast_to(wanted @ member, have.shape), have, out=np.ones_like(have), where=have > 0) @ member.T
    return weight


def raking_weights(rows: DataFrame, group: str, dimensions: Sequence[str], responded: Column, rounds: int = ROUNDS) -> DataFrame:
    """The respondents of ``rows`` with a column ``weight``.

    Within each value of ``group``, weights start at 1.  Each round takes the
    dimensions in turn and multiplies the weights at each of its values by one
    factor, so that they add up to the number of rows there.  Values without
    respondents are skipped; null is a value like any other.

    Respondents alike in all dimensions weigh the same, so the rounds run over
    counts: one task gets the combinations of dimension values in one group,
    however many rows there are.
    """
    keys = [group, *dimensions]
    rows = rows.withColumn("__responded", F.coalesce(responded, F.lit(False)))
    cells = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("__responded").alias("n_responded"))

    def rake(cells: pd.DataFrame) -> pd.DataFrame:
        found = cell_weights(cells["n"].to_numpy(float), cells["n_responded"].to_numpy(float), [cells[d] for d in dimensions], rounds)
        return cells[keys].assign(weight=found)

    schema = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    weights = cells.groupBy(group).applyInPandas(rake, f"{schema}, weight double")
    weights = weights.select(*[F.col(k).alias(f"__{k}") for k in keys], "weight")
    respondents = rows.where("__responded").drop("__responded")
    same = [respondents[k].eqNullSafe(weights[f"__{k}"]) for k in keys]
    return respondents.join(weights, same).select(*respondents.columns, "weight")
