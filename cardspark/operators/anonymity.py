"""Hiding values until no row can be told from a few others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hide_rare_values(rows: DataFrame, columns: Sequence[str], least: int) -> DataFrame:
    """Set values of ``columns`` to null until every combination of them has at
    least ``least`` rows; null is a value.

    One column after the other is hidden in the combinations that are still too
    rare then.  Rows whose combination stays rare are left out.  The passes run
    over combinations and their counts; the rows are read once to count them and
    once to get their final values."""
    known = [f"__{i}" for i in range(len(columns))]
    names = dict(zip(columns, known))
    groups = rows.groupBy(*[F.col(c).alias(k) for c, k in names.items()]).agg(F.count("*").alias("__n"))
    groups = groups.select("*", *[F.col(k).alias(c) for c, k in names.items()])
    alike = f"sum(__n) over (partition by {', '.join(f'`{c}`' for c in columns)})"
    for column in columns:
        groups = groups.withColumn("__alike", F.expr(alike)).withColumn(column, F.expr(f"if(__alike >= {least}, `{column}`, null)"))
    groups = groups.withColumn("__alike", F.expr(alike)).where(F.col("__alike") >= least)
    final = groups.select(*known, *[F.col(c).alias(f"{k}_final") for c, k in names.items()])
    same = [rows[c].eqNullSafe(final[k]) for c, k in names.items()]
    others = [c for c in rows.columns if c not in columns]
    return rows.join(final, same).select(*[F.col(f"{k}_final").alias(c) for c, k in names.items()], *others)
