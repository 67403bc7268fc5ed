"""Projection of the card table onto the extract's columns, and the one-pass
column rewrite that the other wide steps use."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cardspark.functions.sql import ident
from cardspark.spec import CARD_COLUMNS, DROPPED_OUTPUTS, ColumnSpec


def project_rename(card: DataFrame, columns: Sequence[ColumnSpec] = CARD_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Select the questionnaire's source columns in order, under their extract
    names.  Other columns are left out, except those named in ``keep``; a missing
    one is an analysis error.  Types and values are unchanged."""
    return card.selectExpr(*[f"{ident(c.source)} AS {ident(c.output)}" for c in columns], *[ident(c) for c in keep])


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Rewrite the named columns with SQL expressions in one projection; every
    column keeps its place and the others their value."""
    if not exprs:
        return df
    return df.selectExpr(*[f"{exprs[c]} AS {ident(c)}" if c in exprs else ident(c) for c in df.columns])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by name, in the given order, in one call."""
    return df.selectExpr(*[ident(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str] = DROPPED_OUTPUTS) -> DataFrame:
    """Remove columns by exact name; names that are absent are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])
