"""Quoting of names and values for Spark SQL expression text.

Wide projections are written as SQL expression text and handed to Spark in
one ``selectExpr`` call: building hundreds of Column objects one call at a
time costs far more driver time than parsing one list of expressions.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for Spark SQL (backslash escapes are on by default)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
