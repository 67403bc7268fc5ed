"""Text normalisation used for matching free text and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(col: Column | str) -> Column:
    """Trim, collapse every run of white space to one space, and lower-case.

    White space is Unicode white space; accents and other characters are kept.
    Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
