"""Label expressions: yes/no flags, option codes and province codes.

Each expression is built as Spark SQL text (``*_sql``) so that operators can
rewrite many columns in one projection; the Column forms wrap the same text.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardspark.functions.sql import ident, text
from cardspark.spec import PROVINCE_CODES


def flag_text_sql(name: str) -> str:
    """A flag as lower-case text: booleans become 'true'/'false', strings are
    lower-cased, nothing is trimmed, null stays null."""
    return f"lower(CAST({ident(name)} AS STRING))"


def flag_label_sql(name: str) -> str:
    """'true' becomes 'Yes', 'false' becomes 'No'; any other value stays as
    its lower-case text.  There is no numeric or trimmed truth, so the label is
    not idempotent: 'Yes' itself becomes 'yes'."""
    value = flag_text_sql(name)
    return f"CASE {value} WHEN 'true' THEN 'Yes' WHEN 'false' THEN 'No' ELSE {value} END"


def _literal_map(mapping: Mapping[str, str]) -> str:
    return "map(" + ", ".join(text(x) for x in chain.from_iterable(sorted(mapping.items()))) + ")"


def decode_sql(name: str, mapping: Mapping[str, str]) -> str:
    """Replace a code by its label; a code without a label becomes its decimal
    text and null stays null.  Codes compare as text."""
    code = f"CAST({ident(name)} AS STRING)"
    if not mapping:
        return code
    return f"coalesce(try_element_at({_literal_map(mapping)}, {code}), {code})"


def province_code_sql(province: str, provinceid: str) -> str:
    """The two-digit code of an exactly spelt province name, else the old id as
    text (original case), else null."""
    codes = _literal_map(dict(PROVINCE_CODES))
    return f"coalesce(try_element_at({codes}, {ident(province)}), CAST({ident(provinceid)} AS STRING))"


def flag_text(name: str) -> Column:
    return F.expr(flag_text_sql(name))


def flag_label(name: str) -> Column:
    return F.expr(flag_label_sql(name))


def decode_expr(name: str, mapping: Mapping[str, str]) -> Column:
    return F.expr(decode_sql(name, mapping))


def province_code(province: str, provinceid: str) -> Column:
    return F.expr(province_code_sql(province, provinceid))


def recoded_province_codes() -> list[str]:
    return [code for _, code in PROVINCE_CODES]
