"""Secrets in texts: passwords, access keys and long hexadecimal keys.

Fixed patterns find assignments to credential names, access key ids and hex
keys.  Beyond those, a value that a text merely calls a password, as in
"the password is ...", counts when it withstands too many guesses to be an
ordinary word (see ``guesses``).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.llm.guesses import guess_cost
from cardspark.sources.tables import read_table

KINDS = ("assign", "access", "hex", "credential")

_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
}
_CREDENTIAL = re.compile(
    r"""(?ai)\b(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret|token|(?:api|access|private|auth)[ _-]?key)\b"""
    r"""["']?(?:\x20*[:=]+>?\x20*|\x20+(?:is|was)[:]?\x20+)["'`]?([^\s"'`]+)"""
)
_VALUE = re.compile(r"""(?a)[^\s"'`]*""")
LEAST_ASSIGNED = 6  # characters of an assigned value
LEAST_COST = 9.0  # a credential withstands 10^9 guesses or more

FINDINGS = "array<struct<kind string, start int, end int, cost double>>"


def secrets_in(text: str | None, least_cost: float = LEAST_COST) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guess cost) of every secret, by start and kind.

    Places count characters, the end is exclusive.  Only values in a
    credential context have a cost.  An assigned value with signs that end the
    assignment early is also reported in full, as a credential.  A credential
    that lies in an assignment or in such a value is not reported again."""
    found = []
    assigned = []
    reach = 0
    for m in _PATTERNS["assign"].finditer(text or ""):
        if len(m[1]) >= LEAST_ASSIGNED:
            found.append(("assign", m.start(), m.end(), guess_cost(m[1])))
            assigned.append(m.span())
            if m.end() > reach:
                reach = _VALUE.match(text, m.end()).end()
                if reach > m.end():
                    found.append(("credential", m.start(1), reach, guess_cost(text[m.start(1):reach])))
                    assigned.append((m.start(1), reach))
    for kind in ("access", "hex"):
        found += [(kind, *m.span(), None) for m in _PATTERNS[kind].finditer(text or "")]
    # Both lists are in order, so one walk along them finds what lies within an assignment.
    passed, covered = 0, 0
    for m in _CREDENTIAL.finditer(text or ""):
        while passed < len(assigned) and assigned[passed][0] <= m.start(1):
            covered = max(covered, assigned[passed][1])
            passed += 1
        if m.end(1) > covered:
            if (cost := guess_cost(m[1])) >= least_cost:
                found.append(("credential", *m.span(1), cost))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _found(texts: pd.Series) -> pd.Series:
    return texts.map(secrets_in)


def _masked(texts: pd.Series) -> pd.Series:
    def masked(text):
        if text is None:
            return None
        out, at = [], 0
        for kind, start, end, _ in secrets_in(text):
            if end > at:
                out += [text[at:start], f"<{kind}>" if start >= at else ""]
                at = end
        return "".join(out) + text[at:]

    return texts.map(masked)


def secrets(text: Column | str) -> Column:
    """The secrets of a text: an array of (kind, start, end, cost), empty for
    a null text."""
    return F.pandas_udf(_found, FINDINGS)(text)


def mask_secrets(text: Column | str) -> Column:
    """The text with each secret replaced by its kind in angle brackets."""
    return F.pandas_udf(_masked, "string")(text)


def _spans(found: str) -> Column:
    return F.expr(f"array_join(transform({found}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", secrets("text").alias("found"))
    return docs.withColumn("base", F.expr("filter(found, x -> x.kind <> 'credential')")).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS],
        F.sha2(_spans("base"), 256).alias("base_sha256"),
        _spans("found").alias("spans"),
        F.expr("array_max(transform(found, x -> x.cost))").alias("highest_cost"),
    )
