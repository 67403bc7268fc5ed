"""Checks of the inputs before extracting: card schema, option labels and
card rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardspark.functions.time import LATE_AFTER_MICROS, lag_micros
from cardspark.operators.labels import ENGLISH, FRENCH
from cardspark.spec import CARD_COLUMNS, ROLE_TYPES

SCHEMA_PROBLEM_COLUMNS = ("column_name", "problem", "found_type")


def schema_problems(schema: StructType) -> list[tuple[str, str, str | None]]:
    """Problems of a card schema: a source column 'missing', or of a 'type'
    its role does not accept.  Names compare ignoring case; extra columns are
    fine."""
    found = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    problems: list[tuple[str, str, str | None]] = []
    for c in CARD_COLUMNS:
        t = found.get(c.source.lower())
        if t is None:
            problems.append((c.source, "missing", None))
        elif t not in ROLE_TYPES[c.role]:
            problems.append((c.source, "type", t))
    return problems


class SchemaError(ValueError):
    """The card table cannot be extracted."""


def require_card_schema(card: DataFrame) -> None:
    """Stop before extracting when the card table has any schema problem."""
    problems = schema_problems(card.schema)
    if problems:
        listed = ", ".join(f"{c} ({p}{': ' + t if t else ''})" for c, p, t in problems)
        raise SchemaError(f"card table cannot be extracted: {listed}")


def codebook_problems(option_labels: DataFrame, card_columns: list[str]) -> DataFrame:
    """Conflicting labels, codes with a French but no English label, and
    card attributes that no card column has."""
    key = ["entity", "attribute", "code", "lang"]
    conflicts = (
        option_labels.groupBy(*key)
        .agg(F.count_distinct("label").alias("n"))
        .where(F.col("n") > 1)
        .select(*key, F.lit("conflict").alias("problem"))
    )
    no_english = (
        option_labels.groupBy("entity", "attribute", "code")
        .agg(
            F.count_if(F.col("lang") == FRENCH).alias("fr"),
            F.count_if(F.col("lang") == ENGLISH).alias("en"),
        )
        .where((F.col("fr") > 0) & (F.col("en") == 0))
        .select("entity", "attribute", "code", F.lit(None).cast("int").alias("lang"), F.lit("no_english").alias("problem"))
    )
    names = [c.lower() for c in card_columns]
    unused = (
        option_labels.where(F.col("entity") == "card")
        .where(~F.lower("attribute").isin(*names))
        .select("entity", "attribute")
        .distinct()
        .select(
            "entity",
            "attribute",
            F.lit(None).cast("int").alias("code"),
            F.lit(None).cast("int").alias("lang"),
            F.lit("unused_attribute").alias("problem"),
        )
    )
    return conflicts.unionByName(no_english).unionByName(unused)


QUARANTINE_RULES = (
    "null_cardnum",
    "null_year",
    "unknown_structure",
    "unknown_province",
    "build_year_range",
    "units_split",
    "vacant_over_units",
)

_BED_UNITS = [f"survey_sahrsbed{i}unit" for i in range(5)]
_VACANT = [
    "survey_numberofvacantunitsstudio",
    "survey_numberofvacantunits1bed",
    "survey_numberofvacantunits2bed",
    "survey_numberofvacantunits3bed",
    "survey_numberofvacantunits4bed",
]


def quarantine(card: DataFrame, structure: DataFrame, province_state: DataFrame) -> DataFrame:
    """One row per card row and broken rule: (survey_cardid, versionnumber,
    load_date_time, rule).  Rules are checked in one pass over the card rows
    after two lookup joins against distinct keys."""
    structures = structure.select(F.col("structure_guid").alias("__s_key")).distinct().withColumn("__s_hit", F.lit(True))
    provinces = (
        province_state.select(F.lower("province_guid").alias("__p_key")).distinct().withColumn("__p_hit", F.lit(True))
    )
    rows = card.join(structures, card["survey_structureid"] == structures["__s_key"], "left")
    rows = rows.join(provinces, F.lower(rows["survey_provinceorstateid"]) == provinces["__p_key"], "left")
    beds = [F.col(c) for c in _BED_UNITS]
    total = F.col("survey_totalnumberofunits")
    split_known = total.isNotNull()
    for b in beds:
        split_known = split_known & b.isNotNull()
    over = F.lit(False)
    for u, v in zip(_BED_UNITS, _VACANT):
        over = over | F.coalesce(F.col(v) > F.col(u), F.lit(False))
    checks = {
        "null_cardnum": F.col("survey_cardidnum").isNull(),
        "null_year": F.col("survey_sahsrsyear").isNull(),
        "unknown_structure": F.col("__s_hit").isNull(),
        "unknown_province": F.col("__p_hit").isNull(),
        "build_year_range": F.coalesce(~F.col("survey_buildyear").between(1800, 2026), F.lit(False)),
        "units_split": split_known & (sum(b.cast("bigint") for b in beds) != total),
        "vacant_over_units": over,
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]), lambda r: r.isNotNull())
    return rows.select("survey_cardid", "versionnumber", "load_date_time", F.explode(broken).alias("rule"))


def late_rows(card: DataFrame) -> DataFrame:
    """Card rows loaded more than 14 days after their last change."""
    lag = lag_micros("load_date_time", "modifiedon")
    return card.where(lag > F.lit(LATE_AFTER_MICROS)).select(
        "survey_cardid",
        "versionnumber",
        F.col("survey_sahsrsyear").alias("surveyyear"),
        F.floor(lag / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
    )
