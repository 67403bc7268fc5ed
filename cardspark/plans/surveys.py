"""Jobs that hand the current cards to survey work: answers in long form,
non-response weights, and the prefilled list of the next survey."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.functions.sql import ident, text
from cardspark.operators.raking import raking_weights
from cardspark.plans.extract import CardData, current_extract, statistical_province
from cardspark.plans.reports import kept_structure_years

COMPLETE = "Complete data"
BUILD_YEARS = (1800, 2026)


def card_answers(spark: SparkSession, base: str) -> DataFrame:
    """One row per current card and answered question column, for tools that
    cannot handle the wide extract.  Answers are text, exactly as in the
    extract; unanswered columns have no row."""
    rows = current_extract(CardData(spark, base), with_structure=False)
    answers = [
        f"struct({found[1]} AS question, {text(c)} AS column_name, CAST({ident(c)} AS STRING) AS value)"
        for c in rows.columns
        if (found := re.match(r"q(\d+)_", c))
    ]
    return rows.selectExpr(
        "survey_cardid", "surveyyear", f"inline(array({', '.join(answers)}))"
    ).where("value IS NOT NULL")


def nonresponse_weights(spark: SparkSession, base: str) -> DataFrame:
    """A weight for every current card with complete data, so that each survey
    year's weighted totals by province and dwelling type match all its cards."""
    cards = current_extract(CardData(spark, base), with_structure=False)
    cards = cards.select("survey_cardid", "surveyyear", statistical_province().alias("province"), "dweltype", "auto_status")
    weighted = raking_weights(cards, "surveyyear", ["province", "dweltype"], F.col("auto_status") == COMPLETE)
    return weighted.select("survey_cardid", "surveyyear", "weight")


def next_survey_frame(spark: SparkSession, base: str) -> DataFrame:
    """Every active structure once, prefilled for the next survey.

    Address, contact, dwelling type, build year and units each come from the
    structure's latest survey that has a value.  Blank text and impossible
    build years are no values.  Structures without a value get their address
    and units from their own record."""
    data = CardData(spark, base)
    values = {"address": "address", "contact": "q2_contact_primary", "dweltype": "dweltype", "build_year": "q11_buildyear", "units": "q18_totutct"}
    surveys = kept_structure_years(current_extract(data, with_structure=False), list(values.values()))

    def latest(name: str) -> Column:
        value = F.col(values[name])
        if name == "build_year":
            known = value.between(*BUILD_YEARS)
        else:
            known = value.isNotNull() if name == "units" else F.trim(value) != ""
        return F.max(F.when(known, F.struct("surveyyear", value.alias("value"))))["value"].alias(name)

    last = surveys.groupBy(F.col("structidlookup").alias("structure_guid")).agg(
        F.max("surveyyear").alias("last_year"), *[latest(name) for name in values]
    )
    active = data.structure.where("statecode = 0").select("structure_guid", "structure_number", "street_address", "total_units")
    return active.join(last, "structure_guid", "left").select(
        "structure_guid",
        F.col("structure_number").cast("bigint"),
        F.col("last_year").cast("int"),
        F.coalesce("address", "street_address").alias("address"),
        "contact",
        "dweltype",
        F.col("build_year").cast("int"),
        F.coalesce("units", "total_units").cast("int").alias("units"),
    )
