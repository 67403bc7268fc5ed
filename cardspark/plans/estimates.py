"""Estimates from the survey: vacancy rates of single towns, and weighted totals
with their margins of error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.functions.text import normalize_text
from cardspark.operators.resampling import weighted_totals
from cardspark.plans.extract import CardData, current_extract, statistical_province
from cardspark.plans.surveys import COMPLETE
from cardspark.spec import BEDROOMS

TOTALS = {"units": "q18_totutct", "subsidised_units": "q19_totsbzutct", "new_households": "q22_totoccupiednewhh"}


def steadied_rates(towns: DataFrame, area: list[str], units: str = "units", vacant: str = "vacant") -> DataFrame:
    """Add raw_rate, vacant over all units, and rate, which draws it towards the
    rate of the whole ``area``.

    How far depends on the towns of the area: what they differ by beyond chance
    speaks for their own rates, and few units speak for the common one."""
    area_columns = ", ".join(f"`{c}`" for c in area)
    over = f"over (partition by {area_columns})"
    return (
        towns.withColumn("raw_rate", F.expr(f"{vacant} / {units}"))
        .selectExpr("*", f"sum({units}) {over} as __all", f"sum({vacant}) {over} / sum({units}) {over} as __mean", f"count(*) {over} as __towns")
        .withColumn("__spread", F.expr(f"sum({units} * power(raw_rate - __mean, 2)) {over} / __all"))
        .withColumn("__real", F.expr("greatest(__spread - __mean * __towns / __all, 0)"))
        .withColumn("rate", F.expr(f"if(__real = 0, __mean, __mean + (raw_rate - __mean) * __real / (__real + __mean / {units}))"))
        .drop("__all", "__mean", "__towns", "__spread", "__real")
    )


def town_vacancy_rates(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy rate of every town and survey year, steadied by its province.  A
    town is what follows the last comma of a card's address."""
    cards = current_extract(CardData(spark, base), with_structure=False)
    town = F.when(F.contains("address", F.lit(",")), F.nullif(normalize_text(F.substring_index("address", ",", -1)), F.lit("")))
    both = [(F.col(units) >= 0) & (F.col(vacant) >= 0) for _, units, vacant, _ in BEDROOMS]
    units, vacant = (
        sum(F.when(known, F.col(b[i]).cast("long")).otherwise(0) for known, b in zip(both, BEDROOMS)) for i in (1, 2)
    )
    towns = (
        cards.select("surveyyear", statistical_province().alias("province_code"), town.alias("town"), units.alias("units"), vacant.alias("vacant"))
        .groupBy("surveyyear", "province_code", "town")
        .agg(F.sum("units").alias("units"), F.sum("vacant").alias("vacant"))
        .where("units > 0")
    )
    return steadied_rates(towns, ["surveyyear", "province_code"])


def survey_total_margins(spark: SparkSession, base: str) -> DataFrame:
    """Weighted totals of units and new households by survey year and province,
    each with the margin that holds 95% of what the survey could have given."""
    cards = current_extract(CardData(spark, base), with_structure=False).select(
        "survey_cardid", "surveyyear", statistical_province().alias("province_code"), "dweltype", "auto_status",
        *[F.col(column).alias(name) for name, column in TOTALS.items()],
    )
    return weighted_totals(cards, "surveyyear", ["province_code", "dweltype"], F.col("auto_status") == COMPLETE, list(TOTALS), "survey_cardid")
