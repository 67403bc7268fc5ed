"""What leaves the house: tables and files in which no single card can be
recognised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.operators.anonymity import hide_rare_values
from cardspark.operators.suppression import hide_small_groups
from cardspark.plans.extract import CardData, current_extract, statistical_province
from cardspark.plans.surveys import BUILD_YEARS
from cardspark.session import job_dir
from cardspark.spec import CODE_COLUMNS, FLAG_COLUMNS

LEAST_CARDS = 5
SIZES = (100, 50, 20, 6, 1)
# Columns that could point to a card, in the order in which they are given up.
RECOGNISABLE = ("build_decade", "size", "dweltype", "province_code", "surveyyear")


def disclosure_safe_units(spark: SparkSession, base: str) -> DataFrame:
    """Units by survey year, province and dwelling type with all totals.  Groups
    of fewer than five cards stay secret, even from readers who subtract."""
    cards = current_extract(CardData(spark, base), with_structure=False).select(
        "surveyyear", statistical_province().alias("province_code"), "dweltype", F.col("q18_totutct").alias("units")
    )
    table = hide_small_groups(cards, "surveyyear", "province_code", "dweltype", "units", LEAST_CARDS)
    level = F.expr("case level when 'line' then 'province' when 'column' then 'dweltype' when 'table' then 'year' else level end")
    return table.select("surveyyear", level.alias("level"), "province_code", "dweltype", "units")


def write_research_file(data: CardData, path: str) -> None:
    """Write the answers of every current card with place, type, age and size in
    classes, hidden as far as it takes to have five alike."""
    answers = [c.output for c in (*FLAG_COLUMNS, *CODE_COLUMNS) if c.output.startswith("q")]
    size = F.coalesce(*[F.when(F.col("q18_totutct") >= s, s) for s in SIZES])
    decade = F.when(F.col("q11_buildyear").between(*BUILD_YEARS), F.expr("q11_buildyear div 10 * 10").cast("int"))
    cards = current_extract(data, with_structure=False).select(
        "surveyyear", statistical_province().alias("province_code"), "dweltype", decade.alias("build_decade"), size.alias("size"), *answers
    )
    hide_rare_values(cards, RECOGNISABLE, LEAST_CARDS).write.parquet(path)


def research_file(spark: SparkSession, base: str) -> DataFrame:
    """The file for outside researchers, read back: how its cards are described."""
    path = job_dir(spark, "research_file")
    write_research_file(CardData(spark, base), path)
    return spark.read.parquet(path).select("surveyyear", "province_code", "dweltype", "build_decade", "size")
