"""Reports over the current cards: the latest version of every card GUID,
deletions applied, turned into extract rows (labels, province name and
recoded province id).

Every report is one aggregation over the current extract.  Reports that
count flags or nulls across many columns aggregate the wide rows first and
only then unpivot the small result, so no row is multiplied before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspark.operators.current import CURRENT_CARDS_SQL
from cardspark.plans.extract import CardData, current_extract
from cardspark.plans.extract_jobs import ENGLISH_LABELS_SQL, PROVINCE_CODE_CASE_SQL
from cardspark.spec import BEDROOMS, FLAG_COLUMNS

SURVEY_YEARS = (2018, 2020, 2022, 2023, 2024, 2025)


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_extract(CardData(spark, base), with_structure=False).withColumnRenamed("provinceid", "province_code")


def _count() -> Column:
    return F.count(F.lit(1))


def bedroom_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and bedroom type: ``keep`` columns plus bedroom,
    units, vacant and rent."""
    grid = F.array(
        *[
            F.struct(
                F.lit(b).alias("bedroom"),
                F.col(u).cast("bigint").alias("units"),
                F.col(v).cast("bigint").alias("vacant"),
                F.col(r).alias("rent"),
            )
            for b, u, v, r in BEDROOMS
        ]
    )
    return df.select(*keep, F.inline(grid))


def cards_by_year_province(spark: SparkSession, base: str) -> DataFrame:
    """Current cards and distinct structures by survey year and province code."""
    return _current(spark, base).groupBy("surveyyear", "province_code").agg(
        _count().alias("n_cards"), F.count_distinct("structidlookup").alias("n_structures")
    )


def units_by_dwelling_type(spark: SparkSession, base: str) -> DataFrame:
    """Current cards and their units by survey year and dwelling type."""
    return _current(spark, base).groupBy("surveyyear", "dweltype").agg(
        _count().alias("n_cards"),
        F.sum("q18_totutct").cast("bigint").alias("total_units"),
        F.count_if(F.col("q18_totutct").isNull()).alias("n_units_missing"),
    )


def vacancy_rate_by_province_bedroom(spark: SparkSession, base: str) -> DataFrame:
    """Vacant over surveyed units by year, province code and bedroom type,
    over cards that answered both counts."""
    rows = bedroom_rows(_current(spark, base), ["surveyyear", "province_code"])
    rows = rows.where(F.col("units").isNotNull() & F.col("vacant").isNotNull())
    agg = rows.groupBy("surveyyear", "province_code", "bedroom").agg(
        F.sum("units").alias("units"), F.sum("vacant").alias("vacant")
    )
    rate = F.when(F.col("units") == 0, F.lit(None)).otherwise(F.col("vacant").cast("double") / F.col("units"))
    return agg.withColumn("vacancy_rate", rate.cast("double"))


def average_rent_by_province_bedroom(spark: SparkSession, base: str) -> DataFrame:
    """Unit-weighted average rent by year, province code and bedroom type."""
    rows = bedroom_rows(_current(spark, base), ["surveyyear", "province_code"])
    rows = rows.where((F.col("rent") > 0) & (F.col("units") > 0))
    return rows.groupBy("surveyyear", "province_code", "bedroom").agg(
        _count().alias("n_cards"),
        F.sum("units").alias("units"),
        (F.sum(F.col("rent") * F.col("units")).cast("double") / F.sum("units")).alias("avg_rent"),
    )


def response_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Current cards by year and automatic and manual workflow status."""
    return _current(spark, base).groupBy("surveyyear", "auto_status", "manual_status").agg(
        _count().alias("n_cards")
    )


def enumerator_workload(spark: SparkSession, base: str) -> DataFrame:
    """Cards per enumerator and year, and the share with complete data."""
    agg = _current(spark, base).groupBy("surveyyear", "enumerator").agg(
        _count().alias("n_cards"), F.count_if(F.col("auto_status") == "Complete data").alias("n_complete")
    )
    return agg.withColumn("complete_share", F.col("n_complete").cast("double") / F.col("n_cards"))


def flag_answers(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Yes and answered counts of every flag whose extract name starts with
    ``prefix``, by ``keys``: one wide aggregation, then an unpivot of the
    per-group result."""
    flags = [c.output for c in FLAG_COLUMNS if c.output.startswith(prefix)]
    aggs = [_count().alias("n_cards")]
    for i, f in enumerate(flags):
        aggs.append(F.count_if(F.col(f) == "Yes").alias(f"y{i}"))
        aggs.append(F.count_if(F.col(f).isin("Yes", "No")).alias(f"a{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("flag"), F.col(f"y{i}").alias("n_yes"), F.col(f"a{i}").alias("n_answered"))
            for i, f in enumerate(flags)
        ]
    )
    return wide.select(*keys, F.inline(cells), "n_cards")


def clientele_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Yes answers of every main-clientele flag by year and province code."""
    return flag_answers(_current(spark, base), ["surveyyear", "province_code"], "q9_")


def repair_needs_by_condition(spark: SparkSession, base: str) -> DataFrame:
    """Yes answers of every repair-need flag by year and building condition."""
    df = _current(spark, base).withColumnRenamed("q16_buildingcondition", "condition")
    return flag_answers(df, ["surveyyear", "condition"], "q17_")


def accessibility_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Yes answers of every accessibility-feature flag by year and province code."""
    return flag_answers(_current(spark, base), ["surveyyear", "province_code"], "q14_")


def heating_mix_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Yes answers of every heating-system flag by year and province code."""
    return flag_answers(_current(spark, base), ["surveyyear", "province_code"], "q13_")


def owner_type_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Yes answers of every owner-type flag by year and province code."""
    return flag_answers(_current(spark, base), ["surveyyear", "province_code"], "q5_")


def rent_mechanism_units(spark: SparkSession, base: str) -> DataFrame:
    """Units under each rent-setting mechanism by year and province code."""
    sums = {
        "cost_based": "q23_rentoperationalcots",
        "income_geared": "q23_rentgearedtoincome",
        "market_based": "q23_rentsetagainstmarket",
        "externally_fixed": "q23_rentfixedexternal",
        "other_mechanism": "q23_otherrentmechanismnumb",
        "total_units": "q18_totutct",
    }
    return _current(spark, base).groupBy("surveyyear", "province_code").agg(
        _count().alias("n_cards"), *[F.sum(c).cast("bigint").alias(name) for name, c in sums.items()]
    )


def build_decade_profile(spark: SparkSession, base: str) -> DataFrame:
    """Current cards by decade of construction and build-year basis."""
    year = F.col("q11_buildyear")
    valid = year.between(1800, 2026)
    df = _current(spark, base).select(
        F.when(valid, (F.floor(year / 10) * 10).cast("int")).alias("decade"),
        F.col("q11_buildyear_actual_estimate").alias("basis"),
        (year.isNotNull() & ~valid).alias("invalid"),
    )
    return df.groupBy("decade", "basis").agg(_count().alias("n_cards"), F.count_if("invalid").alias("n_invalid"))


def new_household_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of units taken by new households by year and province code."""
    df = _current(spark, base).where(F.col("q22_totoccupiednewhh").isNotNull() & F.col("q18_totutct").isNotNull())
    agg = df.groupBy("surveyyear", "province_code").agg(
        F.sum("q22_totoccupiednewhh").cast("bigint").alias("new_households"),
        F.sum("q18_totutct").cast("bigint").alias("units"),
    )
    rate = F.when(F.col("units") == 0, F.lit(None)).otherwise(F.col("new_households").cast("double") / F.col("units"))
    return agg.withColumn("rate", rate.cast("double"))


def province_year_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Current cards per province code, one column per survey year."""
    year = F.col("surveyyear")
    aggs = [F.count_if(year == y).alias(f"n_{y}") for y in SURVEY_YEARS]
    aggs.append(F.count_if(year.isNull()).alias("n_no_year"))
    return _current(spark, base).groupBy("province_code").agg(*aggs)


def units_change_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Surveyed units per province code and year, and the change since the
    province's previous survey year."""
    df = _current(spark, base).where(F.col("surveyyear").isNotNull())
    agg = df.groupBy("province_code", "surveyyear").agg(
        F.coalesce(F.sum("q18_totutct"), F.lit(0)).cast("bigint").alias("units")
    )
    w = Window.partitionBy("province_code").orderBy("surveyyear")
    prev = F.lag("units").over(w)
    return agg.select("province_code", "surveyyear", "units", prev.alias("prev_units")).withColumn(
        "change", F.col("units") - F.col("prev_units")
    )


def kept_structure_years(df: DataFrame, extra: list[str]) -> DataFrame:
    """One row per structure and survey year: the card with the greatest
    modifiedon, ties by the greatest card GUID.  A max over a struct is
    aggregated map-side first, so a structure holding many cards never lands
    whole on one task."""
    df = df.where(F.col("structidlookup").isNotNull() & F.col("surveyyear").isNotNull())
    best = F.max(F.struct("modifiedon", "survey_cardid", *extra)).alias("best")
    return df.groupBy("structidlookup", "surveyyear").agg(best).select(
        "structidlookup", "surveyyear", *[F.col(f"best.{c}").alias(c) for c in extra]
    )


def structure_condition_change(spark: SparkSession, base: str) -> DataFrame:
    """Building condition of each structure per survey year, and at its
    previous survey."""
    kept = kept_structure_years(_current(spark, base), ["q16_buildingcondition"])
    w = Window.partitionBy("structidlookup").orderBy("surveyyear")
    return kept.select(
        "structidlookup",
        "surveyyear",
        F.col("q16_buildingcondition").alias("condition"),
        F.lag("surveyyear").over(w).alias("prev_year"),
        F.lag("q16_buildingcondition").over(w).alias("prev_condition"),
    )


def units_carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """Unit totals per structure and survey year, filled from the structure's
    latest earlier survey with a value when missing."""
    kept = kept_structure_years(_current(spark, base), ["q18_totutct"])
    w = Window.partitionBy("structidlookup").orderBy("surveyyear").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("q18_totutct").isNotNull(), F.struct(F.col("surveyyear").alias("y"), F.col("q18_totutct").alias("u")))
    last = F.last(known, ignorenulls=True).over(w)
    out = kept.select("structidlookup", "surveyyear", last.alias("src"))
    return out.select(
        "structidlookup",
        "surveyyear",
        F.col("src.u").cast("int").alias("units"),
        F.col("src.y").cast("int").alias("source_year"),
        (F.col("src.y").isNotNull() & (F.col("src.y") != F.col("surveyyear"))).alias("filled"),
    )


def vacancy_rate_trend(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy rate by province code and bedroom type per survey year, with
    the rate at that province and bedroom type's previous survey year and the
    change since.  The window runs over the aggregated rates, at most one row
    per year of each group."""
    rates = vacancy_rate_by_province_bedroom(spark, base).where(F.col("surveyyear").isNotNull())
    w = Window.partitionBy("province_code", "bedroom").orderBy("surveyyear")
    out = rates.select(
        "province_code",
        "bedroom",
        "surveyyear",
        "units",
        "vacant",
        "vacancy_rate",
        F.lag("surveyyear").over(w).alias("prev_year"),
        F.lag("vacancy_rate").over(w).alias("prev_rate"),
    )
    return out.withColumn("change", F.col("vacancy_rate") - F.col("prev_rate"))


def rent_change_by_structure(spark: SparkSession, base: str, jump_share: float = 0.5) -> DataFrame:
    """Average rent of each structure per bedroom type and survey year, next
    to the rent at its latest earlier survey that reported one, with the
    change and relative change; ``jump`` marks changes of more than
    ``jump_share`` either way, to review before publishing.

    The kept card per structure and year is found with a map-side combined
    aggregation, so a structure with very many cards is merged across tasks;
    the window then sees at most one row per survey year of a structure."""
    rents = [r for _, _, _, r in BEDROOMS]
    kept = kept_structure_years(_current(spark, base), rents)
    w = Window.partitionBy("structidlookup").orderBy("surveyyear").rowsBetween(Window.unboundedPreceding, -1)
    prevs = []
    for i, r in enumerate(rents):
        reported = F.when(F.col(r) > 0, F.struct(F.col("surveyyear").alias("y"), F.col(r).alias("r")))
        prevs.append(F.last(reported, ignorenulls=True).over(w).alias(f"p{i}"))
    paired = kept.select("structidlookup", "surveyyear", *rents, *prevs)
    cells = [
        F.struct(
            F.lit(b).alias("bedroom"),
            F.col(r).alias("rent"),
            F.col(f"p{i}.y").alias("prev_year"),
            F.col(f"p{i}.r").alias("prev_rent"),
        )
        for i, (b, _, _, r) in enumerate(BEDROOMS)
    ]
    rows = paired.select("structidlookup", "surveyyear", F.inline(F.array(*cells))).where(F.col("rent") > 0)
    share = F.col("rent").cast("double") / F.col("prev_rent").cast("double") - 1.0
    return rows.select(
        "structidlookup",
        "bedroom",
        "surveyyear",
        "rent",
        "prev_year",
        "prev_rent",
        (F.col("rent") - F.col("prev_rent")).alias("change"),
        share.alias("change_share"),
        (F.abs(share) > jump_share).alias("jump"),
    )


def same_structure_rent_change(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-sample rent change: for each survey year and the survey year
    before it in the data, the average rent by province code and bedroom type
    over the structures that reported that bedroom type's rent in both years,
    then and now, so structures joining or leaving the survey do not move it.

    Uses the kept card per structure and year; the province code is that of
    the later year.  The year pairs come from the few distinct survey years;
    the two years of a structure are paired by a join on structure and year,
    one row per side, so no structure multiplies.  The narrow kept rows are
    checkpointed, so that the cards are read once for all three uses."""
    rents = [r for _, _, _, r in BEDROOMS]
    kept = kept_structure_years(_current(spark, base), ["province_code", *rents])
    kept = kept.select("structidlookup", "surveyyear", "province_code", *rents).checkpoint()
    years = kept.select("surveyyear").distinct()
    pairs = years.select("surveyyear", F.lag("surveyyear").over(Window.orderBy("surveyyear")).alias("prev_year"))
    now = kept.join(pairs.where(F.col("prev_year").isNotNull()), "surveyyear")
    before = kept.select(
        F.col("structidlookup").alias("__s"),
        F.col("surveyyear").alias("__y"),
        *[F.col(r).alias(f"prev_{r}") for r in rents],
    )
    paired = now.join(before, (F.col("structidlookup") == F.col("__s")) & (F.col("prev_year") == F.col("__y")))
    cells = F.array(
        *[
            F.struct(F.lit(b).alias("bedroom"), F.col(f"prev_{r}").alias("rent_prev"), F.col(r).alias("rent"))
            for b, _, _, r in BEDROOMS
        ]
    )
    rows = paired.select("surveyyear", "prev_year", "province_code", F.inline(cells)).where(
        (F.col("rent") > 0) & (F.col("rent_prev") > 0)
    )
    agg = rows.groupBy("surveyyear", "prev_year", "province_code", "bedroom").agg(
        _count().alias("n_structures"),
        # Decimal sums are exact, so the averages do not depend on the order of rows.
        (F.sum("rent_prev").cast("double") / _count()).alias("avg_rent_prev"),
        (F.sum("rent").cast("double") / _count()).alias("avg_rent"),
    )
    return agg.withColumn("change_share", F.col("avg_rent") / F.col("avg_rent_prev") - 1.0)


# Reference SQL of reports, over the tables as views of their own names: the
# current cards with the dwelling-type label and the recoded province id.
CURRENT_REPORT_ROWS_SQL = f"""
SELECT c.survey_sahsrsyear AS surveyyear, c.survey_structureid AS structidlookup,
       c.survey_totalnumberofunits AS q18_totutct, c.survey_totalnewhouseholdoccupied AS q22_totoccupiednewhh,
       c.survey_sahenumerator AS enumerator,
       coalesce(l.label, CAST(c.survey_dwellingtype AS VARCHAR)) AS dweltype,
       coalesce(a.label, CAST(c.survey_autostatus AS VARCHAR)) AS auto_status,
       coalesce(m.label, CAST(c.survey_manualstatus AS VARCHAR)) AS manual_status,
       {PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="c.survey_provinceorstateid")} AS province_code
FROM ({CURRENT_CARDS_SQL}) c
LEFT JOIN {ENGLISH_LABELS_SQL} l ON l.attribute = 'survey_dwellingtype' AND l.code = c.survey_dwellingtype
LEFT JOIN {ENGLISH_LABELS_SQL} a ON a.attribute = 'survey_autostatus' AND a.code = c.survey_autostatus
LEFT JOIN {ENGLISH_LABELS_SQL} m ON m.attribute = 'survey_manualstatus' AND m.code = c.survey_manualstatus
LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)
"""

CARDS_BY_YEAR_PROVINCE_SQL = f"""
SELECT surveyyear, province_code, count(*) AS n_cards, count(DISTINCT structidlookup) AS n_structures
FROM ({CURRENT_REPORT_ROWS_SQL})
GROUP BY surveyyear, province_code
"""

UNITS_BY_DWELLING_TYPE_SQL = f"""
SELECT surveyyear, dweltype, count(*) AS n_cards, CAST(sum(q18_totutct) AS BIGINT) AS total_units,
       count(*) FILTER (WHERE q18_totutct IS NULL) AS n_units_missing
FROM ({CURRENT_REPORT_ROWS_SQL})
GROUP BY surveyyear, dweltype
"""

# The current report rows turned into one row per bedroom type, with that
# type's unit count, vacant count and average rent.
CURRENT_BEDROOM_ROWS_SQL = f"""
WITH cur AS (
  SELECT c.*,
         {PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="c.survey_provinceorstateid")} AS province_code
  FROM ({CURRENT_CARDS_SQL}) c
  LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)
)
SELECT survey_sahsrsyear AS surveyyear, province_code, 'bachelor' AS bedroom,
       CAST(survey_sahrsbed0unit AS BIGINT) AS units, CAST(survey_numberofvacantunitsstudio AS BIGINT) AS vacant,
       survey_bacheloraveragerentamount AS rent FROM cur
UNION ALL
SELECT survey_sahsrsyear, province_code, '1', CAST(survey_sahrsbed1unit AS BIGINT),
       CAST(survey_numberofvacantunits1bed AS BIGINT), survey_1bedroomaveragerentamount FROM cur
UNION ALL
SELECT survey_sahsrsyear, province_code, '2', CAST(survey_sahrsbed2unit AS BIGINT),
       CAST(survey_numberofvacantunits2bed AS BIGINT), survey_2bedroomsaveragerentamount FROM cur
UNION ALL
SELECT survey_sahsrsyear, province_code, '3', CAST(survey_sahrsbed3unit AS BIGINT),
       CAST(survey_numberofvacantunits3bed AS BIGINT), survey_3bedroomsaveragerentamount FROM cur
UNION ALL
SELECT survey_sahsrsyear, province_code, '4', CAST(survey_sahrsbed4unit AS BIGINT),
       CAST(survey_numberofvacantunits4bed AS BIGINT), survey_4bedroomsaveragerentamount FROM cur
"""

VACANCY_RATE_BY_PROVINCE_BEDROOM_SQL = f"""
SELECT surveyyear, province_code, bedroom, CAST(sum(units) AS BIGINT) AS units, CAST(sum(vacant) AS BIGINT) AS vacant,
       CASE WHEN sum(units) = 0 THEN NULL ELSE CAST(sum(vacant) AS DOUBLE) / sum(units) END AS vacancy_rate
FROM ({CURRENT_BEDROOM_ROWS_SQL})
WHERE units IS NOT NULL AND vacant IS NOT NULL
GROUP BY surveyyear, province_code, bedroom
"""

AVERAGE_RENT_BY_PROVINCE_BEDROOM_SQL = f"""
SELECT surveyyear, province_code, bedroom, count(*) AS n_cards, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(rent * units) AS DOUBLE) / sum(units) AS avg_rent
FROM ({CURRENT_BEDROOM_ROWS_SQL})
WHERE rent > 0 AND units > 0
GROUP BY surveyyear, province_code, bedroom
"""

RESPONSE_STATUS_SUMMARY_SQL = f"""
SELECT surveyyear, auto_status, manual_status, count(*) AS n_cards
FROM ({CURRENT_REPORT_ROWS_SQL})
GROUP BY surveyyear, auto_status, manual_status
"""

ENUMERATOR_WORKLOAD_SQL = f"""
SELECT surveyyear, enumerator, count(*) AS n_cards,
       count(*) FILTER (WHERE auto_status = 'Complete data') AS n_complete,
       CAST(count(*) FILTER (WHERE auto_status = 'Complete data') AS DOUBLE) / count(*) AS complete_share
FROM ({CURRENT_REPORT_ROWS_SQL})
GROUP BY surveyyear, enumerator
"""

NEW_HOUSEHOLD_RATE_SQL = f"""
SELECT surveyyear, province_code, CAST(sum(q22_totoccupiednewhh) AS BIGINT) AS new_households,
       CAST(sum(q18_totutct) AS BIGINT) AS units,
       CASE WHEN sum(q18_totutct) = 0 THEN NULL
            ELSE CAST(sum(q22_totoccupiednewhh) AS DOUBLE) / sum(q18_totutct) END AS rate
FROM ({CURRENT_REPORT_ROWS_SQL})
WHERE q22_totoccupiednewhh IS NOT NULL AND q18_totutct IS NOT NULL
GROUP BY surveyyear, province_code
"""

PROVINCE_YEAR_PIVOT_SQL = f"""
SELECT province_code,
       {", ".join(f"count(*) FILTER (WHERE surveyyear = {y}) AS n_{y}" for y in SURVEY_YEARS)},
       count(*) FILTER (WHERE surveyyear IS NULL) AS n_no_year
FROM ({CURRENT_REPORT_ROWS_SQL})
GROUP BY province_code
"""

UNITS_CHANGE_BY_PROVINCE_SQL = f"""
WITH agg AS (
  SELECT province_code, surveyyear, CAST(coalesce(sum(q18_totutct), 0) AS BIGINT) AS units
  FROM ({CURRENT_REPORT_ROWS_SQL})
  WHERE surveyyear IS NOT NULL
  GROUP BY province_code, surveyyear
)
SELECT province_code, surveyyear, units,
       lag(units) OVER (PARTITION BY province_code ORDER BY surveyyear) AS prev_units,
       units - lag(units) OVER (PARTITION BY province_code ORDER BY surveyyear) AS change
FROM agg
"""

VACANCY_RATE_TREND_SQL = f"""
WITH rates AS ({VACANCY_RATE_BY_PROVINCE_BEDROOM_SQL})
SELECT province_code, bedroom, surveyyear, units, vacant, vacancy_rate,
       lag(surveyyear) OVER g AS prev_year, lag(vacancy_rate) OVER g AS prev_rate,
       vacancy_rate - lag(vacancy_rate) OVER g AS change
FROM rates
WHERE surveyyear IS NOT NULL
WINDOW g AS (PARTITION BY province_code, bedroom ORDER BY surveyyear)
"""

# The card kept per structure and survey year (greatest modifiedon, ties by
# the greatest card GUID), one row per bedroom type with a reported rent, and
# the latest earlier row of the same structure and bedroom type.
KEPT_STRUCTURE_YEARS_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT c.*, row_number() OVER (
    PARTITION BY survey_structureid, survey_sahsrsyear
    ORDER BY modifiedon DESC NULLS LAST, survey_cardid DESC NULLS LAST) AS k
  FROM ({CURRENT_CARDS_SQL}) c
  WHERE survey_structureid IS NOT NULL AND survey_sahsrsyear IS NOT NULL
) WHERE k = 1
"""

RENT_CHANGE_BY_STRUCTURE_SQL = f"""
WITH kept AS ({KEPT_STRUCTURE_YEARS_SQL}), rows AS (
  SELECT survey_structureid AS structidlookup, 'bachelor' AS bedroom, survey_sahsrsyear AS surveyyear,
         survey_bacheloraveragerentamount AS rent FROM kept
  UNION ALL SELECT survey_structureid, '1', survey_sahsrsyear, survey_1bedroomaveragerentamount FROM kept
  UNION ALL SELECT survey_structureid, '2', survey_sahsrsyear, survey_2bedroomsaveragerentamount FROM kept
  UNION ALL SELECT survey_structureid, '3', survey_sahsrsyear, survey_3bedroomsaveragerentamount FROM kept
  UNION ALL SELECT survey_structureid, '4', survey_sahsrsyear, survey_4bedroomsaveragerentamount FROM kept
), paired AS (
  SELECT *, lag(surveyyear) OVER g AS prev_year, lag(rent) OVER g AS prev_rent
  FROM rows WHERE rent > 0
  WINDOW g AS (PARTITION BY structidlookup, bedroom ORDER BY surveyyear)
)
SELECT structidlookup, bedroom, surveyyear, rent, prev_year, prev_rent, rent - prev_rent AS change,
       CAST(rent AS DOUBLE) / CAST(prev_rent AS DOUBLE) - 1.0 AS change_share,
       abs(CAST(rent AS DOUBLE) / CAST(prev_rent AS DOUBLE) - 1.0) > 0.5 AS jump
FROM paired
"""

STRUCTURE_CONDITION_CHANGE_SQL = f"""
WITH kept AS (
  SELECT k.survey_structureid AS structidlookup, k.survey_sahsrsyear AS surveyyear,
         coalesce(l.label, CAST(k.survey_basedonbca AS VARCHAR)) AS condition
  FROM ({KEPT_STRUCTURE_YEARS_SQL}) k
  LEFT JOIN {ENGLISH_LABELS_SQL} l ON l.attribute = 'survey_basedonbca' AND l.code = k.survey_basedonbca
)
SELECT structidlookup, surveyyear, condition,
       lag(surveyyear) OVER g AS prev_year, lag(condition) OVER g AS prev_condition
FROM kept
WINDOW g AS (PARTITION BY structidlookup ORDER BY surveyyear)
"""

UNITS_CARRY_FORWARD_SQL = f"""
WITH kept AS (
  SELECT survey_structureid AS structidlookup, survey_sahsrsyear AS surveyyear, survey_totalnumberofunits AS u
  FROM ({KEPT_STRUCTURE_YEARS_SQL})
), filled AS (
  SELECT structidlookup, surveyyear,
         last_value(u IGNORE NULLS) OVER g AS units,
         last_value(CASE WHEN u IS NOT NULL THEN surveyyear END IGNORE NULLS) OVER g AS source_year
  FROM kept
  WINDOW g AS (PARTITION BY structidlookup ORDER BY surveyyear ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT structidlookup, surveyyear, CAST(units AS INTEGER) AS units, CAST(source_year AS INTEGER) AS source_year,
       coalesce(source_year <> surveyyear, false) AS filled
FROM filled
"""

SAME_STRUCTURE_RENT_CHANGE_SQL = f"""
WITH kept AS (
  SELECT k.survey_structureid AS structidlookup, k.survey_sahsrsyear AS surveyyear,
         {PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="k.survey_provinceorstateid")} AS province_code,
         k.survey_bacheloraveragerentamount AS r0, k.survey_1bedroomaveragerentamount AS r1,
         k.survey_2bedroomsaveragerentamount AS r2, k.survey_3bedroomsaveragerentamount AS r3,
         k.survey_4bedroomsaveragerentamount AS r4
  FROM ({KEPT_STRUCTURE_YEARS_SQL}) k
  LEFT JOIN province_state p ON lower(k.survey_provinceorstateid) = lower(p.province_guid)
), pairs AS (
  SELECT surveyyear, lag(surveyyear) OVER (ORDER BY surveyyear) AS prev_year
  FROM (SELECT DISTINCT surveyyear FROM kept)
), paired AS (
  SELECT n.surveyyear, y.prev_year, n.province_code,
         n.r0, n.r1, n.r2, n.r3, n.r4, b.r0 AS b0, b.r1 AS b1, b.r2 AS b2, b.r3 AS b3, b.r4 AS b4
  FROM kept n
  JOIN pairs y ON y.surveyyear = n.surveyyear AND y.prev_year IS NOT NULL
  JOIN kept b ON b.structidlookup = n.structidlookup AND b.surveyyear = y.prev_year
), rows AS (
  SELECT surveyyear, prev_year, province_code, 'bachelor' AS bedroom, b0 AS rent_prev, r0 AS rent FROM paired
  UNION ALL SELECT surveyyear, prev_year, province_code, '1', b1, r1 FROM paired
  UNION ALL SELECT surveyyear, prev_year, province_code, '2', b2, r2 FROM paired
  UNION ALL SELECT surveyyear, prev_year, province_code, '3', b3, r3 FROM paired
  UNION ALL SELECT surveyyear, prev_year, province_code, '4', b4, r4 FROM paired
)
SELECT surveyyear, prev_year, province_code, bedroom, count(*) AS n_structures,
       CAST(sum(rent_prev) AS DOUBLE) / count(*) AS avg_rent_prev, CAST(sum(rent) AS DOUBLE) / count(*) AS avg_rent,
       CAST(sum(rent) AS DOUBLE) / CAST(sum(rent_prev) AS DOUBLE) - 1.0 AS change_share
FROM rows
WHERE rent > 0 AND rent_prev > 0
GROUP BY surveyyear, prev_year, province_code, bedroom
"""
