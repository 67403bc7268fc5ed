"""Profiles, audits and checks of the raw card tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspark.functions.labels import flag_label, recoded_province_codes
from cardspark.functions.text import normalize_text
from cardspark.functions.time import LATE_AFTER_MICROS, lag_micros, utc_wall_clock, whole_days
from cardspark.operators.checks import SCHEMA_PROBLEM_COLUMNS, codebook_problems, schema_problems
from cardspark.operators.columns import project_rename
from cardspark.operators.current import CURRENT_CARDS_SQL, current_state
from cardspark.operators.labels import ENGLISH, FRENCH, decode_codes, recode_province
from cardspark.operators.lookups import join_province, province_lookup, structure_lookup
from cardspark.plans.extract import CardData
from cardspark.spec import CARD_COLUMNS, CODE_COLUMNS, FLAG_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def code_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every raw value of every option-code column, its row count and its
    English label.  Values are unpivoted and counted map-side in one stage."""
    data = CardData(spark, base)
    sources = [c.source for c in CODE_COLUMNS]
    cells = data.card.select(*[F.col(s).cast("int").alias(s) for s in sources]).unpivot(
        [], sources, "column_name", "code"
    )
    counts = cells.groupBy("column_name", "code").agg(_count().alias("n_rows"))
    labels = (
        data.option_labels.where((F.col("entity") == "card") & (F.col("lang") == ENGLISH))
        .groupBy(F.col("attribute").alias("__attr"), F.col("code").alias("__code"))
        .agg(F.min("label").alias("label"))
    )
    joined = counts.join(
        labels, (counts["column_name"] == labels["__attr"]) & (counts["code"] == labels["__code"]), "left"
    )
    return joined.select("column_name", "code", "label", "n_rows")


def flag_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every raw value of every flag, its row count and its label."""
    sources = [c.source for c in FLAG_COLUMNS]
    card = CardData(spark, base).card
    cells = card.select(*[F.col(s).cast("string").alias(s) for s in sources]).unpivot(
        [], sources, "column_name", "raw_value"
    )
    counts = cells.groupBy("column_name", "raw_value").agg(_count().alias("n_rows"))
    return counts.select("column_name", "raw_value", flag_label("raw_value").alias("label"), "n_rows")


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls in every card column by survey year: one wide aggregation, then
    an unpivot of the per-year result."""
    card = CardData(spark, base).card
    cols = card.columns
    wide = card.groupBy(F.col("survey_sahsrsyear").alias("surveyyear")).agg(
        _count().alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(cols)])
    return wide.select("surveyyear", "n_rows", F.inline(cells)).select("column_name", "surveyyear", "n_rows", "n_null")


def orphan_structure_cards(spark: SparkSession, base: str) -> DataFrame:
    """Card rows whose non-null structure GUID names no structure."""
    data = CardData(spark, base)
    card = data.card.where(F.col("survey_structureid").isNotNull())
    keys = data.structure.select(F.col("structure_guid").alias("__key"))
    return card.join(keys, card["survey_structureid"] == keys["__key"], "left_anti").select(
        "survey_cardid", "versionnumber", "survey_structureid"
    )


def orphan_province_ids(spark: SparkSession, base: str) -> DataFrame:
    """Card rows per province GUID that names no province, ignoring case."""
    data = CardData(spark, base)
    ids = (
        data.card.where(F.col("survey_provinceorstateid").isNotNull())
        .groupBy(F.col("survey_provinceorstateid").alias("provinceid_raw"))
        .agg(_count().alias("n_rows"))
    )
    keys = data.province_state.select(F.lower("province_guid").alias("__key"))
    return ids.join(keys, F.lower(ids["provinceid_raw"]) == keys["__key"], "left_anti")


def _matched_extract(data: CardData) -> DataFrame:
    """Projected cards joined to both lookups, with match markers and the
    recoded province id (only the columns the match reports need)."""
    cards = project_rename(data.card).select("surveyyear", "structidlookup", "provinceid")
    structures = structure_lookup(data.structure).select(
        F.col("structidlookup").alias("__s_key"), F.lit(True).alias("structure_matched")
    )
    cards = cards.join(structures, cards["structidlookup"] == structures["__s_key"], "left").drop("__s_key")
    cards = cards.withColumn("province_key_null", F.col("provinceid").isNull())
    cards = join_province(cards, province_lookup(data.province_state))
    return recode_province(cards)


def lookup_match_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per survey year, how many extract rows matched each lookup and how many
    province ids were recoded."""
    rows = _matched_extract(CardData(spark, base))
    return rows.groupBy("surveyyear").agg(
        _count().alias("n_rows"),
        F.count_if(F.col("structidlookup").isNull()).alias("n_structure_key_null"),
        F.count_if(F.col("structure_matched").isNotNull()).alias("n_structure_matched"),
        F.count_if("province_key_null").alias("n_province_key_null"),
        F.count_if(F.col("province").isNotNull()).alias("n_province_matched"),
        F.count_if(F.col("provinceid").isin(*recoded_province_codes())).alias("n_recoded"),
    )


def province_recode_misses(spark: SparkSession, base: str) -> DataFrame:
    """Extract rows whose province id got no two-digit code, by joined name."""
    rows = _matched_extract(CardData(spark, base))
    missed = rows.where(F.col("provinceid").isNull() | ~F.col("provinceid").isin(*recoded_province_codes()))
    return missed.groupBy("province").agg(
        _count().alias("n_rows"), F.count_if(F.col("provinceid").isNull()).alias("n_null_id")
    )


def exact_repeat_rows(spark: SparkSession, base: str) -> DataFrame:
    """Groups of card rows identical in every column.  Whole rows are compared by
    the SHA-256 of their text, so that no wide row is shuffled."""
    card = CardData(spark, base).card
    ident = ["survey_cardid", "versionnumber", "load_date_time"]
    row = F.to_json(F.struct(*card.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    groups = card.groupBy(*ident, F.sha2(row, 256)).agg(_count().alias("n_copies")).where(F.col("n_copies") > 1)
    return groups.select(*ident, "n_copies")


def card_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Cards loaded in two or more distinct versions."""
    card = CardData(spark, base).card
    agg = card.groupBy("survey_cardid").agg(
        F.count_distinct("versionnumber").alias("n_versions"),
        F.min("modifiedon").alias("first_modified"),
        F.max("modifiedon").alias("last_modified"),
        F.min("load_date_time").alias("first_loaded"),
        F.max("load_date_time").alias("last_loaded"),
    )
    return agg.where(F.col("n_versions") > 1)


# Automatic workflow status codes in the order a card moves through them:
# Not started, In progress, Partial data, Complete data.
AUTO_STATUS_ORDER = (100000000, 100000001, 100000002, 100000003)


def status_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Current cards whose automatic workflow status moved back (for example
    from complete data to in progress) from one version to the next, for
    enumerators to follow up.

    Each version of a card is its latest loaded row; versions whose status is
    missing or outside the ordered codes are skipped, so a move back is seen
    across them.  The card rows are joined to the current card GUIDs by a
    shuffle on the GUID, and both windows are partitioned by the GUID alone,
    so they reuse that partitioning and the history costs one exchange of
    the narrow rows.
    """
    data = CardData(spark, base)
    keys = current_state(data.card, data.card_deletions).select("survey_cardid")
    rows = data.card.where(F.col("versionnumber").isNotNull()).select(
        "survey_cardid",
        "versionnumber",
        "load_date_time",
        "modifiedon",
        F.col("survey_sahsrsyear").alias("surveyyear"),
        F.col("survey_sahenumerator").alias("enumerator"),
        F.col("survey_autostatus").alias("status"),
    )
    rows = rows.join(keys, "survey_cardid", "left_semi")
    by_load = Window.partitionBy("survey_cardid").orderBy(
        "versionnumber", F.col("load_date_time").desc_nulls_last(), F.col("status").desc_nulls_last()
    )
    repeat = F.lag("versionnumber").over(by_load).eqNullSafe(F.col("versionnumber"))
    versions = rows.withColumn("__repeat", repeat).where(~F.col("__repeat"))
    versions = versions.where(F.col("status").isin(*AUTO_STATUS_ORDER)).drop("__repeat")
    earlier = Window.partitionBy("survey_cardid").orderBy("versionnumber")
    steps = versions.select(
        "survey_cardid",
        "surveyyear",
        "enumerator",
        F.lag("versionnumber").over(earlier).alias("from_version"),
        F.lag("status").over(earlier).alias("from_status"),
        F.col("versionnumber").alias("to_version"),
        F.col("status").alias("to_status"),
        "modifiedon",
    )
    moved_back = steps.where(F.col("to_status") < F.col("from_status"))
    return decode_codes(
        moved_back, data.option_labels, {"from_status": "survey_autostatus", "to_status": "survey_autostatus"}
    )


def late_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Late-arriving card rows by survey year and UTC load month."""
    card = CardData(spark, base).card
    lag = lag_micros("load_date_time", "modifiedon")
    month = F.date_format(utc_wall_clock(spark, "load_date_time"), "yyyy-MM")
    return card.groupBy(F.col("survey_sahsrsyear").alias("surveyyear"), month.alias("load_month")).agg(
        _count().alias("n_rows"),
        F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("n_late"),
        whole_days(F.max(lag)).alias("max_lag_days"),
    )


def duplicate_card_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every card row whose card number is shared with another row.  Key
    counts are aggregated map-side, then joined back null-safely, so a hot
    card number is never gathered on one task by a window."""
    card = CardData(spark, base).card
    dup = (
        card.groupBy(F.col("survey_cardidnum").alias("__key"))
        .agg(_count().alias("n_rows_with_key"))
        .where(F.col("n_rows_with_key") > 1)
    )
    rows = card.join(dup, card["survey_cardidnum"].eqNullSafe(dup["__key"]), "inner")
    return rows.select(
        F.col("survey_cardidnum").alias("cardid"),
        "survey_cardid",
        "versionnumber",
        F.col("survey_sahsrsyear").alias("surveyyear"),
        "n_rows_with_key",
    )


def label_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Every code of every coded extract column with its English and French
    labels."""
    data = CardData(spark, base)
    present = {c.lower() for c in data.card.columns}
    coded = {c.source: c.output for c in CODE_COLUMNS if c.source.lower() in present}
    names = F.create_map(*[F.lit(x) for kv in sorted(coded.items()) for x in kv])
    card_labels = data.option_labels.where(F.col("entity") == "card")
    en = card_labels.where(F.col("lang") == ENGLISH).groupBy("attribute", "code").agg(
        F.min("label").alias("label_en"), F.min("display_order").alias("display_order")
    )
    fr = card_labels.where(F.col("lang") == FRENCH).groupBy(
        F.col("attribute").alias("__attr"), F.col("code").alias("__code")
    ).agg(F.min("label").alias("label_fr"))
    out = en.where(F.col("attribute").isin(*coded)).join(
        fr, (en["attribute"] == fr["__attr"]) & (en["code"] == fr["__code"]), "left"
    )
    return out.select(
        F.try_element_at(names, F.col("attribute")).alias("column_name"),
        F.col("attribute").alias("source_name"),
        "code",
        "label_en",
        "label_fr",
        "display_order",
    )


def codebook_check(spark: SparkSession, base: str) -> DataFrame:
    """Problems of the option labels: conflicts, missing English labels and
    attributes that no card column has."""
    data = CardData(spark, base)
    return codebook_problems(data.option_labels, data.card.columns)


def card_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """One row per problem of the card table's schema; none when it can be
    extracted."""
    card = CardData(spark, base).card
    schema = "column_name string, problem string, found_type string"
    return spark.createDataFrame(schema_problems(card.schema), schema).select(*SCHEMA_PROBLEM_COLUMNS)


def distinct_structures_approx(spark: SparkSession, base: str) -> DataFrame:
    """Rows and an estimate of distinct structures per survey year (HyperLogLog
    sketches, merged across tasks)."""
    card = CardData(spark, base).card
    return card.groupBy(F.col("survey_sahsrsyear").alias("surveyyear")).agg(
        _count().alias("n_rows"), F.approx_count_distinct("survey_structureid", 0.01).alias("approx_structures")
    )


OTHER_TEXT_COLUMNS = tuple(c.source for c in CARD_COLUMNS if c.role == "text" and "other" in c.source)


def other_answer_top_values(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most frequent normalised 'other' answers of each question.  Counts
    are aggregated first; the per-column top ``top`` is a rank filter that
    Spark limits per task before its shuffle."""
    data = CardData(spark, base)
    cur = data.current_card().select(*OTHER_TEXT_COLUMNS)
    cells = cur.unpivot([], list(OTHER_TEXT_COLUMNS), "column_name", "raw").select(
        "column_name", normalize_text("raw").alias("value")
    )
    counts = cells.where(F.col("value").isNotNull() & (F.col("value") != "")).groupBy("column_name", "value").agg(
        _count().alias("n_rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n_rows")


def card_address_match(spark: SparkSession, base: str) -> DataFrame:
    """Structures whose normalised address equals that of a current card
    lacking a structure GUID."""
    data = CardData(spark, base)
    cards = (
        data.current_card()
        .where(F.col("survey_structureid").isNull() & F.col("survey_address").isNotNull())
        .select("survey_cardid", normalize_text("survey_address").alias("addr"))
    )
    structures = data.structure.select("structure_guid", normalize_text("street_address").alias("__addr"))
    pairs = cards.join(structures, cards["addr"] == structures["__addr"], "inner").select("survey_cardid", "structure_guid")
    counts = pairs.groupBy(F.col("survey_cardid").alias("__card")).agg(_count().alias("n_candidates"))
    return pairs.join(counts, pairs["survey_cardid"] == counts["__card"]).select(
        "survey_cardid", "structure_guid", "n_candidates"
    )


def owner_portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """Structures, units on record and current cards of each owner."""
    data = CardData(spark, base)
    structure = data.structure
    owners = structure.groupBy("owner_guid").agg(
        _count().alias("n_structures"), F.sum("total_units").cast("bigint").alias("total_units")
    )
    per_structure = data.current_card().groupBy(F.col("survey_structureid").alias("__sid")).agg(_count().alias("__n"))
    owned = structure.select("structure_guid", F.col("owner_guid").alias("__owner")).join(
        per_structure, F.col("structure_guid") == F.col("__sid"), "inner"
    )
    cards = owned.groupBy("__owner").agg(F.sum("__n").alias("n_cards"))
    out = owners.join(cards, owners["owner_guid"].eqNullSafe(cards["__owner"]), "left")
    return out.select("owner_guid", "n_structures", "total_units", F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"))


def structure_survey_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Survey years of the current cards of every structure.  Each
    structure's year set is at most the number of survey years, and is built
    map-side."""
    data = CardData(spark, base)
    years = (
        data.current_card()
        .where(F.col("survey_structureid").isNotNull() & F.col("survey_sahsrsyear").isNotNull())
        .groupBy(F.col("survey_structureid").alias("__sid"))
        .agg(F.array_sort(F.collect_set("survey_sahsrsyear")).alias("__years"))
    )
    out = data.structure.select("structure_guid").join(years, F.col("structure_guid") == F.col("__sid"), "left")
    ys = F.coalesce(F.col("__years"), F.array().cast("array<int>"))
    return out.select(
        "structure_guid",
        F.size(ys).cast("int").alias("n_years"),
        F.element_at(F.col("__years"), 1).alias("first_year"),
        F.element_at(F.col("__years"), -1).alias("last_year"),
        ys.alias("years"),
    )


def changes_between(card: DataFrame, card_deletions: DataFrame, since: Column, until: Column) -> DataFrame:
    """Upserted and deleted card GUIDs loaded in (since, until]."""
    in_window = (F.col("load_date_time") > since) & (F.col("load_date_time") <= until)
    best = F.max(F.struct("versionnumber", "load_date_time", "modifiedon")).alias("best")
    upserts = card.where(in_window).groupBy("survey_cardid").agg(best).select(
        "survey_cardid",
        F.lit("upsert").alias("change"),
        F.col("best.versionnumber").alias("versionnumber"),
        F.col("best.modifiedon").alias("changed_at"),
    )
    deletes = card_deletions.where(in_window).groupBy(F.col("cardidlookup").alias("survey_cardid")).agg(
        F.max("deletedon").alias("changed_at")
    ).select("survey_cardid", F.lit("delete").alias("change"), F.lit(None).cast("bigint").alias("versionnumber"), "changed_at")
    return upserts.unionByName(deletes)


def card_changes_since(
    spark: SparkSession, base: str, since: str = "2024-01-01 00:00:00", until: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """The change set of cards loaded after ``since`` up to ``until`` (UTC)."""
    data = CardData(spark, base)
    return changes_between(data.card, data.card_deletions, utc_instant(since), utc_instant(until))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


# Reference SQL of the profiles, over the tables as views of their own names.

ORPHAN_STRUCTURE_CARDS_SQL = """
SELECT c.survey_cardid, c.versionnumber, c.survey_structureid
FROM card c
WHERE c.survey_structureid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM structure s WHERE s.structure_guid = c.survey_structureid)
"""

ORPHAN_PROVINCE_IDS_SQL = """
SELECT c.survey_provinceorstateid AS provinceid_raw, count(*) AS n_rows
FROM card c
WHERE c.survey_provinceorstateid IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM province_state p WHERE lower(p.province_guid) = lower(c.survey_provinceorstateid))
GROUP BY c.survey_provinceorstateid
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT r.survey_cardid, r.versionnumber, r.load_date_time, n_copies
FROM (SELECT c AS r, count(*) AS n_copies FROM card c GROUP BY c HAVING count(*) > 1)
"""

CARD_VERSION_HISTORY_SQL = """
SELECT survey_cardid, count(DISTINCT versionnumber) AS n_versions,
       min(modifiedon) AS first_modified, max(modifiedon) AS last_modified,
       min(load_date_time) AS first_loaded, max(load_date_time) AS last_loaded
FROM card
GROUP BY survey_cardid
HAVING count(DISTINCT versionnumber) >= 2
"""

STATUS_REGRESSIONS_SQL = f"""
WITH v AS (
    SELECT * FROM (
        SELECT survey_cardid, versionnumber, modifiedon, survey_sahsrsyear AS surveyyear,
               survey_sahenumerator AS enumerator, survey_autostatus AS status,
               row_number() OVER (PARTITION BY survey_cardid, versionnumber
                                  ORDER BY load_date_time DESC NULLS LAST, survey_autostatus DESC NULLS LAST) AS rn
        FROM card
        WHERE versionnumber IS NOT NULL
          AND survey_cardid IN (SELECT survey_cardid FROM ({CURRENT_CARDS_SQL}))
    )
    WHERE rn = 1 AND status IN (100000000, 100000001, 100000002, 100000003)
), s AS (
    SELECT survey_cardid, surveyyear, enumerator,
           lag(versionnumber) OVER w AS from_version, lag(status) OVER w AS from_status,
           versionnumber AS to_version, status AS to_status, modifiedon
    FROM v
    WINDOW w AS (PARTITION BY survey_cardid ORDER BY versionnumber)
)
SELECT survey_cardid, surveyyear, enumerator, from_version,
       coalesce(f.label, CAST(from_status AS VARCHAR)) AS from_status, to_version,
       coalesce(t.label, CAST(to_status AS VARCHAR)) AS to_status, modifiedon
FROM s
LEFT JOIN (SELECT DISTINCT code, label FROM option_labels
           WHERE entity = 'card' AND lang = 1033 AND attribute = 'survey_autostatus') f ON f.code = s.from_status
LEFT JOIN (SELECT DISTINCT code, label FROM option_labels
           WHERE entity = 'card' AND lang = 1033 AND attribute = 'survey_autostatus') t ON t.code = s.to_status
WHERE to_status < from_status
"""

LATE_LOAD_REPORT_SQL = """
SELECT survey_sahsrsyear AS surveyyear,
       strftime(timezone('UTC', load_date_time), '%Y-%m') AS load_month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(load_date_time) - epoch_us(modifiedon) > 1209600000000) AS n_late,
       CAST(floor(max(epoch_us(load_date_time) - epoch_us(modifiedon)) / 86400000000.0) AS INTEGER) AS max_lag_days
FROM card
GROUP BY 1, 2
"""

DUPLICATE_CARD_ROWS_SQL = """
SELECT cardid, survey_cardid, versionnumber, surveyyear, n_rows_with_key
FROM (
    SELECT survey_cardidnum AS cardid, survey_cardid, versionnumber, survey_sahsrsyear AS surveyyear,
           count(*) OVER (PARTITION BY survey_cardidnum) AS n_rows_with_key
    FROM card
)
WHERE n_rows_with_key >= 2
"""

STRUCTURE_SURVEY_COVERAGE_SQL = f"""
WITH cur AS ({CURRENT_CARDS_SQL}),
years AS (
    SELECT s.structure_guid,
           coalesce(list(DISTINCT c.survey_sahsrsyear ORDER BY c.survey_sahsrsyear)
                    FILTER (WHERE c.survey_sahsrsyear IS NOT NULL), []) AS years
    FROM structure s LEFT JOIN cur c ON c.survey_structureid = s.structure_guid
    GROUP BY s.structure_guid
)
SELECT structure_guid, CAST(len(years) AS INTEGER) AS n_years,
       years[1] AS first_year, years[-1] AS last_year, years
FROM years
"""
