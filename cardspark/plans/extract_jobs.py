"""Jobs of the extract itself and of its single steps, one per function.

Each takes the session and the folder of a data set and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardspark.operators import audit as audit_ops
from cardspark.operators.columns import drop_columns as drop_ops
from cardspark.operators.columns import project_rename as project_ops
from cardspark.operators.labels import decode_codes, label_flags, normalize_flags, recode_province
from cardspark.operators.lookups import join_province as join_province_ops
from cardspark.operators.lookups import join_structure as join_structure_ops
from cardspark.operators.lookups import province_lookup as province_lookup_ops
from cardspark.operators.lookups import structure_lookup as structure_lookup_ops
from cardspark.functions.sql import ident
from cardspark.plans.extract import CardData
from cardspark.spec import CODE_COLUMNS, FLAG_COLUMNS


def card_entry_slice(spark: SparkSession, base: str) -> DataFrame:
    """Every card row with its decoded dwelling type, labelled seniors flag and
    recoded province code, by survey year."""
    data = CardData(spark, base)
    cards = project_ops(data.card).select("cardid", "surveyyear", "dweltype", "q9_seniors", "provinceid")
    cards = decode_codes(cards, data.option_labels, {"dweltype": "survey_dwellingtype"})
    cards = label_flags(cards, ["q9_seniors"])
    cards = join_province_ops(cards, province_lookup_ops(data.province_state))
    return recode_province(cards).select("cardid", "surveyyear", "dweltype", "q9_seniors", "provinceid")


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The card table, unfiltered and unchanged."""
    return CardData(spark, base).card


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    """The 191 questionnaire columns of the cards, under their extract names."""
    return project_ops(CardData(spark, base).card)


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """The projected cards without the GUIDs cardidlookup and owner."""
    return drop_ops(project_ops(CardData(spark, base).card))


def structure_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Structure GUID -> structure number and owner."""
    return structure_lookup_ops(CardData(spark, base).structure)


def province_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case province GUID -> English province name."""
    return province_lookup_ops(CardData(spark, base).province_state)


def key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Card rows per card number."""
    return audit_ops.key_counts(project_ops(CardData(spark, base).card))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Card numbers held by more than one card row."""
    return audit_ops.duplicate_keys(project_ops(CardData(spark, base).card))


def table_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of the projected cards."""
    return audit_ops.dimensions(project_ops(CardData(spark, base).card))


def duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """The one-row duplicate-key audit of the projected cards."""
    return audit_ops.duplicate_audit(project_ops(CardData(spark, base).card))


def join_structure(spark: SparkSession, base: str) -> DataFrame:
    """Projected cards with the structure number and owner of their structure."""
    data = CardData(spark, base)
    joined = join_structure_ops(project_ops(data.card), structure_lookup_ops(data.structure))
    return joined.select("cardidlookup", "cardid", "structidlookup", "structid", "ownerlookup")


def join_province(spark: SparkSession, base: str) -> DataFrame:
    """Projected cards with the English name of their province."""
    data = CardData(spark, base)
    joined = join_province_ops(project_ops(data.card), province_lookup_ops(data.province_state))
    return joined.select("cardidlookup", "cardid", "provinceid", "province")


def recode_province_job(spark: SparkSession, base: str) -> DataFrame:
    """Province ids replaced by two-digit codes where the joined name is known."""
    data = CardData(spark, base)
    joined = join_province_ops(project_ops(data.card), province_lookup_ops(data.province_state))
    return recode_province(joined).select("cardidlookup", "cardid", "province", "provinceid")


def _cells(df: DataFrame, outputs: list[str]) -> DataFrame:
    """One row per card row and column: (cardidlookup, cardid, column_name,
    value), column_name being the source name."""
    out_to_src = {c.output: c.source for c in list(FLAG_COLUMNS) + list(CODE_COLUMNS)}
    wide = df.selectExpr("cardidlookup", "cardid", *[f"{ident(o)} AS {ident(out_to_src[o])}" for o in outputs])
    return wide.unpivot(
        ["cardidlookup", "cardid"], [out_to_src[o] for o in outputs], "column_name", "value"
    )


def normalize_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Each flag of each card as lower-case text, one row per card and flag."""
    flags = [c.output for c in FLAG_COLUMNS]
    return _cells(normalize_flags(project_ops(CardData(spark, base).card)), flags)


def label_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Each flag of each card labelled Yes/No, one row per card and flag."""
    flags = [c.output for c in FLAG_COLUMNS]
    return _cells(label_flags(normalize_flags(project_ops(CardData(spark, base).card))), flags)


def decode_all(spark: SparkSession, base: str) -> DataFrame:
    """Each option code of each card decoded, one row per card and coded column."""
    data = CardData(spark, base)
    codes = [c.output for c in CODE_COLUMNS]
    return _cells(decode_codes(project_ops(data.card), data.option_labels), codes)


def decode_dwelling_type(spark: SparkSession, base: str) -> DataFrame:
    """Each card's dwelling type as its English label."""
    data = CardData(spark, base)
    cards = project_ops(data.card).select("cardidlookup", "dweltype")
    return decode_codes(cards, data.option_labels, {"dweltype": "survey_dwellingtype"})


def decode_workflow_status(spark: SparkSession, base: str) -> DataFrame:
    """Each card's automatic and manual workflow status as English labels."""
    data = CardData(spark, base)
    cards = project_ops(data.card).select("cardidlookup", "auto_status", "manual_status")
    bindings = {"auto_status": "survey_autostatus", "manual_status": "survey_manualstatus"}
    return decode_codes(cards, data.option_labels, bindings)


# Reference SQL of the single-step jobs, over the tables as views of their
# own names.  Each states the job's result without the library's code, for
# the tests to compare against.

SCAN_TABLE_SQL = "SELECT * FROM card"

KEY_COUNTS_SQL = """
SELECT survey_cardidnum AS cardid, count(*) AS n_rows
FROM card
GROUP BY survey_cardidnum
"""

DUPLICATE_KEYS_SQL = """
SELECT survey_cardidnum AS cardid, count(*) AS n_rows
FROM card
GROUP BY survey_cardidnum
HAVING count(*) > 1
"""

TABLE_DIMENSIONS_SQL = "SELECT count(*) AS n_rows, CAST(191 AS INTEGER) AS n_columns FROM card"

DUPLICATE_AUDIT_SQL = """
SELECT
    (SELECT count(*) FROM card) AS n_rows,
    CAST(191 AS INTEGER) AS n_columns,
    count(*) AS n_duplicate_keys,
    count(*) > 0 AS has_duplicates
FROM (SELECT survey_cardidnum FROM card GROUP BY survey_cardidnum HAVING count(*) > 1)
"""

STRUCTURE_LOOKUP_SQL = """
SELECT structure_guid AS structidlookup, structure_number AS structid, owner_guid AS ownerlookup
FROM structure
"""

PROVINCE_LOOKUP_SQL = "SELECT lower(province_guid) AS provinceid, name_en AS province FROM province_state"

JOIN_STRUCTURE_SQL = """
SELECT c.survey_cardid AS cardidlookup, c.survey_cardidnum AS cardid, c.survey_structureid AS structidlookup,
       s.structure_number AS structid, s.owner_guid AS ownerlookup
FROM card c LEFT JOIN structure s ON c.survey_structureid = s.structure_guid
"""

JOIN_PROVINCE_SQL = """
SELECT c.survey_cardid AS cardidlookup, c.survey_cardidnum AS cardid, c.survey_provinceorstateid AS provinceid,
       p.name_en AS province
FROM card c LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)
"""

# The two-digit statistical codes of the provinces and territories, by their
# English names as stored.
PROVINCE_CODE_CASE_SQL = """
CASE {name}
    WHEN 'Newfoundland and Labrador' THEN '10' WHEN 'Prince Edward Island' THEN '11'
    WHEN 'Nova Scotia' THEN '12' WHEN 'New Brunswick' THEN '13' WHEN 'Quebec' THEN '24'
    WHEN 'Ontario' THEN '35' WHEN 'Manitoba' THEN '46' WHEN 'Saskatchewan' THEN '47'
    WHEN 'Alberta' THEN '48' WHEN 'British Columbia' THEN '59' WHEN 'Yukon' THEN '60'
    WHEN 'Northwest Territories' THEN '61' WHEN 'Nunavut' THEN '62'
    ELSE CAST({id} AS VARCHAR)
END"""

RECODE_PROVINCE_SQL = f"""
SELECT c.survey_cardid AS cardidlookup, c.survey_cardidnum AS cardid, p.name_en AS province,
       {PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="c.survey_provinceorstateid")} AS provinceid
FROM card c LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)
"""

ENGLISH_LABELS_SQL = """
(SELECT DISTINCT attribute, code, label FROM option_labels WHERE entity = 'card' AND lang = 1033)"""

DECODE_DWELLING_TYPE_SQL = f"""
SELECT c.survey_cardid AS cardidlookup,
       coalesce(l.label, CAST(c.survey_dwellingtype AS VARCHAR)) AS dweltype
FROM card c LEFT JOIN {ENGLISH_LABELS_SQL} l
  ON l.attribute = 'survey_dwellingtype' AND l.code = c.survey_dwellingtype
"""

DECODE_WORKFLOW_STATUS_SQL = f"""
SELECT c.survey_cardid AS cardidlookup,
       coalesce(a.label, CAST(c.survey_autostatus AS VARCHAR)) AS auto_status,
       coalesce(m.label, CAST(c.survey_manualstatus AS VARCHAR)) AS manual_status
FROM card c
LEFT JOIN {ENGLISH_LABELS_SQL} a ON a.attribute = 'survey_autostatus' AND a.code = c.survey_autostatus
LEFT JOIN {ENGLISH_LABELS_SQL} m ON m.attribute = 'survey_manualstatus' AND m.code = c.survey_manualstatus
"""

CARD_ENTRY_SLICE_SQL = f"""
SELECT c.survey_cardidnum AS cardid, c.survey_sahsrsyear AS surveyyear,
       coalesce(l.label, CAST(c.survey_dwellingtype AS VARCHAR)) AS dweltype,
       CASE lower(CAST(c.survey_isseniors AS VARCHAR)) WHEN 'true' THEN 'Yes' WHEN 'false' THEN 'No'
            ELSE lower(CAST(c.survey_isseniors AS VARCHAR)) END AS q9_seniors,
       {PROVINCE_CODE_CASE_SQL.format(name="p.name_en", id="c.survey_provinceorstateid")} AS provinceid
FROM card c
LEFT JOIN {ENGLISH_LABELS_SQL} l ON l.attribute = 'survey_dwellingtype' AND l.code = c.survey_dwellingtype
LEFT JOIN province_state p ON lower(c.survey_provinceorstateid) = lower(p.province_guid)
"""
