"""Jobs on the history of cards: every version with its period, and how data
collection progressed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspark.functions.time import utc_wall_clock
from cardspark.operators.history import card_periods
from cardspark.operators.labels import decode_codes
from cardspark.plans.extract import CardData
from cardspark.plans.surveys import COMPLETE
from cardspark.session import job_dir
from cardspark.sinks.loads import CardLoads


def card_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each card and when it was valid, so that the survey can
    be reported as of any past moment.  The job adds the card loads and deletions
    to the record of loads, from which the periods follow; ``card_periods`` gives
    all card columns with them."""
    data = CardData(spark, base)
    loads = CardLoads(spark, job_dir(spark, "card_history"))
    loads.add_cards(data.card, "tables", 0)
    loads.add_deletions(data.card_deletions, "tables", 0)
    return card_periods(loads.card, loads.card_deletions).select("survey_cardid", "versionnumber", "valid_from", "valid_to", "ended_by")


def collection_progress(spark: SparkSession, base: str) -> DataFrame:
    """Cards on file and cards with complete data at the end of every month
    (UTC), per survey year.

    Each version adds one card in the month it became valid and takes one away
    in the month it ended; running totals of these few monthly sums are the
    cards at each month's end."""
    data = CardData(spark, base)
    versions = card_periods(
        data.card.select("survey_cardid", "versionnumber", "modifiedon", "load_date_time", "survey_sahsrsyear", "survey_autostatus"),
        data.card_deletions,
    )
    versions = decode_codes(versions, data.option_labels, {"survey_autostatus": "survey_autostatus"})

    def month(ts: str) -> Column:
        return F.trunc(utc_wall_clock(spark, ts).cast("date"), "month")

    steps = F.array(
        F.struct(month("valid_from").alias("month"), F.lit(1).alias("step")),
        F.struct(month("valid_to").alias("month"), F.lit(-1).alias("step")),
    )
    complete = F.coalesce(F.col("survey_autostatus") == COMPLETE, F.lit(False)).alias("complete")
    monthly = (
        versions.select(F.col("survey_sahsrsyear").cast("int").alias("surveyyear"), complete, F.inline(steps))
        .where("month IS NOT NULL")
        .groupBy("surveyyear", "month")
        .agg(
            F.sum("step").alias("cards"),
            F.sum(F.when(F.col("complete"), F.col("step")).otherwise(0)).alias("completed"),
            F.max("step").alias("latest_step"),
        )
        .checkpoint()
    )
    last = monthly.where("latest_step = 1").agg(F.max("month")).first()[0]
    months = monthly.groupBy("surveyyear").agg(
        F.explode(F.sequence(F.min("month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    none = F.lit(0).alias("cards"), F.lit(0).alias("completed")
    so_far = Window.partitionBy("surveyyear").orderBy("month")
    return (
        monthly.where(F.col("month") <= F.lit(last))
        .select("surveyyear", "month", "cards", "completed")
        .unionByName(months.select("surveyyear", "month", *none))
        .groupBy("surveyyear", "month")
        .agg(F.sum("cards").alias("cards"), F.sum("completed").alias("completed"))
        .select(
            "surveyyear",
            F.date_format("month", "yyyy-MM").alias("month"),
            F.sum("cards").over(so_far).alias("n_cards"),
            F.sum("completed").over(so_far).alias("n_complete"),
        )
    )


def completion_curve(spark: SparkSession, base: str) -> DataFrame:
    """The share of cards completed within so many days of their creation, per
    survey year.

    Cards that are still open, or were deleted open, count for as long as they
    were observed and not beyond: on each day, the share still open shrinks by
    the completions among the cards observed at least that long."""
    data = CardData(spark, base)
    loaded = data.card.select(
        "survey_cardid", "versionnumber", "modifiedon", "load_date_time", "createdon", "survey_sahsrsyear", "survey_autostatus"
    )
    cards = loaded.groupBy("survey_cardid").agg(
        F.min("createdon").alias("start"),
        F.max_by(F.col("survey_sahsrsyear").cast("int"), F.struct("versionnumber", "load_date_time")).alias("surveyyear"),
    )
    versions = decode_codes(card_periods(loaded, data.card_deletions), data.option_labels, {"survey_autostatus": "survey_autostatus"})
    versions = versions.select("survey_cardid", "versionnumber", "valid_from", "valid_to", "survey_autostatus").checkpoint()
    last = versions.agg(F.max("valid_from")).first()[0]
    ends = versions.groupBy("survey_cardid").agg(
        F.min(F.when(F.col("survey_autostatus") == COMPLETE, F.col("valid_from"))).alias("completed"),
        F.coalesce(F.max_by("valid_to", "versionnumber"), F.lit(last)).alias("observed"),
    )
    seconds = F.unix_micros(F.coalesce("completed", "observed")) - F.unix_micros("start")
    days = F.greatest(F.floor(seconds / 86_400_000_000), F.lit(0)).cast("int")
    counts = (
        ends.join(cards, "survey_cardid")
        .groupBy("surveyyear", days.alias("days"))
        .agg(F.count("*").alias("n"), F.count("completed").alias("n_completed"))
    )
    longer = Window.partitionBy("surveyyear").orderBy(F.col("days").desc())
    so_far = Window.partitionBy("surveyyear").orderBy("days")
    return (
        counts.withColumn("n_at_risk", F.sum("n").over(longer))
        .where("n_completed > 0")
        .withColumn("share_completed", 1 - F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(so_far))
        .select("surveyyear", "days", "n_at_risk", "n_completed", "share_completed")
    )


# Each version's end by comparing it with every other version and deletion.
CARD_PERIODS_SQL = """
SELECT * FROM (
    SELECT v.*, v.modifiedon AS valid_from, least(replaced, deleted) AS valid_to,
           CASE WHEN deleted < coalesce(replaced, TIMESTAMPTZ '9999-12-31 00:00:00+00') THEN 'deleted'
                WHEN replaced IS NOT NULL THEN 'replaced' END AS ended_by
    FROM (
        SELECT c.*,
               (SELECT min(h.modifiedon) FROM loaded h
                WHERE h.survey_cardid = c.survey_cardid AND h.versionnumber > c.versionnumber) AS replaced,
               (SELECT min(d.deletedon) FROM card_deletions d
                WHERE d.cardidlookup = c.survey_cardid AND d.deletedon >= c.modifiedon) AS deleted
        FROM loaded c
    ) v
) WHERE valid_to IS NULL OR valid_to > valid_from
"""
LOADED_SQL = """
WITH loaded AS (
    SELECT DISTINCT survey_cardid, versionnumber, modifiedon, survey_sahsrsyear, survey_autostatus
    FROM card QUALIFY rank() OVER (PARTITION BY survey_cardid, versionnumber ORDER BY load_date_time DESC) = 1
)
"""
CARD_HISTORY_SQL = f"""
{LOADED_SQL} SELECT survey_cardid, versionnumber, valid_from, valid_to, ended_by FROM ({CARD_PERIODS_SQL})
"""
COLLECTION_PROGRESS_SQL = f"""
{LOADED_SQL}, periods AS ({CARD_PERIODS_SQL}), months AS (
    SELECT survey_sahsrsyear AS surveyyear, unnest(generate_series(
        date_trunc('month', min(valid_from)),
        (SELECT date_trunc('month', max(valid_from)) FROM periods),
        INTERVAL 1 MONTH)) AS month
    FROM periods GROUP BY 1
)
SELECT m.surveyyear, strftime(m.month, '%Y-%m') AS month, count(p.survey_cardid) AS n_cards,
       count(*) FILTER (WHERE l.label = 'Complete data') AS n_complete
FROM months m
LEFT JOIN periods p ON p.survey_sahsrsyear IS NOT DISTINCT FROM m.surveyyear
     AND p.valid_from < m.month + INTERVAL 1 MONTH
     AND (p.valid_to IS NULL OR p.valid_to >= m.month + INTERVAL 1 MONTH)
LEFT JOIN option_labels l ON l.entity = 'card' AND l.attribute = 'survey_autostatus' AND l.lang = 1033
     AND l.code = p.survey_autostatus
GROUP BY 1, 2
"""
