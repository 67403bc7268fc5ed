"""Current state of cards: the latest loaded version of each card GUID, with
deleted cards removed.

The latest version is a ``row_number() == 1`` over the card GUID; Spark limits
each window group before the shuffle, so repeated versions of a card are
reduced map-side.  Deletions are first reduced to the latest deletion time per
GUID, then removed with an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CARD_KEY = "survey_cardid"


def latest_versions(card: DataFrame, key: str = CARD_KEY) -> DataFrame:
    """One row per card GUID: the greatest versionnumber, ties broken by the
    later load_date_time (rows still tied are exact copies)."""
    order = Window.partitionBy(key).orderBy(F.col("versionnumber").desc(), F.col("load_date_time").desc())
    return card.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") == 1).drop("__rank")


def deletion_marks(card_deletions: DataFrame) -> DataFrame:
    """Latest deletion time per deleted card GUID."""
    return card_deletions.groupBy(F.col("cardidlookup").alias("__deleted_key")).agg(
        F.max("deletedon").alias("__deleted_until")
    )


def apply_deletions(latest: DataFrame, marks: DataFrame, key: str = CARD_KEY) -> DataFrame:
    """Remove cards whose deletion is dated at or after their chosen row's
    modifiedon; earlier deletions and deletions of unknown cards do nothing."""
    cond = (latest[key] == marks["__deleted_key"]) & (marks["__deleted_until"] >= latest["modifiedon"])
    return latest.join(marks, cond, "left_anti")


def current_state(card: DataFrame, card_deletions: DataFrame) -> DataFrame:
    """All card columns of the chosen row of every surviving card GUID."""
    return apply_deletions(latest_versions(card), deletion_marks(card_deletions))


# Reference SQL of the current cards (all card columns of the chosen row of
# every surviving card GUID), over the tables as views of their own names.
CURRENT_CARDS_SQL = """
SELECT l.* EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY survey_cardid ORDER BY versionnumber DESC, load_date_time DESC) AS rn
    FROM card
) l
LEFT JOIN (SELECT cardidlookup, max(deletedon) AS deleted_until FROM card_deletions GROUP BY cardidlookup) d
  ON d.cardidlookup = l.survey_cardid AND d.deleted_until >= l.modifiedon
WHERE l.rn = 1 AND d.cardidlookup IS NULL
"""
