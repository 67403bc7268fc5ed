"""Streaming jobs over a data set's folder: each streams the card table (and
the deletion feed) from the folder, runs until everything present is
consumed, and returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.operators.current import CURRENT_CARDS_SQL, current_state
from cardspark.plans.extract import CardData
from cardspark.session import job_dir
from cardspark.sinks.loads import CardLoads
from cardspark.streaming import alerts, jobs
from cardspark.streaming.sources import table_stream


def _cards(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "card.parquet")


def stream_card_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Running card counts by survey year and automatic status code."""
    out = job_dir(spark, "stream_card_counts_by_year")
    jobs.run_counts_by_year(_cards(spark, base), out)
    return jobs.read_counts_by_year(spark, out)


def stream_duplicate_card_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Card numbers held by two or more streamed card rows."""
    out = job_dir(spark, "stream_duplicate_card_numbers")
    jobs.run_duplicate_card_numbers(_cards(spark, base), out)
    return jobs.read_duplicate_card_numbers(spark, out)


def stream_daily_loads(spark: SparkSession, base: str) -> DataFrame:
    """Loaded rows, late rows and distinct cards per UTC load day."""
    out = job_dir(spark, "stream_daily_loads")
    jobs.run_daily_loads(_cards(spark, base), out)
    return jobs.read_daily_loads(spark, out)


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Streamed card rows loaded more than 14 days after their last change."""
    out = job_dir(spark, "stream_late_rows")
    jobs.run_late_rows(_cards(spark, base), out)
    return jobs.read_rows(spark, out)


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rule breaches of streamed card rows, appended to a quarantine table."""
    out = job_dir(spark, "stream_quarantine")
    data = CardData(spark, base)
    jobs.run_quarantine(_cards(spark, base), data.structure, data.province_state, out)
    return jobs.read_rows(spark, out)


def card_extract_stream(spark: SparkSession, base: str) -> DataFrame:
    """Labelled extract rows of streamed cards, appended by survey year."""
    out = job_dir(spark, "card_extract_stream")
    jobs.run_extract_stream(_cards(spark, base), CardData(spark, base), out)
    return jobs.read_extract_stream(spark, out)


def stream_current_state(spark: SparkSession, base: str) -> DataFrame:
    """The current cards, kept up to date from the card and deletion streams."""
    out = job_dir(spark, "stream_current_state")
    loads = CardLoads(spark, f"{out}/loads")
    jobs.run_loads(_cards(spark, base), table_stream(spark, base, "card_deletions.parquet"), loads, f"{out}/checkpoint")
    return current_summary(loads)


def stuck_card_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Cards that stayed in one unfinished status for 60 days, as far as the
    loads present tell."""
    out, data = job_dir(spark, "stuck_card_alerts"), CardData(spark, base)
    deletions = table_stream(spark, base, "card_deletions.parquet")

    def run() -> None:
        clock = alerts.open_clock(spark, f"{out}/clock")
        jobs.run_rows(alerts.stuck_cards(_cards(spark, base), deletions, data.option_labels, clock), out)

    run()
    loads = data.card.select("load_date_time").union(data.card_deletions.select("load_date_time"))
    last = loads.agg(F.max("load_date_time")).first()[0]
    if last is not None:
        alerts.set_clock(spark, f"{out}/clock", last)
        run()
    return jobs.read_rows(spark, out).where(F.col("alert_at") <= F.lit(last))


def current_summary(loads: CardLoads) -> DataFrame:
    """The chosen version of every current card."""
    current = current_state(loads.card, loads.card_deletions)
    return current.select("survey_cardid", "versionnumber", "modifiedon", "load_date_time")


def card_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Card loads and deletions added to the record of loads, and the latest
    row of every surviving card GUID in it."""
    data = CardData(spark, base)
    loads = CardLoads(spark, job_dir(spark, "card_current_state"))
    loads.add_cards(data.card, "tables", 0)
    loads.add_deletions(data.card_deletions, "tables", 0)
    return current_summary(loads)


# Reference SQL of the current-state summary, for the tests.
CARD_CURRENT_STATE_SQL = f"""
SELECT survey_cardid, versionnumber, modifiedon, load_date_time
FROM ({CURRENT_CARDS_SQL})
"""
