"""Streaming jobs.

Every job checkpoints its progress, so a stopped query restarted with the
same checkpoint folder neither loses nor repeats rows:

- running aggregates keep their counts in Spark's state store.  Counts of few
  keys replace the result table's rows with each batch.  Those of many keys
  emit only changed keys (update mode) into a table partitioned by batch id; a
  replayed batch overwrites its own partition, and readers take the latest row
  per key;
- row outputs use the Parquet file sink, whose commit log makes each batch's
  files visible exactly once;
- card loads and deletions that feed the current cards are recorded batch by
  batch (see ``CardLoads``); a replayed batch replaces itself.

``run_*`` functions run a query until the input available now is consumed;
a long-running deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardspark.functions.time import LATE_AFTER_MICROS, lag_micros, utc_day_start
from cardspark.operators.checks import late_rows, quarantine
from cardspark.plans.extract import CardData, whole_extract
from cardspark.sinks.loads import CardLoads
from cardspark.sinks.partitioned import read_partitioned, write_partitioned
from cardspark.spec import extract_columns

BATCH = "__batch"


def _await(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


def batch_partitions(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each batch into its own partition."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn(BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last emitted row of every key of an update log."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return updates.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", BATCH)


# -- running counts -------------------------------------------------------
def run_counts_by_year(cards: DataFrame, out: str) -> None:
    """Card rows by survey year and status; each batch brings the rows of the
    result table up to date, year by year."""
    counts = cards.groupBy(
        F.col("survey_sahsrsyear").alias("surveyyear"), F.col("survey_autostatus").alias("auto_status_code")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: write_partitioned(df, f"{out}/counts"))
    _await(writer, f"{out}/checkpoint")


def read_counts_by_year(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(f"{out}/counts")
    return counts.select(F.col("surveyyear").cast("int"), "auto_status_code", "n_rows")


def run_duplicate_card_numbers(cards: DataFrame, out: str) -> None:
    counts = cards.groupBy(F.col("survey_cardidnum").alias("cardid")).agg(F.count(F.lit(1)).alias("n_rows"))
    _await(counts.writeStream.outputMode("update").foreachBatch(batch_partitions(f"{out}/updates")), f"{out}/checkpoint")


def read_duplicate_card_numbers(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{out}/updates"), ["cardid"]).where(F.col("n_rows") > 1)


def run_daily_loads(cards: DataFrame, out: str) -> None:
    """Per batch: row and late counts per load day, and the distinct (day,
    card) pairs; both kept per batch so that distinct cards can be counted
    exactly over all batches."""

    def write(df: DataFrame, batch_id: int) -> None:
        day = utc_day_start("load_date_time").alias("day_start")
        rows = df.select(day, "survey_cardid", (lag_micros("load_date_time", "modifiedon") > F.lit(LATE_AFTER_MICROS)).alias("late"))
        rows = rows.persist()
        try:
            counts = rows.groupBy("day_start").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late"))
            batch_partitions(f"{out}/counts")(counts, batch_id)
            batch_partitions(f"{out}/cards")(rows.select("day_start", "survey_cardid").distinct(), batch_id)
        finally:
            rows.unpersist()

    _await(cards.writeStream.foreachBatch(write), f"{out}/checkpoint")


def read_daily_loads(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(f"{out}/counts").groupBy("day_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_late").cast("bigint").alias("n_late")
    )
    cards = spark.read.parquet(f"{out}/cards").groupBy(F.col("day_start").alias("__day")).agg(
        F.count_distinct("survey_cardid").alias("n_cards")
    )
    return counts.join(cards, counts["day_start"] == cards["__day"]).select("day_start", "n_rows", "n_late", "n_cards")


# -- row outputs ------------------------------------------------------------
def run_rows(rows: DataFrame, out: str, partition_by: Sequence[str] = ()) -> None:
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/rows")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _await(writer, f"{out}/checkpoint")


def run_late_rows(cards: DataFrame, out: str) -> None:
    run_rows(late_rows(cards), out)


def run_quarantine(cards: DataFrame, structure: DataFrame, province_state: DataFrame, out: str) -> None:
    run_rows(quarantine(cards, structure, province_state), out)


def run_extract_stream(cards: DataFrame, data: CardData, out: str) -> None:
    run_rows(whole_extract(data, cards, by_year=False), out, ["surveyyear"])


def read_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows")


def read_extract_stream(spark: SparkSession, out: str) -> DataFrame:
    return read_partitioned(spark, f"{out}/rows", extract_columns())


# -- current state ------------------------------------------------------------
def run_loads(cards: DataFrame, deletions: DataFrame, loads: CardLoads, checkpoint: str, source: str = "stream") -> None:
    """Record both streams.  ``source`` names them for as long as they keep
    their checkpoints."""
    _await(cards.writeStream.foreachBatch(lambda df, batch: loads.add_cards(df, source, batch)), f"{checkpoint}/cards")
    _await(deletions.writeStream.foreachBatch(lambda df, batch: loads.add_deletions(df, source, batch)), f"{checkpoint}/deletions")
