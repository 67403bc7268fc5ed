"""The record of card loads and deletions.

Every batch is a folder of plain Parquet, named by its source and number, so a
batch that is repeated after a failure replaces itself.  What the cards are now
and what they were earlier are windows over all loads (``current_state`` and
``card_periods``), which makes the order and the size of batches irrelevant.  A
query on a few columns reads only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardspark.sinks.partitioned import read_if_exists

SOURCE, BATCH = "__source", "__batch"


@dataclass
class CardLoads:
    """All that was loaded into folder ``path``, with every column."""

    spark: SparkSession
    path: str

    def add_cards(self, rows: DataFrame, source: str, batch: int) -> None:
        """Add card rows as batch number ``batch`` of ``source``, a plain name."""
        self._add("cards", rows, source, batch)

    def add_deletions(self, rows: DataFrame, source: str, batch: int) -> None:
        """Add deletion rows; otherwise as ``add_cards``."""
        self._add("deletions", rows, source, batch)

    def _add(self, table: str, rows: DataFrame, source: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{table}/{SOURCE}={source}/{BATCH}={batch}")

    @property
    def card(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/cards").drop(SOURCE, BATCH)

    @property
    def card_deletions(self) -> DataFrame:
        rows = read_if_exists(self.spark, f"{self.path}/deletions")
        if rows is None:  # none have arrived yet
            return self.spark.createDataFrame([], "cardidlookup string, deletedon timestamp")
        return rows.drop(SOURCE, BATCH)
