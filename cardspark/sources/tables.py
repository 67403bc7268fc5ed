"""Table readers.

A data set is a folder holding one Parquet table per name
(``<base>/<name>.parquet``), or a catalog the session already knows.  Readers
return lazy DataFrames, so filters and column selections of later steps reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the card system: cards, their structures, provinces, the
# option-label metadata of the CRM and the feed of deleted cards.
CARD_TABLES = ("card", "structure", "province_state", "option_labels", "card_deletions")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of the data set in folder ``base``, unfiltered."""
    return spark.read.parquet(table_path(base, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog, unfiltered."""
    return spark.table(name)
