"""Structure and province lookups and the left joins that enrich cards.

Neither join hints a broadcast: the province table is fixed and tiny, so the
optimizer broadcasts it from its size estimate, while the structure table
grows with the cards and is joined by a shuffle once it passes the broadcast
threshold.  The catch-all structure and null keys make the structure key
skewed; adaptive execution splits the skewed partitions of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def structure_lookup(structure: DataFrame) -> DataFrame:
    """Structure GUID -> structure number and owner, one row per structure."""
    return structure.select(
        F.col("structure_guid").alias("structidlookup"),
        F.col("structure_number").alias("structid"),
        F.col("owner_guid").alias("ownerlookup"),
    )


def province_lookup(province_state: DataFrame) -> DataFrame:
    """Lower-case province GUID -> English name as stored."""
    return province_state.select(
        F.lower(F.col("province_guid")).alias("provinceid"),
        F.col("name_en").alias("province"),
    )


def join_structure(cards: DataFrame, lookup: DataFrame, key: str = "structidlookup") -> DataFrame:
    """Left join on the structure GUID, exact and case-sensitive; adds
    ``structid`` and ``ownerlookup`` after the card's own columns."""
    right = lookup.select(
        F.col("structidlookup").alias("__structure_key"),
        F.col("structid"),
        F.col("ownerlookup"),
    )
    return cards.join(right, cards[key] == right["__structure_key"], "left").drop("__structure_key")


def join_province(cards: DataFrame, lookup: DataFrame, key: str = "provinceid") -> DataFrame:
    """Left join on the province GUID compared in lower case; adds
    ``province``.  The card keeps its own id in its own case."""
    right = lookup.select(F.col("provinceid").alias("__province_key"), F.col("province"))
    return cards.join(right, F.lower(cards[key]) == right["__province_key"], "left").drop("__province_key")
