"""The period in which each version of a card was valid.

At any moment a card's valid version is the one with the greatest
versionnumber among those changed by then.  A deletion ends the version valid
at that moment; only a version that becomes valid later revives the card.
Load order, late loads and repeated loads make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardspark.operators.current import CARD_KEY

DELETION = "__deletedon"


def card_events(card: DataFrame, card_deletions: DataFrame) -> DataFrame:
    """Card rows and deletions in one table; deletions have only the card GUID
    and ``__deletedon``."""
    deletions = card_deletions.select(F.col("cardidlookup").alias(CARD_KEY), F.col("deletedon").alias(DELETION))
    return card.unionByName(deletions, allowMissingColumns=True)


def with_periods(events: DataFrame, keys: list[str]) -> DataFrame:
    """Each card version and each deletion once, versions with ``valid_from``,
    ``valid_to`` (null while valid) and ``ended_by``.

    A version that was never valid ends no later than it begins; it stays,
    since a later load can change the version that hid it.  All windows share
    one partitioning, so the rows are shuffled once at most."""
    loads = Window.partitionBy(*keys, "versionnumber", DELETION).orderBy(F.col("load_date_time").desc())
    once = events.withColumn("__load", F.row_number().over(loads)).where("__load = 1").drop("__load")

    # Descending order turns "the next one" into a running minimum.
    later = (
        Window.partitionBy(*keys)
        .orderBy(F.coalesce("modifiedon", DELETION).desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    higher = Window.partitionBy(*keys).orderBy(F.col("versionnumber").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = once.withColumns({"__deleted": F.min(DELETION).over(later), "__replaced": F.min("modifiedon").over(higher)})
    deleted_first = F.col("__deleted") < F.coalesce("__replaced", F.lit("9999-12-31").cast("timestamp"))
    is_card = F.col("versionnumber").isNotNull()
    return ends.withColumns(
        {
            "valid_from": F.col("modifiedon"),
            "valid_to": F.when(is_card, F.least("__deleted", "__replaced")),
            "ended_by": F.when(is_card & deleted_first, "deleted").when(is_card & F.col("__replaced").isNotNull(), "replaced"),
        }
    ).drop("__deleted", "__replaced")


def non_empty(periods: DataFrame) -> DataFrame:
    """The versions that were valid at some time."""
    valid = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return periods.where(F.col("versionnumber").isNotNull() & valid).drop(DELETION)


def card_periods(card: DataFrame, card_deletions: DataFrame) -> DataFrame:
    """All columns of every card version that was ever valid, with its period."""
    return non_empty(with_periods(card_events(card, card_deletions), [CARD_KEY]))
