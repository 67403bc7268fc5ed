"""Structure record groups and address matching of cards to structures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.functions.text import normalize_text
from cardspark.operators.address_match import DEFAULT_THRESHOLD, clean_address, distinct_addresses, most_similar_addresses
from cardspark.operators.components import connected_components
from cardspark.operators.lookups import join_structure, structure_lookup
from cardspark.plans.extract import CardData, current_extract


def _non_empty(col):
    return F.when(col != "", col)


def structure_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Structures linked, directly or through chains, by an equal normalised
    address or by the same owner with an equal normalised name; one row per
    structure in a group of two or more."""
    structure = CardData(spark, base).structure
    name = _non_empty(normalize_text("structure_name"))
    nodes = structure.select(
        "structure_guid",
        _non_empty(normalize_text("street_address")).alias("addr"),
        F.when(F.col("owner_guid").isNotNull() & name.isNotNull(), F.struct(F.col("owner_guid"), name)).alias("owner_name"),
    )
    comps = connected_components(nodes, "structure_guid", ["addr", "owner_name"])
    sizes = comps.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") > 1
    )
    return comps.join(sizes, comps["component"] == sizes["__c"]).select(
        "structure_guid", F.col("component").alias("group_id"), "group_size"
    )


def _at_matched_address(cards: DataFrame, structures: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``cards`` whose cleaned address ``left_clean`` matches that of
    a structure, with the best match ``right_clean``, its ``similarity``, the least
    structure GUID there (``proposed_structure_guid``) and how many structures
    are there (``n_structures``)."""
    best = most_similar_addresses(distinct_addresses(cards, "left_clean"), distinct_addresses(structures, "clean"), threshold)
    at_address = structures.groupBy(F.col("clean").alias("right_clean")).agg(
        F.min("structure_guid").alias("proposed_structure_guid"), F.count(F.lit(1)).alias("n_structures")
    )
    return cards.join(best.join(at_address, "right_clean"), "left_clean")


def _structure_addresses(structure: DataFrame) -> DataFrame:
    """Structure GUIDs with their cleaned address ``clean``."""
    return structure.where("street_address is not null").select("structure_guid", clean_address("street_address").alias("clean"))


def address_fuzzy_match(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For every current card with an address, the structure address that
    matches it best despite abbreviations, typos and reordered words, and what
    that says about the card's structure link.

    One row per matched card: survey_cardid, survey_structureid (its link
    now), proposed_structure_guid (the least structure GUID at the matched
    address), n_structures (structures at that address), matched_address,
    similarity, and link_status: 'missing' (no link yet), 'confirmed' (the
    linked structure is at the matched address) or 'conflict' (linked
    elsewhere; a candidate repair).  Cards with no match are absent.
    """
    data = CardData(spark, base)
    # Cleaned once, since every step below reads them.
    cards = data.current_card().where("survey_address is not null").select(
        "survey_cardid", "survey_structureid", clean_address("survey_address").alias("left_clean")
    ).checkpoint()
    structures = _structure_addresses(data.structure).checkpoint()
    linked = structures.select(F.col("structure_guid").alias("__linked"), F.col("clean").alias("__linked_clean"))
    rows = _at_matched_address(cards, structures, threshold).join(linked, F.col("survey_structureid") == F.col("__linked"), "left")
    status = (
        F.when(F.col("survey_structureid").isNull(), F.lit("missing"))
        .when(F.col("__linked_clean") == F.col("right_clean"), F.lit("confirmed"))
        .otherwise(F.lit("conflict"))
    )
    return rows.select(
        "survey_cardid",
        "survey_structureid",
        "proposed_structure_guid",
        "n_structures",
        F.col("right_clean").alias("matched_address"),
        "similarity",
        status.alias("link_status"),
    )


def structure_link_repairs(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The structure links that address matching proposes to change, applied
    to the current extract for review before they are written back.

    A repair is proposed for a current card whose address matches exactly one
    structure's address (n_structures = 1) and whose link is missing or points
    to a structure elsewhere.  One row per such card: survey_cardid, cardid,
    surveyyear, link_status, similarity, the link and structure number before
    (structidlookup_before, structid_before) and after (structidlookup_after,
    structid_after).

    The extract's own rows are matched, as ``address_fuzzy_match`` matches cards,
    so the cards are read and reduced to their current state once.  Structure
    numbers are looked up for the repairs only."""
    data = CardData(spark, base)
    cards = current_extract(data, with_structure=False).where("address is not null").select(
        "survey_cardid", "cardid", "surveyyear", "structidlookup", clean_address("address").alias("left_clean")
    ).checkpoint()
    structures = _structure_addresses(data.structure).checkpoint()
    # With one structure at the matched address, any other link leads elsewhere.
    repairs = _at_matched_address(cards, structures, threshold).where(
        (F.col("n_structures") == 1) & ~F.col("structidlookup").eqNullSafe(F.col("proposed_structure_guid"))
    )
    lookup = structure_lookup(data.structure)
    before = join_structure(repairs, lookup).withColumnRenamed("structid", "structid_before").drop("ownerlookup")
    return join_structure(before, lookup, "proposed_structure_guid").select(
        "survey_cardid",
        "cardid",
        "surveyyear",
        F.when(F.col("structidlookup").isNull(), "missing").otherwise("conflict").alias("link_status"),
        "similarity",
        F.col("structidlookup").alias("structidlookup_before"),
        "structid_before",
        F.col("proposed_structure_guid").alias("structidlookup_after"),
        F.col("structid").alias("structid_after"),
    )
