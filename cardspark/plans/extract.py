"""The card extract: project, decode, label, enrich, recode and drop.

``extract`` is one lazy plan.  All column work is done in a few wide
projections (one per step, not one per column), the two lookups are left
joins, and nothing runs until the caller acts on the result.  Reports that
need only a few extract columns select them, and column pruning then reads
only those card columns from Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspark.operators.audit import duplicate_audit
from cardspark.operators.checks import require_card_schema
from cardspark.operators.columns import project_rename, select_columns
from cardspark.operators.current import current_state
from cardspark.operators.labels import Codebook, decode_codes, label_flags, load_codebook, recode_province
from cardspark.operators.lookups import join_province, join_structure, province_lookup, structure_lookup
from cardspark.operators.packing import pack_columns, unpack_columns
from cardspark.sources.tables import read_catalog_table, read_table
from cardspark.spec import FLAG_COLUMNS, LOOKUP_OUTPUTS, extract_columns


@dataclass
class CardData:
    """The tables of one data set, read lazily: those that ``catalog`` gives a
    catalog name (with or without a database) from there, the others from the
    folder ``base``."""

    spark: SparkSession
    base: str = ""
    catalog: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.catalog:
            return read_catalog_table(self.spark, self.catalog[name])
        return read_table(self.spark, self.base, name)

    @property
    def card(self) -> DataFrame:
        return self.table("card")

    @property
    def structure(self) -> DataFrame:
        return self.table("structure")

    @property
    def province_state(self) -> DataFrame:
        return self.table("province_state")

    @property
    def option_labels(self) -> DataFrame:
        return self.table("option_labels")

    @property
    def card_deletions(self) -> DataFrame:
        return self.table("card_deletions")

    def current_card(self) -> DataFrame:
        return current_state(self.card, self.card_deletions)


def labelled_cards(
    card: DataFrame, option_labels: DataFrame, codebook: Codebook | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Projected cards with option codes decoded and flags labelled.  ``keep``
    names further columns to leave as they are."""
    cards = project_rename(card, keep=keep)
    cards = decode_codes(cards, option_labels, codebook=codebook)
    return label_flags(cards)


def extract(
    card: DataFrame,
    structure: DataFrame | None,
    province_state: DataFrame,
    option_labels: DataFrame,
    codebook: Codebook | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The labelled, enriched 192-column extract of ``card``, one row per card
    row.  ``carry`` names dropped projected columns (such as the card GUID
    ``cardidlookup``) to keep after the 192.  Without a structure table, the
    columns that come from it are left out.  A card table with schema problems is
    an error."""
    require_card_schema(card)
    if codebook is None:
        codebook = load_codebook(option_labels)
    cards = labelled_cards(card, option_labels, codebook)
    if structure is not None:
        cards = join_structure(cards, structure_lookup(structure))
    cards = join_province(cards, province_lookup(province_state))
    cards = recode_province(cards)
    return select_columns(cards, [c for c in (*extract_columns(), *carry) if c in cards.columns])


def whole_extract(
    data: CardData,
    card: DataFrame,
    choose: Callable[[DataFrame], DataFrame] | None = None,
    by_year: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``extract`` for jobs that use all of its columns.

    Wide rows are shuffled packed, and labelled after the last shuffle.
    ``choose`` picks the rows to extract, at most one per card GUID.
    ``by_year`` deals and sorts the rows for an output split by survey year."""
    require_card_schema(card)
    year, flags = "survey_sahsrsyear", [c.source for c in FLAG_COLUMNS]
    rows = pack_columns(card, flags, [year])
    lookup = structure_lookup(data.structure)
    if choose is None:
        rows = join_structure(rows, lookup, "survey_structureid")
    else:
        # Looked up by card, so that the chosen rows stay where they are.
        keys = ["survey_cardid", "survey_structureid"]
        links = join_structure(card.select(*keys).distinct(), lookup, "survey_structureid")
        rows = choose(rows).join(links, keys, "left")
    rows = join_province(rows, province_lookup(data.province_state), "survey_provinceorstateid")
    if by_year:
        rows = rows.hint("rebalance", year).sortWithinPartitions(year)
    rows = unpack_columns(rows, card.schema, flags, [year])
    cards = labelled_cards(rows, data.option_labels, load_codebook(data.option_labels), LOOKUP_OUTPUTS)
    return select_columns(recode_province(cards), [*extract_columns(), *carry])


def audit(card: DataFrame) -> DataFrame:
    """The pre-decoding audit of the projected cards (one row)."""
    return duplicate_audit(project_rename(card))


def data_extract(data: CardData) -> DataFrame:
    """The extract of all card rows of a data set."""
    return extract(data.card, data.structure, data.province_state, data.option_labels)


def current_extract(data: CardData, with_structure: bool = True) -> DataFrame:
    """The extract of the current cards (latest version per card GUID,
    deletions applied), with the card GUID kept as a 193rd column
    ``survey_cardid`` for reports that name cards.  Reports that need nothing of
    the structure table leave its join out."""
    ext = extract(
        data.current_card(),
        data.structure if with_structure else None,
        data.province_state,
        data.option_labels,
        carry=("cardidlookup",),
    )
    return ext.withColumnRenamed("cardidlookup", "survey_cardid")


def statistical_province(provinceid: str = "provinceid") -> Column:
    """The two-digit province code of an extract row, null for cards without one."""
    return F.when(F.col(provinceid).rlike("^[0-9]{2}$"), F.col(provinceid))
