"""Readers for the card system's tables."""

from cardspark.sources.tables import CARD_TABLES, read_catalog_table, read_table

__all__ = ["CARD_TABLES", "read_catalog_table", "read_table"]
