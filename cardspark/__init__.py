"""cardspark: turn wide, coded housing-survey card tables into labelled,
enriched, yearly extracts and the reports built on them, as Spark jobs."""

__version__ = "0.1.0"
