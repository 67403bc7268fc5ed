"""Column expressions shared by the operators; all are built-in Spark
functions, so they stay inside the JVM and its generated code."""

from cardspark.functions.labels import decode_expr, flag_label, flag_text, province_code
from cardspark.functions.text import normalize_text

__all__ = ["decode_expr", "flag_label", "flag_text", "normalize_text", "province_code"]
