"""Flag labelling, option-code decoding and province recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from cardspark.functions.labels import decode_sql, flag_label_sql, flag_text_sql, province_code_sql
from cardspark.operators.columns import replace_columns
from cardspark.spec import CODE_COLUMNS, FLAG_COLUMNS

ENGLISH = 1033
FRENCH = 1036

# Above this many labels the codebook is not inlined into the plan; decoding
# then joins the label table instead.
MAX_INLINE_LABELS = 20_000


def _flag_outputs(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    names = [c.output for c in FLAG_COLUMNS] if columns is None else list(columns)
    return [n for n in names if n in df.columns]


def normalize_flags(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn each flag column into lower-case text, in one projection.  Other
    columns keep their value and type."""
    return replace_columns(df, {c: flag_text_sql(c) for c in _flag_outputs(df, columns)})


def label_flags(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Label each flag column 'Yes'/'No'; other values pass as lower-case text."""
    return replace_columns(df, {c: flag_label_sql(c) for c in _flag_outputs(df, columns)})


@dataclass(frozen=True)
class Codebook:
    """Labels of option codes, per attribute: attribute -> code text -> label."""

    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def for_attribute(self, attribute: str) -> Mapping[str, str]:
        return self.labels.get(attribute, {})

    @property
    def size(self) -> int:
        return sum(len(v) for v in self.labels.values())


def codebook_rows(option_labels: DataFrame, entity: str = "card", lang: int = ENGLISH) -> DataFrame:
    """(attribute, code text, label) rows of one entity and language."""
    return (
        option_labels.where((F.col("entity") == entity) & (F.col("lang") == lang))
        .select("attribute", F.col("code").cast("string").alias("code"), "label")
        .distinct()
    )


def load_codebook(
    option_labels: DataFrame,
    entity: str = "card",
    lang: int = ENGLISH,
    max_labels: int = MAX_INLINE_LABELS,
) -> Codebook | None:
    """Read the labels of one entity and language into a Codebook, or return
    None when there are more than ``max_labels`` of them.  At most
    ``max_labels + 1`` rows ever reach the driver.  An (attribute, code) with
    two different labels is rejected, since its label would be ambiguous."""
    rows = codebook_rows(option_labels, entity, lang).limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        return None
    labels: dict[str, dict[str, str]] = {}
    for attribute, code, label in rows:
        seen = labels.setdefault(attribute, {})
        if code in seen and seen[code] != label:
            raise ValueError(f"option code {attribute}={code} has two labels: {seen[code]!r}, {label!r}")
        seen[code] = label
    return Codebook(labels)


def _check_codes(df: DataFrame, columns: Iterable[str]) -> None:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in columns:
        if isinstance(types[c], (FloatType, DoubleType, DecimalType)):
            raise TypeError(f"option-code column {c} has fractional type {types[c].simpleString()}")


def decode_codes(
    df: DataFrame,
    option_labels: DataFrame,
    bindings: Mapping[str, str] | None = None,
    entity: str = "card",
    lang: int = ENGLISH,
    codebook: Codebook | None = None,
    max_labels: int = MAX_INLINE_LABELS,
) -> DataFrame:
    """Replace option codes by their labels.

    ``bindings`` maps a column of ``df`` to the attribute whose labels it
    takes (default: the questionnaire's 33 coded columns, by extract name).
    A code without a label becomes its decimal text; null stays null.  Small
    codebooks are inlined as literal maps, so decoding is one projection with no
    join; a codebook of more than ``max_labels`` labels is joined instead, one
    attribute at a time.  A code with two different labels is an error either way.
    """
    if bindings is None:
        bindings = {c.output: c.source for c in CODE_COLUMNS}
    bindings = {k: v for k, v in bindings.items() if k in df.columns}
    _check_codes(df, bindings)
    if codebook is None:
        codebook = load_codebook(option_labels, entity, lang, max_labels)
    if codebook is not None:
        return replace_columns(df, {c: decode_sql(c, codebook.for_attribute(a)) for c, a in bindings.items()})
    rows = codebook_rows(option_labels, entity, lang)
    for c, attribute in bindings.items():
        conflict = F.concat(F.lit(f"option code {attribute}="), "code", F.lit(" has two labels"))
        labels = (
            rows.where(F.col("attribute") == attribute)
            .groupBy("code")
            .agg(F.when(F.count("*") > 1, F.raise_error(F.first(conflict))).otherwise(F.min("label")).alias("__label"))
            .withColumnRenamed("code", "__code")
        )
        df = (
            df.join(labels, F.col(c).cast("string") == F.col("__code"), "left")
            .withColumn(c, F.coalesce(F.col("__label"), F.col(c).cast("string")))
            .drop("__code", "__label")
        )
    return df


def recode_province(df: DataFrame, target: str = "provinceid", by: str = "province") -> DataFrame:
    """Overwrite ``target`` with the two-digit code of the province name in
    ``by``; otherwise keep ``target`` as text.  Must follow the province join."""
    return replace_columns(df, {target: province_code_sql(by, target)})
