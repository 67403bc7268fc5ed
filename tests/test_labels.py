"""Flag labelling, option decoding and province recoding on rows built here."""

from __future__ import annotations

import pytest

from cardspark.operators.labels import Codebook, decode_codes, label_flags, normalize_flags, recode_province


def test_flag_labels_follow_the_text_of_the_value(spark):
    rows = [("true",), ("FALSE",), ("Yes",), (" true",), (None,), ("",), ("maybe",)]
    df = spark.createDataFrame(rows, "q9_seniors string")
    got = [r[0] for r in label_flags(df, ["q9_seniors"]).collect()]
    assert got == ["Yes", "No", "yes", " true", None, "", "maybe"]


def test_boolean_flags_are_labelled_and_normalised(spark):
    df = spark.createDataFrame([(True, 1), (False, 2), (None, 3)], "q9_seniors boolean, n int")
    assert [r[0] for r in label_flags(df, ["q9_seniors"]).collect()] == ["Yes", "No", None]
    norm = normalize_flags(df, ["q9_seniors"])
    assert norm.columns == ["q9_seniors", "n"]
    assert [tuple(r) for r in norm.collect()] == [("true", 1), ("false", 2), (None, 3)]


def test_decoding_uses_labels_as_stored_and_keeps_unknown_codes_as_text(spark):
    # made-up labels with quotes and a backslash, to check they reach the plan intact
    book = Codebook({"survey_dwellingtype": {"1": "Row house", "2": "Maison d'habitation", "3": "a\\b"}})
    df = spark.createDataFrame([(1,), (2,), (3,), (100000054,), (None,)], "dweltype bigint")
    out = decode_codes(df, None, {"dweltype": "survey_dwellingtype"}, codebook=book)
    assert [r[0] for r in out.collect()] == ["Row house", "Maison d'habitation", "a\\b", "100000054", None]


def test_decoding_a_large_codebook_joins_the_label_table(spark):
    labels = spark.createDataFrame(
        [("card", "survey_dwellingtype", 1, 1033, "One", 1), ("card", "survey_dwellingtype", 1, 1036, "Un", 1)],
        "entity string, attribute string, code int, lang int, label string, display_order int",
    )
    df = spark.createDataFrame([(1,), (2,), (None,)], "dweltype int")
    out = decode_codes(df, labels, {"dweltype": "survey_dwellingtype"}, max_labels=0)
    assert "Join" in out._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r[0] or "" for r in out.collect()) == ["", "2", "One"]


@pytest.mark.parametrize("max_labels", [0, 100])
def test_a_code_with_two_labels_is_an_error_at_any_codebook_size(spark, max_labels):
    labels = spark.createDataFrame(
        [("card", "survey_dwellingtype", 1, 1033, "One", 1), ("card", "survey_dwellingtype", 1, 1033, "Uno", 1)],
        "entity string, attribute string, code int, lang int, label string, display_order int",
    )
    df = spark.createDataFrame([(1,)], "dweltype int")
    with pytest.raises(Exception, match="has two labels"):
        decode_codes(df, labels, {"dweltype": "survey_dwellingtype"}, max_labels=max_labels).collect()


def test_province_codes_need_the_exact_name(spark):
    rows = [("Ontario", "AbC"), ("Ontario ", "AbC"), ("ontario", "x"), (None, "Guid"), (None, None), ("Nunavut", None)]
    df = spark.createDataFrame(rows, "province string, provinceid string")
    got = [r["provinceid"] for r in recode_province(df).collect()]
    assert got == ["35", "AbC", "x", "Guid", None, "62"]
