"""Tests for column naming, missing-value handling, token parsing and row-wise arithmetic."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldstack.functions import arithmetic
from foldstack.functions.sqltext import literals_sql
from foldstack.functions.values import MISSING_TOKENS, null_safe_not_equal, map_values
from foldstack.operators import cleaning, columns
from foldstack.sources.tables import create_small_dataframe
from tests.support import to_pandas, collect_sorted_rows


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8")), max_size=20))
def test_any_string_round_trips_as_sql_literal(spark, texts):
    texts = [*texts, "it's", "\\", "${spark.app.name}"]
    assert (
        spark.range(1).selectExpr(f"array({literals_sql(texts)})").first()[0] == texts
    )


def test_all_missing_value_markers_become_null(spark):
    rows = [
        (math.nan, "XNA", 365243),
        (math.inf, "", 1),
        (-math.inf, "xna", None),
        (2.5, " NA", -365243),
    ]
    df = create_small_dataframe(spark, rows, "`a.b` double, text string, days bigint")
    cleaned = cleaning.nullify_missing(df, MISSING_TOKENS, {"days": 365243})
    assert cleaned.dtypes == df.dtypes
    assert cleaned.collect() == [
        (None, None, None),
        (None, None, 1),
        (None, "xna", None),
        (2.5, " NA", -365243),
    ]


def test_casts_to_boolean_only_when_all_values_are_boolean_tokens(spark):
    rows = [("Y", "F", "Y", None), ("N", None, "Z", None), ("Y", "M", "N", None)]
    parsed = cleaning.parse_boolean_tokens(
        create_small_dataframe(spark, rows, "a string, b string, c string, d string")
    )
    assert parsed.collect() == [
        (True, True, "Y", None),
        (False, None, "Z", None),
        (True, False, "N", None),
    ]
    assert dict(parsed.dtypes)["d"] == "string"


def test_parses_dates_and_ignores_missing_columns(spark):
    df = create_small_dataframe(
        spark, [("2031-01-05",), ("2031-02-30",)], "date string"
    )
    assert cleaning.parse_dates(df, ["date", "absent"]).collect() == [
        (datetime(2031, 1, 5),),
        (None,),
    ]


def test_null_safe_not_equal_keeps_nulls(spark):
    df = create_small_dataframe(
        spark, [("Approved",), ("Canceled",), (None,)], "status string"
    )
    assert collect_sorted_rows(df.where(null_safe_not_equal("status", "Canceled"))) == [
        ("Approved",),
        (None,),
    ]
    assert df.select(map_values("status", {"Approved": 1})).collect() == [
        (1,),
        (None,),
        (None,),
    ]


def test_imputes_mean_unless_column_is_all_null(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1.0, None), (2, None, None), (3, 4.0, None)],
        "id int, a double, b double",
    )
    filled = cleaning.fill_missing(df, cleaning.column_means(df, ["a", "b"]))
    assert collect_sorted_rows(filled) == [
        (1, 1.0, None),
        (2, 2.5, None),
        (3, 4.0, None),
    ]
    features, labels = cleaning.split_label(filled, "id", "a")
    assert (features.columns, labels.columns) == (["id", "b"], ["id", "a"])


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda: arithmetic.ratio("a", "b"), [2.0, None, None, None, None, -2.0]),
        (
            lambda: arithmetic.ratio("a", "b", on_zero="inf"),
            [2.0, math.inf, -math.inf, None, None, -2.0],
        ),
        (
            lambda: arithmetic.smoothed_ratio("a", "b"),
            [1.5, 1.0, -1.0, 0.0, None, None],
        ),
        (lambda: arithmetic.difference("a", "b"), [3.0, 1.0, -1.0, 0.0, None, 3.0]),
        (lambda: arithmetic.excess("a", "b"), [3.0, 1.0, 0.0, 0.0, 0.0, 3.0]),
        (lambda: arithmetic.product("a", "b", "b"), [54.0, 0.0, 0.0, 0.0, None, 2.0]),
        (
            lambda: arithmetic.log_transform("b"),
            [math.log(4), 0.0, 0.0, 0.0, math.log(2), None],
        ),
    ],
)
def test_arithmetic_handles_zeros_and_nulls(spark, expression, expected):
    df = create_small_dataframe(
        spark,
        [(6, 3), (1, 0), (-1, 0), (0, 0), (None, 1), (2, -1)],
        "a bigint, b bigint",
    )
    assert [row[0] for row in df.select(expression()).collect()] == pytest.approx(
        expected
    )


def test_selects_columns_by_name_and_type(spark):
    df = create_small_dataframe(
        spark,
        [],
        "flag_a int, flag_doc_1 double, addr_flag_b boolean, name string, day date",
    )
    assert columns.columns_containing(df, "flag_", but_not=["flag_doc", "_flag_"]) == [
        "flag_a"
    ]
    assert columns.numeric_columns(df, ["flag_a"]) == ["flag_doc_1", "addr_flag_b"]
    assert columns.text_columns(df) == ["name"]


def test_colliding_column_names_are_deduplicated_or_rejected(spark):
    assert columns.deduplicate_names(["a", "A", "a__2", "b"], taken=["B"]) == [
        "a",
        "A__2",
        "a__2__2",
        "b__2",
    ]
    with pytest.raises(ValueError, match="repeat"):
        columns.rename_columns(
            create_small_dataframe(spark, [], "`a-b` int, a_b int"),
            lambda name: name.replace("-", "_"),
        )
