import pytest

from foldstack.models.linear import Formula, design_matrix
from foldstack.operators import joins
from foldstack.operators.columns import get_display_names
from foldstack.operators.encoding import (
    CategoryCodes,
    TooManyLevelsError,
    Vocabulary,
    indicator_columns,
    one_hot,
)
from foldstack.sources.tables import create_small_dataframe
from tests.hostile import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows


def categories(spark, values):
    return create_small_dataframe(spark, enumerate(values), "id int, c string")


def test_one_hot_adds_null_indicator_and_encodes_unseen_values_as_zeros(spark):
    vocabulary = Vocabulary.fit(categories(spark, ["b", "a"]), ["c"])
    encoded = one_hot(categories(spark, ["b", "new", None]), vocabulary)
    assert encoded.columns == ["id", "c_a", "c_b", "c_nan"]
    assert collect_sorted_rows(encoded) == [(0, 0, 1, 0), (1, 0, 0, 0), (2, 0, 0, 1)]


def test_edge_case_levels_get_distinct_parquet_columns(spark, tmp_path):
    df = categories(spark, EDGE_CASE_STRINGS)
    one_hot(df, Vocabulary.fit(df, ["c"]), missing_level=False).write.parquet(
        f"{tmp_path}/table"
    )
    reloaded = spark.read.parquet(f"{tmp_path}/table")
    assert get_display_names(reloaded, indicator_columns(reloaded)) == [
        f"c_{text}" for text in sorted(EDGE_CASE_STRINGS)
    ]
    for row_id, *indicators in reloaded.collect():
        assert indicators == [
            int(level == EDGE_CASE_STRINGS[row_id])
            for level in sorted(EDGE_CASE_STRINGS)
        ]


def test_vocabulary_rejects_too_many_levels(spark):
    with pytest.raises(TooManyLevelsError):
        Vocabulary.fit(spark.range(6_000).selectExpr("string(id) AS c"), ["c"])


def test_null_gets_last_code_and_unseen_values_get_zero(spark):
    codes = CategoryCodes.fit(categories(spark, ["b", "a", "B", None]), ["c"])
    encoded = codes.with_bits(categories(spark, ["B", "b", None, "new"]))
    assert codes.bit_names("c") == ["c_0", "c_1", "c_2"]
    assert encoded.select("c_code", codes.bit_string("c")).collect() == [
        (1, "001"),
        (3, "011"),
        (4, "100"),
        (0, "000"),
    ]


@pytest.mark.parametrize("small_bytes", [joins.SMALL_BYTES, 0])
def test_high_cardinality_column_is_encoded_with_lookup_table(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    levels = sorted([f"level {i}" for i in range(700)] + EDGE_CASE_STRINGS) + [None]
    CategoryCodes.fit(categories(spark, levels[::-1] * 2), ["c"]).save(
        spark, str(tmp_path)
    )
    codes = CategoryCodes.load(spark, str(tmp_path))
    assert not isinstance(codes.lookup, Vocabulary)
    actual = dict(
        codes.with_codes(categories(spark, [*levels, "new"]))
        .select("c", "c_code")
        .collect()
    )
    assert actual == {level: code for code, level in enumerate(levels, start=1)} | {
        "new": 0
    }


def test_design_matrix_drops_reference_levels_and_incomplete_rows(spark):
    df = create_small_dataframe(
        spark, [("b", 2.0), ("a", 3.0), ("c", None), (None, 1.0)], "c string, x double"
    )
    design_df, names = design_matrix(df, Formula(categories=["c"], numbers=["x"]))
    assert names == ["intercept", "c_b", "x"]
    assert [row.design for row in design_df.collect()] == [[1, 1, 2], [1, 0, 3]]
