"""Categorical encoders: one-hot, ordinal and binary.

Fitting is separate from transforming, so that training, test and streaming data all get the same schema.
Values are compared exactly and sorted by code point.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.sqltext import literal, literals_sql, quote
from foldstack.operators.columns import (
    column_tags,
    tag_columns,
    deduplicate_names,
    with_sql_columns,
)
from foldstack.operators.joins import broadcast_if_small
from foldstack.operators.ordering import with_row_numbers
from foldstack.sources.storage import checkpoint, read_json, write_json, write_table

# The label for nulls in indicator column names, and the fill value for nulls before binary encoding.
MISSING_LEVEL = "nan"
UNKNOWN_VALUE = "__unknown__"

# Maximum number of levels in a vocabulary, across all columns. Each level becomes a column.
MAX_LEVELS = 5_000
# Up to this many levels, looking up a code in an array literal is faster than a join.
MAX_LISTED_CODES = 500


class TooManyLevelsError(ValueError):
    """Raised when categorical columns have too many levels to one-hot encode."""


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``level`` rows, retaining ``id_columns``."""
    if not columns:
        return df.limit(0).selectExpr(
            *map(quote, id_columns), "'' AS column_name", "string(NULL) AS level"
        )
    return df.unpivot(
        list(map(quote, id_columns)), list(map(quote, columns)), "column_name", "level"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted levels of a set of string columns. A trailing ``None`` means the column contains nulls."""

    levels: Mapping[str, Sequence[str | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> Self:
        """Collect the distinct levels of all columns in a single pass."""
        level_rows = (
            unpivot_categories(df, columns).distinct().limit(max_levels + 1).collect()
        )
        if len(level_rows) > max_levels:
            raise TooManyLevelsError(
                f"{list(columns)} have over {max_levels} levels; use CategoryCodes instead"
            )
        level_rows.sort(key=lambda row: (row.level is None, row.level or ""))
        return cls(
            {
                name: [row.level for row in level_rows if row.column_name == name]
                for name in columns
            }
        )

    def present(self, column: str) -> list[str]:
        """Return the non-null levels of a column."""
        return [level for level in self.levels[column] if level is not None]

    def code_sql(self, column: str) -> str:
        """Return a SQL expression for a value's 1-based index in the column's levels, or 0 if unseen."""
        levels = self.levels[column]
        levels_sql = (
            f"CAST(array({literals_sql(self.present(column))}) AS array<string>)"
        )
        return f"int(coalesce(array_position({levels_sql}, {quote(column)}), {len(levels) if None in levels else 0}))"


def one_hot(
    df: DataFrame,
    vocabulary: Vocabulary,
    missing_level: bool = True,
    keep_source: bool = False,
) -> DataFrame:
    """Replace each vocabulary column with 0/1 indicator columns named ``<column>_<level>``.

    With ``missing_level``, each column also gets ``<column>_nan``, whether or not it contains nulls. Unseen
    values are 0 in all indicators. Names that differ only in case get a numeric suffix; every indicator is
    tagged with its ``category``, ``level`` and exact ``title``.
    """
    null_levels = [None] if missing_level else []
    column_levels = [
        (column, level)
        for column in vocabulary.levels
        for level in vocabulary.present(column) + null_levels
    ]
    level_labels = [
        (column, MISSING_LEVEL if level is None else level)
        for column, level in column_levels
    ]
    tags = [
        {"category": column, "level": level, "title": f"{column}_{level}"}
        for column, level in level_labels
    ]
    names = deduplicate_names((tag["title"] for tag in tags), df.columns)
    passthrough_columns = [
        name for name in df.columns if keep_source or name not in vocabulary.levels
    ]
    indicators = [
        f"int({quote(column)} <=> {literal(level)}) AS {quote(name)}"
        for name, (column, level) in zip(names, column_levels)
    ]
    return tag_columns(
        df.selectExpr(*map(quote, passthrough_columns), *indicators),
        dict(zip(names, tags)),
    )


def indicator_columns(df: DataFrame) -> list[str]:
    """Return the columns created by :func:`one_hot` and the aggregates derived from them."""
    return list(column_tags(df, "category"))


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal codes for string columns: 1 to k in sorted order with nulls last, and 0 for unseen values.

    Low-cardinality encodings use an array literal. Larger ones are kept in a lookup table and joined.
    """

    largest: Mapping[str, int]
    lookup: Vocabulary | DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Assign a code to each distinct value of ``columns`` in ``df``."""
        try:
            vocabulary = Vocabulary.fit(df, columns, MAX_LISTED_CODES)
        except TooManyLevelsError:
            lookup_df = checkpoint(build_code_table(df, columns))
            max_codes = dict(lookup_df.groupBy("column_name").count().collect())
            return cls({name: max_codes[name] for name in columns}, lookup_df)
        return cls({name: len(vocabulary.levels[name]) for name in columns}, vocabulary)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding so that the same codes can be applied to new data."""
        uses_vocabulary = isinstance(self.lookup, Vocabulary)
        if not uses_vocabulary:
            write_table(self.lookup, f"{path}/table")
        levels = self.lookup.levels if uses_vocabulary else None
        write_json(
            spark, f"{path}/codes.json", {"largest": self.largest, "levels": levels}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoding written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/codes.json")
        levels = metadata["levels"]
        return cls(
            metadata["largest"],
            (
                spark.read.parquet(f"{path}/table")
                if levels is None
                else Vocabulary(levels)
            ),
        )

    def bit_names(self, column: str) -> list[str]:
        """Return one name per bit of the column's largest code, most significant bit first."""
        return [
            f"{column}_{index}"
            for index in range(max(1, self.largest[column].bit_length()))
        ]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column."""
        if isinstance(self.lookup, Vocabulary):
            return with_sql_columns(
                df,
                {f"{name}_code": self.lookup.code_sql(name) for name in self.largest},
            )
        for name in self.largest:
            codes_df = self.lookup.filter(F.col("column_name") == name).selectExpr(
                "level _level", "code _code"
            )
            joined_df = df.join(
                broadcast_if_small(codes_df),
                F.expr(f"{quote(name)} <=> _level"),
                "left",
            )
            df = with_sql_columns(
                joined_df, {f"{name}_code": "int(coalesce(_code, 0))"}
            ).drop("_level", "_code")
        return df

    def with_bits(self, df: DataFrame) -> DataFrame:
        """Add each column's code and one 0/1 column per bit. ``<column>_0`` is the most significant bit."""
        bit_exprs = {
            bit: f"int(bit_get({quote(name + '_code')}, {shift}))"
            for name in self.largest
            for bit, shift in zip(
                self.bit_names(name), reversed(range(len(self.bit_names(name))))
            )
        }
        return with_sql_columns(self.with_codes(df), bit_exprs)

    def bit_string(self, column: str) -> Column:
        """Concatenate a column's bits into a string such as ``0101``."""
        return F.expr(
            f"concat_ws('', {', '.join(f'string({quote(bit)})' for bit in self.bit_names(column))})"
        )


def build_code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of ``code`` by ``column_name`` and ``level``: 1-based, sorted, nulls last."""
    levels_df = unpivot_categories(df, columns).distinct()
    return with_row_numbers(
        levels_df, [F.asc_nulls_last("level")], "code", by=["column_name"]
    )
