"""Select, rename, tag and unpivot columns. Nothing here triggers a Spark job."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from foldstack.functions.sqltext import quote


def columns_except(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    return [name for name in df.columns if name not in exclude]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, which are treated as categorical."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns."""
    numeric_types = (NumericType, BooleanType)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, numeric_types) and f.name not in exclude
    ]


def columns_containing(
    df: DataFrame, substring: str, but_not: Collection[str] = ()
) -> list[str]:
    """Return the column names that contain ``substring`` and none of the substrings in ``but_not``."""
    return [
        name
        for name in df.columns
        if substring in name and not any(part in name for part in but_not)
    ]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, which may contain dots or backticks."""
    return df.selectExpr(*map(quote, names))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``place`` (the index in ``columns``) and a double ``value``."""
    # Building the array in a separate projection keeps the generated loop small, which halves the run time.
    values_sql = ", ".join(f"double({quote(name)})" for name in columns)
    array_df = df.selectExpr(
        *map(quote, keep), f"CAST(array({values_sql}) AS array<double>) AS _cells"
    )
    long_df = array_df.selectExpr(
        *map(quote, keep), "posexplode_outer(_cells) AS (place, value)"
    )
    return long_df if columns else long_df.limit(0)


def _casefold_name(name: str) -> str:
    """Normalize a name to match Spark's case-insensitive resolution. The JVM drops the dot of U+0130 (dotted I)."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def deduplicate_names(
    candidates: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append ``__2``, ``__3``, ... to names that collide case-insensitively with an earlier or ``taken`` name."""
    seen = set(map(_casefold_name, taken))
    names = []
    for candidate in candidates:
        # Spark would apply variable substitution to "${...}" wherever the name appears in SQL.
        name = base_name = candidate.replace("${", "$_{")
        suffix = 1
        while _casefold_name(name) in seen:
            suffix += 1
            name = f"{base_name}__{suffix}"
        seen.add(_casefold_name(name))
        names.append(name)
    return names


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every column name, raising ``ValueError`` if this produces duplicates."""
    names = [rename(name) for name in df.columns]
    if len(set(map(_casefold_name, names))) < len(names):
        raise ValueError(f"Renaming would repeat a column name: {names}")
    return df.toDF(*names)


def tag_columns(df: DataFrame, tags: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Add column metadata, which is preserved through joins, filters and Parquet round trips."""
    if not tags:
        return df
    fields = [
        StructField(f.name, f.dataType, True, f.metadata | tags.get(f.name, {}))
        for f in df.schema
    ]
    # The optimizer only preserves metadata attached to an alias, so re-alias the columns.
    return df.to(StructType(fields)).toDF(*df.columns)


def column_tags(df: DataFrame, tag: str) -> dict[str, Any]:
    """Return the value of a metadata tag for each column that has it, in schema order."""
    return {
        field.name: field.metadata[tag] for field in df.schema if tag in field.metadata
    }


def get_display_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the column names to show in reports: the original names, before :func:`deduplicate_names`."""
    titles = column_tags(df, "title")
    return [titles.get(name, name) for name in names]
