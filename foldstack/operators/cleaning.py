"""Parse raw values into typed columns and normalize all missing values to null."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from foldstack.functions.csv_fields import null_if_missing_sql
from foldstack.functions.sqltext import to_aliased_columns, literal, literals_sql, quote
from foldstack.functions.values import BOOLEAN_TOKENS, finite_or_null_sql, mapping_sql
from foldstack.operators.columns import select_columns, text_columns, with_sql_columns


def nullify_missing(
    df: DataFrame,
    tokens: Sequence[str] = (),
    sentinels: Mapping[str, int | float] | None = None,
) -> DataFrame:
    """Replace missing-value markers with null.

    The markers are NaN and infinities in floating-point columns, ``tokens`` in string columns, and the per-column
    values in ``sentinels``. The other operators expect input that has been through this step.
    """
    exprs = {}
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            exprs[name] = finite_or_null_sql(name)
        elif dtype == "string" and tokens:
            exprs[name] = null_if_missing_sql(quote(name), tokens)
    for name, sentinel in (sentinels or {}).items():
        exprs[name] = (
            f"if({quote(name)} = {literal(sentinel)}, NULL, {exprs.get(name, quote(name))})"
        )
    return with_sql_columns(df, exprs)


def parse_boolean_tokens(
    df: DataFrame,
    exclude: Collection[str] = (),
    tokens: Mapping[str, bool] = BOOLEAN_TOKENS,
) -> DataFrame:
    """Convert string columns to boolean if all their non-null values are boolean tokens.

    Any other value leaves the column as a string, so a status code that happens to be ``N`` is not read as false.
    """
    checks = {
        name: f"bool_and({quote(name)} IN ({literals_sql(tokens)}))"
        for name in text_columns(df, exclude)
    }
    if not checks:
        return df
    is_boolean = df.agg(*to_aliased_columns(checks)).first()
    return with_sql_columns(
        df,
        {name: mapping_sql(quote(name), tokens) for name in checks if is_boolean[name]},
    )


def parse_dates(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the given columns to timestamps, skipping any that don't exist. Invalid dates become null."""
    existing_cols = [name for name in columns if name in df.columns]
    return with_sql_columns(
        df,
        {name: f"try_cast({quote(name)} AS timestamp_ntz)" for name in existing_cols},
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column for use with ``DataFrame.fillna``, omitting all-null columns."""
    means = df.agg(
        *to_aliased_columns({name: f"avg({quote(name)})" for name in columns})
    ).first()
    return {name: means[name] for name in columns if means[name] is not None}


def fill_missing(df: DataFrame, values: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls in each given column with a constant, such as its mean from :func:`column_means`."""
    return with_sql_columns(
        df,
        {name: f"coalesce({quote(name)}, {literal(v)})" for name, v in values.items()},
    )


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a features DataFrame and a label DataFrame. Both keep the key column."""
    return df.drop(label), select_columns(df, [key, label])
