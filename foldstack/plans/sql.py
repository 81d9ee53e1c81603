"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

Those modules reimplement each job as a plain SQL reference query, independent of the library's code and
constants. They are used only by the tests, to verify job output.
"""

CREDIT_MISSING_TOKENS_SQL = "('', 'NA', 'XNA', 'XPA', 'XAP', 'nan')"
CAR_MISSING_TOKENS_SQL = "('', '?')"
YES = "('Y', 'F', 'Yes', 'True')"
NO = "('N', 'M', 'No', 'False')"

APPLICANT_KEYS = "(SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)"


def finite_or_null_sql(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def present(value: str, tokens: str = CREDIT_MISSING_TOKENS_SQL) -> str:
    """Build an expression that replaces missing-value tokens with null."""
    return f"CASE WHEN {value} NOT IN {tokens} THEN {value} END"


def parse_boolean_sql(value: str) -> str:
    """Build an expression that parses a boolean token, yielding null if it is unrecognized."""
    return f"CASE WHEN {value} IN {YES} THEN true WHEN {value} IN {NO} THEN false END"


def clean_table_sql(table: str, tokens: str = CREDIT_MISSING_TOKENS_SQL) -> str:
    """Build a subquery that replaces a table's non-finite numbers and missing-value tokens with null."""
    return f"""(
        SELECT CASE WHEN CASE typeof(COLUMNS(*))
            WHEN 'VARCHAR' THEN COLUMNS(*)::VARCHAR NOT IN {tokens}
            ELSE isfinite(try_cast(COLUMNS(*) AS DOUBLE)) END THEN COLUMNS(*) END
        FROM {table})"""


def unpivot_cells_sql(
    table: str, key: str, tokens: str = CREDIT_MISSING_TOKENS_SQL
) -> str:
    """Build a subquery that cleans a table and unpivots it to one row per cell.

    Each row includes the ``key``, the column ``name``, and the value as ``number`` or ``text``.
    """
    return f"""(
        SELECT {key}::BIGINT AS {key}, name, ordinal_position AS position, data_type = 'VARCHAR' AS is_text,
            if(is_text, NULL, try_cast(cell AS DOUBLE)) AS number, if(is_text, cell, NULL) AS text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {clean_table_sql(table, tokens)})
            UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE ({key}))))
        JOIN information_schema.columns ON table_name = '{table}' AND column_name = name)"""


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation over pairwise-complete rows; null if either input is constant on those rows."""
    return f"""CASE WHEN min({x}) FILTER ({y} IS NOT NULL) < max({x}) FILTER ({y} IS NOT NULL)
        AND min({y}) FILTER ({x} IS NOT NULL) < max({y}) FILTER ({x} IS NOT NULL) THEN corr({x}, {y}) END"""
