"""Line-level CSV ingestion that quarantines invalid lines instead of failing the load.

The input has one row per line: ``file_name``, ``line_no`` (1 is the header) and ``line_text``. Lines may
be duplicated or out of order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import run_concurrently
from foldstack.functions.csv_fields import (
    null_if_missing_sql,
    split_fields,
    try_cast_sql,
)
from foldstack.functions.sqltext import to_aliased_columns, literal, quote
from foldstack.operators.columns import select_columns, with_sql_columns
from foldstack.operators.joins import broadcast_if_small
from foldstack.sources.csv_files import with_file_row_numbers
from foldstack.sources.storage import checkpoint, exists

LINE_KEY = ["file_name", "line_no"]
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


@dataclass(frozen=True)
class Field:
    """A column of the target table. ``heading`` is its source header name, for files whose columns vary."""

    name: str
    type: str
    required: bool = False
    heading: str | None = None


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in a directory as lines, numbered per file."""
    return with_file_row_numbers(
        spark.read.text(folder), "line_no", per_file=True
    ).withColumnRenamed("value", "line_text")


def split_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate non-empty lines and split each into a ``fields`` array, which is null if quoting is malformed."""
    deduplicated = lines.filter("line_text <> ''").dropDuplicates(LINE_KEY)
    # Wrap the split in a generator so the optimizer does not re-evaluate it in downstream filters.
    return deduplicated.withColumn(
        "fields", F.explode(F.array(split_fields("line_text")))
    )


def _cast_and_validate_fields(
    records: DataFrame,
    fields: Sequence[Field],
    positions: Mapping[str, str],
    field_count: str,
    missing_tokens: Sequence[str],
) -> DataFrame:
    """Cast fields to their declared types and add a rejection reason to each invalid line.

    ``positions`` maps each field name to a SQL expression for its index in the line. ``field_count`` is a SQL
    expression for the expected number of fields.
    """
    text_exprs, cast_exprs, error_cases = {}, {}, []
    for field in fields:
        text_column = quote(f"_text_{field.name}")
        text_exprs[f"_text_{field.name}"] = null_if_missing_sql(
            f"get(fields, {positions[field.name]})", missing_tokens
        )
        cast_exprs[field.name] = try_cast_sql(text_column, field.type)
        expects_value = "true" if field.required else f"{text_column} IS NOT NULL"
        error_cases.append(
            f"WHEN {expects_value} AND {quote(field.name)} IS NULL THEN {literal(field.name)}"
        )

    first_invalid_column = f"if(array_size(fields) = {field_count}, CASE {' '.join(error_cases)} END, NULL)"
    reason = f"""CASE WHEN {field_count} IS NULL THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN array_size(fields) <> {field_count} THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'type' END"""
    for column_exprs in (
        text_exprs,
        cast_exprs,
        {"column_name": first_invalid_column},
        {"reason": reason},
    ):
        records = with_sql_columns(records, column_exprs)
    return select_columns(
        records, [*LINE_KEY, *cast_exprs, "reason", "column_name", "line_text"]
    )


def parse_by_position(
    lines: DataFrame, fields: Sequence[Field], missing_tokens: Sequence[str]
) -> DataFrame:
    """Parse files whose columns match ``fields`` by position.

    In addition to the typed columns, each line gets a ``reason``: null if it is valid, otherwise ``quoting``,
    ``field_count`` or ``type``. For ``type`` errors, ``column_name`` is the first invalid column.
    """
    positions = {field.name: str(index) for index, field in enumerate(fields)}
    return _cast_and_validate_fields(
        split_lines(lines.filter("line_no <> 1")),
        fields,
        positions,
        str(len(fields)),
        missing_tokens,
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return split_lines(lines.filter("line_no = 1")).filter("fields IS NOT NULL")


def parse_by_header(
    lines: DataFrame, fields: Sequence[Field], missing_tokens: Sequence[str]
) -> DataFrame:
    """Parse files like :func:`parse_by_position`, but resolve columns from each file's header.

    Columns missing from a file are null. Lines from a file without a valid header get the reason ``header``.
    """
    positions = {
        f"_at_{f.name}": f"int(array_position(fields, {literal(f.heading or f.name)})) - 1"
        for f in fields
    }
    layouts = _parse_headers(lines).select(
        "file_name", *to_aliased_columns({"_width": "array_size(fields)", **positions})
    )
    records = split_lines(lines.filter("line_no <> 1")).join(
        broadcast_if_small(layouts), "file_name", "left"
    )
    return _cast_and_validate_fields(
        records,
        fields,
        {f.name: quote(f"_at_{f.name}") for f in fields},
        "_width",
        missing_tokens,
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reason and invalid column."""
    return parsed.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "column_name", "line_text"
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed.filter("reason IS NULL").drop("reason", "column_name", "line_text")


def _append_new_rows(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema)
    if exists(df.sparkSession, path):
        df = df.join(reader.parquet(path), LINE_KEY, "anti")
    df.write.mode("append").parquet(path)
    return reader.parquet(path)


def load_lines(parsed: DataFrame, folder: str) -> DataFrame:
    """Append valid lines to ``records`` and rejected lines to ``quarantine``, and return all stored records.

    Lines already in the target table are skipped, so the load is idempotent and can be resumed.
    """
    parsed = checkpoint(parsed)
    records, _ = run_concurrently(
        parsed.sparkSession,
        lambda: _append_new_rows(get_valid_records(parsed), f"{folder}/records"),
        lambda: _append_new_rows(get_rejected_lines(parsed), f"{folder}/quarantine"),
    )
    return records


def infer_file_schemas(
    lines: DataFrame, missing_tokens: Sequence[str], date_column: str = "date"
) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each file.

    Only well-formed lines matching the header's field count are counted in ``records``. The types, in order of
    precedence, are ``timestamp`` (by column name), ``empty``, ``boolean``, ``bigint``, ``double`` and ``string``.
    """
    headers = _parse_headers(lines)
    field_counts = broadcast_if_small(
        headers.selectExpr("file_name", "array_size(fields) AS width")
    )
    records = (
        split_lines(lines.filter("line_no <> 1"))
        .join(field_counts, "file_name")
        .filter("array_size(fields) = width")
    )
    cells = records.selectExpr("file_name", "posexplode(fields) AS (place, field)")
    value_expr = null_if_missing_sql("field", missing_tokens)
    candidate_types = ("boolean", "bigint", "double")
    count_exprs = {"records": "count(1)", "present": f"count({value_expr})"}
    count_exprs |= {
        f"fitting_{dtype}": f"count({try_cast_sql(value_expr, dtype)})"
        for dtype in candidate_types
    }
    column_stats = cells.groupBy("file_name", "place").agg(
        *to_aliased_columns(count_exprs)
    )

    columns = headers.selectExpr(
        "file_name", "posexplode(fields) AS (place, column_name)"
    )
    type_cases = " ".join(
        f"WHEN fitting_{dtype} = present THEN '{dtype}'" for dtype in candidate_types
    )
    return (
        columns.join(column_stats, ["file_name", "place"], "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "column_name",
            f"""CASE WHEN column_name = {literal(date_column)} THEN 'timestamp'
            WHEN present = 0 THEN 'empty' {type_cases} ELSE 'string' END AS inferred_type""",
            "records",
            "records - present AS missing",
        )
    )
