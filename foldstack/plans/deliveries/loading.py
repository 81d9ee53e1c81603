"""Jobs that parse raw car and application CSV lines and ingest them into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.values import MISSING_TOKENS
from foldstack.plans.cars.listings import CAR_ATTRIBUTE_TYPES, CAR_MISSING_TOKENS
from foldstack.sources.deliveries import (
    LINE_KEY,
    Field,
    get_rejected_lines,
    infer_file_schemas,
    load_lines,
    parse_by_header,
    parse_by_position,
    read_lines,
)
from foldstack.sources.storage import resolve_output_dir
from foldstack.sources.tables import read_table

CAR_FILES = "cars_"
APPLICATION_FILES = "applications_"

CAR_FIELDS = [
    Field(name, data_type, required=name == "symboling")
    for name, data_type in CAR_ATTRIBUTE_TYPES.items()
]

_APPLICATION_TYPES = {
    "sk_id_curr": "bigint",
    "name_contract_type": "string",
    "code_gender": "boolean",
    "flag_own_car": "boolean",
    "cnt_children": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "organization_type": "string",
    "days_employed": "bigint",
    "ext_source_1": "double",
    "emergencystate_mode": "boolean",
    "legacy_rating": "double",
}
APPLICATION_FIELDS = [
    *(
        Field(name, data_type, heading=name.upper())
        for name, data_type in _APPLICATION_TYPES.items()
    ),
    Field("applied_at", "timestamp_ntz", heading="date"),
]


def filter_lines_by_file_type(lines_df: DataFrame, file_prefix: str) -> DataFrame:
    """Return the lines from files whose name starts with ``file_prefix``."""
    return lines_df.filter(F.col("file_name").startswith(file_prefix))


def _read_csv_lines(spark: SparkSession, data_dir: str, file_prefix: str) -> DataFrame:
    """Read the lines for one file prefix from the ``csv_lines`` table, or a directory of raw files with that name."""
    return filter_lines_by_file_type(
        read_table(spark, data_dir, "csv_lines", read_lines), file_prefix
    )


def _parse_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_by_position(
        _read_csv_lines(spark, data_dir, CAR_FILES), CAR_FIELDS, CAR_MISSING_TOKENS
    )


def read_delivered_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid car lines as typed records without writing any output."""
    return (
        _parse_cars(spark, data_dir)
        .filter("reason IS NULL")
        .select(*LINE_KEY, *CAR_ATTRIBUTE_TYPES)
    )


def car_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car lines that fail schema validation, with the rejection reason and the invalid column."""
    return get_rejected_lines(_parse_cars(spark, data_dir))


def car_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new car lines into the typed ``records`` table, writing invalid lines to ``quarantine``."""
    return load_lines(
        _parse_cars(spark, data_dir),
        resolve_output_dir(spark, output_dir, "car-deliveries"),
    )


def application_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each application file from all of its values."""
    return infer_file_schemas(
        _read_csv_lines(spark, data_dir, APPLICATION_FILES), MISSING_TOKENS
    )


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest application files with differing headers into ``records``, writing invalid lines to ``quarantine``."""
    parsed_df = parse_by_header(
        _read_csv_lines(spark, data_dir, APPLICATION_FILES),
        APPLICATION_FIELDS,
        MISSING_TOKENS,
    )
    return load_lines(
        parsed_df, resolve_output_dir(spark, output_dir, "application-deliveries")
    )
