"""Schema and readers for the car listings."""

from pyspark.sql import DataFrame, SparkSession

from foldstack.functions.sqltext import quote
from foldstack.operators.cleaning import nullify_missing
from foldstack.operators.columns import rename_columns
from foldstack.sources.csv_files import with_file_row_numbers, read_csv_typed
from foldstack.sources.tables import read_table

CAR, PRICE = "car_id", "price"

# Tokens that represent a missing value in the listings.
CAR_MISSING_TOKENS = ("", "?")

# Car attributes and their data types, in source file column order.
CAR_ATTRIBUTE_TYPES = {
    "symboling": "bigint",
    "normalized_losses": "double",
    "make": "string",
    "fuel_type": "string",
    "aspiration": "string",
    "num_of_doors": "string",
    "body_style": "string",
    "drive_wheels": "string",
    "engine_location": "string",
    "wheel_base": "double",
    "length": "double",
    "width": "double",
    "height": "double",
    "curb_weight": "double",
    "engine_type": "string",
    "num_of_cylinders": "string",
    "engine_size": "double",
    "fuel_system": "string",
    "bore": "double",
    "stroke": "double",
    "compression_ratio": "double",
    "horsepower": "double",
    "peak_rpm": "double",
    "city_mpg": "double",
    "highway_mpg": "double",
    "price": "double",
}


def read_car_csv(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read listings from CSV with hyphenated headers and ``?`` for nulls, using the row number as the ID."""
    schema = ", ".join(
        f"{quote(name.replace('_', '-'))} {data_type}"
        for name, data_type in CAR_ATTRIBUTE_TYPES.items()
    )
    numbered = with_file_row_numbers(
        read_csv_typed(spark, path, schema, "?", line_breaks), CAR, per_file=False
    )
    return rename_columns(
        numbered.drop("file_name"), lambda name: name.replace("-", "_")
    )


def read_raw_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings from Parquet or CSV."""
    return read_table(spark, data_dir, "cars", read_car_csv)


def read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings and normalize missing values to null."""
    return nullify_missing(read_raw_cars(spark, data_dir), CAR_MISSING_TOKENS)


def read_priced_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings with a non-null price, which can be used to train a price model."""
    return read_cars(spark, data_dir).filter(f"{PRICE} IS NOT NULL")
