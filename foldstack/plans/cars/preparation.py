"""Prepare the listings for modelling: shuffling, splitting and encoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.models.linear import Formula, design_matrix
from foldstack.operators.cleaning import split_label
from foldstack.operators.columns import numeric_columns, text_columns, with_sql_columns
from foldstack.operators.encoding import CategoryCodes
from foldstack.operators.joins import split_tagged
from foldstack.operators.splits import (
    DEFAULT_NUM_FOLDS,
    DEFAULT_SEED,
    assign_folds,
    exact_holdout,
    shuffle_rows,
    stable_holdout,
)
from foldstack.plans.cars.listings import CAR, PRICE, read_priced_cars, read_raw_cars
from foldstack.sources.storage import resolve_output_dir, write_json, write_tables

HOLDOUT_FRACTION = 0.1

PRICE_FORMULA = Formula(
    categories=("make", "fuel_type", "fuel_system"),
    numbers=("width", "curb_weight", "engine_size", "highway_mpg"),
)


def _split_label(is_holdout: Column) -> Column:
    return F.when(is_holdout, "test").otherwise("train").alias("split")


def car_shuffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Renumber the listings in seeded random order, since the source is sorted by make."""
    return shuffle_rows(
        read_raw_cars(spark, data_dir).select(CAR, "make", PRICE), CAR, seed
    )


def car_shared_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the holdout and fold assignments shared by all price models."""
    assignments = assign_folds(
        read_priced_cars(spark, data_dir).select(CAR, PRICE),
        CAR,
        folds,
        HOLDOUT_FRACTION,
        seed,
    )
    is_holdout = F.isnull("row_no")
    return assignments.select(
        CAR,
        PRICE,
        _split_label(is_holdout),
        "row_no",
        F.when(~is_holdout, F.col("fold")).alias("fold"),
    )


def holdout_split_approx(
    spark: SparkSession,
    data_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out about ``fraction`` of the priced cars, keeping each car's split stable as the table grows."""
    return read_priced_cars(spark, data_dir).select(
        CAR, PRICE, _split_label(stable_holdout(CAR, fraction, seed))
    )


def car_model_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Index and binary-encode the categorical columns of the priced cars, and hold out 10% of the rows.

    Writes the ``train`` and ``test`` features, with one column per bit, and a separate ``prices`` table.
    """
    cars = read_priced_cars(spark, data_dir)
    categorical_columns = text_columns(cars)
    codes = CategoryCodes.fit(cars, categorical_columns)
    index_exprs = {
        f"{name}_index": f"if({name} IS NULL, NULL, {name}_code - 1)"
        for name in categorical_columns
    }
    encoded = with_sql_columns(codes.with_bits(cars), index_exprs).drop(
        *categorical_columns, *(f"{name}_code" for name in categorical_columns)
    )
    table = encoded.select(
        "*", _split_label(exact_holdout(cars, CAR, HOLDOUT_FRACTION, seed))
    )

    features, prices = split_label(table, CAR, PRICE)
    outputs = split_tagged(features, "split", ["train", "test"]) | {"prices": prices}
    write_tables(outputs, resolve_output_dir(spark, output_dir, "car-model-table"))
    encoded_columns = [
        column
        for name in categorical_columns
        for column in (f"{name}_index", codes.bit_string(name).alias(f"{name}_bits"))
    ]
    return table.select(CAR, "split", *numeric_columns(cars, [CAR]), *encoded_columns)


def car_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formula: Formula = PRICE_FORMULA,
) -> DataFrame:
    """Turn a linear price model's formula into numbers, and store their names in ``design_terms.json``."""
    design, term_names = design_matrix(read_priced_cars(spark, data_dir), formula)
    write_json(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'car-design')}/design_terms.json",
        term_names,
    )
    return design.select(CAR, PRICE, "design")
