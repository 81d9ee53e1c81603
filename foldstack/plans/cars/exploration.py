"""Exploratory analysis of the listings. Each job returns the data for a chart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldstack.concurrency import map_concurrently
from foldstack.functions.arithmetic import log_transform
from foldstack.operators import profile
from foldstack.operators.columns import numeric_columns
from foldstack.operators.correlation import correlation_matrix
from foldstack.operators.joins import join_features
from foldstack.plans.cars.listings import CAR, PRICE, read_cars
from foldstack.sources.storage import resolve_output_dir, write_table

DISTRIBUTION_COLUMNS = (PRICE, "log_price", "horsepower")

# The attributes against which the price is plotted.
PRICE_PREDICTORS = ("engine_size", "horsepower", "bore", "highway_mpg", "city_mpg")


def _with_log_price(cars: DataFrame) -> DataFrame:
    return cars.withColumn("log_price", log_transform(PRICE))


def car_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes have gaps, the worst first."""
    return profile.null_report(read_cars(spark, data_dir))


def car_histograms(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = DISTRIBUTION_COLUMNS,
    bins: int = 100,
) -> DataFrame:
    """Compute histograms of price, log price and horsepower, with counts and densities."""
    cars = _with_log_price(read_cars(spark, data_dir))
    return profile.histogram(cars, features, bins).withColumnRenamed(
        "count", "car_count"
    )


def car_density_curves(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = DISTRIBUTION_COLUMNS,
    points: int = 100,
) -> DataFrame:
    """Estimate density curves for price, log price and horsepower."""
    return profile.density_curves(
        _with_log_price(read_cars(spark, data_dir)), features, points
    )


def car_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric attributes and the log price."""
    cars = _with_log_price(read_cars(spark, data_dir))
    return correlation_matrix(cars, numeric_columns(cars, [CAR])).drop("a", "b")


def car_price_trend_lines(
    spark: SparkSession, data_dir: str, predictors: Sequence[str] = PRICE_PREDICTORS
) -> DataFrame:
    """Fit a simple linear regression of price on each predictor."""
    return profile.fit_trend_lines(read_cars(spark, data_dir), predictors, PRICE)


def car_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars per value of each categorical column."""
    return profile.category_counts(read_cars(spark, data_dir)).withColumnRenamed(
        "count", "car_count"
    )


def car_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for all charts and return one summary row per attribute."""
    report_dir = resolve_output_dir(spark, output_dir, "car-profile")
    chart_jobs = {
        "null_report": car_null_report,
        "histograms": car_histograms,
        "density_curves": car_density_curves,
        "correlations": car_correlation_matrix,
        "price_trend_lines": car_price_trend_lines,
        "category_counts": car_category_counts,
    }
    chart_tables = map_concurrently(
        spark,
        lambda name: write_table(
            chart_jobs[name](spark, data_dir), f"{report_dir}/{name}"
        ),
        chart_jobs,
    )
    price_correlations = dict(zip(chart_jobs, chart_tables))["correlations"].filter(
        f"feature_b = '{PRICE}'"
    )

    cars = read_cars(spark, data_dir).drop(CAR)
    summaries = {
        "distinct": profile.count_distinct_values(cars, cars.columns),
        "ranges": profile.summarize_numeric_columns(cars).selectExpr(
            "*", "'number' AS kind"
        ),
        "price": price_correlations.selectExpr(
            "feature_a AS feature", "correlation AS price_corr"
        ),
    }
    return join_features(
        profile.count_missing_values(cars, cars.columns), summaries, "feature"
    ).selectExpr(
        "feature AS column_name",
        "coalesce(kind, 'text') AS kind",
        "row_count",
        "missing",
        "distinct_values",
        "min_value",
        "max_value",
        "mean_value",
        "price_corr",
    )
