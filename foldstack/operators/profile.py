"""Column profiling and summary tables for exploratory charts. Only nulls are treated as missing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.functions.sqltext import (
    to_aliased_columns,
    inline_rows,
    literal,
    literals_sql,
    quote,
)
from foldstack.operators.columns import numeric_columns, text_columns, get_display_names
from foldstack.operators.encoding import unpivot_categories
from foldstack.operators.joins import union_all
from foldstack.operators.ordering import with_row_numbers, build_sort_keys
from foldstack.sources.tables import create_small_dataframe

# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-100


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total ``row_count``, ``missing`` count and ``missing_fraction`` for each ``feature``."""
    counts_sql = ", ".join(f"count({quote(name)})" for name in columns)
    totals_df = df.selectExpr(
        "count(1) AS row_count", f"array({counts_sql}) AS present"
    )
    return totals_df.selectExpr(
        "row_count", "posexplode(present) AS (position, filled)"
    ).selectExpr(
        f"array({literals_sql(get_display_names(df, columns))})[position] AS feature",
        "position",
        "row_count",
        "row_count - filled AS missing",
        "try_divide(row_count - filled, row_count) AS missing_fraction",
    )


def null_report(df: DataFrame) -> DataFrame:
    """Report the null count and ``ratio`` of each column that contains nulls; ``place`` 1 has the most."""
    null_counts_df = count_missing_values(df, df.columns).filter("missing > 0")
    row_number = F.row_number().over(Window.orderBy(F.desc("missing"), "feature"))
    return null_counts_df.withColumn("place", row_number).selectExpr(
        "feature AS column_name", "missing", "missing_fraction AS ratio", "place"
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact number of ``distinct_values`` for each ``feature`` in a single scan.

    The input is unpivoted into one value column per data type. This avoids lossy casts and keeps rows
    narrow, whereas one ``count_distinct`` per column would shuffle a full-width row for every cell.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(dtypes[name] for name in columns))
    }
    unpivot_expr = inline_rows(
        {"position": str(position)}
        | {
            alias: quote(name) if dtype == dtypes[name] else f"CAST(NULL AS {dtype})"
            for dtype, alias in value_columns.items()
        }
        for position, name in enumerate(columns)
    )
    non_null_df = df.select(unpivot_expr).filter(
        " OR ".join(f"{alias} IS NOT NULL" for alias in value_columns.values())
    )
    all_positions_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    combined_df = union_all(
        [
            non_null_df.distinct().selectExpr("position", "true AS found"),
            all_positions_df,
        ]
    )
    return (
        combined_df.groupBy("position")
        .agg(F.count("found").alias("distinct_values"))
        .selectExpr(
            f"array({literals_sql(get_display_names(df, columns))})[position] AS feature",
            "position",
            "distinct_values",
        )
    )


def category_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` in every string column."""
    levels_df = unpivot_categories(df, text_columns(df)).filter("level IS NOT NULL")
    return levels_df.groupBy("column_name", F.col("level").alias("value")).count()


def value_counts(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the ``count`` and ``extra_aggs`` for each value, including null; ``place`` 1 is the most frequent."""
    counts_df = df.groupBy(quote(column)).agg(F.count("*").alias("count"), *extra_aggs)
    return with_row_numbers(
        counts_df, build_sort_keys(["count", column], descending=["count"]), "place"
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, the total, numeric and string column counts, and ``missing_cells``."""
    non_null_count_sql = " + ".join(f"count({quote(name)})" for name in df.columns)
    return df.selectExpr(
        "count(1) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{len(numeric_columns(df))} AS numeric_columns",
        f"{len(text_columns(df))} AS text_columns",
        f"count(1) * {len(df.columns)} - ({non_null_count_sql}) AS missing_cells",
    )


def _is_non_constant_sql(column: str, paired_column: str) -> str:
    """Return a SQL predicate for whether ``column`` varies over the rows where ``paired_column`` is not null.

    Compares min and max because floating-point rounding can give a constant column a tiny nonzero variance.
    """
    masked_sql = f"if({quote(paired_column)} IS NULL, NULL, {quote(column)})"
    return f"min({masked_sql}) < max({masked_sql})"


def fit_trend_lines(df: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """Fit a least-squares line of ``label`` on each ``predictor``, over the ``n`` rows where both are non-null.

    ``slope``, ``intercept`` and ``r2`` are null for a constant predictor. A constant label gives a zero
    slope and a null ``r2``.
    """
    regression_exprs = []
    for name in predictors:
        regr_args = f"({quote(label)}, {quote(name)})"
        predictor_varies = _is_non_constant_sql(name, label)
        label_varies = _is_non_constant_sql(label, name)
        slope = f"CASE WHEN {predictor_varies} THEN if({label_varies}, regr_slope{regr_args}, 0D) END"
        regression_exprs.append(
            f"""struct({literal(name)} AS predictor, regr_count{regr_args} AS n, {slope} AS slope,
            regr_avgy{regr_args} - {slope} * regr_avgx{regr_args} AS intercept,
            if({predictor_varies} AND {label_varies}, regr_r2{regr_args}, NULL) AS r2)"""
        )
    return df.selectExpr(f"array({', '.join(regression_exprs)}) AS lines").selectExpr(
        "inline(lines)"
    )


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the ``min_value``, ``max_value`` and ``mean_value`` of each numeric ``feature``."""
    summary_exprs = (
        f"""struct({literal(name)} AS feature, double(min({quote(name)})) AS min_value,
        double(max({quote(name)})) AS max_value, avg(double({quote(name)})) AS mean_value)"""
        for name in numeric_columns(df)
    )
    return df.selectExpr(f"array({', '.join(summary_exprs)}) AS ranges").selectExpr(
        "inline(ranges)"
    )


def _collect_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, float, float, float]]:
    """Collect the count, minimum, maximum and standard deviation of each column that has non-null values."""
    cast_exprs = {name: f"double({quote(name)})" for name in columns}
    stats_df = df.agg(
        *to_aliased_columns(
            {
                n: f"struct(count({v}), min({v}), max({v}), std({v}))"
                for n, v in cast_exprs.items()
            }
        )
    )
    return {
        name: tuple(stats) for name, stats in zip(columns, stats_df.first()) if stats[0]
    }


def count_bins(
    binned_df: DataFrame, bounds: dict[str, tuple[float, float]], num_bins: int
) -> DataFrame:
    """Count rows by ``feature`` and ``bin``, for equal-width bins between each feature's ``bounds``.

    Returns every bin, even if empty, with its edges, its ``count`` and a ``density`` that integrates to 1.
    """
    bounds_expr = inline_rows(
        {"feature": literal(name), "low": literal(low), "high": literal(high)}
        for name, (low, high) in bounds.items()
    )
    all_bins_df = binned_df.sparkSession.range(num_bins, numPartitions=1).select(
        F.expr("int(id) AS bin"), bounds_expr
    )
    combined_df = union_all(
        [
            binned_df.filter("bin IS NOT NULL").withColumn("hit", F.lit(True)),
            all_bins_df,
        ]
    )
    agg_exprs = to_aliased_columns(
        {"low": "max(low)", "span": "max(high - low)", "count": "count(hit)"}
    )
    return (
        combined_df.groupBy("feature", "bin")
        .agg(*agg_exprs)
        .selectExpr(
            "feature",
            "bin",
            f"low + bin * span / {num_bins} AS lower_edge",
            f"low + (bin + 1) * span / {num_bins} AS upper_edge",
            "count",
            f"try_divide(count, sum(count) OVER (PARTITION BY feature) * span / {num_bins}) AS density",
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], num_bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram between each column's min and max; see :func:`count_bins`.

    The last bin includes its upper edge. A constant column gets a range of width 1 centered on its value.
    All-null columns are omitted.
    """
    bounds = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (_, low, high, _) in _collect_column_stats(df, columns).items()
    }
    if not bounds:
        schema = "feature string, bin int, lower_edge double, upper_edge double, count bigint, density double"
        return create_small_dataframe(df.sparkSession, [], schema)
    bin_exprs = (
        {
            "feature": literal(name),
            "place": f"floor(try_divide({num_bins} * ({quote(name)} - {literal(low)}), {literal(high - low)}))",
        }
        for name, (low, high) in bounds.items()
    )
    clamped_bin_sql = f"int(if(place >= {num_bins}, {num_bins - 1}, place))"
    binned_df = df.select(inline_rows(bin_exprs)).selectExpr(
        "feature", f"{clamped_bin_sql} AS bin"
    )
    return count_bins(binned_df, bounds, num_bins)


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Compute an exact Gaussian kernel density estimate per column, using Scott's rule for the ``bandwidth``.

    ``x`` is a grid of ``num_points`` evenly spaced values from three bandwidths below the minimum to three
    above the maximum. Duplicate values are aggregated first, and each kernel is evaluated only at the grid
    points within its cutoff. Columns with fewer than two distinct values are omitted.
    """
    spark = df.sparkSession
    grids = []
    for name, (count, low, high, stddev) in _collect_column_stats(df, columns).items():
        if low < high:
            bandwidth = stddev * count**-0.2
            start = low - 3 * bandwidth
            step = (high - low + 6 * bandwidth) / (num_points - 1)
            grids.append(
                {
                    "feature": name,
                    "total": count,
                    "bandwidth": bandwidth,
                    "first": start,
                    "step": step,
                }
            )
    if not grids:
        return create_small_dataframe(
            spark,
            [],
            "feature string, point int, x double, density double, bandwidth double",
        )

    grid_columns = to_aliased_columns(
        {
            field: f"array({literals_sql(grid[field] for grid in grids)})[curve]"
            for field in grids[0]
        }
    )
    unpivot_expr = inline_rows(
        {"curve": str(i), "value": f"double({quote(grid['feature'])})"}
        for i, grid in enumerate(grids)
    )
    counts_df = (
        df.select(unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("curve", "value")
        .count()
    )
    kernel_support_sql = f"""sequence(greatest(0, floor((value - {_KERNEL_CUTOFF} * bandwidth - first) / step)),
        least({num_points - 1}, ceil((value + {_KERNEL_CUTOFF} * bandwidth - first) / step)))"""
    exploded_df = counts_df.select("*", *grid_columns).selectExpr(
        "*", f"explode({kernel_support_sql}) AS point"
    )
    distance_sql = "((first + point * step - value) / bandwidth)"
    contributions_df = exploded_df.selectExpr(
        "curve", "point", f"count * exp(-{distance_sql} * {distance_sql} / 2) AS mass"
    )
    all_points_df = spark.range(len(grids) * num_points, numPartitions=1).selectExpr(
        f"int(id div {num_points}) AS curve",
        f"id % {num_points} AS point",
        "0D AS mass",
    )
    totals_df = (
        union_all([contributions_df, all_points_df])
        .groupBy("curve", "point")
        .agg(F.sum("mass").alias("mass"))
    )
    density_sql = f"mass / (total * bandwidth * {literal(math.sqrt(2 * math.pi))})"
    return totals_df.select("*", *grid_columns).selectExpr(
        "feature",
        "int(point) AS point",
        "first + point * step AS x",
        f"if({density_sql} < {literal(_MIN_DENSITY)}, 0D, {density_sql}) AS density",
        "bandwidth",
    )
