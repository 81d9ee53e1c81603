"""Exact ranks, running totals and medians without sorting a whole group in one task.

Rows are split into range buckets by sort order. A small table holds each bucket's total and the cumulative
total of the preceding buckets, so window functions only run within a single bucket. Bucket boundaries are
approximate quantiles; they balance the load but do not affect the results.

The input is scanned for the boundaries, for the totals and for the result. Checkpoint it first if it is
expensive to compute or non-deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.functions.values import finite_or_null_sql
from foldstack.operators.columns import select_columns, with_sql_columns
from foldstack.operators.joins import broadcast_if_small, checkpoint_and_size
from foldstack.sources.storage import checkpoint

BUCKET = "_bucket"
ROWS = {"rows": "1"}

# A quantile sketch grows with the number of boundaries, and a single task merges all partial sketches.
# Above this many buckets, the boundaries are computed from a sample instead.
_SKETCHED_BUCKETS = 1_024
_SAMPLE_PER_BUCKET = 100


def get_num_buckets(spark: SparkSession) -> int:
    """Return a bucket count large enough to spread evenly over the session's shuffle partitions."""
    return 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _over_clause(partition_cols: Sequence[str], order_clause: str = "") -> str:
    return (
        f"OVER (PARTITION BY {', '.join(map(quote, partition_cols))} {order_clause})"
        if partition_cols
        else f"OVER ({order_clause})"
    )


def with_bucket_totals(
    df: DataFrame,
    by: Sequence[str] = (),
    weights: Mapping[str, str] = ROWS,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add bucket-level totals, computed within each group, to every row of a bucketed DataFrame.

    For each weight (a SQL expression), adds ``<weight>_earlier`` (sum over preceding buckets),
    ``<weight>_inside`` (sum over the row's bucket) and ``<weight>_total``. ``extra`` defines additional
    per-bucket aggregates. Rows with a null bucket are excluded from the totals and get nulls.
    """
    join_key = F.struct(*map(quote, by), BUCKET).alias("_slot")
    sum_exprs = {f"{name}_inside": f"sum({weight})" for name, weight in weights.items()}
    totals = df.filter(f"{BUCKET} IS NOT NULL").groupBy(*map(quote, by), BUCKET)
    totals = totals.agg(*to_aliased_columns({**sum_exprs, **(extra or {})}))
    window_exprs = {}
    for name in weights:
        window_exprs[f"{name}_earlier"] = (
            f"sum({name}_inside) {_over_clause(by, f'ORDER BY {BUCKET}')} - {name}_inside"
        )
        window_exprs[f"{name}_total"] = f"sum({name}_inside) {_over_clause(by)}"
    totals = totals.select(
        join_key, *sum_exprs, *(extra or {}), *to_aliased_columns(window_exprs)
    )
    return (
        df.select("*", join_key)
        .join(broadcast_if_small(totals), "_slot", "left")
        .drop("_slot")
    )


def row_index_in_group(
    order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> Column:
    """Return each row's zero-based index in its group. Requires the columns from :func:`with_bucket_totals`."""
    bucket_row_number = F.row_number().over(
        Window.partitionBy(BUCKET, *map(quote, by)).orderBy(*order_by)
    )
    return F.col("rows_earlier") + bucket_row_number - 1


def _edges(values: DataFrame) -> list[float]:
    """Return approximate quantiles of ``_value`` to use as bucket boundaries."""
    num_buckets = get_num_buckets(values.sparkSession)
    if num_buckets > _SKETCHED_BUCKETS:
        values = values.sample(
            min(1.0, _SAMPLE_PER_BUCKET * num_buckets / max(1, values.count())), seed=0
        )
    percentiles_sql = ", ".join(f"{i / num_buckets!r}D" for i in range(1, num_buckets))
    return values.selectExpr(
        f"percentile_approx(_value, array({percentiles_sql}), {8 * num_buckets})"
    ).first()[0] or [0.0]


def _bucket_by_value(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    weights: Mapping[str, str] = ROWS,
    descending: bool = False,
) -> DataFrame:
    """Bucket rows by value. Each boundary value, and therefore every frequent value, gets its own bucket."""
    # Adding to zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    keyed_df = with_sql_columns(
        df, {"_value": f"0D {'-' if descending else '+'} {finite_or_null_sql(value)}"}
    )
    boundaries = _edges(keyed_df.select("_value").filter("_value IS NOT NULL"))
    splits = sorted(
        {
            -math.inf,
            math.inf,
            *boundaries,
            *(math.nextafter(bound, math.inf) for bound in boundaries),
        }
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_value", outputCol=BUCKET
    ).transform(keyed_df)
    bucketed_df = with_sql_columns(bucketed_df, {BUCKET: f"int({BUCKET})"})
    return with_bucket_totals(
        bucketed_df, by, weights, {"_mixed": "min(_value) < max(_value)"}
    )


def _with_value_totals(
    bucketed_df: DataFrame, by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Derive per-value totals from the bucket totals.

    A bucket with one distinct value already has the right totals, so its rows are salted to avoid skew.
    The salt is the input partition ID, which is stable across task retries and bounds each window's size.
    """
    salted_df = with_sql_columns(
        bucketed_df, {"_salt": "if(_mixed, 0, spark_partition_id())"}
    )
    partition_cols = [BUCKET, "_salt", *by]
    total_exprs = {}
    for name, weight in weights.items():
        running_sum = f"sum({weight}) {_over_clause(partition_cols, 'ORDER BY _value')}"
        tied_sum = f"sum({weight}) {_over_clause([*partition_cols, '_value'])}"
        total_exprs[f"{name}_before"] = f"{name}_earlier + {running_sum} - {tied_sum}"
        total_exprs[f"{name}_tied"] = f"if(_mixed, {tied_sum}, {name}_inside)"
    return with_sql_columns(salted_df, total_exprs)


def with_running_totals(
    df: DataFrame,
    value: str,
    weights: Mapping[str, str] = ROWS,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add running totals ordered by ``value`` within each group, shuffling the rows only once.

    For each weight (an integer SQL expression), adds ``<weight>_before`` (sum over strictly preceding rows),
    ``<weight>_tied`` (sum over rows with the same value, including the current row) and ``<weight>_total``.
    Rows with a missing value are excluded from the totals and get nulls.
    """
    bucketed_df = _bucket_by_value(df, value, by, weights, descending)
    total_cols = [
        f"{name}_{suffix}" for name in weights for suffix in ("before", "tied", "total")
    ]
    return select_columns(
        _with_value_totals(bucketed_df, by, weights), [*df.columns, *total_cols]
    )


def with_average_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a one-based ascending ``rank`` per group. Ties get their average rank; missing values get null."""
    totals_df = with_running_totals(df, value, by=by)
    return totals_df.selectExpr(
        *map(quote, df.columns), "rows_before + (rows_tied + 1) / 2 AS rank"
    )


def with_approximate_ranks(
    df: DataFrame, value: str, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`with_average_ranks` without shuffling the rows.

    A single grouped sketch computes evenly spaced quantiles per group, and each row is ranked against them.
    The rank error is at most ``error`` times the group size.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, not {error}")
    # Half of the error budget goes to the quantile spacing, and a quarter to the sketch.
    num_quantiles = math.ceil(1 / error)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    keyed_df = df.select(
        "*",
        F.struct(F.lit(0), *map(quote, by)).alias("_group"),
        *to_aliased_columns({"_value": finite_or_null_sql(value)}),
    )
    agg_exprs = {
        "_rows": "count(_value)",
        "_edges": f"percentile_approx(_value, array({percentiles_sql}), {4 * num_quantiles})",
    }
    joined_df = keyed_df.join(
        broadcast_if_small(
            keyed_df.groupBy("_group").agg(*to_aliased_columns(agg_exprs))
        ),
        "_group",
        "left",
    )

    # Two binary searches count the quantiles less than the value, and those less than or equal to it.
    joined_df = with_sql_columns(joined_df, {"_below": "0", "_through": "0"})
    for power in reversed(range(num_quantiles.bit_length())):
        search_exprs = {
            count_col: f"{count_col} + if(get(_edges, {count_col} + {2**power - 1}) {op} _value, {2**power}, 0)"
            for count_col, op in {"_below": "<", "_through": "<="}.items()
        }
        joined_df = with_sql_columns(joined_df, search_exprs)
    rank_expr = f"nvl2(_value, least(greatest(_rows * (_below + _through) / {2 * num_quantiles} + 0.5D, 1), _rows), NULL)"
    return joined_df.selectExpr(*map(quote, df.columns), f"{rank_expr} AS rank")


def compute_group_medians(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the exact, interpolated ``median`` of each group that has non-missing values.

    Spark's built-in ``median`` collects a group's values in one task. This implementation sorts only the
    one or two buckets containing each group's middle rows.
    """

    def contains_median_sql(offset_col: str, count_col: str) -> str:
        return f"{offset_col} <= rows_total div 2 AND {offset_col} + {count_col} > (rows_total - 1) div 2"

    bucketed_df = _bucket_by_value(select_columns(df, [*by, value]), value, by)
    candidates_df = _with_value_totals(
        bucketed_df.filter(contains_median_sql("rows_earlier", "rows_inside")), by, ROWS
    )
    median_rows_df = candidates_df.filter(
        contains_median_sql("rows_before", "rows_tied")
    )
    return median_rows_df.groupBy(*map(quote, by)).agg(
        F.expr("min(_value) / 2 + max(_value) / 2 AS median")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add row numbers per group using any sort keys, including strings. Large inputs are range-partitioned."""
    df, is_small = checkpoint_and_size(df)
    if is_small:
        row_number = F.row_number().over(
            Window.partitionBy(*map(quote, by)).orderBy(*order_by)
        )
        return df.withColumn(name, row_number.cast("bigint") + (start - 1))
    # Range boundaries are resampled on each evaluation, so checkpoint before using the result twice.
    partitioned_df = checkpoint(
        df.repartitionByRange(*map(quote, by), *order_by).withColumn(
            BUCKET, F.spark_partition_id()
        )
    )
    numbered_df = with_bucket_totals(partitioned_df, by).withColumn(
        name, row_index_in_group(order_by, by) + start
    )
    return select_columns(numbered_df, [*df.columns, name])


def build_sort_keys(by: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Build sort keys that put nulls last in both ascending and descending order."""
    return [
        (F.desc_nulls_last if name in descending else F.asc_nulls_last)(quote(name))
        for name in by
    ]


def get_top_n_rows(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their row number as ``place``. Each task keeps only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_number.alias("place"), "*")
