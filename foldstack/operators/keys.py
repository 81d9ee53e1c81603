"""Referential integrity, skew and cardinality checks for join keys."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, literal, quote
from foldstack.operators.joins import union_all

ALL_TABLES = "all"


def audit_key(
    tables: Mapping[str, DataFrame], key: str, parent_tables: Collection[str]
) -> DataFrame:
    """Report row counts, skew and unmatched values of ``key`` for each table that has the column.

    A key is unmatched if it is in none of the ``parent_tables``. A single aggregation counts rows per key
    across all tables, so no join is needed and hot keys are partially aggregated before the shuffle.
    """
    names = [name for name, df in tables.items() if key in df.columns]
    keys_df = union_all(
        tables[name].selectExpr(f"{quote(key)} AS key", f"{i} AS source")
        for i, name in enumerate(names)
    )
    counts_df = keys_df.groupBy("key").agg(
        *to_aliased_columns(
            {f"n{i}": f"count_if(source = {i})" for i in range(len(names))}
        )
    )
    is_unmatched = " AND ".join(
        [
            "key IS NOT NULL",
            *(f"n{names.index(parent)} = 0" for parent in parent_tables),
        ]
    )
    report_exprs = (
        f"""struct({literal(name)} AS table_name, {literal(key)} AS key_column,
        coalesce(sum(n{i}), 0) AS row_count,
        coalesce(sum(n{i}) FILTER (WHERE key IS NULL), 0) AS null_keys,
        count(key) FILTER (WHERE n{i} > 0) AS distinct_keys,
        coalesce(max(n{i}) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key,
        coalesce(sum(n{i}) FILTER (WHERE {is_unmatched}), 0) AS unmatched_rows,
        count_if(n{i} > 0 AND {is_unmatched}) AS unmatched_keys)"""
        for i, name in enumerate(names)
    )
    return counts_df.selectExpr(
        f"array({', '.join(report_exprs)}) AS reports"
    ).selectExpr("inline(reports)")


def estimate_key_cardinality(
    tables: Mapping[str, DataFrame], keys: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate each key's distinct count per table and overall (``ALL_TABLES``), without shuffling keys.

    Merges HyperLogLog sketches with ``2 ** precision`` registers; the default relative error is about 0.8%.
    """

    def build_sketches(name: str) -> DataFrame:
        sketch_exprs = (
            f"""struct({literal(name)} AS source, {literal(key)} AS key_column, count({quote(key)}) AS key_rows,
            hll_sketch_agg({quote(key)}, {precision}) AS sketch)"""
            for key in keys
            if key in tables[name].columns
        )
        return (
            tables[name]
            .selectExpr(f"array({', '.join(sketch_exprs)}) AS sketches")
            .selectExpr("inline(sketches)")
        )

    sketches_df = union_all(
        build_sketches(name)
        for name, df in tables.items()
        if set(keys) & set(df.columns)
    )
    exploded_df = sketches_df.withColumn(
        "table_name", F.explode(F.array("source", F.lit(ALL_TABLES)))
    )
    return exploded_df.groupBy("table_name", "key_column").agg(
        F.sum("key_rows").alias("key_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
