"""Helpers for comparing Spark results with DuckDB and pandas."""

import contextlib
import gzip
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result within float tolerance, ignoring row and column order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
        assert sorted(df.columns) == sorted(relation.columns)
    actual = df.toArrow().to_pylist()
    assert len(actual) == len(expected)
    sort_columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda column: "double" in column[1])
    ]

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_csv_parts(directory) -> tuple[set[str], list[str]]:
    """Return the distinct headers and all records from a directory of gzipped CSV part files."""
    parts = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in Path(directory).glob("part-*.csv.gz")
    ]
    return {lines[0] for lines in parts}, [
        line for lines in parts for line in lines[1:]
    ]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def root_mean_square(errors) -> float:
    return math.sqrt(np.nanmean(np.square(errors)))
