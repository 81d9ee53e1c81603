"""End-to-end tests for the credit jobs: outputs, prediction quality and resuming."""

import json
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from foldstack.operators.columns import text_columns
from foldstack.plans.applications.cleaning import clean_applications
from foldstack.plans.applications.sql import CLEAN_APPLICATIONS
from foldstack.plans.credit_tables import CREDIT_TABLES
from foldstack.plans.histories.previous import clean_previous_applications
from foldstack.plans.runs.blends import saved_runs_rank_blend
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    query,
    to_pandas,
    collect_sorted_rows,
)


def test_labels_are_written_to_separate_table(spark, tiny_dir, tmp_path):
    clean_applications(spark, tiny_dir, str(tmp_path))
    labels = spark.read.parquet(f"{tmp_path}/labels")
    assert_matches_sql(
        labels, tiny_dir, "SELECT sk_id_curr, target FROM application_train"
    )


def test_filter_report_reconciles_row_counts(spark, hostile_dir, tmp_path):
    output_count = clean_previous_applications(
        spark, hostile_dir, str(tmp_path)
    ).count()
    statuses = query(hostile_dir, "FROM previous_application")["name_contract_status"]
    not_cancelled_count = (statuses != "Canceled").sum()
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/filter_report"))
    assert report == [
        ("known_client", not_cancelled_count, output_count),
        ("not_cancelled", len(statuses), not_cancelled_count),
    ]


def write_modified_credit_tables(data_dir, output_dir, target_table, statement):
    """Copy the credit tables to `output_dir`, replacing `target_table` with the result of a SQL statement."""
    output_dir.mkdir()
    for table in CREDIT_TABLES:
        with connect_duckdb(data_dir) as connection:
            connection.sql(
                statement if table == target_table else f"FROM {table}"
            ).write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def leaky_dir(tiny_dir, tmp_path_factory):
    """Write tables with target leakage: a synthetic column is non-null for exactly the third of clients who default."""
    statement = """SELECT *, if(target = 1, 1.0::DOUBLE, NULL) AS debt_collector
        FROM (SELECT * REPLACE ((sk_id_curr % 3 = 0)::BIGINT AS target) FROM application_train)"""
    return write_modified_credit_tables(
        tiny_dir,
        tmp_path_factory.mktemp("leaky") / "tables",
        "application_train",
        statement,
    )
