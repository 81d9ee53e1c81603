"""Readers and writers for saved model runs: gzip CSV outputs named by run, score and the minute they were saved.

A run has an out-of-fold output ``train_<run>-oof_<score>_<minute>.csv.gz`` with labels and predictions, and
a submission ``submission_<run>_<score>_<minute>.csv.gz`` whose ``target`` is the predicted probability. Each
is written as a directory of part files so tasks can write in parallel; single files with the same names can
also be read.
"""

import re
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.operators.columns import rename_columns
from foldstack.operators.joins import union_all
from foldstack.sources.csv_files import read_csv_typed, write_gzip_csv
from foldstack.sources.storage import exists, list_names, move, path_depth, staging_area
from foldstack.sources.tables import create_small_dataframe

MINUTE_FORMAT = "%Y-%m-%d-%H-%M"
OUT_OF_FOLD_PREFIX = "train_"
OUT_OF_FOLD_SCHEMA = "sk_id_curr bigint, target double, prediction double"
SUBMISSION_SCHEMA = "sk_id_curr bigint, target double"
OUT_OF_FOLD_NAME_PATTERN = r"(?s:train_(.+)-oof_([0-9]+)_([^_]+)\.csv\.gz)"


def format_score_digits(score: float) -> str:
    """Format a score for a file name: up to six decimal places, no decimal point. 0.7912 becomes ``07912``."""
    integer_part, _, fractional_part = f"{score:.6f}".partition(".")
    return integer_part + (fractional_part.rstrip("0") or "0")


@dataclass(frozen=True)
class RunName:
    """The file name components shared by a run's outputs."""

    run: str
    digits: str
    minute: str

    @classmethod
    def parse(cls, file_name: str) -> Self | None:
        """Parse an out-of-fold file name, or return ``None`` if it does not match the pattern."""
        match = re.fullmatch(OUT_OF_FOLD_NAME_PATTERN, file_name)
        return cls(*match.groups()) if match else None

    @property
    def out_of_fold(self) -> str:
        """The file name for the training set's labels and out-of-fold predictions."""
        return f"train_{self.run}-oof_{self.digits}_{self.minute}.csv.gz"

    @property
    def submission(self) -> str:
        """The file name for the test set's predictions."""
        return f"submission_{self.run}_{self.digits}_{self.minute}.csv.gz"


def write_run_files(df: DataFrame, folder: str) -> None:
    """Write one output per ``file_name`` in a single job, with the remaining column names in upper case.

    Each output is published atomically. Existing outputs are not overwritten, so the write is idempotent.
    """
    spark = df.sparkSession
    with staging_area(spark, folder) as staging_dir:
        # Spark percent-encodes partition values, which prevents path traversal through a file name.
        write_gzip_csv(
            rename_columns(df, str.upper), staging_dir, partition_by=["FILE_NAME"]
        )
        for partition_dir in list_names(spark, staging_dir):
            target_path = f"{folder}/{partition_dir.removeprefix('FILE_NAME=')}"
            if not exists(spark, target_path):
                move(spark, f"{staging_dir}/{partition_dir}", target_path)


def read_run_files(spark: SparkSession, folder: str, containing: str = "") -> DataFrame:
    """Read the outputs in ``folder`` whose names include ``containing``, adding a ``file_name`` column.

    The files do not store folds, so ``fold`` is always null. ``prediction`` is null for submissions.
    """
    paths_by_schema = {OUT_OF_FOLD_SCHEMA: [], SUBMISSION_SCHEMA: []}
    for entry in list_names(spark, folder):
        if entry.endswith((".csv", ".csv.gz")) and containing in unquote(entry):
            schema = (
                OUT_OF_FOLD_SCHEMA
                if entry.startswith(OUT_OF_FOLD_PREFIX)
                else SUBMISSION_SCHEMA
            )
            glob_escaped_name = re.sub(r"[][{}*?\\]", r"\\\g<0>", entry)
            paths_by_schema[schema].append(f"{folder}/{glob_escaped_name}")

    # Derive the name from the path so one scan can read many outputs. Decode it twice, because it is
    # percent-encoded once in the directory name and again in the file URI.
    file_name = F.split(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )[path_depth(spark, folder)]
    for _ in range(2):
        file_name = F.coalesce(
            F.try_url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))), file_name
        )
    scans = (
        read_csv_typed(spark, paths, schema).withColumn("file_name", file_name)
        for schema, paths in paths_by_schema.items()
        if paths
    )
    return union_all(
        [
            create_small_dataframe(
                spark, [], f"file_name string, {OUT_OF_FOLD_SCHEMA}, fold bigint"
            ),
            *scans,
        ]
    )
