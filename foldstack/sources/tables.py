"""Create DataFrames from Parquet or CSV inputs, or from small in-memory data such as fitted parameters."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldstack.session import apply_runtime_defaults
from foldstack.sources.csv_files import read_csv_inferred
from foldstack.sources.storage import exists, list_names

Reader = Callable[[SparkSession, str], DataFrame]


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    csv_reader: Reader = read_csv_inferred,
) -> DataFrame:
    """Read ``<name>.parquet`` if it exists.

    Otherwise use ``csv_reader`` on ``<name>.csv``, ``<name>.csv.gz`` or the directory ``<name>`` (case-insensitive).
    """
    apply_runtime_defaults(spark)
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    for entry in list_names(spark, data_dir):
        if entry.lower() in (f"{name}.csv", f"{name}.csv.gz", name):
            return csv_reader(spark, f"{data_dir}/{entry}")
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per feature. Uses Arrow so that reading it needs no Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
