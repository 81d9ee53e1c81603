"""Streaming data quality monitoring for incoming car CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldstack.functions.csv_fields import (
    TYPE_PATTERNS,
    full_match_sql,
    null_if_missing_sql,
)
from foldstack.functions.sqltext import to_aliased_columns, inline_rows, literal
from foldstack.plans.cars.listings import CAR_ATTRIBUTE_TYPES, CAR_MISSING_TOKENS
from foldstack.plans.deliveries.loading import CAR_FILES, filter_lines_by_file_type
from foldstack.sources.deliveries import split_lines
from foldstack.sources.storage import get_current_version_path, replacing
from foldstack.streaming.files import start, state_on_disk


def car_line_report(lines_df: DataFrame) -> DataFrame:
    """Count the ``missing`` and ``invalid`` values of each car attribute in a batch or streaming DataFrame."""
    records_df = split_lines(
        filter_lines_by_file_type(lines_df, CAR_FILES).filter("line_no <> 1")
    )
    count_exprs = {"records": "count(1)"}
    for index, (name, data_type) in enumerate(CAR_ATTRIBUTE_TYPES.items()):
        value_sql = null_if_missing_sql(f"get(fields, {index})", CAR_MISSING_TOKENS)
        is_valid_sql = (
            full_match_sql(value_sql, TYPE_PATTERNS[data_type])
            if data_type in TYPE_PATTERNS
            else "true"
        )
        count_exprs |= {
            f"{name}_missing": f"count_if({value_sql} IS NULL)",
            f"{name}_invalid": f"count_if(NOT {is_valid_sql})",
        }
    totals_df = records_df.filter(
        f"array_size(fields) = {len(CAR_ATTRIBUTE_TYPES)}"
    ).agg(*to_aliased_columns(count_exprs))
    report_rows = (
        {
            "column_name": literal(name),
            "records": "records",
            "missing": f"{name}_missing",
            "invalid": f"{name}_invalid",
            "ratio": f"{name}_missing / records",
        }
        for name in CAR_ATTRIBUTE_TYPES
    )
    return totals_df.filter("records > 0").select(inline_rows(report_rows))


def start_car_line_report_stream(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that publishes an updated :func:`car_line_report` after each micro-batch.

    Lines are deduplicated however late they arrive, so the state holds the key of every line and cannot be
    evicted by a watermark. The state is therefore stored on disk.
    """

    def publish_report(report_df: DataFrame, _: int) -> None:
        with replacing(report_df.sparkSession, f"{output_dir}/report") as staging_path:
            report_df.write.parquet(staging_path)

    writer = (
        car_line_report(lines_df)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_report)
    )
    with state_on_disk(lines_df.sparkSession):
        return start(writer, output_dir, interval)


def read_car_line_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report as of the last completed micro-batch."""
    return spark.read.parquet(get_current_version_path(spark, f"{output_dir}/report"))
