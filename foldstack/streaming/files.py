"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` with an explicit schema, in bounded micro-batches."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    is_provider_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_provider_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``output_dir`` if there is one.

    With a trigger ``interval``, e.g. ``"1 minute"``, it keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_exactly_once(
    df: DataFrame, output_dir: str, table_name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log excludes files from uncommitted batches."""
    return start(
        df.writeStream.format("parquet").option("path", f"{output_dir}/{table_name}"),
        output_dir,
        interval,
    )
