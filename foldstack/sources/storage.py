"""Utilities for writing outputs and checkpoints to shared storage.

Paths go through the Hadoop FileSystem API, so any scheme that Spark can write to is supported. Outputs are
committed atomically by writing to a hidden staging directory and then renaming it. Existing data is never
overwritten, and only staging directories left by failed writes are deleted.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldstack.concurrency import map_concurrently

_VERSION_PATTERN = re.compile(r"v([0-9]{8})")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if ``path`` is a directory or doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back on a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="foldstack-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark)}/foldstack/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, failing if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def staging_area(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under ``parent`` and delete anything left there on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and atomically rename it to ``path`` on success."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    with staging_area(
        spark, fs.makeQualified(hadoop_path).getParent().toString()
    ) as staging_path:
        yield staging_path
        move(spark, staging_path, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and return DataFrames that read from them."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def read_or_build_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if no previous run has committed it."""
    return (
        spark.read.parquet(path)
        if exists(spark, path)
        else write_table(build_fn(), path)
    )


def list_version_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the version paths of a versioned output, oldest first."""
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version in ``folder``."""
    version_paths = list_version_paths(spark, folder)
    if not version_paths:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version_paths[-1]


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next version of ``folder`` on success.

    Readers of the previous version are unaffected, and that version stays current if the write fails.
    """
    latest_version = max(
        (int(path.rpartition("/v")[2]) for path in list_version_paths(spark, folder)),
        default=0,
    )
    with publishing(spark, f"{folder}/v{latest_version + 1:08d}") as staging_path:
        yield staging_path


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small object, such as fitted parameters, to a new JSON file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_or_create_json(
    spark: SparkSession, path: str, create_fn: Callable[[], Any]
) -> Any:
    """Read the JSON file at ``path``, creating it first if no previous run has written it."""
    if not exists(spark, path):
        write_json(spark, path, create_fn())
    return read_json(spark, path)


def validate_resume_arguments(
    spark: SparkSession, path: str, arguments: Mapping[str, Any]
) -> None:
    """Save a resumable job's arguments on the first run, and raise if it is resumed with different ones."""
    if (
        saved_arguments := read_or_create_json(spark, path, lambda: arguments)
    ) != arguments:
        raise ValueError(
            f"{path} records {saved_arguments}, not {arguments}; use a new output folder"
        )
