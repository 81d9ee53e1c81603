"""A materialized rollup that is updated incrementally, without reprocessing historical rows."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldstack.concurrency import map_concurrently
from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.operators.cleaning import fill_missing
from foldstack.operators.joins import filter_by_keys
from foldstack.operators.rollup import RollupSpec, build_feature_name
from foldstack.sources.storage import (
    checkpoint,
    exists,
    publishing,
    read_json,
    write_json,
)
from foldstack.sources.tables import create_small_dataframe


class _IncrementalAggregate(NamedTuple):
    """SQL templates to aggregate a delivery's ``{column}`` and merge the stored ``old`` and incoming ``new`` values."""

    measured: str | None
    combined: str


# Sums of squared deviations are merged per Chan, Golub and LeVeque (1979). Distinct counts are computed separately.
_RUNNING_VALUES = {
    "min": _IncrementalAggregate("min({column})", "least(old.{min}, new.{min})"),
    "max": _IncrementalAggregate("max({column})", "greatest(old.{max}, new.{max})"),
    "n": _IncrementalAggregate("count({column})", "coalesce(old.{n}, 0) + new.{n}"),
    "sum": _IncrementalAggregate(
        "coalesce(sum(double({column})), 0D)", "coalesce(old.{sum}, 0D) + new.{sum}"
    ),
    "squares": _IncrementalAggregate(
        "coalesce(var_pop({column}) * count({column}), 0D)",
        """coalesce(old.{squares}, 0D) + new.{squares} + coalesce(
            pow(try_divide(old.{sum}, old.{n}) - try_divide(new.{sum}, new.{n}), 2)
            * old.{n} * try_divide(new.{n}, old.{n} + new.{n}), 0D)""",
    ),
    "distinct": _IncrementalAggregate(
        None, "coalesce(old.{distinct}, 0) + new.{distinct}"
    ),
}

# SQL templates that derive each statistic from the running aggregates.
_VARIANCE = "CASE WHEN {n} < 2 THEN NULL WHEN {min} = {max} THEN 0D ELSE {squares} / ({n} - 1) END"
_STATISTICS = {
    "min": "{min}",
    "max": "{max}",
    "sum": "{sum}",
    "mean": "try_divide({sum}, {n})",
    "var": _VARIANCE,
    "std": f"sqrt({_VARIANCE})",
    "nunique": "{distinct}",
    "size": "_rows",
}


def _render_column_template(template: str, column: str) -> str:
    return template.format(
        column=quote(column),
        **{name: quote(f"_{column}_{name}") for name in _RUNNING_VALUES},
    )


class _Layer(NamedTuple):
    """The files written to one bucket by one version, with an upper bound on their key count."""

    version: int
    keys: int


def _split_layers_for_compaction(
    layers: Sequence[_Layer], new_key_count: int
) -> tuple[list[_Layer], list[_Layer]]:
    """Split a bucket's layers (oldest first) into those to retain and those to compact into the new layer.

    A layer is compacted only once the newer layers together are at least as large. This keeps the layer count low
    and makes write volume scale with the incoming data rather than the table size.
    """
    retained_layers = list(layers)
    while retained_layers and retained_layers[-1].keys <= new_key_count:
        new_key_count += retained_layers.pop().keys
    return retained_layers, list(layers[len(retained_layers) :])


class _VersionManifest(NamedTuple):
    """Metadata for one version: its delivery ID, the schema of the stored rows, and each bucket's layers."""

    version: int
    delivery: str | None
    schema: Mapping
    layers: Sequence[Sequence[_Layer]]


@dataclass(frozen=True)
class IncrementalRollup:
    """A feature table with one row per key, updated incrementally from deliveries (batches) of child rows.

    Keys are hash-partitioned into ``buckets``, which defaults to the shuffle partition count at the first merge. A
    merge reads only the affected buckets, adds a layer to each, and atomically commits a new version with the
    delivery ID. An interrupted merge therefore leaves the previous version intact, and merges are idempotent.
    """

    spark: SparkSession
    folder: str
    key: str
    rollup: RollupSpec
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.rollup.segments:
            raise ValueError(
                "A stored roll-up can't have segments; store one roll-up per segment"
            )

    def deliveries(self) -> list[str]:
        """Return the IDs of the merged deliveries in commit order."""
        return [
            self._state(version).delivery
            for version in range(1, self._last_version() + 1)
        ]

    def read(self) -> DataFrame:
        """Return the rollup's statistics, equivalent to a full aggregation over all merged rows."""
        manifest = self._state(self._last_version())
        if not manifest.version:
            raise FileNotFoundError(f"No delivery has been merged into {self.folder}")
        feature_exprs = {
            build_feature_name(
                self.rollup.prefix, column, statistic
            ): _render_column_template(_STATISTICS[statistic], column)
            for column, statistics in self.rollup.measures.items()
            for statistic in statistics
        }
        if self.rollup.count_rows:
            feature_exprs[build_feature_name(self.rollup.prefix, "count")] = "_rows"
        stored_df = self._stored(
            "rows",
            dict(enumerate(manifest.layers)),
            StructType.fromJson(manifest.schema),
        )
        return self._newest(stored_df).select(
            self.key, *to_aliased_columns(feature_exprs)
        )

    def merge(
        self, delivery_id: str, rows: DataFrame, keys_df: DataFrame | None = None
    ) -> bool:
        """Upsert aggregates of ``rows``, limited to ``keys_df`` if given. Return False for a duplicate delivery."""
        manifest = self._state(self._last_version())
        if self._was_merged(delivery_id, manifest):
            return False
        rows = rows.filter(F.col(self.key).isNotNull())
        version = manifest.version + 1
        bucket_expr = F.pmod(F.xxhash64(self.key), len(manifest.layers))
        updates_df = checkpoint(
            filter_by_keys(self._measure(rows), keys_df, self.key).withColumn(
                "_merge", F.lit(version)
            )
        )
        key_counts_by_bucket = dict(updates_df.groupBy(bucket_expr).count().collect())
        parts = self._new_parts(
            updates_df,
            rows,
            {bucket: manifest.layers[bucket] for bucket in key_counts_by_bucket},
        )

        layers = list(manifest.layers)
        layers_to_compact = {}
        for bucket, new_key_count in key_counts_by_bucket.items():
            retained_layers, layers_to_compact[bucket] = _split_layers_for_compaction(
                layers[bucket], new_key_count
            )
            layers[bucket] = [
                *retained_layers,
                _Layer(
                    version,
                    new_key_count
                    + sum(layer.keys for layer in layers_to_compact[bucket]),
                ),
            ]
        with publishing(self.spark, self._path(version)) as staging_path:
            map_concurrently(
                self.spark,
                lambda part: self._write(
                    part, parts[part], layers_to_compact, bucket_expr, staging_path
                ),
                parts,
            )
            manifest = _VersionManifest(
                version, delivery_id, parts["rows"].schema.jsonValue(), layers
            )
            write_json(self.spark, f"{staging_path}/state.json", manifest._asdict())
        return True

    def _new_parts(
        self,
        updates_df: DataFrame,
        rows: DataFrame,
        layers: Mapping[int, Sequence[_Layer]],
    ) -> dict[str, DataFrame]:
        """Build the datasets to write: the merged ``rows`` of the updated keys, and their new distinct values.

        Distinct values are stored one per row, so no key's full set has to fit in a single task's memory.
        """
        parts = {}
        updated_keys_df = updates_df.select(self.key)
        for column in self._columns_needing("distinct"):
            values_df = (
                rows.select(self.key, F.col(quote(column)).alias("value"))
                .filter("value IS NOT NULL")
                .distinct()
            )
            stored_values_df = self._stored(
                f"values_{column}", layers, values_df.schema
            )
            new_values_df = checkpoint(
                filter_by_keys(values_df, updated_keys_df, self.key).join(
                    stored_values_df, [self.key, "value"], "anti"
                )
            )
            counts_df = new_values_df.groupBy(self.key).agg(
                F.count("*").alias(f"_{column}_distinct")
            )
            updates_df = fill_missing(
                updates_df.join(counts_df, self.key, "left"), {f"_{column}_distinct": 0}
            )
            parts[f"values_{column}"] = new_values_df
        existing_df = self._newest(
            filter_by_keys(
                self._stored("rows", layers, updates_df.schema),
                updated_keys_df,
                self.key,
            )
        )
        return parts | {"rows": self._combine(existing_df, updates_df)}

    def _write(
        self,
        part: str,
        new: DataFrame,
        layers_to_compact: Mapping[int, Sequence[_Layer]],
        bucket_expr: Column,
        output_dir: str,
    ) -> None:
        combined_df = new.unionByName(self._stored(part, layers_to_compact, new.schema))
        bucketed_df = combined_df.withColumn("bucket", bucket_expr).repartition(
            "bucket"
        )
        if part == "rows":
            bucketed_df = self._newest(bucketed_df, "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{output_dir}/{part}")

    def _columns_needing(self, value: str) -> list[str]:
        return [
            column
            for column, statistics in self.rollup.measures.items()
            if any(f"{{{value}}}" in _STATISTICS[statistic] for statistic in statistics)
        ]

    def _measure(self, rows: DataFrame) -> DataFrame:
        agg_exprs = {
            f"_{column}_{name}": _render_column_template(aggregate.measured, column)
            for name, aggregate in _RUNNING_VALUES.items()
            for column in self._columns_needing(name)
            if aggregate.measured
        }
        return rows.groupBy(self.key).agg(
            F.count("*").alias("_rows"), *to_aliased_columns(agg_exprs)
        )

    def _combine(self, old: DataFrame, new: DataFrame) -> DataFrame:
        merge_exprs = {
            f"_{column}_{name}": _render_column_template(aggregate.combined, column)
            for name, aggregate in _RUNNING_VALUES.items()
            for column in self._columns_needing(name)
        }
        merge_exprs |= {
            "_rows": "coalesce(old._rows, 0) + new._rows",
            "_merge": "new._merge",
        }
        return (
            new.alias("new")
            .join(old.alias("old"), self.key, "left")
            .select(self.key, *to_aliased_columns(merge_exprs))
        )

    def _newest(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Return the latest row for each key. A key has at most one row per layer."""
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns, self.key).orderBy(F.desc("_merge"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _stored(
        self, part: str, layers: Mapping[int, Sequence[_Layer]], schema: StructType
    ) -> DataFrame:
        """Read the ``part`` dataset from the given layers of each bucket, without scanning any other files."""
        paths = [
            f"{self._path(layer.version)}/{part}/bucket={bucket}"
            for bucket, bucket_layers in layers.items()
            for layer in bucket_layers
        ]
        # Every layer has a "rows" dataset, but it may have no new distinct values.
        paths = [path for path in paths if part == "rows" or exists(self.spark, path)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema.toDDL())
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:08d}"

    def _last_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        latest_version, step = 0, 1
        while exists(self.spark, self._path(latest_version + step)):
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            latest_version += step * exists(
                self.spark, self._path(latest_version + step)
            )
        return latest_version

    def _state(self, version: int) -> _VersionManifest:
        if not version:
            num_buckets = self.buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            return _VersionManifest(0, None, {}, [()] * num_buckets)
        manifest = _VersionManifest(
            **read_json(self.spark, f"{self._path(version)}/state.json")
        )
        return manifest._replace(
            layers=[
                list(map(_Layer._make, bucket_layers))
                for bucket_layers in manifest.layers
            ]
        )

    def _was_merged(self, delivery_id: str, manifest: _VersionManifest) -> bool:
        """Return whether the delivery has a marker file, first writing the latest merge's marker if it is missing."""

        def get_marker_path(name: str) -> str:
            return f"{self.folder}/merged/{hashlib.sha256(name.encode()).hexdigest()}"

        if manifest.version and not exists(
            self.spark, get_marker_path(manifest.delivery)
        ):
            write_json(
                self.spark,
                get_marker_path(manifest.delivery),
                {"version": manifest.version},
            )
        return exists(self.spark, get_marker_path(delivery_id))
