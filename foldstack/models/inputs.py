"""Assemble feature columns into input vectors for tree models."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import literal, quote
from foldstack.sources.storage import checkpoint

# Number of quantile bins per numeric feature used to find candidate splits.
BINS = 32

# Target range for the number of cells (rows times features) per training task.
_MIN_TASK_CELLS = 2**20
_MAX_TASK_CELLS = 2**24


class _ColumnSummary(NamedTuple):
    low: float
    high: float
    gaps: float
    zeros: float


def _summarize(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, dict[str, _ColumnSummary]]:
    """Return the row count and per-column statistics, using one aggregation regardless of the number of columns."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            summary = {
                "place": np.arange(len(arrays)),
                "size": np.full(len(arrays), len(batch)),
                "low": [np.fmin.reduce(values, initial=np.inf) for values in arrays],
                "high": [np.fmax.reduce(values, initial=-np.inf) for values in arrays],
                "gaps": [column.null_count for column in batch.columns],
                "zeros": [np.count_nonzero(values == 0) for values in arrays],
            }
            yield pa.record_batch(summary)

    cast_df = df.selectExpr(
        [f"double({quote(name)}) AS c{i}" for i, name in enumerate(features)] or ["0D"]
    )
    stats_df = cast_df.mapInArrow(
        summarize_batches,
        "place long, size long, low double, high double, gaps long, zeros long",
    )
    totals_df = stats_df.groupBy("place").agg(
        F.sum("size"), F.min("low"), F.max("high"), F.sum("gaps"), F.sum("zeros")
    )
    stats = sorted(totals_df.collect())
    return stats[0][1] if stats else 0, {
        name: _ColumnSummary(*row[2:]) for name, row in zip(features, stats)
    }


@dataclass(frozen=True)
class FeatureLayout:
    """A model's ordered input columns and their null fill values.

    Trees don't support nulls, so even rare nulls are imputed with a value below the column's minimum, where a split
    can isolate them. Only columns that are constant after imputation are dropped, so those whose only signal is
    missingness are kept. ``arities`` holds the cardinality of each categorical column, whose codes start at 0.

    The ``shifted`` columns have more nulls than zeros and have their fill value subtracted, so nulls become zero.
    This doesn't affect the trees, and makes the vectors sparse and cheaper to store.
    """

    fills: Mapping[str, float]
    shifted: Sequence[str]
    arities: Mapping[str, int]
    rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        arities: Mapping[str, int] | None = None,
    ) -> Self:
        """Fit the layout in a single pass over the training data."""
        num_rows, summaries = _summarize(df, features)
        non_constant = {
            name: s
            for name, s in summaries.items()
            if s.low < s.high or 0 < s.gaps < num_rows
        }
        return cls(
            fills={
                name: s.low - max(s.high - s.low, abs(s.low), 1.0)
                for name, s in non_constant.items()
            },
            shifted=[name for name, s in non_constant.items() if s.gaps > s.zeros],
            arities={
                name: arity
                for name, arity in (arities or {}).items()
                if name in non_constant
            },
            rows=num_rows,
        )

    @property
    def features(self) -> list[str]:
        """Feature column names in vector order."""
        return list(self.fills)

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column to a batch or streaming DataFrame."""
        exprs = [
            (
                f"coalesce(double({quote(name)}) - {literal(fill)}, 0D)"
                if name in self.shifted
                else f"coalesce(double({quote(name)}), {literal(fill)})"
            )
            for name, fill in self.fills.items()
        ] or ["0D"]
        nominal = [
            {"idx": self.features.index(name), "num_vals": n}
            for name, n in self.arities.items()
        ]
        metadata = {
            "ml_attr": {
                "num_attrs": len(exprs),
                "attrs": {"nominal": nominal} if nominal else {},
            }
        }
        dense_df = df.select(
            "*",
            array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias(
                "_dense", metadata=metadata
            ),
        )
        return (
            VectorAssembler(inputCols=["_dense"], outputCol="features")
            .transform(dense_df)
            .drop("_dense")
        )

    def training_table(
        self, df: DataFrame, key: str, label: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Checkpoint the ``key``, ``keep``, ``label`` and ``features`` columns of the output of :meth:`with_vectors`.

        Each tree level runs a Spark job, so the partition count is kept low: count and size grow together until the
        size reaches its limit. Rows are partitioned and sorted by key, so fitted models don't depend on the input
        partitioning or the cluster size.
        """
        num_cells = self.rows * len(self.fills)
        num_partitions = max(
            1,
            math.isqrt(num_cells // _MIN_TASK_CELLS),
            math.ceil(num_cells / _MAX_TASK_CELLS),
        )
        train_df = df.selectExpr(
            *map(quote, [key, *keep]), f"double({quote(label)}) AS label", "features"
        )
        return checkpoint(
            train_df.repartition(num_partitions, quote(key)).sortWithinPartitions(
                quote(key)
            )
        )
