"""Aggregate child rows into one row of features per entity.

All statistics for a table, including segments, are computed in a single aggregation. Each has a fixed-size
buffer, so skewed keys (e.g. a client with a third of the rows) are reduced by map-side partial aggregation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from foldstack.functions.sqltext import to_aliased_columns, literals_sql, quote
from foldstack.operators.columns import (
    column_tags,
    columns_except,
    unpivot_numeric,
    tag_columns,
    get_display_names,
    deduplicate_names,
)

# Statistics ignore nulls. An empty sum is 0; var and std are sample statistics.
# Mean and std are derived from other aggregates so that Spark computes the shared ones only once.
STATISTIC_TEMPLATES = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": "try_divide(sum(double({0})), count({0}))",
    "sum": "coalesce(sum(double({0})), 0D)",
    "var": "var_samp({0})",
    "std": "sqrt(var_samp({0}))",
    "nunique": "count(DISTINCT {0})",
    "size": "count({0})",
}

Measures = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class RollupSpec:
    """Specification of the aggregations to compute per key.

    ``measures`` maps each column to its statistics; outputs are named ``<prefix>_<column>_<statistic>``.
    ``segments`` maps additional prefixes to SQL conditions; the measures are repeated over the matching rows.
    ``indicator_statistics`` are computed for every indicator column, but not per segment; the mean of an
    indicator is its category's share of the rows. ``count_rows`` adds ``<prefix>_count``.
    """

    prefix: str
    measures: Measures
    segments: Mapping[str, str] = field(default_factory=dict)
    indicator_statistics: Sequence[str] = ("mean",)
    count_rows: bool = False

    def __post_init__(self) -> None:
        unknown = set(self.indicator_statistics).union(*self.measures.values()) - set(
            STATISTIC_TEMPLATES
        )
        if unknown:
            raise ValueError(
                f"Unknown statistics {sorted(unknown)}; choose from {list(STATISTIC_TEMPLATES)}"
            )


def build_feature_name(*parts: str) -> str:
    """Join the non-empty parts of a feature name with underscores."""
    return "_".join(filter(None, parts))


def _flatten_measures(measures: Measures) -> Iterable[tuple[str, str]]:
    return (
        (column, statistic)
        for column, statistics in measures.items()
        for statistic in statistics
    )


def _statistic_sql(column: str, statistic: str, condition: str | None) -> str:
    value_sql = "1" if statistic == "size" else quote(column)
    if condition is None:
        return STATISTIC_TEMPLATES[statistic].format(value_sql)
    aggregate_sql = STATISTIC_TEMPLATES[statistic].format(
        f"if({condition}, {value_sql}, NULL)"
    )
    return f"if(bool_or({condition}), {aggregate_sql}, NULL)"


def aggregate_by_key(df: DataFrame, key: str, spec: RollupSpec) -> DataFrame:
    """Return one row of features per non-null key. All statistics of an empty segment are null, including sums."""
    indicators = {f.name: f.metadata for f in df.schema if "category" in f.metadata}
    overall_measures = {
        **spec.measures,
        **dict.fromkeys(indicators, spec.indicator_statistics),
    }
    segment_flags = {
        f"_in_{prefix}": condition for prefix, condition in spec.segments.items()
    }
    aggregations = [
        (spec.prefix, *pair, None) for pair in _flatten_measures(overall_measures)
    ]
    for prefix, flag in zip(spec.segments, segment_flags):
        aggregations += [
            (prefix, *pair, quote(flag)) for pair in _flatten_measures(spec.measures)
        ]

    feature_exprs, tags = {}, {}
    names = deduplicate_names(build_feature_name(*parts) for *parts, _ in aggregations)
    for name, (prefix, column, statistic, condition) in zip(names, aggregations):
        feature_exprs[name] = _statistic_sql(column, statistic, condition)
        if metadata := indicators.get(column):
            tags[name] = metadata | {
                "title": build_feature_name(prefix, metadata["title"], statistic)
            }
    if spec.count_rows:
        feature_exprs[build_feature_name(spec.prefix, "count")] = "count(1)"

    flagged = df.filter(f"{quote(key)} IS NOT NULL").select(
        "*", *to_aliased_columns(segment_flags)
    )
    return tag_columns(
        flagged.groupBy(quote(key)).agg(*to_aliased_columns(feature_exprs)), tags
    )


def _to_long(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    labels: Mapping[str, Iterable[str]],
    value_name: str,
) -> DataFrame:
    label_columns = to_aliased_columns(
        {
            name: f"array({literals_sql(values)})[place]"
            for name, values in labels.items()
        }
    )
    return unpivot_numeric(df, columns, [key]).select(
        quote(key), *label_columns, *to_aliased_columns({value_name: "value"})
    )


def unpivot_features(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a feature table to ``key, feature, value``, so the schema doesn't depend on the categories."""
    columns = columns_except(df, [key])
    return _to_long(
        df, key, columns, {"feature": get_display_names(df, columns)}, "value"
    )


def unpivot_category_shares(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the category shares of a feature table to ``key, column_name, level, share``."""
    categories = column_tags(df, "category")
    labels = {
        "column_name": categories.values(),
        "level": column_tags(df, "level").values(),
    }
    return _to_long(df, key, list(categories), labels, "share")
