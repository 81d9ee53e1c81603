"""Union and join helpers for combining DataFrames, filtering by key and joining features."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.operators.columns import tag_columns
from foldstack.sources.storage import checkpoint

# Maximum JSON-serialized size, in bytes, of a DataFrame that can be broadcast or processed in one task.
SMALL_BYTES = 256 * 2**20


def checkpoint_and_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and return the result and whether it fits within ``SMALL_BYTES``."""
    checkpointed_df = checkpoint(df)
    size_bytes = checkpointed_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return checkpointed_df, size_bytes <= SMALL_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a join hint based on its size.

    A small DataFrame is broadcast, which avoids shuffling the other side. Otherwise a sort-merge join is
    used, and adaptive query execution (AQE) splits its skewed partitions.
    """
    checkpointed_df, is_small = checkpoint_and_size(df)
    return F.broadcast(checkpointed_df) if is_small else checkpointed_df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, adding a leading ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def split_tagged(
    df: DataFrame, tag_column: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Split the output of :func:`union_tagged` into one DataFrame per source, all with the same schema."""
    return {
        name: df.filter(F.col(tag_column) == name).drop(tag_column) for name in names
    }


def union_keys(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Union the key column of several DataFrames, for use with :func:`filter_by_keys`.

    Duplicates are kept. A semi join ignores them, and deduplicating first would prevent AQE from
    splitting that join's skewed partitions.
    """
    return union_all(df.select(key) for df in dfs)


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None, key: str) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, without fan-out; keep all rows if ``keys_df`` is ``None``.

    If you also aggregate by this key, aggregate first: far fewer rows are shuffled and there is no skew.
    """
    if keys_df is None:
        return df
    return df.join(
        keys_df.selectExpr(f"{quote(key)} AS _key"),
        F.expr(f"{quote(key)} = _key"),
        "semi",
    )


def _pack_columns(
    df: DataFrame, key: str, prefix: str
) -> tuple[DataFrame, dict[str, str]]:
    """Pack non-key columns into one array per data type; also return the SQL that unpacks each column."""
    columns_by_type = defaultdict(list)
    unpack_exprs = {}
    for name, dtype in df.dtypes:
        if name != key:
            columns_by_type[dtype].append(quote(name))
            unpack_exprs[name] = (
                f"{prefix}_{list(columns_by_type).index(dtype)}[{len(columns_by_type[dtype]) - 1}]"
            )
    array_exprs = (
        f"array({', '.join(names)}) AS {prefix}_{i}"
        for i, names in enumerate(columns_by_type.values())
    )
    return df.selectExpr(quote(key), *array_exprs), unpack_exprs


def join_features(
    base_df: DataFrame, feature_blocks: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Left-join feature blocks that have one row per key. Unmatched keys get nulls, even in count columns.

    Conflicting column names are suffixed with the block name. Blocks grow with the base table, so none is
    broadcast; all joins share the same partitioning. Each join copies every column it outputs, so columns
    are packed into arrays for the joins and unpacked once at the end.
    """
    joined_df, unpack_exprs = _pack_columns(base_df, key, "_base")
    output_exprs = {
        name: unpack_exprs.get(name, quote(key)) for name in base_df.columns
    }
    tags = {field.name: field.metadata for field in base_df.schema if field.metadata}
    for index, (suffix, block_df) in enumerate(feature_blocks.items()):
        packed_df, unpack_exprs = _pack_columns(block_df, key, f"_block_{index}")
        joined_df = joined_df.join(packed_df.hint("merge"), key, "left")
        used_names = {name.lower() for name in output_exprs}
        for name, expr in unpack_exprs.items():
            output_name = f"{name}_{suffix}" if name.lower() in used_names else name
            if output_name in output_exprs:
                raise ValueError(
                    f"Block {suffix!r} would repeat the column {output_name!r}"
                )
            output_exprs[output_name], tags[output_name] = (
                expr,
                block_df.schema[name].metadata,
            )
    return tag_columns(joined_df.select(*to_aliased_columns(output_exprs)), tags)
