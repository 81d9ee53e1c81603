"""Deterministic row shuffling, holdout splits and fold assignment.

Rows are ordered by a seeded hash of a unique key. Unlike ``rand`` and ``randomSplit``, this doesn't
depend on how the input is partitioned, so reruns and task retries produce the same result.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import quote
from foldstack.operators.columns import select_columns, with_sql_columns
from foldstack.operators.ordering import (
    BUCKET,
    get_num_buckets,
    row_index_in_group,
    with_bucket_totals,
)

DEFAULT_SEED = 42
DEFAULT_NUM_FOLDS = 5
# Rows in this fold are scored by every fold model and never used for training.
HOLDOUT_FOLD = 0


def _seeded_hash_sql(key: str, seed: int) -> str:
    return f"xxhash64({seed}L, {quote(key)})"


def _holdout_size_sql(fraction: float) -> str:
    """Return the SQL expression for ``ceil(rows_total * fraction)`` in exact integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The holdout fraction must lie between 0 and 1, not {fraction}"
        )
    ratio = Fraction(fraction).limit_denominator(10**6)
    return f"((rows_total * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"


def _validate_num_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")


def _bucket_by_hash(
    df: DataFrame, key: str, seed: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Bucket rows by the top bits of the key hash. Hashes are uniform, so buckets balance without sampling."""
    num_bits = get_num_buckets(df.sparkSession).bit_length()
    return with_bucket_totals(
        with_sql_columns(
            df, {BUCKET: f"shiftright({_seeded_hash_sql(key, seed)}, {64 - num_bits})"}
        ),
        group_by,
    )


def _with_row_no(
    bucketed: DataFrame, key: str, seed: int, group_by: Sequence[str] = ()
) -> DataFrame:
    return bucketed.withColumn(
        "row_no",
        row_index_in_group([F.expr(_seeded_hash_sql(key, seed)), quote(key)], group_by),
    )


def shuffle_rows(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_no``, a contiguous zero-based row index in seeded random order."""
    return select_columns(
        _with_row_no(_bucket_by_hash(df, key, seed), key, seed), [*df.columns, "row_no"]
    )


def stable_holdout(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate matching about ``fraction`` of all keys. A key's split doesn't depend on other rows."""
    return F.expr(
        f"shiftrightunsigned({_seeded_hash_sql(key, seed)}, 11) < {round(fraction * 2**53)}L"
    )


def exact_holdout(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate matching exactly ``ceil(fraction * n)`` of the table's rows.

    The last holdout row is looked up in the single bucket that contains it. The predicate is a plain
    comparison against that cutoff, so the table itself is never shuffled.
    """
    holdout_size = _holdout_size_sql(fraction)
    bucketed = _bucket_by_hash(select_columns(df, [key]), key, seed)
    cutoff_bucket = bucketed.filter(
        f"rows_earlier < {holdout_size} AND {holdout_size} <= rows_earlier + rows_inside"
    )
    last_holdout_row = _with_row_no(cutoff_bucket, key, seed).filter(
        f"row_no = {holdout_size} - 1"
    )
    cutoff = last_holdout_row.selectExpr(
        _seeded_hash_sql(key, seed), quote(key)
    ).first()
    if cutoff is None:
        return F.lit(False)
    key_hash = F.expr(_seeded_hash_sql(key, seed))
    return (key_hash < cutoff[0]) | (
        (key_hash == cutoff[0]) & (F.col(quote(key)) <= cutoff[1])
    )


def assign_folds(
    df: DataFrame,
    key: str,
    folds: int = DEFAULT_NUM_FOLDS,
    holdout: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``row_no`` and ``fold``, splitting one random ordering into a holdout and evenly sized folds.

    Holdout rows match :func:`exact_holdout` and get ``HOLDOUT_FOLD`` and a null ``row_no``. The remaining
    rows are numbered from 0 and split into contiguous folds numbered from 1, with the larger folds first.
    """
    _validate_num_folds(folds)
    holdout_size = _holdout_size_sql(holdout)
    shuffled = with_sql_columns(
        _with_row_no(_bucket_by_hash(df, key, seed), key, seed),
        {
            "row_no": f"if(row_no < {holdout_size}, NULL, row_no - {holdout_size})",
            "_size": f"(rows_total - {holdout_size}) div {folds}",
            "_longer": f"(rows_total - {holdout_size}) % {folds}",
        },
    )
    fold_sql = f"""CASE WHEN row_no IS NULL THEN {HOLDOUT_FOLD}
        WHEN row_no < _longer * (_size + 1) THEN 1 + row_no div (_size + 1)
        ELSE 1 + (row_no - _longer) div _size END"""
    return shuffled.selectExpr(
        *map(quote, df.columns), "row_no", f"int({fold_sql}) AS fold"
    )


def assign_stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a one-based ``fold``, assigned round-robin per class so its fold sizes differ by at most one row."""
    _validate_num_folds(folds)
    shuffled = _with_row_no(_bucket_by_hash(df, key, seed, [label]), key, seed, [label])
    return shuffled.selectExpr(
        *map(quote, df.columns), f"int(1 + row_no % {folds}) AS fold"
    )
