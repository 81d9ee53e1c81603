"""Cleaning and feature engineering for clients' previous applications with this lender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.arithmetic import ratio
from foldstack.functions.sqltext import to_aliased_columns, inline_rows
from foldstack.functions.values import (
    MISSING_TOKENS,
    parse_boolean_token,
    null_safe_not_equal,
)
from foldstack.operators.cleaning import fill_missing, nullify_missing
from foldstack.operators.columns import text_columns
from foldstack.operators.encoding import MISSING_LEVEL, Vocabulary, one_hot
from foldstack.operators.joins import filter_by_keys
from foldstack.operators.profile import value_counts
from foldstack.operators.rollup import (
    RollupSpec,
    unpivot_features,
    aggregate_by_key,
    unpivot_category_shares,
)
from foldstack.plans.credit_tables import (
    CLIENT,
    DAYS_SENTINEL,
    read_tables_with_client_keys,
)
from foldstack.sources.storage import resolve_output_dir, write_table

STATUS = "name_contract_status"

# Day-offset columns that use the "not applicable" sentinel.
SENTINEL_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Per-client aggregations over all previous applications and over the approved and refused segments.
PREVIOUS_CLIENT_ROLLUP = RollupSpec(
    prefix="prev",
    measures={
        "amt_annuity": ("max", "mean"),
        "amt_application": ("max", "mean"),
        "amt_credit": ("max", "mean"),
        "app_credit_perc": ("max", "mean"),
        "amt_down_payment": ("max", "mean"),
        "amt_goods_price": ("max", "mean"),
        "hour_appr_process_start": ("max", "mean"),
        "rate_down_payment": ("max", "mean"),
        "days_decision": ("max", "mean"),
        "cnt_payment": ("mean", "sum"),
    },
    segments={"approved": f"{STATUS} = 'Approved'", "refused": f"{STATUS} = 'Refused'"},
)


def clean_previous(
    previous_df: DataFrame, clients_df: DataFrame | None = None
) -> DataFrame:
    """Return the given clients' uncancelled applications, with missing-value tokens and day sentinels set to null."""
    uncancelled_df = previous_df.filter(null_safe_not_equal(STATUS, "Canceled"))
    typed_df = uncancelled_df.withColumn(
        "flag_last_appl_per_contract",
        parse_boolean_token("flag_last_appl_per_contract"),
    )
    return filter_by_keys(
        nullify_missing(
            typed_df, MISSING_TOKENS, dict.fromkeys(SENTINEL_DAY_COLUMNS, DAYS_SENTINEL)
        ),
        clients_df,
        CLIENT,
    )


def filter_report(previous_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Count the rows before and after each of the two filters in :func:`clean_previous`."""
    client_counts_df = previous_df.groupBy(CLIENT).agg(
        F.count("*").alias("received"),
        F.count_if(null_safe_not_equal(STATUS, "Canceled")).alias("standing"),
    )
    flagged_df = client_counts_df.join(
        clients_df.distinct().withColumn("known", F.lit(True)), CLIENT, "left"
    )
    count_exprs = {
        "received": "received",
        "standing": "standing",
        "kept": "if(known, standing, 0)",
    }
    steps = [
        {
            "step": "'not_cancelled'",
            "rows_before": "received",
            "rows_after": "standing",
        },
        {"step": "'known_client'", "rows_before": "standing", "rows_after": "kept"},
    ]
    agg_exprs = to_aliased_columns(
        {name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()}
    )
    return flagged_df.agg(*agg_exprs).select(inline_rows(steps))


def build_previous_features(
    previous_df: DataFrame,
    clients_df: DataFrame | None = None,
    include_shares: bool = True,
) -> DataFrame:
    """Aggregate requested and offered loan terms into one row per client, optionally with category shares."""
    applications_df = clean_previous(previous_df).withColumn(
        "app_credit_perc", ratio("amt_application", "amt_credit")
    )
    if include_shares:
        vocabulary = Vocabulary.fit(
            filter_by_keys(applications_df, clients_df, CLIENT),
            text_columns(applications_df),
        )
        applications_df = one_hot(applications_df, vocabulary, keep_source=True)
    return filter_by_keys(
        aggregate_by_key(applications_df, CLIENT, PREVIOUS_CLIENT_ROLLUP),
        clients_df,
        CLIENT,
    )


def clean_previous_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return known clients' uncancelled applications and write the row counts per filter to ``filter_report``."""
    previous_df, clients_df = read_tables_with_client_keys(
        spark, data_dir, "previous_application"
    )
    write_table(
        filter_report(previous_df, clients_df),
        f"{resolve_output_dir(spark, output_dir, 'previous')}/filter_report",
    )
    return clean_previous(previous_df, clients_df)


def previous_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned previous applications and distinct clients by status, ranked by descending frequency."""
    cleaned_df = clean_previous(
        *read_tables_with_client_keys(spark, data_dir, "previous_application")
    )
    client_count = F.count_distinct(CLIENT).alias("client_count")
    counts_df = value_counts(
        fill_missing(cleaned_df, {STATUS: MISSING_LEVEL}), STATUS, client_count
    )
    return counts_df.selectExpr(
        f"{STATUS} AS status",
        "count AS applications",
        "client_count",
        "int(place) AS place",
    )


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's previous application features (overall, approved and refused) in long format."""
    return unpivot_features(
        build_previous_features(
            *read_tables_with_client_keys(spark, data_dir, "previous_application")
        ),
        CLIENT,
    )


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each client's previous applications for every level of each categorical column."""
    return unpivot_category_shares(
        build_previous_features(
            *read_tables_with_client_keys(spark, data_dir, "previous_application")
        ),
        CLIENT,
    )
