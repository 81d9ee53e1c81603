"""DuckDB reference queries for the credit history jobs, used as expected results in tests."""

from foldstack.plans.sql import APPLICANT_KEYS, clean_table_sql, parse_boolean_sql

_AGGREGATES = {
    "max": "max({})::DOUBLE",
    "min": "min({})::DOUBLE",
    "mean": "avg({})",
    "sum": "coalesce(sum({}), 0)::DOUBLE",
    "var": "var_samp({})",
    "std": "stddev_samp({})",
}


def _statistics_sql(prefix: str, columns: str, statistics: str) -> str:
    return ", ".join(
        f"{_AGGREGATES[statistic].format(column)} AS {prefix}_{column}_{statistic}"
        for column in columns.split()
        for statistic in statistics.split()
    )


def _unpivot_sql(features: str) -> str:
    return f"""
    SELECT sk_id_curr, feature, value::DOUBLE AS value
    FROM ({features}) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))"""


def _one_hot_sql(table: str, key: str, columns: str) -> str:
    """Build a subquery that one-hot encodes rows with a non-null key in long format, with ``hit`` as the indicator."""
    return f"""(
    WITH chosen AS (
        SELECT {key}, column_name, coalesce(value, 'nan') AS value
        FROM {table} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))),
    levels AS (SELECT column_name, value AS level FROM chosen UNION SELECT column_name, 'nan' FROM chosen)
    SELECT {key}, column_name, level, (value = level)::DOUBLE AS hit
    FROM chosen JOIN levels USING (column_name)
    WHERE {key} IS NOT NULL)"""


CLEAN_PREVIOUS_APPLICATIONS = f"""
SELECT * REPLACE (
    {parse_boolean_sql("flag_last_appl_per_contract")} AS flag_last_appl_per_contract,
    nullif(days_first_drawing, 365243) AS days_first_drawing,
    nullif(days_first_due, 365243) AS days_first_due,
    nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
    nullif(days_last_due, 365243) AS days_last_due,
    nullif(days_termination, 365243) AS days_termination)
FROM {clean_table_sql("previous_application")}
WHERE name_contract_status IS DISTINCT FROM 'Canceled' AND sk_id_curr IN {APPLICANT_KEYS}
"""

PREVIOUS_STATUS_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY applications DESC, status)::INT AS place
FROM (
    SELECT coalesce(name_contract_status, 'nan') AS status, count(*) AS applications,
        count(DISTINCT sk_id_curr) AS client_count
    FROM ({CLEAN_PREVIOUS_APPLICATIONS})
    GROUP BY ALL)
"""

_PREVIOUS_CATEGORIES = """name_contract_type, name_contract_status, weekday_appr_process_start,
    name_cash_loan_purpose, code_reject_reason, name_client_type, channel_type, name_yield_group"""

PREVIOUS_CATEGORY_SHARES = f"""
SELECT sk_id_curr, column_name, level, avg(hit) AS share
FROM {_one_hot_sql(f"({CLEAN_PREVIOUS_APPLICATIONS})", "sk_id_curr", _PREVIOUS_CATEGORIES)}
GROUP BY ALL
"""


def _previous_statistics_sql(prefix: str, condition: str) -> str:
    measure_columns = """amt_annuity amt_application amt_credit app_credit_perc amt_down_payment amt_goods_price
        hour_appr_process_start rate_down_payment days_decision"""
    return f"""(
    SELECT sk_id_curr, {_statistics_sql(prefix, measure_columns, "max mean")}, {_statistics_sql(prefix, "cnt_payment", "mean sum")}
    FROM (SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_perc FROM earlier)
    WHERE {condition}
    GROUP BY sk_id_curr)"""


PREVIOUS_STATISTICS = f"""
WITH earlier AS ({CLEAN_PREVIOUS_APPLICATIONS})
FROM {_previous_statistics_sql("prev", "true")}
LEFT JOIN {_previous_statistics_sql("approved", "name_contract_status = 'Approved'")} USING (sk_id_curr)
LEFT JOIN {_previous_statistics_sql("refused", "name_contract_status = 'Refused'")} USING (sk_id_curr)
"""

PREVIOUS_FEATURES = f"""
{_unpivot_sql(PREVIOUS_STATISTICS)}
UNION ALL
SELECT sk_id_curr, concat_ws('_', 'prev', column_name, level, 'mean'), share FROM ({PREVIOUS_CATEGORY_SHARES})
"""

BUREAU_CREDIT_MONTHS = """
SELECT sk_id_bureau, sk_id_curr, months_balance_min, months_balance_max, months_balance_size
FROM bureau
LEFT JOIN (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
        count(*) AS months_balance_size
    FROM bureau_balance
    GROUP BY sk_id_bureau) USING (sk_id_bureau)
"""

BUREAU_CATEGORY_SHARES = f"""
WITH per_credit AS (
    SELECT sk_id_bureau, level, avg(hit) AS share
    FROM {_one_hot_sql(clean_table_sql("bureau_balance"), "sk_id_bureau", "status")}
    GROUP BY ALL),
statuses AS (SELECT coalesce(status, 'nan') AS level FROM {clean_table_sql("bureau_balance")} UNION SELECT 'nan')
SELECT sk_id_curr, column_name, level, avg(hit) AS share
FROM {_one_hot_sql(clean_table_sql("bureau"), "sk_id_curr", "credit_active, credit_currency, credit_type")}
GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'status', level, avg(share)
FROM (SELECT sk_id_curr, sk_id_bureau, unnest((SELECT list(level) FROM statuses)) AS level FROM bureau)
LEFT JOIN per_credit USING (sk_id_bureau, level)
WHERE sk_id_curr IS NOT NULL
GROUP BY ALL
"""


def _bureau_statistics_sql(prefix: str, condition: str) -> str:
    mean_columns = "days_credit_enddate days_credit_update credit_day_overdue amt_credit_max_overdue"
    return f"""(
    SELECT sk_id_curr,
        {_statistics_sql(prefix, "days_credit", "mean var")},
        {_statistics_sql(prefix, mean_columns, "mean")},
        {_statistics_sql(prefix, "amt_credit_sum amt_credit_sum_debt", "mean sum")},
        {_statistics_sql(prefix, "amt_credit_sum_overdue", "mean")},
        {_statistics_sql(prefix, "amt_credit_sum_limit", "mean sum")},
        {_statistics_sql(prefix, "amt_annuity", "max mean")},
        {_statistics_sql(prefix, "cnt_credit_prolong", "sum")},
        {_statistics_sql(prefix, "months_balance_min", "min")},
        {_statistics_sql(prefix, "months_balance_max", "max")},
        {_statistics_sql(prefix, "months_balance_size", "mean sum")}
    FROM credits
    WHERE sk_id_curr IS NOT NULL AND {condition}
    GROUP BY sk_id_curr)"""


BUREAU_STATISTICS = f"""
WITH credits AS (
    FROM {clean_table_sql("bureau")}
    JOIN (SELECT * EXCLUDE (sk_id_curr) FROM ({BUREAU_CREDIT_MONTHS})) USING (sk_id_bureau))
FROM {_bureau_statistics_sql("buro", "true")}
LEFT JOIN {_bureau_statistics_sql("active", "credit_active = 'Active'")} USING (sk_id_curr)
LEFT JOIN {_bureau_statistics_sql("closed", "credit_active = 'Closed'")} USING (sk_id_curr)
"""

BUREAU_FEATURES = f"""
{_unpivot_sql(BUREAU_STATISTICS)}
UNION ALL
SELECT sk_id_curr, concat_ws('_', 'buro', column_name, level, if(column_name = 'status', 'mean_mean', 'mean')), share
FROM ({BUREAU_CATEGORY_SHARES})
"""

POS_CASH_STATISTICS = f"""
SELECT sk_id_curr, {_statistics_sql("pos", "months_balance sk_dpd sk_dpd_def diff_ctn_installment", "max mean")},
    count(*) AS pos_months_balance_size, count(*) AS pos_count
FROM (SELECT *, cnt_instalment_future - cnt_instalment AS diff_ctn_installment FROM {clean_table_sql("pos_cash_balance")})
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

POS_CASH_FEATURES = f"""
{_unpivot_sql(POS_CASH_STATISTICS)}
UNION ALL
SELECT sk_id_curr, concat_ws('_', 'pos', column_name, level, 'mean'), avg(hit)
FROM {_one_hot_sql(clean_table_sql("pos_cash_balance"), "sk_id_curr", "name_contract_status")}
GROUP BY ALL
"""

_CARD_MEASURES = "months_balance amt_balance amt_credit_limit amt_drawings amt_repaid cnt_drawings sk_dpd"

CARD_STATISTICS = f"""
SELECT sk_id_curr, {_statistics_sql("cc", _CARD_MEASURES, "max mean sum var")}, count(*) AS cc_count
FROM {clean_table_sql("credit_card_balance")}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

CARD_FEATURES = f"""
{_unpivot_sql(CARD_STATISTICS)}
UNION ALL
SELECT sk_id_curr, concat_ws('_', 'cc', column_name, level, statistic), value
FROM (
    SELECT sk_id_curr, column_name, level, max(hit) AS max, avg(hit) AS mean, sum(hit) AS sum, var_samp(hit) AS var
    FROM {_one_hot_sql(clean_table_sql("credit_card_balance"), "sk_id_curr", "name_contract_status")}
    GROUP BY ALL) UNPIVOT INCLUDE NULLS (value FOR statistic IN (max, mean, sum, var))
"""

CLEAN_INSTALLMENTS = f"""
SELECT *, amt_payment / nullif(amt_instalment, 0) AS payment_perc, amt_instalment - amt_payment AS payment_diff,
    if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
    if(days_instalment > days_entry_payment, days_instalment - days_entry_payment, 0) AS dbd
FROM {clean_table_sql("installments_payments")}
WHERE sk_id_curr IN {APPLICANT_KEYS}
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    {_statistics_sql("instal", "dpd dbd amt_instalment amt_payment", "max mean sum min std")},
    {_statistics_sql("instal", "payment_perc payment_diff", "max mean var min std")},
    {_statistics_sql("instal", "days_entry_payment", "max mean sum std")},
    count(*) AS instal_count
FROM ({CLEAN_INSTALLMENTS})
GROUP BY sk_id_curr
"""

INSTALLMENTS_SORTED_HEAD = f"""
SELECT row_number() OVER (ORDER BY amt_payment DESC, sk_id_prev, sk_id_curr, num_instalment_version,
    num_instalment_number, days_instalment, days_entry_payment, amt_instalment)::INT AS place, *
FROM {clean_table_sql("installments_payments")}
QUALIFY place <= 40
"""

LOAN_PAYMENT_TOTALS = f"""
SELECT sk_id_prev, amt_instalment_sum, amt_payment_sum, sk_id_curr, amt_credit, days_termination
FROM (
    SELECT sk_id_prev, coalesce(sum(amt_instalment), 0) AS amt_instalment_sum,
        coalesce(sum(amt_payment), 0) AS amt_payment_sum
    FROM ({CLEAN_INSTALLMENTS})
    WHERE sk_id_prev IS NOT NULL
    GROUP BY sk_id_prev)
LEFT JOIN ({CLEAN_PREVIOUS_APPLICATIONS}) USING (sk_id_prev)
"""

LOAN_TERMINATION_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY count DESC, days_termination) AS place
FROM (
    SELECT coalesce(days_termination, 0) AS days_termination, count(*) AS count
    FROM ({LOAN_PAYMENT_TOTALS})
    GROUP BY 1)
"""

RUNNING_LOANS = f"""
SELECT sk_id_prev, sk_id_curr, name_contract_type, COLUMNS('^amt_'), cnt_payment, days_decision,
    days_first_drawing, days_first_due, days_last_due_1st_version, days_last_due
FROM ({CLEAN_PREVIOUS_APPLICATIONS})
WHERE name_contract_status = 'Approved' AND days_termination IS NULL
    AND name_contract_type IS DISTINCT FROM 'Revolving loans'
"""

OPEN_LOAN_PROGRESS = f"""
WITH per_loan AS (
    SELECT sk_id_prev, {_statistics_sql("instal_prev", "dpd dbd payment_perc payment_diff", "max mean sum min std")},
        {_statistics_sql("instal_prev", "amt_instalment amt_payment", "sum")},
        {_statistics_sql("instal_prev", "num_instalment_number", "max")}
    FROM ({CLEAN_INSTALLMENTS})
    GROUP BY sk_id_prev)
SELECT sk_id_prev, sk_id_curr, per_loan.* EXCLUDE (sk_id_prev), amt_credit, cnt_payment,
    instal_prev_amt_payment_sum - amt_credit AS diff_due_prev,
    instal_prev_amt_payment_sum / nullif(amt_credit, 0) AS ratio_due_prev,
    instal_prev_num_instalment_number_max / nullif(cnt_payment, 0) AS ratio_num_inst,
    cnt_payment - instal_prev_num_instalment_number_max AS diff_num_inst
FROM per_loan JOIN ({RUNNING_LOANS}) USING (sk_id_prev)
"""

OPEN_LOAN_FEATURES = f"""
SELECT sk_id_curr, avg(COLUMNS(* EXCLUDE (sk_id_prev, sk_id_curr))) FROM ({OPEN_LOAN_PROGRESS}) GROUP BY sk_id_curr
"""

_LOAN_TABLES = (
    "previous_application installments_payments pos_cash_balance credit_card_balance"
)
_KEYS = [
    (
        "sk_id_curr",
        APPLICANT_KEYS,
        f"application_train application_test bureau {_LOAN_TABLES}",
    ),
    ("sk_id_prev", "(SELECT sk_id_prev FROM previous_application)", _LOAN_TABLES),
    ("sk_id_bureau", "(SELECT sk_id_bureau FROM bureau)", "bureau bureau_balance"),
]

CREDIT_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
        count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
        coalesce(max(sharing), 0) AS max_rows_per_key,
        count(key) FILTER (NOT matched) AS unmatched_rows,
        count(DISTINCT key) FILTER (NOT matched) AS unmatched_keys
    FROM (
        SELECT {key} AS key, count({key}) OVER (PARTITION BY {key}) AS sharing, {key} IN {parent_keys_sql} AS matched
        FROM {table})"""
    for key, parent_keys_sql, tables in _KEYS
    for table in tables.split()
)

CREDIT_TABLE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT table_name, (SELECT count(*) FROM {table}) AS row_count, count(*)::INT AS column_count,
        (count(*) FILTER (data_type <> 'VARCHAR'))::INT AS numeric_columns,
        (count(*) FILTER (data_type = 'VARCHAR'))::INT AS text_columns,
        (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM {clean_table_sql(table)}))::BIGINT
            AS missing_cells
    FROM information_schema.columns
    WHERE table_name = '{table}'
    GROUP BY table_name"""
    for table in f"application_train application_test bureau bureau_balance {_LOAN_TABLES}".split()
)

KNOWN_CLIENTS = f"""
SELECT sk_id_curr, sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS in_train,
    sk_id_curr IN (SELECT sk_id_curr FROM application_test) AS in_test
FROM {APPLICANT_KEYS}
"""
