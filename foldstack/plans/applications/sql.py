"""DuckDB reference queries that give the expected results of the application jobs in tests."""

from foldstack.plans.sql import (
    NO,
    YES,
    unpivot_cells_sql,
    clean_table_sql,
    parse_boolean_sql,
)

_CATEGORIES = "name_income_type, name_education_type, name_family_status, occupation_type, organization_type"

CLEAN_APPLICATIONS = f"""
SELECT * REPLACE (
    CASE name_contract_type WHEN 'Cash loans' THEN 1 WHEN 'Revolving loans' THEN 0 END AS name_contract_type,
    ({parse_boolean_sql("code_gender")})::INT AS code_gender,
    ({parse_boolean_sql("flag_own_car")})::INT AS flag_own_car,
    ({parse_boolean_sql("flag_own_realty")})::INT AS flag_own_realty,
    ({parse_boolean_sql("emergencystate_mode")})::INT AS emergencystate_mode,
    nullif(days_employed, 365243) AS days_employed)
FROM (
    SELECT 'train' AS split, * FROM {clean_table_sql("application_train")}
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM {clean_table_sql("application_test")})
"""

APPLICATION_FEATURES = f"""
WITH listed AS (
    SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS ratings,
        list_value(*COLUMNS('^flag_document_')) AS papers,
        [flag_own_car, flag_own_realty, flag_mobil, flag_emp_phone, flag_work_phone, flag_email] AS flags
    FROM ({CLEAN_APPLICATIONS}))
SELECT split, sk_id_curr,
    amt_credit / nullif(amt_annuity, 0) AS new_credit_to_annuity_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS new_credit_to_goods_ratio,
    amt_credit / nullif(amt_income_total, 0) AS new_credit_to_income_ratio,
    amt_income_total / nullif(1 + cnt_children, 0) AS new_inc_per_chld,
    amt_annuity / nullif(1 + amt_income_total, 0) AS new_annuity_to_income_ratio,
    days_employed / nullif(days_birth, 0) AS new_employ_to_birth_ratio,
    own_car_age / nullif(days_birth, 0) AS new_car_to_birth_ratio,
    own_car_age / nullif(days_employed, 0) AS new_car_to_employ_ratio,
    days_last_phone_change / nullif(days_birth, 0) AS new_phone_to_birth_ratio,
    days_last_phone_change / nullif(days_employed, 0) AS new_phone_to_birth_ratio_employer,
    ext_source_1 * ext_source_2 * ext_source_3 AS new_sources_prod,
    list_avg(ratings) AS new_ext_sources_mean,
    coalesce(list_stddev_samp(ratings), avg(list_stddev_samp(ratings)) OVER ()) AS new_scores_std,
    CASE WHEN list_count(papers) >= 4 THEN coalesce(list_kurtosis(papers), 0) END AS new_doc_ind_kurt,
    coalesce(list_sum(flags), 0)::DOUBLE AS new_live_ind_sum,
    CASE WHEN organization_type IS NOT NULL
        THEN median(amt_income_total) OVER (PARTITION BY organization_type) END AS new_inc_by_org
FROM listed
"""

INCOME_BY_ORGANIZATION = f"""
SELECT organization_type, count(*) AS applications, count(amt_income_total) AS incomes,
    median(amt_income_total) AS median_income
FROM ({CLEAN_APPLICATIONS})
WHERE organization_type IS NOT NULL
GROUP BY organization_type
"""

APPLICATION_VOCABULARY = f"""
WITH texts AS (
    SELECT 'train' AS split, name, text FROM {unpivot_cells_sql("application_train", "sk_id_curr")}
    UNION ALL
    SELECT 'test', name, text FROM {unpivot_cells_sql("application_test", "sk_id_curr")}),
categories AS (
    SELECT DISTINCT name FROM texts WHERE name <> 'name_contract_type' AND text NOT IN {YES} AND text NOT IN {NO})
SELECT name AS column_name, coalesce(text, 'nan') AS level,
    (row_number() OVER (PARTITION BY name ORDER BY text NULLS LAST) - 1)::INT AS level_no,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
FROM (FROM texts SEMI JOIN categories USING (name) UNION ALL BY NAME FROM categories)
GROUP BY name, text
"""

_CATEGORY_VALUES = f"""
    SELECT split, sk_id_curr, name, value
    FROM ({CLEAN_APPLICATIONS}) UNPIVOT INCLUDE NULLS (value FOR name IN ({_CATEGORIES}))"""

APPLICATION_ONE_HOT = f"""
WITH chosen AS ({_CATEGORY_VALUES}),
levels AS (SELECT name, value AS level FROM chosen UNION SELECT name, NULL FROM chosen)
SELECT split, sk_id_curr,
    list((value IS NOT DISTINCT FROM level)::INT ORDER BY instr('{_CATEGORIES}', name), level NULLS LAST)
        AS indicators
FROM chosen JOIN levels USING (name)
GROUP BY split, sk_id_curr
"""

_VALUES_AND_BITS = ", ".join(
    f"max(level) FILTER (name = '{name}') AS {name}, max(bits) FILTER (name = '{name}') AS {name}_bits"
    for name in _CATEGORIES.split(", ")
)

APPLICATION_BINARY_CODES = f"""
WITH filled AS (SELECT *, coalesce(value, '__unknown__') AS level FROM ({_CATEGORY_VALUES})),
coded AS (SELECT *, dense_rank() OVER (PARTITION BY name ORDER BY level) AS code FROM filled),
spelled AS (
    SELECT *, lpad(bin(code), length(bin(max(code) OVER (PARTITION BY name)))::INT, '0') AS bits FROM coded)
SELECT split, sk_id_curr, {_VALUES_AND_BITS}
FROM spelled
GROUP BY split, sk_id_curr
"""
