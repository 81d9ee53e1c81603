"""DuckDB reference query for the feature matrix, used as the expected result in tests."""

from foldstack.plans.applications.sql import APPLICATION_FEATURES, CLEAN_APPLICATIONS
from foldstack.plans.histories.sql import (
    BUREAU_STATISTICS,
    CARD_STATISTICS,
    INSTALLMENT_FEATURES,
    OPEN_LOAN_FEATURES,
    POS_CASH_STATISTICS,
    PREVIOUS_STATISTICS,
)

CREDIT_FEATURE_MATRIX = f"""
SELECT * EXCLUDE (name_income_type, name_education_type, name_family_status, occupation_type, organization_type)
FROM ({CLEAN_APPLICATIONS})
JOIN ({APPLICATION_FEATURES}) USING (split, sk_id_curr)
LEFT JOIN ({BUREAU_STATISTICS}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_STATISTICS}) USING (sk_id_curr)
LEFT JOIN ({POS_CASH_STATISTICS}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({CARD_STATISTICS}) USING (sk_id_curr)
LEFT JOIN (SELECT * RENAME (amt_credit AS amt_credit_open) FROM ({OPEN_LOAN_FEATURES})) USING (sk_id_curr)
"""
