"""Tests for the credit history jobs on a small synthetic dataset with hand-computed expected values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldstack.plans.histories import audit, previous
from tests.support import collect_sorted_rows

DAYS_SENTINEL = 365243

# Table name -> (populated columns, rows). All other columns are null.
TABLES = {
    "application_train": ("sk_id_curr target", [(1, 0), (2, 1)]),
    "application_test": ("sk_id_curr", [(2,), (3,)]),
    "bureau": (
        "sk_id_bureau sk_id_curr credit_active days_credit amt_credit_sum",
        [
            (70, 1, "Active", -10, 100),
            (71, 1, "Closed", -30, None),
            (72, 1, "Active", -50, 500),
            (73, 2, "Sold", -5, 9),
        ],
    ),
    "bureau_balance": (
        "sk_id_bureau months_balance status",
        [
            (70, -1, "ok"),
            (70, -2, "ok"),
            (70, -3, "ok"),
            (70, -4, "30"),
            (71, -9, "30"),
            (79, -1, "ok"),
        ],
    ),
    "previous_application": (
        "sk_id_prev sk_id_curr name_contract_type name_contract_status amt_application amt_credit cnt_payment "
        "days_termination",
        [
            (10, 1, "Cash loans", "Approved", 100, 200, 4, DAYS_SENTINEL),
            (11, 1, "Store loans", "Approved", 300, 400, 10, None),
            (12, 1, "Cash loans", "Refused", 800, 0, None, None),
            (13, 1, "Cash loans", "Canceled", 9_999, 9_999, 99, None),
            (14, 2, "Revolving loans", "Approved", 50, 50, 0, DAYS_SENTINEL),
            (15, 2, "Cash loans", "Approved", 60, 60, 2, -7),
            (16, 3, "Cash loans", "Approved", 70, 70, 3, DAYS_SENTINEL),
            (17, 9, "Cash loans", "Approved", 80, 80, 3, DAYS_SENTINEL),
        ],
    ),
    "installments_payments": (
        "sk_id_prev sk_id_curr num_instalment_number days_instalment days_entry_payment amt_instalment amt_payment",
        [
            (10, 1, 1, -60, -63, 50, 50),
            (10, 1, 2, -30, -25, 50, 30),
            (11, 1, 1, -20, -19, 40, 40),
            (15, 2, 1, -40, -40, 30, 30),
        ],
    ),
    "pos_cash_balance": ("sk_id_curr", []),
    "credit_card_balance": ("sk_id_curr", []),
}


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("by_hand")
    for name, (columns, rows) in TABLES.items():
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        records = [dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_features(df, expected):
    actual = {(row.sk_id_curr, row.feature): row.value for row in df.collect()}
    assert {key: actual[key] for key in expected} == pytest.approx(expected)


def test_previous_features(spark, data_dir):
    features = previous.previous_features(spark, data_dir)
    assert collect_sorted_rows(features.select("sk_id_curr").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    expected = {
        (1, "prev_amt_application_max"): 800,
        (1, "prev_amt_application_mean"): 400,
        (1, "prev_app_credit_perc_mean"): (0.5 + 0.75) / 2,
        (1, "prev_name_contract_status_Refused_mean"): 1 / 3,
        (1, "approved_amt_credit_mean"): 300,
        (1, "approved_cnt_payment_sum"): 14,
        (1, "refused_cnt_payment_sum"): 0,
        (1, "refused_app_credit_perc_max"): None,
        (2, "refused_cnt_payment_sum"): None,
    }
    assert_features(features, expected)


def test_known_clients(spark, data_dir):
    clients = audit.known_clients(spark, data_dir).select(
        "sk_id_curr", "in_train", "in_test"
    )
    assert collect_sorted_rows(clients) == [
        (1, True, False),
        (2, True, True),
        (3, False, True),
    ]


def test_credit_table_summary(spark, data_dir):
    summary = {
        row.table_name: row
        for row in audit.credit_table_summary(spark, data_dir).collect()
    }
    assert {name: row.row_count for name, row in summary.items()} == {
        name: len(t[1]) for name, t in TABLES.items()
    }
    assert (
        summary["bureau_balance"].missing_cells,
        summary["installments_payments"].missing_cells,
    ) == (0, 4)
