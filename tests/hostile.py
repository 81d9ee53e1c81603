"""Fuzzed and truncated copies of the sample tables. All edge-case values, names and lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The non-nullable columns of each table, which are excluded from random value replacement.
PROTECTED_COLUMNS = {
    "application_train": ["sk_id_curr", "target"],
    "application_test": ["sk_id_curr"],
    "bureau": ["sk_id_bureau"],
    "bureau_balance": [],
    "previous_application": ["sk_id_prev"],
    "installments_payments": [],
    "pos_cash_balance": [],
    "credit_card_balance": [],
    "saved_predictions": ["file_name", "sk_id_curr"],
    "cars": ["car_id"],
    "csv_lines": ["file_name", "line_no", "line_text"],
    "column_dictionary": [],
}

EDGE_CASE_STRINGS = [
    "",
    "?",
    "NA",
    "nan",
    "N",
    "Ab",
    "AB",
    "ab ",
    "a.b",
    "a`b",
    "it's",
    "a\\b",
    "${env:HOME}",
    "İ",
    "i",
]
EDGE_CASE_STRINGS += [
    "\U0001f697",
    "～",
    "two\nlines",
    "cr\r\nlf",
    "__unknown__",
    "x_mean",
    "x",
]
EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 365243.0],
    pa.int64(): [None, 0, -1, 365243],
    pa.string(): [None, *EDGE_CASE_STRINGS],
}
EDGE_CASE_CSV_FIELDS = [
    "",
    "?",
    '""',
    '"?"',
    '"7"',
    '"a,b"',
    '"a""b"',
    'a"b',
    '"a"b',
    '"',
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
]
EDGE_CASE_CSV_FIELDS += [
    "-0",
    "007",
    "1.50",
    "9223372036854775807",
    "9223372036854775808",
    "NaN",
    "٣",
    "1\n",
    "y",
    "Y",
]
EDGE_CASE_CSV_FIELDS += [
    "2031-02-30",
    "2031-1-5",
    "2031-01-05 24:00:00",
    "2031-01-05T10:00:00",
    "0000-01-01",
    "2032-02-29",
]
EDGE_CASE_RUN_NAMES = [
    "train_5x-a_b c+d%41-oof_05_2031-02-30-10-00.csv.gz",
    "submission_5x-a_b c+d%41_05_2031-02-30-10-00.csv.gz",
    "train_2x-../up/*{1}:[é]-oof_1_2031-01-01-00-00.csv.gz",
    "train_2x-twin-oof_01_noon.csv.gz",
    "train_2x-twin-oof_02_noon.csv.gz",
    "submission_2x-twin_02_noon.csv.gz",
    "copy of train_5x.csv",
    "TRAIN_5X-loud-oof_05_2031-01-01-00-00.csv.gz",
]


def _corrupt_csv_lines(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        if row["line_no"] > 1 and row["line_text"] and rng.random() < 0.6:
            fields = row["line_text"].split(",")
            fields[rng.choice([0, -1, rng.randrange(len(fields))])] = rng.choice(
                EDGE_CASE_CSV_FIELDS
            )
            row["line_text"] = ",".join(fields)
    edge_case_files = {
        "applications_headless.csv": [None, "1,2"],
        "applications_broken.csv": ['SK_ID_CURR,"date', "1,2031-01-01"],
        "applications_bare.csv": ["SK_ID_CURR,date"],
        "applications_twice.csv": [
            '"SK_ID_CURR",SK_ID_CURR,,extra',
            "1,x,,Y",
            "x,1,NA,N",
            "2,2,2",
        ],
        "applications_dates.csv": ["date", *EDGE_CASE_CSV_FIELDS],
        "applications_numbers.csv": [
            "CNT_CHILDREN,AMT_CREDIT",
            *(f"{field},1" for field in EDGE_CASE_CSV_FIELDS),
        ],
        "carsX.csv": ["header", "not a car file"],
    }
    for name, lines in edge_case_files.items():
        rows += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=1)
        ]


def _corrupt_table(
    table_name: str, table: pa.Table, hot_key: int, rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        for field in table.schema:
            if field.name not in PROTECTED_COLUMNS[table_name] and rng.random() < 0.06:
                row[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])
        if (
            "sk_id_curr" in row
            and "sk_id_curr" not in PROTECTED_COLUMNS[table_name]
            and rng.random() < 1 / 3
        ):
            row["sk_id_curr"] = hot_key
    if table_name == "application_train":
        rows[-1]["target"] = 2
    elif table_name == "application_test":
        rows[0]["sk_id_curr"] = hot_key
    elif table_name == "saved_predictions":
        prediction_rows = [row for row in rows if "train_5x-amber" in row["file_name"]]
        rows += [
            row | {"file_name": file_name}
            for file_name in EDGE_CASE_RUN_NAMES
            for row in prediction_rows
        ]
    elif table_name == "csv_lines":
        rows = list({(row["file_name"], row["line_no"]): row for row in rows}.values())
        _corrupt_csv_lines(rows, rng)
    if not PROTECTED_COLUMNS[table_name] or table_name == "csv_lines":
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def write_fuzzed_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy each table to three files, injecting nulls, infinities, edge-case strings, duplicates and key skew."""
    rng = random.Random(seed)
    hot_key = pq.read_table(f"{source_dir}/application_train.parquet")["sk_id_curr"][
        0
    ].as_py()
    for name in PROTECTED_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = _corrupt_table(name, table, hot_key, rng)
        (output_dir / f"{name}.parquet").mkdir()
        for part_index in range(3):
            part_table = pa.Table.from_pylist(rows[part_index::3], table.schema)
            pq.write_table(
                part_table,
                output_dir / f"{name}.parquet" / f"part-{part_index}.parquet",
            )
    return str(output_dir)


def write_truncated_tables(source_dir: str, output_dir: Path, num_rows: int = 0) -> str:
    """Copy each table's schema and first ``num_rows`` rows (none by default)."""
    for name in PROTECTED_COLUMNS:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, num_rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
