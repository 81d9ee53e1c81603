"""Tests for CSV parsing, delivery ingestion and saved runs. The malformed lines and unusual names are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from foldstack.functions.csv_fields import split_fields
from foldstack.plans.cars.listings import CAR_ATTRIBUTE_TYPES, read_cars
from foldstack.plans.deliveries.dictionary import describe_columns, read_dictionary_csv
from foldstack.plans.deliveries.loading import (
    application_csv_ingest,
    car_csv_ingest,
    car_csv_validation,
)
from foldstack.plans.runs.blends import saved_runs_mean_blend, saved_runs_rank_blend
from foldstack.plans.runs.catalog import save_prediction_runs
from foldstack.sources.csv_files import (
    read_csv_encoded,
    read_csv_inferred,
    read_csv_typed,
)
from foldstack.sources.deliveries import read_lines
from foldstack.sources.runs import RunName, read_run_files, format_score_digits
from foldstack.sources.storage import get_current_version_path
from foldstack.sources.tables import read_table, create_small_dataframe
from tests.support import query, read_csv_parts, collect_sorted_rows


def split(spark, lines):
    df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in df.select(split_fields("line")).collect()]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(8)
    records = [
        ["".join(rng.choices('ab", \n\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records += [['"' * 50_000, ""], ["a,b"] * 20_000]
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert split(spark, lines) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert split(spark, ['a"b', '"a"b', '"a', 'x, "a"', '"a" ,x', '"""']) == [None] * 6


def test_types_are_inferred_after_missing_tokens_are_removed(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "ID,AMT,FLAG,STATUS,VOID,CODE,date\n1,2,Y,N,,007,2031-01-05\nXNA,1.5E3,XAP,ok,NA,30,\n3,nan,M, F,,1,soon\n"
    )
    df = read_csv_inferred(spark, f"{tmp_path}/t.csv", text=["code"])
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint double boolean string double string timestamp_ntz".split()
    assert df.collect() == [
        (1, 2.0, True, "N", None, "007", datetime(2031, 1, 5)),
        (None, 1500.0, None, "ok", None, "30", None),
        (3, None, False, " F", None, "1", None),
    ]


@pytest.mark.parametrize("content", ["a,b\n1,x\n", "b,a\n1,2\n"])
def test_explicit_schema_is_enforced(spark, tmp_path, content):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_csv_typed(spark, f"{tmp_path}/t.csv", "a int, b int").collect()


def test_multiline_fields_require_line_breaks_option(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b,c\n1,"two\nlines",3\n')
    assert read_csv_inferred(
        spark, f"{tmp_path}/t.csv", line_breaks=True
    ).collect() == [(1, "two\nlines", 3)]
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_csv_inferred(spark, f"{tmp_path}/t.csv").collect()


def test_reads_cars_from_csv_with_row_numbers_as_ids(
    spark, tiny_dir, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    cars = query(tiny_dir, "SELECT * EXCLUDE (car_id) FROM cars ORDER BY car_id")
    cars.to_csv(
        tmp_path / "cars.csv",
        index=False,
        na_rep="?",
        header=[name.replace("_", "-") for name in CAR_ATTRIBUTE_TYPES],
    )
    assert collect_sorted_rows(read_cars(spark, str(tmp_path))) == collect_sorted_rows(
        read_cars(spark, tiny_dir)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a b+c%.csv": [f"line {i}" if i % 7 else "" for i in range(400)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_latin1_data_dictionary_text_is_preserved(spark, tmp_path):
    text = ' 5 £, "née" a\\b\nsecond line '
    with open(
        tmp_path / "column_dictionary.csv", "w", encoding="latin-1", newline=""
    ) as file:
        rows = [
            ["Table", "Row", "Description"],
            ["bureau.csv", "AMT_CREDIT", text],
            ["tmp", "AMT_CREDIT", ""],
        ]
        csv.writer(file, lineterminator="\n").writerows([*rows, ["", "", ""]])
    assert read_dictionary_csv(spark, str(tmp_path)).count() == 3
    assert collect_sorted_rows(describe_columns(spark, str(tmp_path))) == [
        ("AMT_CREDIT", "", None, None),
        ("AMT_CREDIT", "bureau", text, f"bureau - {text}"),
    ]


def test_car_csv_ingest_is_idempotent(spark, hostile_dir, tmp_path):
    first_load = collect_sorted_rows(car_csv_ingest(spark, hostile_dir, str(tmp_path)))
    assert (
        collect_sorted_rows(car_csv_ingest(spark, hostile_dir, str(tmp_path)))
        == first_load
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine")
    ) == collect_sorted_rows(car_csv_validation(spark, hostile_dir))


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    (input_dir := tmp_path / "csv_lines").mkdir()
    (input_dir / "applications_1.csv").write_text(
        "SK_ID_CURR,CODE_GENDER\n1,F\n2,maybe\n3\n"
    )
    application_csv_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    (input_dir / "applications_2.csv").write_text('CODE_GENDER,SK_ID_CURR\nM,4\n"M,5\n')
    (input_dir / "applications_3.csv").write_text("\n6\n")
    records = application_csv_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_rows(records.select("sk_id_curr", "code_gender")) == [
        (1, True),
        (4, False),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("applications_1.csv", 3, "type", "code_gender", "2,maybe"),
        ("applications_1.csv", 4, "field_count", None, "3"),
        ("applications_2.csv", 3, "quoting", None, '"M,5'),
        ("applications_3.csv", 2, "header", None, "6"),
    ]


def test_run_name_formatting_and_parsing():
    assert [
        format_score_digits(score) for score in (0.7912, 0.79375849, 1, 0, 1e-6)
    ] == "07912 0793758 10 00 0000001".split()
    name = RunName.parse("train_5x-a_b-oof_079_2031-03-04-09-15.csv.gz")
    assert name.submission == "submission_5x-a_b_079_2031-03-04-09-15.csv.gz"
    assert RunName.parse(name.submission) is None


def test_runs_are_saved_as_compressed_csv_and_can_be_blended(spark, tiny_dir, tmp_path):
    row_count = save_prediction_runs(spark, tiny_dir, str(tmp_path)).count()
    assert save_prediction_runs(spark, tiny_dir, str(tmp_path)).count() == row_count
    for run_dir in (tmp_path / "saved_predictions").iterdir():
        header = (
            "SK_ID_CURR,TARGET,PREDICTION"
            if run_dir.name.startswith("train_")
            else "SK_ID_CURR,TARGET"
        )
        assert read_csv_parts(run_dir)[0] == {header}
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(saved_runs_mean_blend(spark, tiny_dir))
    ]
    assert collect_sorted_rows(saved_runs_mean_blend(spark, str(tmp_path))) == expected


def test_reads_single_file_runs_from_external_tools(spark, tmp_path):
    (tmp_path / "train_x.csv.gz").write_bytes(
        gzip.compress(b"SK_ID_CURR,TARGET,PREDICTION\n1,0,0.25\n")
    )
    (tmp_path / "submission_[x].csv").write_text("SK_ID_CURR,TARGET\n2,0.5\n")
    (tmp_path / "notes.txt").write_text("not a run")
    expected = [
        ("submission_[x].csv", 2, 0.5, None, None),
        ("train_x.csv.gz", 1, 0.0, 0.25, None),
    ]
    assert collect_sorted_rows(read_run_files(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(read_run_files(spark, str(tmp_path), containing="train"))
        == expected[1:]
    )


def test_new_blend_replaces_previous_version(spark, tiny_dir, small_dir, tmp_path):
    saved_runs_rank_blend(spark, small_dir, str(tmp_path))
    blend = collect_sorted_rows(
        saved_runs_rank_blend(spark, tiny_dir, str(tmp_path)).select(
            "sk_id_curr", "target"
        )
    )
    headers, records = read_csv_parts(
        get_current_version_path(spark, f"{tmp_path}/rank_blend")
    )
    assert headers == {"SK_ID_CURR,TARGET"}
    assert sorted(tuple(map(float, record.split(","))) for record in records) == blend


def test_preserves_nul_characters_next_to_quotes_and_newlines(spark, tmp_path):
    # Synthetic fields with a NUL in positions where the parser could treat it as an escape character.
    fields = ['a\0"b', '"\0', "c\0\nd", "é\0\0,", "\0"]
    quoted = "".join('"' + field.replace('"', '""') + '",x\n' for field in fields)
    (tmp_path / "notes.csv").write_bytes(f"note,end\n{quoted}".encode("latin-1"))
    assert [
        row.note
        for row in read_csv_encoded(
            spark, f"{tmp_path}/notes.csv", "ISO-8859-1"
        ).collect()
    ] == fields
