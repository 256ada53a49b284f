"""Test CSV ingestion against a character-by-character reference parser."""

import gzip
import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.operators.frames import create_local_df
from lossbook.operators.quality import KeyViolationError
from lossbook.plans import loading
from lossbook.queries import loads
from lossbook.sources.csv_files import read_header, with_line_numbers, read_lines
from lossbook.sources.csv_records import (
    APPLICATION_LAYOUT,
    LOAN_MONTH_LAYOUT,
    VERDICTS,
    CsvLayout,
    validate_lines,
)
from lossbook.sources.inputs import MissingInputError
from lossbook.sources.schemas import CSV_LINES, LOAN_MONTHS
from tests import brute_force
from tests.support import collect_sorted_rows, write_tables

LAYOUTS = {"application_csv": APPLICATION_LAYOUT, "pos_cash_csv": LOAN_MONTH_LAYOUT}
HEADER = ",".join(LOAN_MONTHS.names).upper()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def judged(data_dir) -> dict:
    return {
        name: brute_force.judge_lines(brute_force.read_table(data_dir, name), layout)
        for name, layout in LAYOUTS.items()
    }


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (loads.load_applications, "application_csv"),
        (loads.load_loan_months, "pos_cash_csv"),
    ],
)
def test_loaded_rows_match_reference(spark, data_dir, judged, query, source):
    loaded = query(spark, data_dir)
    assert loaded.schema == LAYOUTS[source].schema
    assert Counter(collect_sorted_rows(loaded)) == Counter(
        judged[source].query("verdict == 'loaded'")["values"]
    )


def test_reconciliation_counts_every_line(spark, data_dir, judged):
    expected = [
        (
            source,
            file_name,
            len(lines),
            *[(lines.verdict == status).sum() for status in VERDICTS],
        )
        for source in LAYOUTS
        for file_name, lines in judged[source].groupby("file_name")
    ]
    assert (
        collect_sorted_rows(loads.csv_load_reconciliation(spark, data_dir)) == expected
    )


def test_rejected_lines_include_location_and_reason(spark, data_dir, judged):
    expected = [
        (
            source,
            line.line_id,
            line.file_name,
            line.line_no,
            line.line_text,
            line.verdict,
            line.bad_column,
        )
        for source in LAYOUTS
        for line in judged[source]
        .query("verdict not in ('header', 'loaded')")
        .itertuples()
    ]
    assert collect_sorted_rows(loads.rejected_lines(spark, data_dir)) == expected


def test_million_character_field_is_not_truncated(spark, tmp_path):
    status = 'x,"' * 333_334
    escaped = 'x,""' * 333_334
    texts = [f'{loan},7,-1,,,"{escaped}",0,0' for loan in ("1", '"2"')]
    lines = [
        dict(zip(CSV_LINES.names, (n, "a.csv", n + 2, text)))
        for n, text in enumerate(texts)
    ]
    loaded = loads.load_loan_months(spark, write_tables(tmp_path, pos_cash_csv=lines))
    assert collect_sorted_rows(loaded, "sk_id_prev", "name_contract_status") == [
        (1, status),
        (2, status),
    ]


def test_required_string_column_rejects_missing_values(spark):
    layout = CsvLayout(StructType.fromDDL("name string"), ["name"], required=["name"])
    expected = {
        "Ann": "loaded",
        "NAomi": "loaded",
        "NA": "invalid",
        "NaN": "invalid",
        '""': "invalid",
        "": "invalid",
    }
    lines = create_local_df(
        spark, [(n, "a.csv", n + 2, text) for n, text in enumerate(expected)], CSV_LINES
    )
    assert (
        dict(collect_sorted_rows(validate_lines(lines, layout), "line_text", "verdict"))
        == expected
    )


def test_line_numbers_are_preserved_across_file_splits(large_spark, tmp_path):
    large_spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    texts = {
        name: ["header", "", *[f"{name} {i}" for i in range(300)]]
        for name in ("a", "b")
    }
    (tmp_path / "a.csv").write_text("\r\n".join(texts["a"]))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(texts["b"]).encode()))
    lines = read_lines(large_spark, str(tmp_path))
    columns = ("line_id", "line_no", "line_text")
    numbered_lines = [
        line for file_lines in texts.values() for line in enumerate(file_lines, start=1)
    ]
    expected = [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)
    ]
    assert read_header(lines) == "header"
    assert collect_sorted_rows(with_line_numbers(lines), *columns) == expected
    filtered_lines = with_line_numbers(lines, F.col("line_text").contains("7"))
    assert collect_sorted_rows(filtered_lines, *columns) == [
        line for line in expected if "7" in line[2]
    ]


def test_load_maps_columns_by_header_and_overwrites_previous_load(
    mart, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "lossbook")
    csv_path = tmp_path / "loans.csv"
    csv_path.write_text(f"{HEADER}\n9,9,-50,,,,0,0\n")
    loading.load_loan_months(mart, str(csv_path))
    # The last line is deliberately malformed.
    reordered_header = ",".join(reversed(HEADER.split(",")))
    csv_path.write_text(
        f"\ufeff{reordered_header},BRANCH\n0,35,Active,2,6,-1,7,1,North\n0,late,Active,2,6,-1,7,2,North\n"
    )
    result = loading.load_loan_months(mart, str(csv_path))
    assert collect_sorted_rows(mart.loan_months.read()) == [
        (1, 7, -1, 6.0, 2.0, "Active", 35, 0)
    ]
    assert collect_sorted_rows(
        result.quarantine, "file_name", "line_no", "bad_column"
    ) == [(f"file:{csv_path}", 3, "sk_dpd")]
    assert "Loaded 1 loan months with 8 columns" in caplog.text


def test_invalid_headers_fail_the_load(mart, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("SK_ID_CURR", "CLIENT"))
    (tmp_path / "b.csv").write_text(HEADER)
    (tmp_path / "c.csv").write_text("9,9,-50,,,,0,0")
    with pytest.raises(ValueError, match="lacks these columns: sk_id_curr"):
        loading.load_loan_months(mart, str(tmp_path / "a.csv"))
    for pattern in ("[ab].csv", "[bc].csv"):
        with pytest.raises(ValueError, match="different headers"):
            loading.load_loan_months(mart, str(tmp_path / pattern))


def test_missing_applications_raise_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="application_csv"):
        loads.load_applications(spark, str(tmp_path))


def test_missing_loan_months_log_warning_and_create_no_table(mart, tmp_path, caplog):
    assert loading.load_loan_months(mart, str(tmp_path / "absent.csv")) is None
    assert not mart.loan_months.exists()
    assert "going on without payment history" in caplog.text


def test_parquet_input_with_duplicate_client_is_rejected(mart, tmp_path):
    input_dir = write_tables(
        tmp_path, application_train=[{"sk_id_curr": 4, "target": 0}] * 2
    )
    with pytest.raises(KeyViolationError, match="4 has 2"):
        loading.load_applications(mart, f"{input_dir}/application_train.parquet")
    assert not mart.applications.exists()
