"""Tests for CSV ingestion. All input lines are synthetic, and most are deliberately malformed."""

import csv
import io
import random
from datetime import date
from pricetide.plans import deliveries
from pricetide.sources.csv_files import (
    SALES_LAYOUT,
    filter_accepted,
    load_csv,
    parse_numbered_lines,
    parse_records,
    read_numbered_lines,
    read_records,
)
from pricetide.streaming.ingest import ingest_files
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.interruptions import reopen_store
from tests.made_up_shop import EDGE_CASE_SALES_LINES

DAY = date(2024, 1, 2)


def parse_sales_lines(spark, lines):
    return parse_records(
        spark.createDataFrame(list(lines), "string").toDF("line"), SALES_LAYOUT
    )


def test_fields_are_unquoted_trimmed_and_typed(spark):
    lines = ['"P,""1""", 2024/01/02 ," 1.5 ",-1e2', "p2,2024-01-02,,.5"]
    assert collect_sorted_rows(
        filter_accepted(parse_sales_lines(spark, lines)), *SALES_LAYOUT.dated_columns
    ) == [
        ('P,"1"', DAY, 1.5, -100.0),
        ("p2", DAY, None, 0.5),
    ]


def test_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        'P1,2024-01-02,1,"2': "fields",
        ",never,two": "fields",
        ",never,two,2": "number",
        "P1,2024-01-02,NaN,2": "number",
        "P1,2024-01-02,1,1e999": "number",
        ",never,1,2": "date",
        " ,2024-01-02,1,2": "code",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_sales_lines(spark, expected_reasons), "line", "reason"
            )
        )
        == expected_reasons
    )


def test_lines_round_trip_through_file(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(
        "\n".join(["header", *EDGE_CASE_SALES_LINES]), encoding="utf-8-sig"
    )
    expected_df = parse_sales_lines(
        spark, [line for line in EDGE_CASE_SALES_LINES if line.strip()]
    )
    records_df = read_records(spark, str(tmp_path), SALES_LAYOUT)
    assert_same_rows(records_df.select(expected_df.columns), expected_df)


def test_lines_and_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "P0,2024-01-02,0,0",
        *(f"P{n},2024-01-02,1,{n}" if n % 7 else "" for n in range(400)),
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")

    numbered_df = read_numbered_lines(session, str(tmp_path))
    expected = [
        (name, *line)
        for name in ("a.csv", "b.csv")
        for line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(numbered_df, "file_name", "line_no", "line") == expected
    loaded_df = load_csv(session, str(tmp_path), SALES_LAYOUT)
    assert loaded_df.rdd.getNumPartitions() > 10
    assert loaded_df.count() == 2 * sum(map(bool, lines[1:]))


def test_all_readers_skip_only_first_line_and_blank_lines(spark, store, tmp_path):
    folder = tmp_path / "sales"
    valid_line = "P1,2024-01-02,1,2"
    files = {
        "a": ["", valid_line, "\t", "  ", valid_line],
        "b": ["\t", valid_line],
        "c": [valid_line],
        "d": [valid_line, "x"],
    }
    for name, lines in files.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "sales.csv").write_text("\n".join(lines))
    expected = [("\t", "fields"), *[(valid_line, None)] * 3, ("x", "fields")]

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    session.conf.set("spark.sql.files.maxPartitionNum", "1")
    assert (
        collect_sorted_rows(
            read_records(session, str(folder), SALES_LAYOUT), "line", "reason"
        )
        == expected
    )
    numbered_df = parse_numbered_lines(
        read_numbered_lines(spark, str(folder)), SALES_LAYOUT
    )
    assert (
        collect_sorted_rows(numbered_df.filter("is_record"), "line", "reason")
        == expected
    )
    assert numbered_df.count() == sum(map(len, files.values()))

    (tmp_path / "prices").mkdir()
    ingest_files(store, str(folder), str(tmp_path / "prices")).awaitTermination()
    assert store.read("sales").count() == 3
    assert collect_sorted_rows(store.read("sales_rejected"), "line") == [
        ("\t",),
        ("x",),
    ]


def test_loads_new_delivery_with_reused_file_name(spark, store, tmp_path):
    def write_and_load(*products: str) -> list[tuple]:
        path = tmp_path / "sales.csv"
        path.write_text(
            "\n".join(["header", *(f"{code},2024-01-02,1,2" for code in products)])
        )
        lines_by_layout = {SALES_LAYOUT: read_numbered_lines(spark, str(path))}
        load_report_df = deliveries.load_valid_files(store, lines_by_layout)
        return collect_sorted_rows(
            load_report_df, "status", "record_count", "stored_count"
        )

    assert write_and_load("P1") == [("loaded", 1, 1)]
    assert (
        write_and_load("P2", "P3") == write_and_load("P2", "P3") == [("loaded", 2, 2)]
    )
    assert collect_sorted_rows(store.read("sales_checked"), "prod_id") == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]


def test_quarantine_is_idempotent(awkward_shop, store):
    first_run_df = deliveries.quarantine_bad_lines(store, awkward_shop.deliveries())
    rerun_df = deliveries.quarantine_bad_lines(
        reopen_store(store), awkward_shop.deliveries()
    )
    assert_same_rows(rerun_df, first_run_df)


def test_strict_load_is_idempotent_and_rejects_invalid_files_entirely(make_shop, store):
    valid_line = "P1,2024-01-02,1,2"
    invalid_line = "P1,2024-01-02,one,2"

    def load_files(files: dict[int, list[str]]) -> list[tuple]:
        lines = [
            (file_id, "sales.csv", *line)
            for file_id, records in files.items()
            for line in enumerate(["header", *records], start=1)
        ]
        shop = make_shop(sales_file_lines=lines)
        return collect_sorted_rows(
            deliveries.load_valid_files(reopen_store(store), shop.deliveries())
        )

    assert load_files(
        {1: [valid_line, valid_line], 2: [valid_line, invalid_line], 3: []}
    ) == [
        ("sales", 1, 2, 0, None, "loaded", 2),
        ("sales", 2, 2, 1, 3, "refused", 0),
        ("sales", 3, 0, 0, None, "loaded", 0),
    ]
    assert load_files({1: [valid_line, valid_line], 2: [valid_line]}) == [
        ("sales", 1, 2, 0, None, "loaded", 2),
        ("sales", 2, 1, 0, None, "loaded", 1),
    ]
