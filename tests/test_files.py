"""Tests for CSV extracts and delivered call files. All data, including malformed lines, is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brokerlake.plans.warehouse.jobs import ingest_csv, publish_from_csv
from brokerlake.plans.warehouse.tables import FACT_CALL
from brokerlake.sources import extracts
from brokerlake.sources.call_files import HEADER, parse_call_lines, read_call_files
from brokerlake.sources.extracts import RAW_TABLES, read_extract, write_extract
from brokerlake.sources.feeds import LOAD_FEEDS, open_parquet_feeds
from brokerlake.sources.store import Store
from tests.building import make_df, settings
from tests.comparing import sort_rows, collect_sorted_rows

EDGE_CASE_STRINGS = [
    *(
        " padded ",
        " ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'in"side',
        ' "late quote"',
        "back\\slash",
        '\\"',
        "ends\\",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "ends\r",
        "#hash",
        "\0zero",
        "﻿mark",
        "null",
        "後 👍",
    ),
    "long" * 5000,
]
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "512",
    "spark.sql.files.openCostInBytes": "16",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_strings(spark, tmp_path, line_end):
    rows = [
        (row_id, text, text)
        for row_id, text in enumerate([*EDGE_CASE_STRINGS, None, ""])
    ]
    write_extract(
        make_df(spark, LOAD_FEEDS["raw_stocks"], rows),
        str(tmp_path / "out"),
        line_end=line_end,
    )
    expected = [(row_id, text or None, text or None) for row_id, text, _ in rows]
    assert (
        collect_sorted_rows(read_extract(spark, str(tmp_path / "out"), "raw_stocks"))
        == expected
    )


def test_ingest_csv_stores_and_profiles_all_extracts(spark, odd_dir, tmp_path):
    feeds = open_parquet_feeds(spark, odd_dir)
    for name in LOAD_FEEDS:
        write_extract(feeds[name], str(tmp_path / f"{name}.csv"), line_end="\r\n")
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            ingest_csv(spark, str(tmp_path), str(tmp_path / "typed"))
        )
    }
    store = Store(spark, str(tmp_path / "typed"))
    for name, table in RAW_TABLES.items():
        expected = sort_rows(
            [None if value == "" else value for value in row]
            for row in collect_sorted_rows(feeds[name])
        )
        assert collect_sorted_rows(store.read(table)) == expected
        for (column, data_type), values in zip(table.types.items(), zip(*expected)):
            non_null = [value for value in values if value is not None]
            total_length = sum(map(len, non_null)) if data_type == "string" else None
            assert profile[name, column] == (
                len(values),
                values.count(None),
                len(set(non_null)),
                total_length,
            )


def test_headers_allow_spaces_and_mixed_case(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        b"\xef\xbb\xbfDate,s to d,E to D\r\n02/01/2024,0.27,\r\n"
    )
    rates_df = read_extract(spark, str(tmp_path / "rates.csv"), "raw_exchange_rates")
    assert rates_df.columns == ["date", "s_to_d", "e_to_d"]
    assert collect_sorted_rows(rates_df) == [(date(2024, 1, 2), Decimal("0.27"), None)]


@pytest.mark.parametrize(
    "content",
    ["num,type,name\n1,a,b\n", "num,name,type\nx,a,b\n", "num,name,type\n1,a\n"],
)
def test_malformed_extract_raises_instead_of_dropping_values(spark, tmp_path, content):
    (tmp_path / "stocks.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path / "stocks.csv"), "raw_stocks").collect()


def test_missing_seq_no_is_assigned_in_file_order_with_or_without_multiline_fields(
    spark, tmp_path
):
    files = {
        "a.csv": ("3001", range(1, 41)),
        "b 1.csv": ('"two\nlines"', range(41, 81)),
        "c.csv": ('"a,b"', range(81, 201)),
    }
    for name, (stock, investor_ids) in files.items():
        (tmp_path / name).write_text(
            "\n".join(
                [HEADER, *(f"Bo,02/01/2024,{stock},5,{iid},1" for iid in investor_ids)]
            )
        )
    expected = [
        (seq_no, seq_no, stock.strip('"'))
        for stock, seq_nos in files.values()
        for seq_no in seq_nos
    ]
    with settings(spark, SMALL_SPLIT_CONF):
        assert (
            collect_sorted_rows(
                read_extract(spark, str(tmp_path), "raw_calls").select(
                    "seq_no", "iid", "stock"
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (ingest_csv, RAW_TABLES["raw_calls"], ["seq_no + 4000", "iid"]),
        (publish_from_csv, FACT_CALL, ["call_id", "inv_id"]),
    ],
)
def test_large_file_without_seq_no_is_read_in_multiple_partitions(
    spark, tmp_path, monkeypatch, job, table, columns
):
    for name, raw_table in RAW_TABLES.items():
        (tmp_path / f"{name}.csv").write_text(
            ",".join(raw_table.types).replace("_to_", " to ")
        )
    (tmp_path / "raw_calls.csv").write_text(
        "\n".join([HEADER, *(f'Bo,,"a ""b""",,{iid},1' for iid in range(1, 301))])
    )
    partition_counts = []
    original_fn = extracts.number_in_file_order

    def record_partition_counts(scans, name):
        partition_counts.extend(
            scan.select(F.spark_partition_id()).distinct().count() for scan in scans
        )
        return original_fn(scans, name)

    monkeypatch.setattr(extracts, "number_in_file_order", record_partition_counts)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    stored_df = Store(spark, str(tmp_path / "out")).read(table).selectExpr(*columns)
    assert partition_counts == [5] and collect_sorted_rows(stored_df) == [
        (4000 + iid, iid) for iid in range(1, 301)
    ]


def test_read_call_files_records_file_name_and_line_number(spark, tmp_path):
    files = {
        "desk 1.csv": ["first\r", "", "third"],
        "desk+2.csv": [f"line {number}" for number in range(300)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (str(tmp_path / name), *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    with settings(spark, SMALL_SPLIT_CONF):
        lines = read_call_files(spark, str(tmp_path)).select(
            "line_id", "file_name", "line_no", "line_text"
        )
        assert collect_sorted_rows(lines) == [
            (line_id, *line) for line_id, line in enumerate(expected, 1)
        ]


def test_parse_call_lines_reports_first_error_per_line(spark):
    expected_errors = {
        ' Bo ,29/02/2024,"x",,007,2\r': None,
        "Bo,31/02/2024,1,2,3": "field_count",
        "Bo,29/02/2023,1,2,x,y": "date",
        "Bo,,1,2,-3,y": "iid",
        "Bo,,1,2,3,100": "month",
    }
    parsed_df = parse_call_lines(
        make_df(
            spark, "line_text string", zip([*expected_errors, HEADER + "\r", "", None])
        )
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("line_text", "error")))
        == expected_errors
    )
    valid_df = parsed_df.filter("broker IS NOT NULL").select(HEADER.split(","))
    assert collect_sorted_rows(valid_df) == [
        (" Bo ", date(2024, 2, 29), '"x"', None, 7, 2)
    ]
