"""Tests for multiline CSV parsing against Python's csv module, using synthetic files with malformed quoting."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwork.operators.csv_records import whole_records
from shelfwork.plans import priority, warehouse
from shelfwork.sources import review_files
from shelfwork.sources.loads import LoadOptions
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.text_files import read_lines
from tests.support import assert_rows, parse_csv_rows, rows, settings


def write_files(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_parsing_matches_csv_module_on_random_input(
    spark, tmp_path, monkeypatch, block_lines
):
    rng = random.Random(block_lines)
    tokens = [*'"",,\n\n\ré ', "\r\n", '""', ',"', '"\n', "text"]
    headers = "a,b\n", "\n\ra,b\n", '"a\n",a,b\n'
    files = {
        f"{n}.csv": rng.choice(headers) + "".join(rng.choices(tokens, k=15 * n))
        for n in range(24)
    }
    files |= {
        "open.csv": 'a,"b\n1,2',
        "returns.csv": 'b,a\r1,"2\r3"\r\r4,5',
        "twice.csv": "a,a\n1,2",
        "empty.csv": "",
    }
    monkeypatch.setattr(
        review_files,
        "whole_records",
        lambda lines_df: whole_records(lines_df, block_lines),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        parsed_df = priority.scan_multiline_csv(
            spark, write_files(tmp_path / "in", files), columns={"x": "a", "line": "b"}
        )
    assert_rows(parsed_df, parse_csv_rows(files, "ab"))


def test_quarantines_malformed_records_with_start_line_and_raw_text(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"f.csv": 'a,b\n1,"x\ny"\n\n"only\r\none"\r\n2,"never\nclosed\n'},
    )
    priority.scan_multiline_csv(spark, source, output=f"{tmp_path}/aside")
    expected = [
        ("f.csv", 5, '"only\r\none"', "ragged"),
        ("f.csv", 7, '2,"never\nclosed', "open_quote"),
    ]
    assert_rows(StoredTable(spark, f"{tmp_path}/aside").read(), expected)


def test_unclosed_quote_does_not_load_entire_file_into_one_task(spark, tmp_path):
    source = write_files(tmp_path / "in", {"f.csv": 'a\n"' + "text\n" * 20_000})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        lines_df = read_lines(spark, source, line_end="\n")
    assert max(rows(lines_df.select(F.spark_partition_id())).values()) < 3000
    sizes = [
        row[0]
        for row in whole_records(lines_df, 500)
        .where("open_quote")
        .select(F.length("line") + 1)
        .collect()
    ]
    assert sum(sizes) == 100_001 and max(sizes) <= 2500


def test_loads_multiline_csv_with_custom_delimiter_and_quote(spark, tmp_path):
    warehouse_dir = f"{tmp_path}/tables"
    options = LoadOptions(delimiter=";", quote="'", multiline=True)
    source = write_files(
        tmp_path / "in",
        {"f.txt": "id;'long\nheader'\r\n1;'it''s;\r\nhere'\r\nx;bad\r\n2;'open"},
    )
    warehouse.create_table(
        spark, warehouse_dir, name="notes", columns="id int, note string"
    )
    report_df = warehouse.load_files(
        spark, warehouse_dir, name="notes", source=source, options=options
    )
    assert_rows(
        report_df.select("rows_loaded", "errors_seen", "first_error_line"), [(1, 2, 5)]
    )
    assert_rows(
        StoredTable(spark, f"{warehouse_dir}/notes").read(), [(1, "it's;\r\nhere")]
    )


def test_priority_items_accepts_multiline_extract_and_batch_files(
    spark, odd_dir, tmp_path
):
    extract = "client_id,track_item,asin,total_sales\n"
    extract += "".join(f'77,"see\nsales report",{asin},1.50\n' for asin in "AB")
    picks_df = priority.priority_items_from_extract(
        spark,
        odd_dir,
        extract=write_files(tmp_path / "extract.csv", {"f.csv": extract}),
        batch_files=write_files(
            tmp_path / "batches",
            {"old.csv": 'Notes,asin,client_id\n"one\n\ntwo",A,77\n'},
        ),
        multiline=True,
    )
    assert_rows(picks_df, [(77, "B", Decimal("1.50"), "OWN ITEM")])
