"""Tests for loads, inserts and merges, covering options, validation errors and crash recovery."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwork.operators import merge
from shelfwork.operators.uploads import RejectedBatchError, conform_frame
from shelfwork.plans import adhoc, loading
from shelfwork.sources.loads import (
    FileLoader,
    LoadError,
    LoadOptions,
    TableExistsError,
    insert_rows,
    write_table,
)
from shelfwork.sources.stored import StoredTable
from tests.support import SimulatedCrash, assert_rows, rows, stop, write_tables

ITEMS_SCHEMA = "item_id bigint, stock_num string, note string"


@pytest.fixture
def feed(tmp_path):
    """Create a directory of synthetic fact files, some with malformed lines."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "mixed.csv").write_text(
        "header\nA,com,2024-01-07,1.50,\n\nB,com\nC,com,soon,1,1\n"
    )
    (feed_dir / "header_only.csv").write_text("header\n")
    (feed_dir / "semicolons.csv").write_text("header\nA;com;;;\n")
    return feed_dir


def test_load_reports_per_file_status_and_stores_rejected_lines(spark, feed, tmp_path):
    output = f"{tmp_path}/table"
    assert_rows(
        loading.bulk_load_csv(spark, str(feed), output=output),
        [
            ("mixed.csv", "PARTIALLY_LOADED", 3, 1, 2, 4, 1.5),
            ("header_only.csv", "LOADED", 0, 0, 0, None, 0),
            ("semicolons.csv", "LOAD_FAILED", 1, 0, 1, 2, 0),
        ],
    )
    loader = loading.fact_loader(spark, output)
    rejected = [
        ("mixed.csv", 4, "ragged"),
        ("mixed.csv", 5, "bad_value"),
        ("semicolons.csv", 2, "ragged"),
    ]
    assert_rows(loader.rejected_lines().drop("line"), rejected)

    loading.bulk_load_csv(spark, str(feed / "mixed.csv"), output=output)
    assert_rows(
        loader.rows(), [("mixed.csv", 2, "A", "com", date(2024, 1, 7), 1.5, None)] * 2
    )


def test_load_identifies_files_by_relative_path_and_reports_empty_files(
    spark, tmp_path
):
    def write_and_load(name, text):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
        options = LoadOptions(force=False)
        report_df = loading.bulk_load_csv(
            spark, f"{tmp_path}/in", options=options, output=f"{tmp_path}/table"
        )
        return report_df.select("file_name", "status", "rows_loaded")

    assert_rows(write_and_load("empty.csv", ""), [("empty.csv", "LOADED", 0)])
    for name in ("d1/facts.csv", "d2/facts.csv"):
        assert_rows(write_and_load(name, "header\nA,com,,,\n"), [(name, "LOADED", 1)])


def test_upsert_rewrites_only_affected_week_partition(spark, tmp_path):
    arrived_at = datetime(2024, 2, 1)
    facts = [
        ("A", "de", date(2024, 1, day), None, None, arrived_at) for day in (7, 14, 21)
    ]
    staged = [("f.csv", 2, "facts", arrived_at, "A,de,2024-01-14,5,")]
    result_df = loading.upsert_overwrite(
        spark, write_tables(tmp_path, weekly_facts=facts, staged_lines=staged)
    )
    assert sorted("000001-replace" in path for path in result_df.inputFiles()) == [
        False,
        True,
        True,
    ]
    assert_rows(
        result_df.selectExpr("day(week_beginning)", "sales_1p"),
        [(7, None), (14, 5), (21, None)],
    )


def test_malformed_line_aborts_load_when_continue_on_error_is_false(
    spark, feed, tmp_path
):
    with pytest.raises(LoadError, match="mixed.csv, line 4"):
        loading.bulk_load_csv(
            spark,
            str(feed),
            options=LoadOptions(continue_on_error=False),
            output=f"{tmp_path}/t",
        )
    assert loading.fact_loader(spark, f"{tmp_path}/t").rows().isEmpty()


def test_partner_files_allow_ragged_rows(spark, tmp_path):
    (tmp_path / "p.txt").write_text('Title\nA|B\n"A|de\nB|de||1|2|extra\nC|de|soon\n')
    expected = [
        ("p.txt", 3, '"A', "de", None, None, None),
        ("p.txt", 4, "B", "de", None, 1, 2),
    ]
    assert_rows(loading.bulk_load_ragged(spark, str(tmp_path)), expected)


def test_new_files_are_loaded_exactly_once_after_crash(
    spark, feed, tmp_path, monkeypatch
):
    def run_load(run_no):
        return loading.bulk_load_new_files(
            spark, str(feed), output=f"{tmp_path}/table", run_no=run_no
        )

    run_load(1)
    (feed / "later.csv").write_text("header\nD,de,,2,3\n")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileLoader, "_report", stop)
        run_load(2)
    assert list(tmp_path.glob("table/000002-*/rows/*.parquet"))
    run_load(3)
    first_run_rows = [
        ("mixed.csv", 1, 1, 1.5),
        ("header_only.csv", 1, 0, 0),
        ("semicolons.csv", 1, 0, 0),
    ]
    assert_rows(run_load(4), [*first_run_rows, ("later.csv", 3, 1, 5)])


def test_write_modes_and_type_overrides(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    write_table(table, spark.range(1), "fail", {"id": "string"})
    write_table(table, spark.range(1, 2))
    with pytest.raises(TableExistsError):
        write_table(table, spark.range(9), "fail")
    with pytest.raises(RejectedBatchError):
        write_table(table, spark.range(9).toDF("other"))
    with pytest.raises(ValueError, match="mode"):
        write_table(table, spark.range(9), "overwrite")
    assert_rows(table.read(), ["0", "1"])


def test_written_table_can_be_queried_by_name(spark, odd_dir, tmp_path):
    source = {
        "table": "client_accounts",
        "where": ["id < 3"],
        "warehouse": str(tmp_path),
    }
    loading.write_table(spark, odd_dir, name="Chosen", **source)
    statement = "SELECT DISTINCT id FROM chosen JOIN client_roster ON id = client_id"
    assert_rows(
        adhoc.sql_query(spark, odd_dir, statement=statement, warehouse=str(tmp_path)),
        [(1,), (2,)],
    )
    with pytest.raises(ValueError, match="table name"):
        loading.write_table(spark, odd_dir, name="../outside", **source)


def test_insert_matches_dataframe_and_literal_columns_by_snake_case_name(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ITEMS_SCHEMA)
    insert_rows(
        table, spark.createDataFrame([("s", 1)], "StockNum string, Item_Id int")
    )
    insert_rows(table, (["Note", "itemId"], [("it's", 2), (None, 3)]))
    insert_rows(table, (["Note"], ["one row"]))
    invalid_batches = {
        "unknown_column": (["ItemID"], [1]),
        "repeated_column": (["Note", "note"], ["a", "b"]),
        "ragged": (["Note"], [[]]),
        "bad_value.*1.9": spark.sql("SELECT explode(array(2.0, 1.9)) AS ItemId"),
        "bad_value.*one": (["ItemId"], ["one"]),
    }
    for reason, batch in invalid_batches.items():
        with pytest.raises(RejectedBatchError, match=reason):
            insert_rows(table, batch)
    assert_rows(
        table.read(),
        [(1, "s", None), (2, None, "it's"), (3, None, None), (None, None, "one row")],
    )
    assert_rows(
        conform_frame(spark.range(1), table.read().schema, renames={"id": "item_id"}),
        [(0, None, None)],
    )


def test_rejected_uploads_are_recorded_in_commit(spark, odd_dir, tmp_path):
    loading.insert_rows(spark, odd_dir, output=str(tmp_path))
    validation_df = StoredTable(spark, str(tmp_path)).read_part("verdicts")
    assert rows(validation_df) == rows(loading.conform_to_table(spark, odd_dir))


def test_upsert_matches_applying_records_sequentially(spark):
    rng = random.Random(5)
    columns = ("stock_num", "note")
    expected = [[rng.choice([None, 1, 1, 2, 3]), "old", "old"] for _ in range(8)]
    target_df = spark.createDataFrame([tuple(row) for row in expected], ITEMS_SCHEMA)
    batch = []
    for seq in range(40):
        key, supplied = rng.choice([None, *range(2, 14)]), rng.sample(
            columns, rng.randrange(3)
        )
        record = [
            key,
            *(
                rng.choice([None, f"v{seq}"]) if name in supplied else None
                for name in columns
            ),
        ]
        batch.append((*record, seq, supplied))
        matches = [row for row in expected if key is not None and row[0] == key]
        for row in matches:
            row[1:] = [
                new if name in supplied else old
                for name, old, new in zip(columns, row[1:], record[1:])
            ]
        expected += [] if matches else [record]

    source_df = spark.createDataFrame(
        batch, f"{ITEMS_SCHEMA}, turn int, supplied array<string>"
    )
    merged_df = merge.upsert(
        target_df, source_df, ["item_id"], ["turn"], supplied="supplied"
    )
    assert_rows(merged_df, expected)
    rerun_df = merge.upsert(
        merged_df,
        source_df.dropna(subset="item_id"),
        ["item_id"],
        ["turn"],
        supplied="supplied",
    )
    assert_rows(rerun_df, expected)


def test_update_and_delete_apply_only_where_condition_is_true(spark):
    df = spark.createDataFrame([(1, "a", "b"), (None, "a", "b")], ITEMS_SCHEMA)
    swap = {"stock_num": F.col("note"), "note": F.col("stock_num")}
    assert_rows(
        merge.update_where(df, F.col("item_id") == 1, swap),
        [(1, "b", "a"), (None, "a", "b")],
    )
    assert_rows(merge.delete_where(df, F.col("item_id") == 1), [(None, "a", "b")])
