"""Tests for managing and querying user-defined tables through the warehouse and ad hoc jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest
from pyspark.errors import AnalysisException, ParseException

from shelfwork import cli
from shelfwork.operators.uploads import RejectedBatchError
from shelfwork.plans import adhoc, warehouse
from shelfwork.plans.warehouse import Statement
from shelfwork.sources.loads import LoadOptions, TableExistsError, write_table
from shelfwork.sources.stored import StoredTable
from tests.support import assert_rows, run_duckdb_query


def test_create_load_update_query_and_drop_table(spark, odd_dir, tmp_path):
    warehouse_dir = f"{tmp_path}/tables"
    select = partial(
        adhoc.select, spark, odd_dir, warehouse=warehouse_dir, table="stock"
    )
    run = partial(warehouse.run_statements, spark, warehouse_dir)
    warehouse.create_table(
        spark,
        warehouse_dir,
        name="Stock",
        columns="bin int, line string, day date",
        partition_by="bin",
    )
    with pytest.raises(TableExistsError):
        warehouse.create_table(spark, warehouse_dir, name="stock", columns="other int")

    # The last two lines are intentionally malformed.
    (tmp_path / "stock.txt").write_text(
        "1;'it''s; here';2024-01-02\n2;b;\n3;c;\nx;d;\n4;'open;\n"
    )
    options = LoadOptions(delimiter=";", quote="'", header_lines=0)
    report = warehouse.load_files(
        spark,
        warehouse_dir,
        name="stock",
        source=f"{tmp_path}/stock.txt",
        options=options,
    )
    assert_rows(
        report.select("file_name", "rows_loaded", "errors_seen"), [("stock.txt", 3, 2)]
    )
    warehouse.insert_batch(
        spark, warehouse_dir, name="stock", batch=spark.sql("SELECT 'loose' AS Line")
    )

    statements = [
        Statement("create", "gone", "SELECT max(bin) AS bin FROM stock"),
        Statement(
            "delete",
            "stock",
            where="EXISTS (SELECT 1 FROM gone WHERE gone.bin = stock.bin)",
        ),
        Statement(
            "update",
            "stock",
            assignments={"bin": "1.0", "line": "upper(line)"},
            where="bin > 1",
        ),
        Statement("update", "stock", assignments={"bin": "1 div (bin - 1)"}),
        Statement("drop", "gone"),
    ]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run(statements=statements)
    assert_rows(
        select(),
        [(1, "it's; here", date(2024, 1, 2)), (1, "B", None), (None, "loose", None)],
    )

    grouped = select(
        columns=["count(*) AS n", "bin"], group_by=["bin"], having=["bin > 0"]
    )
    assert grouped.columns == ["n", "bin"] and grouped.first() == (2, 1)
    queries = ["TABLE gone", "SELECT min(bin) AS bin FROM stock"]
    assert_rows(
        adhoc.sql_batch(spark, odd_dir, warehouse=warehouse_dir, statements=queries),
        [(1, 3), (2, 1)],
    )

    assert_rows(
        run(statements=[Statement("drop", "stock")]), [("gone", 1, "bin", "int")]
    )
    with pytest.raises(FileNotFoundError):
        select()
    with pytest.raises(AnalysisException):
        adhoc.sql_query(
            spark, odd_dir, statement="TABLE stock", warehouse=warehouse_dir
        )


def test_cli_accepts_json_statements(spark, tmp_path, capsys):
    statement = '{"action": "create", "table": "numbers", "query": "SELECT 1 AS one"}'
    cli.main(["run_statements", str(tmp_path), "--statements", statement])
    assert "numbers" in capsys.readouterr().out
    with pytest.raises(ValueError, match="condition"):
        Statement("drop", "numbers", where="one = 2")


def test_existing_temp_views_are_preserved_and_queryable(spark, odd_dir, tmp_path):
    view_names = "item_tags", "own_view"
    for name in view_names:
        spark.range(3).createTempView(name)
    try:
        query = "SELECT count(tag), (SELECT count(*) FROM own_view), '{braces}' FROM Item_Tags -- remark\n;"
        tag_count = run_duckdb_query(odd_dir, "SELECT count(tag) FROM item_tags")[0][0]
        assert_rows(
            adhoc.sql_query(spark, odd_dir, statement=query),
            [(tag_count, 3, "{braces}")],
        )
        create_statement = Statement("create", "copy", "SELECT tag FROM item_tags")
        warehouse.run_statements(
            spark, str(tmp_path), statements=[create_statement], data_dir=odd_dir
        )
        assert spark.table("item_tags").columns == ["id"]
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def test_concurrent_queries_on_different_directories_are_isolated(
    spark, odd_dir, sample_dir
):
    query = "WITH ids AS (SELECT id FROM client_accounts) SELECT count(*) FROM ids"
    data_dirs = [odd_dir, sample_dir] * 8
    with ThreadPoolExecutor(8) as pool:
        results = list(
            pool.map(
                lambda data_dir: adhoc.sql_query(
                    spark, data_dir, statement=query
                ).collect(),
                data_dirs,
            )
        )
    assert (
        results == [run_duckdb_query(data_dir, query) for data_dir in data_dirs[:2]] * 8
    )


@pytest.mark.parametrize(
    "text",
    ["DROP TABLE IF EXISTS item_tags", "CREATE TEMP VIEW made AS SELECT 1", "SET a=b"],
)
def test_sql_query_rejects_non_query_statements(spark, odd_dir, text):
    with pytest.raises(ParseException):
        adhoc.sql_query(spark, odd_dir, statement=text)


def test_append_rejects_lossy_cast(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for value in ("1L", "2.0"):
        write_table(table, spark.sql(f"SELECT {value} AS amount"))
    with pytest.raises(RejectedBatchError):
        write_table(table, spark.sql("SELECT 1.9 AS amount"))
    assert_rows(table.read(), [(1,), (2,)])
