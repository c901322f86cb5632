"""Tests for stored tables, text files and scratch storage."""

import gzip
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwork.plans import crawl
from shelfwork.sources import folders
from shelfwork.sources.stored import TableCommit, StoredTable, partition_by_week
from shelfwork.sources.text_files import read_lines, read_url_list
from shelfwork.sources.workspace import new_scratch_path, next_step
from tests.support import SimulatedCrash, assert_rows, rows, settings


def test_read_returns_last_overwrite_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    initial_df = table.read()
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    table.append(spark.range(1))
    assert_rows(table.read(), [(10,), (11,), (0,)])

    table.drop()
    assert not table.exists()
    table.append(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])
    assert_rows(initial_df, [(0,), (1,)])


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged_and_writable(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(table, spark.range(0, 8, 1, 4).selectExpr("1 div (id - 7) AS id"))
    table.append(spark.range(1, 2))
    assert_rows(table.read(), [(0,), (1,)])


def test_rewrite_replaces_only_affected_partitions(spark, tmp_path):
    days_df = spark.range(22).select(
        "id", F.expr("DATE '2024-01-07' + CAST(nullif(id, 21) AS INT)").alias("day")
    )
    StoredTable(spark, str(tmp_path), partition_by=partition_by_week("day")).replace(
        days_df
    )
    table = StoredTable(spark, str(tmp_path))
    files_before = set(table.read().inputFiles())

    table.rewrite(
        days_df.where("id = 8"),
        lambda df: df.where("id > 7").withColumn("day", F.col("day") + 1),
    )
    assert (
        len(files_before) == 4
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_rows(table.read().select("id"), zip(set(range(22)) - {7}))
    assert_rows(
        table.read(table.partitions_of(days_df.where("id > 19"))).select("id"),
        zip(range(13, 22)),
    )

    table.rewrite(days_df, lambda df: df.limit(0))
    assert table.read().columns == ["id", "day"] and table.row_folders() == []


def test_line_numbering_handles_splits_part_files_and_special_file_names(
    spark, tmp_path
):
    long_file_lines = [f"line {number}" if number % 7 else "" for number in range(300)]
    (tmp_path / "a b+é%20[1].csv").write_text("\r\n".join(long_file_lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    (tmp_path / "file_name=big%3A1").mkdir()
    for part_file, content in (("part-1", "c\n"), ("part-0", "a\nb\n")):
        (tmp_path / "file_name=big%3A1" / part_file).write_text(content)
    files = {"a b+é%20[1].csv": long_file_lines, "big:1": "abc", "packed.csv.gz": "xy"}
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows(read_lines(spark, str(tmp_path)), expected)
    skip_files_df = spark.createDataFrame([("packed.csv.gz",)], "file_name string")
    assert_rows(
        read_lines(spark, str(tmp_path), skip_files=skip_files_df), expected[:-2]
    )


def test_pending_sites_uses_exact_match_and_treats_missing_list_as_empty(
    spark, tmp_path
):
    known_path, done_path, missing_path = (
        str(tmp_path / name) for name in ("known.txt", "done.txt", "absent.txt")
    )
    (tmp_path / "known.txt").write_text("a/\n\nb/\nb/\nc/\n")
    (tmp_path / "done.txt").write_text("a/\nB/\nc\nz/")
    assert_rows(crawl.pending_sites(spark, known_path, done_path), [("b/",), ("c/",)])
    assert crawl.pending_sites(spark, known_path, missing_path).count() == 3
    assert crawl.pending_sites(spark, missing_path, done_path).isEmpty()


def test_site_discovery_replaces_saved_sites_atomically(
    spark, odd_dir, tmp_path, monkeypatch
):
    sites_dir = str(tmp_path)
    old_url = "https://old.wiki.example/"
    original_write = TableCommit.write
    (tmp_path / "by_hand.txt").write_text(old_url)

    def crash_after_partial_write(commit, urls_df):
        original_write(commit, urls_df.where(F.col("url") != old_url))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableCommit, "write", crash_after_partial_write)
        crawl.site_discovery(spark, odd_dir, saved_sites=sites_dir)
    assert_rows(
        crawl.site_discovery(spark, odd_dir, saved_sites=sites_dir, search=False),
        [(old_url, False)],
    )

    merged_df = crawl.site_discovery(spark, odd_dir, saved_sites=sites_dir)
    assert merged_df.where("is_new").count() == 2
    assert rows(read_url_list(spark, sites_dir)) == rows(merged_df.select("url"))


def test_snapshot_stores_current_body_for_each_url(spark, odd_dir, tmp_path):
    found_df = crawl.lookup_pages(spark, odd_dir, output=str(tmp_path)).where("found")
    snapshot_df = StoredTable(spark, str(tmp_path)).read()
    assert rows(snapshot_df.select("url", "fetch_id")) == rows(
        found_df.select("url", "fetch_id")
    )
    assert (
        snapshot_df.where(F.col("url").endswith("/a.png")).first().content
        == b"\x00\xff"
    )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(
    ("master", "setting"), [("local[2]", None), ("yarn", "hdfs://store/shared/")]
)
def test_checkpoint_dir_is_set_once(master, setting):
    checkpoint_dirs = ["/set/earlier"] if setting else [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    assert new_scratch_path(session, "test") != new_scratch_path(session, "test")
    assert len(checkpoint_dirs) == 2 and checkpoint_dirs[1].startswith(
        setting or tempfile.gettempdir()
    )


def test_next_step_deletes_only_its_own_intermediate_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    first_step_df = next_step(input_df, input_df.where("id > 0"))
    first_step_files = first_step_df.inputFiles()
    assert_rows(next_step(first_step_df, first_step_df.where("id > 1")), [(2,)])
    assert input_df.count() == 3 and not any(
        folders.exists(spark, path) for path in first_step_files
    )
