"""Check that lookups avoid shuffling page bodies, even when keys cannot be broadcast. The fetch log is synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwork.operators import bloom, joins, pages
from shelfwork.plans import crawl, crawl_sql
from shelfwork.sources import page_snapshot
from shelfwork.sources.page_snapshot import PageSnapshot, choose_bucket_count
from tests.odd_pages import ONE
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    settings,
    count_shuffled_rows,
)

URLS, FETCHES = 20_000, 50_000
LATEST_PAGES = [
    (fetch_id, f"page {fetch_id}") for fetch_id in range(FETCHES - URLS, FETCHES)
]


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log") / "fetches")
    spark.range(FETCHES).selectExpr(
        "id AS fetch_id",
        f"concat('https://a.example/', id % {URLS}) AS url",
        "TIMESTAMP_NTZ '2024-12-01' AS fetched_at",
        "200 AS http_status",
        "concat('page ', id) AS html",
        "binary(NULL) AS content",
    ).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "broadcast_bytes, filter_bytes, most_shuffled",
    [
        (0, bloom.FILTER_BYTES, FETCHES // 200),
        (4000, bloom.FILTER_BYTES, 0),
        (0, 8000, FETCHES // 2),
    ],
    ids=[
        "exact join of the doubtful",
        "broadcast of the undecided",
        "overfull filters",
    ],
)
def test_current_bodies_drops_stale_fetches_with_bounded_shuffle(
    log, no_broadcasts, monkeypatch, broadcast_bytes, filter_bytes, most_shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bloom, "FILTER_BYTES", filter_bytes)
    current_df = pages.current_bodies(log).select("fetch_id", "html")
    assert count_shuffled_rows(current_df, "html") <= most_shuffled
    assert_rows(current_df, LATEST_PAGES)


def test_plain_anti_join_shuffles_all_page_bodies(log, no_broadcasts):
    assert (
        count_shuffled_rows(
            log.join(log.select("fetch_id").limit(5), "fetch_id", "left_anti"), "html"
        )
        == FETCHES
    )


def test_keep_keys_returns_exact_matches(log, no_broadcasts):
    df = log.select(F.nullif("fetch_id", F.lit(7)).alias("fetch_id"), "html")
    matched_df = bloom.keep_keys(
        df, df.select("fetch_id").where("coalesce(fetch_id % 3, 0) = 0")
    )
    assert count_shuffled_rows(matched_df, "html") < FETCHES // 200
    assert_rows(matched_df.select("fetch_id"), zip(range(0, FETCHES, 3)))


def test_listed_fetches_pushes_down_id_ranges(spark, log, no_broadcasts):
    ids = [*range(100, 120), 40_000, *range(10**6, 10**8, 10**6)]
    matched_df = pages.listed_fetches(
        log, spark.createDataFrame(pa.table({"fetch_id": ids}))
    )
    assert_rows(matched_df.select("fetch_id"), zip(ids[:21]))
    assert (
        "And(GreaterThanOrEqual(fetch_id,100),LessThanOrEqual(fetch_id,"
        in get_executed_plan(matched_df)
    )
    assert_rows(pages.listed_fetches(log, log.limit(0)), [])


def test_snapshot_lookup_does_not_shuffle_or_sort_pages(
    spark, log, no_broadcasts, tmp_path
):
    folder = f"{tmp_path}/it's here"
    tables_before = spark.catalog.listTables()
    with pytest.raises(FileNotFoundError):
        PageSnapshot(spark, folder).read()
    PageSnapshot(spark, folder).replace(log, buckets=5)
    snapshot = PageSnapshot(spark, folder)

    urls_df = spark.range(30_000).selectExpr(
        "concat('https://a.example/', least(id, 25000)) AS url"
    )
    result_df = snapshot.look_up(urls_df).select("fetch_id", "html", "found")
    assert count_shuffled_rows(result_df, "html") == 0 and not re.search(
        "Sort|Broadcast", get_executed_plan(result_df)
    )
    assert_rows(
        result_df,
        [*((*page, True) for page in LATEST_PAGES), *[(None, None, False)] * 5001],
    )
    single_page_df = (
        snapshot.read().where("url = 'https://a.example/1'").groupBy("url").count()
    )
    assert "SelectedBucketsCount: 1 out of 5" in get_executed_plan(single_page_df)
    assert (
        spark.catalog.listTables() == tables_before
        and len(snapshot.read().inputFiles()) <= 25
    )
    assert choose_bucket_count(100 * 1024**4) == 1810


def test_stored_pages_looks_up_urls_from_file_in_saved_snapshot(
    spark, odd_dir, tmp_path
):
    crawl.lookup_pages(spark, odd_dir, output=f"{tmp_path}/snapshot")
    (tmp_path / "urls.txt").write_text(f"{ONE}wiki/Untitled\n\n{ONE}wiki/Gone\n")
    result_df = crawl.stored_pages(
        spark, f"{tmp_path}/snapshot", f"{tmp_path}/urls.txt"
    )
    assert_rows(
        result_df.select("url", "found"),
        [(f"{ONE}wiki/Untitled", True), (f"{ONE}wiki/Gone", False)],
    )


@pytest.mark.parametrize("page_bytes", [100, 1000])
def test_bytes_per_write_task_stay_bounded_as_snapshot_grows(
    spark, log, tmp_path, monkeypatch, page_bytes
):
    monkeypatch.setattr(page_snapshot, "WRITER_BYTES", 800_000)
    snapshot = PageSnapshot(spark, str(tmp_path))
    snapshot.replace(log.withColumn("html", F.rpad("html", page_bytes, " ")), buckets=2)

    stored_df = snapshot.read().withColumn("file", F.input_file_name())
    grouped_by_task = stored_df.groupBy(F.regexp_extract("file", "/part-([0-9]+)-", 1))
    task_stats = grouped_by_task.agg(
        F.sum(F.length("html")), F.count_distinct("file")
    ).collect()
    assert all(
        size_bytes <= 800_000 and file_count == 1
        for _, size_bytes, file_count in task_stats
    )
    assert_rows(snapshot.look_up(log).select("fetch_id", F.rtrim("html")), LATEST_PAGES)


def test_start_pages_reads_buckets_written_by_multiple_tasks(
    spark, odd_dir, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(page_snapshot, "WRITER_BYTES", 1000)
    result_df = crawl.start_pages(spark, odd_dir)
    task_ids = set(
        re.findall(r"/rows/part-([0-9]+)-", " ".join(result_df.inputFiles()))
    )
    assert (
        len(task_ids) > page_snapshot.MIN_BUCKETS
        and count_shuffled_rows(result_df, "html") == 0
    )
    assert_matches_sql(result_df, crawl_sql.START_PAGES, odd_dir)


@pytest.mark.parametrize(
    "broadcast_bytes, most_shuffled", [(joins.BROADCAST_BYTES, 0), (0, URLS // 200)]
)
def test_oversized_lookup_avoids_shuffled_hash_join(
    spark, log, tmp_path, monkeypatch, broadcast_bytes, most_shuffled
):
    snapshot = PageSnapshot(spark, str(tmp_path))
    snapshot.replace(log.union(log.where(f"fetch_id = {FETCHES - 2}")), buckets=1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    unknown_df = spark.range(10_000).selectExpr(
        "concat('https://b.example/', nullif(id, 0), repeat('/x', 2000)) AS url"
    )

    result_df = snapshot.look_up(
        log.where("fetch_id % 2 = 0").select("url").union(unknown_df)
    )
    assert result_df.dtypes == snapshot.look_up(log).dtypes
    result_df = result_df.select(F.isnull("url"), "fetch_id", "html", "found")
    assert count_shuffled_rows(
        result_df, "html"
    ) <= most_shuffled and "ShuffledHashJoin" not in get_executed_plan(result_df)
    expected_matches = [
        (False, *page, True) for page in [*LATEST_PAGES[::2], LATEST_PAGES[-2]]
    ]
    assert_rows(
        result_df,
        [
            *expected_matches,
            (True, None, None, False),
            *[(False, None, None, False)] * 9999,
        ],
    )


def test_start_pages_matches_sql_with_oversized_lookup(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(page_snapshot, "LOOKUP_BYTES", 0)
    assert_matches_sql(
        crawl.start_pages(spark, odd_dir), crawl_sql.START_PAGES, odd_dir
    )
