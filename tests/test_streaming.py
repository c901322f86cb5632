"""Streaming results match batch results regardless of input batching, arrival order and restarts."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.page_parts import VEHICLE_TITLE
from shelfwork.sources.stored import StoredTable
from shelfwork.streaming import crawl, crawl_sql, sales, sales_sql
from tests.brute_force_crawl import crawl_of
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    settings,
    stop,
    write_rows,
)


def deliver_in_two_batches(job, base_dir, table, newest_first=False):
    """Run the job on two batches of alternating rows, so that consecutive versions arrive in different runs."""
    batches = [TABLES[table][0::2], TABLES[table][1::2]]
    for batch_id, batch_rows in enumerate(batches[::-1] if newest_first else batches):
        write_rows(f"{base_dir}/in/{batch_id}.parquet", table, batch_rows)
        result = job(source=f"{base_dir}/in", output=f"{base_dir}/out")
        if job.func is not crawl.resume_extraction:
            assert rows(
                StoredTable(result.sparkSession, f"{base_dir}/out/table").read()
            ) == rows(result)
    return result


parametrize_arrival_order = pytest.mark.parametrize("newest_first", [False, True])


def test_review_totals(spark, odd_dir, tmp_path):
    totals = deliver_in_two_batches(
        partial(sales.stream_review_totals, spark, odd_dir), tmp_path, "entry_sales"
    )
    assert_matches_sql(totals, sales_sql.REVIEW_TOTALS, odd_dir)


def test_tag_comparison(spark, odd_dir, tmp_path):
    totals = deliver_in_two_batches(
        partial(sales.stream_tag_comparison, spark, odd_dir), tmp_path, "weekly_facts"
    )
    assert_matches_sql(totals, sales_sql.TAG_COMPARISON, odd_dir)


@parametrize_arrival_order
def test_fact_upsert_keeps_latest_version(spark, odd_dir, tmp_path, newest_first):
    facts = deliver_in_two_batches(
        partial(sales.stream_fact_upsert, spark), tmp_path, "weekly_facts", newest_first
    )
    assert_matches_sql(facts, sales_sql.LATEST_FACTS, odd_dir)


@parametrize_arrival_order
def test_sold_vehicle_stays_deleted(spark, odd_dir, tmp_path, newest_first):
    records = deliver_in_two_batches(
        partial(crawl.stream_vehicle_records, spark),
        tmp_path,
        "web_fetches",
        newest_first,
    )
    assert_rows(records, crawl_of(odd_dir).vehicle_records())


def test_vehicle_batch_with_edge_cases_is_scanned_at_most_three_times(
    spark, tmp_path, monkeypatch
):
    # Synthetic fetches: a failed refetch, a refetch with a null body, an empty page and a null URL.
    vehicle_html = f'<div id="{VEHICLE_TITLE}">'
    retained_url = "https://a.example/1"
    null_body_url = "https://a.example/2"
    responses = [
        (retained_url, 200, vehicle_html),
        (retained_url, None, None),
        (null_body_url, 200, vehicle_html),
        (null_body_url, 200, None),
    ]
    responses += [("https://b.example/", 200, ""), (None, 200, vehicle_html)]
    fetches = [
        (n, url, datetime(2024, 12, 1), status, html, None)
        for n, (url, status, html) in enumerate(responses)
    ] * 2
    write_rows(f"{tmp_path}/in/0.parquet", "web_fetches", fetches)
    original_stop, progress = StreamingQuery.stop, []

    def record_progress_and_stop(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    records = crawl.stream_vehicle_records(
        spark, source=f"{tmp_path}/in", output=f"{tmp_path}/out"
    )
    assert_rows(records.select("url"), [(retained_url,)] * 2)
    assert 0 < sum(batch.numInputRows for batch in progress) <= 3 * len(fetches)


def test_links_are_extracted_once_per_fetch(spark, odd_dir, tmp_path):
    deliver_in_two_batches(
        partial(crawl.resume_extraction, spark), tmp_path, "web_fetches"
    )
    links = crawl.resume_extraction(
        spark, source=f"{tmp_path}/in", output=f"{tmp_path}/out"
    )
    assert_rows(links, crawl_of(odd_dir).resume_extraction())


def test_url_deduplication_keeps_row_from_earliest_batch(spark, tmp_path):
    fetches = TABLES["web_fetches"]
    deduplicated = deliver_in_two_batches(
        partial(crawl.stream_dedupe_urls, spark), tmp_path, "web_fetches"
    ).collect()
    assert sorted(url for url, _ in deduplicated) == sorted(
        {fetch[1] for fetch in fetches}
    )
    for url, fetch_id in deduplicated:
        first_batch_ids, second_batch_ids = (
            [fetch[0] for fetch in fetches[start::2] if fetch[1] == url]
            for start in (0, 1)
        )
        assert fetch_id in (first_batch_ids or second_batch_ids)


def write_request_batch(base_dir, batch_id):
    """Write synthetic requests for 30 URLs, 10 of which overlap with the previous batch."""
    url_ids = range(20 * batch_id, 20 * batch_id + 30)
    requests = [
        (
            1000 * batch_id + n,
            f"https://a.example/{n}",
            datetime(2024, 12, 1),
            None,
            None,
            None,
        )
        for n in url_ids
    ]
    write_rows(f"{base_dir}/in/.{batch_id}", "web_fetches", requests)
    (base_dir / "in" / f".{batch_id}").rename(base_dir / "in" / f"{batch_id}.parquet")


def expected_first_requests(num_batches):
    return [
        (f"https://a.example/{n}", 1000 * max((n - 10) // 20, 0) + n)
        for n in range(20 * num_batches + 10)
    ]


def test_deduplication_cost_stays_constant_over_fifty_batches(
    spark, tmp_path, monkeypatch
):
    original_append = StoredTable.append
    plans = []
    job = partial(crawl.stream_dedupe_urls, spark, source=f"{tmp_path}/in")

    def append_and_write_next_batch(table, requests, label):
        original_append(table, requests, label)
        plans.append(requests._jdf.queryExecution().toRdd().toDebugString())
        write_request_batch(tmp_path, int(label) + 1) if len(plans) < 50 else stop()

    write_request_batch(tmp_path, 0)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), monkeypatch.context() as patch:
        patch.setattr(StoredTable, "append", append_and_write_next_batch)
        with pytest.raises(StreamingQueryException):
            job(output=f"{tmp_path}/out", poll_seconds=0)
    changelog_sizes = {
        int(path.stem): path.stat().st_size
        for path in tmp_path.rglob("[0-9]*.changelog")
    }
    assert changelog_sizes[50] < 1.5 * changelog_sizes[1]
    assert (
        plans[49].count("FileScanRDD") == 1
        and "StateStoreRDD" in plans[49]
        and "Python" not in plans[49]
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    # The last batch was written but not committed to the checkpoint, so it is replayed before the next one.
    write_request_batch(tmp_path, 50)
    assert_rows(job(output=f"{tmp_path}/out"), expected_first_requests(51))


def test_replaying_merged_batch_after_failure_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = partial(crawl.stream_fetch_errors, spark)
    original_rewrite = StoredTable.rewrite
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            StoredTable,
            "rewrite",
            lambda *args, label: stop(original_rewrite(*args, label)),
        )
        deliver_in_two_batches(job, tmp_path, "web_fetches")
    assert StoredTable(spark, f"{tmp_path}/out/table").exists()
    assert_matches_sql(
        deliver_in_two_batches(job, tmp_path, "web_fetches"),
        crawl_sql.FETCH_ERRORS,
        odd_dir,
    )


def test_fact_upsert_rewrites_only_affected_week_partition(spark, tmp_path):
    files = []
    for batch_id, days in enumerate([(7, 14, 21), (14,)]):
        facts = [
            (
                "A",
                "de",
                date(2024, 1, day),
                Decimal(batch_id),
                None,
                datetime(2024, 2, 1 + batch_id),
            )
            for day in days
        ]
        write_rows(f"{tmp_path}/in/{batch_id}.parquet", "weekly_facts", facts)
        table = sales.stream_fact_upsert(
            spark, source=f"{tmp_path}/in", output=f"{tmp_path}/out"
        )
        files.append(set(table.inputFiles()))
    assert len(files[0] & files[1]) == 2
    assert_rows(
        table.selectExpr("day(week_beginning)", "sales_1p"), [(7, 0), (14, 1), (21, 0)]
    )
