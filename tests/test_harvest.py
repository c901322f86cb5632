"""Tests for the stored output and resume behavior of harvest and inventory jobs."""

import random
from datetime import date
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfwork.operators import assets, joins, wiki
from shelfwork.operators.pages import current_copies, listed_fetches
from shelfwork.operators.work_units import (
    SINGLE_SITE_LIMITS,
    WorkUnitLimits,
    pack_work_units,
)
from shelfwork.plans import harvest, listings
from shelfwork.sources import image_store, measured_log
from shelfwork.sources.image_store import NUMBERED_MANIFEST_SCHEMA, ImageStore
from shelfwork.sources.measured_log import IndexedFetchLog
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import read_crawl_list, read_table
from tests.brute_force_crawl import crawl_of
from tests.odd_pages import (
    CARS,
    CDN_URL,
    EMPTY,
    HOMES,
    CATEGORY_INDEX_PATH,
    ONE,
    TWO,
    make_article_page,
    make_category_page,
    make_fetch,
    index,
)
from tests.support import SimulatedCrash, assert_rows, stop, write_tables


def test_wiki_harvest_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path):
    store = ImageStore(spark, str(tmp_path))
    fetches_df = read_table(spark, odd_dir, "web_fetches")
    known_df, done_df = (
        read_crawl_list(spark, odd_dir, name) for name in ("known_sites", "done_sites")
    )
    stored_files_df = read_crawl_list(spark, odd_dir, "stored_files", column="path")

    with patch.object(store.ledger, "append", stop), pytest.raises(SimulatedCrash):
        partial_fetches_df = fetches_df.where(~F.col("url").contains("b.JPG"))
        harvest.harvest_wikis(
            store,
            partial_fetches_df,
            known_df.where(F.col("url") == ONE),
            done_df,
            stored_files_df,
        )
    assert store.manifest().count() == 3 and store.ledger.read().isEmpty()

    harvest.harvest_wikis(
        store,
        fetches_df,
        known_df,
        done_df,
        stored_files_df,
        WorkUnitLimits(unit_sites=2),
    )
    files = sorted(tmp_path.rglob("*"))
    harvest.harvest_wikis(store, fetches_df, known_df, done_df, stored_files_df)
    assert sorted(tmp_path.rglob("*")) == files

    assert_rows(store.manifest().drop("name"), crawl_of(odd_dir).wiki_image_manifest())
    assert_rows(store.ledger.read(), [(ONE,), (TWO,), (EMPTY,)])
    assert sorted(bytes(row.content) for row in store.blobs.read().collect()) == [
        b"",
        b"\x00\xff",
    ]
    progress_df = harvest.harvest_progress(spark, str(tmp_path)).select(
        "site_url", "times_begun", "finished_run"
    )
    assert_rows(progress_df, [(ONE, 2, 2), (TWO, 1, 2), (EMPTY, 1, 2)])
    assert_rows(
        store.skipped().where(F.col("site_url") == TWO).drop("site_url"),
        [
            ("index", f"{TWO}{CATEGORY_INDEX_PATH}character", "missing"),
            ("content", f"{ONE}wiki/Gone", "missing"),
            ("content", f"{ONE}wiki/Untitled", "untitled"),
            ("content", f"{ONE}wiki/Blockless", "blockless"),
            ("image", f"{CDN_URL}/lost.bmp", "missing"),
            ("image", f"{CDN_URL}/latest/?cb=2", "missing"),
            ("image", f"{CDN_URL}/empty.png", "no_content"),
        ],
    )


def make_wiki(site, images_per_page):
    """Build fetch records for a synthetic wiki with one article per list of image IDs."""
    pages = [f"{site}wiki/Page{number}" for number in range(len(images_per_page))]
    return [
        make_fetch(
            f"{site}{CATEGORY_INDEX_PATH}character", index("/wiki/Category:Characters")
        ),
        make_fetch(f"{site}wiki/Category:Characters", make_category_page(*pages)),
        *(
            make_fetch(
                page,
                make_article_page(
                    *(f"{CDN_URL}/{image_id}.png" for image_id in image_ids)
                ),
            )
            for page, image_ids in zip(pages, images_per_page)
        ),
    ]


def write_crawl_tables(base_dir, wikis, contents):
    fetches = [
        page for site, images in wikis.items() for page in make_wiki(site, images)
    ]
    fetches += [
        make_fetch(f"{CDN_URL}/{image_id}.png", content=content)
        for image_id, content in enumerate(contents)
    ]
    sites = [("known_sites", site) for site in wikis]
    return write_tables(
        base_dir / "data",
        web_fetches=[(n, *row) for n, row in enumerate(fetches)],
        crawl_lists=sites,
    )


def crash_after_calls(module, name, after):
    """Patch a function to run normally for `after` calls, then raise SimulatedCrash."""
    original, calls = getattr(module, name), count()
    return patch.object(
        module,
        name,
        lambda *args, **kwargs: (original if next(calls) < after else stop)(
            *args, **kwargs
        ),
    )


def test_image_content_is_deduplicated_across_pages_urls_and_sites(spark, tmp_path):
    banner = random.Random(0).randbytes(50_000)
    data_dir = write_crawl_tables(
        tmp_path, {ONE: [[0]] * 1000, TWO: [[1, 2]]}, [banner, banner, b"other"]
    )
    manifest_df = harvest.wiki_image_manifest(
        spark, data_dir, bound=SINGLE_SITE_LIMITS, output=f"{tmp_path}/store"
    )
    assert_rows(manifest_df.drop("name"), crawl_of(data_dir).wiki_image_manifest())

    assert (
        sum(
            path.read_bytes().count(banner[1000:1100])
            for path in (tmp_path / "store").rglob("part-*")
        )
        == 1
    )
    images_df = ImageStore(spark, f"{tmp_path}/store").images("site = 'two'")
    assert [bytes(row.content) for row in images_df.sort("pos").collect()] == [
        banner,
        b"other",
    ]


def test_crash_during_traversal_retries_one_work_unit_without_reindexing(
    spark, tmp_path
):
    data_dir = write_crawl_tables(
        tmp_path, {ONE: [[0]] * 5, TWO: [[1]] * 5}, [b"a", b"b"]
    )
    limits = WorkUnitLimits(unit_bytes=2000, unit_fetches=6)
    store_dir = f"{tmp_path}/store"
    with crash_after_calls(harvest, "WikiWalk", after=1), pytest.raises(SimulatedCrash):
        harvest.wiki_image_manifest(spark, data_dir, bound=limits, output=store_dir)
    index_table = StoredTable(spark, f"{store_dir}/measured_fetches")
    assert len(index_table.changes()) == 3

    with patch.object(
        IndexedFetchLog, "parse", autospec=True, side_effect=IndexedFetchLog.parse
    ) as parse_spy:
        harvest.wiki_image_manifest(spark, data_dir, bound=limits, output=store_dir)
    parsed_hosts = {
        row.host for call in parse_spy.call_args_list for row in call.args[1].collect()
    }
    assert parsed_hosts == {"two.wiki.example"} and len(index_table.changes()) == 3
    assert_rows(
        harvest.harvest_progress(spark, store_dir),
        [(ONE, 1, 1, 5, 5), (TWO, 2, 2, 5, 5)],
    )


def test_oversized_site_is_processed_in_resumable_batches(spark, tmp_path):
    contents = [bytes([image_id]) * 500 for image_id in range(40)]
    data_dir = write_crawl_tables(
        tmp_path, {ONE: [[image_id] for image_id in range(40)]}, contents
    )
    limits = WorkUnitLimits(unit_bytes=6000)
    store = ImageStore(spark, f"{tmp_path}/store")

    def crash_during_second_batch(*args):
        return (
            stop()
            if 0 < store.manifest().count() < store.blobs.read().count()
            else listed_fetches(*args)
        )

    with patch.object(
        image_store, "listed_fetches", crash_during_second_batch
    ), pytest.raises(SimulatedCrash):
        harvest.wiki_image_manifest(spark, data_dir, bound=limits, output=store.folder)
    remaining_count = 40 - store.manifest().count()

    with patch.object(
        IndexedFetchLog, "parse", autospec=True, side_effect=IndexedFetchLog.parse
    ) as parse_spy:
        manifest_df = harvest.wiki_image_manifest(spark, data_dir, output=store.folder)
    assert parse_spy.call_args.args[1].count() == remaining_count
    assert_rows(manifest_df.drop("name"), crawl_of(data_dir).wiki_image_manifest())
    assert (
        sorted(bytes(row.content) for row in store.blobs.read().collect()) == contents
    )


def test_index_lookup_without_broadcast_excludes_deleted_fetches(
    spark, odd_dir, tmp_path, monkeypatch
):
    fetches_df = read_table(spark, odd_dir, "web_fetches")
    IndexedFetchLog(fetches_df, str(tmp_path), 1000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    remaining_df = fetches_df.where("fetch_id % 5 > 0")
    urls_df = fetches_df.select("url").where("fetch_id % 2 = 0")
    expected = (
        urls_df.join(current_copies(remaining_df), "url", "left")
        .select("url", "fetch_id")
        .collect()
    )
    assert_rows(
        IndexedFetchLog(remaining_df, str(tmp_path), 1000)
        .look_up(urls_df)
        .select("url", "fetch_id"),
        expected,
    )


def test_current_copies_are_recomputed_only_when_log_changes(spark, odd_dir, tmp_path):
    fetches_df = read_table(spark, odd_dir, "web_fetches")
    first_id, second_id = (
        row.fetch_id for row in current_copies(fetches_df).sort("url").take(2)
    )
    log_df, same_size_df = (
        fetches_df.where(F.col("fetch_id") != excluded_id)
        for excluded_id in (first_id, second_id)
    )
    with patch.object(
        measured_log, "last_per_key", wraps=measured_log.last_per_key
    ) as dedup_spy:
        for df, expected_calls in [
            (log_df, 1),
            (log_df.repartition(3), 1),
            (same_size_df, 2),
            (fetches_df, 3),
            (log_df.limit(0), 4),
        ]:
            copies_df = IndexedFetchLog(df, str(tmp_path), 1000).copies
            assert_rows(
                copies_df.select("url", "fetched_at", "fetch_id"),
                current_copies(df).collect(),
            )
            assert dedup_spy.call_count == expected_calls


def test_pages_in_one_input_split_are_parsed_in_parallel(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    # Write a synthetic log with one file per core; only pages in the first file are requested.
    spark.range(0, 1000 * cores, numPartitions=cores).select(
        F.col("id").alias("fetch_id"),
        F.concat(F.lit(f"{ONE}wiki/Page"), "id").alias("url"),
        F.expr("TIMESTAMP_NTZ '2024-12-01'").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.rpad(F.lit(make_article_page(f"{CDN_URL}/0.png")), 1000, " ").alias("html"),
        F.lit(None).cast("binary").alias("content"),
    ).write.parquet(f"{tmp_path}/log")
    log = IndexedFetchLog(
        spark.read.parquet(f"{tmp_path}/log"), f"{tmp_path}/index", 1000 * cores
    )
    parsed_df = log.parse(log.copies.where("fetch_id < 1000"), [wiki.ARTICLE])
    pages = parsed_df.select(
        "fetch_id", "article.sources", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(page[:2] for page in pages) == [
        (fetch_id, [f"{CDN_URL}/0.png", ""]) for fetch_id in range(1000)
    ]
    assert len({page.task for page in pages}) == min(cores, 4)


def test_only_single_site_work_units_may_exceed_limits(spark):
    sizes = [0, 0, 0, 0, 0, 30, 45, 20, 500, 10, 51, 50, 50, 5]
    sites_df = spark.range(1).select(F.posexplode(F.lit(sizes)).alias("url", "bytes"))
    units = [
        sorted(unit.collect())
        for unit in pack_work_units(
            sites_df, WorkUnitLimits(unit_bytes=100, unit_sites=4)
        )
    ]
    assert [site.bytes for unit in units for site in unit] == sizes and len(units) < 11
    assert all(
        len(unit) == 1 or (len(unit) <= 4 and sum(site.bytes for site in unit) <= 100)
        for unit in units
    )


def test_digest_names_do_not_collide_with_previous_harvest(spark):
    image_df = spark.sql("SELECT 'one' AS site, 'png' AS format, 1 AS pos")
    first_df = assets.assign_digest_names(
        image_df, spark.sql("SELECT 'one/x.png' AS path"), ["pos"]
    )
    second_df = assets.assign_digest_names(
        image_df, first_df.select(assets.file_path()), ["pos"]
    )
    assert (
        second_df.first().name
        == first_df.first().name.replace("-1.png", "-2.png")
        != first_df.first().name
    )


def test_numbered_harvest_is_idempotent(spark, odd_dir, tmp_path):
    harvest.index_image_manifest(spark, odd_dir, output=str(tmp_path))
    harvest.index_image_manifest(spark, odd_dir, output=str(tmp_path))
    images_df = ImageStore(spark, str(tmp_path), NUMBERED_MANIFEST_SCHEMA).images()
    assert [(row.name, bytes(row.content)) for row in images_df.collect()] == [
        ("1000.png", b"sprite")
    ]
    with pytest.raises(ValueError, match="number"):
        harvest.index_image_manifest(spark, odd_dir, image_pattern="/sprite.png")


def test_vehicle_inventory_follows_all_links_and_reports_missing_urls(
    spark, odd_dir, tmp_path
):
    inventory_df = listings.vehicle_inventory(
        spark,
        odd_dir,
        seeds=[f"{CARS}/used", f"{CARS}/never", "https://elsewhere.example/"],
        allowed_domains=["a.motors.example"],
        all_links=True,
        output=str(tmp_path),
    )
    assert_rows(
        inventory_df.select("url"),
        [(f"{CARS}/{page}",) for page in ("1", "2", "second", "sold")],
    )
    missing_df = StoredTable(spark, f"{tmp_path}/missing_urls").read()
    assert_rows(
        missing_df,
        [
            ("listing", f"{CARS}/never"),
            ("detail", "https://shop.a.motors.example/missing"),
        ],
    )


def test_property_inventory_stores_details_as_map(spark, odd_dir, tmp_path):
    listings.property_inventory(spark, odd_dir, output=str(tmp_path))
    records = {
        row.url: row.details
        for row in StoredTable(spark, f"{tmp_path}/records").read().collect()
    }
    assert (
        records[f"{HOMES}/2?MarketEval"] == {"a": "3", "b": "2"}
        and records[f"{HOMES}/4"] == {}
    )
    missing_df = StoredTable(spark, f"{tmp_path}/missing_urls").read()
    assert_rows(
        missing_df,
        [
            ("seed", f"{HOMES}/never"),
            ("listing", f"{HOMES}/l3"),
            ("detail", f"{HOMES}/gone"),
        ],
    )


def test_vehicle_upsert_is_idempotent_regardless_of_crawl_boundaries(
    spark, odd_dir, tmp_path
):
    listings.vehicle_table_upsert(spark, odd_dir, crawl_starts=[], output=str(tmp_path))
    result_df = listings.vehicle_table_upsert(
        spark, odd_dir, crawl_starts=[date(2024, 12, 5)], output=str(tmp_path)
    )
    assert_rows(result_df, crawl_of(odd_dir).vehicle_table_upsert())
