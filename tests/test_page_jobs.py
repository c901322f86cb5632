"""Test the HTML parsing jobs against a brute-force, page-by-page reference crawl."""

from datetime import datetime

import pytest

from shelfwork.plans import crawl, harvest, listings, wiki
from tests.brute_force_crawl import crawl_of, search_url
from tests.support import assert_rows, write_tables

JOBS = [
    crawl.extract_links,
    crawl.fetch_queue,
    crawl.search_hits,
    harvest.index_image_manifest,
    harvest.primary_images,
    harvest.wiki_search_and_harvest,
    listings.follow_pagination,
    listings.listing_crawl_report,
    listings.listing_links,
    listings.property_changes,
    listings.property_detail_table,
    listings.property_inventory,
    listings.property_records,
    listings.vehicle_inventory,
    listings.vehicle_records,
    listings.vehicle_stock_summary,
    listings.vehicle_table_upsert,
    wiki.article_images,
    wiki.category_closure,
    wiki.category_links,
    wiki.category_members,
    wiki.category_page_counts,
    wiki.refetch_queue,
    wiki.unique_asset_names,
    wiki.wiki_site_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference(spark, data_dir, job):
    expected = list(getattr(crawl_of(data_dir), job.__name__)())
    assert expected
    assert_rows(job(spark, data_dir), expected)


def test_wiki_image_manifest_assigns_unique_unused_filenames(spark, data_dir):
    reference = crawl_of(data_dir)
    manifest_df = harvest.wiki_image_manifest(spark, data_dir)
    assert_rows(manifest_df.drop("name"), reference.wiki_image_manifest())

    images = manifest_df.collect()
    paths = {f"{image.site}/{image.name}" for image in images}
    assert len(paths) == len(images) > 0
    assert not paths & reference.lists["stored_files"]
    assert all(image.name.endswith(f".{image.format}") for image in images)


def test_site_discovery_matches_reference(spark, data_dir, tmp_path):
    reference = crawl_of(data_dir)
    (tmp_path / "sites.txt").write_text("\n\n".join(reference.lists["known_sites"]))
    assert_rows(
        crawl.site_discovery(spark, data_dir, saved_sites=str(tmp_path)),
        reference.site_discovery(),
    )


def write_fetch_log(output_dir, fetches, **lists):
    """Write synthetic (url, status, html, content) fetches with a fixed timestamp, and one row per crawl list."""
    rows = [
        (fetch_id, url, datetime(2024, 12, 1), *response)
        for fetch_id, (url, *response) in enumerate(fetches)
    ]
    return write_tables(output_dir, web_fetches=rows, crawl_lists=list(lists.items()))


def test_fetch_queue_keeps_url_after_repeated_failures(spark, tmp_path):
    assert_rows(
        crawl.fetch_queue(
            spark, write_fetch_log(tmp_path, [("u", 503, None, None)] * 12)
        ),
        [("u", 12, 503)],
    )


def test_search_hits_deduplicates_sites_within_result_page(spark, tmp_path):
    site = "https://one.wiki.example/"
    page = (
        search_url("cats", 1),
        200,
        f'<a class="result-link" href="{site}"></a>' * 2,
        None,
    )
    assert_rows(
        crawl.search_hits(
            spark, write_fetch_log(tmp_path, [page], search_terms="cats")
        ),
        [("cats", 1, site)],
    )


def test_primary_images_excludes_null_content(spark, tmp_path):
    fetches = [
        (
            "http://s/",
            200,
            "<option value=/dex-bw/1.shtml><option value=/dex-bw/2.shtml>",
            None,
        )
    ]
    for sprite_id, content in ((1, None), (2, b"")):
        fetches.append(
            (
                f"http://s/dex-bw/{sprite_id}.shtml",
                200,
                f"<img src=/blackwhite/sprite/{sprite_id}.png>",
                None,
            )
        )
        fetches.append(
            (f"http://s/blackwhite/sprite/{sprite_id}.png", 200, None, content)
        )
    images_df = harvest.primary_images(
        spark, write_fetch_log(tmp_path, fetches, sprite_starts="http://s/")
    )
    assert_rows(images_df.select("name"), [("2.png",)])


def test_property_changes_compares_against_last_valid_visit(spark, tmp_path):
    def visit(**details):
        items = (
            f"<div id=PropDetailItem><div>{name}:</div><div>{text}</div></div>"
            for name, text in details.items()
        )
        return (
            "u",
            200,
            "<div id=ia_address><h1>1 Main</h1></div>" + "".join(items),
            None,
        )

    visits = [
        visit(Price=9, Pool="yes"),
        visit(Price=9, Pool="yes"),
        visit(Price=""),
        visit(),
        visit(Price=8, Lot=1),
    ]
    expected = [
        (4, "Price", "changed", "9", "8"),
        (4, "Pool", "removed", "yes", None),
        (4, "Lot", "added", None, "1"),
    ]
    assert_rows(
        listings.property_changes(spark, write_fetch_log(tmp_path, visits)).drop(
            "url", "fetched_at"
        ),
        expected,
    )
