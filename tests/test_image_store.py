"""Tests for image store usage and audit reports, using synthetic images and simulated corruption."""

from collections import defaultdict
from hashlib import sha256

import pytest

from shelfwork.plans import harvest
from shelfwork.sources.image_store import NUMBERED_MANIFEST_SCHEMA, ImageStore
from tests.support import assert_rows


def digest(content):
    return sha256(content).hexdigest()


def make_image_store(spark, store_dir, images, blobs):
    store = ImageStore(spark, str(store_dir), NUMBERED_MANIFEST_SCHEMA)
    entries = [
        (site, name, None, None, len(content), digest(content))
        for site, name, content in images
    ]
    store.entries.append(spark.createDataFrame(entries, store.entries.schema))
    store.blobs.append(
        spark.createDataFrame(
            [(digest(expected), actual) for expected, actual in blobs],
            store.blobs.schema,
        )
    )
    return store


def test_usage_distinguishes_shared_from_site_exclusive_bytes(spark, tmp_path):
    images = [
        ("a", "1", b"logo"),
        ("a", "2", b"logo"),
        ("a", "3", b"map"),
        ("b", "1", b"logo"),
        (None, "1", b""),
    ]
    store = make_image_store(
        spark,
        tmp_path,
        images,
        [(content, content) for content in (b"logo", b"map", b"")],
    )
    assert_rows(
        store.usage(),
        [("a", 3, 11, 2, 7, 3), ("b", 1, 4, 1, 4, 0), (None, 1, 0, 1, 0, 0)],
    )
    assert store.audit().isEmpty()


def test_audit_detects_each_fault_type(spark, tmp_path):
    contents = [b"sound", b"lost", b"lost", b"changed", b"emptied", b"twice"]
    blobs = [(content, content) for content in (b"sound", b"twice", b"twice", b"spare")]
    blobs += [(b"changed", b"chang3d"), (b"emptied", None)]
    make_image_store(
        spark,
        tmp_path,
        [("a", str(number), content) for number, content in enumerate(contents)],
        blobs,
    )
    assert_rows(
        harvest.audit_images(spark, str(tmp_path)),
        [
            (digest(b"lost"), "missing", 2, "a/1"),
            (digest(b"changed"), "damaged", 1, "a/3"),
            (digest(b"emptied"), "damaged", 1, "a/4"),
            (digest(b"twice"), "repeated", 1, "a/5"),
            (digest(b"spare"), "unused", 0, None),
        ],
    )


def test_audit_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        harvest.audit_images(spark, str(tmp_path))


def test_storage_report_matches_stored_content(spark, odd_dir, tmp_path):
    report_df = harvest.wiki_storage_report(spark, odd_dir, output=str(tmp_path))
    site_images = defaultdict(list)
    for image in ImageStore(spark, str(tmp_path)).images().collect():
        site_images[image.site].append(bytes(image.content))

    def compute_expected_usage(site):
        images = site_images[site]
        distinct = set(site_images[site])
        exclusive = distinct.difference(
            *(site_images[other] for other in site_images if other != site)
        )
        return (
            site,
            len(images),
            sum(map(len, images)),
            len(distinct),
            sum(map(len, distinct)),
            sum(map(len, exclusive)),
        )

    assert site_images and harvest.audit_images(spark, str(tmp_path)).isEmpty()
    assert_rows(report_df, map(compute_expected_usage, site_images))
