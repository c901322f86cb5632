"""Tests for WARC round trips and the fixity audit, using synthetic pages and simulated corruption."""

import gzip
import io
import random
import shutil
from collections import Counter
from datetime import datetime
from functools import partial
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwork.llm.corpus import SCHEMAS, create_small_dataframe
from shelfwork.llm.fixity import MerkleTree, audit
from shelfwork.llm.jobs import audit_replica
from shelfwork.llm.warc import scan_archive, serialize_warc_record, write_warc
from tests.llm.corpora import generate_text
from tests.support import assert_rows

TIMESTAMP = datetime(2025, 1, 1)
PAGES = [
    (page_id, f"https://a.example/{page_id}", generate_text(page_id, 400))
    for page_id in range(240)
]
PAGES += [
    (None, None, None),
    (-1, "https://ö.example/a b\r\nX: y", ""),
    *[(-2, "u", generate_text("long", 90_000))] * 2,
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "first copy"
    pages = (
        create_small_dataframe(spark, PAGES, SCHEMAS["pages"])
        .coalesce(3)
        .withColumn("offset", F.lit("mine"))
    )
    index = sorted(
        write_warc(pages, str(archive_dir), TIMESTAMP).collect(),
        key=lambda record: record[:2],
    )
    return archive_dir, index, MerkleTree.build(spark, str(archive_dir))


def test_pages_round_trip_at_indexed_offsets(spark, archived):
    archive_dir, index, tree = archived
    html_by_id = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert len(index) == len(PAGES)
    for file, offset, length, page_id in index:
        record = gzip.decompress(
            (archive_dir / file).read_bytes()[offset : offset + length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert block == html_by_id[page_id] + b"\r\n\r\n" and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert header.startswith(b"WARC/1.1\r\n") and b"\r\nX:" not in header
    assert_rows(
        tree.records.select("file", "offset", "length"),
        [record[:3] for record in index],
    )
    with pytest.raises(FileExistsError):
        write_warc(
            create_small_dataframe(spark, [], SCHEMAS["pages"]),
            str(archive_dir),
            TIMESTAMP,
        )


def test_audit_reports_exactly_the_corrupted_records(spark, archived, tmp_path):
    archive_dir, index, tree = archived
    replica = shutil.copytree(archive_dir, tmp_path / "replica")
    first, second, third = (
        list(records) for _, records in groupby(index, key=lambda record: record.file)
    )
    content = bytearray((replica / first[0].file).read_bytes())
    content[first[3].offset + 200] ^= 1
    content[first[50].offset + 4] ^= 1
    (replica / first[0].file).write_bytes(content[: first[-2].offset + 9])
    (replica / second[0].file).write_bytes(b"")
    (replica / third[0].file).write_bytes(
        (archive_dir / third[0].file).read_bytes() + b"tail"
    )

    expected = {
        first[3]: "unreadable",
        first[50]: "altered",
        first[-2]: "unreadable",
        first[-1]: "missing",
    }
    expected = [
        (*record[:3], problem)
        for record, problem in (expected | dict.fromkeys(second, "missing")).items()
    ]
    expected.append(
        (third[0].file, third[-1].offset + third[-1].length, 4, "unexpected")
    )
    result = audit(tree, MerkleTree.build(spark, str(replica)))
    assert_rows(result.select("file", "offset", "length", "problem"), expected)


def test_audit_matches_multiset_difference_for_each_archive_format(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, encode in {
        "plain.warc": bytes,
        "packed.warc.gz": partial(gzip.compress, mtime=0),
        "bare": bytes,
    }.items():
        trusted = [*range(200), 7, 7]
        replica = [page for page in trusted[:-1] if rng.random() < 0.9] + [0, 300] * 20
        for subdir, pages in {"trusted": trusted, "replica": replica}.items():
            records = (
                serialize_warc_record(
                    page,
                    b"%d" % page,
                    b"WARC/1.1 " + generate_text(page, 90).encode(),
                    "",
                )
                for page in pages
            )
            (tmp_path / subdir).mkdir(exist_ok=True)
            (tmp_path / subdir / name).write_bytes(b"".join(map(encode, records)))
        expected += [
            (name, str(page), "missing")
            for page in (Counter(trusted) - Counter(replica)).elements()
        ]
        expected += [
            (name, str(page), "unexpected")
            for page in (Counter(replica) - Counter(trusted)).elements()
        ]
    result = audit_replica(spark, f"{tmp_path}/trusted", f"{tmp_path}/replica")
    assert_rows(result.select("file", "target_uri", "problem"), expected)


def test_audit_short_circuits_when_merkle_roots_match(spark, archived, tmp_path):
    archive_dir, _, tree = archived
    MerkleTree.build(
        spark,
        str(shutil.copytree(archive_dir, tmp_path / "replica")),
        f"{tmp_path}/tree",
    )
    stored = MerkleTree.load(spark, f"{tmp_path}/tree")
    assert stored.root() == tree.root()
    assert_rows(
        audit(
            tree,
            MerkleTree(
                stored.records.withColumn("digest", F.lit("other")), stored.nodes
            ),
        ),
        [],
    )


def test_empty_replica_has_no_root_and_reports_all_records_missing(
    spark, archived, tmp_path
):
    assert_rows(
        write_warc(
            create_small_dataframe(spark, [], SCHEMAS["pages"]),
            str(tmp_path),
            TIMESTAMP,
        ),
        [],
    )
    empty_tree = MerkleTree.build(spark, str(tmp_path))
    assert empty_tree.root() is None
    assert_rows(
        audit(archived[2], empty_tree).select("problem"), [("missing",)] * len(PAGES)
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 9),
            st.binary(min_size=1).map(lambda payload: b"\x1f\x8b\x08" + payload),
        )
    )
)
def test_scan_covers_all_bytes_and_finds_all_valid_records(parts):
    segments = [
        (
            part
            if isinstance(part, bytes)
            else gzip.compress(serialize_warc_record(part, b"u", b"", ""))
        )
        for part in parts
    ]
    records = list(scan_archive(io.BytesIO(b"".join(segments))))
    assert sum(record["length"] for record in records) == sum(map(len, segments))
    assert sum(record["target_uri"] == "u" for record in records) == sum(
        isinstance(part, int) for part in parts
    )
