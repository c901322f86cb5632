"""Write WARC archives (ISO 28500) with one gzip member per record, and scan them as streams inside Spark tasks."""

from __future__ import annotations

import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import task_files
from shelfwork.sources import folders
from shelfwork.sources.workspace import materialize_as_table

SUFFIX = ".warc.gz"

_GZIP = zlib.MAX_WBITS + 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC, _BLANK_LINE = b"WARC/", b"\r\n\r\n"
_READ_BYTES = 4096
_HEADER_BYTES = 64 * 1024
_ROWS_PER_BATCH = 1024
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_WRITE_RESULT_SCHEMA = pa.schema({**_LOCATION_FIELDS, "page_id": pa.int64()})
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "digest": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def write_warc(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Archive (page_id, url, html) in a new folder, one file per partition; return (file, offset, length, page_id).

    Every row becomes a resource record, including duplicates. Null HTML and null URLs are written as empty values.
    Whitespace and control characters in URLs are percent-encoded. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    if folders.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = folders.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        if (first_batch := next(non_empty_batches, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        with task_files.create(f"{folder}/{name}") as archive:
            for batch in chain([first_batch], non_empty_batches):
                index_rows = []
                for page_id, url, html in zip(
                    *((value.as_py() for value in column) for column in batch.columns)
                ):
                    member = zlib.compress(
                        serialize_warc_record(page_id, url, html, date),
                        level=3,
                        wbits=_GZIP,
                    )
                    index_rows.append(
                        {
                            "file": name,
                            "offset": archive.tell(),
                            "length": len(member),
                            "page_id": page_id,
                        }
                    )
                    archive.write(member)
                yield pa.RecordBatch.from_pylist(index_rows, _WRITE_RESULT_SCHEMA)

    columns = (
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        F.col("html").cast("binary"),
    )
    write_results = pages.select(*columns).mapInArrow(
        write_partition, "file string, offset bigint, length bigint, page_id bigint"
    )
    index = materialize_as_table(write_results)
    folders.touch(spark, f"{folder}/_SUCCESS")
    return index


def hash_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder's non-hidden files recursively and return (file, offset, length, digest, record_id, target_uri).

    `file` is relative to the folder, and `digest` is the SHA-256 of the stored bytes. The rows cover every byte:
    a corrupt byte range yields one row with a null record_id, and scanning resumes at the next valid record. Records
    may be gzip members or uncompressed, regardless of file name. A non-WARC file is a single corrupt range.
    """
    folder = folders.qualify_path(spark, folder)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(task_files.open_file(path), 1024**2) as archive:
                records = (
                    {"file": path.removeprefix(f"{folder}/"), **record}
                    for record in scan_archive(archive)
                )
                while batch_rows := list(islice(records, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, _SCAN_RESULT_SCHEMA)

    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    schema = "file string, offset bigint, length bigint, digest string, record_id string, target_uri string"
    return files.select("path").mapInArrow(scan_partition, schema)


def serialize_warc_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    """Serialize a page as a WARC record. The record id is deterministic, so task retries write identical bytes."""
    block = html or b""
    target_uri = quote(url or b"", safe=string.punctuation)
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def scan_archive(archive: io.BufferedIOBase) -> Iterator[dict]:
    """Yield metadata for each record and corrupt byte range in file order, using constant memory."""
    offset, size = 0, archive.seek(0, io.SEEK_END)
    while offset < size:
        end, header = _read_record_at(archive, offset) or (
            _find_next_record_offset(archive, offset + 1, size),
            b"",
        )
        digest = hashlib.sha256()
        archive.seek(offset)
        for start in range(offset, end, _READ_BYTES):
            digest.update(archive.read(min(_READ_BYTES, end - start)))
        fields = {
            "record_id": _get_header_field(header, b"WARC-Record-ID"),
            "target_uri": _get_header_field(header, b"WARC-Target-URI"),
        }
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": digest.hexdigest(),
            **fields,
        }
        offset = end


def _read_record_at(
    archive: io.BufferedIOBase, offset: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at `offset`, if it is complete and passes any gzip checksum."""
    archive.seek(offset)
    if archive.read(len(_WARC_MAGIC)) == _WARC_MAGIC:
        return _read_uncompressed_record_at(archive, offset)
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP)
    prefix = b""
    try:
        while not decompressor.eof and (compressed := archive.read(_READ_BYTES)):
            prefix += decompressor.decompress(compressed)[: _HEADER_BYTES - len(prefix)]
    except zlib.error:
        return None
    if not decompressor.eof or not prefix.startswith(_WARC_MAGIC):
        return None
    return (
        archive.tell() - len(decompressor.unused_data),
        prefix.partition(_BLANK_LINE)[0],
    )


def _read_uncompressed_record_at(
    archive: io.BufferedIOBase, offset: int
) -> tuple[int, bytes] | None:
    archive.seek(offset)
    header, separator, _ = archive.read(_HEADER_BYTES).partition(_BLANK_LINE)
    if not separator or not re.fullmatch(
        "[0-9]{1,18}", length := _get_header_field(header, b"Content-Length") or ""
    ):
        return None
    block_end = offset + len(header) + len(separator) + int(length)
    archive.seek(min(block_end, archive.seek(0, io.SEEK_END)))
    return (
        (archive.tell(), header)
        if archive.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _find_next_record_offset(archive: io.BufferedIOBase, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        archive.seek(start)
        for match in re.finditer(
            _GZIP_MAGIC + b"|" + _WARC_MAGIC,
            archive.read(_READ_BYTES + len(_WARC_MAGIC) - 1),
        ):
            if _read_record_at(archive, start + match.start()):
                return start + match.start()
    return size


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(b"\r\n" + name + b":([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].strip().decode(errors="replace")
