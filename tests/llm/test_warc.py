"""WARC round-trip tests using the library's reader and plain Zstandard. All pages are synthetic."""

import hashlib
import random
import struct
from datetime import datetime

import duckdb
import pytest
import zstandard
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException, PythonException

from houselights.llm import warc
from houselights.llm.queries import ARCHIVE_REPORT_SQL, archive_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    land,
    prose,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12)


@pytest.fixture(scope="module")
def site_pages():
    rng = random.Random(1)
    header = f"<html><nav>{prose(random.Random(0))}</nav>"
    return [
        (n, f"https://site.example/{n}", f"{header}<p>{prose(rng, 30)}")
        for n in range(400)
    ]


@pytest.fixture
def archive(spark, site_pages, tmp_path):
    output_dir = tmp_path / "with space"
    pages = spark.createDataFrame(site_pages, PAGE_SCHEMA).coalesce(1)
    (entry,) = warc.write_archives(pages, str(output_dir), NOON).collect()
    assert (entry.n_records, entry.n_bytes) == (
        400,
        (output_dir / entry.name).stat().st_size,
    )
    return output_dir / entry.name


def test_each_record_decompresses_with_only_the_embedded_dictionary(
    spark, site_pages, archive
):
    data = archive.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    records = warc.read_archives(spark, str(archive.parent)).collect()
    assert magic == 0x184D2A5D
    assert sort_rows(
        (row.page_id, row.url, row.payload.decode()) for row in records
    ) == sort_rows(site_pages)

    size_without_dictionary = 0
    for row in records:
        frame = data[row.offset : row.offset + row.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        assert b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in record
        size_without_dictionary += len(zstandard.compress(record))
    assert len(data) < size_without_dictionary / 2


def test_fetch_reads_only_indexed_records(spark, archive):
    records = warc.read_archives(spark, str(archive.parent)).collect()
    requested = records[::57]
    data = bytearray(archive.read_bytes())
    # Zero out all other frames to show that the fetch does not depend on them.
    for row in records:
        if row not in requested:
            data[row.offset : row.offset + row.length] = bytes(row.length)
    archive.write_bytes(data)

    index_rows = [row[:3] for row in requested * 2] + [
        (None, 1, 1),
        (archive.name, None, 1),
    ]
    index = spark.createDataFrame(
        index_rows, "archive string, offset bigint, length bigint"
    )
    assert sort_rows(
        warc.fetch_records(add_conflicting_columns(index), str(archive.parent))
    ) == sort_rows(requested)
    assert warc.fetch_records(index.where("false"), str(archive.parent)).collect() == []


def test_truncated_archive_raises(spark, archive):
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_archives(spark, str(archive.parent)).collect()


def test_completed_output_is_not_overwritten(spark, archive):
    original_bytes = archive.read_bytes()
    with pytest.raises(AnalysisException):
        warc.write_archives(
            spark.createDataFrame([(1, "", "")], PAGE_SCHEMA), str(archive.parent), NOON
        )
    assert archive.read_bytes() == original_bytes


def test_converts_s3a_scheme_for_arrow():
    # The bucket is fictitious. Specifying a region avoids a network lookup.
    filesystem, path = FileSystem.from_uri(
        warc.to_arrow_uri("s3a://bucket/a%20b?region=eu-west-1")
    )
    assert (filesystem.type_name, path) == ("s3", "bucket/a b")
    assert warc.to_arrow_uri("hdfs://host/s3a://a") == "hdfs://host/s3a://a"


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    other = "y" * 5000
    nested_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    random_hex = random.Random(1).randbytes(100_000).hex()
    revisits = [
        (1, "a", large),
        (None, None, large),
        (4, "line\r\nWARC-Type: x", large),
    ]
    responses = [(9, "https://é.example/a b", large), (2, "", small), (3, "c", small)]
    responses += [
        (5, "d", other),
        (5, "d", other),
        (6, "e", nested_header),
        (7, "f", random_hex),
    ]
    responses += [
        (page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS, 10)
    ]

    def make_expected_row(page_id, html, *extra_fields):
        payload = (html or "").encode()
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *extra_fields

    pages = add_conflicting_columns(
        spark.createDataFrame(revisits + responses, PAGE_SCHEMA)
    )
    assert sort_rows(archive_report(spark, land(tmp_path, pages=pages))) == sort_rows(
        [
            make_expected_row(page_id, html, "revisit", 9)
            for page_id, _, html in revisits
        ]
        + [
            make_expected_row(page_id, html, "response", None)
            for page_id, _, html in responses
        ]
    )


def test_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = conn.sql(ARCHIVE_REPORT_SQL).fetchall()
    assert expected and sort_rows(archive_report(spark, sample_dir)) == sort_rows(
        expected
    )
