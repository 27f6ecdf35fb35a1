"""Read and write web archives (WARC 1.1) with Zstandard dictionary compression.

Each record is a separate frame, which allows random access. Small frames compress poorly, so each
archive has a dictionary trained on its own records and stored in a leading skippable frame. This is
the ``.warc.zst`` layout of the International Internet Preservation Consortium.

Each task writes one archive to a temporary file and renames it on completion. The final name
depends only on the partition, so retries are idempotent: they overwrite the same file.
"""

import base64
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_valid_utf8, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.llm.texts import encode_utf8
from houselights.operators.joins import join_lookup
from houselights.operators.skew import repartition_for_compute
from houselights.session import materialise
from houselights.sources.files import FileSystemClient

# The magic number of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

# Ratio of training data size to dictionary size.
_TRAINING_FACTOR = 40
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 1 << 17

_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22

# Requested records in the same archive byte range of this size are fetched by a single task.
_FETCH_BYTES = 1 << 25

_MANIFEST = "name string, n_records bigint, n_bytes bigint, n_plain_bytes bigint"
_RECORDS = """archive string, offset bigint, length bigint, record_id string, record_type string,
    page_id bigint, url string, refers_to string, payload_sha1 string, payload binary"""


def to_arrow_uri(hadoop_uri: str) -> str:
    """Rewrite Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``, the only S3 scheme Arrow supports."""
    return re.sub("^s3[an]://", "s3://", hadoop_uri)


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", _URL_PUNCTUATION)


def _record_id(page: dict, sha1: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {sha1} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    block = (
        _HTTP_HEAD.format(page["n_bytes"]).encode()
        + _BLANK_LINE
        + (page["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_sha1": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": (
            block.partition(_BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        ),
    }


def _take_by_bytes(items: Iterator, n_bytes: int, size_fn=len) -> list:
    """Take items until their total size reaches `n_bytes`, including the item that reaches it."""
    batch = []
    for item in items:
        batch.append(item)
        n_bytes -= size_fn(item)
        if n_bytes <= 0:
            break
    return batch


def _train_dictionary(
    records: list[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:_SAMPLE_BYTES] for record in records]
    size = max(min(max_bytes, sum(map(len, samples)) // _TRAINING_FACTOR), 1024)
    # The trainer fails on too few samples but accepts duplicates, so repeat them as needed.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(size, samples, k=256, d=8, split_point=1.0)


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    date: str,
    dictionary_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    records = (
        _format_record(page, date) for rows in slices for page in rows.to_pylist()
    )
    training_records = _take_by_bytes(records, _TRAINING_FACTOR * dictionary_bytes)
    if not training_records:
        return
    dictionary = _train_dictionary(training_records, dictionary_bytes)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)

    fs, folder = FileSystem.from_uri(to_arrow_uri(folder_uri))
    fs.create_dir(folder)
    task = TaskContext.get()
    name = f"part-{task.partitionId():06}.warc.zst"
    temp_path = f"{folder}/.{name}.{task.taskAttemptId()}.open"
    entry = {"name": name, "n_records": 0, "n_bytes": 0, "n_plain_bytes": 0}
    with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
        entry["n_bytes"] += file.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        for record in chain(training_records, records):
            entry["n_records"] += 1
            entry["n_bytes"] += file.write(compressor.compress(record))
            entry["n_plain_bytes"] += len(record)
    fs.move(temp_path, f"{folder}/{name}")
    yield pa.RecordBatch.from_pylist([entry])


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to the ``original`` page."""
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    pages = pages.withColumns(
        {"n_bytes": F.length("payload"), "key": sha2("payload", 256)}
    )
    duplicates = materialise(
        pages.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    is_revisit = expr("NOT page_id <=> original.page_id AND original IS NOT NULL")
    return join_lookup(pages, duplicates, ["key"], "left").select(
        "page_id",
        "url",
        "n_bytes",
        F.sha1("payload").alias("sha1"),
        when(is_revisit, col("original")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and ``html`` in a new folder on shared storage.

    Returns the manifest, which is also written to the folder: each archive's ``name``,
    ``n_records``, ``n_bytes`` and ``n_plain_bytes``. A naive `captured_at` is treated as UTC.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is stored as a response, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. Other
    URLs are percent-encoded as needed. Null ids sort lowest. Duplicate rows are all written and
    share a record id, and all rows tied for the highest id are responses. Other columns are
    ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(UTC)
    write_partition = partial(
        _write_archive,
        folder_uri=FileSystemClient(spark).uri(folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        dictionary_bytes=dictionary_bytes,
        level=level,
    )
    pages = pages.select(
        col("page_id").cast("bigint"), make_valid_utf8("url"), encode_utf8("html")
    )
    records = _deduplicate_payloads(
        pages.toDF("page_id", "url", "payload"), min_revisit_bytes
    )
    records.mapInArrow(write_partition, _MANIFEST).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def _read_dictionary(
    file: pa.NativeFile, name: str
) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the archive's dictionary, and the offset of the first record."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError(f"{name} does not begin with a dictionary.")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    return zstandard.ZstdDecompressor(dictionary), 8 + size


def _read_records(file: pa.NativeFile, name: str) -> Iterator[dict]:
    (decompressor, offset), buffer = _read_dictionary(file, name), b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        length = len(buffer)
        while not frame.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(f"{name} ends inside the record at byte {offset}.")
            chunks.append(frame.decompress(buffer))
            length += len(buffer)
        buffer = frame.unused_data
        length -= len(buffer)
        yield {"archive": name, "offset": offset, "length": length} | _parse_record(
            b"".join(chunks)
        )
        offset += length


def _scan_archives(
    system: FileSystem, root: str, entries: Iterator[dict]
) -> Iterator[dict]:
    for entry in entries:
        with system.open_input_stream(
            f"{root}/{entry['name']}", None, _BATCH_BYTES
        ) as file:
            yield from _read_records(file, entry["name"])


def _read_records_at_offsets(
    system: FileSystem, root: str, places: Iterator[dict]
) -> Iterator[dict]:
    for name, locations in groupby(places, itemgetter("archive")):
        with system.open_input_file(f"{root}/{name}") as file:
            decompressor, _ = _read_dictionary(file, name)
            for location in locations:
                frame = file.read_at(location["length"], location["offset"])
                yield location | _parse_record(
                    decompressor.decompress(frame, allow_extra_data=False)
                )


def _load_records(
    read_requests: DataFrame, folder: str, reader: Callable[..., Iterator[dict]]
) -> DataFrame:
    """Load the requested records from `folder` using `reader`, in batches of bounded size."""
    folder_uri = FileSystemClient(read_requests.sparkSession).uri(folder)
    schema = StructType.fromDDL(_RECORDS)
    arrow_schema = to_arrow_schema(schema)

    def estimate_size(record: dict) -> int:
        return record["length"] + len(record["payload"] or b"")

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = reader(*FileSystem.from_uri(to_arrow_uri(folder_uri)), request_rows)
        while rows := _take_by_bytes(records, _BATCH_BYTES, estimate_size):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return read_requests.mapInArrow(read_batches, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records written to `folder` by :func:`write_archives`, streaming each archive.

    Columns are the frame's ``archive``, ``offset`` and ``length``, then ``record_id``,
    ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id), ``payload_sha1`` (as stated
    in the header) and ``payload`` (null for revisits). A corrupt archive raises an error.
    """
    names = _read_manifest(spark, folder).select("name")
    return _load_records(
        names.repartition(max(names.count(), 1)), folder, _scan_archives
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch records by the ``archive``, ``offset`` and ``length`` from :func:`read_archives`.

    Only those frames and their dictionaries are read, so a stored index turns a lookup into a few
    small reads. Duplicate locations are read once. Locations containing a null are ignored, as are
    other columns. Empty input produces empty output, and a location without a valid frame raises
    an error.
    """
    locations = index.select("archive", "offset", "length").dropna().distinct()
    locations = locations.withColumn("range", expr(f"offset div {_FETCH_BYTES}"))
    sorted_locations = repartition_for_compute(
        locations, "archive", "range"
    ).sortWithinPartitions("archive", "offset")
    return _load_records(
        sorted_locations.drop("range"), folder, _read_records_at_offsets
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding that page's id as ``original_id``.

    `records` is read twice, so materialise it first if it is expensive to compute.
    """
    responses = records.where("record_type = 'response'")
    originals = responses.select("record_id", "page_id", *columns).dropDuplicates(
        ["record_id"]
    )
    revisits = join_lookup(
        records.where("record_type = 'revisit'").drop(*columns),
        originals.toDF("refers_to", "original_id", *columns),
        ["refers_to"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
