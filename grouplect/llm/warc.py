"""Write WARC archives deduplicated with revisit records, and read them despite corruption."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from grouplect.llm.runtime import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_by_bytes,
    stored,
)
from grouplect.llm.task_files import create_file, open_file, require_empty_folder
from grouplect.llm.warc_format import (
    Gap,
    Record,
    format_sha1_digest,
    serialize_record,
    recover_records,
    sha1_digest_to_hex,
)
from grouplect.operators.relational import skew_join

FILE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_ENTRY_SCHEMA = (
    "file STRING, start BIGINT, end BIGINT, damage STRING, record_type STRING, record_id STRING, "
    "target_uri STRING, fields MAP<STRING, STRING>, payload_digest STRING, payload BINARY"
)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, each as its own gzip member.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes a response record and the rest become revisit records that refer to it.
    Smaller payloads are always responses. The Parquet manifest ``_files`` is written last and lists
    the archives. ``location`` must be new or empty.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null or empty
    ``url`` becomes ``about:blank``, and characters invalid in a URI are percent-encoded. A row with
    a null ``page_id`` is a response that no revisit refers to. Duplicate rows produce duplicate
    records. Empty input produces no archive, and other columns are ignored.
    """
    location = require_empty_folder(pages.sparkSession, location)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    may_revisit = (length(payload) >= min_revisit_bytes) & col("page_id").isNotNull()
    # Give pages that are ineligible for deduplication their own join keys to avoid skew.
    fallback_key = xxhash64("page_id", "url").cast("string")
    keyed_pages = pages.select(
        when(may_revisit, sha2(payload, 256)).otherwise(fallback_key).alias("key"),
        may_revisit.alias("may_revisit"),
        struct("page_id", "url").alias("page"),
        payload.alias("payload"),
    )
    originals = (
        keyed_pages.where("may_revisit")
        .groupBy("key")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    sorted_pages = (
        keyed_pages.join(stored(originals, "originals"), "key", "left")
        .select("page", "original", "payload")
        .sortWithinPartitions("page.page_id", "page.url", "payload")
    )
    write_partition = partial(
        _write_files, location=location, date=date, file_bytes=file_bytes
    )
    manifest = map_partitions(
        sorted_pages, write_partition, "file STRING, n_records BIGINT, n_bytes BIGINT"
    )
    manifest.write.parquet(f"{location}/_files")


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all valid records and corrupt gaps from ``.warc`` and ``.warc.gz`` files under a path.

    Each row has its ``file`` and its ``start`` and ``end`` offsets. A gap adds only ``damage``, the
    check that failed. A record has ``record_type``, ``record_id``, ``target_uri``, all ``fields``
    keyed by lowercase name, the ``payload``, and its hex SHA-1 as ``payload_digest``; a revisit
    uses its declared digest. A record larger than ``max_record_bytes`` is reported as a gap.

    Each task streams one file at a time. Empty files and directories produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            with open_file(file_path) as stream:
                entries = recover_records(stream, stream.size(), max_record_bytes)
                yield from _batch_entries(
                    _to_entry_row(file_path, entry) for entry in entries
                )

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_partitions(
        reader.load(path, "binaryFile").select("path"), read_partition, _ENTRY_SCHEMA
    )


def quarantine_gaps(entries: DataFrame, log_path: str) -> DataFrame:
    """Write the gaps in the scanned ``entries`` to a new Parquet table and return the records.

    The entries are materialized so the archives are read only once. Drop unused columns first.
    """
    entries = stored(entries, "archive-entries")
    gaps = entries.where("damage IS NOT NULL").select("file", "start", "end", "damage")
    gaps.write.parquet(log_path)
    return entries.where("damage IS NULL").drop("damage")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given columns from the response a revisit refers to.

    It is null for other record types, and for revisits whose response is missing.
    """
    responses = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("wanted_id"))
        .agg(first(struct(*columns)).alias("original"))
    )
    is_revisit = col("record_type") == "revisit"
    refers_to = when(is_revisit, try_element_at("fields", lit("warc-refers-to")))
    keyed_records = records.drop("original").withColumn(
        "wanted_id", coalesce(refers_to, "record_id")
    )
    return skew_join(keyed_records, responses, "wanted_id", "left").select(
        *records.drop("original").columns,
        when(is_revisit, col("original")).alias("original"),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], location: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    records = (
        _serialize_page_record(date, **row)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    members = (gzip.compress(record, compresslevel=3, mtime=0) for record in records)
    for file_index, first_member in enumerate(members):
        filename = f"{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
        n_records = n_bytes = 0
        with create_file(f"{location}/{filename}") as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= file_bytes:
                    break
        yield [filename], [n_records], [n_bytes]


def _serialize_page_record(
    date: str, page: dict, original: dict | None, payload: bytes
) -> bytes:
    digest = format_sha1_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(page["page_id"]))
    if not is_revisit:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _to_entry_row(file_path: str, entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return file_path, entry.start, entry.end, entry.reason, *[None] * 6
    fields, payload = entry.fields, entry.payload
    header_values = [
        fields.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    ]
    if fields["warc-type"] == "revisit":
        digest = sha1_digest_to_hex(fields.get("warc-payload-digest", ""))
    else:
        digest = hashlib.sha1(payload).hexdigest()
    return (
        file_path,
        entry.start,
        entry.end,
        None,
        *header_values,
        fields,
        digest,
        payload,
    )


def _batch_entries(entries: Iterator[tuple]) -> Iterator[Columns]:
    batch, n_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        n_bytes += 512 + len(entry[-1] or b"")
        if n_bytes >= SLICE_BYTES:
            yield map(list, zip(*batch))
            batch, n_bytes = [], 0
    if batch:
        yield map(list, zip(*batch))
