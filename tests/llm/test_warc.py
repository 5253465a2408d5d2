"""Test WARC round trips and recovery of corrupt archives. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from io import BytesIO
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit, try_element_at

from grouplect.llm import warc, warc_format
from grouplect.llm.warc_format import (
    Gap,
    Record,
    format_sha1_digest,
    serialize_record,
    recover_records,
)
from tests.helpers import rows, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(block):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-03-03",
    }
    return serialize_record(fields, block)


BLOCKS = [b"block %d \x1f\x8b\x08 WARC/1.1\r\n\r\n" % i * 3 for i in range(6)]


def recover_from_bytes(content, max_record_bytes=10**7):
    return list(recover_records(BytesIO(content), len(content), max_record_bytes))


def get_record_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


@given(st.sampled_from([bytes, gzip.compress]), st.data())
def test_recovers_all_records_outside_corrupt_range(encode, data):
    members = [encode(record(block)) for block in BLOCKS]
    content = b"".join(members)
    offsets = list(accumulate(map(len, members), initial=0))
    start = data.draw(st.integers(0, len(content)))
    end = start + data.draw(st.integers(0, 300))
    corrupted = content[:start] + data.draw(st.binary(max_size=20)) + content[end:]

    entries = recover_from_bytes(corrupted)
    intact_blocks = {
        b for b, (s, e) in zip(BLOCKS, pairwise(offsets)) if e <= start or s >= end
    }
    assert intact_blocks <= set(get_record_blocks(entries)) <= set(BLOCKS)
    assert [0, *[entry.end for entry in entries]] == [
        *[entry.start for entry in entries],
        len(corrupted),
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"\0" * 100_000, "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 99999999999"),
            "wrong content length",
        ),
        (record(b"abc").replace(b"WARC-Date", b"Other"), "missing mandatory field"),
        (record(b"abc")[:25], "malformed header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(gzip.compress(b"")), "no version line"),
        (gzip.compress(record(bytes(5000))), "oversized gzip member"),
        (record(bytes(5000)), "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    gap, valid_record = recover_from_bytes(
        damaged + record(b"next"), max_record_bytes=1000
    )
    assert (gap, valid_record.block) == (Gap(0, len(damaged), reason), b"next")


def test_preserves_nested_records_and_reads_multi_record_gzip_members():
    assert get_record_blocks(recover_from_bytes(record(record(b"inner")))) == [
        record(b"inner")
    ]
    assert (
        get_record_blocks(
            recover_from_bytes(gzip.compress(b"".join(map(record, BLOCKS))))
        )
        == BLOCKS
    )


@pytest.mark.parametrize("encode", [base64.b16encode, base64.b32encode])
@pytest.mark.parametrize(
    "label", ["md5", "sha1", "SHA-1", "sha256", "sha-256", "sha512"]
)
def test_verifies_block_digests_from_other_writers(label, encode):
    digest = hashlib.new(label.lower().replace("-", ""), b"my block").digest()
    declared_digest = label.encode() + b":" + encode(digest)
    valid_record = record(b"my block").replace(
        format_sha1_digest(b"my block").encode(), declared_digest
    )
    assert get_record_blocks(recover_from_bytes(valid_record)) == [b"my block"]
    corrupted = valid_record.replace(b"my block", b"my clock")
    assert recover_from_bytes(corrupted) == [
        Gap(0, len(corrupted), "wrong block digest")
    ]


@pytest.mark.parametrize(
    "stated", [b"", b"crc32:0a1b2c3d", b"sha1:ABCDEFGH", b"md5:kAFQ0zST7A=="]
)
def test_accepts_record_with_unrecognized_digest_format(stated):
    content = record(b"abc").replace(format_sha1_digest(b"abc").encode(), stated)
    assert get_record_blocks(recover_from_bytes(content)) == [b"abc"]


@pytest.mark.parametrize("level", [0, 1, 9])
def test_single_member_archive_recovers_records_before_truncation(level):
    rng = random.Random(level)
    blocks = [generate_prose(rng, rng.randrange(1, 600)).encode() for _ in range(40)]
    starts = list(accumulate((len(record(block)) for block in blocks[:-1]), initial=0))
    archive = gzip.compress(b"".join(map(record, blocks)), level)
    for size in [*range(20, len(archive), 997), len(archive) - 8, len(archive) - 1]:
        n_decompressed = len(zlib.decompressobj(wbits=31).decompress(archive[:size]))
        started_blocks = [
            block for block, start in zip(blocks, starts) if start < n_decompressed
        ]
        entries = recover_from_bytes(archive[:size])
        # At compression level 0, the version line scan also recovers the last record if complete.
        assert (
            get_record_blocks(entries) == started_blocks[:-1]
            or level == 0
            and get_record_blocks(entries) == started_blocks
        )
        assert "truncated gzip member" in [
            gap.reason for gap in entries if isinstance(gap, Gap)
        ]
        start_offsets, end_offsets = zip(
            *dict.fromkeys((entry.start, entry.end) for entry in entries)
        )
        assert (0, *end_offsets) == (*start_offsets, size)


@pytest.fixture(params=[3000, 4 << 20], ids=["streamed", "held"])
def many_blocks(request, monkeypatch):
    monkeypatch.setattr(warc_format, "_BUFFER_BYTES", request.param)
    rng = random.Random(2)
    return [generate_prose(rng, rng.randrange(1, 900)).encode() for _ in range(60)]


def test_size_limit_applies_per_record_within_gzip_member(many_blocks):
    blocks = [*many_blocks[:30], bytes(20_000), *many_blocks[30:]]
    archive = gzip.compress(b"".join(map(record, blocks)))
    entries = recover_from_bytes(archive, max_record_bytes=10_000)
    assert get_record_blocks(entries) == many_blocks
    assert entries[30] == Gap(0, len(archive), "oversized record")


def test_streams_large_gzip_member_with_bounded_memory():
    archive = gzip.compress(record(bytes(1 << 20)) * 200, 1)
    tracemalloc.start()
    sizes = [
        len(entry.block)
        for entry in recover_records(BytesIO(archive), len(archive), 1 << 30)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [1 << 20] * 200 and peak_bytes < 64 << 20


def test_recovers_digest_verified_records_from_corrupt_gzip_member(many_blocks):
    # Synthetic corruption: a block with no digest, an altered block, and two invalid gzip endings.
    no_digest = record(b"abc").replace(b"WARC-Block-Digest", b"Other")
    altered = record(b"my block").replace(b"my block", b"my clock")
    content = b"".join(
        [record(many_blocks[0]), no_digest, altered, *map(record, many_blocks[1:])]
    )
    compressor = zlib.compressobj(wbits=31)
    bad_deflate_stream = (
        compressor.compress(content) + compressor.flush(zlib.Z_FULL_FLUSH) + b"\xff" * 9
    )
    for corrupted in (bad_deflate_stream, gzip.compress(content)[:-8] + bytes(8)):
        entries = recover_from_bytes(corrupted + gzip.compress(record(b"next")))
        assert get_record_blocks(entries) == [*many_blocks, b"next"]
        assert entries[-2] == Gap(entries[0].end, len(corrupted), "corrupt gzip member")


def test_pages_round_trip_exactly(spark, tmp_path):
    duplicate_html = "é" * 500
    long_html = generate_prose(random.Random(1), 200_000)
    pages = [
        *[
            (100 + i, f"http://a.example/{i}", html)
            for i, html in enumerate([*EDGE_CASE_TEXTS, long_html])
        ],
        *[
            (1, None, duplicate_html),
            (2, "http://ü.example/\r\nWARC-Type: x", duplicate_html),
            (None, "", duplicate_html),
        ],
        *[(3, "http://b.example", duplicate_html)] * 2,
    ]
    pages_df = make_df(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "key": lit(1)}
    )
    output_path = f"{tmp_path}/a crawl"
    warc.write_archives(pages_df.repartition(2), output_path, file_bytes=2000)
    assert spark.read.parquet(f"{output_path}/_files").count() > 2

    records_df = warc.resolve_revisits(
        warc.scan_archives(spark, output_path), "payload", "target_uri"
    )
    restored_df = records_df.select(
        try_element_at("fields", lit("page-id")).cast("int"),
        coalesce("original.payload", "payload"),
        "payload_digest",
        "original.target_uri",
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert rows(restored_df) == [
        (
            i,
            payload,
            hashlib.sha1(payload).hexdigest(),
            "http://b.example" if i in (1, 2) else None,
        )
        for i, payload in sorted(payloads, key=lambda page: page[0] or 0)
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, output_path)


def test_quarantines_gaps_and_recovers_later_records(spark, tmp_path):
    first, lost, last = (
        gzip.compress(record(block)) for block in (b"first", b"lost", b"last")
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(first + lost[20:] + last)
    (tmp_path / "crawl" / "b.warc").write_bytes(record(b"plain"))
    (tmp_path / "crawl" / "empty.warc").touch()
    entries_df = warc.scan_archives(spark, f"{tmp_path}/crawl")
    records_df = warc.quarantine_gaps(entries_df, f"{tmp_path}/log")
    assert rows(records_df, "payload") == [(b"first",), (b"last",), (b"plain",)]
    assert rows(spark.read.parquet(f"{tmp_path}/log")) == [
        (
            f"file:{tmp_path}/crawl/a.warc.gz",
            len(first),
            len(first + lost) - 20,
            "no version line",
        )
    ]
