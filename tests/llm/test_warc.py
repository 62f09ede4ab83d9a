"""Tests for WARC round trips. The pages and the deliberately corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from navlake.llm.warc import (
    OPAQUE_SUFFIX,
    chunk_pages,
    list_records,
    read_warc,
    write_warc,
)
from tests.llm.corpus import row_counts, generate_text, table, with_clashing_columns

CAPTURED_AT = datetime(2025, 8, 20, 12, 30, tzinfo=UTC)
COLUMNS = "page_id payload_bytes payload_digest record_type refers_to"


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def make_external_record(
    payload: bytes, record_type: str = "response", declared: bytes | None = None
) -> bytes:
    fields = f"warc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{len(payload)}>\r\ncontent-length:{len(payload)}\r\n"
    header = f"WARC/1.0\r\n{fields}WARC-Payload-Digest: sha1:{digest(declared or payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, min_revisit_bytes
):
    tricky_html = "﻿<p>é\U0001f600\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\n"
    rows = [
        (9, "http://a/", tricky_html),
        (2**40, None, tricky_html),
        (None, "http://b/", tricky_html),
        (3, "a b\r\nX: y", tricky_html),
    ]
    rows += [
        (3, "a b\r\nX: y", tricky_html),
        (5, "", None),
        (4, "http://c/", ""),
        (7, "http://d/", "éé"),
        (8, None, "éé"),
    ]
    original_ids = [
        3,
        3,
        3,
        None,
        None,
        None if min_revisit_bytes else 4,
        None,
        None,
        7,
    ]
    input_df = with_clashing_columns(
        pages(spark, rows).repartition(3), "payload", "sha1", "page", "data"
    )
    write_warc(
        chunk_pages(input_df, CAPTURED_AT, min_revisit_bytes, chunk_bytes=7),
        str(tmp_path / "out"),
    )
    payloads = [(html or "").encode() for _, _, html in rows]
    assert row_counts(
        list_records(read_warc(spark, str(tmp_path / "out"), chunk_bytes=4)), COLUMNS
    ) == Counter(
        (
            row[0],
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for row, payload, original_id in zip(rows, payloads, original_ids)
    )


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    rows = [(1, "http://a/", "<p>one</p>"), (2, "http://b/", "<p>one</p>")]
    write_warc(
        chunk_pages(pages(spark, rows), CAPTURED_AT, chunk_bytes=3),
        str(tmp_path / "out"),
    )
    records = {}
    for path in (tmp_path / "out").glob("*.warc.gz"):
        for record in members(path.read_bytes()):
            header, block = record.split(b"\r\n\r\n", 1)
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            records[fields["WARC-Type"]] = fields, block.split(b"\r\n\r\n")[1]
    (response, payload), (revisit, revisit_payload) = (
        records["response"],
        records["revisit"],
    )
    assert (payload, revisit_payload, response["WARC-Date"]) == (
        b"<p>one</p>",
        b"",
        "2025-08-20T12:30:00Z",
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha1:{digest(payload)}"
    )


@pytest.mark.parametrize("suffix", [".warc.gz", OPAQUE_SUFFIX])
def test_oversized_payload_streams_in_chunks_with_running_digests(
    spark, tmp_path, set_option, suffix
):
    set_option("spark.sql.files.maxPartitionBytes", "100000")
    html = generate_text("huge", 30_000) * 85
    size = 1 << 20
    assert len(html) > 1 << 24
    write_warc(
        chunk_pages(pages(spark, [(1, "http://a/", html)]), CAPTURED_AT),
        str(tmp_path / "out"),
        suffix,
    )
    chunks = read_warc(spark, str(tmp_path / "out"), size).orderBy("chunk_no").collect()
    assert [bytes(chunk.data).decode() for chunk in chunks] == [
        html[n : n + size] for n in range(0, len(html), size)
    ]
    for chunk in chunks:
        payload_prefix = html[: (chunk.chunk_no + 1) * size].encode()
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
        assert chunk.is_last == (len(payload_prefix) == len(html))


def test_reassembles_files_when_splitting_cannot_be_disabled(
    spark, tmp_path, set_option, monkeypatch
):
    set_option("spark.sql.files.maxPartitionBytes", "5000")
    monkeypatch.setattr(
        "navlake.llm.warc.read_with_settings",
        lambda session, settings, read: read(session),
    )
    rows = [(n, None, generate_text(n, 300 * n)) for n in range(20)]
    write_warc(
        chunk_pages(pages(spark, rows).repartition(2), CAPTURED_AT),
        str(tmp_path / "out"),
        OPAQUE_SUFFIX,
    )
    actual = row_counts(
        list_records(read_warc(spark, str(tmp_path / "out"))), "page_id payload_digest"
    )
    assert actual == {(n, digest(html.encode())): 1 for n, _, html in rows}


def test_reads_and_rewrites_third_party_archives(spark, tmp_path):
    records = [
        make_external_record(b"software: x\n", "warcinfo"),
        make_external_record(bytes(range(256)) * 9),
        make_external_record(b""),
    ]
    uncompressed = b"".join(records)
    files = {
        "a.warc": uncompressed,
        "a.warc.gz": gzip.compress(uncompressed),
        "a.warcz": gzip.compress(uncompressed),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = read_warc(spark, str(tmp_path), 100)
    write_warc(chunks_df, str(tmp_path / "copy"))
    expected = {("warcinfo", 12): 3, ("response", 2304): 3, ("response", 0): 3}
    for records_df in map(
        list_records, (chunks_df, read_warc(spark, str(tmp_path / "copy")))
    ):
        assert row_counts(records_df, "record_type payload_bytes") == expected


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_external_record(b"payload"))[:-20],
        gzip.compress(make_external_record(b"payload")[:-7]),
        gzip.compress(make_external_record(b"payload", declared=b"other")),
        b"<html>no archive</html>",
    ],
    ids=["cut member", "cut record", "wrong digest", "no archive"],
)
def test_malformed_archive_raises(spark, tmp_path, content):
    (tmp_path / f"bad{OPAQUE_SUFFIX}").write_bytes(content)
    with pytest.raises(PySparkException, match="MalformedArchive"):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(chunk_pages(pages(spark, []), CAPTURED_AT), str(tmp_path / "out"))
    assert list_records(read_warc(spark, str(tmp_path / "out"))).count() == 0
