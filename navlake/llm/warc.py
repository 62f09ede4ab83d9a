"""Read and write WARC 1.1 archives as a table of chunks, so that no task has to hold a whole record in memory.

A *chunk table* has ``record_id, chunk_no, is_last, warc_head, http_head, data``. A record's payload is the concatenated
``data`` of its chunks, which are consecutive rows in one partition; a record without a payload has one empty chunk.
The reader adds ``payload_bytes`` and ``payload_digest``, the running length and SHA-1 including the current chunk.
Both reader and writer update the digest incrementally and verify it against the header at the end of the record.

All I/O goes through Spark's text data source, so it uses the cluster's file systems and commit protocol.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    greatest,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navlake.llm.arrays import group_offsets
from navlake.operators.skew import broadcast_if_small, prepare_for_skew_join
from navlake.session import checkpoint, checkpoint_with_metrics, read_with_settings
from navlake.sources.filesystem import FileSystem

CHUNK_BYTES = 64 << 10
# File extension for gzipped archives that bypasses Hadoop's compression codec detection. See read_warc.
OPAQUE_SUFFIX = ".warcz"

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_CHUNK_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, warc_head string, http_head binary, data binary, "
    "payload_bytes bigint, payload_digest string"
)
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_GZIP_FORMAT, _GZIP_LEVEL = 31, 4


class MalformedArchive(ValueError):
    """Raised when a file is not a WARC archive, is truncated, or has a payload digest mismatch."""


class _Chunk(NamedTuple):
    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*?)[ \t]*\r?\n"


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1] if match else ""


def header_field(name: str) -> Column:
    """Extract a field from ``warc_head``, or null if it is missing."""
    return nullif(regexp_extract("warc_head", _field_pattern(name), 1), lit(""))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to Base32. Each group of 10 hex digits maps to 8 Base32 characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _generate_record_id(sha1: Column, page: Column) -> Column:
    """Generate a deterministic, name-based UUID, so that task retries and revisit records derive the same id."""
    name = concat_ws(" ", sha1, page["page_id"], page["url_hash"])
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def chunk_pages(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per ``page_id, url, html`` row. The payload is the UTF-8 encoded HTML.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a
    response record, and the others become revisit records that refer to it. Null ids sort last, and a URL hash breaks
    ties. Exact duplicate rows produce duplicate records. Null HTML is treated as empty, a missing URL defaults to
    ``about:blank``, and whitespace and control characters in a URL are replaced with ``%20``.
    """
    page_id = col("page_id").cast("bigint")
    page = struct(
        page_id.isNull().alias("anonymous"),
        page_id.alias("page_id"),
        xxhash64("url").alias("url_hash"),
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(page.alias("page"), "url", payload.alias("payload")).withColumn(
        "sha1", F.sha1("payload")
    )
    sha1 = col("sha1")
    page = col("page")
    original = col("original")
    size = F.length("payload")

    dedupe_candidates = df.where(size >= min_revisit_bytes)
    groups = dedupe_candidates.groupBy(sha1).agg(
        F.min(page).alias("original"), F.count("*").alias("n")
    )
    duplicates, (count,) = checkpoint_with_metrics(
        groups.where("n > 1").drop("n"), F.count("*")
    )
    df = df.join(broadcast_if_small(duplicates, count), "sha1", "left")
    is_revisit = coalesce(page != original, lit(False))

    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    df = df.withColumns(
        {
            "record_id": _generate_record_id(sha1, page),
            "http_head": _build_header_block("HTTP/1.1 200 OK", http_fields).cast(
                "binary"
            ),
            "stored": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": regexp_replace(url, r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(sha1)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _generate_record_id(sha1, original)),
        "Page-ID": page["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("bigint") + F.length("stored"),
    }
    last_chunk = greatest(ceil(F.length("stored") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    records = df.withColumns(
        {
            "warc_head": _build_header_block("WARC/1.1", warc_fields),
            "last_chunk": last_chunk,
        }
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), "last_chunk")))
    data = substring("stored", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    is_last = col("chunk_no") == col("last_chunk")
    return chunks.withColumns({"is_last": is_last, "data": data}).select(
        *_Chunk._fields
    )


def _with_running_digests(
    chunks: Iterable[_Chunk],
) -> Iterator[tuple[_Chunk, int, str]]:
    """Yield each chunk with its running payload length and digest, validating chunk order and response digests."""
    expected = None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_no) != (expected or (chunk.record_id, 0)):
            raise MalformedArchive(
                f"The chunks of {chunk.record_id} are not in order in one partition."
            )
        if not chunk.chunk_no:
            sha1 = hashlib.sha1(usedforsecurity=False)
            size = 0
        sha1.update(chunk.data)
        size = size + len(chunk.data)
        digest = base64.b32encode(sha1.digest()).decode()
        expected = None if chunk.is_last else (chunk.record_id, chunk.chunk_no + 1)
        if (
            chunk.is_last
            and _parse_header_field(chunk.warc_head, "WARC-Type") == "response"
        ):
            algorithm, _, declared = (
                _parse_header_field(chunk.warc_head, "WARC-Payload-Digest")
                .upper()
                .partition(":")
            )
            if algorithm == "SHA1" and declared not in (
                digest,
                sha1.hexdigest().upper(),
            ):
                raise MalformedArchive(
                    f"The payload of {chunk.record_id} differs from its digest."
                )
        yield chunk, size, digest
    if expected:
        raise MalformedArchive(f"The last chunk of {expected[0]} is missing.")


def _compress_records(chunks: Iterable[_Chunk]) -> Iterator[bytes]:
    """Yield the compressed bytes of an archive, with one gzip member per record."""
    for chunk, _, _ in _with_running_digests(chunks):
        if not chunk.chunk_no:
            member = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            yield member.compress(chunk.warc_head.encode() + chunk.http_head)
        yield member.compress(chunk.data)
        yield (
            member.compress(b"\r\n\r\n") + member.flush()
            if chunk.is_last
            else member.flush(zlib.Z_SYNC_FLUSH)
        )


def _split_on_null_bytes(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Split gzip data on null bytes, dropping each delimiter because the text writer appends one to every row.

    Every flush emits null bytes. A gzip member ends with its length, so its last byte is null unless it holds 16 MiB
    or more; in that case an empty member is appended.
    """
    buffer = bytearray()
    for part in parts:
        if len(buffer) >= _BATCH_BYTES and (split_index := buffer.rfind(0)) >= 0:
            yield bytes(buffer[:split_index])
            del buffer[: split_index + 1]
        buffer += part
    if buffer:
        yield bytes(
            buffer + zlib.compress(b"", wbits=_GZIP_FORMAT) if buffer[-1] else buffer
        )[:-1]


def write_warc(chunks: DataFrame, folder: str, suffix: str = ".warc.gz") -> None:
    """Write each partition of a chunk table as a gzipped archive into ``folder``, which must not exist yet."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(
            map(_Chunk, *batch_slice.to_pydict().values()) for batch_slice in slices
        )
        return (
            pa.record_batch({"value": [block]})
            for block in _split_on_null_bytes(_compress_records(rows))
        )

    blocks = (
        chunks.select(*_Chunk._fields)
        .mapInArrow(serialize, "value binary")
        .select(col("value").cast("string"))
    )
    blocks.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\0"
    )
    fs = FileSystem(chunks.sparkSession, folder)
    for name in fs.names(folder):
        if name.endswith(".txt"):
            fs.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{suffix}")


def _decompress_parts(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Yield a file's uncompressed content in bounded blocks, ignoring line feeds between or after gzip members."""
    first = next(parts)
    if not first.startswith(b"\x1f\x8b"):
        yield from chain([first], parts)
        return
    member = None
    for part in chain([first], parts):
        for start in range(0, len(part), _INFLATE_BYTES):
            data = part[start : start + _INFLATE_BYTES]
            while data := data if member else data.lstrip(b"\n"):
                member = member or zlib.decompressobj(_GZIP_FORMAT)
                yield member.decompress(data, _BATCH_BYTES)
                data, member = (
                    (member.unused_data, None)
                    if member.eof
                    else (member.unconsumed_tail, member)
                )
    if member:
        raise MalformedArchive("A file ends inside a gzip member.")


class _ByteIteratorReader(io.RawIOBase):
    def __init__(self, parts: Iterable[bytes]) -> None:
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _read_header_block(stream: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_records(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[_Chunk]:
    while raw_header := _read_header_block(stream, _MAX_HEADER_BYTES):
        if raw_header.isspace():
            continue
        header = raw_header.decode(errors="replace")
        record_id = _parse_header_field(header, "WARC-Record-ID")
        length = _parse_header_field(header, "Content-Length")
        if not header.startswith("WARC/") or not length.isdecimal():
            raise MalformedArchive(f"A record should begin here: {header[:80]!r}")
        is_http = (
            _parse_header_field(header, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_head = (
            _read_header_block(stream, min(int(length), _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        size = int(length) - len(http_head)
        for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
            data = stream.read(min(chunk_bytes, size - offset))
            is_last = offset + chunk_bytes >= size
            if (
                not stream.peek(1)
                or is_last
                and stream.read(2) not in (b"\r\n", b"\n\n")
            ):
                raise MalformedArchive(
                    f"{record_id} does not end where its length says."
                )
            yield _Chunk(record_id, chunk_no, is_last, header, http_head, data)


def _iter_file_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for start, stop in pairwise(group_offsets(batch, ["file"]).tolist()):
            yield batch["file"][start].as_py(), b"\n".join(
                [*batch["line"][start:stop].to_pylist(), b""]
            )


def _read_lines_by_file(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """Read ``file, line`` rows, keeping each file's lines in order within a single partition.

    On platforms where the split size is not configurable, files are read in splits and reassembled with a shuffle.
    """
    text = spark.read.text(folder, lineSep="\n", pathGlobFilter=name_glob)
    columns = [
        xxhash64("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("line"),
    ]
    if _ONE_TASK_PER_FILE.items() <= spark.conf.getAll.items():
        return text.select(*columns)
    indexed = text.select(
        *columns,
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return (
        indexed.repartition("file")
        .sortWithinPartitions("file", "file_block_start", "row")
        .select("file", "line")
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    names: str = "*.warc*",
) -> DataFrame:
    """Read the plain or gzipped archives in ``folder`` that match the glob ``names`` into a chunk table.

    Each file is streamed by a single task. A corrupt file fails the task, and an empty file yields no rows. Spark
    reads files line by line, decompressing them first if the name ends in ``.gz``. :data:`OPAQUE_SUFFIX` bypasses
    that decompression, so even a payload that is one long line is never fully loaded into memory.
    """
    schema = StructType.fromDDL(_READ_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, parts in groupby(_iter_file_parts(batches), key=lambda part: part[0]):
            stream = io.BufferedReader(
                _ByteIteratorReader(_decompress_parts(data for _, data in parts))
            )
            for chunk, *payload_stats in _with_running_digests(
                _parse_records(stream, chunk_bytes)
            ):
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        list(zip(*buffer, strict=True)), schema=arrow_schema
                    )
                    buffer, buffered_bytes = [], 0
                buffer.append((*chunk, *payload_stats))
                buffered_bytes += (
                    len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
                )
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=arrow_schema)

    lines = read_with_settings(
        spark,
        _ONE_TASK_PER_FILE,
        lambda session: _read_lines_by_file(session, folder, names),
    )
    return lines.mapInArrow(parse_files, schema)


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read: ``record_id, page_id, url, record_type, payload_bytes, payload_digest``.

    A revisit record takes the length and digest of the response it refers to, and that response's page id as
    ``refers_to``. All three are null if the response is missing from the input.
    """
    records = checkpoint(
        chunks.where("is_last").select(
            "record_id",
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To").alias("original_id"),
            "payload_bytes",
            "payload_digest",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original_id"),
        *payload_cols,
        col("page_id").alias("refers_to"),
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(prepare_for_skew_join(originals.distinct()), "original_id", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "original_id"
    )
