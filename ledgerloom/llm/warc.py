"""Read, validate and write Zstandard-compressed WARC 1.1 archives (.warc.zst).

An archive may start with a skippable frame containing a compression dictionary. Each record is a
separate frame compressed with that dictionary. All file I/O goes through Spark, so any file system
it supports works, and task retries leave no orphaned archives. Reads and writes are streamed, so
task memory depends on record size rather than archive size.
"""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import SLICE_BYTES, slice_batches
from ledgerloom.llm.corpus import KEY, join_annotations, select_keyed_docs_with_id
from ledgerloom.llm.frames import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    Frame,
    frames,
    read_compressed_chunks,
    build_skippable_frame,
)
from ledgerloom.operators.lookup import salted_join
from ledgerloom.storage.paths import SharedPath
from ledgerloom.storage.scratch import materialize

ARCHIVE_BYTES = 1024 * 1024 * 1024

# Versions, mandatory fields and the revisit profile, as defined by the WARC standard.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DICTIONARY_BYTES = 64 * 1024
_DICTIONARY_SAMPLES = 512
# Records are compressed in chunks of about this size. Each archive's dictionary is trained on its
# first chunk.
_RUN_BYTES = 4 * 1024 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the .warc.zst files in `folder`, one row per record. Each file is streamed by one task.

    The columns are path, offset (of the frame), record_type, record_id, date, target_uri,
    refers_to, payload_bytes, payload_digest (as algorithm:value), payload (if `payloads`) and
    error. Revisit records have no payload; their length and digest come from their headers.

    Versions, mandatory fields, lengths, checksums and digests are validated. If `strict` is set, a
    corrupt record raises an error. Otherwise it produces a row with only path, offset and `error`,
    and reading continues at the next frame.
    """
    decode = partial(_decode_records, payloads, strict)
    return read_compressed_chunks(spark, folder, "*.warc.zst").mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to `folder`, which must not exist yet.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest page_id becomes a response
    record and the rest become revisit records. A page with a null id is always a response, a
    missing url defaults to about:blank, and duplicate rows each produce a record. Each archive
    holds up to about `archive_bytes` of uncompressed records.
    """
    docs = pages.selectExpr(
        "bigint(page_id) AS doc_id", "url", "coalesce(html, '') AS text"
    )
    dedup_candidates = select_keyed_docs_with_id(docs, col("url")).where(
        octet_length("text") >= min_revisit_bytes
    )
    digests = materialize(
        dedup_candidates.select(*KEY, "url", unhex(sha2("text", 256)).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("doc_id", "url")).alias("original"),
            F.max("doc_id").alias("last"),
        )
        .where("last > original.doc_id")
    )
    revisits = salted_join(digests, originals, "digest").where(
        "doc_id > original.doc_id"
    )
    annotated, annotation_col = join_annotations(
        docs, materialize(revisits.select(*KEY, "original").distinct())
    )

    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = annotated.select(
        *docs.columns, annotation_col["original"].alias("original")
    )
    chunk_bytes = min(archive_bytes, _RUN_BYTES)
    chunks_per_archive = archive_bytes // chunk_bytes
    encode = partial(_encode_record_chunks, date, chunk_bytes, chunks_per_archive)
    chunks = records.mapInArrow(encode, "frames binary")
    # The text writer passes bytes through unchanged. Use an empty skippable frame as its separator.
    line_separator = build_skippable_frame(SKIPPABLE_MAGICS[0]).decode("ascii")
    writer = chunks.selectExpr("string(frames)").write.option(
        "maxRecordsPerFile", chunks_per_archive
    )
    writer.text(folder, compression="none", lineSep=line_separator)
    output_dir = SharedPath(pages.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).rename(f"{name.removesuffix('.txt')}.warc.zst")


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page_id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _encode_record_chunks(
    date: str, run_bytes: int, runs_per_archive: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
    records = (_format_record(date, **page) for page in pages)
    for chunk_index, chunk in enumerate(_chunk_by_size(records, len, run_bytes)):
        header_frames = []
        if chunk_index % runs_per_archive == 0:
            dictionary = _train_dictionary(chunk)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary:
                compressed_dictionary = zstandard.compress(dictionary.as_bytes())
                header_frames = [
                    build_skippable_frame(DICTIONARY_MAGIC, compressed_dictionary)
                ]
        yield pa.record_batch(
            {"frames": [b"".join([*header_frames, *map(compressor.compress, chunk)])]}
        )


def _chunk_by_size(
    items: Iterable, size_of: Callable, run_bytes: int
) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= run_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on `records`, or return None if there is too little data."""
    samples = records[:: len(records) // _DICTIONARY_SAMPLES + 1]
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 16)
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8, f=16, steps=1)
    except zstandard.ZstdError:
        return None


def _format_record(
    date: str, doc_id: int | None, url: str | None, text: str, original: dict | None
) -> bytes:
    def encode_uri(raw_url: str | None) -> str:
        return quote(raw_url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")

    payload = text.encode()
    digest = hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{'' if doc_id is None else doc_id}:{digest[:16]}>",
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{original['doc_id']}:{digest[:16]}>"
        fields["WARC-Refers-To-Target-URI"] = encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_VERSIONS[-1], fields) + block + b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join([*lines, "", ""]).encode()


def _decode_records(
    payloads: bool, strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def frame_to_row(frame: Frame) -> dict:
        row = {"path": frame.path, "offset": frame.offset} | _try_parse_frame(frame)
        if strict and "error" in row:
            raise ValueError(f"{frame.path}, byte {frame.offset}: {row['error']}")
        return row | {"payload": row.get("payload") if payloads else None}

    rows = map(frame_to_row, frames(batches))
    for chunk in _chunk_by_size(
        rows, lambda row: 1024 + len(row["payload"] or b""), SLICE_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _try_parse_frame(frame: Frame) -> dict:
    try:
        return {"error": frame.error} if frame.error else _parse_record(frame.content)
    except ValueError as exc:
        return {"error": str(exc)}


def _parse_record(record: bytes) -> dict:
    version, fields, body = _parse_header(record)
    if version not in _VERSIONS:
        raise ValueError(f"the version is {version[:20]!r}")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise ValueError(f"{missing[0]} is missing")
    if not re.fullmatch(
        r"\d{4}(-\d\d){0,2}(T\d\d(:\d\d){1,2}(\.\d+)?Z)?", fields["warc-date"]
    ):
        raise ValueError("warc-date is not a time in UTC")
    length = fields["content-length"]
    if not length.isdecimal() or body[int(length) :] != b"\r\n\r\n":
        raise ValueError("content-length does not match the frame")
    payload = block = body[: int(length)]
    _verify_digest(fields, "warc-block-digest", block)

    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_header(block)
    if fields["warc-type"] == "revisit":
        declared_length = http_headers.get("content-length", "")
        size = (
            int(declared_length)
            if declared_length.isdecimal() and len(declared_length) < 19
            else None
        )
        payload = None
        digest = fields.get("warc-payload-digest")
    else:
        # Skip verification for truncated or chunked payloads: the stored and hashed bytes differ.
        if "warc-truncated" not in fields and "transfer-encoding" not in http_headers:
            _verify_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, fields (keyed by lowercase name) and body."""
    header, _, body = message.partition(b"\r\n\r\n")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in parts},
        body,
    )


def _verify_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, declared_digest = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if declared_digest != digest.hex() and declared_digest.upper().rstrip(
            "="
        ) != _base32(digest):
            raise ValueError(f"{name} does not match the content")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")
