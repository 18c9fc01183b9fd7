import base64
import hashlib
import random
import struct
from collections import Counter
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import PythonException

from ledgerloom.llm import warc
from ledgerloom.llm.warc import parse_page_id, read_archives, write_archives
from tests.llm.corpora import collect_row_counts, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, text string"


def make_warc_record(
    block: bytes = b"hello", version: str = "WARC/1.0", **overrides: str | None
) -> bytes:
    """Build a synthetic WARC record. Pass header overrides to make it malformed."""
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2020-01-01T00:00:00Z",
        "WARC_Block_Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content_Length": str(len(block)),
    } | overrides
    lines = [
        f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_RUN_BYTES", 50_000)
    duplicate_html = "é" * 50
    warc_like_html = "WARC/1.1\r\n\r\n\x00" + generate_text(0, 100_000)
    pages = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 300)}</p>")
        for n in range(10, 300)
    ]
    pages += [
        (-1, None, duplicate_html),
        (2, "http://x/é\r\nEvil: 1", duplicate_html),
        (None, "", duplicate_html),
    ]
    pages += [(3, "a", "x" * 99), (4, "a", "x" * 99), (5, "a", None), (6, "a", "")]
    pages += [(7, "a", warc_like_html), pages[0], (2, None, duplicate_html)]
    pages_df = spark.createDataFrame(
        [(*page, "other") for page in pages], PAGES_SCHEMA
    ).coalesce(2)

    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=150_000)
    records_df = read_archives(spark, str(tmp_path / "out"))

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", -1, None) if page_id == 2 else ("response", None, payload)
        )
        expected[
            page_id,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            *record_fields,
        ] += 1
    columns = [
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to"),
        "payload",
    ]
    assert (
        collect_row_counts(records_df, parse_page_id("record_id"), *columns) == expected
    )
    magic_numbers = [
        path.read_bytes()[:4] for path in (tmp_path / "out").glob("*.warc.zst")
    ]
    assert magic_numbers.count(struct.pack("<I", 0x184D2A5D)) >= 3


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_reads_third_party_archive_with_embedded_dictionary(spark, tmp_path, stored):
    dictionary = make_warc_record(b"the same old text" * 5)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False
    )
    blocks = [b"the same old text" * 5, b""]
    frames = [
        struct.pack("<II", 0x184D2A5D, len(stored(dictionary))) + stored(dictionary)
    ]
    frames += [compressor.compress(make_warc_record(block)) for block in blocks]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))

    actual = collect_row_counts(
        read_archives(spark, str(tmp_path)), "offset", "payload"
    )

    assert actual == Counter(zip([len(frames[0]), len(frames[0] + frames[1])], blocks))


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    valid_frame = zstandard.compress(make_warc_record())
    corrupt_frames = {
        "version": zstandard.compress(make_warc_record(version="WARC/9")),
        "warc-type is missing": zstandard.compress(make_warc_record(WARC_Type=None)),
        "warc-date": zstandard.compress(make_warc_record(WARC_Date="yesterday")),
        "content-length": zstandard.compress(make_warc_record(Content_Length="4")),
        "does not match the frame": zstandard.compress(make_warc_record() * 2),
        "warc-block-digest": zstandard.compress(
            make_warc_record(WARC_Block_Digest="sha1:AAAA")
        ),
        "only open the archive": struct.pack("<II", 0x184D2A5D, 0),
        "zstd": b"no frame at all" * 1000,
        "skippable frame is cut short": struct.pack("<II", 0x184D2A50, 2**31),
        "cut short": valid_frame[:-3],
    }
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(valid_frame + frame for frame in corrupt_frames.values())
    )

    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()

    assert [row.payload for row in rows] == [b"hello", None] * len(corrupt_frames)
    assert all(message in row.error for message, row in zip(corrupt_frames, rows[1::2]))
    with pytest.raises(PythonException, match="the version is 'WARC/9'"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_frames_containing_magic_bytes_and_newlines(spark, tmp_path, fragmented):
    rng = random.Random(0)
    magic = struct.pack("<I", 0xFD2FB528)
    # Random bytes are stored uncompressed, so the magic number appears inside these frames.
    delimiters = [magic, magic * 2, magic[:3], b"\n", b"\r\n"]
    blocks = [
        rng.randbytes(30_000) + delimiter + rng.randbytes(99)
        for delimiter in delimiters * 40
    ]
    skippable_frame = struct.pack("<II", 0x184D2A51, 12) + magic * 3
    frames = [
        zstandard.compress(make_warc_record(block)) + skippable_frame
        for block in blocks
    ]
    assert frames[0].count(magic) == 5
    for name in "abc":
        (tmp_path / f"{name}.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "empty.warc.zst").touch()

    actual = collect_row_counts(
        read_archives(spark, str(tmp_path)).coalesce(1), "offset", "payload"
    )

    assert actual == dict.fromkeys(
        zip(accumulate(map(len, frames), initial=0), blocks), 3
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
