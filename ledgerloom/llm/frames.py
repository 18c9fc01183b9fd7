"""Stream frames from Zstandard files of any size using Spark's built-in file reader.

The text reader uses the frame magic number as its line separator, so a task receives each file in
chunks of roughly one frame. The chunks are reassembled before decoding, so it is safe for those
four bytes to also occur inside a frame.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.arrays import slice_batches

MAX_FRAME_BYTES = 256 * 1024 * 1024

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the skippable frame
# that holds a WARC file's dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_FRAME_START = struct.pack("<I", FRAME_MAGIC)
_READ_STEP = 4096


class Frame(NamedTuple):
    """A frame's file path and byte offset, with either its content or an error message."""

    path: str
    offset: int
    content: bytes | None = None
    error: str | None = None


def read_compressed_chunks(
    spark: SparkSession, directory: str, pattern: str
) -> DataFrame:
    """Read the raw bytes of the matching .zst files, for `frames` to decode in the same task."""
    options = {
        "pathGlobFilter": pattern,
        "lineSep": _FRAME_START.decode("iso-8859-1"),
        "encoding": "ISO-8859-1",
        # This codec stops Hadoop from decompressing a file or splitting it across tasks.
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": ".zst",
        # The same setting under the name used by Spark's shaded Hadoop client.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
    }
    lines = spark.read.format("text").options(**options).load(directory)
    return lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
    )


def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[Frame]:
    """Decode each file's frames with its dictionary. A corrupt frame does not affect the others."""
    rows = (
        row
        for batch in slice_batches(batches, "piece")
        for row in zip(*batch.to_pydict().values())
    )
    for (path, size), file_rows in groupby(rows, lambda row: row[:2]):
        yield from _decode_file(
            path, _BufferedFile(size, (chunk for _, _, chunk in file_rows))
        )


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class _BufferedFile:
    """A positional reader that buffers only the bytes from the last `release` to the last read."""

    def __init__(self, size: int, chunks: Iterator[bytes]):
        self.size, self._pieces = size, chunks
        self._held, self._start = bytearray(), 0

    def read(self, position: int, count: int) -> bytes:
        stop = min(position + count, self.size) - self._start
        while len(self._held) < stop:
            self._held += next(self._pieces) + _FRAME_START
        return bytes(self._held[position - self._start : stop])

    def release(self, position: int) -> None:
        while self._start + len(self._held) < position:
            self._start += len(self._held)
            self._held[:] = next(self._pieces) + _FRAME_START
        del self._held[: position - self._start]
        self._start = position

    def next_frame(self, position: int) -> int:
        """Return the first possible frame offset at or after `position`, or the file size if none."""
        for start in range(position, self.size, _READ_STEP):
            self.release(start)
            match_offset = self.read(start, _READ_STEP + len(_FRAME_START)).find(
                _FRAME_START
            )
            if match_offset >= 0:
                return start + match_offset
        return self.size


def _decode_file(path: str, file: _BufferedFile) -> Iterator[Frame]:
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while (start := position) < file.size:
        file.release(start)
        try:
            magic, size = struct.unpack("<II", file.read(start, 8))
            if magic not in SKIPPABLE_MAGICS:
                content, position = _decode_frame(decompressor, file, start)
                yield Frame(path, start, content)
            elif (position := start + 8 + size) > file.size:
                raise ValueError("a skippable frame is cut short")
            elif magic == DICTIONARY_MAGIC:
                if start:
                    raise ValueError("a dictionary may only open the archive")
                decompressor = _load_dictionary_decompressor(file, 8, size)
        except (ValueError, struct.error, zstandard.ZstdError) as exc:
            yield Frame(path, start, error=str(exc))
            if not start < position <= file.size:
                position = file.next_frame(start + 1)


def _load_dictionary_decompressor(
    file: _BufferedFile, position: int, size: int
) -> zstandard.ZstdDecompressor:
    if size > MAX_FRAME_BYTES:
        raise ValueError(f"the dictionary has more than {MAX_FRAME_BYTES} bytes")
    dict_bytes = file.read(position, size)
    if dict_bytes.startswith(_FRAME_START):
        dict_bytes, _ = _decode_frame(zstandard.ZstdDecompressor(), file, position)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, file: _BufferedFile, position: int
) -> tuple[bytes, int]:
    """Decompress the frame at `position` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        compressed = file.read(position, _READ_STEP)
        if not compressed:
            raise ValueError("a frame is cut short")
        content += stream.decompress(compressed)
        position += len(compressed)
        if len(content) > MAX_FRAME_BYTES:
            raise ValueError(f"a frame has more than {MAX_FRAME_BYTES} bytes")
    return bytes(content), position - len(stream.unused_data)
