"""Serialization and parsing for WARC 1.1 archives with Zstandard dictionary compression.

An archive starts with a skippable frame that holds the dictionary. Each record is stored in a
separate frame, which allows random access given the dictionary and the record's offset.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import zstandard

# Skippable frame magic numbers: the one reserved for the dictionary, and the first of all 16.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
FRAME_HEADER_FORMAT = "<II"
VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
READ_BYTES = 4096


class Record(NamedTuple):
    """A parsed WARC record with lowercased header names."""

    offset: int
    headers: dict[str, str]
    block: bytes


def serialize(headers: dict[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"{fields}Content-Length: {len(block)}".encode()
    return b"".join([VERSION, LINE_END, header_bytes, BLANK_LINE, block, BLANK_LINE])


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, magic, len(content)) + content


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the dictionary id, content size and a checksum."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def parse_archive(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield the records of an archive, raising an error if it is truncated or corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        magic, size = struct.unpack_from(FRAME_HEADER_FORMAT, archive, position)
        if magic & ~0xF == SKIPPABLE_FRAME_MAGIC:
            position += struct.calcsize(FRAME_HEADER_FORMAT) + size
            if position > len(archive):
                raise ValueError("the archive ends inside a skippable frame")
            if magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _create_decompressor(
                    bytes(archive[position - size : position])
                )
            continue
        start = position
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not len(chunk := archive[position : position + READ_BYTES]):
                raise ValueError(f"the archive ends inside the record at byte {start}")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield _parse_record(start, b"".join(parts))


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_record(offset: int, record: bytes) -> Record:
    header_bytes, _, body = record.partition(BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
        raise ValueError(
            f"the frame at byte {offset} does not hold exactly one WARC record"
        )
    return Record(offset, headers, body[:length])
