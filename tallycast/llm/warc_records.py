"""Low-level WARC (ISO 28500) I/O: serialise records, and iterate over a file without decoding unneeded blocks."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_CHUNK_BYTES = 1 << 14
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as written by wget.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_HEADER_BYTES = len(_SIZED_GZIP_HEADER) + 8
_TRAILER_BYTES = 8
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(32), 127)}


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialise one record. Control characters in headers are percent-encoded to prevent header injection."""
    lines = (
        f"{name}: {value}" for name, value in (*headers, ("Content-Length", len(block)))
    )
    header_text = "\r\n".join(
        line if line.isprintable() else line.translate(_ESCAPED_CONTROLS)
        for line in lines
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"]
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores its size, so that readers can skip it."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        "<II", _HEADER_BYTES + len(compressed) + _TRAILER_BYTES, len(record)
    )
    return b"".join(
        [
            _SIZED_GZIP_HEADER,
            sizes,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


class WarcRecord:
    """A record with parsed headers keyed by lowercase name. Its block is readable only until the iterator advances."""

    def __init__(self, stream: BinaryIO, offset: int, headers: dict[str, str]):
        self.offset = offset
        self.headers = headers
        self._stream = stream
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no valid Content-Length")
        self.unread = int(headers["content-length"])

    def read(self, limit: int | None = None) -> bytes:
        bytes_to_read = self.unread if limit is None else min(limit, self.unread)
        block = self._stream.read(bytes_to_read)
        if len(block) < bytes_to_read:
            raise ValueError(f"the record at byte {self.offset} is cut short")
        self.unread -= bytes_to_read
        return block


def iter_records(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records that start between two offsets of an uncompressed, per-record gzip or whole-file gzip WARC.

    Unread blocks are skipped. They are only decompressed, and discarded in chunks, when the gzip member does not
    store its size. Raises ``ValueError`` on corrupt input.
    """
    file.seek(start)
    while (offset := file.tell()) < end:
        leading_bytes = file.read(_HEADER_BYTES)
        file.seek(offset)
        if leading_bytes.startswith(_GZIP_MAGIC):
            yield from _iter_member_records(file, offset, leading_bytes)
        elif leading_bytes[:1].isspace():
            file.seek(offset + len(leading_bytes) - len(leading_bytes.lstrip()))
        elif record := _read_next_record(file, offset):
            yield record
            file.seek(record.unread, io.SEEK_CUR)
        else:
            break
    if offset != end:
        raise ValueError(f"the last record before byte {end} is cut short")


def _iter_member_records(
    file: BinaryIO, offset: int, gzip_header: bytes
) -> Iterator[WarcRecord]:
    has_size_field = (
        len(gzip_header) == _HEADER_BYTES
        and gzip_header[3] & 4
        and gzip_header[12:16] == _SIZED_GZIP_HEADER[12:]
    )
    stream = io.BufferedReader(_GzipMemberReader(file), 1024)
    while record := _read_next_record(stream, offset):
        yield record
        if has_size_field and record.unread:
            file.seek(
                offset
                + max(
                    *struct.unpack_from("<I", gzip_header, len(_SIZED_GZIP_HEADER)),
                    _HEADER_BYTES,
                )
            )
            return
        while record.unread:
            record.read(_CHUNK_BYTES)


def _read_next_record(stream: BinaryIO, offset: int) -> WarcRecord | None:
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record at byte {offset}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return WarcRecord(stream, offset, headers)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is exhausted, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
