"""Streaming conversion between WARC archive bytes and chunk rows, using bounded memory."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

# Size limit applied separately to a record's WARC header and its HTTP header.
MAX_HEADER_BYTES = 1 << 18

_GZIP_WBITS = 31
_READ_BYTES = 1 << 16
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD_PATTERN = re.compile(
    rb"\n(content-length|content-type|warc-type|warc-record-id|warc-payload-digest):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)


class Chunk(NamedTuple):
    offset: int
    record_id: str | None
    header: str | None
    http_header: bytes | None
    chunk_no: int
    is_last: bool
    data: bytes
    payload_bytes: int
    payload_digest: str | None
    fault: str | None


class ByteStream:
    """Buffered reader over an archive's byte blocks, decompressing if needed. Corrupt gzip data ends the stream."""

    def __init__(self, blocks: Iterable[bytes], is_compressed: bool):
        self.position, self.is_damaged = 0, False
        self._pieces = self._inflated(blocks) if is_compressed else iter(blocks)
        self._buffer = bytearray()

    def _inflated(self, blocks: Iterable[bytes]) -> Iterator[bytes]:
        decompressor = None
        try:
            for block in blocks:
                while block := block if decompressor else block.lstrip(b"\0"):
                    decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
                    yield decompressor.decompress(block, _READ_BYTES)
                    block, decompressor = (
                        (decompressor.unused_data, None)
                        if decompressor.eof
                        else (decompressor.unconsumed_tail, decompressor)
                    )
            self.is_damaged = decompressor is not None
        except zlib.error:
            self.is_damaged = True

    def _fill(self) -> bool:
        block = next(self._pieces, None)
        self._buffer += block or b""
        return block is not None

    def peek(self, size: int) -> bytes:
        while len(self._buffer) < size and self._fill():
            pass
        return bytes(self._buffer[:size])

    def read(self, size: int) -> bytes:
        data = self.peek(size)
        del self._buffer[:size]
        self.position += len(data)
        return data

    def read_header(self, max_bytes: int) -> bytes:
        """Read up to and including the next blank line. Return empty bytes if there is none within ``max_bytes``."""
        while not (match := _BLANK_LINE_PATTERN.search(self._buffer, 0, max_bytes)):
            if len(self._buffer) >= max_bytes or not self._fill():
                return b""
        return self.read(match.end())

    def find_record(self) -> bool:
        """Advance to the next possible record start, or to EOF. Return whether only line breaks were skipped."""
        is_clean = True
        while self.peek(5) not in (b"WARC/", b""):
            skipped = self.read(self._buffer.find(b"\n") + 1 or len(self._buffer))
            is_clean = is_clean and not skipped.strip(b"\r\n")
        return is_clean


def _is_digest_mismatch(declared_digest: bytes, digest: bytes) -> bool:
    """Return whether the declared SHA-1 (base32 or hex) differs from ``digest``. Other algorithms are not checked."""
    algorithm, _, value = declared_digest.upper().partition(b":")
    return algorithm == b"SHA1" and value not in (
        base64.b32encode(digest),
        base64.b16encode(digest),
    )


def _parse_header_fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.strip()
        for name, value in reversed(_HEADER_FIELD_PATTERN.findall(header))
    }


def _read_record_chunks(
    stream: ByteStream, header: bytes, fields: dict[bytes, bytes], chunk_bytes: int
) -> Iterator[Chunk]:
    offset = stream.position - len(header)
    remaining = int(fields[b"content-length"])
    is_http = fields.get(b"content-type", b"").lower().startswith(b"application/http")
    http_header = (
        stream.read_header(min(remaining, MAX_HEADER_BYTES)) if is_http else b""
    )
    record_id = fields.get(b"warc-record-id", b"").decode(errors="replace") or None
    metadata = offset, record_id, header.decode(errors="replace"), http_header
    declared_digest = (
        b""
        if fields.get(b"warc-type") == b"revisit"
        else fields.get(b"warc-payload-digest", b"")
    )

    remaining = remaining - len(http_header)
    bytes_read = 0
    chunk_no = 0
    hasher = hashlib.sha1()
    is_last = False
    while not is_last:
        data = stream.read(min(remaining, chunk_bytes))
        hasher.update(data)
        remaining = remaining - len(data)
        bytes_read = bytes_read + len(data)
        is_last = not remaining or len(data) < chunk_bytes
        fault = None
        if is_last and (remaining or stream.peek(len(RECORD_END)) != RECORD_END):
            fault = "truncated"
        elif is_last and _is_digest_mismatch(declared_digest, hasher.digest()):
            fault = "digest"
        yield Chunk(
            *metadata, chunk_no, is_last, data, bytes_read, hasher.hexdigest(), fault
        )
        chunk_no += 1


def read_chunks(stream: ByteStream, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record with hex digests, plus an empty chunk for each unreadable byte range."""

    def make_unreadable_chunk(offset: int) -> Chunk:
        return Chunk(offset, None, None, None, 0, True, b"", 0, None, "unreadable")

    last_record_end, is_clean = 0, True
    while True:
        is_clean = stream.find_record() and is_clean
        if not stream.peek(1):
            break
        header = stream.read_header(MAX_HEADER_BYTES) or stream.read(1)
        fields = _parse_header_fields(header)
        if not re.fullmatch(rb"[0-9]{1,18}", fields.get(b"content-length", b"")):
            is_clean = False
            continue
        if not is_clean:
            yield make_unreadable_chunk(last_record_end)
        yield from _read_record_chunks(stream, header, fields, chunk_bytes)
        last_record_end, is_clean = stream.position, True
    if stream.is_damaged or not is_clean:
        yield make_unreadable_chunk(last_record_end)


def compress_chunks(
    chunks: Iterable[tuple[str, bytes, int, bool, bytes]], level: int
) -> Iterator[bytes]:
    """Yield an archive with one gzip member per record, in blocks that each omit a trailing zero byte.

    Each chunk is a ``(header, http_header, chunk_no, is_last, data)`` tuple. A record's chunks must be contiguous and
    in order, and must add up to the Content-Length in its header.
    """
    compressor = None
    remaining = 0
    expected_chunk_no = 0
    pending = b""
    for header, http_header, chunk_no, is_last, data in chunks:
        if chunk_no != expected_chunk_no:
            raise ValueError(
                f"got chunk {chunk_no} instead of {expected_chunk_no}, of the record {header!r}"
            )
        if chunk_no == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            encoded_header = header.encode()
            pending += compressor.compress(encoded_header + http_header)
            remaining = int(
                _parse_header_fields(encoded_header)[b"content-length"]
            ) - len(http_header)
        remaining = remaining - len(data)
        expected_chunk_no = 0 if is_last else chunk_no + 1
        if is_last and remaining:
            raise ValueError(
                f"the chunks are {remaining} bytes short of the record {header!r}"
            )
        # Flushing emits zero bytes, so the pending buffer never grows beyond one chunk.
        pending += compressor.compress(data + RECORD_END if is_last else data)
        pending += compressor.flush(zlib.Z_FINISH if is_last else zlib.Z_SYNC_FLUSH)
        block, separator, pending = pending.rpartition(b"\0")
        if separator:
            yield block
    if expected_chunk_no:
        raise ValueError("the last record lacks its last chunk")
    if pending:
        # A gzip member ends with its size, whose last byte is zero unless the member is very large.
        # In that case, append an empty member to supply the trailing zero byte.
        yield (pending + zlib.compress(b"", wbits=_GZIP_WBITS))[:-1]
