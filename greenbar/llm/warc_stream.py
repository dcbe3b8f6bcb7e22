"""The WARC 1.1 framing of one archive, read and written a chunk at a time inside a task."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
MAX_HEAD_BYTES = 1 << 20

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_records(chunks: Iterable[Mapping], out: BinaryIO) -> int:
    """Write chunk rows as records, each a gzip member of its own, and return how many there were.

    A record's chunks must follow each other in order and add up to its ``Content-Length``.
    """
    n_records, expected = 0, None
    for chunk in chunks:
        place = (chunk["record_id"], chunk["chunk_no"])
        if place != (expected or (place[0], 0)):
            raise ValueError(f"Chunk {place[1]} of record {place[0]} is out of order")
        content = chunk["data"]
        if expected is None:
            member = zlib.compressobj(wbits=_GZIP_WBITS)
            lines = [
                VERSION,
                *(f"{h['name']}: {h['value']}" for h in chunk["headers"]),
                "",
                "",
            ]
            out.write(member.compress("\r\n".join(lines).encode()))
            n_missing = int(_get_header_value(chunk["headers"], "Content-Length"))
            content = chunk["http_head"] + content
        out.write(member.compress(content))
        n_missing -= len(content)
        expected = None if chunk["is_last"] else (place[0], place[1] + 1)
        if chunk["is_last"]:
            if n_missing:
                raise ValueError(
                    f"Record {place[0]} does not have the length that it declares"
                )
            out.write(member.compress(_RECORD_END) + member.flush())
            n_records += 1
    if expected:
        raise ValueError(f"Record {expected[0]} lacks its last chunk")
    return n_records


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of an unpacked archive. A record without payload has one empty chunk."""
    while head := _read_head(archive, MAX_HEAD_BYTES):
        if not head.isspace():
            yield from _read_chunks(archive, _parse_headers(head), chunk_bytes)


def _read_chunks(
    archive: BinaryIO, headers: list[dict], chunk_bytes: int
) -> Iterator[dict]:
    record_id = _get_header_value(headers, "WARC-Record-ID")
    length = _get_header_value(headers, "Content-Length")
    if not length.isdecimal():
        raise ValueError(f"Record {record_id} declares no length")
    is_http = _get_header_value(headers, "Content-Type").startswith("application/http")
    http_head = (
        _read_head(archive, min(int(length), MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_bytes = int(length) - len(http_head)
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = archive.read(stop - start)
        if len(data) < stop - start:
            raise ValueError(f"Record {record_id} is cut off")
        digest.update(data)
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "is_last": stop == payload_bytes,
            "headers": headers,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": stop,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }


def _read_head(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next empty line, but no more than ``max_bytes``."""
    head = bytearray()
    while line := archive.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> list[dict]:
    version, *lines = head.decode(errors="replace").rstrip().split("\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"Expected a record, but found {version[:40]!r}")
    headers = []
    for line in lines:
        if headers and line.startswith((" ", "\t")):
            headers[-1]["value"] = f"{headers[-1]['value']} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers.append({"name": name, "value": value.strip()})
    return headers


def _get_header_value(headers: Iterable[Mapping], name: str) -> str:
    return next((h["value"] for h in headers if h["name"].lower() == name.lower()), "")
