"""Serialization and parsing of WARC 1.1 response and revisit records."""

import string
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A page's WARC record. A revisit has no ``payload``, only the size and digest from the record it ``refers_to``."""

    record_id: str
    url: str | None
    date: str
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None

    def to_bytes(self) -> bytes:
        """Serialize the record to WARC format, percent-encoding invalid characters in the target URI."""
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
            self.payload or b""
        )
        revisit_headers = (
            {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{self.refers_to}>"}
            if self.refers_to
            else {}
        )
        warc_headers = {
            "WARC-Type": "revisit" if revisit_headers else "response",
            "WARC-Record-ID": f"<{self.record_id}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                self.url or PLACEHOLDER_URL, safe=string.punctuation
            ),
            "WARC-Payload-Digest": f"sha256:{self.payload_digest}",
            **revisit_headers,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        return _serialize_header("WARC/1.1", warc_headers) + block + BLANK_LINE


def parse_record(data: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    warc_headers, block_start = _parse_header(data, offset)
    http_headers, payload_start = _parse_header(data, block_start)
    block_end = block_start + int(warc_headers["Content-Length"])
    if not data.startswith(b"WARC/", offset) or not data.startswith(
        BLANK_LINE, block_end
    ):
        raise ValueError(f"No whole WARC record at offset {offset}")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    record = WarcRecord(
        record_id=warc_headers["WARC-Record-ID"].strip("<>"),
        url=(
            None
            if warc_headers["WARC-Target-URI"] == PLACEHOLDER_URL
            else warc_headers["WARC-Target-URI"]
        ),
        date=warc_headers["WARC-Date"],
        refers_to=warc_headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
        payload_digest=warc_headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload_bytes=int(http_headers["Content-Length"]),
        payload=None if is_revisit else data[payload_start:block_end],
    )
    return record, block_end + len(BLANK_LINE)


def _serialize_header(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + BLANK_LINE
    )


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(BLANK_LINE, offset)
    return dict(
        line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:]
    ), end + len(BLANK_LINE)
