"""Serialise and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import string
from urllib.parse import quote

from weekboard.llm.seekable import CorruptArchiveError

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def format_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record or, if ``refers_to`` is set, as a revisit without its payload."""
    payload = page["payload"]
    original_id = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_id else payload
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start``, verify its payload digest, and return it with the next record's offset."""
    header_end = content.find(_BLANK_LINE, start)
    if header_end < 0 or not content.startswith(b"WARC/", start):
        raise CorruptArchiveError(f"no record starts at offset {start}")
    fields = dict(
        line.split(": ", 1)
        for line in content[start:header_end].decode().split("\r\n")[1:]
    )
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
    if record["record_type"] == "response":
        record["payload"] = content[block_start:block_end].partition(_BLANK_LINE)[2]
        if _payload_digest(record["payload"]) != record["payload_digest"]:
            raise CorruptArchiveError(
                f"the payload of {record['record_id']} does not match its digest"
            )
    return record, block_end + len(_BLANK_LINE)
