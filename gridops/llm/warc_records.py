"""Serialize and parse WARC 1.1 records: responses, and revisits that reference a response with the same payload."""

import hashlib
import string
import uuid
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to_record string, refers_to long"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference its response without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    payload_bytes: int,
    digest: str,
    refers_to: int | None,
) -> bytes:
    """Serialize a response record or, if `refers_to` is set, a revisit of that page with HTTP headers but no payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id(page_id, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(refers_to, digest)}>",
            "Refers-To-Page-ID": refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", warc_headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record into `RECORD_SCHEMA` columns. Raises ValueError if a response's payload does not match its digest."""
    warc_headers, body = _parse_head(record)
    http_headers, payload = _parse_head(body[: int(warc_headers["Content-Length"])])
    is_response = warc_headers["WARC-Type"] == "response"
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc_headers['WARC-Record-ID']} is damaged")
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "page_id": int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        "url": (
            None
            if warc_headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else warc_headers["WARC-Target-URI"]
        ),
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to_record": (
            None if is_response else warc_headers["WARC-Refers-To"].strip("<>")
        ),
        "refers_to": None if is_response else int(warc_headers["Refers-To-Page-ID"]),
    }


def _format_head(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
