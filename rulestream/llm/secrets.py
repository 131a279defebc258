"""Secrets in texts: patterns, then proof from what a candidate decodes to.

Assignments, access keys and hex runs are reported by their form. Long base64
and hex runs are decoded and reported only when they have the inner structure
of a key (nested lengths that fit exactly) or of a signed token (a header that
names its algorithm). A key's own lengths tell where it ends, so it may be cut
into lines, indented, quoted, or followed by other text.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.rows import keep_rows

KINDS = ("assign", "access", "hex", "token", "key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_CODED = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}(?:\r?\n[A-Za-z0-9+/]{1,76})+|[A-Za-z0-9+/]{32,}+)={0,2}")
#: How the encodings of keys begin, in base64 (both alphabets) and in hex.
_CODED_HEAD = r"M[A-P][A-Za-z0-9+/_-]{6}|AAAA[A-Z][A-Za-z0-9]{3}|b3BlbnNz"
_HEX_HEAD = r"30[0-9A-Fa-f]{6}|000000[01][0-9A-Fa-f]|6[Ff]70656[Ee]"
_CODED_START = re.compile(rf"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:{_CODED_HEAD})")
_HEX_START = re.compile(rf"(?<![0-9A-Fa-f])(?:{_HEX_HEAD})")
_CODED_RUN, _HEX_RUN = re.compile(r"[A-Za-z0-9+/_-]+"), re.compile(r"[0-9A-Fa-f]+")
#: What may stand between the lines of a key: white space, quotes and escaped line breaks.
_BREAK = re.compile(r"""(?:\\+[nrt]?|[\s"'])+""")
#: One linear pass tells which texts can hold anything at all.
_ANY = (
    r"(?i)password|passwd|secret|token|api_?key|akia|[0-9a-f]{16}|[a-z0-9+/]{32}|eyj[a-z0-9_-]+\."
    rf"|(?-i:{_CODED_HEAD}|{_HEX_HEAD})"
)
_WIRE_NAMES = (b"ssh-rsa", b"ssh-ed25519", b"ssh-dss", b"ecdsa-sha2-")
_WIRE_FIELDS = {b"ssh-ed25519": 2, b"ssh-dss": 5}
_OPENSSH = b"openssh-key-v1\0"
_TAGS = (2, 3, 4, 5, 6, 48, 49, 160, 161)


def _decode(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _nested(data: bytes, depth: int = 0) -> int:
    """Number of values in a run of tag-length-value elements (DER) that fills
    ``data`` exactly, 0 if it does not."""
    at = found = 0
    while at < len(data):
        if at + 2 > len(data):
            return 0
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 128:
            width = size & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return 0
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data) or tag not in _TAGS:
            return 0
        if tag in (48, 49, 160, 161) and size:
            if depth > 8 or not (inner := _nested(data[at : at + size], depth + 1)):
                return 0
            found += inner
        found += 1
        at += size
    return found


def is_key(data: bytes) -> bool:
    """Whether bytes are an encoded key: one DER sequence whose lengths nest
    without a remainder, or the wire format of a secure-shell key."""
    if data.startswith(_OPENSSH):
        return True
    if len(data) > 8 and data[4:].startswith(_WIRE_NAMES):
        at = 0
        while at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at == len(data)
    return len(data) >= 24 and data[0] == 48 and _nested(data) >= 3


def _after_fields(data: bytes, at: int, many: int) -> int:
    """End of ``many`` length-prefixed fields from ``at`` on, or the place up to
    which ``data`` must be known to tell."""
    for _ in range(many):
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _key_size(data: bytes) -> int:
    """Length of the key that begins with ``data`` (24 bytes at least), 0 if none
    does. More than ``data`` holds can also mean that so much is needed to tell."""
    if data.startswith(_OPENSSH):
        at = _after_fields(data, len(_OPENSSH), 3)
        if at + 4 > len(data):
            return at + 4
        return _after_fields(data, at + 4, int.from_bytes(data[at : at + 4], "big") + 1)
    if data[4:].startswith(_WIRE_NAMES):
        return _after_fields(data, 0, _WIRE_FIELDS.get(data[4 : 4 + data[3]], 3))
    width = data[1] & 127 if data[1] & 128 else 0
    if data[0] != 48 or width > 4 or data[2 + width] not in _TAGS:
        return 0
    return 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1])


def _symbols(text: str, at: int, many: int, run: re.Pattern) -> tuple[str, int]:
    """The next ``many`` symbols from ``at`` on without breaks, and their end."""
    found = []
    while part := run.match(text, at, at + many):
        found.append(part[0])
        many -= len(part[0])
        at = part.end()
        if not many:
            return "".join(found), at
        if not (gap := _BREAK.match(text, at)):
            break
        at = gap.end()
    return "", at


def _key_end(text: str, start: int, in_hex: bool) -> int:
    """End of the encoded key that begins at ``start``, 0 if none does."""
    data, size, end = b"", 24, start
    while size > len(data):
        many = 2 * size if in_hex else -(-4 * size // 3)
        if many > len(text) - start:
            return 0
        coded, end = _symbols(text, start, many, _HEX_RUN if in_hex else _CODED_RUN)
        if not coded:
            return 0
        data = bytes.fromhex(coded) if in_hex else _decode(coded)
        size = _key_size(data)
    if size != len(data) or not is_key(data):
        return 0
    padding = 0 if in_hex else -size % 3
    return end + padding if text.startswith("=" * padding, end) else end


def _keys(text: str) -> dict[int, int]:
    """Start and end of all encoded keys."""
    found = {}
    for pattern, in_hex in ((_CODED_START, False), (_HEX_START, True)):
        last = 0
        for m in pattern.finditer(text):
            if m.start() >= last and (end := _key_end(text, m.start(), in_hex)):
                found[m.start()] = last = end
    for m in _HEX.finditer(text):
        if m.start() not in found and len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            found[m.start()] = m.end()
    for m in _CODED.finditer(text):
        if m.start() not in found and is_key(_decode(m[0])):
            found[m.start()] = m.end()
    return found


def _is_token(header: str) -> bool:
    try:
        found = json.loads(_decode(header))
    except ValueError:
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets of a text in code points, in order."""
    spans = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    spans += [(m.start(), m.end(), 3) for m in _TOKEN.finditer(text) if _is_token(m[1])]
    spans += [(a, b, 4) for a, b in _keys(text).items()]
    return [(a, b, KINDS[k]) for a, b, k in sorted(set(spans), key=lambda s: (s[0], s[2], s[1]))]


def _all_spans(texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
    possible = pc.match_substring_regex(texts, _ANY).fill_null(False).to_pylist()
    return (find_secrets(texts[i].as_py()) if maybe else [] for i, maybe in enumerate(possible))


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``secrets``, an array of (start, end, kind), of every row.

    Null and empty texts, and texts without a secret, have an empty array.
    Offsets count code points, the end is exclusive. Repeated rows are returned
    each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in _all_spans(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["id", "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, secrets array<struct<start int, end int, kind string>>"
    )


def without_secrets(docs: DataFrame, kinds: tuple[str, ...] = KINDS, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without a secret of these kinds."""
    return keep_rows(docs, text_col, lambda texts: [all(k not in kinds for *_, k in spans) for spans in _all_spans(texts)])
