"""Find credentials in texts and confirm key material by its structure.

Three lexical kinds are reported as they stand: ``assign`` (a password-like
name with a value), ``access`` (access key ids) and ``hex`` (long hex runs).
Base64 and hex runs that could hold a key, and dotted tokens, are decoded and
only reported when what they decode to parses: ``key`` (private keys in DER,
with every nested length adding up, or in OpenSSH's format) and ``signed``
(web tokens whose header names an algorithm).
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEXICAL_KINDS = ("assign", "access", "hex")
KINDS = (*LEXICAL_KINDS, "key", "signed")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: In JSON and source strings, line breaks and slashes are written with backslashes.
_PEM = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\++[nr/])++)-----END")
#: Base64 of a DER sequence begins with M, that of an OpenSSH key with its name. An escaped line break may precede it.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/](?<!\\[nr]))(?:M|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{39,}+={0,2}")
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{78,}+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)\.[A-Za-z0-9_-]*+")

_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _decoded(text: str, url_safe: bool = False) -> bytes:
    text = re.sub(r"\\+[nr]|[\s=\\]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url_safe else None, validate=True)
    except binascii.Error:
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the items in ``data``; None unless their lengths fill it exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: RSA or DSA integers, an EC key, a PKCS #8 wrapper or OpenSSH's format."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = der_items(outer[0][1])
    if not inner or inner[0][0] != _INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == _OID
    return len(tags) >= 6 and set(tags) == {_INTEGER} or tags[1:2] == [_OCTETS] and len(inner[1][1]) >= 16


def is_signed_token(header: str, payload: str) -> bool:
    """Whether a token's header is a JSON object that names its algorithm and its payload decodes."""
    try:
        fields = json.loads(_decoded(header, url_safe=True))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str) and bool(_decoded(payload, url_safe=True))


def find_in(text: str | None) -> list[dict]:
    """All spans of one text, kind by kind; none in a null or empty text."""
    text = text or ""
    found = [("assign", m) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m) for m in _ACCESS.finditer(text)]
    found += [("hex", m) for m in _HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        found += [("key", m) for m in _PEM.finditer(text) if is_private_key(_decoded(m[1]))]
    wrapped = [m.span() for kind, m in found if kind == "key"]
    found += [
        ("key", m)
        for m in _BASE64.finditer(text)
        if not any(a <= m.start() < b for a, b in wrapped) and is_private_key(_decoded(m[0]))
    ]
    found += [("key", m) for m in _HEX_DER.finditer(text) if is_private_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    found += [("signed", m) for m in _SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return [{"kind": kind, "start": m.start(), "end": m.end()} for kind, m in found]


def _find(texts: pd.Series) -> pd.Series:
    return texts.map(find_in)


def secret_spans(text: Column) -> Column:
    """Spans of all secrets in a text column, as ``array<struct<kind, start, end>>``.

    Every row is judged by itself, so repeated rows get equal spans; null and
    empty texts get an empty array.
    """
    return F.pandas_udf(_find, "array<struct<kind:string,start:long,end:long>>")(F.coalesce(text, F.lit("")))
