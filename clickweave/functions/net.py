"""Column expressions for network addresses and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

_H16 = r"[0-9a-fA-F]{1,4}"
_LS32 = rf"(?:{_H16}:{_H16}|{_OCTET}(?:\.{_OCTET}){{3}})"
# RFC 4291 text forms: full, compressed with ::, and with an embedded IPv4 tail.
IPV6_PATTERN = (
    r"\A(?:"
    rf"(?:{_H16}:){{6}}{_LS32}"
    rf"|::(?:{_H16}:){{5}}{_LS32}"
    rf"|(?:{_H16})?::(?:{_H16}:){{4}}{_LS32}"
    rf"|(?:(?:{_H16}:){{0,1}}{_H16})?::(?:{_H16}:){{3}}{_LS32}"
    rf"|(?:(?:{_H16}:){{0,2}}{_H16})?::(?:{_H16}:){{2}}{_LS32}"
    rf"|(?:(?:{_H16}:){{0,3}}{_H16})?::{_H16}:{_LS32}"
    rf"|(?:(?:{_H16}:){{0,4}}{_H16})?::{_LS32}"
    rf"|(?:(?:{_H16}:){{0,5}}{_H16})?::{_H16}"
    rf"|(?:(?:{_H16}:){{0,6}}{_H16})?::"
    r")\z"
)

_URL_AUTHORITY = r"\A[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)(?:[/?#]|\z)"


def is_valid_address(addr: Column) -> Column:
    """Null, a dotted-quad IPv4 address or an IPv6 address; nothing else, no white space."""
    return addr.isNull() | addr.rlike(IPV4_PATTERN) | addr.rlike(IPV6_PATTERN)


def url_host(url: Column) -> Column:
    """Lower-cased host of ``scheme://authority`` URLs without user-info or port; else null."""
    authority = F.regexp_extract(url, _URL_AUTHORITY, 1)
    has_authority = F.coalesce(url.rlike(_URL_AUTHORITY), F.lit(False))
    host_port = F.regexp_replace(authority, r"\A.*@", "")
    host = F.when(
        host_port.startswith("["), F.regexp_extract(host_port, r"\A(\[[^\]]*\])", 1)
    ).otherwise(F.regexp_replace(host_port, r":\d*\z", ""))
    lowered = F.lower(host)
    return F.when(has_authority & (lowered != ""), lowered)
