"""Column expressions for visitor fingerprints, canonical ids and row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which JVM string trimming strips from both ends.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# One hex group of 1 to n digits, either case.
_ID_PATTERN = (
    r"\A[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}\z"
)
_ID_GROUP_WIDTHS = (8, 4, 4, 4, 12)


def name_uuid(text: Column) -> Column:
    """Version-3 style UUID text of the MD5 of a string's UTF-8 bytes (no namespace).

    Digit 13 becomes the version 3 and digit 17 takes the RFC 4122 variant bits, as
    the JDK's name-based UUIDs do.
    """
    h = F.md5(text)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit("3"), F.substring(h, 14, 3), F.lit("-"),
        F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def fingerprint(private_ip: Column, user_agent: Column) -> Column:
    """Visitor fingerprint: name UUID of private address then agent, trimmed.

    A null input counts as the text ``null``; the two strings are joined without a
    separator, so inner white space and case matter.
    """
    joined = F.concat(F.coalesce(private_ip, F.lit("null")), F.coalesce(user_agent, F.lit("null")))
    return name_uuid(F.btrim(joined, F.lit(_CONTROL_AND_SPACE)))


def is_valid_id(text: Column) -> Column:
    """True when text is five dash-separated hex groups of at most 8-4-4-4-12 digits."""
    return F.coalesce(text.rlike(_ID_PATTERN), F.lit(False))


def canonical_form(text: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of text already known to be a valid id."""
    parts = F.split(text, "-")
    padded = [F.lpad(F.try_element_at(parts, F.lit(i + 1)), w, "0") for i, w in enumerate(_ID_GROUP_WIDTHS)]
    return F.lower(F.concat_ws("-", *padded))


def canonical_id(text: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid id, each group left-padded with zeros; else null."""
    return F.when(is_valid_id(text), canonical_form(text))


def row_id(*key: Column) -> Column:
    """Deterministic row id from a message position, so a retried write is idempotent.

    The key columns are joined with ``:``; distinct positions give distinct ids.
    """
    return name_uuid(F.concat_ws(":", *[k.cast("string") for k in key]))
