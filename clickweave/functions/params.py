"""``k=v&k=v`` parameter text as a map column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode(text: Column) -> Column:
    # Percent-decoding with + as space; text that does not decode is kept as it is. Bytes
    # that are not UTF-8 decode to a replacement character that the text itself doesn't encode.
    decoded = F.try_url_decode(text)
    broken = decoded.contains("\ufffd") & ~text.contains("\ufffd") & ~F.upper(text).contains("%EF%BF%BD")
    return F.when(F.coalesce(broken, F.lit(True)), text).otherwise(decoded)


def param_entries(text: Column) -> Column:
    """Array of (key, value) structs in text order, before duplicate keys are resolved.

    Each ``&``-separated part splits at its first ``=``; a part without ``=`` maps to
    empty text. Null or empty text gives an empty array.
    """
    parts = F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "&")
    )

    def entry(part: Column) -> Column:
        eq = F.instr(part, "=")
        key = F.when(eq > 0, F.substring_index(part, "=", 1)).otherwise(part)
        value = F.when(eq > 0, part.substr(eq + 1, F.length(part))).otherwise(F.lit(""))
        return F.struct(_decode(key).alias("key"), _decode(value).alias("value"))

    return F.transform(parts, entry)


def param_map(text: Column) -> Column:
    """``k=v&k=v`` text as a map<string,string>; a later duplicate key wins."""
    # map_from_entries keeps the last of equal keys by the session setting in clickweave.session
    return F.map_from_entries(param_entries(text))
