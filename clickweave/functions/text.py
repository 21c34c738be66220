"""Case-insensitive phrase matching on letter-and-digit tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_PY_TOKEN = re.compile(r"[^\W_]+")


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def phrase_key(phrase: str) -> str:
    """The phrase's tokens joined by single spaces, framed by spaces."""
    return " " + " ".join(_PY_TOKEN.findall(phrase.lower())) + " "


def contains_phrase(text: Column, phrase: str) -> Column:
    """True when the phrase's tokens occur consecutively among the text's tokens."""
    key = phrase_key(phrase)
    if not key.strip():
        return F.lit(False)
    framed = F.concat(F.lit(" "), F.array_join(tokens(text), " "), F.lit(" "))
    return F.coalesce(F.instr(framed, key) > 0, F.lit(False))
