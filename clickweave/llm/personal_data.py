"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words set the score.

Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import map_texts, read_table

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}(?![A-Za-z0-9_-])")
#: Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Characters before a span in which context words count.
NEARBY = 48


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(span: str) -> str:
    return re.sub(r"[^0-9]", "", span)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, so that long runs of letters are never tried letter by letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with the right check digits, without upper-case words or numbers that follow them."""
    at = 0
    while found := _IBAN.search(text, at):
        start, end = found.span()
        filled = [i for i in range(start, end) if text[i] != " "]
        length = IBAN_LENGTHS.get(text[start : start + 2], len(filled))
        if length < len(filled) and text[filled[length - 1] + 1] == " ":
            end = filled[length - 1] + 1
        at = start + 1
        if mod97(text[start:end].replace(" ", "")):
            yield start, end
            at = end


def _matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. Spans below ``least`` are dropped; a valid span scores ``score``, a context word adds 0.4."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    context: re.Pattern
    score: float = 0.6
    least: float = 0.5


def _words(*words: str) -> re.Pattern:
    return re.compile(r"(?i)\b(?:" + "|".join(words) + r")\b")


KINDS = (
    Kind("email", _emails, lambda s: True, _words("mail", "e-mail", "email", "contact", "write"), 0.6),
    Kind("ip", _matches(_IP), lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")), _words("ip", "address", "host", "server"), 0.5),
    Kind("card", _matches(_CARD), lambda s: 13 <= len(_digits(s)) <= 19 and luhn(_digits(s)), _words("card", "visa", "credit", "debit", "payment"), 0.5),
    Kind("phone", _matches(_PHONE), lambda s: 9 <= len(_digits(s)) <= 15, _words("phone", "tel", "call", "mobile", "fax"), 0.6),
    Kind("iban", _ibans, lambda s: True, _words("iban", "account", "bank", "konto"), 0.6),
    # a long random-looking string is only taken for a credential where the text calls it one
    Kind("token", _matches(_TOKEN), lambda s: bool(re.search(r"[0-9]", s)), _words("token", "key", "secret", "password", "bearer"), 0.3),
)


def find_spans(text: str, kinds: tuple[Kind, ...] = KINDS) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind and start; spans of one kind never overlap."""
    found = []
    for kind in kinds:
        for start, end in kind.propose(text):
            if kind.valid(text[start:end]):
                score = kind.score + 0.4 * bool(kind.context.search(text, max(0, start - NEARBY), start))
                if score >= kind.least:
                    found.append((kind.name, start, end, round(score, 2)))
    return found


def find_personal_data(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``spans``, an array of (kind, start, end, score), to the columns ``keep`` (all by default).

    A column of that name is replaced. Null and empty texts have no spans; repeated rows get equal spans.
    """

    def spans(texts: pa.Array) -> list[list]:
        return [[[dict(zip(("kind", "start", "end", "score"), x)) for x in find_spans(text or "")] for text in texts.to_pylist()]]

    return map_texts(documents, keep, "spans array<struct<kind: string, start: int, end: int, score: double>>", spans)


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of e-mail and IP addresses, card and phone numbers, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    of_kind = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.col("spans").alias("scored_spans"),
    )
