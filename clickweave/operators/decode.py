"""Decoding of click messages, visitor events and access-log lines.

A message decodes when its value is a JSON object holding every declared field, each
a JSON string or null; extra keys are ignored. Rows keep their message position so
that rejected messages can be quarantined with a reason instead of failing a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions import jsonvalues as J
from clickweave.functions.ids import is_valid_id
from clickweave.functions.times import parse_click_time
from clickweave.schemas import (
    CLICK_FIELDS,
    CLICK_ID_FIELDS,
    FULL_LOG_INT_FIELDS,
    FULL_LOG_TEXT_FIELDS,
    SHORT_LOG_FIELDS,
    VISITOR_FIELDS,
)

POSITION = ("topic", "partition", "offset", "arrival_ts")
_PARSED = "_parsed"


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def with_parsed(df: DataFrame, fields: Sequence[str], value: str = "value", others: Sequence[str] = ()) -> DataFrame:
    """Add the one-parse record of the declared text fields, and of others as variants.

    The record is produced by a one-element generator: Catalyst does not push filters
    on generated columns below the generator, so later checks read the parsed record
    instead of being rewritten into many copies of the JSON parse.
    """
    return df.select("*", F.explode(F.array(J.parse_record(F.col(value), fields, others))).alias(_PARSED))


def decoded_values(fields: Sequence[str]) -> list[Column]:
    """The declared text fields of a parsed record, in order; null where a field holds no string."""
    return [F.col(_PARSED)["texts"][f].alias(f) for f in fields]


def decode_records(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = POSITION, value: str = "value") -> DataFrame:
    """Rows whose value decodes as a record of the given text fields."""
    return with_parsed(df, fields, value).where(F.col(_PARSED)["typed"]).select(*keep, *decoded_values(fields))


def flag_records(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = POSITION, value: str = "value") -> DataFrame:
    """Every row with ``decoded`` (whether it decodes) and the field values (null unless decoded)."""
    ok = F.col(_PARSED)["typed"]
    return with_parsed(df, fields, value).select(*keep, ok.alias("decoded"), *[F.when(ok, c).alias(f) for c, f in zip(decoded_values(fields), fields)])


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Click messages to (topic, partition, offset, arrival_ts) plus the 29 click fields as text."""
    return decode_records(messages, CLICK_FIELDS)


def decode_visitors(messages: DataFrame) -> DataFrame:
    """Visitor-event messages to the 43-field visitor record; fp_id is taken as sent."""
    return decode_records(messages, VISITOR_FIELDS)


def click_reject_reason() -> tuple[list[str], Column]:
    """The first reason a click message cannot be stored, or null when it can.

    Reasons in order: malformed, missing_field, bad_type, bad_id, bad_timestamp.
    The arriving row id is never checked because it is replaced.
    """
    p = F.col(_PARSED)
    ids_ok = _all([is_valid_id(p["texts"][f]) for f in CLICK_ID_FIELDS])
    time_ok = parse_click_time(p["texts"]["timestamp"]).isNotNull()
    reason = (
        F.when(~p["object"], "malformed")
        .when(~p["present"], "missing_field")
        .when(~p["typed"], "bad_type")
        .when(~ids_ok, "bad_id")
        .when(~time_ok, "bad_timestamp")
    )
    return list(CLICK_FIELDS), reason


def classify_clicks(messages: DataFrame) -> DataFrame:
    """Every click message with its decoded fields and ``reason`` (null when storable)."""
    fields, reason = click_reject_reason()
    return with_parsed(messages, fields).select(*POSITION, "value", reason.alias("reason"), *decoded_values(fields))


def quarantine_clicks(messages: DataFrame) -> DataFrame:
    """Click messages that cannot be stored: topic, partition, offset, reason, value."""
    fields, reason = click_reject_reason()
    parsed = with_parsed(messages, fields)
    return parsed.select("topic", "partition", "offset", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )


def quarantine_daily(messages: DataFrame) -> DataFrame:
    """Rejected click messages per UTC arrival day, topic and reason, to watch feed health."""
    from clickweave.functions.times import utc_date

    fields, reason = click_reject_reason()
    parsed = with_parsed(messages, fields)
    return (
        parsed.select(utc_date(F.col("arrival_ts")).alias("day"), "topic", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("day", "topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    )


def decode_access_logs(lines: DataFrame, full: bool = True, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Access-log lines as the full 24-field record or the six-field short record.

    A short line holds the six short fields, each text or null. A full line holds all
    16 text fields, each text or null, and a1 to a8 as JSON integers fitting 32 bits.
    """
    text_fields = FULL_LOG_TEXT_FIELDS if full else SHORT_LOG_FIELDS
    int_fields = FULL_LOG_INT_FIELDS if full else ()
    parsed = with_parsed(lines, text_fields, others=int_fields)
    p = F.col(_PARSED)
    cond = _all([p["typed"], *[J.is_int(p["others"][f]) for f in int_fields]])
    return parsed.where(cond).select(
        *keep, *decoded_values(text_fields), *[J.as_int(p["others"][f]).alias(f) for f in int_fields]
    )


def _duck_path(field: str) -> str:
    return "'$.\"" + field + "\"'"


def _duck_decoded(fields: Sequence[str], topics: Sequence[str], keep: str) -> str:
    typed = "\n    AND ".join(f"json_type(value, {_duck_path(f)}) IN ('VARCHAR', 'NULL')" for f in fields)
    cols = ",\n    ".join(f"value ->> {_duck_path(f)} AS \"{f}\"" for f in fields)
    topic_list = ", ".join(f"'{t}'" for t in topics)
    return (
        f"SELECT {keep},\n    {cols}\n"
        f"FROM topic_messages\n"
        f"WHERE topic IN ({topic_list}) AND value IS NOT NULL AND json_valid(value)\n"
        f"    AND json_type(value) = 'OBJECT'\n    AND {typed}"
    )


# Expected-result SQL (DuckDB) for decoded clicks of the two click feeds.
DECODED_CLICKS_SQL = _duck_decoded(
    CLICK_FIELDS, ("web-clicks", "app-clicks"),
    "topic, \"partition\", \"offset\", timezone('UTC', arrival_ts) AS arrival_ts",
)

# Expected-result SQL (DuckDB) for decoded visitor events.
DECODED_VISITORS_SQL = _duck_decoded(
    VISITOR_FIELDS, ("visitor-events",),
    "topic, \"partition\", \"offset\", timezone('UTC', arrival_ts) AS arrival_ts",
)


def _duck_quarantine() -> str:
    fields = CLICK_FIELDS
    present = " AND ".join(f"json_type(value, {_duck_path(f)}) IS NOT NULL" for f in fields)
    typed = " AND ".join(f"json_type(value, {_duck_path(f)}) IN ('VARCHAR', 'NULL')" for f in fields)
    id_pattern = "[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}"
    ids_ok = " AND ".join(
        f"coalesce(regexp_full_match(value ->> {_duck_path(f)}, '{id_pattern}'), false)" for f in CLICK_ID_FIELDS
    )
    t = f"(value ->> {_duck_path('timestamp')})"
    time_ok = (rf"coalesce(regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}'), false) "
               f"AND try_cast(replace(left({t}, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL")
    return f"""
SELECT topic, "partition", "offset", reason, value FROM (
    SELECT topic, "partition", "offset", value,
        CASE
            WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
            WHEN NOT ({present}) THEN 'missing_field'
            WHEN NOT ({typed}) THEN 'bad_type'
            WHEN NOT ({ids_ok}) THEN 'bad_id'
            WHEN NOT ({time_ok}) THEN 'bad_timestamp'
        END AS reason
    FROM topic_messages WHERE topic IN ('web-clicks', 'app-clicks')
) WHERE reason IS NOT NULL
"""


# Expected-result SQL (DuckDB) for quarantine_bad_clicks.
QUARANTINE_CLICKS_SQL = _duck_quarantine()


def _duck_full_logs() -> str:
    text = FULL_LOG_TEXT_FIELDS
    typed = " AND ".join(f"json_type(value, {_duck_path(f)}) IN ('VARCHAR', 'NULL')" for f in text)
    ints = " AND ".join(
        f"json_type(value, {_duck_path(f)}) IN ('BIGINT', 'UBIGINT') "
        f"AND CAST(value ->> {_duck_path(f)} AS HUGEINT) BETWEEN -2147483648 AND 2147483647"
        for f in FULL_LOG_INT_FIELDS
    )
    cols = ", ".join(f"value ->> {_duck_path(f)} AS \"{f}\"" for f in text)
    icols = ", ".join(f"CAST(value ->> {_duck_path(f)} AS INTEGER) AS {f}" for f in FULL_LOG_INT_FIELDS)
    return (f"SELECT path, line_no, {cols}, {icols} FROM log_lines "
            f"WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND {typed} AND {ints}")


# Expected-result SQL (DuckDB) for log lines decoded as the full access-log record.
DECODED_FULL_LOGS_SQL = _duck_full_logs()


# Expected-result SQL (DuckDB) for quarantine_daily.
QUARANTINE_DAILY_SQL = f"""
WITH q AS ({QUARANTINE_CLICKS_SQL})
SELECT CAST(timezone('UTC', m.arrival_ts) AS DATE) AS day, q.topic, q.reason, count(*) AS messages
FROM q JOIN topic_messages m ON m.topic = q.topic AND m."partition" = q."partition" AND m."offset" = q."offset"
GROUP BY 1, 2, 3
"""
