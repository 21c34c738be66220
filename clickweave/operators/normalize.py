"""Normalization of decoded clicks: canonical ids, click time, row id and fingerprint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.ids import canonical_form, canonical_id, fingerprint, is_valid_id, row_id
from clickweave.functions.times import parse_click_time
from clickweave.operators.decode import DECODED_CLICKS_SQL
from clickweave.schemas import CLICK_FIELDS, CLICK_ID_FIELDS

POSITION = ("topic", "partition", "offset")


def fingerprint_visitors(decoded: DataFrame) -> DataFrame:
    """Each decoded click's private_ip, user_agent and visitor fingerprint ``fp_id``."""
    return decoded.select(*POSITION, "private_ip", "user_agent",
                          fingerprint(F.col("private_ip"), F.col("user_agent")).alias("fp_id"))


def normalize_timestamps(decoded: DataFrame) -> DataFrame:
    """Each decoded click's time text, its parsed zone-less time ``ts`` and ``valid``."""
    ts = parse_click_time(F.col("timestamp"))
    return decoded.select(*POSITION, "timestamp", ts.alias("ts"), ts.isNotNull().alias("valid"))


def canonical_ids(decoded: DataFrame) -> DataFrame:
    """The six ids in canonical form (null when invalid) and ``all_valid``."""
    ids = [canonical_id(F.col(f)).alias(f) for f in CLICK_ID_FIELDS]
    valid = F.lit(True)
    for f in CLICK_ID_FIELDS:
        valid = valid & canonical_id(F.col(f)).isNotNull()
    return decoded.select(*POSITION, *ids, valid.alias("all_valid"))


def assign_row_ids(decoded: DataFrame) -> DataFrame:
    """A new row id per decoded click from its message position; the sent id is discarded."""
    return decoded.select(*POSITION, row_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"))


def normalize_clicks(decoded: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """Accepted clicks with canonical ids, whole-second time, a new id and ``fp_id``.

    A click is accepted when its six ids are valid and its time text is valid; the
    others are left out (see ``quarantine_clicks`` for the reasons). Validation runs
    once per row inside a one-element generator, so the optimizer cannot copy the id
    patterns and the time parse into a pushed-down filter; ids are then canonicalized
    for accepted rows only.
    """
    ids_ok = F.lit(True)
    for f in CLICK_ID_FIELDS:
        ids_ok = ids_ok & is_valid_id(F.col(f))
    check = F.struct(ids_ok.alias("ids_ok"), parse_click_time(F.col("timestamp")).alias("ts"))
    checked = decoded.select("*", F.explode(F.array(check)).alias("_check"))
    accepted = checked.where(F.col("_check.ids_ok") & F.col("_check.ts").isNotNull())
    exprs = {f: F.col(f) for f in CLICK_FIELDS}
    for f in CLICK_ID_FIELDS:
        exprs[f] = canonical_form(F.col(f))
    exprs["timestamp"] = F.col("_check.ts")
    exprs["id"] = row_id(F.col("topic"), F.col("partition"), F.col("offset"))
    keep = POSITION + (("arrival_ts",) if keep_arrival else ())
    return accepted.select(
        *keep,
        *[exprs[f].alias(f) for f in CLICK_FIELDS],
        fingerprint(F.col("private_ip"), F.col("user_agent")).alias("fp_id"),
    )


def _duck_canonical(col: str) -> str:
    pattern = "[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}"
    groups = ", ".join(f"lpad(split_part({col}, '-', {i + 1}), {w}, '0')" for i, w in enumerate((8, 4, 4, 4, 12)))
    return f"CASE WHEN regexp_full_match({col}, '{pattern}') THEN lower(concat_ws('-', {groups})) END"


def duck_click_time(col: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    return (f"CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN try_cast(replace(left({col}, 19), 'T', ' ') AS TIMESTAMP) END")


def _duck_name_uuid(text: str) -> str:
    h = f"md5({text})"
    return (f"concat(substr({h}, 1, 8), '-', substr({h}, 9, 4), '-3', substr({h}, 14, 3), '-', "
            f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab'), substr({h}, 18, 3), '-', "
            f"substr({h}, 21, 12))")


DUCK_FINGERPRINT = _duck_name_uuid(
    "regexp_replace(concat(coalesce(private_ip, 'null'), coalesce(user_agent, 'null')), "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
)
DUCK_ROW_ID = _duck_name_uuid("concat_ws(':', topic, CAST(\"partition\" AS VARCHAR), CAST(\"offset\" AS VARCHAR))")


def duck_accepted(decoded: str) -> str:
    cols = []
    for f in CLICK_FIELDS:
        if f in CLICK_ID_FIELDS:
            cols.append(f"{_duck_canonical(f)} AS {f}")
        elif f == "timestamp":
            cols.append(f"{duck_click_time('timestamp')} AS \"timestamp\"")
        elif f == "id":
            cols.append(f"{DUCK_ROW_ID} AS id")
        else:
            cols.append(f'"{f}"')
    checks = " AND ".join(f"{_duck_canonical(f)} IS NOT NULL" for f in CLICK_ID_FIELDS)
    return (
        f"SELECT topic, \"partition\", \"offset\", arrival_ts, {', '.join(cols)}, {DUCK_FINGERPRINT} AS fp_id\n"
        f"FROM ({decoded}) AS decoded\n"
        f"WHERE {checks} AND {duck_click_time('timestamp')} IS NOT NULL"
    )


# Expected-result SQL (DuckDB) for accepted, normalized clicks with fingerprints.
ACCEPTED_CLICKS_SQL = duck_accepted(DECODED_CLICKS_SQL)

# Expected-result SQL (DuckDB) for normalize_clicks.
NORMALIZE_CLICKS_SQL = (
    "SELECT topic, \"partition\", \"offset\", " + ", ".join(f'"{f}"' for f in CLICK_FIELDS)
    + f", fp_id FROM ({ACCEPTED_CLICKS_SQL}) AS accepted"
)


def _from_decoded(select: str) -> str:
    return f"SELECT {select} FROM ({DECODED_CLICKS_SQL}) AS decoded"


# Expected-result SQL (DuckDB) for fingerprint_visitors.
FINGERPRINT_VISITORS_SQL = _from_decoded(f'topic, "partition", "offset", private_ip, user_agent, {DUCK_FINGERPRINT} AS fp_id')

# Expected-result SQL (DuckDB) for normalize_timestamps.
NORMALIZE_TIMESTAMPS_SQL = _from_decoded(
    f'topic, "partition", "offset", "timestamp", {duck_click_time("timestamp")} AS ts, '
    f'coalesce({duck_click_time("timestamp")} IS NOT NULL, false) AS valid'
)

# Expected-result SQL (DuckDB) for canonical_ids.
CANONICAL_IDS_SQL = _from_decoded(
    'topic, "partition", "offset", '
    + ", ".join(f"{_duck_canonical(f)} AS {f}" for f in CLICK_ID_FIELDS)
    + ", " + " AND ".join(f"coalesce({_duck_canonical(f)} IS NOT NULL, false)" for f in CLICK_ID_FIELDS) + " AS all_valid"
)

# Expected-result SQL (DuckDB) for assign_row_ids.
ASSIGN_ROW_IDS_SQL = _from_decoded(f'topic, "partition", "offset", {DUCK_ROW_ID} AS id')
