"""Erasing what is stored about account holders, from messages, state, logs and documents."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.ids import fingerprint
from clickweave.functions.jsonvalues import as_string, parse_object
from clickweave.operators.visitors import user_key
from clickweave.schemas import VISITOR_TOPIC
from clickweave.sinks import keyed
from clickweave.sinks.staging import stage

#: Key columns of each store, and the name of its table.
STORES = {
    "messages": ("topic_messages", ["topic", "partition", "offset"]),
    "state": ("visitor_state", ["field"]),
    "logs": ("log_lines", ["path", "line_no"]),
    "documents": ("doc_store", ["doc_id"]),
}


def _texts(text: str, fields: Sequence[str]) -> Column:
    """A struct of top-level text fields; each is null where it is not text, or the whole not a JSON object."""
    parsed = F.transform(F.array(parse_object(F.col(text), fields)), lambda p: F.struct(*(as_string(p[f]).alias(f) for f in fields)))
    return F.explode(parsed).alias("own")


def find_records(tables: dict[str, DataFrame], users: Sequence[str]) -> dict[str, DataFrame]:
    """The keys of the records of each store that belong to the users or to their visitors.

    A visitor is theirs if a visitor event names both. User names are compared by ``user_key``. Records are
    found by their own user name, by ``fp_id``, or by the fingerprint of their address and agent.
    """
    spark = tables["messages"].sparkSession
    listed = [r[0] for r in spark.createDataFrame([(u,) for u in users], "u string").select(user_key(F.col("u"))).distinct().collect() if r[0]]
    named = lambda column: F.coalesce(user_key(F.col(column)).isin(listed), F.lit(False))
    keys = {store: key for store, (_, key) in STORES.items()}

    messages = tables["messages"].select(*keys["messages"], _texts("value", ["username", "fp_id", "private_ip", "user_agent"]))
    both = F.col("own.private_ip").isNotNull() & F.col("own.user_agent").isNotNull()
    own_ids = F.array_compact(F.array("own.fp_id", F.when(both, fingerprint(F.col("own.private_ip"), F.col("own.user_agent")))))
    messages = stage(spark, messages.select(*keys["messages"], named("own.username").alias("named"), "own.fp_id", F.array_distinct(own_ids).alias("ids")), "message_owners")
    theirs = stage(spark, messages.where(F.col("named") & (F.col("topic") == VISITOR_TOPIC) & F.col("fp_id").isNotNull()).select("fp_id").distinct(), "visitors_to_erase")
    by_visitor = messages.select(*keys["messages"], F.explode("ids").alias("fp_id")).join(theirs, "fp_id", "left_semi").drop("fp_id")
    return {
        "messages": messages.where("named").select(*keys["messages"]).unionByName(by_visitor).distinct(),
        "state": tables["state"].join(theirs.withColumnRenamed("fp_id", "field"), "field", "left_semi").select("field").distinct(),
        "logs": tables["logs"].select(*keys["logs"], _texts("value", ["remote_user"])).where(named("own.remote_user")).select(*keys["logs"]).distinct(),
        "documents": tables["documents"].select("doc_id", _texts("body", ["user"])).where(named("own.user")).select("doc_id").distinct(),
    }


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The last complete set of tables that erasures left under ``folder``."""
    done = keyed.complete_batches(spark, os.path.join(folder, "erased"))
    return os.path.join(folder, f"tables-{max(done)}") if done else None


def erase_accounts(spark: SparkSession, tables_dir: str, output: str, users: Sequence[str]) -> DataFrame:
    """Write all stores without the users' records as a new version under ``output``; return what was erased, as (store, record).

    The last complete version there is read, or else ``tables_dir``. It is never changed: a version counts once its list
    of erased records is written, which comes last, so a run cut short loses nothing. Whoever owns the earlier
    tables deletes them then. Records equal in their key are erased or kept together.
    """
    source = latest_version(spark, output) or tables_dir
    version = keyed.next_batch(spark, os.path.join(output, "erased"))
    tables = {store: spark.read.parquet(os.path.join(source, f"{table}.parquet")) for store, (table, _) in STORES.items()}
    records = []
    for store, found in find_records(tables, users).items():
        table, key = STORES[store]
        found = stage(spark, found, f"erased_{store}")
        tables[store].join(found, key, "left_anti").select(*tables[store].columns).write.mode("overwrite").parquet(os.path.join(output, f"tables-{version}", f"{table}.parquet"))
        records.append(found.select(F.lit(store).alias("store"), F.concat_ws(":", *key).alias("record")))
    erased = records[0].unionByName(records[1]).unionByName(records[2]).unionByName(records[3])
    keyed.write_batch(erased, os.path.join(output, "erased"), version)
    return spark.read.parquet(keyed.batch_path(os.path.join(output, "erased"), version))


def duck_erased(users: Sequence[str]) -> str:
    """Expected-result SQL (DuckDB) for the records that an erasure of these users lists."""
    from clickweave.operators.normalize import DUCK_FINGERPRINT

    names = ", ".join(f"'{u}'" for u in users)
    text = lambda value, field: f"CASE WHEN json_valid({value}) AND json_type({value}) = 'OBJECT' AND json_type({value}, '$.{field}') = 'VARCHAR' THEN {value} ->> '$.{field}' END"
    listed = lambda value, field: rf"lower(regexp_replace({text(value, field)}, '^[\s\x{{0b}}\x{{85}}\p{{Z}}]+|[\s\x{{0b}}\x{{85}}\p{{Z}}]+$', '', 'g')) IN ({names})"
    return f"""
WITH own AS (
    SELECT topic, "partition", "offset", coalesce({listed('value', 'username')}, false) AS named, {text('value', 'fp_id')} AS fp_id,
        {text('value', 'private_ip')} AS private_ip, {text('value', 'user_agent')} AS user_agent
    FROM topic_messages
),
theirs AS (SELECT DISTINCT fp_id FROM own WHERE named AND topic = 'visitor-events' AND fp_id IS NOT NULL)
SELECT DISTINCT 'messages' AS store, concat_ws(':', topic, "partition", "offset") AS record FROM own
    WHERE named OR fp_id IN (FROM theirs) OR (private_ip IS NOT NULL AND user_agent IS NOT NULL AND {DUCK_FINGERPRINT} IN (FROM theirs))
UNION ALL SELECT DISTINCT 'state', field FROM visitor_state WHERE field IN (FROM theirs)
UNION ALL SELECT DISTINCT 'logs', concat_ws(':', path, line_no) FROM log_lines WHERE {listed('value', 'remote_user')}
UNION ALL SELECT DISTINCT 'documents', doc_id FROM doc_store WHERE {listed('body', 'user')}
"""


#: Made-up account names that the sample tables hold.
SAMPLE_USERS = ("briskfox001", "luckyfox003", "quietfox000", "quietfox0025")
# Expected-result SQL (DuckDB) for erase_accounts with its default users.
ERASE_ACCOUNTS_SQL = duck_erased(SAMPLE_USERS)
