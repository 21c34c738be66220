"""Named jobs over a folder of tables, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per name: ``topic_messages``, ``log_lines``,
``doc_store``, ``visitor_state`` and ``consumer_offsets`` (``<name>.parquet``). Each
function returns a DataFrame. Jobs that write tables do their work in a fresh folder
under the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import session as S
from clickweave.operators import access_logs as AL
from clickweave.operators import attribution as AT
from clickweave.operators import charging as CH
from clickweave.operators import decode as D
from clickweave.operators import documents as DOC
from clickweave.operators import first_seen as FS
from clickweave.operators import incidents as IN
from clickweave.operators import normalize as N
from clickweave.operators import offsets as OF
from clickweave.operators import products as PR
from clickweave.operators import sharing as SH
from clickweave.operators import traffic_stats as TS
from clickweave.operators import visitors as V
from clickweave.operators import windows as W
from clickweave.plans import enrich as E
from clickweave.plans import erasure as ER
from clickweave.plans import indexing as IX
from clickweave.plans import loads as LD
from clickweave.plans import publish as PB
from clickweave.plans import replay as RP
from clickweave.plans import traffic as TR
from clickweave.operators.conform import store_click_table
from clickweave.sinks import keyed
from clickweave.sources import lines as LN
from clickweave.sources import tables as TB
from clickweave.sources import topics as TP
from clickweave.schemas import CLICK_TOPICS, VISITOR_TOPIC


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _ready(spark: SparkSession) -> None:
    S.apply_defaults(spark)


def _messages(spark: SparkSession, tables_dir: str, topics=CLICK_TOPICS) -> DataFrame:
    _ready(spark)
    return TP.read_topics(spark, table_path(tables_dir, "topic_messages"), topics)


def _decoded(spark, tables_dir) -> DataFrame:
    return D.decode_clicks(_messages(spark, tables_dir))


def _accepted(spark, tables_dir) -> DataFrame:
    return E.accepted_clicks(_messages(spark, tables_dir))


def _state(spark, tables_dir) -> DataFrame:
    return TB.read_state_hash(spark, table_path(tables_dir, "visitor_state"))


def _known(spark, tables_dir) -> DataFrame:
    return TB.known_first_seen(_state(spark, tables_dir))


def _visitors(spark, tables_dir) -> DataFrame:
    return D.decode_visitors(_messages(spark, tables_dir, [VISITOR_TOPIC]))


def _lines(spark, tables_dir) -> DataFrame:
    _ready(spark)
    return LN.read_log_lines(spark, table_path(tables_dir, "log_lines"))


def _full_logs(spark, tables_dir) -> DataFrame:
    return D.decode_access_logs(_lines(spark, tables_dir), full=True)


def _docs(spark, tables_dir) -> DataFrame:
    _ready(spark)
    return DOC.read_documents(spark, table_path(tables_dir, "doc_store"))


def _work_dir(spark, name: str) -> str:
    return S.new_work_dir(spark, name)


# ---- click enrichment -------------------------------------------------------------


def enrich_clicks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flagship: click messages to stored rows with fingerprint and days since first seen.

    Writes the click table, the first-seen table and the quarantine under ``output`` (a new
    folder by default) and returns the click table. Running it again there changes nothing.
    """
    output = output or _work_dir(spark, "enrich_clicks")
    LD.enrich_load(spark, _messages(spark, tables_dir), 0, output, _known(spark, tables_dir))
    return keyed.read_batches(spark, os.path.join(output, "clicks")).select(*E.ENRICHED_COLUMNS)


def decode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages decoded to the 29 text fields, with message position."""
    return _decoded(spark, tables_dir)


def quarantine_bad_clicks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Click messages that cannot be stored, with the first failing reason, written to a quarantine table."""
    table = os.path.join(output or _work_dir(spark, "quarantine"), "quarantine")
    keyed.write_batch(D.quarantine_clicks(_messages(spark, tables_dir)), table, 0)
    return keyed.read_batches(spark, table).drop(keyed.BATCH)


def decode_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor events decoded to the 43-field visitor record."""
    return _visitors(spark, tables_dir)


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clicks of the web and app feeds in one table, duplicates kept."""
    _ready(spark)
    path = table_path(tables_dir, "topic_messages")
    web = D.decode_clicks(TP.read_topics(spark, path, ["web-clicks"]))
    app = D.decode_clicks(TP.read_topics(spark, path, ["app-clicks"]))
    return web.unionByName(app)


def normalize_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks with canonical ids, whole-second time, new id and fingerprint."""
    return _accepted(spark, tables_dir).drop("arrival_ts")


def fingerprint_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor fingerprint of every decoded click."""
    return N.fingerprint_visitors(_decoded(spark, tables_dir))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed click time of every decoded click, with a validity flag."""
    return N.normalize_timestamps(_decoded(spark, tables_dir))


def canonical_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical forms of the six ids of every decoded click."""
    return N.canonical_ids(_decoded(spark, tables_dir))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new row id for every decoded click."""
    return N.assign_row_ids(_decoded(spark, tables_dir))


def first_seen_register(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """First-seen table: stored times, plus first arrivals of new fingerprints.

    With the ``output`` of an earlier load, only fingerprints missing there are added.
    """
    table = os.path.join(output or _work_dir(spark, "first_seen_register"), "first_seen")
    return LD.register_load(spark, _accepted(spark, tables_dir), _known(spark, tables_dir), table)


def first_seen_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each accepted click against stored first-seen times only."""
    return FS.first_seen_lookup(_accepted(spark, tables_dir), _known(spark, tables_dir))


def days_since_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each accepted click since its fingerprint's first-arriving click."""
    enriched = E.enrich(_messages(spark, tables_dir), None, staged=True, columns=[])
    return enriched.select("topic", "partition", "offset", "fp_id", "timestamp", "active")


def conform_click_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched clicks written to the declared click table (valid addresses, parameter maps), read back.

    Rows with an invalid address go to a quarantine beside the table.
    """
    return keyed.read_batches(spark, os.path.join(_click_table(spark, tables_dir), "clicks")).drop(keyed.BATCH)


def _click_table(spark: SparkSession, tables_dir: str) -> str:
    """Folder of a new click table and its ``address_quarantine``, from a new enrichment."""
    work, enriched = _work_dir(spark, "click_table"), _work_dir(spark, "enrich_clicks")
    enrich_clicks(spark, tables_dir, enriched)
    rows = keyed.read_batches(spark, os.path.join(enriched, "clicks")).drop(keyed.BATCH)
    store_click_table(rows, os.path.join(work, "clicks"), os.path.join(work, "address_quarantine"), 0)
    return work


def quarantine_bad_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched clicks that the declared click table rejects, with the first column whose address is invalid."""
    rejected = keyed.read_batches(spark, os.path.join(_click_table(spark, tables_dir), "address_quarantine"))
    return rejected.select("topic", "partition", "offset", "click_id", "fp_id", "failed_column", "address")


def replay_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined clicks whose time or ids are merely written in another form, mended and added to the click table.

    With the ``output`` of an earlier ``enrich_clicks``, its tables are taken further; otherwise they are made first.
    """
    if output is None:
        output = _work_dir(spark, "enrich_clicks")
        enrich_clicks(spark, tables_dir, output)
    return RP.replay_quarantine(spark, output, _known(spark, tables_dir))


def erase_accounts(spark: SparkSession, tables_dir: str, output: str | None = None, users: Sequence[str] = ER.SAMPLE_USERS) -> DataFrame:
    """Everything stored about the given account holders, erased from a new version of all four tables."""
    _ready(spark)
    return ER.erase_accounts(spark, tables_dir, output or _work_dir(spark, "erase_accounts"), users)


def publish_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks as keyless JSON messages for the clean topic, written and read back."""
    out = os.path.join(_work_dir(spark, "publish_clicks"), "topic_log")
    PB.write_topic_log(PB.click_messages(_accepted(spark, tables_dir)), out)
    return TP.read_messages(spark, out).select("topic", "msg_key", "value")


def daily_incremental_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment in daily loads carrying first-seen state; equals one full load."""
    messages = _messages(spark, tables_dir)
    return LD.daily_incremental_enrich(spark, messages, _known(spark, tables_dir), _work_dir(spark, "daily_enrich"))


def resume_enrich_from_offsets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Enriched rows from the click-enricher group's committed offsets onward, written, then committed.

    With the ``output`` of an earlier run, it goes on from the offsets committed there.
    """
    commits = TB.current_commits(TB.read_offset_commits(spark, table_path(tables_dir, "consumer_offsets")))
    output = output or _work_dir(spark, "resume_enrich")
    rows = LD.resume_enrich(spark, _messages(spark, tables_dir), _known(spark, tables_dir), commits, output)
    return rows.select(
        "topic", "partition", "offset", "id", "click_id", "timestamp", "user_agent", "private_ip", "fp_id", "active"
    )


def visitor_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile row per fingerprint, upserted in arrival-ordered loads."""
    return LD.profile_loads(spark, _messages(spark, tables_dir), _work_dir(spark, "profiles"))


# ---- traffic counts ---------------------------------------------------------------


def count_traffic(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-agent clicks over 30 s windows sliding by 5 s of arrival, as snapshot rows.

    Writes the snapshots and what they add to the running counters under ``output`` (a new
    folder by default) and returns the snapshots. Running it again there changes nothing.
    """
    output = output or _work_dir(spark, "count_traffic")
    return TR.traffic_load(spark, _messages(spark, tables_dir), output)


def traffic_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-agent counters: seed plus every sliding-window count, stored as replay-safe deltas."""
    seeds = TB.counter_seeds(_state(spark, tables_dir))
    table = os.path.join(_work_dir(spark, "traffic_counters"), "deltas")
    keyed.write_counter_deltas(TR.counter_deltas(_messages(spark, tables_dir)), table, 0)
    return keyed.read_counters(spark, table, seeds)


def counter_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-agent counters where every decoded click counts once, stored as per-batch deltas."""
    table = os.path.join(_work_dir(spark, "counters"), "deltas")
    deltas = TR.counter_deltas(_messages(spark, tables_dir), count_once=True)
    keyed.write_counter_deltas(deltas, table, 0)
    return keyed.read_counters(spark, table, TB.counter_seeds(_state(spark, tables_dir)))


def tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per agent in each 5-second arrival batch."""
    return W.tumbling_counts(_decoded(spark, tables_dir))


def sliding_counts_keep_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per agent over 6 h windows sliding by 1 h, with zero rows for idle windows."""
    return W.sliding_counts_keep_zeros(_decoded(spark, tables_dir))


def event_time_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks per agent over 30 s windows sliding by 5 s of the click's own time."""
    return W.sliding_counts(_accepted(spark, tables_dir), "timestamp", "user_agent", "30 seconds", "5 seconds")


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten decoded clicks of every 5-second arrival batch."""
    return W.batch_preview(_decoded(spark, tables_dir))


def sliding_distinct_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors over 30 s windows sliding by 5 s of arrival."""
    return W.sliding_distinct_approx(_accepted(spark, tables_dir))


def ccu_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding counts written to the snapshot table keyed on time alone, read back.

    A table keyed only on ``time`` keeps one row per window end; the row kept is the
    agent with the highest count (ties: smallest agent text), and ``agents`` records how
    many agent rows shared that key, so the overwrite is visible rather than silent.
    """
    snaps = TR.count_traffic(_messages(spark, tables_dir))
    table = os.path.join(_work_dir(spark, "ccu"), "ccu")
    busiest = F.min(F.struct((-F.col("counts")).alias("less"), "keys"))
    rows = snaps.groupBy("time").agg(busiest.alias("b"), F.count(F.lit(1)).alias("agents")).select(
        "time", "b.keys", (-F.col("b.less")).alias("counts"), "agents")
    keyed.write_batch(rows, table, 0)
    return keyed.read_keyed(spark, table, ["time"])


# ---- traffic reports --------------------------------------------------------------


def agent_top5_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five agents with most clicks in each hour of arrival."""
    return TS.agent_top5_hourly(_decoded(spark, tables_dir))


def heavy_agents_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents sending at least one percent of all clicks, with counts."""
    return TS.heavy_agents(_decoded(spark, tables_dir))


def click_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail arrival lag per topic."""
    return TS.click_lag_percentiles(_accepted(spark, tables_dir))


def click_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed whole days between each click's time and its arrival."""
    return TS.click_lag_days(_accepted(spark, tables_dir))


def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks arriving over an hour late, or claiming a time after their arrival."""
    return TS.late_clicks(_accepted(spark, tables_dir))


def campaign_daily_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct visitors per campaign and day."""
    return TS.campaign_daily_clicks(_accepted(spark, tables_dir))


def referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct visitors per referring host."""
    return TS.referrer_hosts(_accepted(spark, tables_dir))


def http_param_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct values of each request parameter name."""
    return TS.http_param_keys(_accepted(spark, tables_dir))


def country_city_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and clicks per country and city."""
    return TS.country_city_visitors(_accepted(spark, tables_dir))


def dedup_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per click id, the first-arriving copy kept."""
    return TS.dedup_clicks(_accepted(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once on a topic, numbered in arrival order."""
    _ready(spark)
    return TS.resent_messages(TP.read_messages(spark, table_path(tables_dir, "topic_messages")))


def agent_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line daily click trend per busy agent."""
    return TS.agent_trend_fit(_decoded(spark, tables_dir))


def bot_visitor_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automation score per visitor fingerprint."""
    return TS.bot_visitor_scoring(_accepted(spark, tables_dir))


# ---- visitors ---------------------------------------------------------------------


def _enriched_with_first_seen(spark, tables_dir) -> DataFrame:
    return E.enrich(_messages(spark, tables_dir), _known(spark, tables_dir), staged=True, columns=[])


def daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, visitors and new visitors per day."""
    return V.daily_visitors(_enriched_with_first_seen(spark, tables_dir))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return V.approx_daily_visitors(_accepted(spark, tables_dir))


def daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and clicks per first-seen day and day number."""
    return V.daily_retention(_enriched_with_first_seen(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per fingerprint, split by gaps over 30 minutes."""
    return V.visitor_sessions(_accepted(spark, tables_dir))


def visitor_account_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current account details per user name, with event and device counts, upserted in loads."""
    return LD.account_loads(spark, _messages(spark, tables_dir, [VISITOR_TOPIC]), _work_dir(spark, "accounts"))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints grouped through shared user names, transitively."""
    S.checkpoint_root(spark)
    return V.identity_clusters(_visitors(spark, tables_dir))


def attribute_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each login with the click its visitor made last before it, and that click's campaign."""
    return AT.attribute_logins(_visitors(spark, tables_dir), _accepted(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that most visitors of each product clicked too."""
    return PR.related_products(_accepted(spark, tables_dir))


def visitors_hit_by_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors who met server errors, matched by address and agent."""
    return IN.visitors_hit_by_errors(_accepted(spark, tables_dir), _lines(spark, tables_dir))


def charge_clicks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every accepted click as charged, repeated or resent.

    Writes the verdicts and a statement of charged clicks per campaign and day under ``output`` (a new folder by default).
    """
    output = output or _work_dir(spark, "charge_clicks")
    verdicts = os.path.join(output, "verdicts")
    keyed.write_batch(CH.charge_clicks(_accepted(spark, tables_dir)), verdicts, 0)
    judged = keyed.read_batches(spark, verdicts).drop(keyed.BATCH)
    keyed.write_batch(CH.charge_statement(judged), os.path.join(output, "statement"), 0)
    return judged


def share_clicks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clicks for partners, each with only those visitor traits that at least ten visitors share.

    Writes the published clicks and the number of withheld ones under ``output`` (a new folder by default).
    """
    output = output or _work_dir(spark, "share_clicks")
    shared = SH.share_clicks(_accepted(spark, tables_dir))
    published = os.path.join(output, "published")
    keyed.write_batch(shared.where("traits is not null"), published, 0)
    keyed.write_batch(shared.agg(F.count_if(F.col("traits").isNull()).alias("clicks")), os.path.join(output, "withheld"), 0)
    return keyed.read_batches(spark, published).drop(keyed.BATCH)


# ---- sources and keyed tables -----------------------------------------------------


def topic_source(spark: SparkSession, tables_dir: str, topics: str = "web-clicks,app-clicks,web-clicks") -> DataFrame:
    """Raw messages of a comma-separated topic list, keys dropped."""
    return _messages(spark, tables_dir, topics)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current offset commit per consumer group, topic and partition."""
    _ready(spark)
    return TB.current_commits(TB.read_offset_commits(spark, table_path(tables_dir, "consumer_offsets")))


def _pending(spark, tables_dir) -> DataFrame:
    messages = TP.read_messages(spark, table_path(tables_dir, "topic_messages"))
    return OF.pending_messages(table_scan(spark, tables_dir), messages)


def offset_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages at or after each group's current committed offset, per partition."""
    return _pending(spark, tables_dir).select(
        "group_id", "topic", "partition", "committed_offset", "end_offset", "pending")


def consumer_lag_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind in time each consumer group is, per partition it has committed.

    pending: messages at or after the current commit; oldest_pending: the earliest arrival
    among them; lag_seconds: from that arrival to the partition's latest arrival
    (0 when nothing is pending).
    """
    lag = (F.unix_micros("latest_arrival") - F.unix_micros("oldest_pending")) / 1e6
    return _pending(spark, tables_dir).select(
        "group_id", "topic", "partition", "pending", "oldest_pending", "latest_arrival",
        F.coalesce(lag, F.lit(0.0)).alias("lag_seconds"))


def quarantine_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected click messages per arrival day, topic and reason."""
    return D.quarantine_daily(_messages(spark, tables_dir))


def state_hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-hash rows classified as first-seen times, counters or invalid."""
    _ready(spark)
    return TB.state_hash_split(_state(spark, tables_dir))


# ---- documents --------------------------------------------------------------------


def doc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the spark/docs collection."""
    return DOC.doc_scan(_docs(spark, tables_dir))


def doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per collection."""
    return DOC.doc_count(_docs(spark, tables_dir))


def doc_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing documents whose movieName contains the phrase 'other'."""
    return DOC.doc_search(_docs(spark, tables_dir))


def reindex_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of the search matches written into the ngx-copy/access collection."""
    return IX.reindex(spark, _docs(spark, tables_dir), _work_dir(spark, "reindex"))


def doc_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields per collection with counts by JSON type."""
    return DOC.doc_field_profile(_docs(spark, tables_dir))


def top_titles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed titles of each day."""
    return DOC.top_titles_daily(_docs(spark, tables_dir))


def index_click_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages that are JSON objects, loaded unchanged into the app/docs collection."""
    messages = _messages(spark, tables_dir)
    docs = IX.click_topic_documents(messages)
    return IX.load_collection(spark, docs, _work_dir(spark, "index_clicks"), IX.non_object_rows(messages))


def index_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that are JSON objects, loaded unchanged into the ngx-/docs collection."""
    lines = _lines(spark, tables_dir)
    docs = IX.access_log_documents(lines)
    return IX.load_collection(spark, docs, _work_dir(spark, "index_logs"), IX.non_object_rows(lines))


def index_short_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines decoded as short log records, stored as typed documents."""
    docs = IX.short_log_documents(_lines(spark, tables_dir))
    return IX.load_collection(spark, docs, _work_dir(spark, "index_short_logs"))


def index_full_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines decoded as full log records, stored as typed documents."""
    docs = IX.full_log_documents(_lines(spark, tables_dir))
    return IX.load_collection(spark, docs, _work_dir(spark, "index_full_logs"))


# ---- access logs ------------------------------------------------------------------


def decode_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that decode as the full 24-field access-log record, typed."""
    return _full_logs(spark, tables_dir)


def access_log_status_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per hour, service and status."""
    return AL.status_hourly(_full_logs(spark, tables_dir))


def access_log_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error share per edge host and hour."""
    return AL.error_rate(_full_logs(spark, tables_dir))


def top_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths of each service."""
    return AL.top_requests(_full_logs(spark, tables_dir))


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank log lines with shipper repeats removed."""
    return AL.dedup_lines(_lines(spark, tables_dir))
