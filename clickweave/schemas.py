"""Record layouts shared by the decoders, writers and jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a click message, in record order.
CLICK_FIELDS = (
    "id", "click_id", "product_id", "timestamp", "link_id", "dns_ip", "public_ip",
    "private_ip", "referrer", "user_agent", "isp", "country", "city", "language", "os",
    "browser", "time_zone", "screen_size", "fonts", "http_params", "campaign_id",
    "channel_id", "zone_id", "utm_source", "utm_campaign", "utm_medium", "utm_term",
    "network", "future_params",
)

# The six id fields of a click that must be valid ids (the row id is replaced, not checked).
CLICK_ID_FIELDS = ("click_id", "product_id", "link_id", "campaign_id", "channel_id", "zone_id")

# Extra fields of a visitor event, which carries the click fields with fp_id fifth.
VISITOR_EXTRA_FIELDS = (
    "username", "login_time", "login_ip", "login_type", "register_time", "register_ip",
    "page_url", "page_title", "time_on_site", "page_load_time", "register_type", "phone",
    "email",
)
VISITOR_FIELDS = CLICK_FIELDS[:4] + ("fp_id",) + CLICK_FIELDS[4:] + VISITOR_EXTRA_FIELDS

# Access-log records: the short record is the first six text fields of the full one.
SHORT_LOG_FIELDS = ("@timestamp", "type", "timestamp", "hostsource", "service", "remote_addr")
FULL_LOG_TEXT_FIELDS = SHORT_LOG_FIELDS + (
    "remote_user", "time_local", "status", "verb", "request", "bytes", "referrer", "agent",
    "xforwardedfor", "http_authorization",
)
FULL_LOG_INT_FIELDS = tuple(f"a{i}" for i in range(1, 9))

# Column order of the declared click table: fp_id fifth, no `active`, maps for the params.
CLICK_TABLE_COLUMNS = (
    "id", "click_id", "product_id", "timestamp", "fp_id", "link_id", "dns_ip", "public_ip",
    "private_ip", "referrer", "user_agent", "isp", "country", "city", "language", "os",
    "browser", "time_zone", "screen_size", "fonts", "http_params", "campaign_id",
    "channel_id", "zone_id", "utm_source", "utm_campaign", "utm_medium", "utm_term",
    "network", "future_params",
)

# Default topics of the click feeds.
CLICK_TOPICS = ("web-clicks", "app-clicks")
VISITOR_TOPIC = "visitor-events"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_index", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

STATE_HASH_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

OFFSET_COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
])

# Arrival order of messages across topics and partitions.
ARRIVAL_ORDER = ("arrival_ts", "topic", "partition", "offset")
