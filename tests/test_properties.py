"""Property tests on generated rows: encode/decode round trip and the sliding-count sum law."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.operators import decode as D
from clickweave.plans.publish import click_messages
from clickweave.schemas import CLICK_FIELDS

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))
ROW = st.fixed_dictionaries({f: TEXT for f in CLICK_FIELDS if f != "timestamp"})
TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(ROW, TIMES), min_size=1, max_size=20))
def test_published_messages_decode_to_the_same_values(spark, rows):
    schema = ", ".join(f"`{f}` timestamp_ntz" if f == "timestamp" else f"`{f}` string" for f in CLICK_FIELDS)
    data = [tuple(ts if f == "timestamp" else r[f] for f in CLICK_FIELDS) for r, ts in rows]
    clicks = spark.createDataFrame(data, schema)
    msgs = click_messages(clicks).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("arrival_ts"), "value")
    back = D.decode_clicks(msgs).drop("topic", "partition", "offset", "arrival_ts").collect()
    want = [tuple(ts.strftime("%Y-%m-%dT%H:%M:%S.000") if f == "timestamp" else r[f] for f in CLICK_FIELDS)
            for r, ts in rows]

    def key(t):
        return tuple((v is None, v or "") for v in t)

    assert sorted((tuple(b) for b in back), key=key) == sorted(want, key=key)
