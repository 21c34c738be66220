"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from clickweave.functions.ids import canonical_id, fingerprint
from clickweave.functions.net import is_valid_address, url_host
from clickweave.functions.jsonvalues import is_object, parse_object, parse_record
from clickweave.functions.params import param_map
from clickweave.functions.text import contains_phrase
from clickweave.functions.times import elapsed_days, parse_click_time, parse_counter, parse_state_time


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_fingerprints_match_name_based_uuids(spark):
    rows = [
        ("10.0.0.1", "agent/1", "2f7486e5-2099-32de-97e2-85f37dd60f31"),
        (" \t10.0.0.1", "agent/1\n", "2f7486e5-2099-32de-97e2-85f37dd60f31"),
        ("10.0.0.1 ", "agent/1", "3b4bc044-2444-30f5-adfa-0441a0e77f03"),
        (None, "agent/1", "13ef0455-22db-35f7-8aca-16c84bc80870"),
        ("", "", "d41d8cd9-8f00-3204-a980-0998ecf8427e"),
        ("10.0.0.1", "1x", "c8d88988-9439-3202-8814-c36002fbe6c1"),
        ("10.0.0.11", "x", "c8d88988-9439-3202-8814-c36002fbe6c1"),
        ("10.0.0.1", "trình duyệt", "baac99c2-40b5-326b-b9ca-c16c76d637ed"),
        ("Hello ", "World", "b10a8db1-64e0-3541-85b7-a99be72e3fe5"),
    ]
    df = spark.createDataFrame(rows, "ip string, ua string, want string")
    got = df.select(fingerprint(F.col("ip"), F.col("ua")).alias("fp"), "want").collect()
    assert [r.fp for r in got] == [r.want for r in got]


def test_elapsed_days_truncate_toward_zero(spark):
    t = dt.datetime
    rows = [
        (t(2017, 1, 1, 11, 9), t(2017, 1, 3, 11, 9), 2),
        (t(2024, 1, 1, 23, 0), t(2024, 1, 2, 1, 0), 0),
        (t(2024, 1, 1, 10, 0), t(2024, 1, 2, 9, 59, 59), 0),
        (t(2024, 1, 2, 10, 0), t(2024, 1, 1, 11, 0), 0),
        (t(2024, 1, 3, 10, 0), t(2024, 1, 1, 22, 0), -1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    got = df.select(elapsed_days(F.col("a"), F.col("b")).alias("d"), "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_click_time_needs_three_fraction_digits_and_a_real_time(spark):
    texts = [
        ("2024-01-01T10:00:00.999", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T10:00:00.9", None),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01T10:00:00.123456", None),
        ("2024-01-01T10:00:00.000Z", None),
        ("2024-01-01 10:00:00.000", None),
        ("2024-01-32T10:00:00.000", None),
        ("2023-02-30T10:00:00.000", None),
        ("2024-01-01T24:00:00.000", None),
        ("2024-01-01T10:00:00.000\n", None),
        ("", None),
        (None, None),
    ]
    got = _one(spark, "s string, want timestamp_ntz", texts, parse_click_time(F.col("s")))
    assert got == [w for _, w in texts]


def test_canonical_ids(spark):
    rows = [
        ("1-2-3-4-A", "00000001-0002-0003-0004-00000000000a"),
        ("9921839C-0F0B-4266-AE04-F62C46C7B8C1", "9921839c-0f0b-4266-ae04-f62c46c7b8c1"),
        ("{9921839c-0f0b-4266-ae04-f62c46c7b8c1}", None),
        (" 9921839c-0f0b-4266-ae04-f62c46c7b8c1", None),
        ("9921839c-0f0b-4266-ae04-f62c46c7b8c1\n", None),
        ("1-2-3-4-5-6", None),
        ("123456789-2-3-4-5", None),
        ("not-a-uuid", None),
        ("", None),
        (None, None),
    ]
    assert _one(spark, "s string, want string", rows, canonical_id(F.col("s"))) == [w for _, w in rows]


def test_state_values(spark):
    rows = [("2024-05-01 10:00:00",), ("2024-02-30 10:00:00",), ("2024-05-01T10:00:00",), ("42",), ("-7",),
            ("99999999999999999999",), ("1.5",), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(parse_state_time(F.col("v")).alias("t"), parse_counter(F.col("v")).alias("n")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 5, 1, 10), None, None, None, None, None, None, None]
    assert [r.n for r in got] == [None, None, None, 42, -7, None, None, None]


def test_param_maps(spark):
    rows = [
        ("", {}),
        (None, {}),
        ("a=1&a=2", {"a": "2"}),
        ("q=caf%C3%A9+830&sort=price", {"q": "café 830", "sort": "price"}),
        ("flag&x==y", {"flag": "", "x": "=y"}),
        ("bad=%zz", {"bad": "%zz"}),
    ]
    got = _one(spark, "s string, want map<string,string>", rows, param_map(F.col("s")))
    assert got == [w for _, w in rows]


def test_addresses(spark):
    rows = [("10.0.0.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("999.1.1.1", False),
            ("10.0.1", False), (" 10.0.0.1", False), ("::1", True), ("2001:db8::8a2e:370:7334", True),
            ("2001:db8:::1", False), (None, True), ("", False)]
    assert _one(spark, "s string, want boolean", rows, is_valid_address(F.col("s"))) == [w for _, w in rows]


def test_url_hosts(spark):
    rows = [
        ("https://Shop.Example.com/p?q=1", "shop.example.com"),
        ("http://user:pw@host.example:8080", "host.example"),
        ("https://m.example.com#frag", "m.example.com"),
        ("ftp://[::1]:21/x", "[::1]"),
        ("example.com/path", None),
        ("https:///nohost", None),
        ("", None),
        (None, None),
    ]
    assert _one(spark, "s string, want string", rows, url_host(F.col("s"))) == [w for _, w in rows]


def test_phrase_tokens(spark):
    rows = [("other", True), ("The Other Shore", True), ("the other-shore", True), ("  OTHER  ", True),
            ("another", False), ("others", False), ("brother", False), ("Ötherland", False), (None, False)]
    got = _one(spark, "s string, want boolean", rows, contains_phrase(F.col("s"), "other"))
    assert got == [w for _, w in rows]


def test_only_whole_json_objects_count(spark):
    good = ['{"a":"x"}', ' {"a" : null, "b": [1]} \n', "{}", '{"a":{"own":1},"end":false}']
    bad = ['{"a":"x"} junk', '{"a":"x"}{"a":"y"}', '{"a":"x"}]', "{'a':'x'}", '{"a":NaN}', '{"a":Infinity}', '{"a":"x"', "[]", '"x"', "1", "", " ", "null", None, '[{"a":1}]']
    for fields in ((), ("a", "b")):
        rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_object(F.col("t"), parse_object(F.col("t"), fields)).alias("ok"))
        assert {r.t: r.ok for r in rows.collect()} == {t: t in good for t in good + bad}


def test_parameters_that_do_not_decode_stay(spark):
    rows = spark.createDataFrame([("a=%FF&b=%zz&a=2&c=%EF%BF%BD&d=x+y&%41=1",)], "t string").select(param_map(F.col("t")).alias("m"))
    assert rows.first().m == {"a": "2", "b": "%zz", "c": "�", "d": "x y", "A": "1"}
    assert spark.createDataFrame([("a=%FF",)], "t string").select(param_map(F.col("t")).alias("m")).first().m == {"a": "%FF"}


def test_records_tell_strings_from_other_values(spark):
    texts = {  # present, typed, the texts of a and b
        '{"a":"5","b":null}': (True, True, "5", None), '{"a":5,"b":"x"}': (True, False, None, "x"), '{"b":"x"}': (False, False, None, "x"),
        '{"a":"x","b":"y","c":[1]}': (True, True, "x", "y"), '{"a":{"b":"y"},"b":"y"}': (True, False, None, "y"), '{"a":"x","b":"y"},"texts":{}': None, "[]": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_record(F.col("t"), ("a", "b")).alias("r"))
    for t, r in rows.collect():
        assert r.object == (texts[t] is not None)
        assert (r.present, r.typed, *r.texts) == (texts[t] or (False, False, None, None)), t
