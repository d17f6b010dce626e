"""Message decoding, encoding and legacy-cell decoding on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadspeed.functions import messages as M
from roadspeed.functions.speed import avg_speed, speed_band, speed_class
from roadspeed.operators import readings as R
from roadspeed.schemas import SPEED_MESSAGES

T0 = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)

# Message bodies made up for the test, each with the outcome it must get.
CASES = [
    ('{"monitor_id":"0001","speed":"050"}', "valid", "0001", 50),
    ('{"monitor_id":"0001","speed":50}', "valid", "0001", 50),
    ('{"speed": "007", "monitor_id": "0002"}', "valid", "0002", 7),
    ('{"monitor_id":"0001","speed":"-5"}', "valid", "0001", -5),
    ('{"monitor_id":"0001","speed":" 50"}', "valid", "0001", 50),
    ('{"monitor_id":"0001","speed":"050","lane":"2","fw":"v1"}', "valid", "0001", 50),
    ('{"monitor_id":"０００５","speed":"050"}', "valid", "０００５", 50),
    ('{"monitor_id":"0001","speed":"50.5"}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":50.5}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":"3000000001"}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":3000000001}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":"+5"}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":true}', "bad_speed", None, None),
    ('{"monitor_id":"0001","speed":null}', "no_speed", None, None),
    ('{"monitor_id":"0001"}', "no_speed", None, None),
    ('{"speed":"050"}', "no_monitor_id", None, None),
    ('{"monitor_id":null,"speed":"050"}', "no_monitor_id", None, None),
    ('{"monitor_id":5,"speed":"050"}', "no_monitor_id", None, None),
    ('{"monitor_id":"0001","speed":"0', "not_json", None, None),
    ("{bad", "not_json", None, None),
    ("[1,2]", "not_json", None, None),
    ('"just text"', "not_json", None, None),
    ("", "not_json", None, None),
]


def messages(spark, values, event_time=None):
    rows = [(i % 2, i, T0, event_time, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SPEED_MESSAGES)


def test_every_message_gets_its_outcome(spark):
    df = R.classify(messages(spark, [c[0] for c in CASES]))
    got = {r["msg_offset"]: r for r in df.collect()}
    for i, (value, outcome, monitor_id, speed) in enumerate(CASES):
        row = got[i]
        assert row["outcome"] == outcome, value
        assert row["monitor_id"] == monitor_id, value
        assert row["speed"] == speed, value


def test_readings_and_quarantine_partition_distinct_messages(spark):
    values = [c[0] for c in CASES]
    msgs = messages(spark, values).unionByName(messages(spark, values))  # every row twice
    readings = R.to_readings(msgs)
    bad = R.quarantine(msgs)
    assert readings.count() == sum(c[1] == "valid" for c in CASES)
    assert bad.count() == sum(c[1] != "valid" for c in CASES)
    keys = readings.select("partition_id", "msg_offset").union(bad.select("partition_id", "msg_offset"))
    assert keys.distinct().count() == len(CASES) == keys.count()


def test_fail_mode_raises_on_a_bad_message(spark):
    with pytest.raises(Exception):
        R.to_readings(messages(spark, ['{"monitor_id":"1","speed":"x"}']), on_error="fail").collect()


def test_reading_time_prefers_the_sensor_stamp(spark):
    sensor = T0 - dt.timedelta(seconds=3)
    rows = [(0, 1, T0, sensor, '{"monitor_id":"1","speed":"1"}'),
            (0, 2, T0, None, '{"monitor_id":"1","speed":"1"}')]
    stamped = {r["msg_offset"]: r for r in R.stamp_event_time(
        spark.createDataFrame(rows, SPEED_MESSAGES)).collect()}
    assert stamped[1]["stamped_from"] == "sensor"
    assert stamped[2]["stamped_from"] == "arrival"
    readings = {r["msg_offset"]: r["event_time"] for r in R.to_readings(
        spark.createDataFrame(rows, SPEED_MESSAGES)).select(
        "msg_offset", F.unix_seconds("event_time").alias("event_time")).collect()}
    assert readings == {1: int(sensor.timestamp()), 2: int(T0.timestamp())}


def test_parse_keeps_members_as_text(spark):
    rows = messages(spark, ['{"monitor_id":"0001","speed":47,"lane":null,"x":" a "}', "{bad"])
    got = {r["msg_offset"]: r["fields"] for r in R.parse_messages(rows).collect()}
    assert got[0] == {"monitor_id": "0001", "speed": "47", "lane": None, "x": " a "}
    assert got[1] is None


def test_encoded_messages_read_back_to_the_same_readings(spark):
    from roadspeed.functions.messages import encode_message

    readings = spark.createDataFrame(
        [("0005", 47), ("0001", 1234), ("0002", -5), ('q"\\', 0), ("０１", 2147483647)],
        "monitor_id string, speed int",
    )
    encoded = readings.select(encode_message(F.col("monitor_id"), F.col("speed")).alias("value"))
    values = [r["value"] for r in encoded.collect()]
    assert values[0] == '{"monitor_id":"0005","speed":"047"}'
    assert values[1] == '{"monitor_id":"0001","speed":"1234"}'
    assert values[2] == '{"monitor_id":"0002","speed":"-005"}'
    back = R.to_readings(messages(spark, values)).select("monitor_id", "speed")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, readings.collect()))


@pytest.mark.parametrize(
    "speed_sum,count,expected_avg,expected_class",
    [(88, 3, 29.33333396911621, 2), (999, 100, 9.989999771118164, 0), (10, 1, 10.0, 1),
     (2999, 100, 29.989999771118164, 2), (100, 1, 100.0, 10), (560, 1, 560.0, 10),
     (-99, 10, -9.899999618530273, 0), (-10, 1, -10.0, -1), (4000000350, 6, 666666688.0, 10)],
)
def test_average_is_float_division_and_class_truncates(spark, speed_sum, count, expected_avg,
                                                       expected_class):
    df = spark.createDataFrame([(speed_sum, count)], "s bigint, c bigint")
    row = df.select(avg_speed(F.col("s"), F.col("c")).alias("a")).select(
        "a", speed_class(F.col("a")).alias("k")).first()
    assert row["a"] == expected_avg
    assert row["k"] == expected_class


def test_speed_band_has_one_open_top_band(spark):
    df = spark.createDataFrame([(s,) for s in (-15, -5, 0, 9, 10, 99, 100, 480)], "speed int")
    bands = [r[0] for r in df.select(speed_band(F.col("speed"))).collect()]
    assert bands == [-1, 0, 0, 0, 1, 9, 10, 10]


# Legacy cells made up for the test, with the reason each must get.
CELLS = [
    ("20240101_0001", "1000", "30_2", None),
    ("20240101_0001", "1001", " 30_1 ", None),
    ("20240101_0002", "2359", "-7_1", None),
    ("20240101_id_x", "0000", "5_1", None),
    ("20240101-0001", "1000", "30_2", "bad_key"),
    ("2024011_0001", "1000", "30_2", "bad_key"),
    ("20240230_0001", "1000", "30_2", "bad_key"),
    ("20240101_", "1000", "30_2", "bad_key"),
    ("20240101_0001", "930", "30_2", "bad_field"),
    ("20240101_0001", "09:30", "30_2", "bad_field"),
    ("20240101_0001", "2460", "30_2", "bad_field"),
    ("20240101_0001", "1002", "n/a", "bad_value"),
    ("20240101_0001", "1003", "", "bad_value"),
    ("20240101_0001", "1004", "12_", "bad_value"),
    ("20240101_0001", "1005", "1.5e2_3", "bad_value"),
    ("20240101_0001", "1006", "5_-1", "bad_value"),
    ("20240101_0001", "1007", "99999999999999999999_1", "bad_value"),
    ("20240101_0001", "1008", "0_0", "empty_count"),
]


def test_members_keep_their_text_as_sent(spark):
    """Messages made up for the test: numbers as written, also inside nested values; look-alikes in strings stay."""
    texts = {
        '{"a":1.50,"b":"1.50","c":1e2,"d":-0.0}': {"a": "1.50", "b": "1.50", "c": "1e2", "d": "-0.0"},
        '{"e":{"x":1.50,"y":"2.50","z":[1,2.0]},"f":true,"g":null}': {
            "e": '{"x":1.50,"y":"2.50","z":[1,2.0]}', "f": "true", "g": None},
        '{"h":"say \\"3\\": 4.0, 5","i":"\\\\","j":7}': {"h": 'say "3": 4.0, 5', "i": "\\", "j": "7"},
        '{"a":01}': None,
        '{"a":1.}': None,
        '{"a":1': None,
        "[1]": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert {r["value"]: r["f"] for r in rows.select("value", M.parse_fields(F.col("value")).alias("f")).collect()} == texts


def test_standard_text_needs_no_parser_and_gives_the_same_reading(spark):
    # Bodies made up for the test; a leading space makes the parser read the same message.
    standard = ['{"monitor_id":"0001","speed":"050"}', '{"monitor_id":"","speed":"-007"}', '{"monitor_id":"０１","speed":"3000000001"}']
    others = ['{"monitor_id":"a\\n","speed":"1"}', '{"monitor_id":"1","speed":1}', '{"monitor_id":"1","speed":"1"}}', '{"monitor_id":"1","speed":"1"} ']
    rows = messages(spark, standard + others)
    digits = rows.orderBy("msg_offset").select(M.standard_parts(F.col("value"))["digits"]).collect()
    assert [r[0] for r in digits] == ["050", "-007", "3000000001", "", "", "", ""]
    found = ["msg_offset", "monitor_id", "speed", "outcome"]
    parsed = R.classify(rows.withColumn("value", F.concat(F.lit(" "), "value")))
    assert sorted(R.classify(rows).select(*found).collect()) == sorted(parsed.select(*found).collect())


def test_parsing_a_feed_leaves_standard_text_to_no_parser(spark):
    # Bodies made up for the test.
    rows = messages(spark, ['{"monitor_id":"0001","speed":"050"}', '{"speed": 1.50, "monitor_id": "0002"}', '{"monitor_id":"1"}}', None])
    parsed = R.parse_messages(rows)
    assert [r["fields"] for r in parsed.orderBy("msg_offset").collect()] == [
        {"monitor_id": "0001", "speed": "050"}, {"speed": "1.50", "monitor_id": "0002"}, None, None]
    # Each message is parsed in one place of the plan, and only there.
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
