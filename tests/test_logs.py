import contextlib
import io
import json

from pyspark.sql import functions as F

from shopflow.functions.text import to_money
from shopflow.functions.time import parse_utc_datetime
from shopflow.operators import logs as L
from shopflow.operators.logs import parse_body
from tests.builders import app_logs, event, rows_of, startup


def _lines(spark):
    return app_logs(spark, [
        ("2024-01-01 09:00:00.123456", startup("m1", ts=5)),                 # client ts ignored
        ("2024-01-01 09:00:01", event("m1", "coupon", itemid=41)),
        ("2024-01-01 09:00:02", {**startup("m2"), "type": "Startup"}),      # spelled differently
        ("2024-01-01 09:00:03", {k: v for k, v in event("m3", "addCart").items() if k != "type"}),
        ("2024-01-01 09:00:04", "{bad"),
        ("2024-01-01 09:00:05", "[1, 2]"),
        ("2024-01-01 09:00:06", {**startup("m4"), "mid": ""}),
        ("2024-01-02 00:00:00", {**event("m5", "clickItem"), "uid": None}),
    ])


def test_routing_and_decoding(spark):
    logs = _lines(spark)
    starts = L.decode_startups(logs)
    assert rows_of(starts, "log_id", "mid", "log_hour") == [(0, "m1", "09")]
    first = starts.first()
    assert first["ts"].microsecond == 123000
    events = L.decode_events(logs)
    assert rows_of(events, "log_id", "mid", "log_type") == [
        (1, "m1", "event"), (2, "m2", "Startup"), (3, "m3", None), (7, "m5", "event")]
    e1 = events.where("log_id = 1").first()
    assert (e1["itemid"], e1["pgid"]) == ("41", "1")
    assert events.where("log_id = 7").first()["uid"] is None


def test_rejects(spark):
    assert rows_of(L.log_rejects(_lines(spark)), "log_id", "reason") == [
        (4, "malformed"), (5, "malformed"), (6, "no_mid")]


def test_stamp_replaces_client_ts_and_keeps_types(spark):
    out = {r["log_id"]: r for r in L.stamp_and_route(_lines(spark)).collect()}
    assert 4 not in out and 5 not in out
    assert out[0]["topic"] == "startup" and out[2]["topic"] == "event"
    v = json.loads(out[1]["value"])
    assert v["ts"] == 1704099601000 and v["itemid"] == 41 and v["evid"] == "coupon"
    assert json.loads(out[0]["value"])["ts"] == 1704099600123
    assert str(out[7]["log_date"]) == "2024-01-02"


def test_bodies_that_are_not_strict_json_are_malformed(spark):
    # Made-up bodies, deliberately broken for the test.
    bodies = ["{'mid': 'm'}", '{"mid": NaN}', '{"mid": "m"} x', '{"mid": "m"', '{"mid": "m"}, {"mid": "n"}', "[1]",
              '{"mid": "m"}] tail', '{"mid": "m"},{"type": "x"}] tail', '{"mid": "m"}]']
    logs = spark.createDataFrame([(i, b) for i, b in enumerate([*bodies, '{"mid": "m"}'])], "log_id long, body string")
    parsed = parse_body(logs).orderBy("log_id").select("is_object").collect()
    assert [r[0] for r in parsed] == [False] * len(bodies) + [True]


def test_times_and_amounts_must_match_to_the_end(spark):
    rows = spark.createDataFrame([("2025-06-01 10:59:60", "1.5\n"), ("2025-06-01 10:59:59\n", "1."),
                                  ("2025-06-01 10:59:59", "1.5")], "t string, m string")
    found = rows.select(parse_utc_datetime(F.col("t")).isNotNull(), to_money(F.col("m")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(False, False), (False, False), (True, True)]


def test_stamp_keeps_repeated_keys_and_large_numbers(spark):
    # Made-up bodies that not every JSON reader takes alike.
    bodies = ['{"mid": "m", "mid": "n", "ts": 1, "x": 1.50}', ' {"ts": 1, "mid": "m", "n": 1e400, "ext": {"ts": 2}} ', '{}']
    logs = app_logs(spark, [("2024-01-01 09:00:00", b) for b in bodies])
    values = [r["value"] for r in L.stamp_and_route(logs).orderBy("log_id").collect()]
    first = lambda text: json.loads(text, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    assert json.loads(values[0]) == {"mid": "n", "ts": 1704099600000, "x": 1.5}
    assert first(values[0]) == {"mid": "m", "ts": 1704099600000, "x": 1.5}
    assert "1e400" in values[1] and json.loads(values[1])["ts"] == first(values[1])["ts"] == 1704099600000
    assert json.loads(values[1])["ext"] == {"ts": 2} and json.loads(values[2]) == {"ts": 1704099600000}


def test_each_body_is_parsed_once(spark):
    lines = app_logs(spark, [("2024-01-01 10:00:00", event("m1", "clickItem", "a", 7))])
    for decoded in (L.decode_events(lines), L.decode_startups(lines)):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            decoded.explain()
        assert plan.getvalue().count("from_json(") == 1
