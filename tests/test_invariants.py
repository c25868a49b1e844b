"""Laws the reports must keep, checked on the real tables and on generated text."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.operators import activity as A
from shopflow.operators import alerts as AL
from shopflow.operators import search as SE
from shopflow.plans import activity as PA
from shopflow.plans import search as PS
from shopflow.plans.sales import sale_detail
from shopflow.sources.tables import stream_table
from shopflow.streaming import activity as SA
from shopflow.streaming.common import REPLAY_TRIGGER
from tests.frames import spark_rows


def test_hours_sum_to_the_day(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    dau = PA.dau_daily(spark, base)
    for d in [r["log_date"] for r in dau.select("log_date").distinct().limit(5).collect()]:
        day = F.lit(d)
        total = A.dau_total(dau, day).first()["dau"]
        assert A.dau_hourly(dau, day).agg(F.sum("ct")).first()[0] == total


def test_dedup_is_idempotent(spark, data_dir):
    dau = PA.dau_daily(spark, os.path.join(data_dir, "odd"))
    again = A.first_per_day(dau.withColumn("log_id", F.lit(0).cast("long")))
    assert spark_rows(again) == spark_rows(dau)


def test_pages_are_disjoint_and_complete(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    known = PS.name_dictionary(spark, base)
    day = SE.with_tokens(sale_detail(spark, base).where("dt = date'2025-06-14'"), known)
    tokens = SE.keyword_tokens(spark, "phone", known)
    hits = SE.match_all(day, tokens)
    scored = SE.bm25_scored(day, hits, tokens)
    n = hits.count()
    size = 7
    seen = []
    for page_no in range(1, n // size + 3):
        seen += [r["order_detail_id"] for r in
                 SE.page(scored, page_no, size).orderBy("rank").collect()]
    assert len(seen) == n == len(set(seen))
    everything = [r["order_detail_id"] for r in SE.page(scored, 1, n).orderBy("rank").collect()]
    assert seen == everything


def test_pruned_alert_windows_equal_unpruned(spark, data_dir):
    events = PA.event_logs(spark, os.path.join(data_dir, "sf0.001"))
    full = AL.qualifying(AL.window_activity(events))
    pruned = AL.alert_windows(events)
    assert spark_rows(full) == spark_rows(pruned)


def test_daily_state_is_dropped_after_the_watermark(spark, data_dir):
    import datetime as dt
    import json

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.builders import startup
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{work}/in/app_logs.parquet"
    os.makedirs(folder)
    schema = pa.schema([("log_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("body", pa.string())])
    days = [[(f"m{i}", dt.datetime(2024, 1, 1, 10, i, tzinfo=dt.timezone.utc)) for i in range(5)],
            [("m9", dt.datetime(2024, 1, 4, 10, 0, tzinfo=dt.timezone.utc))]]
    log_id = 0
    for i, rows in enumerate(days):
        recs = []
        for mid, ts in rows:
            recs.append({"log_id": log_id, "received_at": ts, "body": json.dumps(startup(mid))})
            log_id += 1
        pq.write_table(pa.Table.from_pylist(recs, schema=schema), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    queries = SA.start_dau_job(spark, stream_table(spark, f"{work}/in", "app_logs",
                                                   max_files_per_trigger=1),
                               f"{work}/out", f"{work}/ck", REPLAY_TRIGGER)
    for q in queries:
        q.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in queries[0].recentProgress
              if p["stateOperators"]]
    assert max(states) >= 5 and states[-1] == 1
    assert SA.read_dau(spark, f"{work}/out").count() == 6


# Generated product names: Latin letters, digits, a few Han characters, separators,
# and dictionary words glued to them.
WORDS = ["pro max", "wi-fi", "5g", "手机", "usb-c"]
ALPHABET = list("abcXYZ019") + list("手机米红") + list(" -_./") + ["é"]


def _scan(text, words):
    """The tokenizer rule written as a plain left-to-right scan."""
    import unicodedata

    def han(ch):
        return unicodedata.name(ch, "").startswith("CJK UNIFIED")

    text = text.lower()
    out, i = [], 0
    ordered = sorted(words, key=len, reverse=True)
    while i < len(text):
        match = next((w for w in ordered if text.startswith(w, i)), None)
        if match:
            out.append(match)
            i += len(match)
        elif han(text[i]):
            out.append(text[i])
            i += 1
        elif text[i].isalnum():
            j = i
            while j < len(text) and text[j].isalnum() and not han(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(WORDS)), max_size=12))
def test_tokenizer_matches_a_plain_scan(spark, parts):
    text = "".join(parts)
    pattern = SE.token_pattern(sorted(set(WORDS)))
    got = spark.createDataFrame([(text,)], "n string").select(
        SE.tokenize(F.col("n"), F.lit(pattern)).alias("t")).first()["t"]
    assert got == _scan(text, WORDS)
