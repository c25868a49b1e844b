import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import activity as A
from shopflow.operators import logs as L
from shopflow.plans import activity as P
from tests.builders import app_logs, rows_of, startup

# Arrival order matters: the first line of m1 is later than its second.
F1 = [
    ("2024-01-01 09:10:00", startup("m1", uid="late")),
    ("2024-01-01 08:59:59", startup("m1", uid="first")),
    ("2024-01-01 09:00:00", startup("m2")),
    ("2024-01-01 23:59:59", startup("m2")),
    ("2024-01-02 00:00:00", startup("m2")),
    ("2024-01-02 09:30:00", startup("m3")),
]


def _dau(spark):
    return A.first_per_day(L.decode_startups(app_logs(spark, F1)))


def test_first_startup_per_day(spark):
    dau = _dau(spark)
    assert rows_of(dau, "log_date", "mid", "uid", "log_hour") == [
        (dt.date(2024, 1, 1), "m1", "first", "08"), (dt.date(2024, 1, 1), "m2", "1", "09"),
        (dt.date(2024, 1, 2), "m2", "1", "00"), (dt.date(2024, 1, 2), "m3", "1", "09")]


def day(text):
    return F.lit(text).cast("date")


def test_totals_and_new_devices(spark):
    dau = _dau(spark)
    assert [A.dau_total(dau, day(d)).first()["dau"] for d in
            ("2024-01-01", "2024-01-02", "2024-01-03")] == [2, 2, 0]
    assert rows_of(A.new_devices(dau), "dt", "new_mid", "dau") == [
        (dt.date(2024, 1, 1), 2, 2), (dt.date(2024, 1, 2), 1, 2)]


def test_today_vs_yesterday_fills_24_hours(spark):
    out = A.today_vs_yesterday(_dau(spark), "log_date", "log_hour", F.lit(1),
                               F.lit("2024-01-02").cast("date"))
    rows = {r["hour"]: (r["today"], r["yesterday"]) for r in out.collect()}
    assert len(rows) == 24
    assert rows["00"] == (1.0, 0.0) and rows["08"] == (0.0, 1.0) and rows["09"] == (1.0, 1.0)
    assert sum(t + y for t, y in rows.values()) == 4.0


def test_one_day_reports_read_only_their_days(spark, tmp_path, capsys):
    app_logs(spark, F1).write.parquet(str(tmp_path / "app_logs.parquet"))
    base = str(tmp_path)
    totals = [P.dau_total(spark, base, d).first()["dau"] for d in ("2024-01-01", "2024-01-02", "2024-01-03")]
    assert totals == [2, 2, 0]
    assert rows_of(P.dau_hourly(spark, base, "2024-01-02"), "log_hour", "ct") == [("00", 1), ("09", 1)]
    both = P.dau_vs_yesterday(spark, base, "2024-01-02")
    assert both.agg(F.sum("today"), F.sum("yesterday")).first() == (2.0, 2.0)
    both.explain("formatted")
    pushed = capsys.readouterr().out
    assert "GreaterThanOrEqual(received_at,2024-01-01" in pushed and "LessThan(received_at,2024-01-03" in pushed


def test_activity_kpis(spark):
    starts = L.decode_startups(app_logs(spark, F1))
    out = {(str(r["dt"]), r["hour"]): r for r in A.activity_kpis(starts, A.first_per_day(starts))
           .collect()}
    assert len(out) == 48
    r = out[("2024-01-02", "09")]
    assert (r["launches"], r["actives"], r["new_dau"], r["cum_dau"], r["new_mid"]) == (1, 1, 1, 2, 1)
    # Jan 1, hour 09: m2 starts at 09:00 and m1 again at 09:10; m1 was new at 08.
    assert (r["prev_launches"], r["prev_actives"], r["prev_new_dau"], r["prev_cum_dau"],
            r["prev_new_mid"]) == (2, 2, 1, 2, 1)
    assert out[("2024-01-01", "09")]["launches"] == 2


def test_approx_is_within_five_percent(spark):
    lines = [("2024-01-01 10:00:00", startup(f"m{i % 5000}")) for i in range(12000)]
    est = A.approx_daily_devices(L.decode_startups(app_logs(spark, lines))).first()["dau_estimate"]
    assert abs(est - 5000) <= 250


def test_daily_actives_by_area(spark):
    rows = [("2024-01-01", " BeiJing"), ("2024-01-01", "beijing\n"), ("2024-01-01", None), ("2024-01-01", "  "),
            ("2024-01-01", "New  York "), ("2024-01-02", "BEIJING")]
    found = A.dau_by_area(spark.createDataFrame(rows, "log_date string, area string")).collect()
    assert {(r["dt"], r["area"], r["dau"]) for r in found} == {
        ("2024-01-01", "beijing", 2), ("2024-01-01", None, 1), ("2024-01-01", "", 1),
        ("2024-01-01", "new  york", 1), ("2024-01-02", "beijing", 1)}
