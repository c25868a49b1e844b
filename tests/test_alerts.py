import datetime as dt

from shopflow.operators import alerts as AL
from shopflow.operators import logs as L
from tests.builders import app_logs, event

BASE = [("2024-01-01 10:00:01", "u1"), ("2024-01-01 10:00:11", "u2"), ("2024-01-01 10:00:21", "u3")]


def _events(spark):
    lines = []
    for mid in ("a", "b", "d"):
        lines += [(t, event(mid, "coupon", uid=u)) for t, u in BASE]
    lines.append(("2024-01-01 10:00:15", event("b", "clickItem")))
    lines += [(t, event("c", "coupon", uid=u)) for (t, _), u in zip(BASE, ["u1", "u1", "u2"])]
    lines.append(("2024-01-01 09:58:00", event("d", "clickItem")))
    lines += [(t, event("e", "coupon", uid=u)) for t, u in [
        ("2024-01-01 10:00:00", "u1"), ("2024-01-01 10:02:00", "u2"), ("2024-01-01 10:05:00", "u3")]]
    lines.append(("2024-01-01 10:01:00", event("e", "coupon", uid="")))   # blank account ignored
    return L.decode_events(app_logs(spark, lines))


def _ends(rows):
    return sorted(r["ts"].strftime("%H:%M:%S") for r in rows)


def test_qualifying_windows_and_throttle(spark):
    windows = AL.alert_windows(_events(spark)).collect()
    per_mid = {}
    for w in windows:
        per_mid.setdefault(w["mid"], []).append(w["window_end"])
    assert sorted(per_mid) == ["a", "d"]
    assert len(per_mid["a"]) == 56 and min(per_mid["a"]) == dt.datetime(2024, 1, 1, 10, 0, 25)
    assert len(per_mid["d"]) == 24 and min(per_mid["d"]) == dt.datetime(2024, 1, 1, 10, 3, 5)
    alerts = AL.throttle(AL.alert_windows(_events(spark))).collect()
    a = [r for r in alerts if r["mid"] == "a"]
    assert _ends(a) == ["10:00:55", "10:01:55", "10:02:55", "10:03:55", "10:04:55", "10:05:00"]
    assert _ends([r for r in alerts if r["mid"] == "d"]) == ["10:03:55", "10:04:55", "10:05:00"]
    last = [r for r in a if r["ts"].minute == 5][0]
    assert last["alert_id"] == f"a_{int(dt.datetime(2024, 1, 1, 10, 5).timestamp()) // 60}"
    assert last["uids"] == ["u1", "u2", "u3"] and last["events"] == ["coupon"] * 3


def test_pruning_is_exact(spark):
    events = _events(spark)
    full = AL.qualifying(AL.window_activity(events))
    pruned = AL.alert_windows(events)
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def test_window_activity_contents(spark):
    act = {(r["mid"], r["window_start"]): r for r in AL.window_activity(_events(spark)).collect()}
    b = act[("b", dt.datetime(2024, 1, 1, 10, 0, 0))]
    assert b["events"] == ["coupon", "coupon", "clickItem", "coupon"] and b["clicked"]
    assert b["item_ids"] == ["7"]
    e = act[("e", dt.datetime(2024, 1, 1, 10, 0, 0))]
    assert e["uids"] == ["u1", "u2"]
    assert sum(1 for k in act if k[0] == "c") == 60 + 2 + 2


def test_equal_neighbouring_windows_are_put_together_once(spark):
    panes = spark.createDataFrame([("a", 100, ["u"], ["1"], ["coupon"], False), ("a", 103, ["v"], ["2"], ["coupon"], False)],
                                  "mid string, pane long, u array<string>, i array<string>, e array<string>, c boolean")
    runs = [(r["first"], r["next"], [p["pane"] for p in r["held"]]) for r in AL._runs(AL._stretches(panes, 60), 60).collect()]
    assert sorted(runs) == [(41, 44, [100]), (44, 60, [100, 103]), (60, 101, [100, 103]), (101, 104, [103])]


def test_only_stretches_with_enough_coupon_accounts_are_busy(spark):
    schema = "mid string, pane long, u array<string>"
    panes = spark.createDataFrame([("a", 100, ["u"]), ("a", 110, ["v", "w"]), ("a", 1000, ["u"]), ("b", 100, ["u", "v"]),
                                   ("c", 100, ["u", "v", "w"])], schema)
    changed = panes.where("mid <> 'c' AND pane <> 110")
    assert sorted(tuple(r) for r in AL.busy_stretches(panes, changed).collect()) == [("a", 0), ("a", 1)]
