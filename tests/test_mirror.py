"""The current copy of all shop tables equals applying the changes one by one, in any order of arrival."""

import json
import os
import random

from shopflow.operators import mirror as M
from shopflow.plans import changes as PC
from shopflow.sources.tables import stream_table
from shopflow.streaming import mirror as SM
from shopflow.streaming.common import REPLAY_TRIGGER, await_all
from tests.builders import at, binlog, entry, rows_of, snapshot
from tests.frames import spark_rows

COLUMNS = ("table_name", "id", "value", "changed_at")


def _feed():
    """Made-up changes of a few records in several tables, some of which cannot be applied."""
    pick, entries = random.Random(7), []
    for i in range(1, 200):
        table = pick.choice(["user_info", "order_info", "cart_info", "", None])
        op = pick.choice(["INSERT", "UPDATE", "DELETE", "insert", None])
        rows = [{"id": pick.choice(["1", "2", "3", "", None]), "n": str(i), "k": None} for _ in range(pick.randint(1, 3))]
        if i % 20 == 0:
            rows.append({"n": "no id"})
        entries.append(entry(i, table, op, f"2024-01-01 10:{i // 60:02d}:{i % 60:02d}", i // 2, rows))
    return entries + [entry(900, None, None, "2024-01-01 12:00:00", 900, [], entry_type="TRANSACTIONEND")]


def _applied(dump, entries):
    """Records that remain, and the rows that cannot be applied with their reason."""
    records = {("user_info", str(u[0])): ({"id": str(u[0]), "login_name": u[1], "user_level": u[2], "birthday": u[3],
                                           "gender": u[4]}, u[5]) for u in dump}
    rejects = set()
    for e in sorted(entries, key=lambda e: (e[5], e[0])):
        for number, pairs in enumerate(e[6], 1):
            row = {p["name"]: p["value"] for p in pairs}
            key = (e[2], row.get("id"))
            if e[2] is None or key[1] is None or e[3] not in ("INSERT", "UPDATE", "DELETE"):
                reason = "no_table" if e[2] is None else "no_id" if key[1] is None else "bad_op"
                rejects.add((e[0], number, reason))
            elif e[3] == "DELETE":
                records.pop(key, None)
            else:
                records[key] = (row, e[4])
    return {(*k, json.dumps(v, sort_keys=True), t) for k, (v, t) in records.items()}, rejects


def _parsed(df):
    return {(r["table_name"], r["id"], json.dumps(json.loads(r["value"]), sort_keys=True), r["changed_at"]) for r in df.collect()}


DUMP = [(1, "ann", "2", "1990-01-01", None, at("2023-12-31 23:00:00")), (9, "bob", "1", "", "M", at("2023-12-31 23:00:00"))]


def test_mirror_equals_one_by_one(spark):
    entries = _feed()
    want, rejects = _applied(DUMP, entries)
    table = binlog(spark, entries + entries[:50])
    assert _parsed(M.mirror(snapshot(spark, DUMP), table)) == want
    assert set(map(tuple, M.mirror_rejects(table).select("entry_id", "row_no", "reason").collect())) == rejects


def test_mirror_job_in_any_order_and_with_a_stop(spark, tmp_path):
    entries = _feed()
    want, rejects = _applied(DUMP, entries)
    random.Random(1).shuffle(entries)
    folder, out, ck = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck"

    def deliver(part):
        binlog(spark, part).coalesce(1).write.mode("append").parquet(f"{folder}/binlog_entries.parquet")

    def run():
        stream = stream_table(spark, folder, "binlog_entries", max_files_per_trigger=1)
        await_all(SM.start_mirror_job(spark, stream, snapshot(spark, DUMP), out, ck, REPLAY_TRIGGER))

    for part in (entries[:70], entries[70:120]):
        deliver(part)
    run()
    deliver(entries[120:])
    run()
    assert _parsed(SM.read_mirror(spark, out)) == want
    deliver(entries[:100])     # the same entries again change nothing
    run()
    assert _parsed(SM.read_mirror(spark, out)) == want
    assert set(rows_of(SM.read_mirror_rejects(spark, out), "entry_id", "row_no", "reason")) == rejects
    one = SM.read_mirror(spark, out, "order_info")
    assert _parsed(one) == {w for w in want if w[0] == "order_info"}
    assert "shop_table" in one._jdf.queryExecution().toString().split("PartitionFilters:")[1][:120]


def test_mirror_job_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    assert spark_rows(SM.shop_mirror(spark, base)) == spark_rows(PC.shop_mirror(spark, base))
