"""Fraud rings and products bought together against brute force, on made-up rows."""

import random
from collections import Counter
from itertools import combinations

from shopflow.operators import baskets as B
from shopflow.operators import rings as RI

ALERT_DDL = "mid string, uids array<string>"


def test_rings_follow_chains_of_devices_and_accounts(spark):
    pick = random.Random(3)
    alerts = [(f"m{i:03d}", [f"u{i}", f"u{i + 1}", "x"[: i % 2] + f"v{i}"]) for i in range(40) if i != 20]     # two long chains
    alerts += [(f"d{pick.randint(0, 60)}", [f"a{pick.randint(0, 80)}" for _ in range(3)]) for _ in range(60)]
    alerts += [("same", ["same", "p", "q"]), ("same", ["same", "p", "r"])]      # a device named like an account
    alerts = [(m, sorted(set(u))) for m, u in alerts]
    ring = {m: m for m, _ in alerts}
    changed = True
    while changed:
        changed, least = False, {}
        for m, uids in alerts:
            for u in uids:
                least[u] = min(least.get(u, ring[m]), ring[m])
        for m, uids in alerts:
            low = min(least[u] for u in uids)
            changed, ring[m] = changed or low < ring[m], min(low, ring[m])
    members, devices, count = {}, {}, Counter()
    for m, uids in alerts:
        devices.setdefault(ring[m], set()).add(m)
        members.setdefault(ring[m], set()).update(uids)
        count.update(uids)
    want = {u: (r, len(devices[r]), len(members[r]), count[u]) for r, users in members.items() for u in users}
    found = RI.account_rings(spark.createDataFrame(alerts, ALERT_DDL)).collect()
    assert len(found) == len(want) and {r["uid"]: tuple(r)[1:] for r in found} == want


def test_rings_without_alerts(spark):
    assert RI.account_rings(spark.createDataFrame([], ALERT_DDL)).count() == 0


def test_pairs_equal_brute_force_with_a_very_large_basket(spark):
    pick = random.Random(4)
    lines = [(f"o{pick.randint(0, 40)}", f"s{pick.randint(0, 30)}") for _ in range(300)]
    lines += [("huge", f"s{i}") for i in range(150)] + [("one", "s1"), (None, "s1"), (None, "s2"), ("one", None)]
    baskets = {}
    for order, sku in lines:
        if order and sku:
            baskets.setdefault(order, set()).add(sku)
    pairs = Counter(p for skus in baskets.values() for p in combinations(sorted(skus), 2))
    table = spark.createDataFrame(lines, "order_id string, sku_id string")
    found = Counter((r["sku_a"], r["sku_b"]) for r in B.basket_pairs(B.baskets(table), group_products=16).collect())
    assert found == pairs
    each = Counter(s for skus in baskets.values() for s in skus)
    for r in B.bought_together(table).collect():
        a, b = r["sku_a"], r["sku_b"]
        assert (r["baskets"], r["baskets_a"], r["baskets_b"]) == (pairs.pop((a, b)), each[a], each[b])
        assert abs(r["lift"] - r["baskets"] * len(baskets) / (each[a] * each[b])) < 1e-9
    assert not pairs
