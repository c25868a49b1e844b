"""Ranked search, centroid clusters and URL filters against brute force and held-out URLs, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import centroid_clusters, lexical_search, url_templates
from shopflow.llm.url_templates import Rule


def brute_force_ranking(docs, queries, top=20):
    """(query, rank, id, score) by scoring every document for every query."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for query, text in queries:
        scored = []
        for i, c in counts:
            norm = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm)) for t in words(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_bytes, block", [(16 << 20, 64), (3000, 4)])
def test_search_equals_brute_force(spark, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    pick = random.Random(5)
    # Made-up words, a few of them very frequent.
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "x_y", "a-b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    make = lambda n: " ".join(pick.choices(words, weights, k=n))
    texts = [make(pick.randint(1, 120)) for _ in range(300)] + [None, "", " .,- ", "w399 " * 700, make(20_000), "W1 w1 w1"]
    texts += [texts[0]] * 30
    docs = [(i, t) for i, t in enumerate(texts)]
    pick.shuffle(docs)
    queries = [(i, make(12)) for i in range(20)] + [(20, None), (21, ""), (22, "unknown"), (23, texts[0]), (24, "w399 w399 W5")]
    stored = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in docs], "doc_id long, text string, id string, query string, n_docs int")
    asked = spark.createDataFrame(queries + queries[:3], "item_id int, text string")
    found = lexical_search.search_documents(lexical_search.index_documents(stored.repartition(3)), asked)
    assert sorted(map(tuple, found.collect())) == brute_force_ranking(docs, queries)


def test_search_in_query_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red phone"), (2, "blue phone case"), (None, "red phone")], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "red"), ("b", "phone"), ("a", "case")], "item_id string, text string")
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4)
    found = lexical_search.search_documents(lexical_search.index_documents(docs), asked).collect()
    assert sorted((r["query"], r["rank"], r["id"]) for r in found) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("b", 2, 2)]
    index = lexical_search.index_documents(docs.where("doc_id = 0"))
    assert lexical_search.search_documents(index, asked).count() == 0
    assert lexical_search.search_documents(lexical_search.index_documents(docs), asked.where("text = ''")).count() == 0


def brute_force_clusters(vectors, start, rounds):
    """Cluster and squared distance of each vector, with whole numbers throughout."""
    centroids = [list(c) for c in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return [nearest(v)[::-1] for v in vectors], centroids


def test_clusters_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = [(i, pick.integers(-3, 4, 64).astype(float) / 256) for i in range(150)]
    rows += [(i, rows[i % 7][1]) for i in range(150, 220)] + [(220, np.full(64, 1e30)), (221, np.full(64, -0.001))]
    data = [(i, v.tolist(), "x") for i, v in rows]
    odd = [(900, None, "x"), (901, [], "x"), (902, [0.0] * 63, "x"), (903, [None] + [0.0] * 63, "x"),
           (904, [float("nan")] + [0.0] * 63, "x"), (905, [float("inf")] * 64, "x")]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, cluster string")
    order = F.sha2(F.col("id").cast("string"), 256)
    found = {r["id"]: r for r in centroid_clusters.clusters_with_inertia(table, "vec_id", "embedding", order, k=25, rounds=3).collect()}
    limit = centroid_clusters.LIMIT
    whole = {i: [math.floor(max(-limit, min(limit, x * 256))) for x in v] for i, v, _ in data}
    start = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:25]]
    want, centroids = brute_force_clusters(list(whole.values()), start, 3)
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == dict(zip(whole, want))
    inertia = Counter()
    for cluster, distance in want:
        inertia[cluster] += distance
    for r in found.values():
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], inertia.total())
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert centroid_clusters.clusters_with_inertia(table.where("vec_id > 899"), "vec_id", "embedding", order).count() == 0


def test_tree_finds_the_smallest_number_among_equal_centroids():
    pick = np.random.default_rng(4)
    centroids = pick.integers(-2, 3, (60, 3))
    vectors = pick.integers(-3, 4, (500, 3))
    owner, best = centroid_clusters.VantageTree(centroids).nearest(vectors)
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (owner == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


RULES = (Rule("net", "/", True), Rule("shop.net", "/en/", False))


def test_longest_rule_decides(spark):
    rows = [(1, "http://A.Shop.net/en/1?x=/b"), (2, "https://shop.net/EN/1"), (3, "http://other.net#/"), (4, "http://workshop.net/en/"),
            (5, None), (6, "no scheme/en/"), (7, "http://x.org"), (8, ""), (8, ""), (9, "a://b://c/d\ne?f"), (10, "x://ÄB.net/")]
    table = spark.createDataFrame([(i, u, "h", "p") for i, u in rows], "page_id int, url string, host string, path string")
    found = sorted(tuple(r) for r in url_templates.judge_urls(table, RULES, "page_id", "url").collect())
    assert found == [(1, "a.shop.net", "/en/1", "shop.net/en/", False), (2, "shop.net", "/EN/1", "net/", True),
                     (3, "other.net", "", None, False), (4, "workshop.net", "/en/", "net/", True), (5, "", "", None, False),
                     (6, "", "", None, False), (7, "x.org", "", None, False), (8, "", "", None, False), (8, "", "", None, False),
                     (9, "b:", "//c/d\ne", None, False), (10, "Äb.net", "/", "net/", True)]
    assert url_templates.judge_urls(table.where("page_id < 0"), RULES, "page_id", "url").count() == 0


def test_templates_predict_unlabelled_urls(spark):
    """One URL in ten has a label; sections of two hosts hold unwanted pages only."""
    pick, rows = random.Random(1), []
    bad = {("a.com", "win"), ("a.com", "cash"), ("b.com", "offers")}
    for i in range(3000):
        host = pick.choice(["a.com", "b.com"])
        section = pick.choice(["win", "cash", "news", "blog"] if host == "a.com" else ["offers", "help", "docs"])
        name = "".join(pick.choices("abcdefgh", k=8))
        url = f"http://{host}/{section}/{name}/{pick.randint(1, 999)}.html"
        unwanted = (host, section) in bad
        rows.append((i, url, unwanted if i % 10 == 0 else None, unwanted))
    table = spark.createDataFrame(rows, "page_id int, url string, label boolean, truth boolean")
    judged = url_templates.judge_urls(table, (), "page_id", "url", "label").collect()
    truth = {i: t for i, _, _, t in rows}
    assert len(judged) == len(rows) and all(r["blocked"] == truth[r["id"]] for r in judged)
