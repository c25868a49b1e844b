import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from shopflow.operators import search as SE

WORDS = ["手机", " 手机 ", "Pro Max", "wi-fi", "5G", "5g"]
# Sale lines invented for the test: (id, dt, name, age, gender).
F5 = [("1", "2024-01-01", "Red Phone", 19, "M"), ("2", "2024-01-01", "phone red", 20, "M"),
      ("3", "2024-01-01", "red phone case", 29, "F"), ("4", "2024-01-01", "red-phone", 30, "F"),
      ("5", "2024-01-01", "red phone", 0, None), ("6", "2024-01-01", "RED PHONE", 45, "M"),
      ("7", "2024-01-01", "red headphone", 25, "F"), ("8", "2024-01-02", "red phone", 25, "F")]


def _words(spark, words=WORDS, pattern_words=SE.PATTERN_WORDS):
    return SE.dictionary(spark.createDataFrame([(w,) for w in words], "word string"), pattern_words)


def _sales(spark):
    rows = [(i, dt.date.fromisoformat(d), n, a, g, decimal.Decimal("1.00")) for i, d, n, a, g in F5]
    df = spark.createDataFrame(rows, "order_detail_id string, dt date, sku_name string, "
                                     "user_age int, user_gender string, sku_price decimal(18,2)")
    return SE.with_tokens(df, _words(spark))


@pytest.mark.parametrize("pattern_words", [SE.PATTERN_WORDS, 0])
def test_tokenizer(spark, pattern_words):
    known = _words(spark, [*WORDS, r"a\\E+b"], pattern_words)
    assert (known.pattern is None) == (pattern_words == 0)
    assert sorted(r[0] for r in known.words.collect()) == ["5g", r"a\\e+b", "pro max", "wi-fi", "手机"]
    names = ["小米Play 手机-64GB", "Pro Max wi-fi 5gx", None, "Xphone", "", r"a\\E+b", "Xphone"]
    out = SE.with_tokens(spark.createDataFrame(list(enumerate(names)), "text int, n string"), known, "n").orderBy("text")
    assert [r["tokens"] for r in out.collect()] == [
        ["小", "米", "play", "手机", "64gb"], ["pro max", "wi-fi", "5g", "x"], [], ["xphone"], [], [r"a\\e+b"], ["xphone"]]


def test_a_very_large_dictionary_keeps_the_longest_words_whole(spark):
    many = spark.range(200_000).select(F.concat(F.lit("w-"), F.col("id").cast("string")).alias("word"))
    known = SE.dictionary(many)
    assert known.pattern is None
    names = spark.createDataFrame([("Red W-1999 w-7",), ("w-1999999",)], "sku_name string")
    assert [r["tokens"] for r in SE.with_tokens(names, known).orderBy("sku_name").collect()] == [["red", "w-1999", "w-7"], ["w-199999", "9"]]
    assert SE.keyword_tokens(spark, "w-12 W-12 x", known) == ["w-12", "x"]


def test_match_shares_and_rank(spark):
    sales = _sales(spark)
    day = sales.where(F.col("dt") == F.lit("2024-01-01").cast("date"))
    q = SE.keyword_tokens(spark, "  PHONE red ", _words(spark))
    assert sorted(q) == ["phone", "red"]
    hits = SE.match_all(day, q)
    assert sorted(r["order_detail_id"] for r in hits.collect()) == ["1", "2", "3", "4", "5", "6"]
    spine = spark.range(1).select(F.lit(1).alias("_g"))
    wide = SE.shares(hits.withColumn("_g", F.lit(1)), ["_g"], spine).first()
    assert wide["total"] == 6
    assert [wide[c] for c in SE.SHARE_COLUMNS] == [33.3, 33.3, 33.3, 50.0, 33.3]
    page = SE.page(SE.bm25_scored(day, hits, q), 2, 4).orderBy("rank").collect()
    assert [(r["rank"], r["order_detail_id"]) for r in page] == [(5, "6"), (6, "3")]


def test_empty_keyword_matches_nothing(spark):
    sales = _sales(spark)
    assert SE.keyword_tokens(spark, " -- ", _words(spark)) == []
    hits = SE.match_all(sales, [])
    spine = spark.range(1).select(F.lit(1).alias("_g"))
    wide = SE.shares(hits.withColumn("_g", F.lit(1)), ["_g"], spine).first()
    assert wide["total"] == 0 and all(wide[c] == 0.0 for c in SE.SHARE_COLUMNS)


def test_bm25_matches_brute_force(spark):
    sales = _sales(spark)
    q = ["red", "phone"]
    rows = sales.where("dt = date'2024-01-01'").collect()
    n = len(rows)
    avgdl = sum(len(r["tokens"]) for r in rows) / n
    df = {t: sum(t in r["tokens"] for r in rows) for t in q}

    def score(tokens):
        return sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tokens.count(t) * 2.2
                   / (tokens.count(t) + 1.2 * (0.25 + 0.75 * len(tokens) / avgdl)) for t in q)

    day = sales.where("dt = date'2024-01-01'")
    got = {r["order_detail_id"]: r["score"] for r in
           SE.bm25_scored(day, SE.match_all(day, q), q).collect()}
    for r in rows:
        if r["order_detail_id"] in got:
            assert abs(got[r["order_detail_id"]] - score(r["tokens"])) < 1e-12


def test_answer_requests_equals_single_reports(spark):
    sales = _sales(spark)
    p = _words(spark)
    reqs = spark.createDataFrame([
        (1, "red phone", "2024-01-01", 2, 4), (2, "PHONE  red", "2024-01-01", 1, 10),
        (3, None, "2024-01-01", 1, 10), (4, "red", "2024-01-32", 1, 10),
        (5, "red", "2024-01-01", 0, 10), (6, "red", "2024-01-05", 1, 10)],
        "request_id long, keyword string, dt string, page_no int, page_size int")
    out = {r["request_id"]: r for r in SE.answer_requests(reqs, sales, p).collect()}
    assert out[1]["status"] == "ok" and out[1]["total"] == 6 and out[1]["detail"] == ["6", "3"]
    assert out[2]["detail"] == ["1", "2", "4", "5", "6", "3"]
    assert [out[1][c] for c in SE.SHARE_COLUMNS] == [33.3, 33.3, 33.3, 50.0, 33.3]
    assert out[3]["total"] == 0 and out[3]["detail"] == [] and out[3]["male"] == 0.0
    assert (out[4]["status"], out[4]["total"]) == ("bad_date", None)
    assert out[5]["status"] == "bad_page"
    assert out[6]["total"] == 0


def test_logged_requests_equal_one_at_a_time_reports(spark, data_dir):
    import os

    from shopflow.functions.time import parse_date
    from shopflow.plans import search as PS
    base = os.path.join(data_dir, "sf0.001")
    answers = {r["request_id"]: r for r in PS.search_request_batch(spark, base).collect()}
    requests = spark.read.parquet(os.path.join(base, "search_requests.parquet")).withColumn(
        "d", parse_date(F.col("dt"))).collect()
    assert len(answers) == len(requests)
    checked = 0
    for r in requests:
        a = answers[r["request_id"]]
        if r["d"] is None:
            assert a["status"] == "bad_date" and a["total"] is None
            continue
        if r["page_no"] < 1 or r["page_size"] < 1:
            assert a["status"] == "bad_page" and a["detail"] is None
            continue
        one = PS.sale_report(spark, base, r["keyword"] or "", r["dt"], r["page_no"],
                             r["page_size"]).first()
        assert a["status"] == "ok" and a["total"] == one["total"]
        assert list(a["detail"]) == list(one["detail"])
        shares = [x["value"] for x in one["age_shares"]] + [x["value"] for x in one["gender_shares"]]
        assert [a[c] for c in SE.SHARE_COLUMNS] == shares
        checked += 1
    assert checked > 0


def test_requests_meet_each_name_once_and_rank_its_lines(spark):
    names = ["red phone", "phone red", "red phone case", "blue phone", "red red mug"]
    day = dt.date(2024, 1, 1)
    lines = [(f"{i * 37 % 101:03d}", day, names[i * i % 5], i % 50, "MF"[i % 2]) for i in range(100)]
    known = _words(spark, [])
    corpus = SE.with_tokens(spark.createDataFrame(
        lines, "order_detail_id string, dt date, sku_name string, user_age int, user_gender string"), known)
    asked = [(1, "red", 1, 7), (2, "phone red", 2, 9), (3, "phone", 1, 500), (4, "red phone case", 3, 5)]
    requests = spark.createDataFrame([(i, k, "2024-01-01", p, s) for i, k, p, s in asked],
                                     "request_id long, keyword string, dt string, page_no int, page_size int")
    answers = {r["request_id"]: r for r in SE.answer_requests(requests, corpus, known, salt=3).collect()}
    for i, keyword, page_no, size in asked:
        hits = SE.match_all(corpus, keyword.split())
        page = SE.page(SE.bm25_scored(corpus, hits, keyword.split()), page_no, size).orderBy("rank").collect()
        assert (answers[i]["total"], answers[i]["detail"]) == (hits.count(), [r["order_detail_id"] for r in page])
    queries = spark.createDataFrame([(0, day, 5, ["red"])], "query long, qd date, depth long, q array<string>")
    per_name = corpus.groupBy(F.col("dt").alias("qd"), "tokens").agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_detail_id").alias("first_id"), F.min("sku_name").alias("name"))
    matched = {r["name"]: r["lines"] for r in SE._matching_names(queries, per_name).collect()}
    assert matched == {n: sum(x[2] == n for x in lines) for n in names if "red" in n and any(x[2] == n for x in lines)}
