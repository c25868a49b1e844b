"""Keyword search over sale lines: tokenizer, all-token match, BM25 ranking, facets, shares.

Product names are tokenized by one Java regular expression: dictionary words
first (longest first, so the longest one wins where several begin), then a
single Han character, then a maximal run of other letters and digits.  The
regex engine scans left to right, so a dictionary word inside a run does not
split it, and characters matched by no branch are skipped.

Single-keyword reports filter the sale lines with literal ``array_contains``
predicates.  Answering many logged requests at once compares them with the
distinct names of each date instead: lines of one name match the same requests
with the same score, so only the lines of the wanted pages are looked up one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.functions.text import half_up_percent
from shopflow.session import checkpoint

#: Dictionary words compiled into one pattern; a larger dictionary is joined as a table.
PATTERN_WORDS = 20_000
BM25_K1 = 1.2
BM25_B = 0.75
AGE_FACET_SIZE = 120
GENDER_FACET_SIZE = 2
AGE_EDGES = (20, 30)

# Report labels: the age-share chart title and its bands (under 20, 20 to 29, 30 and over),
# then the gender-share chart title and its options (male, female).
AGE_TITLE = "用户年龄占比"
AGE_NAMES = ("20岁以下", "20岁到30岁", "30岁以上")
GENDER_TITLE = "用户性别占比"
GENDER_NAMES = (("M", "男"), ("F", "女"))
SHARE_COLUMNS = ["under_20", "age_20_29", "age_30_plus", "male", "female"]

HIT_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "user_gender",
               "user_age", "user_level", "sku_price", "dt"]


# ---------------------------------------------------------------- tokenizer

def _quote(word: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + ch if (ord(ch) < 128 and not ch.isalnum()) else ch for ch in word)


# One Han character, or a run of other letters and digits.
PLAIN_TOKEN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def token_pattern(words: list[str]) -> str:
    """Java regex: dictionary words (longest first) | one Han character | letter/digit run."""
    branches = []
    if words:
        ordered = sorted(set(words), key=lambda w: (-len(w), w))
        branches.append("(?:" + "|".join(_quote(w) for w in ordered) + ")")
    return "|".join([*branches, PLAIN_TOKEN])


def tokenize(text: Column, pattern: Column) -> Column:
    """Tokens of lower-cased text in order, repeats kept; null text gives an empty array."""
    tokens = F.regexp_extract_all(F.lower(text), pattern, 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


@dataclass(frozen=True)
class Dictionary:
    """Words that stay one token: as part of one pattern while they are few, else as a table to join."""

    words: DataFrame
    pattern: str | None


def dictionary(custom_words: DataFrame, pattern_words: int = PATTERN_WORDS) -> Dictionary:
    """Distinct trimmed, lower-cased dictionary words (blank ones dropped).

    At most ``pattern_words`` of them are brought to the driver and compiled
    into the tokenizer's pattern; a larger dictionary stays a table.
    """
    words = (custom_words.select(F.lower(F.trim(F.col("word"))).alias("word"))
                         .where(F.col("word").isNotNull() & (F.col("word") != F.lit(""))).distinct())
    few = [r["word"] for r in words.limit(pattern_words + 1).collect()]
    return Dictionary(words, token_pattern(few) if len(few) <= pattern_words else None)


def _occurring_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Per distinct ``text`` the dictionary words that occur in it, the longest first.

    Every substring as long as some word meets the dictionary in an equi-join.
    """
    lengths = [r[0] for r in words.select(F.char_length("word")).distinct().collect()]
    cut = lambda at, n: F.substr("text", at, F.lit(n))
    spans = F.flatten(F.array(*[
        F.when(F.char_length("text") >= n, F.transform(F.sequence(F.lit(1), F.char_length("text") - (n - 1)), lambda at: cut(at, n)))
        .otherwise(F.array().cast("array<string>")) for n in sorted(lengths)]))
    found = texts.select("text", F.explode(F.array_distinct(spans)).alias("word")).join(words, "word")
    by_length = F.array_sort(F.collect_list(F.struct((-F.char_length("word")).alias("order"), "word")))
    return found.groupBy("text").agg(F.transform(by_length, lambda w: w["word"]).alias("words"))


def with_tokens(rows: DataFrame, known: Dictionary, name_col: str = "sku_name", tokens_col: str = "tokens") -> DataFrame:
    """Add the tokens of a text column; the longest dictionary word wins where several begin.

    With a large dictionary each distinct text is tokenized once, by a pattern
    of only those dictionary words that occur in it.
    """
    if known.pattern is not None:
        return rows.withColumn(tokens_col, tokenize(F.col(name_col), F.lit(known.pattern)))
    texts = rows.select(F.lower(name_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    quoted = F.transform("words", lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat_ws("|", quoted, F.lit(PLAIN_TOKEN))
    own = texts.join(_occurring_words(texts, known.words), "text", "left")
    tokenized = own.select("text", tokenize(F.col("text"), F.coalesce(pattern, F.lit(PLAIN_TOKEN))).alias(tokens_col))
    joined = rows.join(tokenized.withColumnRenamed("text", "_name"), F.lower(name_col) == F.col("_name"), "left").drop("_name")
    return joined.withColumn(tokens_col, F.coalesce(tokens_col, F.array().cast("array<string>")))


def keyword_tokens(spark: SparkSession, keyword: str | None, known: Dictionary) -> list[str]:
    """Distinct tokens of one keyword, tokenized like the names."""
    row = with_tokens(spark.createDataFrame([(keyword,)], "keyword string"), known, "keyword").first()
    return list(dict.fromkeys(row["tokens"]))


# ------------------------------------------------------ single-keyword search

def match_all(sales: DataFrame, tokens: list[str]) -> DataFrame:
    """Lines whose tokens include every query token; no tokens match nothing."""
    if not tokens:
        return sales.where(F.lit(False))
    cond = None
    for t in tokens:
        c = F.array_contains("tokens", F.lit(t))
        cond = c if cond is None else cond & c
    return sales.where(cond)


def _bm25_term(idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * dl / avgdl)
    return idf * tf * F.lit(BM25_K1 + 1) / (tf + norm)


def _idf(n: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))


def term_frequency(tokens: Column, token: Column) -> Column:
    """How often ``token`` occurs in ``tokens``, as a double."""
    return F.size(F.filter(tokens, lambda x: x == token)).cast("double")


def bm25_scored(corpus: DataFrame, hits: DataFrame, tokens: list[str]) -> DataFrame:
    """Add ``score`` to the hits, with corpus statistics from one aggregate over the corpus.

    The aggregate returns one row of scalars (N, mean length, one document
    frequency per query token), so it is fetched and inlined as literals.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("avgdl")]
    aggs += [F.count_if(F.array_contains("tokens", F.lit(t))).alias(f"df{i}")
             for i, t in enumerate(tokens)]
    stats = corpus.agg(*aggs).first()
    n = float(stats["n"] or 0)
    avgdl = float(stats["avgdl"] or 1.0)
    dl = F.size("tokens").cast("double")
    score = F.lit(0.0)
    for i, t in enumerate(tokens):
        df = float(stats[f"df{i}"] or 0)
        idf = math.log(1.0 + (n - df + 0.5) / (df + 0.5))
        tf = term_frequency(F.col("tokens"), F.lit(t))
        score = score + _bm25_term(F.lit(idf), tf, dl, F.lit(avgdl))
    return hits.withColumn("score", score)


def page(scored: DataFrame, page_no: int, page_size: int) -> DataFrame:
    """1-based page of hits ranked by score descending, ties by order_detail_id.

    Only the top page_no * page_size rows are kept (a bounded top-k), then ranked.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page and size must be at least 1")
    top = scored.orderBy(F.desc("score"), F.asc("order_detail_id")).limit(page_no * page_size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("score"), F.asc("order_detail_id"))).cast("int"))
    return ranked.where(F.col("rank") > (page_no - 1) * page_size)


# ------------------------------------------------------------ facets, shares

def facets(hits: DataFrame, group: list[str], lines: Column | None = None) -> DataFrame:
    """Top age buckets (120) and gender buckets (2) per group, by hits then bucket.

    ``lines`` counts the sale lines of several rows of ``hits``; without it each row is one line.
    """
    lines = F.count(F.lit(1)) if lines is None else lines
    ages = hits.groupBy(*group, "user_age").agg(lines.alias("hits")).select(
        *group, F.lit("user_age").alias("facet"), F.col("user_age").cast("string").alias("bucket"),
        "hits", F.col("user_age").alias("_age"))
    genders = (hits.where(F.col("user_gender").isNotNull())
                   .groupBy(*group, "user_gender").agg(lines.alias("hits"))
                   .select(*group, F.lit("user_gender").alias("facet"),
                           F.col("user_gender").alias("bucket"), "hits",
                           F.lit(None).cast("int").alias("_age")))
    both = ages.unionByName(genders)
    order = Window.partitionBy(*group, "facet").orderBy(F.desc("hits"), F.asc("_age"),
                                                        F.asc("bucket"))
    limit = F.when(F.col("facet") == "user_age", AGE_FACET_SIZE).otherwise(GENDER_FACET_SIZE)
    return (both.withColumn("rank", F.row_number().over(order).cast("int"))
                .where(F.col("rank") <= limit).drop("_age"))


def shares(hits: DataFrame, group: list[str], spine: DataFrame, lines: Column | None = None) -> DataFrame:
    """Per group of ``spine``: hit total and the five half-up percentage shares.

    Age bands count the kept age buckets; unknown buyers (age 0) fall under 20.
    """
    lo, hi = AGE_EDGES
    f = facets(hits, group, lines)
    age = F.col("bucket").try_cast("int")
    is_age = F.col("facet") == F.lit("user_age")
    is_gender = F.col("facet") == F.lit("user_gender")

    def band(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("hits")).otherwise(F.lit(0)))

    counts = f.groupBy(*group).agg(
        band(is_age & (age < lo)).alias("c0"),
        band(is_age & (age >= lo) & (age < hi)).alias("c1"),
        band(is_age & (age >= hi)).alias("c2"),
        band(is_gender & (F.col("bucket") == F.lit(GENDER_NAMES[0][0]))).alias("c3"),
        band(is_gender & (F.col("bucket") == F.lit(GENDER_NAMES[1][0]))).alias("c4"),
    )
    totals = hits.groupBy(*group).agg((F.count(F.lit(1)) if lines is None else lines).alias("total"))
    joined = spine.join(totals, group, "left").join(counts, group, "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return joined.select(*spine.columns, total.alias("total"),
                         *[half_up_percent(F.coalesce(F.col(f"c{i}"), F.lit(0)), total).alias(name)
                           for i, name in enumerate(SHARE_COLUMNS)])


def share_rows(wide: DataFrame) -> DataFrame:
    """The five shares of a one-row result as (title, name, value) rows."""
    labels = [(AGE_TITLE, AGE_NAMES[i], SHARE_COLUMNS[i]) for i in range(3)]
    labels += [(GENDER_TITLE, GENDER_NAMES[i][1], SHARE_COLUMNS[3 + i]) for i in range(2)]
    stacked = F.explode(F.array(*[F.struct(F.lit(t).alias("title"), F.lit(n).alias("name"),
                                           F.col(c).alias("value")) for t, n, c in labels]))
    return wide.select(stacked.alias("s")).select("s.title", "s.name", "s.value")


def share_options(wide: DataFrame) -> tuple[Column, Column]:
    """Age and gender shares as arrays of (name, value) structs, in report order."""
    age = F.array(*[F.struct(F.lit(AGE_NAMES[i]).alias("name"),
                             F.col(SHARE_COLUMNS[i]).alias("value")) for i in range(3)])
    gender = F.array(*[F.struct(F.lit(GENDER_NAMES[i][1]).alias("name"),
                                F.col(SHARE_COLUMNS[3 + i]).alias("value")) for i in range(2)])
    return age, gender


# --------------------------------------------------------- many requests at once

TOPK_SALT = 16


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of their own, stored so that the numbers stay."""
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))


def _first_rows(rows: DataFrame, group: str, order: list[Column], limit: str, spread: str, salt: int) -> DataFrame:
    """The rows of each group up to the place in its column ``limit``, with their ``place``.

    A group is first cut to that many rows in each of ``salt`` parts, so no task ranks all of a large one.
    """
    part = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(salt)))
    near = part.withColumn("place", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))).where(
        F.col("place") <= F.col(limit)).drop("_part")
    return near.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(
        F.col("place") <= F.col(limit))


def _matching_names(queries: DataFrame, names: DataFrame) -> DataFrame:
    """(query, depth, name, first_id, lines, score) of every name that holds all tokens of a query of its date.

    Each query meets only the names with its rarest token.
    """
    stats = names.groupBy("qd").agg(F.sum("lines").alias("n"), (F.sum(F.size("tokens") * F.col("lines")) / F.sum("lines")).alias("avgdl"))
    postings = names.select("qd", "name", "lines", F.explode(F.array_distinct("tokens")).alias("token"))
    token_df = postings.groupBy("qd", "token").agg(F.sum("lines").alias("df"), F.count(F.lit(1)).alias("names"))
    terms = queries.select("query", "qd", "depth", F.size("q").alias("nq"), F.explode("q").alias("token")).join(token_df, ["qd", "token"])
    known = terms.groupBy("query", "qd", "depth", "nq").agg(
        F.array_sort(F.collect_list(F.struct("token", "df"))).alias("terms"),
        F.min_by("token", F.struct("names", "token")).alias("token")).where(F.size("terms") == F.col("nq"))
    met = known.join(postings.select("qd", "token", "name"), ["qd", "token"]).join(
        names.select("name", "tokens", "lines", "first_id"), "name").where(
        F.forall("terms", lambda t: F.array_contains("tokens", t["token"]))).join(stats, "qd")
    term = lambda t: _bm25_term(_idf(F.col("n").cast("double"), t["df"].cast("double")), term_frequency(F.col("tokens"), t["token"]),
                                F.size("tokens").cast("double"), F.col("avgdl"))
    score = F.aggregate("terms", F.lit(0.0), lambda total, t: total + term(t))
    return met.select("query", "depth", "name", "first_id", "lines", score.alias("score"))


def _ranked_lines(hits: DataFrame, lines: DataFrame, salt: int) -> DataFrame:
    """(query, rank, order_detail_id) of the best lines of each query, as many as its ``depth``."""
    # Each better name has a line before all lines of this one, its smallest id being first; so the
    # name at place p gives at most depth - p + 1 lines.
    order = [F.desc("score"), F.asc("first_id")]
    best = _first_rows(hits, "query", order, "depth", "name", salt)
    # Names of lower scores add nothing where the better ones fill the page.
    so_far = F.sum("lines").over(Window.partitionBy("query").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    full = F.max(F.when(F.col("so_far") >= F.col("depth"), F.col("score"))).over(Window.partitionBy("query"))
    best = best.withColumn("so_far", so_far).withColumn("full", full).where(F.col("full").isNull() | (F.col("score") >= F.col("full")))
    wanted = best.select("query", "depth", "name", "score", (F.col("depth") - F.col("place") + 1).alias("most"))
    most = wanted.groupBy("name").agg(F.max("most").alias("needed"))
    first = _first_rows(lines.join(most, "name"), "name", [F.asc("order_detail_id")], "needed", "order_detail_id", salt)
    found = wanted.join(first.select("name", "order_detail_id", "place"), "name").where(F.col("place") <= F.col("most"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("order_detail_id"))).cast("int")
    return found.withColumn("rank", rank).where(F.col("rank") <= F.col("depth")).select("query", "rank", "order_detail_id")


def answer_requests(requests: DataFrame, corpus: DataFrame, known: Dictionary,
                    salt: int = TOPK_SALT) -> DataFrame:
    """Answer logged requests (request_id, keyword, dt text, page_no, page_size) together.

    Identical (tokens, date) queries are answered once.  They are matched and
    scored against the distinct names of their date; totals and shares add up the
    names' lines, and single lines are ranked only for the names that reach a page.
    """
    from shopflow.functions.time import parse_date

    d = parse_date(F.col("dt"))
    status = (F.when(d.isNull(), F.lit("bad_date"))
               .when((F.col("page_no") < 1) | (F.col("page_size") < 1), F.lit("bad_page"))
               .otherwise(F.lit("ok")))
    req = with_tokens(requests, known, "keyword", "q").select(
        "request_id", status.alias("status"), d.alias("qd"),
        F.array_sort(F.array_distinct("q")).alias("q"), "page_no", "page_size")
    ok = req.where(F.col("status") == "ok")

    queries = _numbered(ok.groupBy("q", "qd").agg(
        F.max(F.col("page_no").cast("long") * F.col("page_size")).alias("depth")), "query")
    docs = corpus.select("order_detail_id", F.col("dt").alias("qd"), "tokens", "user_age", "user_gender")
    names = _numbered(docs.groupBy("qd", "tokens").agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_detail_id").alias("first_id")), "name")
    lines = docs.join(names.select("qd", "tokens", "name"), ["qd", "tokens"]).drop("qd", "tokens")
    hits = checkpoint(_matching_names(queries, names))

    buyers = lines.groupBy("name", "user_age", "user_gender").agg(F.count(F.lit(1)).alias("lines"))
    counts = checkpoint(hits.select("query", "name").join(buyers, "name").groupBy("query", "user_age", "user_gender").agg(
        F.sum("lines").alias("lines")))
    wide = queries.select("query", "q", "qd").join(
        shares(counts, ["query"], queries.select("query"), F.sum("lines")), "query")
    ranked = _ranked_lines(hits, lines, salt)

    # Each request asks for exactly its page's ranks that exist (at most the query's hit
    # total), and an equi-join on the rank finds them.
    first = (F.col("page_no").cast("long") - 1) * F.col("page_size") + 1
    last = F.least(F.col("page_no").cast("long") * F.col("page_size"), F.col("total"))
    page_ranks = F.when(first <= last, F.sequence(first, last)).otherwise(
        F.array().cast("array<bigint>"))
    wanted_ranks = ok.join(wide.select("query", "q", "qd", "total"), ["q", "qd"]).select(
        "request_id", "query", F.explode(page_ranks).alias("r")).select(
        "request_id", "query", F.col("r").cast("int").alias("rank"))
    pages = wanted_ranks.join(ranked, ["query", "rank"])
    detail = pages.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "order_detail_id"))),
                    lambda x: x["order_detail_id"]).alias("detail"))

    answered = ok.join(wide, ["q", "qd"], "left").join(detail, "request_id", "left")
    filled = answered.select(
        "request_id", "status", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("detail", F.array().cast("array<string>")).alias("detail"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SHARE_COLUMNS])
    bad = req.where(F.col("status") != "ok").select(
        "request_id", "status", F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("array<string>").alias("detail"),
        *[F.lit(None).cast("double").alias(c) for c in SHARE_COLUMNS])
    return filled.unionByName(bad)
