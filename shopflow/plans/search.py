"""Keyword search reports over the sale-detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes as C
from shopflow.operators import search as SE
from shopflow.plans.activity import DEFAULT_REPORT_DATE, date_literal
from shopflow.plans.sales import sale_detail
from shopflow.session import checkpoint_root
from shopflow.sources.tables import BINLOG, CUSTOM_WORDS, SEARCH_REQUESTS, read_table

DEFAULT_KEYWORD = "phone"


def name_dictionary(spark: SparkSession, base: str) -> SE.Dictionary:
    """The product dictionary of the name tokenizer."""
    return SE.dictionary(read_table(spark, base, CUSTOM_WORDS))


def sku_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Search tokens of every order line's product name, dictionary words kept whole."""
    details = C.order_details(read_table(spark, base, BINLOG)).select(F.col("id").alias("order_detail_id"), "sku_name")
    return SE.with_tokens(details, name_dictionary(spark, base))


def _corpus(spark: SparkSession, base: str, report_date: str, known: SE.Dictionary) -> DataFrame:
    """Sale lines of one date with their name tokens, written once to the checkpoint folder.

    Ranking reads the day's lines twice (corpus statistics, then hits); writing them
    once to the shared checkpoint folder keeps the change-feed decoding and joins from
    running again for the second read, and cuts the lineage a lost executor replays.
    """
    checkpoint_root(spark)
    day = sale_detail(spark, base).where(F.col("dt") == date_literal(report_date))
    return SE.with_tokens(day, known).select(
        *SE.HIT_COLUMNS, "order_status", "create_time", "tokens").checkpoint(eager=True)


def _hits(spark, base, keyword, report_date):
    known = name_dictionary(spark, base)
    tokens = SE.keyword_tokens(spark, keyword, known)
    corpus = _corpus(spark, base, report_date, known)
    return corpus, SE.match_all(corpus, tokens), tokens


def sale_search_hits(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD,
                     report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Sale lines of one date whose name holds every token of the keyword."""
    _, hits, _ = _hits(spark, base, keyword, report_date)
    return hits.select(*SE.HIT_COLUMNS)


def sale_search_ranked(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD,
                       report_date: str = DEFAULT_REPORT_DATE, page_no: int = 1,
                       page_size: int = 10) -> DataFrame:
    """One page of the keyword's hits ranked by BM25 relevance of the name."""
    corpus, hits, tokens = _hits(spark, base, keyword, report_date)
    scored = SE.bm25_scored(corpus, hits, tokens)
    return SE.page(scored, page_no, page_size).select("rank", "order_detail_id", "sku_name",
                                                      "score")


def sale_facets(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD,
                report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Hit counts per buyer age (top 120) and gender (top 2) for a keyword and date."""
    _, hits, _ = _hits(spark, base, keyword, report_date)
    return SE.facets(hits, []).select("facet", "bucket", "hits", "rank")


def _one_row_shares(hits: DataFrame) -> DataFrame:
    spine = hits.sparkSession.range(1).select(F.lit(1).alias("_g"))
    return SE.shares(hits.withColumn("_g", F.lit(1)), ["_g"], spine)


def keyword_shares(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD,
                   report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Age-band and gender shares of a keyword's hits on one date, as five rows."""
    _, hits, _ = _hits(spark, base, keyword, report_date)
    return SE.share_rows(_one_row_shares(hits))


def sale_report(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD,
                report_date: str = DEFAULT_REPORT_DATE, page_no: int = 1,
                page_size: int = 10) -> DataFrame:
    """One row: total hits, the page's ids in rank order, and the age and gender shares."""
    corpus, hits, tokens = _hits(spark, base, keyword, report_date)
    wide = _one_row_shares(hits)
    ranked = SE.page(SE.bm25_scored(corpus, hits, tokens), page_no, page_size)
    detail = (ranked.withColumn("_g", F.lit(1)).groupBy("_g").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "order_detail_id"))),
                    lambda x: x["order_detail_id"]).alias("detail")))
    age, gender = SE.share_options(wide)
    return (wide.join(detail, "_g", "left")
                .select(F.col("total"),
                        F.coalesce("detail", F.array().cast("array<string>")).alias("detail"),
                        age.alias("age_shares"), gender.alias("gender_shares")))


def tokenized_sales(spark: SparkSession, base: str, known: SE.Dictionary) -> DataFrame:
    """The sale-detail table with name tokens, written once to the checkpoint folder.

    The request answering reads it in several branches (postings, statistics, buyer
    attributes); the written copy keeps the change-feed decoding from running per branch.
    """
    checkpoint_root(spark)
    return SE.with_tokens(sale_detail(spark, base), known).select(
        "order_detail_id", "dt", "tokens", "user_age", "user_gender").checkpoint(eager=True)


def search_request_batch(spark: SparkSession, base: str) -> DataFrame:
    """Answers to every logged search request: status, total, first page, shares."""
    known = name_dictionary(spark, base)
    corpus = tokenized_sales(spark, base, known)
    return SE.answer_requests(read_table(spark, base, SEARCH_REQUESTS), corpus, known)


def keyword_daily_shares(spark: SparkSession, base: str,
                         keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hit total and shares of one keyword for every date with sales."""
    known = name_dictionary(spark, base)
    tokens = SE.keyword_tokens(spark, keyword, known)
    sales = SE.with_tokens(sale_detail(spark, base), known)
    spine = sales.select("dt").distinct()
    return SE.shares(SE.match_all(sales, tokens), ["dt"], spine)
