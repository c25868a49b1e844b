"""URL filtering by written rules and, where none fits, by learned path templates.

A path becomes a template of its host: a segment stays as it is if it is common
at its place on that host, and turns into a wildcard otherwise.  Sibling
templates, which differ in their last fixed segment only, are merged when their
shares of blocked and allowed URLs do not differ significantly.  A template is
rejected when nearly all of its labelled URLs are blocked; the share is smoothed
towards that of all labelled URLs, so a template with little evidence passes.

Counts per host and path are made first, with numbers already replaced, and all
later steps work on these.  Hosts and paths that hold many rows are spread over
several keys in each join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import stored
from shopflow.sources.tables import read_table

#: A segment is fixed if this many URLs, and this share of its host's, have it at its place.
MIN_URLS = 5
MIN_SHARE = 0.01
#: Siblings whose shares differ by at most this many standard errors are merged.
MERGE_ERRORS = 2.0
#: Smoothing counts as this many labelled URLs; a template is rejected from this purity on.
SMOOTHING = 5.0
PURITY = 0.9
#: Keys over which each key of a join is spread.
SALTS = 16


@dataclass(frozen=True)
class Rule:
    """Verdict for the paths that start with ``path`` on ``host`` and all its subdomains."""

    host: str
    path: str
    blocked: bool


#: Rules of the page filter.
PAGE_RULES = (Rule("net", "/", True), Rule("example.net", "/en/", False),
              Rule("example.com", "/de/", True), Rule("org", "/fr/", False))


def host_of(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and whether it blocks; both null if none fits."""
    name, blocked = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        blocked = F.when(fits, rule.blocked).otherwise(blocked)
    return name, blocked


def _plain_path(path: Column) -> Column:
    """The path with each run of digits replaced by one 0, which leaves far fewer different paths."""
    return F.regexp_replace(path, "[0-9]+", "0")


def _spread_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a table with unique keys, each of them spread over ``SALTS`` keys."""
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [*keys, "salt"], "left").drop("salt")


def path_templates(urls: DataFrame) -> DataFrame:
    """Template of every path: ``host``, ``plain``, ``template`` and its numbers of URLs.

    ``urls`` has ``host``, ``path`` and ``blocked``, which is null where there is
    no label.  ``template`` is an array with ``=`` and its text for a fixed segment, and ``*`` for others.
    """
    counts = stored(urls.groupBy("host", _plain_path(F.col("path")).alias("plain")).agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")))
    places = counts.select("host", "plain", "n", F.posexplode(F.split("plain", "/")).alias("place", "segment"))
    total = counts.groupBy("host").agg(F.sum("n").alias("urls"))
    common = places.where(~F.contains("segment", F.lit("0"))).groupBy("host", "place", "segment").agg(F.sum("n").alias("n"))
    common = common.where(F.col("n") >= MIN_URLS).join(total, "host").where(F.col("n") >= MIN_SHARE * F.col("urls"))
    fixed = common.select("host", "place", "segment", F.col("segment").alias("kept"))
    named = _spread_join(places.drop("n"), fixed, ["host", "place", "segment"])
    parts = F.array_sort(F.collect_list(F.struct("place", "kept")))
    written = F.transform(parts, lambda p: F.coalesce(F.concat(F.lit("="), p["kept"]), F.lit("*")))
    built = named.groupBy("host", "plain").agg(written.alias("template"))
    return counts.join(built, ["host", "plain"])


def rejected_paths(urls: DataFrame) -> DataFrame:
    """``host`` and ``plain`` of the paths whose template is rejected (see the module's text)."""
    paths = stored(path_templates(urls))
    template = paths.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "bad", "good")])
    # The last fixed segment that is not empty names the branch; a host has at most 1 / MIN_SHARE of them at a place.
    last = F.array_max(F.filter(F.transform("template", lambda s, i: F.when(F.length(s) > 1, i)), lambda i: i.isNotNull()))
    parent = F.transform("template", lambda s, i: F.when(i.eqNullSafe(F.col("last")), F.lit("+")).otherwise(s))
    branch = template.withColumn("last", last).withColumn("parent", parent)
    beside = Window.partitionBy("host", "last", "parent").orderBy(F.col("bad") / F.col("n"), F.col("good") / F.col("n"), "template")
    differs = F.lit(False)
    for label in ("bad", "good"):
        before, n_before = F.lag(label).over(beside), F.lag("n").over(beside)
        pooled = (F.col(label) + before + 1) / (F.col("n") + n_before + 2)
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / n_before))
        differs = differs | (F.abs(F.col(label) / F.col("n") - before / n_before) > MERGE_ERRORS * error)
    cut = branch.withColumn("cut", F.coalesce(differs, F.lit(True)).cast("int"))
    merged = cut.withColumn("group", F.sum("cut").over(beside.rowsBetween(Window.unboundedPreceding, 0)))
    alike = Window.partitionBy("host", "last", "parent", "group")
    bad, good = urls.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    prior = bad / (bad + good) if bad + good else 0.0
    known = merged.withColumn("blocked", F.sum("bad").over(alike)).withColumn("labelled", F.sum(F.col("bad") + F.col("good")).over(alike))
    purity = (F.col("blocked") + SMOOTHING * prior) / (F.col("labelled") + SMOOTHING)
    rejected = known.where((F.col("labelled") > 0) & (purity >= PURITY))
    return paths.join(rejected.select("host", "template"), ["host", "template"], "left_semi").select("host", "plain")


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...], id_col: str, url_col: str, label_col: str | None = None) -> DataFrame:
    """``id``, ``host``, ``path``, the ``rule`` that fits and whether the URL is ``blocked``.

    The longest rule that fits decides; other URLs are blocked if their path's
    template is rejected.  Templates are learned from the URLs that a rule
    decides, and from ``label_col``, a boolean column, where it is not null.
    URLs that are null or lack ``://`` have an empty host and path.  Rows keep
    their number, and repeated ones count as often as they occur.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("boolean")
    parts = urls.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"), label.alias("label"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parts.select("id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "label").alias("blocked"))
    rejected = rejected_paths(ruled.select("host", "path", "blocked")).withColumn("rejected", F.lit(True))
    judged = _spread_join(ruled.drop("blocked").withColumn("plain", _plain_path(F.col("path"))), rejected, ["host", "plain"])
    decided = rule_for(F.col("host"), F.col("path"), rules)[1]
    return judged.select("id", "host", "path", "rule", F.coalesce(decided, "rejected", F.lit(False)).alias("blocked"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    judged = judge_urls(read_table(spark, base, "pages"), PAGE_RULES, "page_id", "url")
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule",
                         F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))
