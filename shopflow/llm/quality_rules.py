"""Quality filtering by weak supervision.

A set of rules looks at simple statistics of a text and each votes "good",
"bad" or abstains.  Expectation-maximisation over the vote patterns estimates
how often each rule is right, and the posterior probability of good quality
replaces the usual filter that every rule must pass.  Everything per document
is built-in expressions; only the count of each vote pattern (at most 3 to the
number of rules) reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents
from shopflow.session import checkpoint

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chars_of(text: Column, pattern: str) -> Column:
    """Number of characters in matches of ``pattern``."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_window_words(words: Column, n_words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash of their words.  Texts whose hashes
    are all distinct, most of them, stop there; others sort hashes with positions.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(h: Column) -> Column:
        windows = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))

        def repeats(s: Column) -> Column:
            return F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))

        starts = F.sort_array(F.transform(_bind(F.sort_array(windows), repeats), lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def counted(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))

    return F.when(n_words >= 4, _bind(_bind(words, hashes), counted)).otherwise(0)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules read, one row per input row (a null text counts as empty).

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts words in 3-word windows found twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("t"))
    # Most characters are a-z; the other counts read only what is left without them.
    split = base.select("id", "t", F.regexp_replace("t", "[a-z]+", "").alias("rest"),
                        F.array_remove(F.split("t", SPACE), "").alias("words"),
                        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    t, rest, words, lines = F.col("t"), F.col("rest"), F.col("words"), F.col("lines")
    return split.select(
        "id",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _chars_of(rest, SYMBOLS).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words, F.size(words)).cast("long").alias("n_repeat_words"),
        _chars_of(rest, r"\p{Lu}+").cast("long").alias("n_upper"),
        (F.char_length(t) - F.char_length(rest) + _chars_of(rest, r"\p{L}+")).cast("long").alias("n_letters"),
        (F.size(words) - F.size(F.array_remove(words, "|"))).cast("long").alias("n_bars"),
    )


def default_rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's conditions for a good and for a bad vote; neither is an abstention."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    letters, lines = F.greatest(F.col("n_letters"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "length": (F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": (length.between(3, 9), (length < 2) | (length > 14)),
        "symbols": (F.col("n_symbols") / chars < 0.02, F.col("n_symbols") / chars > 0.08),
        "letters": (F.col("n_letters") / chars > 0.85, F.col("n_letters") / chars < 0.7),
        "upper_case": (F.col("n_upper") / letters < 0.2, F.col("n_upper") / letters > 0.5),
        "table_cells": (F.col("n_bars") / words < 0.05, F.col("n_bars") / words > 0.2),
        "repeated_lines": (F.col("n_dup_lines") / lines < 0.1, F.col("n_dup_lines") / lines > 0.3),
        "repeated_phrases": (F.col("n_repeat_words") / words < 0.1, F.col("n_repeat_words") / words > 0.3),
    }


def fit_rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the prior log-odds and each rule's log-odds weight for a good and a bad vote.

    ``patterns`` are (votes, count) with votes 1 good, -1 bad, 0 abstained.
    For each rule two accuracies are estimated: how often a good text gets a
    good vote (0.8 to 0.99) and how often a bad text gets a bad one (0.1 to
    0.99, since a text can be bad in a way that the rule does not look at).
    These ranges fix the meaning of the classes.
    """
    n = len(patterns[0][0]) if patterns else 0
    prior, good, bad = 0.8, [0.95] * n, [0.3] * n
    for _ in range(rounds):
        right_good, all_good, right_bad, all_bad, kept, total = [0.95] * n, [1.0] * n, [0.3] * n, [1.0] * n, 0.8, 1.0
        for votes, count in patterns:
            odds = math.log(prior / (1 - prior))
            for j, vote in enumerate(votes):
                odds += {1: math.log(good[j] / (1 - bad[j])), -1: math.log((1 - good[j]) / bad[j]), 0: 0.0}[vote]
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
            kept, total = kept + p * count, total + count
            for j, vote in enumerate(votes):
                if vote:
                    all_good[j] += p * count
                    all_bad[j] += (1 - p) * count
                    right_good[j] += p * count * (vote > 0)
                    right_bad[j] += (1 - p) * count * (vote < 0)
        clip = lambda x, low, high: max(low, min(high, x))
        prior = clip(kept / total, 0.1, 0.9)
        good = [clip(a / b, 0.8, 0.99) for a, b in zip(right_good, all_good)]
        bad = [clip(a / b, 0.1, 0.99) for a, b in zip(right_bad, all_bad)]
    return (math.log(prior / (1 - prior)),
            [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in zip(good, bad)])


def quality_posterior(stats: DataFrame, rules: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Add ``quality``, the posterior probability that a text is good, to its statistics.

    ``stats`` is read twice, so it should be stored or checkpointed.
    """
    rules = rules or default_rules()
    votes = [F.when(good, 1).when(bad, -1).otherwise(0) for good, bad in rules.values()]
    counted = stats.groupBy(*[v.alias(f"v{j}") for j, v in enumerate(votes)]).count().collect()
    prior, weights = fit_rule_weights([(tuple(row[:-1]), row[-1]) for row in counted])
    odds = F.lit(prior)
    for vote, (good, bad) in zip(votes, weights or [(0.0, 0.0)] * len(votes)):
        odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
    return stats.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule statistics and the keep decision for every document.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated 3-word windows; others are kept when the posterior is at least
    one half.
    """
    scored = quality_posterior(checkpoint(text_statistics(documents(spark, base))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
