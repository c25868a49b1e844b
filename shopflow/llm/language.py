"""Language of each word, and of each text, by a linear-chain conditional random field.

A word's evidence is the sum of hashed weights of its n-grams (with the word's
ends marked, so they serve as affixes) and of the whole word (the lexicon).
Transition weights are learned with them, so runs of words share a language
while code-switched text can change it.  A chain runs over one line, or over
pieces of ``CHAIN`` words of a longer one; forward-backward gives each word's
probabilities.  Runs of words with the same likeliest language are returned as
spans, and the mean over a text decides its language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import documents, fold_of, map_batches, slices, text_bytes

#: Texts used for training, at most, and the most from one language.
MAX_TRAINING, CHAIN = 600, 64
#: Of longer texts only chains from all over the text are trained on (they are scored whole), in bytes.
MAX_TRAINING_TEXT = 20_000
#: A chain's words, within one line; text without spaces makes short pieces.
_CHAIN = re.compile(rf"\S{{1,60}}(?:[^\S\n]+\S{{1,60}}){{0,{CHAIN - 1}}}")
#: Text in one numpy step, in bytes.
STEP = 1 << 20
BITS = 17
ORDERS = (2, 3, 4)
SPANS = "spans array<struct<start:int,end:int,lang:string>>"

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SALT = np.arange(8, dtype=np.uint64) * _B
#: 0 for what separates words, the lower-cased byte otherwise.  ASCII letters and non-ASCII text make words.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
#: Non-ASCII characters of two bytes that are not letters: the Latin-1 signs, multiplication and division.
_SIGNS = ((0xC2, tuple(set(range(0x80, 0xC0)) - {0xAA, 0xB5, 0xBA})), (0xC3, (0x97, 0xB7)))


@dataclass
class Words:
    """Words of several texts: features per word, the text of each, and the chains they form."""

    slots: np.ndarray   # feature slots, all words one after another
    starts: np.ndarray  # where each word's slots begin
    text: np.ndarray    # row of each word
    chain: np.ndarray   # chain of each word, increasing
    begin: np.ndarray   # first byte of each word in its text
    end: np.ndarray     # the byte after its last


def read_words(column: pa.Array) -> Words:
    """Words of a string column with their hashed features."""
    flat, edges = text_bytes(column)
    letters = np.zeros(len(flat) + len(edges) + 8, np.uint8)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = np.arange(len(flat)) + row + 1  # one separator before each text
    low = _LETTER[flat]
    for lead, rest in _SIGNS:
        pair = np.flatnonzero((flat[:-1] == lead) & np.isin(flat[1:], rest))
        low[pair], low[pair + 1] = 0, 0
    letters[at] = low
    inside = letters > 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    last = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # Chains end with the line and after CHAIN words of it.
    breaks = np.zeros(len(letters), np.int64)
    breaks[at[flat == 10]] = 1
    breaks[edges[:-1] + np.arange(len(edges) - 1)] = 1
    line = np.cumsum(breaks)[first]
    text = np.searchsorted(edges[:-1] + np.arange(len(edges) - 1), first, side="right") - 1
    new = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(first) else np.zeros(0, np.int64)
    within = np.arange(len(first)) - np.repeat(new, np.diff(np.r_[new, len(first)]))
    chain = np.cumsum((within % CHAIN == 0)) - 1 if len(first) else np.zeros(0, np.int64)
    # Every position from the separator before a word to its last letter starts one n-gram of each order.
    sizes = last - first + 1
    begin = np.r_[0, np.cumsum(sizes)]
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes) + np.repeat(first - 1, sizes)
    grams, code = [], letters[place].astype(np.uint64)
    for n in range(1, max(ORDERS)):
        code = (code << np.uint64(8)) | letters[place + n]
        if n + 1 in ORDERS:
            grams.append(((code * _A + _SALT[n]) >> np.uint64(64 - BITS)).astype(np.int32))
    power = np.cumprod(np.full(64, _B, np.uint64))
    mixed = (letters[place].astype(np.uint64) + np.uint64(1)) * power[(place - np.repeat(first, sizes) + 1) % 64]
    whole = np.add.reduceat(mixed, begin[:-1]) if len(first) else np.zeros(0, np.uint64)
    lexicon = np.repeat(((whole * _A) >> np.uint64(64 - BITS)).astype(np.int32), sizes)
    keep = np.zeros(begin[-1], bool)
    keep[begin[:-1]] = True
    spare = np.int32(1 << BITS)  # a slot whose weight stays zero
    grams.append(np.where(keep, lexicon, spare))
    origin = (edges[:-1] + np.arange(len(edges) - 1) + 1)[text]
    return Words(np.stack(grams, axis=1), begin[:-1], text, chain, first - origin, last - origin)


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Evidence for each language, per word."""
    if not len(words.starts):
        return np.zeros((0, weights.shape[1]), np.float32)
    total = weights[words.slots[:, 0]]
    for j in range(1, words.slots.shape[1]):
        total += weights[words.slots[:, j]]
    return np.add.reduceat(total, words.starts, axis=0)


def marginals(evidence: np.ndarray, chain: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each word's probabilities, and the summed pair probabilities."""
    n, k = evidence.shape
    if not n:
        return evidence, np.zeros((k, k))
    starts = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    sizes = np.diff(np.r_[starts, n])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    local = np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-30
    move = np.exp(transitions - transitions.max()).astype(local.dtype)
    live = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0])]  # chains longer than t
    ahead = np.empty_like(local)
    now = None
    for t, m in enumerate(live):
        now = local[starts[:m] + t] if t == 0 else (now[:m] @ move) * local[starts[:m] + t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[starts[:m] + t] = now
    result, pairs = np.empty_like(local), np.zeros((k, k))
    back = np.ones((0, k), local.dtype)
    for t in range(len(live) - 1, -1, -1):
        m = live[t]
        back = np.concatenate([back, np.ones((m - len(back), k), local.dtype)])
        here = ahead[starts[:m] + t] * back
        result[starts[:m] + t] = here / here.sum(axis=1, keepdims=True)
        if t:
            seen = local[starts[:m] + t] * back
            before = ahead[starts[:m] + t - 1]
            back = seen @ move.T
            pairs += (before / np.maximum((before * back).sum(axis=1, keepdims=True), 1e-30)).T @ seen * move
            back /= back.sum(axis=1, keepdims=True)
    return result, pairs


def language_runs(words: Words, found: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of words with the same likeliest language: row of the text, first byte, byte after the last, language."""
    label = found.argmax(axis=1)
    new = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (words.text[1:] != words.text[:-1])][:len(label)])
    return words.text[new], words.begin[new], words.end[np.r_[new[1:], len(label)][:len(new)] - 1], label[new]


def has_ascii_letter(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def excerpt(text: str, limit: int = MAX_TRAINING_TEXT) -> str:
    """The text, or chains at even distances in it, one per line, of at most ``limit`` bytes together."""
    size = len(text.encode())
    if size <= limit:
        return text
    taken, room = [], limit
    for k, found in enumerate(_CHAIN.finditer(text)):
        if k % (size // limit + 1) == 0:
            chain = " ".join(found[0].split())
            room -= len(chain.encode()) + 1
            if room < 0:
                break
            taken.append(chain)
    return "\n".join(taken)


def training_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   max_training: int = MAX_TRAINING) -> tuple[list[str], list[tuple[str, int]]]:
    """All languages of ``docs``, and texts to learn from with the number of their language.

    Different texts are chosen by a hash, evenly from each language; only the chosen ones leave their place.
    """
    spark = docs.sparkSession
    known = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text")))
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    share = max(1, max_training // max(1, len(languages)))
    # At most ``share`` rows leave each task for a language, and as many in all are broadcast.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    chosen = known.select("lang", "mark").distinct().withColumn("place", place).where(F.col("place") <= share).collect()
    chosen = [(r["lang"], r["mark"]) for r in chosen]

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            return {"lang": batch.column("lang"), "mark": batch.column("mark"),
                    "text": pa.array(map(excerpt, batch.column("text").to_pylist()), pa.string())}

        return work

    wanted = known.join(F.broadcast(spark.createDataFrame(chosen, "lang string, mark bigint")), ["lang", "mark"], "left_semi")
    found = map_batches(wanted, "lang string, mark bigint, text string", make).dropDuplicates(["lang", "mark"]).collect()
    return languages, [(r["text"], languages.index(r["lang"])) for r in sorted(found, key=lambda r: (r["lang"], r["mark"]))]


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_training: int = MAX_TRAINING, rounds: int = 20) -> LanguageModel:
    """Learn from at most ``max_training`` texts with a language, evenly from each language.

    Every word of a text carries the text's language while training.
    """
    languages, rows = training_texts(docs, text_col, lang_col, max_training)
    k = max(1, len(languages))
    model = LanguageModel(languages, np.zeros(((1 << BITS) + 1, k), np.float32), np.eye(k))
    if len(languages) < 2:
        return model
    words = read_words(pa.array([r[0] for r in rows]))
    gold = np.array([r[1] for r in rows])[words.text]
    target = np.eye(k, dtype=np.float32)[gold]
    linked = np.flatnonzero(words.chain[1:] == words.chain[:-1])
    moved = np.zeros((k, k))
    np.add.at(moved, (gold[linked], gold[linked + 1]), 1.0)
    owner = np.repeat(np.arange(len(words.starts)), np.diff(np.r_[words.starts, len(words.slots)]))
    size = np.zeros_like(model.weights)
    for _ in range(rounds):
        found, pairs = marginals(emissions(words, model.weights), words.chain, model.transitions)
        miss = (target - found)[owner]
        step = np.stack([sum(np.bincount(words.slots[:, j], miss[:, c], len(model.weights))
                             for j in range(words.slots.shape[1])) for c in range(k)], axis=1).astype(np.float32)
        step -= 0.1 * model.weights
        step[-1] = 0
        size += step ** 2
        model.weights += 0.3 * step / np.sqrt(size + 1e-6)
        model.transitions += 0.5 * (moved - pairs) / max(1, len(linked)) - 0.01 * model.transitions
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language (``lang_pred``), its mean probability over all words (``score``), and where each language is written.

    ``spans`` lists runs of words in one language as (start, end, lang), in bytes
    of the UTF-8 text.  Of equally likely languages the first by name is taken.
    Texts without a letter, null ones included, get ``und``, a score of zero and
    no spans.  Repeated rows get a result each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.transitions))

    def make():
        languages, weights, transitions = shared.value
        names = np.array([*languages, "und"], object)
        move = transitions.astype(np.float32)

        def work(batch: pa.RecordBatch) -> dict:
            parts, runs, done = [], [], 0
            for piece in slices(batch, "text", STEP):
                words = read_words(piece.column("text"))
                found, _ = marginals(emissions(words, weights), words.chain, move)
                parts.append(np.stack([np.bincount(words.text, found[:, c], piece.num_rows)
                                       for c in range(found.shape[1])], axis=1))
                row, *run = language_runs(words, found)
                runs.append((row + done, *run))
                done += piece.num_rows
            sums = np.concatenate(parts)
            total = sums.sum(axis=1)
            empty = (total == 0) | (not languages)
            # Beyond ASCII, words may consist of signs alone.
            for k in np.flatnonzero(~empty & ~has_ascii_letter(batch.column("text"))):
                empty[k] = not any(map(str.isalpha, batch.column("text")[int(k)].as_py()))
            best = np.where(empty, len(languages), sums.argmax(axis=1))
            score = np.where(empty, 0.0, sums.max(axis=1) / np.maximum(total, 1e-9))
            row, start, end, label = map(np.concatenate, zip(*runs))
            told = ~empty[row]
            spans = pa.StructArray.from_arrays([pa.array(start[told], pa.int32()), pa.array(end[told], pa.int32()),
                                                pa.array(names[label[told]], pa.string())], ["start", "end", "lang"])
            edges = np.r_[0, np.cumsum(np.bincount(row[told], minlength=len(empty)))].astype(np.int32)
            return {"id": batch.column("id"), "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(np.minimum(score, 1.0)), "spans": pa.ListArray.from_arrays(edges, spans)}

        return work

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, {SPANS}", make)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of the ids is never learned from."""
    docs = documents(spark, base)
    model = fit_languages(docs.where(fold_of(4) != 2))
    found = identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (fold_of(4) == 2).alias("held_out"), "lang_pred", "score")
