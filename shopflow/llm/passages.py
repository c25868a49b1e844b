"""Passages that recur in a corpus: where to look for them, at any corpus size.

Texts are sequences of symbols (bytes or words) and a window is ``length``
consecutive symbols of one text.  Each window is assigned to the anchor with
the smallest hash among the short runs of symbols inside it.  That depends on
the window's content alone, so equal windows have equal anchors wherever they
stand.  Neighbouring windows mostly share an anchor and form one region, which
is the unit that is shuffled: about one row per third of a window.

Regions whose anchor occurs nowhere else hold no recurring window.  Regions
that are equal throughout need no closer look either.  The others, mostly at
the edges of copied passages, are compared window by window; only their
symbols travel, one copy of each distinct region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import map_batches, stored

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
#: Distinct regions of one anchor, and symbols in them, that are compared in one task; fuller anchors are compared by window hashes.
FULL_ANCHOR = 2_000
FULL_SYMBOLS = 1 << 18
#: Windows in a region; a longer one, in very repetitive text, is cut.
REGION_WINDOWS = 1 << 17
#: Symbols compared in one step, beyond those of a single anchor.
STEP_SYMBOLS = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random."""
    x = (x ^ (x >> _SHIFT)) * _FACTOR
    return x ^ (x >> np.uint64(32))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` symbols, built from runs of half the length."""
    result, done, power, size = None, 0, mix(symbols.astype(np.uint64) + np.uint64(1)), 1
    rest = length
    while rest:
        if rest & 1:
            if result is None:
                result = power
            else:
                count = len(symbols) - done - size + 1
                result = mix(result[:count] * _FACTOR + power[done:done + count])
            done += size
        rest >>= 1
        if rest:
            count = len(symbols) - 2 * size + 1
            power = mix(power[:max(count, 0)] * _FACTOR + power[size:size + max(count, 0)])
            size *= 2
    return result


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


@dataclass
class Regions:
    """Windows that start at ``first`` up to ``last`` and share the anchor hash ``anchor``."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def find_regions(symbols: np.ndarray, length: int, anchor: int) -> Regions:
    """Regions of one text; a text shorter than a window has none."""
    if len(symbols) < length:
        none = np.zeros(0, np.int64)
        return Regions(none, none, none.astype(np.uint64))
    least = sliding_minimum(run_hashes(symbols, anchor), length - anchor + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    if np.diff(first, append=len(least)).max() > REGION_WINDOWS:
        first = np.concatenate([np.arange(a, b, REGION_WINDOWS) for a, b in zip(first, np.r_[first[1:], len(least)])])
    return Regions(first, np.r_[first[1:], len(least)] - 1, least[first])


def start_runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Runs of consecutive numbers in an increasing array, by their first and last number."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return [{"low": a, "high": b} for a, b in zip(starts[np.r_[0, cut + 1]].tolist(), starts[np.r_[cut, -1]].tolist())]


def merged(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Union of half-open ranges, in order; touching ranges are joined."""
    end = start = None
    for low, high in sorted(ranges):
        if end is None or low > end:
            if end is not None:
                yield start, end
            start, end = low, high
        else:
            end = max(end, high)
    if end is not None:
        yield start, end


@dataclass(frozen=True)
class Rule:
    """What counts as recurring.

    ``read`` turns a text into an array of symbols.  With ``keep_first`` the
    earliest copy of a window (by id, then position) is left out, otherwise all
    copies recur.  ``compare`` gets the distinct regions of several anchors and
    yields for each region the starts of its recurring windows.
    """

    read: Callable[[str], np.ndarray]
    length: int
    anchor: int
    keep_first: bool
    compare: Callable[[list[list[dict]]], Iterator[tuple[int, np.ndarray]]]


def _regions(texts: DataFrame, rule: Rule, id_type: str) -> DataFrame:
    """One row per region: its text (``id``, ``mark``), place, anchor and a hash of its symbols.

    ``loops`` tells that the anchor occurs several times, so that a window may recur within the region.
    """
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            row, found, body, loops = [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                symbols = rule.read(text or "")
                if len(symbols) < rule.length:
                    continue
                regions = find_regions(symbols, rule.length, rule.anchor)
                runs = run_hashes(symbols, rule.anchor)
                row.append(np.full(len(regions.first), k))
                found.append(regions)
                tail = rule.length - rule.anchor + 1
                for first, last, anchor in zip(regions.first.tolist(), regions.last.tolist(), regions.anchor):
                    body.append(xxhash.xxh3_64_intdigest(symbols[first:last + rule.length]))
                    loops.append(np.count_nonzero(runs[first:last + tail] == anchor) > 1)
            join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
            rows = pa.array(join(row, np.int64))
            return {"id": batch.column("id").take(rows), "mark": batch.column("mark").take(rows),
                    "first": pa.array(join([r.first for r in found], np.int32)),
                    "last": pa.array(join([r.last for r in found], np.int32)),
                    "anchor": pa.array(join([r.anchor for r in found], np.uint64).view(np.int64)),
                    "body": pa.array(np.array(body, np.uint64).view(np.int64)), "loops": pa.array(loops, pa.bool_())}

        return work

    return map_batches(texts, f"id {id_type}, mark bigint, first int, last int, anchor bigint, body bigint, loops boolean", make)


def _pieces(texts: DataFrame, wanted: DataFrame, rule: Rule, id_type: str) -> DataFrame:
    """Symbols of the wanted regions, cut out of their texts."""
    asked = wanted.groupBy("id", "mark").agg(F.collect_list(F.struct("first", "last", "anchor", "body", "full")).alias("asked"))
    found = texts.join(asked, texts["id"].eqNullSafe(asked["id"]) & (texts["mark"] == asked["mark"])).select(
        texts["id"], texts["mark"], "text", "asked")

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            rows, out = [], []
            for k, (text, asked) in enumerate(zip(batch.column("text").to_pylist(), batch.column("asked").to_pylist())):
                symbols = rule.read(text or "")
                for x in asked:
                    rows.append(k)
                    out.append((x["first"], x["anchor"], x["body"], x["full"], symbols[x["first"]:x["last"] + rule.length].tobytes()))
            first, anchor, body, full, symbols = zip(*out) if out else ((),) * 5
            rows = pa.array(rows, pa.int64())
            return {"id": batch.column("id").take(rows), "mark": batch.column("mark").take(rows),
                    "first": pa.array(first, pa.int32()), "anchor": pa.array(anchor, pa.int64()),
                    "body": pa.array(body, pa.int64()), "full": pa.array(full, pa.bool_()),
                    "symbols": pa.array(symbols, pa.binary())}

        return work

    return map_batches(found, f"id {id_type}, mark bigint, first int, anchor bigint, body bigint, full boolean, symbols binary", make)


def _compared(pieces: DataFrame, rule: Rule) -> DataFrame:
    """Runs of neighbouring starts of recurring windows (``runs``, within the region), for anchors that fit in a task."""
    piece = F.struct("body", "id", "mark", "first", "symbols")
    sets = pieces.where(~F.col("full")).groupBy("anchor").agg(F.collect_list(piece).alias("text"))
    width = rule.read("").dtype.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, owner = batch.column("text").flatten(), pc.list_parent_indices(batch.column("text"))
            sizes = np.cumsum(np.bincount(owner, pc.binary_length(pieces.field("symbols")), batch.num_rows))
            steps = np.flatnonzero(np.diff(sizes // (STEP_SYMBOLS * width), prepend=-1))
            for start, stop in zip(steps.tolist(), [*steps[1:].tolist(), batch.num_rows]):
                part = batch.slice(start, stop - start)
                groups = [list({p["body"]: p for p in pieces}.values()) for pieces in part.column("text").to_pylist()]
                found = [(body, at) for body, at in rule.compare(groups) if len(at)]
                anchors = {p["body"]: a for a, group in zip(part.column("anchor").to_pylist(), groups) for p in group}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchors[b] for b, _ in found], pa.int64()), pa.array([b for b, _ in found], pa.int64()),
                     pa.array([start_runs(at) for _, at in found], kind)], ["anchor", "body", "runs"])

    kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
    return sets.mapInArrow(run, "anchor bigint, body bigint, runs array<struct<low:int,high:int>>")


def _compared_by_hash(pieces: DataFrame, rule: Rule, id_type: str) -> DataFrame:
    """The same for overfull anchors: windows are grouped by two hashes over the whole cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = rule.read("").dtype
        for batch in batches:
            for k, raw in enumerate(batch.column("symbols").to_pylist()):
                symbols = np.frombuffer(raw, kind)
                one, two = run_hashes(symbols, rule.length), run_hashes(mix(symbols.astype(np.uint64)), rule.length)
                same = pa.array(np.full(len(one), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(same) for c in ("anchor", "body", "id", "mark")]
                    + [pa.array(np.arange(len(one), dtype=np.int32) + batch.column("first")[k].as_py(), pa.int32()),
                       pa.array(np.arange(len(one), dtype=np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    ["anchor", "body", "id", "mark", "at", "start", "one", "two"])

    full = pieces.where("full").dropDuplicates(["anchor", "body"])
    windows = full.mapInArrow(run, f"anchor bigint, body bigint, id {id_type}, mark bigint, at int, start int, one bigint, two bigint")
    place = F.struct("id", "mark", "at")
    seen = stored(windows.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(place).alias("least")).where("n > 1"))
    again = windows.join(seen, ["one", "two"])
    if rule.keep_first:
        again = again.where(place != F.col("least"))
    one_start = F.struct(F.col("start").alias("low"), F.col("start").alias("high"))
    return again.groupBy("anchor", "body").agg(F.collect_list(one_start).alias("runs"))


def recurring_spans(docs: DataFrame, rule: Rule, id_col: str, text_col: str, returned: Column | None = None) -> DataFrame:
    """Each row's ``id`` and ``text`` with the spans of symbols covered by recurring windows.

    ``returned`` may name a value, such as a struct of all columns, to stand for ``id`` in the result.

    ``spans`` is an array of (low, high) that may overlap, null where nothing
    recurs.  Rows that repeat an id and its text are one document when the
    first copy is kept, and copies of each other otherwise.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    mark = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), mark.alias("mark"))
    every = stored(_regions(texts, rule, id_type))
    # Most anchors stand once in the corpus; only the other regions are looked at again.
    again = every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
    regions = stored(every.join(again.select("anchor"), "anchor", "left_semi"))
    place = F.struct("id", "mark", "first")
    bodies = stored(regions.groupBy("anchor", "body")
                    .agg(F.count("*").alias("copies"), F.min(F.struct("id", "mark", "first", "last")).alias("least"),
                         F.max("loops").alias("loops")))
    # All regions of an anchor take part in its comparison when one of them needs it.
    symbols = F.sum(F.col("least.last") - F.col("least.first") + rule.length).alias("symbols")
    full = (F.col("kinds") > FULL_ANCHOR) | (F.col("symbols") > FULL_SYMBOLS)
    anchors = stored(bodies.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("loops").alias("loops"), symbols)
                     .where("kinds > 1 or loops").select("anchor", full.alias("full")))
    wanted = bodies.join(anchors, "anchor").select("least.*", "anchor", "body", "full")
    pieces = stored(_pieces(texts, wanted, rule, id_type))
    runs = _compared(pieces, rule).union(_compared_by_hash(pieces, rule, id_type))
    known = stored(bodies.select("anchor", "body", "copies", "least").join(runs, ["anchor", "body"], "left")
                   .where("copies > 1 or runs is not null"))
    joined = regions.join(known, ["anchor", "body"])
    if rule.keep_first:
        whole = ~place.eqNullSafe(F.struct("least.id", "least.mark", "least.first"))
    else:
        whole = F.col("copies") > 1
    span: Callable[[Column, Column], Column] = lambda low, high: F.struct(low.alias("low"), (high + rule.length).alias("high"))
    first = F.col("first")
    spans = (F.when(whole, F.array(span(first, F.col("last"))))
             .otherwise(F.transform("runs", lambda r: span(first + r["low"], first + r["high"]))))
    found = (joined.select("id", "mark", spans.alias("part")).where("size(part) > 0").groupBy("id", "mark")
             .agg(F.flatten(F.collect_list("part")).alias("spans")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), mark.alias("mark"),
                       (F.col(id_col) if returned is None else returned).alias("row"))
    same = rows["id"].eqNullSafe(found["id"]) & (rows["mark"] == found["mark"])
    return rows.join(found, same, "left").select(F.col("row").alias("id"), "text", "spans")
