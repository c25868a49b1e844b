"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding: of
the tokens that end there, the one whose neighbour before it would not have
merged with it differently.  It is stored for each prefix, and the tokens are
read off backwards.  The result equals applying the merges in order.

Words share many prefixes, so for short pieces each prefix keeps its tokens from
word to word, and they are worked out only for prefixes that are asked for.  Long pieces
go from left to right with an automaton that lists the tokens ending at each
position, in time linear in the text.
"""

from __future__ import annotations

import json
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, map_batches

#: How text is cut into pieces before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest piece, in bytes, whose prefixes are kept.
SHORT = 48
#: Entries of each cache of a task; a full cache is emptied.
CACHE = 500_000
#: Longer units are not remembered, so that the caches stay small in any script.
CACHED_LENGTH = 48


def _byte_of_symbol() -> dict[str, int]:
    """The vocabulary file writes printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + k): b for k, b in enumerate(hidden)}}


def load_vocabulary(path: str | None = None) -> dict:
    """Tokens, merges and special tokens of a byte-level BPE file (``byte_bpe_50k.json`` in TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    symbol = _byte_of_symbol()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    raw = {text: bytes(symbol[c] for c in text) for text in data["model"]["vocab"] if text not in special}
    vocab = data["model"]["vocab"]
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in data["model"]["merges"]]
    return {"tokens": {vocab[text]: value for text, value in raw.items()}, "special": special,
            "merges": [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]}


class _Cache(dict):
    """Computes what it lacks and starts afresh when it is full."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHE:
            self.clear()
        value = self.make(key)
        if len(key) <= CACHED_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Encodes and decodes texts with a vocabulary of :func:`load_vocabulary`."""

    def __init__(self, vocabulary: dict) -> None:
        tokens = vocabulary["tokens"]
        self.special = vocabulary["special"]
        self.bytes = {**tokens, **{k: text.encode() for text, k in self.special.items()}}
        self.merged = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary["merges"])}
        #: For each merged token the rank of its merge and its two parts.
        self.parts = {t: (rank, a, b) for rank, (a, b, t) in enumerate(vocabulary["merges"])}
        self.never = len(self.merged) + 1
        whole = {t for t in tokens if t not in self.parts}
        for rank, (a, b, t) in enumerate(vocabulary["merges"]):
            if a in whole and b in whole and self._apart(a, b, rank):
                whole.add(t)
        #: Token ids are kept as four bytes, the form in which they are returned.
        self.code = {t: np.array([t], "<u4").tobytes() for t in self.bytes}
        self.codes = {tokens[t]: self.code[t] for t in whole}
        self.prefixes = _Cache(self._encode_short)
        self.automaton = ahocorasick.Automaton()
        for t in whole:
            self.automaton.add_word(tokens[t].decode("latin-1"), (self.code[t], len(tokens[t])))
        self.automaton.make_automaton()
        self.pairs = _Cache(lambda pair: self._apart(*np.frombuffer(pair, "<u4").tolist(), self.never))
        self.spaced = _Cache(self._encode_spaced)
        self.split = regex.compile(PIECES).findall
        self.joined_space = regex.compile(r"\s (?:\s|\Z)").search
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge crosses the border of two adjacent tokens before merge ``until``.

        Looks at the parts that touch the border, from the latest merge back.
        Of two equal merges the left one comes first.
        """
        end = 2 * until
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and 2 * rank < end:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                end, left = 2 * a[0], a[2]
            else:
                end, right = 2 * b[0] + 1, b[1]

    def _encode_short(self, data: bytes) -> bytes:
        """Ids of a short piece: those of a stored prefix and the one token that can follow it to the end."""
        find = self.codes.get
        code = find(data)
        if code is not None:
            return code
        for start in range(1, len(data)):
            code = find(data[start:])
            if code is not None:
                before = self.prefixes[data[:start]]
                if self.pairs[before[-4:] + code]:
                    return before + code
        raise ValueError("the vocabulary lacks a byte")

    def _encode_long(self, data: bytes) -> bytes:
        """Ids of a piece of any length, from the last token of each prefix backwards."""
        last: list[bytes] = [b""] * (len(data) + 1)
        size = [0] * (len(data) + 1)
        for end, (code, length) in self.automaton.iter(data.decode("latin-1")):
            end += 1
            if not last[end] and (end == length or self.pairs[last[end - length] + code]):
                last[end], size[end] = code, length
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= size[end]
        return b"".join(reversed(ids))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return self._encode_short(data) if len(data) <= SHORT else self._encode_long(data)

    def _encode_unit(self, unit: str) -> bytes:
        return b"".join([self._encode_piece(p) for p in self.split(unit)])

    def _encode_spaced(self, unit: str) -> bytes:
        """Encode a unit that follows a space; most are a word, perhaps with one mark after it."""
        if unit.isalpha():
            return self._encode_piece(" " + unit)
        if unit[-1:] in (".", ",") and unit[:-1].isalpha():
            return self._encode_piece(" " + unit[:-1]) + self._encode_piece(unit[-1])
        return self._encode_unit(" " + unit)

    def _encode_plain(self, text: str) -> bytes:
        # A space begins a piece unless white space stands on both sides of it.
        if self.joined_space(text):
            return self._encode_unit(text)
        first, *units = text.split(" ")
        return self._encode_unit(first) + b"".join(map(self.spaced.__getitem__, units))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special tokens in the text are recognised."""
        if self.cut is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else self._encode_plain(part) for part in self.cut(text) if part)

    def decode(self, ids: bytes) -> str:
        """Text of the given token ids."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text its token ids (``ids``, little-endian unsigned 32-bit) and what they decode to (``decoded``).

    Null texts encode like empty ones, to no token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = Encoder(shared.value)

        def work(batch: pa.RecordBatch) -> dict:
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            return {"id": batch.column("id"), "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([encoder.decode(x) for x in ids], pa.string())}

        return work

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, decoded string", make)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    found = encode_texts(documents(spark, base), load_vocabulary())
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
