"""Training-text operators against brute force, round trips and held-out texts, on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import (bpe, decontaminate, language, passages, phrase_dedup, ppm, quality_classifier, quality_rules,
                          simhash, suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, id string, key string"


def frame(spark, texts, langs=None):
    """Documents with ids from 0, and extra columns whose names operators also use."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, l, "x", "y") for i, (t, l) in enumerate(zip(texts, langs))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad: copies, near copies, shared passages, repeats, odd and empty texts."""
    pick = random.Random(3)
    words = ["Alpha", "beta,", "gamma", "délta", "eps", "zeta.", "eta\n", "theta", "iota", "kappa"] + [f"w{i}" for i in range(300)]
    make = lambda n: " ".join(pick.choices(words, k=n))
    shared, base = make(90), make(200)
    near = base.split(" ")
    near[100] = "changed"
    return [base, base, " ".join(near), make(40) + " " + shared + " " + make(30), shared + " " + make(10),
            make(20) + "\n" + shared, "la " * 700, make(3000), None, "", " \n\t", "one", "two words", "ä" * 500, "ä" * 500,
            make(150), "# $ %", "a  b   c \n  d"]


def collected(df, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("full_anchor", [2_000, 1])
def test_repeated_strings_equal_brute_force(spark, texts, monkeypatch, full_anchor):
    monkeypatch.setattr(passages, "FULL_ANCHOR", full_anchor)
    data, length = [(t or "").encode() for t in texts], 100
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    found = collected(suffix_dedup.remove_repeated_strings(frame(spark, texts), length=length), "n_removed", "kept")
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert found[i] == (int(gone.sum()), kept), i


@pytest.mark.parametrize("full_anchor", [2_000, 1])
def test_repeated_strings_can_keep_the_first(spark, texts, monkeypatch, full_anchor):
    monkeypatch.setattr(passages, "FULL_ANCHOR", full_anchor)
    length, seen = 100, set()
    found = collected(suffix_dedup.remove_repeated_strings(frame(spark, texts), length=length, keep_first=True), "n_removed", "kept")
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            gone[k:k + length] |= data[k:k + length] in seen
            seen.add(data[k:k + length])
        assert found[i] == (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g)), i


@pytest.mark.parametrize("full_symbols", [300, 1 << 18])
def test_repeats_do_not_depend_on_the_size_of_steps(spark, texts, monkeypatch, full_symbols):
    """Very repetitive texts are cut into regions, and compared in steps of bounded size."""
    for name, value in (("REGION_WINDOWS", 70), ("FULL_SYMBOLS", full_symbols), ("STEP_SYMBOLS", 500)):
        monkeypatch.setattr(passages, name, value)
    texts = [*texts, "ab " * 400, "x" + "ab " * 300]
    test_repeated_strings_equal_brute_force(spark, texts, monkeypatch, 2_000)
    test_repeated_phrases_keep_the_first(spark, texts, monkeypatch, 2_000)


def test_pipeline_keeps_one_copy_of_shared_passages(spark):
    import corpus_pipeline
    passage = " ".join(f"shared{i}" for i in range(60))
    docs = frame(spark, [passage, passage + " and more", "before " + passage]).withColumn("n_chars", F.length("text"))
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: passage, 1: " and more", 2: "before "}


@pytest.mark.parametrize("full_anchor", [2_000, 1])
def test_repeated_phrases_keep_the_first(spark, texts, monkeypatch, full_anchor):
    monkeypatch.setattr(passages, "FULL_ANCHOR", full_anchor)
    found, seen = collected(phrase_dedup.remove_repeated_phrases(frame(spark, texts)), "n_removed", "kept"), set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            phrase = tuple(words[k:k + 20])
            gone[k:k + 20] |= phrase in seen
            seen.add(phrase)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert found[i] == (int(gone.sum()), kept), i


def test_suffix_array_and_common_prefixes():
    symbols = np.frombuffer(b"mississippi$banana$aaaaaaaaaa", np.uint8).astype(np.int64)
    raw = symbols.astype(np.uint8).tobytes()
    order = suffix_dedup.suffix_array(symbols)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = suffix_dedup.common_prefixes(symbols, order)
    for k in range(1, len(raw)):
        assert shared[k] == len(os.path.commonprefix([raw[order[k - 1]:], raw[order[k]:]]))


def test_golay_keys_are_shared_within_two_bits():
    tables, pick = simhash.golay_tables(), np.random.default_rng(1)
    x = pick.integers(0, 1 << 23, 20_000)
    a, b = pick.integers(0, 23, (2, 20_000))
    near = simhash.golay_indices(x, tables)
    other = simhash.golay_indices(x ^ (1 << a) ^ (1 << b), tables)
    assert ((near[:, :, None] == other[:, None, :]) & (near[:, :, None] >= 0)).any(axis=(1, 2)).all()


@pytest.mark.parametrize("full_key", [256, 1])
def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch, full_key):
    monkeypatch.setattr(simhash, "FULL_KEY", full_key)
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = collected(simhash.near_duplicate_groups(frame(spark, texts)), "fp", "component")
    assert {i: (fp % (1 << 64), c) for i, (fp, c) in found.items()} == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_bpe_equals_the_tokenizer_library(spark, texts):
    odd = [*texts, "a <|endoftext|> b", "it's they'll 12345 x1y2", "日本語 😀 é", "x \n ", "　 　a", "z" * 300]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = collected(bpe.encode_texts(frame(spark, odd), bpe.load_vocabulary(path)), "ids", "decoded")
    for i, text in enumerate(odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i][0], "<u4").tolist() == ids
        assert found[i][1] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_contamination_equals_brute_force(spark, texts):
    items = [("7", " ".join(texts[4].split()[5:30])), ("8", "two words"), ("9", ""), ("10", None), ("11", "Alpha!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block_bytes in (1 << 20, 40):
        found = collected(decontaminate.find_contamination(frame(spark, texts), benchmark, block_bytes=block_bytes),
                          "n_words", "n_hit", "items")
        for i, text in enumerate(texts):
            words, hit, names = plain(text), set(), set()
            for name, item in items:
                w = plain(item)
                n = min(13, len(w))
                for k in range(len(w) - n + 1 if n else 0):
                    for p in range(len(words) - n + 1):
                        if words[p:p + n] == w[k:k + n]:
                            hit |= set(range(p, p + n))
                            names.add(name)
            assert found[i] == (len(words), len(hit), sorted(names)), i
    assert decontaminate.without_hits("One, two three! four", b"\0\1\1\0") == "One, ! four"


def test_ppm_probabilities_and_baseline(spark, texts):
    scored = collected(ppm.score_texts(frame(spark, texts), F.col("doc_id") != 3), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, row in enumerate(tokens) if i != 3 for w in row)
    total = sum(counts.values())
    for i, row in enumerate(tokens):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in row)
        assert scored[i][:3] == (len(row), sum(w in counts for w in row), total)
        assert scored[i][3] == pytest.approx(base) and scored[i][4] < 0
    # All symbols after one context, seen or not, share a probability of one.
    context = 0
    for byte in b"alpha":
        context = context << ppm.WIDTH | byte
    strings = [(context << ppm.WIDTH | s, 3 if s == 32 else 1 if s == 46 else 0) for s in range(ppm.SYMBOLS)]
    costs = ppm.string_costs(spark.createDataFrame(strings, "key long, n long")).collect()
    assert sum(np.exp(r["value"]) for r in costs) == pytest.approx(1)


def test_quality_rules_count_repeats(spark):
    rows = frame(spark, ["a b c a b c x", "same\nsame\n\nother #1", None, "", "w " * 60])
    found = {r["id"]: (r["n_words"], r["n_dup_lines"], r["n_repeat_words"], r["n_symbols"]) for r in quality_rules.text_statistics(rows).collect()}
    assert found == {0: (7, 0, 6, 0), 1: (4, 1, 0, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (60, 0, 60, 0)}


def test_labels_are_learned_and_hold_for_new_texts(spark):
    # Made-up texts: "nasty" words mark toxic ones, symbols and repeats mark bad ones.
    pick = random.Random(5)
    good = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(300):
        toxic, junk = i % 5 == 0, i % 4 == 0
        words = pick.choices(good, k=60) + (["nastyfool", "viletrash", "nastyfool"] if toxic else [])
        pick.shuffle(words)
        rows.append(" ".join(w + "###" * junk for w in words))
        labels.append((i, int(toxic), int(not junk)))
    docs = frame(spark, [*rows, None, ""])
    marks = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    known = marks.where("doc_id < 200")
    toxic = collected(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)), "score")
    quality = collected(quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, known)), "score")
    assert len(toxic) == len(quality) == 302 and toxic[300] == toxic[301] and quality[300] == quality[301]
    assert np.mean([(toxic[i][0] >= 0.5) == bool(t) for i, t, _ in labels[200:]]) > 0.95
    assert np.mean([(quality[i][0] >= 0.5) == bool(q) for i, _, q in labels[200:]]) > 0.95
    empty = toxicity.fit_toxicity(docs, known.where("false"))
    assert max(s for s, in collected(toxicity.score_toxicity(docs, empty), "score").values()) < 0.5


def test_toxic_words_count_whole_in_every_script(spark):
    # Made-up texts: the toxic word starts like a clean one, or stands inside a run without spaces.
    pick = random.Random(7)
    kinds = [(" ", [f"word{i}" for i in range(200)] + ["understand"], "understench"),
             (" ", [f"слов{i}" for i in range(200)] + ["подарки"], "подаркгад"),
             ("", [chr(0x4E00 + i) for i in range(200)] + ["，", "。"], "毒蛇"),
             ("", ["".join(chr(0x0E01 + pick.randrange(40)) for _ in range(3)) for _ in range(60)], "กขคงจฉชซ")]
    for gap, clean, bad in kinds:
        rows = []
        for i in range(300):
            words = pick.choices(clean, k=60) + clean[200:201]
            for at in (10, 30, 31) if i % 5 == 0 else ():
                words.insert(at, bad)
            rows.append(gap.join(words))
        docs = frame(spark, rows)
        known = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
        found = collected(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)), "score")
        assert np.mean([(found[i][0] >= 0.5) == (i % 5 == 0) for i in range(200, 300)]) > 0.95, bad
    assert toxicity.scored_words("Ein “Übermaß”，毒蛇咬。") == ["ein", "übermaß", "毒蛇", "蛇咬"]


def test_maximal_segments():
    scores = [4.0, -5.0, 3.0, -1.0, 2.0, 2.0, -6.0, 5.0]
    found = toxicity.maximal_segments(list(range(8)), scores, 0.0)
    assert [(a, b) for a, b, _ in found] == [(0, 1), (2, 6), (7, 8)]


def test_languages_of_held_out_texts(spark):
    en, de = "the and of with this that thing house when where".split(), "der und von mit dieser dass ding haus wenn wo".split()
    pick = random.Random(2)
    texts = [" ".join(pick.choices(en if i % 2 else de, k=30)) for i in range(80)]
    docs = frame(spark, [*texts, None, "123 ...", "…", ""], ["en" if i % 2 else "de" for i in range(80)] + [None] * 4)
    found = collected(language.identify_languages(docs, language.fit_languages(docs.where("doc_id < 60"))), "lang_pred", "score")
    assert all(found[i][0] == ("en" if i % 2 else "de") for i in range(60, 80))
    assert [found[i] for i in range(80, 84)] == [("und", 0.0)] * 4


def test_languages_with_long_texts_only_are_learned(spark):
    pick = random.Random(4)
    kinds = {"en": "the and of with this that thing house".split(), "de": "der und von mit dieser dass ding haus".split(),
             "it": "il che di con questo cosa casa quando".split()}
    names = ["en", "de", "it"] * 12
    make = lambda name, n: pick.choice(" \n").join(pick.choices(kinds[name], k=n))
    docs = frame(spark, [make(name, 6_000 if name == "it" else 30) for name in names], names)
    found = collected(language.identify_languages(docs, language.fit_languages(docs.where("doc_id < 24"))), "lang_pred")
    assert [found[i][0] for i in range(24, 36)] == names[24:]
    for text in ("ab cd " * 9_000, "語" * 30_000, "x\n" * 30_000):
        assert 5_000 < len(language.excerpt(text).encode()) <= language.MAX_TRAINING_TEXT


def test_switched_languages_are_marked_in_place(spark):
    pick = random.Random(5)
    kinds = {"en": "the and of with this that thing house when where".split(), "ru": "это как для что дом где когда есть был она".split()}
    make = lambda name, n: ", ".join(pick.choices(kinds[name], k=n))
    known = frame(spark, [make(name, 30) for name in ["en", "ru"] * 20], ["en", "ru"] * 20)
    parts = [("en", make("en", 12)), ("ru", make("ru", 9)), ("en", make("en", 10))]
    mixed = "¡ " + " — ".join(text for _, text in parts) + "!"
    texts = ["", mixed, None, "…", make("ru", 5), mixed + "\n" + make("en", 3)]
    found = collected(language.identify_languages(frame(spark, texts), language.fit_languages(known)), "lang_pred", "spans")
    read = lambda i: [(s["lang"], texts[i].encode()[s["start"]:s["end"]].decode()) for s in found[i][1]]
    # A run ends with its last word, and a dash that belongs to no language may go to either side.
    assert [(name, text.strip("— ")) for name, text in read(1)] == parts
    assert [found[i] for i in (0, 2, 3)] == [("und", [])] * 3 and read(4) == [("ru", texts[4])]
    assert len(found[5][1]) == 3 and read(5)[-1][1].endswith(texts[5].split(" ")[-1])


def test_copies_count_once_among_training_texts(spark):
    texts = [f"text {i}" for i in range(20)]
    first = frame(spark, texts).orderBy(F.xxhash64("text")).first()["text"]
    docs = frame(spark, texts + [first] * 50, ["en"] * 70)
    languages, rows = language.training_texts(docs, max_training=10)
    assert languages == ["en"] and len({text for text, _ in rows}) == len(rows) == 10


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (suffix_dedup.remove_repeated_strings(docs), phrase_dedup.remove_repeated_phrases(docs),
                   simhash.near_duplicate_groups(docs), decontaminate.find_contamination(docs, items),
                   ppm.score_texts(docs, F.lit(True)), language.identify_languages(docs, language.fit_languages(docs)),
                   quality_rules.quality_posterior(quality_rules.text_statistics(docs)), bpe.encode_texts(docs, bpe.load_vocabulary())):
        assert result.collect() == []


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    import corpus_pipeline
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns, name
    final = corpus_pipeline.run(spark, base)
    assert 0 < final.count() < docs.count() and final.columns == [*docs.columns, "n_tokens", "ids"]


def test_toxic_words_of_long_texts_come_in_pieces(monkeypatch):
    text = " ".join(f"word{i}" for i in range(500)) + "\n\n" + "漢字 อักษร " * 30
    whole = toxicity.scored_words(text)
    scorer = toxicity.SegmentScorer({"word7": 3.0, "word8": 2.0, "word400": 4.0})
    features = scorer.features(text)
    monkeypatch.setattr(toxicity, "PIECE", 50)
    runs = list(toxicity.word_runs(text))
    assert len(runs) > 50 and sum(runs, []) == whole and scorer.features(text) == features
    assert sum(map(len, toxicity.word_runs("y" * 1000))) == 10 and list(toxicity.word_runs(None)) == []
