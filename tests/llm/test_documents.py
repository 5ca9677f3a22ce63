"""Document operators against brute-force versions, round trips and held-out labels.

All texts written out here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm import bpe, jobs, language, licenses, packing, quality, samples, simhash, toxicity

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COPY = "the old mill by the river was sold in spring and nobody knows what will become of it now"
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "42 !!",
    COPY,
    COPY,
    COPY.upper(),
    "Grüße, Ωmega\x1c und　mehr <|endoftext|> 😀 é",
    "word " * 3000 + "end",
    "\n".join(f"line {i} of a long text that goes on and on with number {i * 7919}" for i in range(4000)),
    "Some text.\nReleased under the MIT license!\nMore text.",
    "see below (licensed under cc by-nc 4.0)",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and extra columns named like the operators' own."""
    rows = [(i, t, i, "x", 0.5) for i, t in enumerate([*TEXTS, "last"])]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, bits int, kept string, score double")


@pytest.fixture(scope="module")
def models(spark, data_root):
    """Models learned from small tables."""
    found = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    return {
        "quality": quality.fit_on(found, labels),
        "toxicity": toxicity.fit_on(found, labels),
        "language": language.fit(found),
    }


def _operators(models):
    return {
        "quality": lambda d: quality.assess(d, models["quality"]),
        "toxicity": lambda d: toxicity.score(d, models["toxicity"]),
        "language": lambda d: language.identify(d, models["language"]),
        "tokens": lambda d: bpe.round_trip(d, BYTES),
        "ids": lambda d: bpe.encode_texts(d, BYTES),
        "near copies": simhash.near_duplicates,
    }


def test_every_row_gets_one_answer(docs, models):
    for name, run in _operators(models).items():
        ids = Counter(r["doc_id"] for r in run(docs).collect())
        assert ids == Counter(r["doc_id"] for r in docs.collect()), name
        assert run(docs.where("false")).count() == 0, name


def test_filters_keep_all_columns(docs, models):
    for kept in (quality.keep(docs, models["quality"]), language.keep(docs, models["language"]), simhash.keep_one(docs)):
        assert kept.schema == docs.schema
        assert 0 < kept.count() < docs.count()
    assert simhash.keep_one(docs).where(F.col("text").isin(COPY, COPY.upper())).count() == 1


def _counts(text):
    """Quality counts, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(n - 1 for n in lines.values()), len(repeated)


def test_quality_counts(docs, models):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in quality.assess(docs, models["quality"]).collect():
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == _counts(texts[r["doc_id"]])
        assert r["base_failed"] == (found[0] < 10 or 100 * found[4] > 20 * found[0])


def test_line_labels_are_the_likeliest():
    rng = np.random.default_rng(1)
    model = quality.LineModel(rng.normal(size=3), rng.normal(size=(2, 2)), rng.normal(size=2))
    lines = np.array([4, 1, 6])
    features = rng.normal(size=(lines.sum(), 3))
    found, at = quality.decode(model, features, lines), 0
    for n in lines:
        score = features[at : at + n] @ model.unary

        def total(labels):
            moves = sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))
            return model.start[labels[0]] + moves + sum(s for s, y in zip(score, labels) if y)

        best = max((tuple(k >> i & 1 for i in range(n)) for k in range(2**n)), key=total)
        assert tuple(found[at : at + n]) == best
        at += n


def _held_out(spark, data_root, job):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang", "n_chars")
    return job(spark, f"{data_root}/sf0.1").where("held_out").join(docs, "doc_id").join(labels, "doc_id", "left").toPandas()


def test_toxicity_on_held_out_labels(spark, data_root):
    found = _held_out(spark, data_root, jobs.toxic_texts).dropna(subset=["toxic"])
    true = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert true / (found.toxic == 1).sum() > 0.8 and true / (found.predicted == 1).sum() > 0.8
    assert found.score.between(0, 1).all()


def test_language_on_held_out_documents(spark, data_root):
    found = _held_out(spark, data_root, jobs.text_languages)
    assert (found.lang_pred == found.lang).mean() > 0.97


def test_texts_without_letters_have_no_language(docs, models):
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, models["language"]).collect()}
    assert {i for i, x in found.items() if x == language.UNDETERMINED} == {0, 1, 2, 4}


def test_network_gradient():
    """One step's direction agrees with differences of the loss."""
    texts = [b"you are a fool and a bore my friend", b"the sun is warm today", b"a fool"] * 4
    truth = np.array([1, 0, 1] * 4)
    net = toxicity.fit([t.decode() for t in texts], truth.tolist(), epochs=1)
    keys, counts = toxicity.words_of(texts)
    at, _ = toxicity.windows(counts)

    def loss():
        s = toxicity._forward(net, toxicity._gates(net, keys, at).astype(float), at >= 0)[0]
        return np.mean(np.logaddexp(0, s) - truth * s)

    for name in ("states", "inputs", "out", "focus"):
        weights = getattr(net, name)
        index = np.unravel_index(np.abs(weights).argmax(), weights.shape)
        kept = weights.copy()
        weights[index] += 1e-2
        up = loss()
        weights[index] -= 2e-2
        slope = (up - loss()) / 2e-2
        weights[...] = kept
        before = {n: getattr(net, n).copy() for n in ("words", "affixes", "inputs", "states", "bias", "focus", "out")}
        moments = {}
        toxicity._learn(net, keys, at, truth, 0.0, moments, 1e-9)
        size = np.sqrt(moments[name][index])
        sign = -np.sign(getattr(net, name)[index] - before[name][index])
        for n, value in before.items():
            getattr(net, n)[...] = value
        assert abs(sign * size - slope) < 0.05 * abs(slope) + 2e-3, name


def _strings(n, seed):
    rng = random.Random(seed)
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", ".", "!?", "1", "é", "ß", "\x1c", "\x85", "　", "語", "😀", "İ", "é", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(n)]


def test_ids_equal_the_tokenizers():
    own, library = bpe.encoder(BYTES), Tokenizer.from_file(BYTES)
    words, other = packing.WordTokenizer(WORDS), Tokenizer.from_file(WORDS)
    for text in [*_strings(3000, 5), *(t or "" for t in TEXTS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(words.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_the_documents(docs, monkeypatch):
    size = 64
    once = docs.dropDuplicates(["doc_id"])
    found = packing.pack_documents(once, WORDS, size).collect()
    library, rooms, parts = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(dict)
    for r in found:
        rooms[r["sequence_id"]].append((r["offset"], r["length"]))
        parts[r["doc_id"]][r["piece"]] = r
    for room in rooms.values():
        ends = np.cumsum([n for _, n in sorted(room)])
        assert [a for a, _ in sorted(room)] == [0, *ends[:-1]] and ends[-1] <= size
    for row in once.collect():
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        own = parts[row["doc_id"]]
        assert sorted(own) == [*range(-(-len(ids) // size))]
        for k, r in own.items():
            part = ids[k * size : (k + 1) * size]
            assert (r["start"], r["length"], r["ids_crc32"]) == (k * size, len(part), zlib.crc32(part.tobytes()))
    assert len(rooms) <= sum(r["length"] for r in found) / size + 3


def test_the_fullest_sequence_closes_first():
    fit = packing.BestFit(size=10, limit=2)
    assert [fit.place(n) for n in (6, 7, 9, 4, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 9)]


def _fingerprint(text):
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("task_rows", [50_000, 40])
def test_near_copies_equal_all_pairs(spark, task_rows):
    """Texts that differ in a few of many words, in groups, next to unrelated ones."""
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(400)) for _ in range(12)]
    texts = []
    for i in range(240):
        words = base[i % 12].split() if i % 3 else [f"v{rng.randrange(10**6)}" for _ in range(5)]
        if i % 3 and i % 5:
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [None, "", "  "]
    prints, up = [_fingerprint(t or "") for t in texts], [*range(len(texts))]

    def root(i):
        return i if up[i] == i else root(up[i])

    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = root(i), root(j)
                up[max(a, b)] = min(a, b)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(rows, task_rows=task_rows).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {i: root(i) for i in range(len(texts))}
    assert all(int(r["fingerprint"], 16) == prints[i] for i, r in found.items())


def test_licenses_equal_a_plain_search(spark, docs, data_root):
    assert {(r["doc_id"], r["license"]) for r in licenses.scan(docs).collect()} == {(11, "MIT"), (12, "CC-BY-NC-4.0")}
    assert licenses.scan(docs.where("false")).count() == 0
    rows = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(rows).collect()}
    texts = {r["doc_id"]: " ".join(re.findall(r"\w+", r["text"].lower())) for r in rows.collect()}
    wanted = {name: " ".join(re.findall(r"\w+", text.lower())) for name, text in licenses.NOTICES.items()}
    assert {(i, n) for i, t in texts.items() for n, w in wanted.items() if w in t} <= found


def test_digests_are_of_ids_and_text(docs):
    for r in bpe.round_trip(docs.where("doc_id = 8"), BYTES).collect():
        ids = np.array(Tokenizer.from_file(BYTES).encode(TEXTS[8], add_special_tokens=False).ids, "<u4")
        assert r["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest() and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(TEXTS[8].encode()).hexdigest()


def test_license_wordings(spark):
    """Notices made up for the test, worded as projects do."""
    cases = [
        ("This project is licensed under the MIT License - see the file for details.", {"MIT"}),
        ("Photos: licensed under CC BY-SA 4.0 unless noted", {"CC-BY-SA-4.0"}),
        ("you can copy it under version 2 of the GNU General Public License", {"GPL-2.0"}),
        ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
         "either version 2.1 of the License, or (at your option) any later version.", {"LGPL", "LGPL-2.1"}),
        ("// SPDX-License-Identifier: AGPL-3.0-or-later", {"AGPL", "AGPL-3.0"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
         "hereby granted, provided that our copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("To the extent possible under law, we waive all rights: CC0 1.0 Universal", {"CC0-1.0"}),
        ("Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and associated "
         "documentation files (the Software), to deal in the Software without restriction, including without limitation "
         "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies", {"MIT"}),
        ("She got her driving license under the new rules and software to match.", set()),
    ]
    rows = [(i, f"Some words before. {text}\nAnd some after.") for i, (text, _) in enumerate(cases)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i, (text, wanted) in enumerate(cases):
        assert {r["license"] for r in found if r["doc_id"] == i} == wanted, text


def test_near_copies_without_or_with_repeated_ids(spark):
    """Only copies are dropped, whatever their ids; texts are made up for the test."""
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    rows = spark.createDataFrame(
        [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, c), (3, e), (None, e)],
        "doc_id long, text string",
    )
    kept = sorted((r["text"], r["doc_id"]) for r in simhash.keep_one(rows).collect())
    assert kept == sorted([(a, None), (b, None), (c, 1), (d, 1), (e, 3)])
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(rows).collect()}
    assert Counter(found.values()) == {None: 2, 1: 4, 3: 2}


def test_long_runs_are_not_cached():
    cache = bpe.WordCache(str.encode)
    assert [cache["a" * n] for n in (3, 500)] == [b"aaa", b"a" * 500]
    assert list(cache) == ["aaa"]


def test_languages_that_cannot_be_told_apart(spark, models):
    """Two dictionaries alike, text without letters, and nothing learned; all made up."""
    known = models["language"]
    rows = spark.createDataFrame([(1, "the man and the woman of the house were in the garden"), (2, "½ ² Ⅷ 42"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify(rows, {"x": known["en"], "y": known["en"], "z": known["de"]}).collect()}
    assert found[1]["lang_pred"] == "x" and found[1]["rejected"]
    assert [(found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) for i in (2, 3)] == [("und", 0.0, True)] * 2
    assert not language.identify(rows, known).where("doc_id = 1").first()["rejected"]
    assert language.keep(rows, {}).count() == 3


def test_dictionaries_are_cut_from_anywhere_in_a_text(spark):
    banner = "welcome to the pages of this source, please read our terms " * 3
    texts = [(i, f"{banner}{' '.join(f'word{i}x{k}' for k in range(300))}", "en") for i in range(200)]
    (found,) = language.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string")).values()
    assert found.count(b"welcome") < 20 and found.count(b"x1") > 200


def test_labelled_texts_are_whole(spark):
    long = "word " * 9000 + "end"
    docs = spark.createDataFrame([(1, long), (2, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert samples.labelled_texts(docs, labels, "toxic", 10) == ([long, "short"], [1, 0])


def test_windows_overlap_so_that_phrases_lie_whole_in_one():
    at, _ = toxicity.windows(np.array([100, 3, 0]))
    held = [set(w.tolist()) for w in at]
    assert all(any(set(range(i, i + 11)) <= w for w in held) for i in range(90))


def test_packing_repeated_rows_and_none(spark):
    rows = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, None)], "doc_id long, text string")
    found = packing.pack_documents(rows, WORDS, 64).collect()
    assert sorted((r["doc_id"], r["offset"]) for r in found) == [(1, 0), (1, 3), (2, 6)]
    assert packing.pack_documents(rows.where("false"), WORDS).count() == 0
