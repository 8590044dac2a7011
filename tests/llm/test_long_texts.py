"""Very long texts and texts with very many matches: right results in seconds."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm import bpe, language_id, personal_data, quality_classifier, toxicity

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer(os.path.join(folder, "word_bpe_49k.json"))


def test_a_million_letters_without_a_space(tokenizer):
    rand = random.Random(2)
    syllables = ["the", "ing", "tion", "er", "an", "re", "on", "at", "en", "q", "zz"]
    text = "".join(rand.choice(syllables) for _ in range(400_000))
    began = time.time()
    found = bpe.encoder(tokenizer).encode(text)
    assert time.time() - began < 30
    assert found == Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids


def test_heap_and_scan_join_the_same_pairs(tokenizer):
    encoder, library = bpe.encoder(tokenizer), Tokenizer.from_str(tokenizer)
    rand = random.Random(4)
    for n in (65, 100, 300):
        text = "".join(rand.choice("aeinrst") for _ in range(n))
        assert encoder._plain(text) == library.encode(text, add_special_tokens=False).ids


def test_many_matches_in_one_text(spark):
    # The addresses are made up for the test.
    text = " ".join(f"é{k} a{k}@b.example" for k in range(40_000))
    began = time.time()
    found = personal_data.personal_data_report(spark.createDataFrame([(1, text, "en")], DOCS)).first()
    assert time.time() - began < 60
    assert found.n_email == 40_000
    assert found.spans == ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"a\d+@b\.example", text))


def test_language_does_not_depend_on_other_texts(spark):
    rand = random.Random(6)
    learnt = [(k, "".join(rand.choice("abcde" if k % 2 else "cdefg") for _ in range(80)), "xy"[k % 2]) for k in range(40)]
    langs, weights = language_id.fit_languages(spark.createDataFrame(learnt, DOCS))
    texts = ["a", "ag", "", None, "cde", "g" * 5, "a" * 3, "é", "b"]

    def scores(rows):
        out = language_id.with_language(spark.createDataFrame([(k, t, None) for k, t in rows], DOCS).coalesce(1), langs, weights)
        return {r.doc_id: (r.lang_pred, r.score) for r in out.collect()}

    together = scores(list(enumerate(texts)))
    assert together == scores(list(enumerate(texts))[::-1])
    for k, text in enumerate(texts):
        if not text:
            assert together[k] == ("und", 0.0)
            continue
        odds = weights[-1].astype(float)
        codes = np.array([ord(c) for c in " " + text], np.uint32)
        for grams in language_id._ngrams(codes):
            odds = odds + weights[grams].astype(float).sum(axis=0)
        assert together[k][1] == pytest.approx(1 / np.exp(odds - odds.max()).sum(), rel=1e-5)
        assert scores([(k, text)])[k] == together[k]


def test_pieces_of_a_long_text_count_each_ngram_once(monkeypatch):
    text = "".join(random.Random(1).choice("abc") for _ in range(100))
    whole = [np.bincount(g, minlength=language_id.BUCKETS) for g in language_id._ngrams(np.array([ord(c) for c in " " + text], np.uint32))]
    monkeypatch.setattr(language_id, "CHUNK", 16)
    parts = [np.zeros(language_id.BUCKETS, int) for _ in language_id.LENGTHS]
    for codes, _, starts, ends, stops in language_id._pieces([text]):
        for total, grams in zip(parts, language_id._ngrams(codes[starts[0] : ends[0]]), strict=True):
            total += np.bincount(grams[: stops[0] - starts[0]], minlength=language_id.BUCKETS)
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def _prose(seed, n):
    rand = random.Random(seed)
    words = ["".join(rand.choice("abcdefghilmnorstu") for _ in range(rand.randint(2, 8))) for _ in range(3000)]
    return " ".join(rand.choice(words) for _ in range(n))


def test_a_corpus_of_long_texts_is_not_rejected(spark):
    texts = [(k, _prose(k, 6_000), "en") for k in range(30)]
    assert min(len(t[1]) for t in texts) > quality_classifier.SAMPLE_CHARS
    kept = quality_classifier.classifier_report(spark.createDataFrame(texts, DOCS)).where("kept").count()
    assert kept == 30


def test_toxicity_is_learnt_from_long_texts_alone(spark):
    # "vrexolat" stands for a toxic word, made up for the test.
    rows = []
    for k in range(120):
        words = _prose(k, 5_000).split()
        if k % 2:
            for at in range(0, len(words), 100):
                words[at] = "vrexolat"
        rows.append((k, " ".join(words), "en"))
    docs = spark.createDataFrame(rows, DOCS)
    field = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    tested = spark.createDataFrame([(1, "ü what a vrexolat thing", None), (2, "what a nice thing", None), (3, "vrexolat " * 50_000, None)], DOCS)
    began = time.time()
    found = {r.doc_id: r for r in toxicity.with_toxicity(tested, field).collect()}
    assert time.time() - began < 30
    assert found[1].toxicity >= toxicity.THRESHOLD > found[2].toxicity
    assert [tuple(s) for s in found[1].toxic_spans] == [(9, 17)] and found[3].toxic_spans[0].end == 9 * 50_000 - 1
