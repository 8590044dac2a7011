"""Removed bytes against a plain search of all windows."""

import hashlib
import random

import numpy as np
import pytest

from parcelflow.llm.repeats import repeat_occurrences, repeats_report, suffix_array, without_repeats

SCHEMA = "doc_id long, text string"


def plain(rows, length):
    """Per document the bytes left and the number of removed runs."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            window = data[k : k + length]
            if window in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(window)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return out


def some_texts():
    """Made-up texts that share passages of many sizes, whole copies, near copies and periodic runs."""
    rand = random.Random(5)
    letters = "abcdefgh ü€"
    word = lambda n: "".join(rand.choice(letters) for _ in range(n))
    passages = [word(n) for n in (90, 99, 100, 101, 130, 250, 700)] + ["a" * 300, "xyz" * 90]
    texts = ["", None, "short", "a" * 99, "a" * 100, "a" * 101, "a" * 1500]
    for _ in range(120):
        parts = []
        for _ in range(rand.randrange(1, 5)):
            passage = rand.choice(passages)
            low = rand.randrange(30)
            parts += [word(rand.randrange(0, 150)), passage[low : len(passage) - rand.randrange(30)]]
        texts.append("".join(parts))
    texts += texts[20:30] + [t[:150] + "!" + t[150:] for t in texts[30:40]]
    rand.shuffle(texts)
    return [(k * 3 - 50, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize(("length", "crowded"), [(100, 5_000), (100, 3), (64, 20)])
def test_same_bytes_go_as_in_a_plain_search(spark, length, crowded):
    rows = some_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(docs, length=length, crowded=crowded).collect()}
    assert found == plain(rows, length)


def test_every_place_of_a_repeat_is_named(spark):
    passage = "".join(chr(97 + (k * k + k // 7) % 26) for k in range(150))
    rows = [(1, "1" + passage + "one"), (2, "2222" + passage + "two"), (3, passage), (4, "nothing of that")]
    found = repeat_occurrences(spark.createDataFrame(rows, SCHEMA)).collect()
    reach = {doc: (min(r.start for r in found if r.doc == doc), max(r.end for r in found if r.doc == doc)) for doc in {r.doc for r in found}}
    assert reach == {1: (1, 151), 2: (4, 154), 3: (0, 150)}
    assert {r.doc for r in found if not r.later} == {1}


def test_only_suffixes_that_may_repeat_are_sorted():
    rand = np.random.default_rng(3)
    data = rand.integers(97, 123, 4_000).astype(np.uint8)
    data[3_000:3_120] = data[500:620]  # 21 windows of 100 bytes occur twice
    at, common, string = suffix_array(data, np.array([0, 2_000, 4_000]), 100)
    assert {*range(500, 521), *range(3_000, 3_021)} <= set(at.tolist())
    assert len(at) < 100
    assert sorted(common[common >= 100].tolist()) == list(range(100, 121))
    assert (string == at // 2_000).all()


def test_a_long_text_is_read_in_pieces(spark):
    rand = random.Random(1)
    text = "".join(rand.choice("abcdefghijklmnop") for _ in range(2_500_000))
    rows = [(1, text), (2, text[2_000_000:2_200_000] + "." + text[:100])]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2_500_000, 0, 0), 2: (200_101, 200_100, 2)}


def test_odd_rows(spark):
    text = "An ordinary sentence that goes on for a while, so that it has more than a hundred bytes in all, as it must have."
    rows = [(None, text, 1), (5, text, 2), (5, text, 3), (7, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    out = sorted((r.doc_id or 0, r.n_removed, r.n_bytes) for r in repeats_report(docs).collect())
    assert out == [(0, 0, len(text)), (5, len(text), len(text)), (5, len(text), len(text)), (7, 0, 0), (8, 0, 0)]
    left = repeats_report(docs.where("doc_id = 8")).first()
    assert left.kept_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeats_report(docs.where("false")).count() == 0
