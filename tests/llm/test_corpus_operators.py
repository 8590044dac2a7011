"""The corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelflow.llm import bpe, decontamination, language_id, near_duplicates, personal_data, quality_classifier, quality_rules, secrets, token_store, toxicity
from parcelflow.llm.textarrays import chunks

DOCS = "doc_id long, text string, lang string, source string"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k}") for k, t in enumerate(texts)], DOCS)


def test_personal_data_is_found_and_redacted(spark):
    # Addresses and numbers are made up for the test.
    texts = ["é mail a@b.c_d@e.f", "1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111 but 4111-1111-1111-1112", "DE89370400440532013000", "ssn 123-45-6789 then 123-45-6789 x", None, ""]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(_docs(spark, texts)).collect()}
    assert got == {0: "email:7:12,email:12:18", 1: "ip:0:7", 2: "card:0:19", 3: "iban:0:22", 4: "national_id:4:15,national_id:21:32", 5: "", 6: ""}
    redacted = [r.text for r in personal_data.redact_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert redacted[:2] == ["é mail [EMAIL][EMAIL]", "[IP] and 1.2.3.400"] and redacted[5:] == [None, ""]


def test_one_heading_word_counts_for_all_numbers_near_it(spark):
    # The numbers are made up for the test.
    texts = ["ssn: 123-45-6789, 123-45-6780, 123-45-6781, " + "x" * 30 + " 123-45-6782", "123-45-6789 ssn 123-45-6780"]
    redacted = [r.text for r in personal_data.redact_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert redacted == ["ssn: [NATIONAL_ID], [NATIONAL_ID], [NATIONAL_ID], " + "x" * 30 + " 123-45-6782", "123-45-6789 ssn [NATIONAL_ID]"]


def test_national_phone_numbers_are_found_after_spaces_and_brackets(spark):
    # The numbers are made up for the test.
    texts = ["Call me at 555-123-4567", "phone: (555) 123-4567", "tel 555.123.4567", "phone:555-123-4567", "call ((555) 123-4567)", "call 12 555-123-4567", "call +1 (555) 123-4567", "sum 555-123-4567"]
    got = [r.spans for r in personal_data.personal_data_report(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["local_phone:11:23", "local_phone:7:21", "local_phone:4:16", "local_phone:6:18", "local_phone:6:20", "", "phone:5:22", ""]


def test_copied_secrets_are_told_from_live_ones(spark):
    # The credentials are made up for the test.
    texts = [*["token = abcdef123"] * 4, "PassWord: zyxwvu987", "password=token: abcdefg", None]
    got = {r.doc_id: (r.spans, r.n_live, r.n_copied) for r in secrets.secrets_report(_docs(spark, texts)).collect()}
    assert got[0] == ("assign:0:17", 0, 1) and got[4] == ("assign:0:19", 1, 0)
    assert got[5] == ("", 0, 0) and got[6] == ("", 0, 0)


def test_near_duplicates_equal_all_pairs(spark):
    base = _words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:60], "x", *base[61:]]), " ".join([*base[:30], "y", *base[31:90], "z", *base[91:]]), "one two", "One  two", "one", "", None, " ".join(_words(2, 90))]
    texts += [" ".join([*base[:k], f"w{k}", *base[k + 1 :]]) for k in range(0, 120, 2)]

    def shingles(text):
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = sorted(map(tuple, near_duplicates.near_duplicates(_docs(spark, texts)).collect()))
    assert got == [(k, len(s), component[k]) for k, s in enumerate(sets)]


def test_benchmark_windows_equal_a_plain_search(spark):
    item = _words(3, 14)
    other = _words(4, 30)
    texts = [" ".join([*other, *item, "end"]), " ".join(item[:9]), ", ".join(item[2:12]).upper(), "ab-cd", None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "Ab cd")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontamination.contamination_report(_docs(spark, texts), benchmark).collect()}
    assert got == {0: (45, 14, 1), 1: (9, 0, 0), 2: (10, 10, 1), 3: (2, 2, 1), 4: (0, 0, 0)}


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ODD_TEXTS = ["Hello,  world's 123 <|endoftext|>x", "<|endofText|>", "é ẞ İ ΑΣ", "日本 👍🏽!!!", "a\x1cb\xa0c_d...", "x" * 3000, ""]


def test_tokens_equal_the_library(tokenizer):
    library, own, stored = Tokenizer.from_str(tokenizer), bpe.Encoder(tokenizer), token_store.library_tokens(tokenizer)
    want = [library.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [own.encode(t) for t in ODD_TEXTS] == want
    ended = [ids for texts in chunks(pa.array(ODD_TEXTS)) for ids in token_store.ended_documents(texts, stored)]
    assert [ids.tolist() for ids in ended] == [[*ids, token_store.END] for ids in want]


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (1500, 9), (1025, 70_000)])
def test_wavelet_matrix_answers_like_an_array(n, top):
    tokens = np.random.default_rng(n).integers(0, top, n)
    matrix = token_store.WaveletMatrix.build(tokens)
    assert matrix.tokens().tolist() == tokens.tolist()
    for place in range(0, n, 89):
        token = int(tokens[place])
        assert matrix.access(place) == token and matrix.count(token, place) == (tokens[:place] == token).sum()
        assert matrix.find(token) == np.flatnonzero(tokens == token).tolist()


def test_languages_are_learnt_and_unknown_texts_marked(spark):
    rows = [(k, " ".join(_words(k, 20)) + (" der und" if k % 2 else " the and"), "de" if k % 2 else "en", "s") for k in range(60)]
    langs, weights = language_id.fit_languages(spark.createDataFrame(rows, DOCS))
    asked = _docs(spark, ["und der und der", "the and the and", "12 !", None])
    assert [r.lang_pred for r in language_id.with_language(asked, langs, weights).orderBy("doc_id").collect()] == ["de", "en", "und", "und"]
    assert {r.score for r in language_id.language_report(asked.limit(0).union(asked.selectExpr("doc_id", "text", "NULL", "source"))).collect()} == {0.0}


def test_quality_counts_and_proven_cutoffs(spark):
    counted = quality_rules.text_counts(_docs(spark, ["a\na\n b\n\nb#", "p q r s t u v w p q r s t u v w", None])).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in counted] == [(4, 5, 1, 1, 0), (16, 16, 0, 0, 16), (0, 0, 0, 0, 0)]
    # 299 harmless documents show at 5% that less than 1% are rejected, 298 do not.
    assert quality_rules.at_most(0, 299, 0.01, 0.05) and not quality_rules.at_most(0, 298, 0.01, 0.05)


def test_few_labels_prove_cutoffs_in_every_language(spark):
    rows = [(k, " ".join(_words(k, 25)), ("de", "fr")[k % 2], "s") for k in range(400)]
    # The texts full of signs are made up for the test.
    rows += [(k, " ".join([*_words(k, 25), "#$%" * 9]), lang, "s") for k, lang in ((400, "de"), (401, "fr"), (402, "es"))]
    labels = spark.createDataFrame([(k, 1) for k in range(400)], "doc_id long, quality int")
    report = quality_rules.quality_report(spark.createDataFrame(rows, DOCS), labels)
    # Without any labels, Spanish texts are all kept.
    assert [r.doc_id for r in report.where("NOT kept").orderBy("doc_id").collect()] == [400, 401]
    assert quality_rules.proven_cutoffs({lang: {0: 217} for lang in "abcd"}) == dict.fromkeys("abcd", 0)


def test_labellers_agree_on_bad_texts():
    good = quality_classifier.vote_probabilities({"000000": 900, "100000": 50, "011000": 50})
    assert good["000000"] > 0.9 and max(good["100000"], good["011000"]) < 0.5
    assert quality_classifier.vote_probabilities({}) == {}


def test_copies_take_one_place_in_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE", 20)
    monkeypatch.setattr(quality_classifier, "train_scorer", lambda sample: sample["text"].to_pylist())
    texts = [" ".join(_words(k, 9)) for k in range(30)]
    sample = quality_classifier.learn_quality(_docs(spark, texts * 20))
    assert len(sample) == len(set(sample)) == 20


def test_toxic_words_are_learnt_with_their_places(spark):
    # "grumbak" is a made-up insult.
    rows = [(k, " ".join([*_words(k, 15), *(["grumbak"] if k % 5 == 0 else []), *_words(k + 999, 15)]), "en", "s") for k in range(200)]
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    field = toxicity.learn_toxicity(spark.createDataFrame(rows, DOCS), labels)
    got = toxicity.with_toxicity(_docs(spark, ["é abc grumbak def", "abc def", None]), field).orderBy("doc_id").collect()
    assert [r.toxicity >= toxicity.THRESHOLD for r in got] == [True, False, False]
    assert [tuple(s) for s in got[0].toxic_spans] == [(6, 13)]


def test_copies_of_a_toxic_text_hide_no_toxic_words(spark):
    # "grumbak" is a made-up insult.
    texts = [" ".join([*_words(k, 15), *(["grumbak"] if k % 5 == 0 else []), *_words(k + 999, 15)]) for k in range(200)]
    harmless = _words(5000, 60)
    copied = [*harmless[:30], "grumbak", *harmless[30:]]
    texts += [" ".join(copied)] * 200 + [" ".join([*copied[:k], f"w{k}", *copied[k + 1 :]]) for k in range(61) if k != 30]
    labels = spark.createDataFrame([(k, int(k % 5 == 0 or k >= 200)) for k in range(len(texts))], "doc_id long, toxic int")
    field = toxicity.learn_toxicity(_docs(spark, texts), labels)
    got = toxicity.with_toxicity(_docs(spark, [" ".join(copied), texts[0], " ".join(harmless)]), field).orderBy("doc_id").collect()
    assert [r.toxicity >= toxicity.THRESHOLD for r in got] == [True, True, False]


def test_empty_tables(spark, tokenizer):
    none = _docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        personal_data.personal_data_report(none), secrets.secrets_report(none), near_duplicates.near_duplicates(none), decontamination.contamination_report(none, benchmark),
        language_id.language_report(none), quality_rules.quality_report(none, labels), toxicity.toxicity_report(none, labels),
        bpe.round_trip_report(none, tokenizer), token_store.shard_report(token_store.write_shards(none, tokenizer)), quality_classifier.classifier_report(none),
    ]
    assert Counter(r.count() for r in results) == {0: len(results)}
