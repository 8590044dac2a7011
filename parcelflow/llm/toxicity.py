"""Toxic spans in texts: a linear-chain conditional random field over words.

Labels mark whole documents, so the words are labelled first: in a toxic document, a word is toxic
if it or its first letters occur in toxic documents far more often than chance explains, and in
many different contexts. These counts cover up to ``LABELS`` labelled documents, in a fixed number
of hash buckets; copies and near copies with the same label count as one document. The field then has two states for each word, clean and toxic. Its few weights are
fitted to the labelled words of a bounded sample of documents.

For each text, forward and backward passes give the probability of every word to be toxic. The
highest one is the document's score, and runs of likely words are its toxic spans. The passes run
over many stretches of text side by side. A stretch starts so far ahead of the words it is for that
its unknown first state changes no probability by more than 1e-9.

NULL and empty texts score 0, as do all texts without any labels to learn from. A document with
several labels counts as toxic if one of them says so; labels without a document are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from parcelflow.llm.language_id import in_fold
from parcelflow.llm.stored import some_piece, stored
from parcelflow.llm.textarrays import ALPHANUMERIC, Texts, Words, chunks, find_words, lowered, mixed, range_hashes, window_hashes

BUCKETS = 1 << 21
#: Bytes that make a word's features: its stems of these lengths, or all of it if it is no longer.
STEMS = (4, 5, 6, 7, 8, 10, 12)
#: Toxic documents that must hold a word before it can count as toxic.
LEAST_DOCUMENTS = 5
#: Standard deviations by which toxic documents must hold a feature more often than by chance.
SURPRISE = 5
#: Near copies share one of BANDS pairs of smallest hashes of their windows of WINDOW words.
BANDS = 6
WINDOW = 5
#: Labels that are learnt from, about; of more labels an even sample by key is taken.
LABELS = 500_000
#: Documents of each label that the field is fitted to; of longer ones a piece of SAMPLE_CHARS characters.
SAMPLE = 400
SAMPLE_CHARS = 20_000
ROUNDS = 150
THRESHOLD = 0.7
STRETCH = 128


class Field(NamedTuple):
    """``toxicity`` of each bucket, weights of the two kinds of evidence and a bias, and log weights of the
    transitions clean-toxic, toxic-clean and toxic-toxic (clean-clean is 0)."""

    toxicity: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def word_features(texts: Texts, words: Words) -> np.ndarray:
    """A row of buckets for each word."""
    data = lowered(texts.data)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    columns = []
    for k, length in enumerate(STEMS):
        ends = np.minimum(words.starts + length, words.ends)
        # A stem that goes on differs from a word that ends there.
        hashes = range_hashes(data, words.starts, ends) + (ends < words.ends)
        columns.append((mixed(hashes * np.uint64(2 * k + 3)) >> shift).astype(np.int64))
    return np.stack(columns, axis=1)


def _document_counts(wanted: np.ndarray | None):
    """Rows with the number of documents that hold each bucket, of the ``wanted`` ones if given; the
    bucket -1 has the number of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int32)
        documents = 0
        for batch in batches:
            for texts in chunks(batch.column(0)):
                words = find_words(texts, ALPHANUMERIC)
                features = word_features(texts, words)
                documents += len(words.of_text) - 1
                for a, b in zip(words.of_text, words.of_text[1:], strict=False):
                    totals[np.unique(features[a:b])] += 1
        used = np.flatnonzero(totals if wanted is None else totals * wanted)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(totals[used], documents).astype(np.int64))], ["bucket", "n"])

    return run


def _held_by(texts: DataFrame, wanted: np.ndarray | None = None, least: int = 1) -> tuple[np.ndarray, int]:
    """How many texts hold each bucket, 0 for those with fewer than ``least``, and the number of texts."""
    rows = texts.mapInArrow(_document_counts(wanted), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.where((F.col("n") >= least) | (F.col("bucket") == -1)).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return counts[:-1], int(counts[-1])


def _contexts(found: np.ndarray):
    """Rows of a ``found`` bucket and a hash of the two words before and after its word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                words = find_words(texts, ALPHANUMERIC)
                features = word_features(texts, words)
                word, feature = np.nonzero(found[features])
                hashes = np.pad(range_hashes(lowered(texts.data), words.starts, words.ends), 2)
                near = [hashes[word + k] * np.uint64(2 * k + 3) for k in (0, 1, 3, 4)]
                yield pa.RecordBatch.from_arrays([pa.array(features[word, feature]), pa.array(mixed(sum(near)).view(np.int64))], ["bucket", "context"])

    return run


def _numbers_of_contexts(toxic: DataFrame, found: np.ndarray) -> np.ndarray:
    """For each ``found`` bucket the number of different contexts of its words."""
    uses = toxic.mapInArrow(_contexts(found), "bucket bigint, context bigint").distinct()
    counted = uses.groupBy("bucket").agg(F.count("*").alias("contexts")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[np.asarray(counted["bucket"])] = np.asarray(counted["contexts"])
    return out


def _surely_toxic(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    both = toxic + clean
    surprise = (toxic - both * share) / np.sqrt(both * share + 1)
    return np.where((surprise > SURPRISE) & (toxic > both * (1 + share) / 2), np.minimum(surprise / 10, 1), 0).astype(np.float32)


def bucket_toxicity(labelled: DataFrame) -> np.ndarray:
    """For each bucket 0, or from 0 to 1 how surely it stands for toxic words."""
    texts = labelled.where("toxic = 1").select("text")
    toxic, n_toxic = _held_by(texts, least=LEAST_DOCUMENTS)
    if not toxic.any():
        return np.zeros(BUCKETS, np.float32)
    # Harmless documents are asked only for the buckets that matter.
    clean, n_clean = _held_by(labelled.where("toxic = 0").select("text"), toxic > 0)
    share = n_toxic / (n_toxic + n_clean)
    # A passage that many toxic documents quote says no more about its words than one document.
    contexts = _numbers_of_contexts(texts, _surely_toxic(toxic, clean, share) > 0)
    return _surely_toxic(np.minimum(toxic, contexts), clean, share)


def evidence(features: np.ndarray, toxicity: np.ndarray) -> np.ndarray:
    """The second and third highest toxicity among each word's features: chance may put one feature of
    a harmless word into a toxic bucket, but hardly two."""
    return np.sort(toxicity[features], axis=1)[:, [-2, -3]]


def _warm_up(moves: np.ndarray) -> int:
    """Words after which the state before them no longer matters (Birkhoff's contraction bound)."""
    rate = math.tanh(abs(moves[2] - moves[0] - moves[1]) / 4)
    return min(512, max(1, math.ceil(math.log(1e-9) / math.log(rate)))) if rate > 1e-9 else 1


def word_odds(emission: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word the odds of being toxic that the words before it and those after it give.

    ``emission`` has the log odds of each word on its own, ``first`` marks the first of each text.
    """
    n, ahead = len(emission), _warm_up(moves)
    into, out_of, stay = np.exp(moves)
    stretches = -(-n // STRETCH)
    width = STRETCH + 2 * ahead

    def side_by_side(values: np.ndarray, fill: float) -> np.ndarray:
        padded = np.full(stretches * STRETCH + 2 * ahead, fill, values.dtype)
        padded[ahead : ahead + n] = values
        return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, width)[::STRETCH].T)

    odds, starts = side_by_side(np.exp(emission), 1.0), side_by_side(first, True)
    before, after = np.ones((STRETCH, stretches)), np.ones((STRETCH, stretches))
    state = np.ones(stretches)
    for k in range(ahead + STRETCH):
        prior = np.where(starts[k], 1.0, state)
        if k >= ahead:
            before[k - ahead] = prior
        now = prior * odds[k]
        state = (into + stay * now) / (1 + out_of * now)
    state = np.ones(stretches)
    for k in range(width - 1, ahead - 1, -1):
        if k < ahead + STRETCH:
            after[k - ahead] = state
        now = state * odds[k]
        state = np.where(starts[k], 1.0, (out_of + stay * now) / (1 + into * now))
    return before.T.ravel()[:n], after.T.ravel()[:n]


def _emission(features: np.ndarray, field: Field) -> np.ndarray:
    return np.clip(evidence(features, field.toxicity) @ field.weights[:-1] + field.weights[-1], -30, 30)


def _first_words(words: Words) -> np.ndarray:
    first = np.zeros(len(words.starts) + 1, bool)
    first[words.of_text[:-1]] = True
    return first[:-1]


def fit_field(sample: pa.Table, toxicity: np.ndarray) -> Field:
    """Weights that make the labelled words of ``sample`` (text, toxic) most likely."""
    features, firsts, tags = [], [], []
    for batch in sample.to_batches():
        toxic = np.asarray(batch.column(1))
        for texts in chunks(batch.column(0)):
            words = find_words(texts, ALPHANUMERIC)
            own = evidence(word_features(texts, words), toxicity)
            documents = np.repeat(toxic[texts.first : texts.first + len(words.of_text) - 1], np.diff(words.of_text))
            features.append(np.column_stack([own, np.ones(len(own))]))
            firsts.append(_first_words(words))
            tags.append((own.max(axis=1) > 0) & (documents == 1) if len(own) else np.zeros(0, bool))
    weights, moves = np.array([5.0, 5.0, -5.0]), np.array([-1.0, 0.0, -1.0])
    if not tags or not np.concatenate(tags).any():
        return Field(toxicity, weights, moves)
    x, first, tag = np.concatenate(features), np.concatenate(firsts), np.concatenate(tags).astype(float)
    inner = ~first[1:]
    pairs = np.array([((1 - tag[:-1]) * tag[1:])[inner].sum(), (tag[:-1] * (1 - tag[1:]))[inner].sum(), (tag[:-1] * tag[1:])[inner].sum()])
    values = np.concatenate([weights, moves])
    slope, size = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, ROUNDS + 1):
        weights, moves = values[: len(weights)], values[len(weights) :]
        own = np.exp(np.clip(x @ weights, -30, 30))
        before, after = word_odds(np.log(own), first, moves)
        likely = 1 - 1 / (1 + own * before * after)
        left, right = (own * before)[:-1][inner], (own * after)[1:][inner]
        joint = np.stack([np.exp(moves[0]) * right, np.exp(moves[1]) * left, np.exp(moves[2]) * left * right])
        joint /= 1 + joint.sum(axis=0)
        # Observed minus expected, with a pull to 0 that keeps separable words from growing forever.
        ascent = np.concatenate([x.T @ (tag - likely), pairs - joint.sum(axis=1)]) / max(1.0, tag.sum()) - 0.002 * values
        slope, size = 0.9 * slope + 0.1 * ascent, 0.99 * size + 0.01 * ascent**2
        values = values + 0.2 * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Field(toxicity, values[: len(weights)], values[len(weights) :])


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a text's hash, its label and its bands, from rows that end with the text."""
    for batch in batches:
        for texts in chunks(batch.column(2)):
            words = find_words(texts, ALPHANUMERIC)
            rows = batch.slice(texts.first, len(texts.offsets) - 1)
            bands = np.tile(np.asarray(rows.column(0)).view(np.uint64), (BANDS, 1))  # stays so for short texts
            long = np.diff(words.of_text) >= WINDOW
            if long.any():
                windows = window_hashes(range_hashes(lowered(texts.data), words.starts, words.ends), WINDOW)
                text = np.repeat(np.arange(len(long)), np.diff(words.of_text))
                across = text[: len(windows)] != text[WINDOW - 1 :]
                for k in range(BANDS):
                    for half in (2 * k, 2 * k + 1):
                        values = mixed(windows * np.uint64(2 * half + 3))
                        values[across] = np.iinfo(np.uint64).max
                        lowest = np.minimum.reduceat(values, words.of_text[:-1][long])
                        bands[k, long] = lowest if half % 2 == 0 else mixed(bands[k, long] * np.uint64(3) + lowest)
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *(pa.array(b.view(np.int64)) for b in bands)], ["_hash", "toxic", *(f"band_{k}" for k in range(BANDS))])


def distinct_labelled(labelled: DataFrame) -> DataFrame:
    """One row (text, toxic) for each group of near copies with the same label, from rows of ``text`` and ``toxic``.

    Copies with different labels count as toxic.
    """
    names = [f"band_{k}" for k in range(BANDS)]
    hashed = labelled.select(F.xxhash64("text").alias("_hash"), "toxic", "text")
    left = hashed.mapInArrow(_with_bands, ", ".join(f"{c} bigint" for c in ("_hash", "toxic", *names))).groupBy("_hash", *names).agg(F.max("toxic").alias("toxic"))
    for k, name in enumerate(names):
        left = left.groupBy("toxic", name).agg(F.min(F.struct(*names[k + 1 :], "_hash")).alias("_one")).select("toxic", "_one.*")
    texts = labelled.select("text", F.xxhash64("text").alias("_hash")).join(F.broadcast(left), "_hash")
    return texts.dropDuplicates(["_hash"]).select("text", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Field:
    marks = labels.groupBy(key).agg(F.max("toxic").cast("long").alias("_toxic")).where("_toxic IN (0, 1)")
    # A bounded number of labels fits into every executor, so no text has to be shuffled.
    share = min(1.0, LABELS / max(1, marks.count()))
    used = marks.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    every = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(used), key).select(F.col(text).alias("text"), F.col("_toxic").alias("toxic"))
    labelled = stored(distinct_labelled(every), "labelled-texts")
    short = labelled.withColumn("text", some_piece(F.col("text"), SAMPLE_CHARS))
    sampled = [short.where(F.col("toxic") == label).orderBy(F.xxhash64("text"), "text").limit(SAMPLE) for label in (0, 1)]
    return fit_field(sampled[0].union(sampled[1]).toArrow(), bucket_toxicity(labelled))


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def with_toxicity(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic_spans`` (start, end) in characters, the end
    exclusive. Columns of these names are replaced."""
    docs = docs.drop("toxicity", "toxic_spans")
    schema = StructType([*docs.schema, StructField("toxicity", DoubleType()), StructField("toxic_spans", _SPANS)])
    model, at, names = docs.sparkSession.sparkContext.broadcast(field), docs.columns.index(text), schema.names
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(at)):
                words = find_words(texts, ALPHANUMERIC)
                n = len(words.of_text) - 1
                scores, spans = np.zeros(n), [[] for _ in range(n)]
                if len(words.starts) and model.value.toxicity.any():
                    own = _emission(word_features(texts, words), model.value)
                    first = _first_words(words)
                    before, after = word_odds(own, first, model.value.moves)
                    likely = 1 - 1 / (1 + np.exp(own) * before * after)
                    owner = np.repeat(np.arange(n), np.diff(words.of_text))
                    np.maximum.at(scores, owner, likely)
                    toxic = np.flatnonzero(likely >= 0.5)
                    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)]) if len(toxic) else None
                    for k in toxic.tolist():
                        mine, origin = spans[owner[k]], characters[texts.offsets[owner[k]]]
                        place = [int(characters[end] - origin) for end in (words.starts[k], words.ends[k])]
                        if mine and k and likely[k - 1] >= 0.5:
                            mine[-1]["end"] = place[1]
                        else:
                            mine.append({"start": place[0], "end": place[1]})
                rows = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.array(spans, spans_type)], names)

    return docs.mapInArrow(run, schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores by a field that never saw the labels of the third of documents marked ``held_out``."""
    held_out = in_fold(F.col("doc_id"), 3, 1)
    field = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = with_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), field)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
