"""A quality score for texts, learnt without labels from heuristics that overlap.

Each labeller looks at one count and calls a text good, calls it bad or stays silent. How reliable
the labellers are comes from their agreement alone: expectation-maximisation estimates for each how
often it says what about good and about bad texts, from the number of documents with each pattern
of votes. All documents count, yet there are only a few thousand patterns. The resulting
probabilities label a bounded sample of distinct texts, on which a linear scorer over hashed word shapes is trained;
the scorer also judges texts on which the labellers are silent.

NULL texts and texts without words score 0. Without any words in a table nothing can be learnt, and
all of it scores 0. Columns named ``quality`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from parcelflow.llm.quality_rules import text_counts
from parcelflow.llm.stored import some_piece
from parcelflow.llm.textarrays import Texts, chunks, find_words, range_hashes

#: A labeller per row: a share of two counts, good up to the first bound and bad beyond the second.
LABELLERS = (
    ("n_symbols", "word_chars", 0.005, 0.04),
    ("n_repeat_words", "n_words", 0.1, 0.3),
    ("n_capitals", "n_letters", 0.2, 0.5),
    ("n_marks", "n_words", 0.05, 0.3),
    ("n_dup_lines", "n_lines", 0.2, 0.5),
    ("word_chars", "n_words", 12.0, 20.0),
)
GOOD, BAD, SILENT = 0, 1, 2
#: Share of good texts that a labeller calls bad at most. Kinds of bad texts hardly overlap, so without
#: this bound the commonest kind would look like good texts that one labeller gets wrong.
MOST_FALSE = 0.001
#: Rounds of expectation-maximisation and of gradient steps.
ROUNDS = 100
STEPS = 300
BUCKETS = 1 << 11
#: Factor of the shares of words, which are small numbers for most buckets.
SCALE = 20.0
#: Distinct texts that the scorer is trained on; of longer ones a piece of SAMPLE_CHARS characters.
SAMPLE = 4_000
SAMPLE_CHARS = 20_000

#: Letters, capitals and digits each count as one; every other sign counts as itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def votes() -> Column:
    """The labellers' votes as a string of digits; needs the counts of ``text_counts``."""
    def vote(part: str, whole: str, good: float, bad: float) -> Column:
        share = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
        return F.when(share <= good, str(GOOD)).when(share > bad, str(BAD)).otherwise(str(SILENT))

    return F.concat(*(vote(*labeller) for labeller in LABELLERS))


def vote_probabilities(counts: dict[str, int]) -> dict[str, float]:
    """The probability of each pattern of votes to belong to a good text."""
    if not counts:
        return {}
    patterns = list(counts)
    said = np.array([[int(c) for c in p] for p in patterns])
    weight = np.array([counts[p] for p in patterns], float)
    one_hot = np.eye(3)[said]
    good = np.where((said == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(ROUNDS):
        belief = np.stack([good, 1 - good])
        mass = (belief * weight).sum(axis=1)
        share = (mass + 1) / (mass.sum() + 2)
        habits = (np.einsum("cp,plv->clv", belief * weight, one_hot) + 0.1) / (mass[:, None, None] + 0.3)
        habits[0, :, BAD] = np.minimum(habits[0, :, BAD], MOST_FALSE)
        likely = np.log(share)[:, None] + np.einsum("plv,clv->cp", one_hot, np.log(habits))
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -50, 50)))
    return dict(zip(patterns, good.tolist(), strict=True))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the bucket of its shape, and whether it equals the word before it, which has a
    bucket of its own; and the range of words of each text."""
    words = find_words(texts)
    own = range_hashes(texts.data, words.starts, words.ends)
    shapes = range_hashes(_SHAPE[texts.data], words.starts, words.ends)
    repeats = np.zeros(len(own), bool)
    repeats[1:] = own[1:] == own[:-1]
    return (shapes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1, repeats, words.of_text


def train_scorer(sample: pa.Table) -> np.ndarray:
    """Weights of the buckets and a bias, from a table of ``text`` and ``good``."""
    rows, good = [], []
    for batch in sample.to_batches():
        for texts in chunks(batch.column(0)):
            buckets, repeats, bounds = _features(texts)
            for k, (a, b) in enumerate(pairwise(bounds.tolist())):
                if b > a:
                    row = np.bincount(buckets[a:b], minlength=BUCKETS + 1).astype(np.float32)
                    row[0] = repeats[a:b].sum()
                    row *= SCALE / (b - a)
                    row[-1] = 1
                    rows.append(row)
                    good.append(batch.column(1)[texts.first + k].as_py())
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    x, y = np.stack(rows), np.array(good)
    size = np.full(len(weights), 1e-8)
    for _ in range(STEPS):
        slope = x.T @ (y - 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))) / len(y) - 1e-5 * weights
        size += slope**2
        weights = weights + 0.5 * slope / np.sqrt(size)
    return weights


def with_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1."""
    docs = docs.drop("quality")
    schema = StructType([*docs.schema, StructField("quality", DoubleType())])
    model, at, names = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index(text), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(at)):
                buckets, repeats, bounds = _features(texts)
                total = np.concatenate([[0.0], np.cumsum(model.value[buckets] + repeats * model.value[0])])
                n = np.diff(bounds)
                mean = np.diff(total[bounds]) * SCALE / np.maximum(n, 1) + model.value[-1]
                scores = np.where((n > 0) & model.value.any(), 1 / (1 + np.exp(-np.clip(mean, -50, 50))), 0.0)
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.first, len(n)).columns, pa.array(scores)], names)

    return docs.mapInArrow(run, schema)


def learn_quality(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The scorer's weights, learnt from ``docs`` alone."""
    texts = docs.select(F.col(text).alias("text"))
    patterns = text_counts(texts).where("n_words > 0").groupBy(votes().alias("votes")).count()
    good = vote_probabilities({row["votes"]: row["count"] for row in patterns.toLocalIterator()})
    # Hashes are made distinct first, so that copies take one place and only chosen texts are shuffled.
    hashed = texts.select(some_piece(F.col("text"), SAMPLE_CHARS).alias("text")).withColumn("_hash", F.xxhash64("text"))
    chosen = hashed.select("_hash").distinct().orderBy("_hash").limit(SAMPLE)
    some = hashed.join(F.broadcast(chosen), "_hash").dropDuplicates(["_hash"])
    sample = text_counts(some.select(F.col("text").alias("body"), "text")).where("n_words > 0").select("body", votes().alias("votes")).toArrow()
    labels = pa.array([good.get(v, 0.5) for v in sample["votes"].to_pylist()], pa.float64())
    return train_scorer(pa.table({"text": sample["body"], "good": labels}))


def classifier_report(docs: DataFrame) -> DataFrame:
    """Per document its ``quality`` score and whether to keep it."""
    rows = with_quality(docs.select("doc_id", "text"), learn_quality(docs))
    return rows.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))
