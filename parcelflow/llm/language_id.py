"""The language of texts: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three characters per language, in hash buckets. It reads every
labelled text: each task adds up its own texts first, so only one small matrix per task is shuffled.
The matrix of log probabilities has a fixed number of buckets and goes to all executors; there
numpy looks up the n-grams of a batch and sums them per text and language.

NULL texts and texts without a letter get the language ``und`` and the score 0, as does every text
if no labelled text exists. Of equally likely languages the first in alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
#: Characters looked up together.
CHUNK = 1 << 20
#: Added to every count, so that an unseen n-gram rules no language out.
SMOOTHING = 0.5
#: Pieces of the bucket range that are summed on their own.
SLICES = 64
#: Groups of tasks whose counts are summed first.
GROUPS = 64
UNKNOWN = "und"


def _ngrams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of the n-grams that start at each character, for each length."""
    value = np.zeros(len(codes), np.uint32)
    for n in LENGTHS:
        value = value[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :]
        mixed = value * np.uint32(0x9E3779B1)
        yield (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKETS.bit_length() + 1)


class Pieces(NamedTuple):
    """Character codes of some texts, each after a space: the text's number, where its codes begin and end,
    and the end of those at which n-grams start. Only a long text comes in several pieces."""

    codes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stops: np.ndarray


def _pieces(texts: list[str | None]) -> Iterator[Pieces]:
    parts: list[str] = []
    owners: list[int] = []
    own: list[int] = []
    size = 0

    def packed() -> Pieces:
        ends = np.cumsum([*map(len, parts)])
        starts = np.concatenate([[0], ends[:-1]])
        return Pieces(np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32), np.array(owners), starts, ends, starts + own)

    for k, text in enumerate(texts):
        text = f" {text or ''}"
        for at in range(0, len(text), CHUNK):
            part = text[at : at + CHUNK + max(LENGTHS) - 1]
            if size + len(part) > CHUNK and parts:
                yield packed()
                parts, owners, own, size = [], [], [], 0
            parts.append(part)
            owners.append(k)
            own.append(min(CHUNK, len(text) - at))
            size += len(part)
    if parts:
        yield packed()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for codes, owners, starts, ends, stops in _pieces(batch.column(0).to_pylist()):
            for owner, start, end, stop in zip(owners, starts, ends, stops, strict=True):
                total = totals.setdefault(langs[owner], np.zeros(BUCKETS, np.int64))
                for grams in _ngrams(codes[start:end]):
                    total += np.bincount(grams[: stop - start], minlength=BUCKETS)
    width = BUCKETS // SLICES
    for lang, total in totals.items():
        rows = [total[k * width : (k + 1) * width] for k in range(SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * SLICES), pa.array(range(SLICES), pa.int32()), pa.array(rows, pa.list_(pa.int64()))], ["lang", "part", "counts"])


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and a matrix with a row of log probabilities for each bucket; the last row
    has the languages' shares."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.lower(text), lang)
    partial = rows.mapInArrow(_counts, "lang string, part int, counts array<bigint>")
    width = BUCKETS // SLICES
    nothing = F.array_repeat(F.lit(0).cast("long"), width)
    total = F.aggregate(F.collect_list("counts"), nothing, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("counts")
    # Each task gives one list; they are added up in two steps, so that no group gathers all of them.
    some = partial.groupBy("lang", "part", (F.spark_partition_id() % GROUPS).alias("group")).agg(total)
    summed = some.groupBy("lang", "part").agg(total)
    by_lang: dict[str, np.ndarray] = {}
    for name, part, counts in summed.toLocalIterator():
        by_lang.setdefault(name, np.zeros(BUCKETS))[part * width : (part + 1) * width] = counts
    langs = sorted(by_lang)
    if not langs:
        return [], np.zeros((BUCKETS + 1, 0), np.float32)
    counts = np.stack([by_lang[x] for x in langs], axis=1)
    shares = np.log(counts.sum(axis=0) / counts.sum())
    return langs, np.vstack([np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0)), shares]).astype(np.float32)


def with_language(docs: DataFrame, langs: list[str], weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score``, its probability."""
    kept = docs.drop(text, "lang_pred", "score")
    usable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept.columns, F.when(usable, F.lower(text)).alias(text))
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    model, names = docs.sparkSession.sparkContext.broadcast(weights), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            totals = np.tile(table[-1].astype(np.float64), (len(texts), 1))
            for codes, owners, starts, ends, stops in _pieces(texts) if langs else ():
                for n, grams in zip(LENGTHS, _ngrams(codes), strict=True):
                    odds = np.zeros((len(codes), len(langs)), np.float32)
                    odds[: len(grams)] = table[grams]
                    # N-grams that run into the next text count for none, nor do those that the next piece has.
                    for ahead in range(max(LENGTHS) - 1):
                        odds[np.minimum(stops + ahead, len(codes) - 1)[stops + ahead < ends]] = 0
                    for back in range(1, n):
                        odds[(ends - back)[ends - back >= starts]] = 0
                    np.add.at(totals, owners, np.add.reduceat(odds, starts, axis=0, dtype=np.float64))
            best = totals.argmax(axis=1) if langs else np.zeros(len(texts), int)
            scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1) if langs else np.zeros(len(texts))
            known = [bool(langs) and t is not None for t in texts]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1],
                pa.array([langs[b] if k else UNKNOWN for b, k in zip(best.tolist(), known, strict=True)], pa.string()),
                pa.array(np.where(known, scores, 0.0)),
            ], names)

    return rows.mapInArrow(run, schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False)).cast(BooleanType())


def language_report(docs: DataFrame) -> DataFrame:
    """Languages predicted by a model that never saw the fifth of documents marked ``held_out``."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    langs, weights = fit_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), langs, weights)
