"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents whose value of one measure lies above a cutoff. All cutoffs move
together along one path from mild to strict, each in proportion to its rule's scale, so a document
has one severity: its largest value in units of these scales. How far a stratum (by default a
language) goes comes from the labels: of the documents labelled good, all rules together may reject
at most ``LIMIT``, and an exact binomial test has to show this. The test goes from the mildest
cutoffs on and stops at the first that fail, which needs no further correction; only the level
``ERROR`` is divided among the strata. With four strata, 217 good documents suffice. A stratum with
too few proves nothing, so there the rules reject nothing.

Two fixed rules come before: a document needs 20 words, and at most 30% of its words may lie in
repeated windows of eight words. NULL and empty texts have no words and fail. A NULL stratum is a
stratum of its own. Labels are matched by id; a document whose labels disagree counts as not good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.stored import stored
from parcelflow.llm.textarrays import SPACED, Texts, Words, chunks, find_words, mixed, range_hashes, window_hashes

#: Share of good documents that all rules together may reject in a stratum.
LIMIT = 0.02
#: Probability that any stratum breaks its limit.
ERROR = 0.05
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
#: Cutoffs on severity are multiples of this step.
STEP = 0.01
#: Higher severities count as this one, which shares of a whole never exceed.
MOST_SEVERE = 25

_BYTES = np.arange(256)
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122))
_MARK = np.isin(_BYTES, list(b"!?"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_marks")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in an order that puts equal hashes of a text together, and whether each equals
    the one before it."""
    keys = mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _repeated_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text the lines with a word, and those of them that equal an earlier one."""
    n = len(texts.offsets) - 1
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[np.maximum(ends, 1) - 1] == 10) if len(texts.data) else ends
    wordy = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[wordy], ends[wordy]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    order, same = _repeats(range_hashes(texts.data, starts, ends), text)
    return np.bincount(text, minlength=n), np.bincount(text[order[same]], minlength=n)


def _words_in_repeats(texts: Texts, words: Words) -> np.ndarray:
    """Per text the words inside windows that occur at least twice in it."""
    hashes = window_hashes(range_hashes(texts.data, words.starts, words.ends), WINDOW)
    text = np.repeat(np.arange(len(words.of_text) - 1), np.diff(words.of_text))
    own = np.flatnonzero(text[: len(hashes)] == text[WINDOW - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    order, same = _repeats(hashes[own], text[own])
    same[:-1] |= same[1:]  # the first of equal windows counts too
    change = np.zeros(len(words.starts) + 1, np.int64)
    found = own[order[same]]
    np.add.at(change, found, 1)
    np.add.at(change, found + WINDOW, -1)
    return _per_text(np.cumsum(change[:-1]) > 0, words.of_text)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column(batch.num_columns - 1)):
            words = find_words(texts)
            lines, repeated = _repeated_lines(texts, words)
            characters, symbols, capitals, letters, marks = (
                _per_text(table[texts.data], texts.offsets) for table in (SPACED & _FIRST_BYTE, _SYMBOL, _CAPITAL, _LETTER, _MARK)
            )
            values = (np.diff(words.of_text), characters, symbols, repeated, _words_in_repeats(texts, words), lines, capitals, letters, marks)
            rows = batch.slice(texts.first, len(lines))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *(pa.array(v.astype(np.int64)) for v in values)], [*rows.schema.names[:-1], *COUNTS])


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``COUNTS`` in place of ``text``; columns of these names are
    replaced."""
    kept = [c for c in docs.columns if c not in (*COUNTS, text)]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} bigint" for c in COUNTS)])
    return docs.select(*kept, F.col(text)).mapInArrow(_counted, schema)


#: Each rule's measure is the share of the first count in the second, from 0 for harmless texts. The
#: third value is its scale: a share that is about equally suspicious for all rules.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.04),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "capitals": ("n_capitals", "n_letters", 0.5),
    "marks": ("n_marks", "n_words", 0.3),
}


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value = d
    for m in range(1, 10_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + step * d), 1 + step / c
            value *= d * c
        if abs(d * c - 1) < 1e-12:
            break
    return front * value


def at_most(rejected: int, good: int, limit: float, level: float) -> bool:
    """Whether seeing ``rejected`` of ``good`` shows at ``level`` that the true share of rejected
    ones is below ``limit`` (the exact upper bound lies below it)."""
    return rejected < good and _incomplete_beta(good - rejected, rejected + 1, 1 - limit) <= level


def proven_cutoffs(counts: dict[str | None, dict[int, int]], limit: float = LIMIT, error: float = ERROR) -> dict[str | None, int]:
    """Per stratum the lowest proven cutoff on severity, in steps.

    ``counts`` has the number of good documents by severity, in steps, for each stratum.
    """
    out = {}
    for stratum, by_step in counts.items():
        good, above = sum(by_step.values()), 0
        for step in sorted(by_step, reverse=True):
            if not at_most(above, good, limit, error / len(counts)):
                break
            out[stratum] = step
            above += by_step[step]
    return out


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document ``doc_id``, ``COUNTS``, ``base_failed`` and ``kept``."""
    severity = F.greatest(*(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) / scale for part, whole, scale in RULES.values()))
    step = F.ceil(F.least(severity, F.lit(float(MOST_SEVERE))) / STEP).cast("int")
    counted = stored(text_counts(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")).withColumn("step", step), "text-counts")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    seen = counted.where(~base_failed).join(good, "doc_id", "left_semi").groupBy("stratum", "step").count()
    counts: dict[str | None, dict[int, int]] = {}
    for stratum_name, at, n in seen.toLocalIterator():  # at most MOST_SEVERE / STEP rows for each stratum
        counts.setdefault(stratum_name, {})[at] = n
    cutoffs = docs.sparkSession.createDataFrame(list(proven_cutoffs(counts).items()), "_stratum string, cutoff int")
    broken = F.coalesce(F.col("step") > F.col("cutoff"), F.lit(False))
    return counted.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("_stratum")), "left").select(
        "doc_id", *COUNTS, base_failed.alias("base_failed"), (~base_failed & ~broken).alias("kept"),
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return judged(docs, labels).select("doc_id", *COUNTS[:5], "base_failed", "kept")
