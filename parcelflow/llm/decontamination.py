"""Benchmark passages in documents: a prefix-filtered join of word windows.

An item is cut into windows of ``width`` consecutive words; an item with fewer words is one
window. Words are ordered by how rarely the benchmark uses them, and the rarest word of a window
is its prefix: a document can only hold the window where it holds that word. There the window
must fit between the document's first and last word, and then all its words are compared.

A benchmark is sent to the executors in blocks of bounded size, one pass over the documents for
each. NULL and empty texts of documents have no words; those of items have no windows. Items with
the same id count as one item, and a NULL id is the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from parcelflow.llm.stored import stored
from parcelflow.llm.textarrays import ALPHANUMERIC, chunks, find_words, lowered, range_hashes

WIDTH = 10
#: Bytes of benchmark text that are matched in one pass.
BLOCK_BYTES = 16 << 20

_HIT = StructType([StructField("item", StringType()), StructField("start", LongType()), StructField("end", LongType())])
_ARROW_HIT = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Windows(NamedTuple):
    """Windows sorted by their rarest word, ``anchor``, which stands ``offset`` words after the
    window's first. ``words`` has a row for each window, padded with zeros; ``item`` is a position
    in ``items``."""

    anchor: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    words: np.ndarray
    item: np.ndarray
    items: list[str]


def item_windows(ids: pa.Array, texts: pa.Array, width: int) -> Windows:
    per_item = []
    for chunk in chunks(texts):
        words = find_words(chunk, ALPHANUMERIC)
        hashes = range_hashes(lowered(chunk.data), words.starts, words.ends)
        per_item += np.split(hashes, words.of_text[1:-1])
    items = sorted({i or "" for i in ids.to_pylist()})
    places = {item: k for k, item in enumerate(items)}
    own = [places[i or ""] for i in ids.to_pylist()]
    used, uses = np.unique(np.concatenate([*per_item, np.zeros(0, np.uint64)]), return_counts=True)
    rows, lengths, item = [np.zeros((0, width), np.uint64)], [], []
    for place, hashes in zip(own, per_item, strict=True):
        n = min(width, len(hashes))
        if n:
            windows = np.lib.stride_tricks.sliding_window_view(hashes, n)
            rows.append(np.pad(windows, ((0, 0), (0, width - n))))
            lengths += [n] * len(windows)
            item += [place] * len(windows)
    words, length = np.concatenate(rows), np.array(lengths, np.int64)
    rarity = np.full(words.shape, np.iinfo(np.int64).max)
    real = np.arange(width) < length[:, None]
    rarity[real] = uses[np.searchsorted(used, words[real])]
    offset = rarity.argmin(axis=1) if len(words) else length
    anchor = words[np.arange(len(words)), offset]
    order = np.argsort(anchor, kind="stable")
    return Windows(anchor[order], offset[order], length[order], words[order], np.array(item, np.int64)[order], items)


def _occurrences(hashes: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Text, item, first word and end of every stretch of words that windows of one item cover."""
    low = np.searchsorted(windows.anchor, hashes, "left")
    found = np.flatnonzero(windows.anchor[np.minimum(low, len(windows.anchor) - 1)] == hashes)
    low = low[found]
    count = np.searchsorted(windows.anchor, hashes[found], "right") - low
    at = np.repeat(found, count)
    window = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    text = np.searchsorted(bounds, at, "right") - 1
    start, length = at - windows.offset[window], windows.length[window]
    fits = (start >= bounds[text]) & (start + length <= bounds[text + 1])
    window, text, start, length = window[fits], text[fits], start[fits], length[fits]
    for k in range(windows.words.shape[1]):  # most candidates differ in the first words
        same = (k >= length) | (hashes[np.minimum(start + k, len(hashes) - 1)] == windows.words[window, k])
        window, text, start, length = window[same], text[same], start[same], length[same]
    item = windows.item[window]
    order = np.lexsort((start, item, text))
    text, item, start, end = text[order], item[order], start[order], (start + length)[order]
    first = np.ones(len(start), bool)
    first[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(first[1:], True)[: len(first)]
    return text[first], item[first], start[first], end[last]


def _matcher(windows: Windows, text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(text_at)):
                words = find_words(texts, ALPHANUMERIC)
                bounds = words.of_text
                hits: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
                if len(windows.anchor) and len(words.starts):
                    hashes = range_hashes(lowered(texts.data), words.starts, words.ends)
                    for text, item, start, end in zip(*(x.tolist() for x in _occurrences(hashes, bounds, windows)), strict=True):
                        first = int(bounds[text])
                        hits[text].append({"item": windows.items[item], "start": start - first, "end": end - first})
                rows = batch.slice(texts.first, len(hits))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.diff(bounds)), pa.array(hits, _ARROW_HIT)], names)

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``: the stretches of words (item, start, end) that
    windows of an item cover. Columns of these names are replaced."""
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.drop("n_words", "hits")
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("_hits", ArrayType(_HIT))])
    out = docs.withColumn("hits", F.array().cast(ArrayType(_HIT)))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        ids, texts = (block[c].combine_chunks() if len(block) else pa.array([], pa.string()) for c in ("id", "text"))
        windows = item_windows(ids, texts, width)
        if not k:
            out = docs.mapInArrow(_matcher(windows, docs.columns.index(text), schema.names), schema).withColumnRenamed("_hits", "hits")
        else:
            out = stored(out, "benchmark-hits").drop("n_words")
            more = StructType([*out.schema, *schema[-2:]])
            out = out.mapInArrow(_matcher(windows, out.columns.index(text), more.names), more).withColumn("hits", F.concat("hits", "_hits")).drop("_hits")
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, those inside benchmark windows, and the items these come from."""
    found = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))

    def cover(state, hit):
        return F.struct((state["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], state["to"]))).alias("n"), F.greatest(state["to"], hit["end"]).alias("to"))

    by_start = F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return found.select("doc_id", "n_words", F.aggregate(by_start, nothing, cover, lambda s: s["n"]).alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with the columns they had."""
    return benchmark_hits(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), benchmark, "_text").where(F.size("hits") == 0).select("_row.*")
