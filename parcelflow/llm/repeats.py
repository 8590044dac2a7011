"""Long strings that texts share, found in suffix arrays, and texts without their later copies.

Texts are UTF-8 bytes. Every window of ``length`` bytes has a key: the smallest hash of the
``GRAM``-byte strings in it. Equal windows have equal keys, and neighbouring windows mostly share
one, so a text falls into a few contexts (runs of windows with one key) instead of a row for each
byte. Only contexts whose key occurs elsewhere are cut out of the texts and brought together.

There, an enhanced suffix array (sorted suffixes and their common prefixes) is scanned with a stack.
The scan gives the tree of common-prefix intervals: each stands for a string and all places where it
occurs. An interval whose members all follow the same byte is part of a longer repeat and is left
out; the others are the maximal repeats within their contexts.

A key with more than ``CROWDED`` contexts, as from a passage that a third of all texts hold, goes
another way: equal contexts, then equal windows, are reduced to their first place before they are
shuffled, so no task ever holds the texts of such a group.

Places are ordered by key of the document, then by place. NULL keys come first. Rows that are equal
in key and text are one document: they get the same result and aren't copies of each other; different
texts under one key are ordered by a hash. NULL and empty texts, and those shorter than ``length``,
hold no repeats. Long texts are read in pieces, so a batch of them needs no more memory than any
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.textarrays import CHUNK_BYTES, chunks, mixed, range_hashes

#: Bytes of a repeat at least.
LENGTH = 100
#: Bytes of the strings that keys are made of; a power of two.
GRAM = 32
#: Contexts of one key that a task compares at most.
CROWDED = 5_000
#: Bytes of contexts whose suffixes are sorted together, unless a key has more.
SORTED_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
#: A place is copy * 2^32 + start, ``copy`` being a hash of the text.
_PLACE = "doc bigint, place bigint"


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def gram_hashes(data: np.ndarray, width: int = GRAM) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes."""
    out, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < width:
        out = out[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + out[size:]
        size *= 2
    return mixed(out)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    least, size = values, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:])


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts as (first row, place of the first byte, bytes, bounds); a long text comes in several
    pieces that overlap by a window less one byte."""
    for texts in chunks(column):
        if len(texts.offsets) > 2:
            yield texts.first, 0, texts.data, texts.offsets
            continue
        for at in range(0, max(1, len(texts.data) - length + 1), CHUNK_BYTES):
            data = texts.data[at : at + CHUNK_BYTES + length - 1]
            yield texts.first, at, data, np.array([0, len(data)])


class Contexts(NamedTuple):
    """Contexts of some texts: the text's number, the place of the first byte in the text and among all
    bytes, the number of bytes, the key and a hash of the bytes."""

    text: np.ndarray
    start: np.ndarray
    at: np.ndarray
    size: np.ndarray
    key: np.ndarray
    content: np.ndarray


def find_contexts(data: np.ndarray, bounds: np.ndarray, length: int) -> Contexts | None:
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    held = np.flatnonzero(windows)
    if not len(held):
        return None
    grams = gram_hashes(data)
    keys = sliding_least(grams, length - GRAM + 1)
    # A context ends where its gram leaves the window, or where a lesser one comes in.
    begins = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=begins[1:-1])
    begins[1:-1] |= grams[: len(keys) - 1] == keys[:-1]
    # Windows that reach into the next text are parted from the others and left out.
    begins[bounds[held]] = begins[bounds[held] + windows[held]] = True
    at = np.flatnonzero(begins)
    size = np.diff(at) + length - 1
    text = np.searchsorted(bounds, at[:-1], "right") - 1
    start = at[:-1] - bounds[text]
    inside = np.flatnonzero(start < windows[text])
    text, start, at, size = text[inside], start[inside], at[inside], size[inside]
    # Grams side by side, and one at the end, cover the context.
    last = size - GRAM
    content = grams[at + last] + size.astype(np.uint64)
    for k in range(0, int(last.max()), GRAM):
        content += np.where(k < last, grams[at + np.minimum(k, last)] * np.uint64(2 * k + 3), np.uint64(0))
    # 48 bits tell contexts of one key apart and take less room in a shuffle.
    return Contexts(text, start, at, size, keys[at], mixed(content) >> np.uint64(16))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive bytes, made of grams side by side and one at the end."""
    grams, last = gram_hashes(data), length - GRAM
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for k in (*range(0, last, GRAM), last):
        hashes += grams[k : k + len(hashes)] * np.uint64(2 * k + 3)
    return mixed(hashes)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that end with a text, which is compressed before it is shuffled."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [pack.compress(text.as_buffer()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], batch.schema.names)


def _unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor()
    return pa.array([unpack.decompress(text.as_buffer()) for text in column], pa.large_binary())


def _keys(length: int):
    """From rows of doc, copy and text: a row for each context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, base, data, bounds in _pieces(batch.column(2), length):
                found = find_contexts(data, bounds, length)
                if found is not None:
                    rows = pa.array(first + found.text)
                    place = (np.asarray(batch.column(1).take(rows), np.int64) << 32) + found.start + base
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.key.view(np.int64)), pa.array(found.content.view(np.int64)), batch.column(0).take(rows), pa.array(place),
                    ], ["key", "content", "doc", "place"])

    return run


def _cut_out(length: int):
    """From rows of doc, copy, packed text and the wanted contexts (4 * start, plus 2 if contexts of the key
    differ, plus 1 if it is crowded): those contexts, with their bytes if they differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, low in ((whole, low) for whole in batches for low in range(0, whole.num_rows, 1024)):
            batch = whole.slice(low, 1024)
            for first, base, data, bounds in _pieces(_unpacked(batch.column(2)), length):
                found = find_contexts(data, bounds, length)
                if found is None:
                    continue
                lists = batch.column(3).slice(first, len(bounds) - 1)
                marks = np.asarray(lists.flatten())
                wanted = (np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths())) << 32) + (marks >> 2)
                order = np.argsort(wanted)
                mine = (found.text << 32) + found.start + base
                which = order[np.minimum(np.searchsorted(wanted, mine, sorter=order), len(order) - 1)]
                some = np.flatnonzero(wanted[which] == mine)
                which, size = which[some], found.size[some]
                bytes_ = np.where(marks[which] & 2, size, 0)
                place = _spread(bytes_) + np.repeat(found.at[some], bytes_)
                ends = np.concatenate([[0], np.cumsum(bytes_)]).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(data[place])])
                rows = pa.array(first + found.text[some])
                place = (np.asarray(batch.column(1).take(rows), np.int64) << 32) + found.start[some] + base
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.key[some].view(np.int64)), batch.column(0).take(rows), pa.array(place), pa.array(size.astype(np.int32)), cut, pa.array(marks[which] & 1 > 0),
                ], ["key", "doc", "place", "size", "context", "crowded"])

    return run


def suffix_array(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the suffixes of at least ``length`` bytes of some strings in sorted order, the
    common prefix of each with the one before it, and the string that each belongs to.

    Most suffixes that share their first ``length`` bytes with no other are left out."""
    windows = np.diff(bounds) - length + 1
    string = np.repeat(np.arange(len(windows)), windows)
    at = _spread(windows) + bounds[string]
    slots = (window_hashes(data, length)[at] >> np.uint64(42)).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slots)[slots] > 1)
    at, string = at[shared], string[shared]
    longest = int(np.diff(bounds).max())
    # Zeros after each string, and bytes from 1 on, put a suffix that ends before those that go on.
    gap = longest - length
    spaced = np.zeros(len(data) + gap * len(windows), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(gap * np.arange(len(windows)), np.diff(bounds))] = data + np.uint8(1)
    suffixes = np.lib.stride_tricks.sliding_window_view(spaced, longest)[at + gap * string]
    order = np.argsort(suffixes.view(f"S{longest}").ravel(), kind="stable")
    at, string = at[order], string[order]
    common = np.zeros(len(at), np.int64)
    for low in range(1, len(at), 1 << 16):  # in blocks, to save memory
        part = suffixes[order[low - 1 : low + (1 << 16)]]
        differs = part[1:] != part[:-1]
        common[low : low + len(differs)] = np.where(differs.any(axis=1), differs.argmax(axis=1), longest)
    left = bounds[string + 1] - at
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    return at, common, string


def common_prefix_intervals(common: np.ndarray, least: int) -> np.ndarray:
    """Rows (first, last + 1, size of the common prefix) of the intervals of a suffix array with
    common prefixes of at least ``least`` bytes, inner ones before those around them."""
    out, stack = [], []
    places = np.flatnonzero(common >= least)
    end = -1
    for k, size in zip(places.tolist(), common[places].tolist(), strict=True):
        if k != end:
            out += [(first, end, prefix) for first, prefix in reversed(stack)]
            stack = []
        low = k - 1
        while stack and stack[-1][1] > size:
            low, prefix = stack.pop()
            out.append((low, k, prefix))
        if not stack or stack[-1][1] < size:
            stack.append((low, size))
        end = k + 1
    out += [(first, end, prefix) for first, prefix in reversed(stack)]
    return np.array(out, np.int64).reshape(-1, 3)


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings that occur twice or more in some strings and can't be extended to the left: for each
    occurrence the repeat's number, the string, the place in ``data`` and the size."""
    at, common, string = suffix_array(data, bounds, length)
    low, high, size = common_prefix_intervals(common, length).T
    # What lies before a string is unknown, so its first suffix counts as different from all others.
    begins = at == bounds[string]
    before = data[at - 1]
    differs = np.cumsum(np.concatenate([[False], (before[1:] != before[:-1]) | begins[1:] | begins[:-1]]))
    diverse = differs[high - 1] > differs[low]
    low, high, size = low[diverse], high[diverse], size[diverse]
    repeat = np.repeat(np.arange(len(low)), high - low)
    member = _spread(high - low) + low[repeat]
    return repeat, string[member], at[member], size[repeat]


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """All occurrences of the repeats among the contexts of some keys."""
    rows = rows.combine_chunks()
    doc, place = np.asarray(rows["doc"]), np.asarray(rows["place"])
    order = np.lexsort((place, doc))
    distinct = np.ones(len(order), bool)  # repeated rows are one document
    distinct[1:] = (doc[order][1:] != doc[order][:-1]) | (place[order][1:] != place[order][:-1])
    rows = rows.take(pa.array(order[distinct])).combine_chunks()
    doc, place, key = (np.asarray(rows[c]) for c in ("doc", "place", "key"))
    column = rows["context"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    sizes = np.asarray(rows["size"]).astype(np.int64)

    # Equal contexts are whole repeats; the first of each goes on. Without bytes, all of a key are equal.
    own = mixed(key.view(np.uint64))
    held = np.flatnonzero(np.diff(bounds))
    own[held] ^= range_hashes(data, bounds[held], bounds[held + 1])
    _, first, which, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    equal = np.flatnonzero(times[which] > 1)
    found = [(own[equal].view(np.int64), equal, place[equal], sizes[equal], first[which[equal]] != equal)]

    keys, of_key, of_each = np.unique(key[first], return_inverse=True, return_counts=True)
    left = first[of_each[of_key] > 1]
    left = left[np.argsort(key[left], kind="stable")]
    ends = np.flatnonzero(np.append(key[left][1:] != key[left][:-1], True)) + 1 if len(left) else left
    filled = np.cumsum(sizes[left])
    low = 0
    while low < len(left):
        limit = np.searchsorted(filled, (filled[low - 1] if low else 0) + SORTED_BYTES)
        high = int(ends[min(np.searchsorted(ends, max(limit, low + 1)), len(ends) - 1)])
        some = np.sort(left[low:high])
        at = _spread(sizes[some]) + np.repeat(bounds[some], sizes[some])
        inner = np.concatenate([[0], np.cumsum(sizes[some])])
        repeat, string, begin, size = maximal_repeats(data[at], inner, length)
        if len(repeat):
            context, begin = some[string], begin - inner[string]
            # Contexts are in the order of documents, so the least (context, begin) is the first one.
            rank = context * (1 << 20) + begin
            begins = np.flatnonzero(np.append(True, repeat[1:] != repeat[:-1]))
            least = np.minimum.reduceat(rank, begins)[repeat]
            names = mixed((own[context[begins]] + begin[begins].astype(np.uint64)) ^ size[begins].astype(np.uint64))[repeat]
            found.append((names.view(np.int64), context, place[context] + begin, size, rank != least))
        low = high
    repeat, context, place, size, later = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([*map(pa.array, (repeat, doc[context], place, size.astype(np.int32), later))], ["repeat", "doc", "place", "size", "later"])


def _by_key(length: int):
    """Compares contexts that come sorted by key, some keys at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            key = np.asarray(batch.column(0))
            if size > SORTED_BYTES and len(key):
                last = int(np.searchsorted(key, key[-1]))
                if last or waiting[-1].column(0)[-1].as_py() != key[-1]:
                    yield _compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]), length)
                    waiting, size, batch = [], 0, batch.slice(last)
            if batch.num_rows:
                waiting.append(batch)
                size += batch.nbytes
        if waiting:
            yield _compare(pa.Table.from_batches(waiting), length)

    return run


def _windows(length: int):
    """From rows of doc, place and context: a row for each window, with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contexts in chunks(batch.column(2)):
                windows = np.diff(contexts.offsets) - length + 1
                of_each, start = np.repeat(np.arange(len(windows)), windows), _spread(windows)
                hashes = window_hashes(contexts.data, length)[start + contexts.offsets[of_each]]
                rows = pa.array(contexts.first + of_each)
                place = np.asarray(batch.column(1).take(rows)) + start
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(0).take(rows), pa.array(place)], ["repeat", "doc", "place"])

    return run


def _reduced(places: DataFrame) -> DataFrame:
    """All places of each ``repeat`` that has several; tasks first reduce their own to the first.

    The firsts meet their own places only, so the places of a string are never brought together."""
    place = F.struct("doc", "place", "size")
    firsts = places.groupBy("repeat").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    marks = firsts.select("repeat", "_first.*", F.lit(False).alias("later"), (F.col("_first") == F.col("_last")).alias("alone"))
    both = places.select("repeat", "doc", "place", "size", F.lit(True).alias("later"), F.lit(False).alias("alone")).unionByName(marks)
    marked = both.groupBy("repeat", "doc", "place", "size").agg(F.min("later").alias("later"), F.max("alone").alias("alone"))
    return marked.where("NOT alone").drop("alone")


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(text).alias("copy"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )


def _packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    # Without NOT NULL, joins would filter the rows in different ways and shuffle them once each.
    return _identified(docs, key, text).mapInArrow(_packed, "doc bigint NOT NULL, copy int NOT NULL, text binary")


def repeat_occurrences(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """All occurrences of the strings that occur twice or more: ``repeat`` names the string; ``doc``,
    ``copy`` (a hash of the text), ``start`` and ``end`` the place; ``later`` is false for the first.

    Long repeats come in parts that overlap; together they cover each window that occurs elsewhere.
    """
    return _occurrences(_identified(docs, key, text), _packed_texts(docs, key, text), length, crowded)


def _occurrences(plain: DataFrame, texts: DataFrame, length: int, crowded: int) -> DataFrame:
    """``repeat_occurrences`` of texts that come both plain and packed."""
    if length < 2 * GRAM:
        raise ValueError(f"repeats must have {2 * GRAM} bytes at least")
    every = plain.mapInArrow(_keys(length), f"key bigint, content bigint, {_PLACE}")
    # A window counts the contexts of a key, so they are found and shuffled once. It holds their places, on disk
    # if they are many, and no text.
    same = Window.partitionBy("key")
    counted = every.withColumns({"n": F.count("*").over(same), "differ": F.min("content").over(same) < F.max("content").over(same)})
    places = counted.where("n > 1")
    start = F.col("place").bitwiseAND(0xFFFFFFFF)
    mark = start * 4 + F.col("differ").cast("int") * 2 + (F.col("n") > crowded).cast("int")
    wanted = places.groupBy("doc", F.shiftright("place", 32).cast("int").alias("copy")).agg(F.collect_set(mark).alias("wanted"))
    rows = texts.join(wanted, ["doc", "copy"]).select("doc", "copy", "text", "wanted")
    columns = f"key bigint, {_PLACE}, size int, context binary, crowded boolean"

    few = rows.mapInArrow(_cut_out(length), columns).where("NOT crowded").drop("crowded").repartition("key").sortWithinPartitions("key")
    compared = few.mapInArrow(_by_key(length), f"repeat bigint, {_PLACE}, size int, later boolean")

    many = rows.where(F.exists("wanted", lambda w: w % 2 == 1)).mapInArrow(_cut_out(length), columns).where("crowded").withColumn("repeat", F.xxhash64("key", "context"))
    whole = _reduced(many.select("repeat", "doc", "place", "size"))
    one_each = many.where(F.octet_length("context") > 0).groupBy("repeat").agg(F.min(F.struct("doc", "place", "context")).alias("one")).select("one.*")
    windows = _reduced(one_each.mapInArrow(_windows(length), f"repeat bigint, {_PLACE}").withColumn("size", F.lit(length)))
    return compared.unionByName(whole).unionByName(windows).select(
        "repeat", "doc", F.shiftright("place", 32).cast("int").alias("copy"), start.cast("int").alias("start"), (start + F.col("size")).cast("int").alias("end"), "later",
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows that start with a packed text and spans (start * 2^32 + end): the text left, removed bytes
    and removed runs."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column(0), batch.column(1), strict=True):
            data = unpack.decompress(text.as_buffer())
            parts, end, n = [], 0, 0
            if spans.is_valid:
                sorted_ = np.sort(np.asarray(spans.values))
                start, reach = sorted_ >> 32, np.maximum.accumulate(sorted_ & 0xFFFFFFFF)
                first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                for low, high in zip(start[first].tolist(), reach[np.append(first[1:], len(start)) - 1].tolist(), strict=True):
                    parts.append(data[end:low])
                    end, n = high, n + 1
            parts.append(data[end:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], [*batch.schema.names[2:], "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Per document its ``key``, ``kept`` (its bytes without those that lie in a string of ``length``
    bytes that also starts earlier), ``n_removed`` bytes and ``n_spans``, the runs of removed bytes.

    What is removed depends on ``docs`` alone, not on what else is removed. A cut may fall inside a
    character, so ``kept`` is binary.
    """
    texts = _packed_texts(docs, key, text)  # shuffled once for both joins
    later = _occurrences(_identified(docs, key, text), texts, length, crowded).where("later")
    spans = later.groupBy("doc", "copy").agg(F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("spans"))
    rows = texts.join(spans, ["doc", "copy"], "left").select("text", "spans", "doc")
    out = rows.mapInArrow(_without, "doc bigint, kept binary, n_removed bigint, n_spans bigint")
    return out.select(F.nullif("doc", F.lit(-(1 << 63))).alias(key), "kept", "n_removed", "n_spans")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, removed bytes and runs, and a digest of what is left."""
    return without_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
    )
