"""Token files for training: one wavelet matrix for each shard of a corpus.

Documents are encoded, ended by ``END`` and stored in ascending order of their keys. A shard is a
row of a Parquet file. It holds the tokens as bit planes, from the highest bit to the lowest, each
ordered by the bits above it, together with counts of ones. One compressed file so answers which
token stands at a place, how often a token occurs before it, and where a token occurs, without
being unpacked first.

Spark writes the files, so a lost executor's shards are written again and no half-written file is
ever read. A shard holds about ``SHARD_TOKENS`` tokens and at least one whole document. NULL and
empty texts have only the end token. NULL keys come first, and rows with equal keys are ordered by
text.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm.stored import stored
from parcelflow.llm.textarrays import Texts, chunks
from parcelflow.llm.word_tokens import WordTokens

END = 2
SHARD_TOKENS = 1 << 21
#: Bits of a plane between two stored counts of ones.
BLOCK = 512

SHARDS = "part int, shard int, keys array<bigint>, lengths array<bigint>, size bigint, zeros array<bigint>, planes binary, ones binary"


class WaveletMatrix:
    """Tokens as bit planes. ``zeros`` has each plane's number of zeros, ``ones`` the ones before
    each block of each plane."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.size, self.zeros = size, zeros
        self.planes = planes.reshape(len(zeros), -1)
        self.ones = ones.reshape(len(zeros), -1)

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        n = len(tokens)
        depth = max(1, int(tokens.max(initial=0)).bit_length())
        width = -(-n // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((depth, width), np.uint8), np.zeros(depth, np.int64)
        current = tokens.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth):
            bits = (current & (1 << (depth - 1 - level))).astype(bool)
            planes[level, : -(-n // 8)] = np.packbits(bits, bitorder="little")
            low = np.compress(~bits, current)
            zeros[level] = len(low)
            current = np.concatenate([low, np.compress(bits, current)])
        blocks = np.bitwise_count(planes).reshape(depth, -1, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        return cls(n, zeros, planes, (np.cumsum(blocks, axis=1) - blocks).astype(np.uint32))

    def _ones_before(self, level: int, place: int) -> int:
        if place >= self.size:
            return self.size - int(self.zeros[level])
        block, rest = divmod(place, BLOCK)
        start = block * BLOCK // 8
        whole = self.planes[level, start : start + rest // 8]
        part = int(self.planes[level, start + rest // 8]) & ((1 << rest % 8) - 1)
        return int(self.ones[level, block]) + int(np.bitwise_count(whole).sum()) + part.bit_count()

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for level, zeros in enumerate(self.zeros.tolist()):
            bit = int(self.planes[level, place // 8]) >> place % 8 & 1
            ones = self._ones_before(level, place)
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order has the token's occurrences before ``end``."""
        start, depth = 0, len(self.zeros)
        if token >> depth:
            return 0, 0
        for level, zeros in enumerate(self.zeros.tolist()):
            low, high = self._ones_before(level, start), self._ones_before(level, end)
            start, end = (zeros + low, zeros + high) if token >> (depth - 1 - level) & 1 else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end``, or at all."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def _select(self, level: int, bit: int, rank: int) -> int:
        """The place of the bit number ``rank`` (from 0) that equals ``bit`` in a plane."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, rank, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[rank - before[block]])

    def find(self, token: int) -> list[int]:
        """All places of ``token``, ascending."""
        start, end = self._range(token, self.size)
        places = []
        for place in range(start, end):
            for level in range(len(self.zeros) - 1, -1, -1):
                bit = token >> (len(self.zeros) - 1 - level) & 1
                place = self._select(level, bit, place - int(self.zeros[level]) if bit else place)
            places.append(place)
        return places

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        current = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(current)
            above[np.flatnonzero(~bits)] = current[: self.zeros[level]]
            above[np.flatnonzero(bits)] = current[self.zeros[level] :] | (1 << (len(self.zeros) - 1 - level))
            current = above
        return current


@lru_cache(maxsize=1)
def library_tokens(content: str) -> WordTokens:
    """Tokens by the ``tokenizers`` library, which is asked for new words only; a worker keeps them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    suffix = json.loads(content)["model"]["end_of_word_suffix"]
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(words: list[str]) -> list[list[int]]:
        # A word of letters has one token that ends a word, its last, so many are encoded as one text.
        simple = [word.isascii() and word.isalpha() for word in words]
        joined, rest = list(compress(words, simple)), [word for word, one in zip(words, simple, strict=True) if not one]
        texts = [" ".join(joined[k : k + 1000]) for k in range(0, len(joined), 1000)]
        ids = [t for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False) for t in found.ids]
        ends = (np.flatnonzero(last[ids]) + 1).tolist() if ids else []
        of_joined = (ids[a:b] for a, b in zip([0, *ends], ends, strict=False))
        of_rest = iter(tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(of_joined) if one else next(of_rest).ids for one in simple]

    return WordTokens(encode, [token.content for token in tokenizer.get_added_tokens_decoder().values()])


def ended_documents(texts: Texts, known: WordTokens) -> list[np.ndarray]:
    """The tokens of each text and the end token."""
    tokens, bounds = known.of(texts)
    return np.split(np.insert(tokens, bounds[1:], END), bounds[1:-1] + np.arange(1, len(bounds) - 1))


def write_shards(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into token files and return their rows. ``tokenizer`` is the file's content;
    keys are whole numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(parts, "key", F.xxhash64("text")).sortWithinPartitions("key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        tokens: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens))
            values = {
                "part": (part, pa.int32()), "shard": (shard, pa.int32()), "keys": (keys, pa.list_(pa.int64())), "lengths": ([len(t) for t in tokens], pa.list_(pa.int64())),
                "size": (matrix.size, pa.int64()), "zeros": (matrix.zeros, pa.list_(pa.int64())),
                "planes": (matrix.planes.tobytes(), pa.binary()), "ones": (matrix.ones.tobytes(), pa.binary()),
            }
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values.values()], list(values))

        for whole in batches:
            for texts in chunks(whole.column(1)):
                documents = ended_documents(texts, library_tokens(shared.value))
                for number, ids in zip(whole.column(0).slice(texts.first, len(documents)).to_pylist(), documents, strict=True):
                    if tokens and size + len(ids) > SHARD_TOKENS:
                        yield row()
                        shard, size, keys, tokens = shard + 1, 0, [], []
                    keys.append(number)
                    tokens.append(ids)
                    size += len(ids)
        if tokens:
            yield row()

    return stored(ordered.mapInArrow(run, SHARDS), "token-shards")


def read_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    return WaveletMatrix(row["size"], np.array(row["zeros"], np.int64), np.frombuffer(row["planes"], np.uint8), np.frombuffer(row["ones"], np.uint32))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            tokens = read_matrix(row).tokens().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(row["keys"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                ["part", "shard", "key", "place", "n_tokens", "ids_crc32"],
            )


def shard_report(shards: DataFrame) -> DataFrame:
    """Read token files back: per document its place among all tokens, its length and a checksum."""
    found = shards.select("part", "shard", "keys", "lengths", "size", "zeros", "planes", "ones").mapInArrow(_documents, "part int, shard int, key bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    # Sums go over the shards of a part and over the parts, never over all shards at once.
    sizes = shards.select("part", "shard", "size")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("parts_before"))
    inside = sizes.select("part", "shard", (F.sum("size").over(Window.partitionBy("part").orderBy("shard")) - F.col("size")).alias("shards_before"))
    return found.join(inside.join(before, "part"), ["part", "shard"]).select(
        F.col("key").alias("doc_id"), (F.col("parts_before") + F.col("shards_before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32",
    )
