"""Byte-pair encoding and decoding of texts with certain cuts.

If two neighbouring symbols never stand side by side inside a token of the vocabulary, no merge can
join them. Such places are certain cuts: the fragments between them are encoded on their own and
their tokens are put one after the other. Words that were encoded before are looked up, so the
merging itself runs only for new ones.

The tokenizer file is one of the ``tokenizers`` library: a BPE model over bytes with a mark at word
ends. NULL and empty texts have no tokens. Results follow the library with
``add_special_tokens=False``; the strings of special tokens in a text become those tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from parcelflow.llm.textarrays import chunks
from parcelflow.llm.word_tokens import WordTokens


#: Symbols whose pairs are searched one by one for the next to join; more go into a heap.
SCANNED = 64


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Encoder:
    def __init__(self, content: str):
        definition = json.loads(content)
        model = definition["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary = model["vocab"]
        self.ranks = {tuple(pair.split(" ") if isinstance(pair, str) else pair): rank for rank, pair in enumerate(model["merges"])}
        self.pattern = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.special = special
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.library = Tokenizer.from_str(content)
        self.bytes = byte_symbols()
        self.joined = {pair for token in self.vocabulary if token not in special for pair in self._pairs(token)}
        self.known = WordTokens(self.encode_words, special)

    def _symbols(self, token: str) -> list[str]:
        if not token.endswith(self.end) or token == self.end:
            return list(token)
        symbols = list(token[: -len(self.end)])
        symbols[-1] += self.end
        return symbols

    def _pairs(self, token: str) -> Iterator[tuple[str, str]]:
        return pairwise(self._symbols(token))

    def _merged(self, parts: list[str]) -> list[int]:
        """Join the neighbours of the lowest rank, the first of equals, until none can be joined."""
        if len(parts) > SCANNED:
            return self._merged_long(parts)
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in pairwise(parts)]
        while ranks:
            low = min(ranks)
            if low == never:
                break
            at = ranks.index(low)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
        return [self.vocabulary[part] for part in parts]

    def _merged_long(self, parts: list[str]) -> list[int]:
        """The same for many symbols, with a heap of the pairs and links between the symbols left."""
        ranks = self.ranks
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        waiting = [(ranks[pair], at, *pair) for at, pair in enumerate(pairwise(parts)) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right = heapq.heappop(waiting)
            other = after[at]
            if parts[at] != left or other == len(parts) or parts[other] != right:
                continue  # one of them has been joined since
            parts[at], parts[other] = left + right, ""
            after[at] = after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for low, high in ((before[at], at), (at, after[at])):
                if low >= 0 and high < len(parts) and (pair := (parts[low], parts[high])) in ranks:
                    heapq.heappush(waiting, (ranks[pair], low, *pair))
        return [self.vocabulary[part] for part in parts if part]

    def _fragments(self, piece: str) -> Iterator[list[str]]:
        """The symbols of ``piece``, cut wherever two neighbours are part of no token; the last one has
        the mark of word ends."""
        symbols, start = self._symbols(piece), 0
        joined = self.joined
        for k, pair in enumerate(pairwise(symbols), 1):
            if pair not in joined:
                yield symbols[start:k]
                start = k
        yield symbols[start:]

    def _plain(self, word: str) -> list[int]:
        """The tokens of a word without special tokens."""
        if word.isascii():
            plain = word.lower()
            pieces = [plain] if plain.isalpha() else self.pattern.findall(plain)
        else:
            pieces = self.pattern.findall(self.library.normalizer.normalize_str(word))
        out: list[int] = []
        for piece in pieces:
            if not (piece.isascii() and piece.isprintable()):  # such bytes stand for themselves
                piece = "".join([self.bytes[b] for b in piece.encode()])
            for fragment in self._fragments(piece + self.end):
                out += self._merged(fragment)
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word; words hold no ASCII white space."""
        out = []
        for word in words:
            if self.marks and self.marks.search(word):
                parts = self.marks.split(word)
                out.append([t for part in parts for t in ([self.special[part]] if part in self.special else self._plain(part))])
            else:
                out.append(self._plain(word))
        return out

    def encode(self, text: str) -> list[int]:
        found = [self.known.of(texts)[0] for texts in chunks(pa.array([text]))]
        return np.concatenate(found).tolist()


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The encoder of a tokenizer file's content; a worker keeps it and what it has learnt."""
    return Encoder(content)


@lru_cache(maxsize=2)
def token_texts(content: str) -> dict[int, str]:
    definition = json.loads(content)
    return {number: token for token, number in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the array ``out`` of each text's tokens; ``tokenizer`` is the file's content.
    A column of that name is replaced."""
    docs = docs.drop(out)
    schema = StructType([*docs.schema, StructField(out, ArrayType(IntegerType()))])
    shared, at, names = docs.sparkSession.sparkContext.broadcast(tokenizer), docs.columns.index(text), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value).known
        for batch in batches:
            for texts in chunks(batch.column(at)):
                tokens, bounds = known.of(texts)
                rows = batch.slice(texts.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)], names)

    return docs.mapInArrow(run, schema)


def decoded(docs: DataFrame, tokenizer: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the string ``out`` that the tokens in ``ids`` stand for: this tokenizer names no
    decoder, so the library joins the tokens' texts by spaces."""
    docs = docs.drop(out)
    schema = docs.select("*", F.lit("").alias(out)).schema
    shared, at, names = docs.sparkSession.sparkContext.broadcast(tokenizer), docs.columns.index(ids), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = token_texts(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                lists = batch.column(at)
                names_of = [texts[t] for t in lists.flatten().tolist()]
                ends = np.cumsum(lists.value_lengths().fill_null(0)).tolist()
                values = [" ".join(names_of[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())], names)

    return docs.mapInArrow(run, schema)


def round_trip_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens, and digests of the tokens and of the decoded text."""
    tokens = encoded(docs.select("doc_id", "text"), tokenizer).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded(tokens, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
