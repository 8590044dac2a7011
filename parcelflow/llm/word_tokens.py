"""Tokens of many texts at once, by looking up the tokens of their words.

The tokenizers split texts at white space before they merge anything, so a text's tokens are those
of its words, one after the other. Words are found and looked up as numpy arrays; only those that
are not known yet are encoded one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

from parcelflow.llm.textarrays import Texts, Words, find_words, range_hashes

#: Words whose tokens a worker remembers at most. Later words are encoded whenever they occur.
REMEMBERED = 500_000

_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
#: Characters that never share a token with a letter before them.
_MARKS = ",.;:!?#$%&*"


class WordTokens:
    """The tokens of known words, found by hashes of 64 bits.

    ``encode`` gives the tokens of each word in a list; ``special`` are strings that become one token.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: Iterable[str]):
        self.encode = encode
        marks = "" if any(set(text) & set(_MARKS) for text in special) else _MARKS
        self.marks = np.isin(_BYTES, list(marks.encode()))
        self.hashes = np.zeros(0, np.uint64)
        self.places, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def _words(self, texts: Texts) -> Words:
        """Words that end at white space or before a mark, so that a stem is looked up only once."""
        words = find_words(texts)
        cuts = np.flatnonzero(_LETTERS[texts.data[:-1]] & self.marks[texts.data[1:]]) + 1
        starts, ends = np.zeros((2, len(texts.data) + 1), bool)
        starts[words.starts] = starts[cuts] = ends[words.ends] = ends[cuts] = True
        places = np.flatnonzero(starts)
        return Words(places, np.flatnonzero(ends), np.searchsorted(places, texts.offsets))

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, and the places among them where each text begins and the last one ends."""
        words = self._words(texts)
        hashes = range_hashes(texts.data, words.starts, words.ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = ~known

        spelled = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
        data = texts.data.tobytes()
        found = self.encode([data[a:b].decode() for a, b in spelled])
        found_counts = np.fromiter(map(len, found), np.int64, len(found))
        tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(found), np.int32)])
        counts, places = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        counts[known], places[known] = self.counts[at[known]], self.places[at[known]]
        counts[new], places[new] = found_counts, len(self.tokens) + np.cumsum(found_counts) - found_counts
        if len(self.hashes) + len(found) <= REMEMBERED:
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], places[new])
            self.counts = np.insert(self.counts, at[new], counts[new])
            self.tokens = tokens

        sizes = counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(ends[-1]) + np.repeat(places[which] - ends[:-1], sizes)
        return tokens[within], ends[words.of_text]
