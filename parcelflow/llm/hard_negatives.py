"""Hard negatives for contrastive training: near misses of another label, found in cover trees.

Scores are inner products of integer vectors. An extra entry gives all candidates the same norm, so the
candidate with the highest inner product is also the nearest one. Candidates are indexed in cover
trees of up to ``TREE`` rows: a node is a centre with a radius that covers all its members, and the
members of its children lie closer and closer together. Centre and radius bound the inner products of
all members. A search takes the node with the best bound first, skips those whose bounds lie outside a
window of scores or below what is already found, and computes the scores in the leaves exactly. Many
anchors descend a tree together.

The anchors come in blocks of ``BLOCK``, and each block is searched for in all trees. So neither
a frequent label nor a frequent vector makes a task longer, and only one block is ever sent around.

Rows with a NULL id or label, or a vector that is NULL, empty or has NULL or non-finite entries take no
part. Of equal scores the smaller id comes first. Repeated rows are candidates as often as they occur;
of several anchors with one id the least (label, vector) counts. All vectors must have the same size, and
squared norms must stay below 2^52.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.stored import stored
from parcelflow.llm.whitening import as_integers, usable
from parcelflow.sources.tables import fresh_folder

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most this many percent of the positive.
WINDOW = (50, 95)
#: Candidates in a tree, and in a leaf that isn't split any more.
TREE = 2048
LEAF = 64
#: Factor between the radii of a node and its children.
SHRINK = 1.3
#: Anchors that are searched for at once.
BLOCK = 8192
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Tree(NamedTuple):
    """Candidates and nodes. Node k has ``centres[k]`` (a row), ``radii[k]`` and either ``children[k]`` (nodes)
    or ``members[k]`` (rows)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm2: float
    centres: np.ndarray
    radii: np.ndarray
    children: list[np.ndarray | None]
    members: list[np.ndarray | None]


class Queries(NamedTuple):
    """Vectors to search for, each with its own id and label and the lowest and highest wanted score."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    vectors = vectors.astype(np.float64)
    norms = (vectors**2).sum(axis=1)
    norm2 = float(norms.max())
    if norm2 >= 1 << 52:
        raise ValueError("vectors are too long for exact scores")
    level = np.sqrt(norm2 - norms)
    apart = np.sqrt(np.maximum(2 * norm2 - 2 * (vectors @ vectors.T + np.outer(level, level)), 0))
    centres, radii, children, members = [0], [float(apart[0].max())], [None], [np.arange(len(ids))]
    node = 0
    while node < len(centres):
        rows, radius = members[node], radii[node] / SHRINK
        parts, left = [], rows
        while len(rows) > LEAF and len(left) and len(parts) <= len(rows) // LEAF * 4:
            near = apart[left[0], left] <= radius
            parts.append(left[near])
            left = left[~near]
        if len(rows) > LEAF and not len(left) and len(parts) > 1:
            children[node], members[node] = np.arange(len(centres), len(centres) + len(parts)), None
            for part in parts:
                centres.append(int(part[0]))
                radii.append(float(apart[part[0], part].max()))
                children.append(None)
                members.append(part)
        node += 1
    return Tree(ids, labels, vectors, norm2, np.array(centres), np.array(radii), children, members)


class Found:
    """The best ``k`` candidates of each query so far, over any number of trees."""

    def __init__(self, queries: Queries, k: int, same_label: bool):
        self.queries, self.k, self.same_label = queries, k, same_label
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.norms = (queries.vectors**2).sum(axis=1)

    def _least(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.queries.low[rows])

    def _bounds(self, tree: Tree, rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that members of ``nodes`` can have, with room for rounding."""
        both = (self.norms[rows] + tree.norm2)[:, None]
        apart = np.sqrt(np.maximum(both - 2 * (self.queries.vectors[rows] @ tree.vectors[tree.centres[nodes]].T), 0))
        radii = tree.radii[nodes]
        room = 1e-9 * both + 1e-3
        return (both - (apart + radii) ** 2) / 2 - room, (both - np.maximum(apart - radii, 0) ** 2) / 2 + room

    def search(self, tree: Tree) -> None:
        waiting: list[tuple[float, int, np.ndarray, np.ndarray]] = []

        def push(rows: np.ndarray, nodes: np.ndarray) -> None:
            lowest, highest = self._bounds(tree, rows, nodes)
            inside = (highest >= self._least(rows)[:, None]) & (lowest <= self.queries.high[rows][:, None])
            for k in np.flatnonzero(inside.any(axis=0)).tolist():
                own = inside[:, k]
                best = highest[own, k]
                heapq.heappush(waiting, (-float(best.max()), int(nodes[k]), rows[own], best))

        push(np.arange(len(self.queries.ids)), np.array([0]))
        while waiting:
            _, node, rows, best = heapq.heappop(waiting)
            rows = rows[best >= self._least(rows)]
            if not len(rows):
                continue
            if tree.children[node] is not None:
                push(rows, tree.children[node])
            else:
                self._verify(tree, rows, tree.members[node])

    def _verify(self, tree: Tree, rows: np.ndarray, members: np.ndarray) -> None:
        queries = self.queries
        scores = queries.vectors[rows] @ tree.vectors[members].T
        wanted = (scores >= self._least(rows)[:, None]) & (scores <= queries.high[rows][:, None])
        row, member = np.nonzero(wanted)
        ids, labels = tree.ids[members[member]], tree.labels[members[member]]
        own = rows[row]
        good = (ids != queries.ids[own]) & ((labels == queries.labels[own]) == self.same_label)
        own, ids, scores = own[good], ids[good], scores[row[good], member[good]]
        if not len(own):
            return
        touched = np.unique(own)
        own = np.concatenate([np.repeat(touched, self.k), own])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, -scores, own))
        first = np.searchsorted(own[order], touched)
        best = order[(first[:, None] + np.arange(self.k)).ravel()].reshape(-1, self.k)
        self.scores[touched], self.ids[touched] = scores[best], ids[best]


def index(rows: DataFrame) -> DataFrame:
    """Cover trees of ``rows`` (id, label, vector), each in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, TREE):
                part = batch.slice(low, TREE)
                sizes = np.asarray(part.column(2).value_lengths())
                if (sizes != sizes[0]).any():
                    raise ValueError("vectors differ in size")
                tree = cover_tree(np.asarray(part.column(0)), np.asarray(part.column(1)), np.asarray(part.column(2).flatten()).reshape(part.num_rows, -1))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    return stored(rows.mapInArrow(run, "tree binary"), "cover-trees")


def best_candidates(trees: DataFrame, queries: Queries, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` candidates of each query (its number), with their ``place`` from 1."""
    shared = trees.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Found(shared.value, k, same_label)
        for batch in batches:
            for tree in batch.column(0):
                found.search(pickle.loads(tree.as_py()))
        query, place = np.nonzero(np.isfinite(found.scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found.ids[query, place]), pa.array(found.scores[query, place].astype(np.int64))], ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return trees.mapInArrow(run, "query bigint, id bigint, score bigint").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    candidates: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, block: int = BLOCK,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of
    other labels whose score lies in the ``window``, in percent of the positive's.

    Both tables have rows of ``id``, ``label`` and ``vector``, whole numbers all of them.
    """
    trees = index(candidates.select("id", "label", "vector"))
    anchors = stored(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"), "anchors")
    blocks = -(-anchors.count() // block)
    if not blocks:
        return candidates.sparkSession.createDataFrame([], RESULT)
    folder = fresh_folder(candidates.sparkSession, "hard-negatives")
    for number in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if not some.num_rows:
            continue
        vectors = np.array(some["vector"].to_pylist(), np.float64).reshape(some.num_rows, -1)
        ids, labels = np.asarray(some["id"]), np.asarray(some["label"])
        anywhere = np.full(len(ids), np.inf)
        near = best_candidates(trees, Queries(vectors, ids, labels, -anywhere, anywhere), positives, True).toArrow()
        anchor, positive, score = (np.asarray(near[c]) for c in ("query", "id", "score"))
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        pairs = candidates.sparkSession.createDataFrame(pa.table({"query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        found = best_candidates(trees, Queries(vectors[anchor], ids[anchor], labels[anchor], low, high), negatives, False)
        found.join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
    return candidates.sparkSession.read.parquet(folder)


def negatives_report(embeddings: DataFrame, every: int = 50, block: int = BLOCK) -> DataFrame:
    """Hard negatives for the embeddings whose id is divisible by ``every``, among all embeddings."""
    rows = embeddings.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), as_integers(F.col("embedding"), SCALE, 0).alias("vector"),
    )
    return hard_negatives(rows, rows.where(F.col("id") % every == 0), block=block)
