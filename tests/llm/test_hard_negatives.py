"""Hard negatives against a search through all pairs."""

import math
import random

import numpy as np
import pytest

from parcelflow.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plain(rows, every):
    x = {k: (np.array([math.floor(256 * float(np.float32(c))) for c in v]), label) for k, v, label, _ in rows}
    out = set()
    for a, (vector, label) in x.items():
        if a % every:
            continue
        scored = sorted((-int(vector @ other), k, own == label) for k, (other, own) in x.items() if k != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(-s, k) for s, k, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(a, positive, rank, k, -p, s) for rank, (s, k) in enumerate(near, 1)}
    return out


def clustered(n, spread):
    rand = random.Random(n)
    centres = [[rand.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(k, [c + rand.gauss(0, spread) for c in centres[k % 8]], (k % 8 + (k % 11 == 0)) % 5, 0) for k in range(n)]
    return rows + [(n + k, rows[3][1], k % 2, 0) for k in range(200)]  # a frequent vector: ties everywhere


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_same_negatives_as_among_all_pairs(spark, spread):
    rows = clustered(3000, spread)
    odd = [(50, None, 1, 0), (100, [1.0] * 5 + [math.nan], 1, 0), (None, [1.0] * 6, 1, 0), (150, [1.0] * 6, None, 0)]
    rows = [r for r in rows if r[0] not in (50, 100, 150)]
    found = H.negatives_report(spark.createDataFrame(rows + odd, SCHEMA).coalesce(2), block=40).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows, 50)


def test_tree_covers_its_members():
    rows = clustered(1500, 0.1)
    tree = H.cover_tree(np.arange(len(rows)), np.zeros(len(rows)), np.array([[math.floor(256 * c) for c in r[1]] for r in rows]))
    leaves = [m for m in tree.members if m is not None]
    assert sorted(np.concatenate(leaves).tolist()) == list(range(len(rows))) and len(leaves) > 8
    queries = H.Queries(tree.vectors[:50], np.arange(50), np.zeros(50), np.full(50, -np.inf), np.full(50, np.inf))
    low, high = H.Found(queries, 1, True)._bounds(tree, np.arange(50), np.arange(len(tree.centres)))
    for node, members in enumerate(tree.members):
        if members is not None:
            scores = tree.vectors[:50] @ tree.vectors[members].T
            assert (scores >= low[:, [node]]).all() and (scores <= high[:, [node]]).all()


def test_no_rows(spark):
    assert H.negatives_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert H.negatives_report(spark.createDataFrame([(50, [1.0, 2.0], 1, 0)], SCHEMA)).count() == 0
