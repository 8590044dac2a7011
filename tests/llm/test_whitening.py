"""Whitening against plain integer and floating-point arithmetic."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from parcelflow.llm.whitening import add_products, whitening_report

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_bit_planes_give_the_sums_of_products():
    values = np.array([[0, 5, 1 << 40], [7, 1, 3], [2, 2, 0]])
    counts = {}
    add_products(values, counts)
    assert (sum(c.astype(object) << k for k, c in counts.items()) == values.T.astype(object) @ values.astype(object)).all()


def test_whitened_values(spark):
    rand = random.Random(3)
    rows = [(k, [rand.gauss(0, 1 + d) + (d == 2) * 1000 for d in range(5)], 1) for k in range(300)]
    rows += [(1000 + k, rows[7][1], 1) for k in range(50)]  # copies count once in the fit
    odd = [(1, None, 1), (2, [1.0, None, 1.0, 1.0, 1.0], 1), (3, [math.nan] * 5, 1), (4, [math.inf] * 5, 1), (5, [], 1)]
    out = whitening_report(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()
    assert len(out) == 350 * 5 and len({(r.vec_id, r.component) for r in out}) == 350 * 5

    x = {k: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for k, v, _ in rows}
    fit = sorted({tuple(v) for v in x.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    assert {r.n for r in out} == {n}
    for r in out:
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in fit])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    by_vector = {(r.vec_id, r.component): r for r in out}
    ids = {tuple(v): k for k, v in x.items()}
    for component in range(1, 6):
        wanted = centred @ directions[:, -component] / math.sqrt(variances[-component])
        found = np.array([by_vector[ids[v], component].whitened for v in fit])
        assert min(abs(wanted - found).max(), abs(wanted + found).max()) < 1e-8
        assert by_vector[0, component].explained == pytest.approx(variances[-component] / variances.sum())
    assert out[0].identity_error < 1e-9


def test_few_or_no_vectors(spark):
    one = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]
    assert whitening_report(spark.createDataFrame(one, SCHEMA)).count() == 0
    assert whitening_report(spark.createDataFrame([], SCHEMA)).count() == 0
    two = whitening_report(spark.createDataFrame([*one, (None, [3.0, 2.0], 1)], SCHEMA)).collect()
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in two] == [(1, 1.0, 1.0)] * 3
