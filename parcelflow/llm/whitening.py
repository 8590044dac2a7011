"""Whitening of embeddings by an exact integer covariance.

Entries become integers. The covariance is fitted to the distinct vectors: rows are packed into bit
planes, one for each dimension and binary digit, 64 rows to a word. The number of rows that have both
digit a of one dimension and digit b of another is the number of bits left when the two planes are
ANDed; weighted by 2^(a+b) these counts add up to the exact sum of products. All sums stay integers
until the covariance is centred, so neither the order of rows nor large offsets cost precision.

Rows whose vector is NULL, empty, or holds NULL or non-finite entries take no part and are not
returned. Repeated rows are returned as often as they occur, but count once in the fit. Components
without variance, of which there are some if vectors are few, are left out; with fewer than two
distinct vectors there is none. All vectors must have the same size. Entries beyond +-2^52 after
scaling raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Rows packed at once.
BLOCK = 8192
#: Share of the variance below which a component counts as constant.
NEGLIGIBLE = 1e-12
_LARGEST = 1 << 52


class Whitening(NamedTuple):
    """``n`` distinct vectors with the sums ``totals`` of each dimension; columns of ``components`` turn
    centred vectors into whitened ones, each with the share of the variance it ``explains``."""

    n: int
    totals: list[int]
    components: np.ndarray
    explains: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def as_integers(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    def whole(c: Column) -> Column:
        scaled = F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")
        return F.when(F.abs(c.cast("double") * scale) < _LARGEST, scaled).otherwise(F.raise_error(F.lit("an entry is too large")).cast("long"))

    return F.transform(vector, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 0), np.int64)
    sizes = np.asarray(column.value_lengths())
    if (sizes != sizes[0]).any():
        raise ValueError("vectors differ in size")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The planes of a matrix of numbers from 0 on that hold any bit: words of 64 rows each, and the
    dimension and binary digit of each plane."""
    digits = int(values.max(initial=0)).bit_length()
    padded = np.ascontiguousarray(np.pad(values, ((0, -len(values) % 64), (0, 0))).T)
    planes, dimensions, places = [], [], []
    for digit in range(digits):
        packed = np.packbits((padded >> digit & 1).astype(np.uint8), axis=1).view(np.uint64)
        used = np.flatnonzero(packed.any(axis=1))
        planes.append(packed[used])
        dimensions.append(used)
        places.append(np.full(len(used), digit))
    if not planes:
        return np.zeros((0, 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(planes), np.concatenate(dimensions), np.concatenate(places)


def add_products(values: np.ndarray, counts: dict[int, np.ndarray]) -> None:
    """Add to ``counts[k]`` how often a product of two dimensions of a row has the part 2^k."""
    planes, dimension, digit = bit_planes(values)
    size = values.shape[1]
    of_digit = [(other, np.flatnonzero(digit == other)) for other in np.unique(digit).tolist()]
    for k, plane in enumerate(planes):
        both = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
        for other, of in of_digit:
            total = counts.setdefault(other + int(digit[k]), np.zeros((size, size), np.int64))
            total[dimension[k], dimension[of]] += both[of]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a dimension, its sum and its sums of products with all dimensions, as exact decimals.

    Numbers are counted from the least of each block on, which keeps the planes few; what this
    takes away is put back in whole numbers.
    """
    n, totals, products = 0, None, None
    for batch in batches:
        every = _matrix(batch.column(0))
        for low in range(0, len(every), BLOCK):
            values = every[low : low + BLOCK]
            least = values.min(axis=0)
            counts: dict[int, np.ndarray] = {}
            add_products(values - least, counts)
            inner = sum((c.astype(object) << k for k, c in counts.items()), np.zeros((len(least), len(least)), object))
            shift, own = least.astype(object), (values - least).sum(axis=0).astype(object)
            whole = inner + np.outer(shift, own) + np.outer(own, shift) + len(values) * np.outer(shift, shift)
            total = own + len(values) * shift
            if totals is not None and len(totals) != len(total):
                raise ValueError("vectors differ in size")
            totals, products = (total, whole) if totals is None else (totals + total, products + whole)
            n += len(values)
    if n:
        size = len(totals)
        pairs = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(pairs[0], np.full(size + 1, -1)), pa.int32()), pa.array(np.concatenate([pairs[1], np.arange(size), [-1]]), pa.int32()),
            pa.array([str(v) for v in [*products[pairs], *totals, n]]),
        ], ["i", "j", "value"])


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a column of integer vectors, or None without any; each distinct vector counts once."""
    partial = vectors.select(vector).distinct().mapInArrow(_sums, "i int, j int, value string")
    summed = partial.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    if not summed:
        return None
    sums = {(r.i, r.j): int(r.value) for r in summed}
    n = sums[-1, -1]
    size = max(j for _, j in sums) + 1
    totals = [sums[-1, k] for k in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * sums[i, j] - totals[i] * totals[j]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = np.flatnonzero(variances[:components] > NEGLIGIBLE * max(np.trace(covariance), 1e-300))
    whitening = directions[:, kept] / np.sqrt(variances[kept])
    error = np.abs(whitening.T @ covariance @ whitening - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, totals, whitening, variances[kept] / max(np.trace(covariance), 1e-300), float(error))


def with_whitened(rows: DataFrame, fit: Whitening, vector: str = "vector") -> DataFrame:
    """``rows`` without ``vector``, with ``whitened``, an array with an entry for each component, and
    ``deviation``: the sum over dimensions of (n * x - total)^2, exact, NULL if it has over 63 bits."""
    kept = rows.drop(vector, "whitened", "deviation")
    schema = StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])
    model, names = rows.sparkSession.sparkContext.broadcast(fit), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals, components = model.value[:3]
        mean = [divmod(t, n) for t in totals]
        whole, rest = np.array([m[0] for m in mean]), np.array([m[1] for m in mean])
        for batch in batches:
            values = _matrix(batch.column(batch.num_columns - 1)).reshape(batch.num_rows, -1)
            if not len(values):
                continue
            apart = values - whole
            # Products may pass 64 bits on the way; if the sum itself fits, it comes out right.
            scaled = apart.astype(np.uint64) * np.uint64(n) - rest.astype(np.uint64)
            exact = (scaled * scaled).sum(axis=1, dtype=np.uint64).view(np.int64)
            centred = apart - rest / n
            about = (centred**2).sum(axis=1) * float(n) ** 2
            projected = centred @ components
            bounds = np.arange(len(values) + 1, dtype=np.int32) * components.shape[1]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.ListArray.from_arrays(bounds, projected.ravel()), pa.array(exact, mask=about > 9.2e18),
            ], names)

    return rows.select(*kept.columns, vector).mapInArrow(run, schema)


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """Per vector and component the whitened value, with how well the whole fit came out."""
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", as_integers(F.col("embedding")).alias("vector"))
    fit = fit_whitening(rows) or Whitening(1, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*map(F.lit, fit.explains.tolist())).cast("array<double>")
    return with_whitened(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
