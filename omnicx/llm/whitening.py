"""Whitening of embeddings from an exact integer covariance.

Entries become integers. Within a batch each dimension is shifted to start at
zero and cut into bit planes, packed across rows into 64-bit words. The product
sum of two dimensions is then a weighted sum of the set bits that their planes
share, exact whatever the order of rows, tasks and retries. The sums are
centred as integers too, so rounding starts only with the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/64 from this origin.
STEPS = 64
ORIGIN = 1_000_000
#: Entries from here on don't fit the integers and count as not finite.
LARGEST = 2.0**40

_EXACT = pa.decimal128(38, 0)


def integer_rows(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, entries as integers less the origin) by vector length, or for one length only."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        c = column.take(pa.array(rows, pa.int64())).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        usable = (np.abs(c) < LARGEST).all(1)
        yield rows[usable], np.floor(STEPS * c[usable]).astype(np.int64)


def product_sums(z: np.ndarray) -> np.ndarray:
    """The sums over rows of all products of two columns, as Python integers."""
    low = z.min(0)
    shifted = z - low
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([shifted >> b & 1 for b in range(bits)]).astype(bool)
    packed = np.packbits(planes, axis=1)
    words = np.zeros((bits, -(-len(z) // 64) * 8, z.shape[1]), np.uint8)
    words[:, :packed.shape[1]] = packed
    words = np.ascontiguousarray(words.transpose(0, 2, 1)).view(np.uint64)
    total = np.zeros((z.shape[1], z.shape[1]), object)
    for i in range(z.shape[1]):
        for b in range(bits):
            shared = np.bitwise_count(words[b, i] & words[:, i:]).sum(2, dtype=np.int64)
            for other in range(bits):
                total[i, i:] += shared[other].astype(object) << (b + other)
    total = np.triu(total) + np.triu(total, 1).T
    # Undo the shift: (y + low) (y' + low') summed over the rows.
    sums, low = shifted.sum(0).astype(object), low.astype(object)
    return total + np.outer(sums, low) + np.outer(low, sums) + len(z) * np.outer(low, low)


def scatter(vectors: DataFrame) -> DataFrame:
    """(size, place, total): for each vector length the row count (place -1), sums (from 0) and product sums (after them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, z in integer_rows(batch.column("vector")):
                if len(rows):
                    new = np.concatenate(([len(rows)], z.sum(0).astype(object), product_sums(z).ravel()))
                    sums[z.shape[1]] = sums.get(z.shape[1], 0) + new
        for size, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "size": pa.array(np.full(len(total), size, np.int32)), "place": pa.array(np.arange(-1, len(total) - 1)),
                "total": pa.array([int(x) for x in total], _EXACT)})
    parts = vectors.select("vector").mapInArrow(run, "size int, place long, total decimal(38,0)")
    return parts.groupBy("size", "place").agg(F.sum("total").alias("total"))


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(eigenvalues, eigenvectors as columns, trace) of the covariance, largest first; directions without variance are left out."""
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[float(Fraction(int(x), n * n)) for x in row] for row in centred])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > values.max(initial=0) * len(covariance) * np.finfo(float).eps
    return values[varied], vectors[:, varied], float(np.trace(covariance))


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, the component of the largest variance being 1.

    An entry c becomes x = floor(64 c) + 1000000. Columns: vec_id, component,
    n (vectors in all), deviation (sum over dimensions of (n x - sum of x)²,
    null where a long can't hold it), whitened (x less its mean, projected on
    the component, over its standard deviation), explained (the component's
    share of the variance) and identity_error, the largest difference between
    the covariance of the returned `whitened` values and the identity.

    Vectors that are null or empty, or hold a null, NaN, infinite or larger
    entry than 2^40, are left out; so are vectors of another length than most
    (of equally frequent lengths, the shortest stays). Directions without
    variance are no components, so equal vectors give no rows, as does an
    empty table. Repeated rows count and come back as often as they occur.
    Other columns are ignored.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector"))
    sums = scatter(rows)
    common = sums.where("place = -1").orderBy(F.desc("total"), "size").select("size").limit(1)
    # Counts and sums of one vector length: a table of fixed size.
    found = {r.place: int(r.total) for r in sums.join(F.broadcast(common), "size").select("place", "total").toLocalIterator()}
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    n = found.pop(-1, 0)
    size = int((len(found) + 0.25)**0.5)
    total = np.array([found[i] for i in range(size)], object)
    products = np.array([found[i] for i in range(size, size + size * size)], object).reshape(size, size)
    values, axes, trace = principal_axes(n, total, products, components) if n else (np.zeros(0), np.zeros((0, 0)), 0.0)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema + ", identity_error double")
    scale = axes / np.sqrt(values)

    def centred(z: np.ndarray) -> np.ndarray:
        """n x - S as integers: longs where they are sure to hold it."""
        wide = n * (int(np.abs(z).max(initial=0)) + 1) * 2 < 2**62
        return n * z - total.astype(np.int64) if wide else n * z.astype(object) - total

    def squares(d: np.ndarray) -> list[int | None]:
        if d.dtype != object and int(np.abs(d).max(initial=0)) ** 2 * size < 2**63:
            return (d * d).sum(1).tolist()
        exact = (x.astype(object) for x in d)
        return [s if s < 2**63 else None for s in (int((x * x).sum()) for x in exact)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for at, z in integer_rows(batch.column("vector"), size):
                d = centred(z)
                ids = batch.column("vec_id").take(pa.array(np.repeat(at, k), pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    "n": pa.array(np.full(len(ids), n)), "deviation": pa.array(squares(d), pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), k))),
                    "whitened": pa.array(((d / n).astype(float) @ scale).ravel()), "explained": pa.array(np.tile(values / trace, len(at)))})

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Product sums of whitened values, one row per partition and pair of components."""
        products = np.zeros((len(values), len(values)))
        for batch in batches:
            for _, z in integer_rows(batch.column("vector"), size):
                w = (centred(z) / n).astype(float) @ scale
                products += w.T @ w
        yield pa.RecordBatch.from_pydict({"pair": pa.array(np.arange(products.size)), "total": pa.array(products.ravel())})

    identity = F.when(F.col("pair") % (len(values) + 1) == 0, 1.0).otherwise(0.0)
    error = (rows.select("vector").mapInArrow(moments, "pair long, total double").groupBy("pair").agg((F.sum("total") / n).alias("covariance"))
             .agg(F.max(F.abs(F.col("covariance") - identity)).alias("identity_error")))
    return rows.mapInArrow(project, schema).crossJoin(F.broadcast(error))
