"""Near-duplicate vectors by sorted projection passes.

A pass gives each vector a string of random hashes and orders all vectors by
it. Similar vectors mostly begin with the same hashes, so they stand close to
each other, and each vector is compared only with those in its window of the
order. Further passes with other hashes find most pairs that one pass misses.

A hash projects a vector onto random orthogonal directions and names the one
that it points along most. A window is compared in one matrix product, which
yields sums per vector and never a list of pairs: a pair is counted in the
first pass that brings it together, which both vectors' windows tell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import connected_components, stored
from omnicx.operators.ordering import with_position

PASSES = 8
HASHES = 8
WINDOW = 2048
#: Directions of one hash; with a sign, they take 7 bits of the key.
DIRECTIONS = 64

_SEED = 20190401


@lru_cache(maxsize=4)
def projections(size: int) -> np.ndarray:
    """(pass, hash, size, direction): orthonormal directions for vectors of `size` entries."""
    rng = np.random.default_rng([_SEED, size])
    draw = rng.standard_normal((PASSES, HASHES, size, min(size, DIRECTIONS)))
    return np.linalg.qr(draw)[0].astype(np.float32)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, unit vectors in doubles) for each vector length; unusable vectors are left out."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        x = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        # Dividing by the largest entry first keeps squares within a double's range.
        largest = np.abs(x).max(1, keepdims=True)
        usable = np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)
        x = x[usable] / largest[usable]
        yield rows[usable], x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_keys(vectors: DataFrame) -> DataFrame:
    """(vec_id, digest, size, keys): one key per pass for each usable vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in unit_vectors(batch.column("vector")):
                x, keys = x.astype(np.float32), np.zeros((len(rows), PASSES), np.int64)
                for p, hashes in enumerate(projections(x.shape[1])):
                    for directions in hashes:
                        along = x @ directions
                        best = np.abs(along).argmax(1)
                        keys[:, p] = keys[:, p] << 7 | best << 1 | (along[np.arange(len(x)), best] > 0)
                picked = batch.select(["vec_id", "digest"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*picked.columns, pa.array(np.full(len(rows), x.shape[1], np.int32)), pa.array(list(keys), pa.list_(pa.int64()))],
                    ["vec_id", "digest", "size", "keys"])
    return vectors.mapInArrow(run, "vec_id long, digest long, size int, keys array<long>")


def windows(keys: DataFrame, window: int) -> DataFrame:
    """(vec_id, digest, windows): the number of each vector's window in every pass, all numbers different."""
    chosen = keys.groupBy("vec_id").agg(F.min(F.struct("digest", "size", "keys")).alias("k")).select("vec_id", "k.*")
    entries = chosen.select("vec_id", "digest", "size", F.posexplode("keys").alias("pass", "key"))
    placed = with_position(entries, ["pass", "size", "key", "vec_id"])
    number = F.shiftleft(F.col("pass").cast("long"), 48) + F.floor(F.col("position") / window)
    return placed.groupBy("vec_id", "digest").agg(F.sort_array(F.collect_list(number)).alias("windows"))


def local_components(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each of the `ids`, the smallest one that it reaches over `linked`."""
    low, free = ids.copy(), np.ones(len(ids), bool)
    for i in np.argsort(ids):
        edge = np.array([i]) if free[i] else ids[:0]
        while len(edge):
            free[edge] = False
            low[edge] = ids[i]
            edge = np.flatnonzero(linked[edge].any(0) & free)
    return low


def window_links(placed: DataFrame, similarity: float) -> DataFrame:
    """(vec_id, links, low): pairs that a window is the first to bring together, as sums per vector.

    `low` is the smallest id that the vector reaches over these links.
    """
    def compare(window: pa.Table) -> pa.Table:
        # Repeated rows have the same id and vector.
        ids, first = np.unique(window.column("vec_id").to_numpy(), return_index=True)
        window = window.take(pa.array(first)).combine_chunks()
        places = np.array(window.column("windows").to_pylist())
        turn = int(window.column("window")[0].as_py()) >> 48
        found = [np.zeros((3, 0), np.int64)]
        for rows, x in unit_vectors(window.column("vector").chunk(0)):
            linked = x @ x.T >= similarity
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(1))
            linked, seen, names = linked[np.ix_(some, some)], places[rows[some]], ids[rows[some]]
            for earlier in range(turn):
                linked &= seen[:, earlier, None] != seen[None, :, earlier]
            links = linked.sum(1)
            found.append(np.stack((names, links, local_components(names, linked)))[:, links > 0])
        return pa.table(dict(zip(("vec_id", "links", "low"), np.concatenate(found, 1), strict=True)))
    return placed.groupBy("window").applyInArrow(compare, "vec_id long, links long, low long")


def fully_linked(members: DataFrame, similarity: float) -> DataFrame:
    """The components of `members` (component, vector) that are linked throughout.

    If all members lie within half the angle of a link from their common
    centre, then any two of them are linked, however many there are.
    """
    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in unit_vectors(batch.column("vector")):
                component = batch.column("component").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([component, pa.array(list(x), pa.list_(pa.float64()))], ["component", "v"])
    members = members.select("component", "vector").mapInArrow(directions, "component long, v array<double>")
    sums = members.select("component", F.posexplode("v").alias("i", "x")).groupBy("component", "i").agg(F.sum("x").alias("x"))
    centres = (sums.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("c"))
               .select("component", F.transform("c", lambda s: s["x"]).alias("c")))
    product = lambda v, w: F.aggregate(F.zip_with(v, w, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    along = F.try_divide(product("v", "c"), F.sqrt(product("c", "c")))
    # Stored first: a large component's rows may be spread over many tasks only if no grouping by it follows.
    angles = stored(members.join(centres, "component").select("component", along.alias("along")), "angles")
    half = math.cos(math.acos(similarity) / 2) + 1e-9
    return angles.groupBy("component").agg(F.min("along").alias("along")).where(F.col("along") >= half).select("component")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, window: int = WINDOW,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if the passes bring them together and their cosine,
    in doubles, is at least `similarity`. A component holds all vectors
    reachable over links, and its smallest id is kept. In a component that
    lies within half the angle of a link around its centre, all members count
    as linked, so a group of copies larger than a window is counted whole;
    other vectors count the links that the passes find.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite
    entry, are linked with nothing; so are vectors of different lengths. Rows
    that share an id count as one vector. A row without an id is kept, without
    a component. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector"))
    named = rows.where("vec_id is not null").withColumn("digest", F.xxhash64("vector"))
    placed = named.join(windows(sort_keys(named), window), ["vec_id", "digest"]).select("vec_id", "vector", "windows", F.explode("windows").alias("window"))
    found = stored(window_links(placed, similarity), "window-links")
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "vec_id")
    linked = stored(found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(component, "vec_id"), "linked")
    sizes = linked.groupBy("component").agg(F.count("*").alias("size"), F.min("links").alias("least"))
    open_ones = stored(sizes.where("least < size - 1").select("component", "size"), "open")
    members = linked.join(open_ones, "component").select("vec_id", "component")
    full = open_ones.join(fully_linked(named.join(members, "vec_id"), similarity), "component")
    counted = linked.join(full, "component", "left").select("vec_id", "component", F.coalesce(F.col("size") - 1, "links").alias("links"))
    result = named.select("vec_id").distinct().join(counted, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    nameless = rows.where("vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(nameless).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
