"""Helpers the corpus operators share: stored steps and Arrow batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicx.sources.tables import work_dir

#: Bits of a number filter: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it ran, and nothing upstream is computed twice.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8, a null as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, schema: str, rows: Callable[[list, list[bytes]], dict[str, pa.Array]],
              step_bytes: int = 16 << 20) -> DataFrame:
    """Apply `rows(ids, texts)` to (doc_id, text) rows in steps of about `step_bytes` of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", step_bytes):
                out = rows(part.column("doc_id").to_pylist(), text_bytes(part.column("text")))
                yield pa.RecordBatch.from_pydict(out)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, step_bytes: int) -> Iterator[pa.RecordBatch]:
    """`batch` cut into runs of rows, so that a step holds a bounded amount of text beside its longest one."""
    rows = max(1, int(batch.num_rows * step_bytes / max(1, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def number_filter(numbers: DataFrame) -> np.ndarray:
    """A bit for each long in the only column, and by chance for some others: it thins out rows before an exact join."""
    slot = F.pmod(numbers[numbers.columns[0]], F.lit(FILTER_BITS)).cast("int")
    found = (numbers.select(F.floor(slot / 8).cast("int").alias("at"), F.call_function("shiftleft", F.lit(1), slot % 8).alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def passing(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bit of each of the `numbers` is set."""
    slot = numbers % FILTER_BITS
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def split_by_numbers(df: DataFrame, number: Column, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of `df` whose `number` may be in the only column of `numbers`, all other rows).

    Rows without a partner in an exact join stay where they are if only the
    first part takes part in it. The first part holds by chance some rows more;
    rows whose `number` is null are in the second. The bits that tell the parts
    apart take 16 MB at most, and no Python worker.
    """
    slot = lambda n: F.pmod(n, F.lit(FILTER_BITS)).cast("int")
    place = lambda n: slot(n).bitwiseAND(32767)
    block, bits = free_name(df, "bit_block"), free_name(df, "bit_map")
    known = numbers[numbers.columns[0]]
    maps = numbers.where(known.isNotNull()).groupBy(F.shiftright(slot(known), 15).alias(block)).agg(F.bitmap_construct_agg(place(known)).alias(bits))
    joined = df.join(F.broadcast(maps), F.shiftright(slot(number), 15) == F.col(block), "left")
    byte = F.conv(F.hex(F.substr(bits, F.shiftright(place(number), 3) + 1, F.lit(1))), 16, 10).cast("int")
    met = F.coalesce(F.call_function("shiftright", byte, place(number) % 8).bitwiseAND(1) == 1, F.lit(False))
    return joined.where(met).select(*[df[c] for c in df.columns]), joined.where(~met).select(*[df[c] for c in df.columns])


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected `edges` (a, b); component is its smallest node.

    Each pass maps every node to the smallest node next to it and contracts
    the graph accordingly, so the number of passes grows with the logarithm
    of the longest chain. Every pass aggregates before it shuffles and is
    stored, so a node with millions of neighbours is no special case.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low")), "low")
        if labels is None:
            labels = low.select("node", F.col("low").alias("component"))
        else:
            step = low.select(F.col("node").alias("component"), "low")
            labels = stored(labels.join(step, "component", "left")
                            .select("node", F.coalesce("low", "component").alias("component")), "labels")
        a, b = (low.select(F.col("node").alias(c), F.col("low").alias(f"low_{c}")) for c in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").where("low_a <> low_b")
                       .select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).distinct(), "edges")
    return labels


_BUILT: dict[str, tuple] = {}


def built_once(source: object, build: Callable):
    """`build(source)`, kept between the tasks of a worker until another source comes.

    What other stages built goes first, so that the caches of a long pipeline
    never lie in a worker side by side.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else None
    for name in [k for k, (_, _, used) in _BUILT.items() if used != stage and k != build.__qualname__]:
        del _BUILT[name]
        pa.default_memory_pool().release_unused()
    known = _BUILT.get(build.__qualname__)
    built = known[1] if known and known[0] is source else build(source)
    _BUILT[build.__qualname__] = (source, built, stage)
    return built
