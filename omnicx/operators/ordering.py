"""Positions and ranks in a global order, without one task that holds all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicx.sources import tables


def offsets_before(parts: DataFrame, part: str, *measures: str) -> DataFrame:
    """(part, before_<measure> ...): each measure summed over all earlier parts.

    `parts` has one row per partition of a sorted table, so its size is that
    of the cluster's work list and one task can go through it.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"before_{m}") for m in measures])


def range_sorted(df: DataFrame, order: list[Column | str], part: str, at: str, parts: int | None = None) -> DataFrame:
    """`df` stored in `order`, with the number of each row's range partition and its place there, from 0.

    The order should tell all rows apart, or equal rows end up in one partition.
    Spark chooses the number of partitions by their size unless `parts` is given.
    """
    dealt = df.repartitionByRange(*order) if parts is None else df.repartitionByRange(parts, *order)
    number = F.spark_partition_id()
    placed = (dealt.sortWithinPartitions(*order)
              .withColumn(at, F.monotonically_increasing_id() - F.shiftleft(number.cast("long"), 33)).withColumn(part, number))
    return tables.stored(placed, "sorted")


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """`df` with each row's place in `order` over the whole table, from 0.

    The rows are sorted by range partitions; a place is the row's place in its
    partition plus the rows of the partitions before.
    """
    part, at = f"{name}_part", f"{name}_at"
    rows = range_sorted(df, order, part, at)
    counts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    return (rows.join(F.broadcast(offsets_before(counts, part, "rows")), part)
            .withColumn(name, F.col("before_rows") + F.col(at)).select(*df.columns, name))


def with_rank(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """`df` with each row's rank by falling `value`: equal values share one, the following are skipped, NULL has none.

    Only the distinct values are put in order, each with its number of rows.
    """
    part, at = f"{name}_part", f"{name}_at"
    values = range_sorted(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows")), [F.desc(value)], part, at)
    before = offsets_before(values.groupBy(part).agg(F.sum("rows").alias("rows")), part, "rows")
    higher = Window.partitionBy(part).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (values.withColumn("higher", F.coalesce(F.sum("rows").over(higher), F.lit(0))).join(F.broadcast(before), part)
             .select(value, (F.col("before_rows") + F.col("higher") + 1).alias(name)))
    return df.join(ranks, value, "left").select(*df.columns, name)
