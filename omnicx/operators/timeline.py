"""What had happened before a given instant, per customer, contract or any other key.

Times are UTC microseconds. A key's history is never sorted as a whole: its days
are summed first, and only the rows of one day meet in a window. So a customer
with a large share of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicx.sources import tables

DAY = 86_400_000_000


def day_start(at: Column | str) -> Column:
    """The first microsecond of the UTC day of `at`."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(DAY))


def totals_before(facts: DataFrame, questions: DataFrame, keys: Sequence[str], measures: Sequence[str], at: str = "at") -> DataFrame:
    """`questions` with each measure's sum over the facts of the same keys strictly before the question's `at`.

    `facts` has the keys, `at` and the measures; `questions` has the keys, `at`
    and any other columns. Without earlier facts a sum is 0. Keys that are NULL
    match nothing.
    """
    keys = list(keys)
    asked = questions.select(*keys, at, *[F.lit(0).cast(facts.schema[m].dataType).alias(m) for m in measures],
                             F.struct(*questions.columns).alias("question"))
    told = facts.select(*keys, at, *measures, F.lit(None).cast(asked.schema["question"].dataType).alias("question"))
    rows = tables.stored(told.unionByName(asked).withColumn("day", day_start(at)), "timeline")
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*keys, "day").agg(*[F.sum(m).alias(m) for m in measures])
            .select(*keys, "day", *[F.sum(m).over(earlier_days).alias(f"{m}_days") for m in measures]))
    same_day = Window.partitionBy(*keys, "day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    within = rows.select(*keys, "day", "question", *[F.sum(m).over(same_day).alias(m) for m in measures]).where("question is not null")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return within.join(days, [*keys, "day"], "left").select("question.*", *[(zero(m) + zero(f"{m}_days")).alias(m) for m in measures])
