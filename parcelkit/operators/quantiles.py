"""Exact order statistics per group without collecting a group.

``percentile``/``median`` keep every distinct value of a group in one buffer,
which breaks on a group holding a large share of the data. Here the k-th
smallest value of each group is found by radix refinement instead: each round
counts the group's values in at most ``buckets`` equal-width ranges of the
current candidate interval (a grouped count with map-side combine), takes a
running sum over those few bucket rows to find the bucket holding rank k, and
narrows the interval to it. Every round shrinks the interval by a factor of
``buckets``, so 64-bit values need at most ``ceil(64 / log2(buckets))`` rounds;
the number of rounds actually run follows from the widest group. No task
holds more than ``buckets`` rows of one group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import store


def kth_smallest(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                 buckets: int = 1 << 16) -> DataFrame:
    """The ``rank``-th smallest ``value`` (1-based) for each row of ``targets``.

    ``values`` holds ``keys`` and an integral ``value`` column (NULLs ignored). It
    is read in every round, so it should come from a written table. ``targets`` holds ``keys``, ``target`` (an id) and ``rank``. Returns
    ``keys``, ``target`` and ``value``.
    """
    keys = list(keys)
    data = values.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_v"))
    bounds = data.groupBy(*keys).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    state = targets.join(bounds, keys).select(
        *keys, "target", "rank", "lo", "hi", F.lit(0).cast("long").alias("below"))
    widest = bounds.agg(F.max(F.col("hi") - F.col("lo"))).first()[0]
    rounds = 0 if widest is None or widest <= 0 else math.ceil(math.log(widest + 1, buckets)) + 1
    for _ in range(rounds):
        width = F.col("hi") - F.col("lo") + 1
        step = F.greatest(F.lit(1).cast("long"), F.ceil(width / F.lit(buckets)).cast("long"))
        st = state.withColumn("step", step)
        counts = (
            data.join(st, keys)
            .filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
            .select(*keys, "target", F.expr("(_v - lo) div step").alias("b"))
            .groupBy(*keys, "target", "b").agg(F.count("*").alias("n"))
        )
        w = Window.partitionBy(*keys, "target").orderBy("b")
        cum = counts.withColumn("upto", F.sum("n").over(w))
        chosen = (
            cum.join(st, [*keys, "target"])
            .filter((F.col("below") + F.col("upto") - F.col("n") < F.col("rank"))
                    & (F.col("below") + F.col("upto") >= F.col("rank")))
            .select(*keys, "target", "rank",
                    (F.col("lo") + F.col("b") * F.col("step")).alias("lo"),
                    F.least(F.col("hi"), F.col("lo") + (F.col("b") + 1) * F.col("step") - 1).alias("hi"),
                    (F.col("below") + F.col("upto") - F.col("n")).alias("below"))
        )
        state = store.materialize(chosen, "order-statistics-state")
    return state.select(*keys, "target", F.col("lo").alias("value"))


def exact_median(values: DataFrame, keys: Sequence[str], value: str, scale: float = 1.0,
                 written: bool = False) -> DataFrame:
    """Median of integral ``value`` per group, divided by ``scale``.

    Odd counts give the middle value; even counts the mean of the two middle
    values (each divided by ``scale`` first). Returns ``keys`` and ``median``.
    Pass ``written=True`` when ``values`` already reads a written table.
    """
    keys = list(keys)
    if not written:
        values = store.materialize(values.select(*keys, value), "median-values")
    sizes = values.groupBy(*keys).agg(F.count(value).alias("n")).filter("n > 0")
    # one rank for an odd count, two for an even one
    ranks = F.array_distinct(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")))
    targets = sizes.select(*keys, F.posexplode(ranks).alias("target", "rank"))
    middle = kth_smallest(values, keys, value, targets)
    return middle.groupBy(*keys).agg(F.avg(F.col("value").cast("double") / F.lit(scale)).alias("median"))
