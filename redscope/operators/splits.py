"""Exact order statistics and time-based splits.

Quantiles here are exact and linearly interpolated (position q x (m - 1) on
the sorted list of m values, repeats counted).  ``percentile`` would buffer
every value of a group in one task, so values are first collapsed to
(value, multiplicity) cells; when there are many distinct values the cells
are range-bucketed by approximate quantiles and only the bucket holding a
wanted rank is ordered.  The few order statistics come back to the driver as
literals, which then serve as static split bounds Catalyst can push down.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redscope.config import SINGLE_WINDOW_CELL_LIMIT
from redscope.operators.labeling import fits_in

RANGE_COUNT = 1024


def order_statistics(df: DataFrame, col: str, ranks: list[int], weight: str | None = None) -> dict[int, float]:
    """Values at 0-based ``ranks`` of ``col`` sorted ascending (repeats counted).

    With ``weight``, each row of ``df`` stands for that many equal values.
    """
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    cells = df.groupBy(F.col(col).alias("v")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
    if fits_in(cells, SINGLE_WINDOW_CELL_LIMIT):
        w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        cum = cells.withColumn("_hi", F.sum("n").over(w)).withColumn("_lo", F.col("_hi") - F.col("n"))
    else:
        probs = [i / RANGE_COUNT for i in range(1, RANGE_COUNT)]
        q = cells.agg(F.percentile_approx("v", probs, 10 * RANGE_COUNT).alias("q")).collect()[0]["q"] or []
        edges = [float("-inf")] + sorted({float(x) for x in q}) + [float("inf")]
        ranged = Bucketizer(splits=edges, inputCol="v", outputCol="_r").transform(
            cells.withColumn("v", F.col("v").cast("double"))
        )
        totals = ranged.groupBy("_r").agg(F.sum("n").alias("_rn"))
        before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.withColumn("_off", F.coalesce(F.sum("_rn").over(before), F.lit(0)))
        w = Window.partitionBy("_r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        cum = (
            ranged.join(F.broadcast(offsets), "_r")
            .withColumn("_hi", F.col("_off") + F.sum("n").over(w))
            .withColumn("_lo", F.col("_hi") - F.col("n"))
        )
    hit = None
    for r in wanted:
        term = (F.col("_lo") <= F.lit(r)) & (F.lit(r) < F.col("_hi"))
        hit = term if hit is None else hit | term
    rows = cum.filter(hit).select("v", "_lo", "_hi").collect()
    out: dict[int, float] = {}
    for row in rows:
        for r in wanted:
            if row["_lo"] <= r < row["_hi"]:
                out[r] = float(row["v"])
    return out


def interpolated_quantiles(df: DataFrame, col: str, probs: list[float], count: int,
                           weight: str | None = None) -> list[float | None]:
    """Linearly interpolated quantiles of ``col`` over ``count`` values (None when empty)."""
    if count <= 0:
        return [None for _ in probs]
    positions = [p * (count - 1) for p in probs]
    ranks = []
    for pos in positions:
        ranks += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(df, col, ranks, weight)
    out = []
    for pos in positions:
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = stats[lo], stats[hi]
        out.append(a + (b - a) * (pos - lo))
    return out


def window_label(t: Column, a: float, b: float) -> Column:
    """'train' for t <= a, 'validation' for a < t <= b, 'test' above b."""
    return (
        F.when(t <= F.lit(a), F.lit("train"))
        .when(t <= F.lit(b), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
