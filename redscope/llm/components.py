"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redscope.llm.tables import kept


def components(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the smallest id that it is connected to, for every id in the columns of ``edges``.

    In every round each id's neighbours are linked to the smallest of them,
    first the larger neighbours, then the smaller ones, until only stars are
    left.  The number of rounds grows with the logarithm of the ids.  An edge
    from an id to itself is ignored.
    """
    a, b = edges.columns
    stars = kept(edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).where("id > component").distinct(), "graph-edges")
    before = None
    while before != (state := stars.agg(F.count("*"), F.sum(F.xxhash64("id", "component") % (1 << 40))).first()):
        before = state
        both = stars.unionByName(stars.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        larger = both.where("component > id").join(least, "id").select(F.col("component").alias("id"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").where("component > least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        stars = kept(smaller.unionByName(least.withColumnRenamed("least", "component")).distinct(), "graph-edges")
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
