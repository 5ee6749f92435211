"""Tables written between the steps of a job, and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope.config import fresh_work_dir
from redscope.sources.tables import table_path

# Lookup tables of at most this many short rows are broadcast; larger ones are joined by a shuffle.
SMALL_ROWS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the files, so nothing is computed twice and a lost
    executor costs only its running tasks.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a written lookup table for broadcast if it is small enough."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def row_number_parts() -> Column:
    """The part of a ``monotonically_increasing_id`` that names the partition."""
    return F.shiftright("row_no", 33)


def gapless(df: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``row_no`` order.

    ``row_no`` must be a stored ``monotonically_increasing_id``.  Rows are
    counted within each (group, written partition), so a large group is spread
    over many tasks; a small table of counts gives each of them its offset.
    """
    df = df.withColumn("_part", row_number_parts())
    counts = df.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("row_no")) - 1
    return df.withColumn("_inside", inside).join(offsets, [group, "_part"]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")
