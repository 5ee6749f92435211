"""Strictly-prior per-entity history features without per-entity hot spots.

For every event of an entity (a user or a host) the features look only at the
entity's events with a strictly smaller time: how many there were, how many
distinct destinations they reached, and how long ago the latest one was.

A window partitioned by entity would put a service account that sources a
tenth of the log into one task, and joining features back to the events would
shuffle the log several times.  Instead the events are shuffled once.  An
entity with few events stays together; a busy one is cut into days.  Small
rows tell each of its days what the day's own events cannot: the totals of the
earlier days, and which destinations were seen on them.  They sort before the
events of the day, so running totals over strictly earlier rows give every
feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redscope.functions.features import floor_div
from redscope.operators.sampling import materialise

BUCKET_SECONDS = 86400
# Entities with more events than this are cut into days.
WHOLE_EVENTS = 500_000
_SMALLEST_TIME = -(2**63)


def _known(events: Column, destinations: Column, last: Column) -> Column:
    return F.struct(events.cast("bigint").alias("events"), destinations.cast("bigint").alias("destinations"),
                    last.cast("bigint").alias("last")).alias("_known")


def _earlier_days(visits: DataFrame, entity: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Per (entity, day): the totals of the entity's earlier days, and the destinations seen on them."""
    visits = visits.withColumn("_first", F.min("_day").over(Window.partitionBy(entity, target)))
    days = visits.groupBy(entity, "_day").agg(
        F.sum("_n").alias("_n"), F.count_if(F.col("_first") == F.col("_day")).alias("_new"), F.max("_last").alias("_last"))
    earlier = Window.partitionBy(entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(entity, "_day", _known(*[f(c).over(earlier) for f, c in ((F.sum, "_n"), (F.sum, "_new"), (F.max, "_last"))]))
    nothing = F.lit(None)
    return totals.filter("_known.events IS NOT NULL"), visits.filter("_first < _day").select(
        entity, "_day", target, _known(nothing, nothing, nothing))


def prior_history(events: DataFrame, entity: str, target: str = "destination_computer",
                  time_col: str = "event_time", bucket_seconds: int = BUCKET_SECONDS,
                  whole_events: int = WHOLE_EVENTS, log: DataFrame | None = None) -> DataFrame:
    """Events with prior_events, prior_destinations and seconds_since_last per ``entity``.

    ``log`` holds the same events, for callers whose ``events`` carry further
    columns that are costly to compute: busy entities are looked up there.
    """
    complete = F.col(entity).isNotNull() & F.col(time_col).isNotNull()
    past = (events if log is None else log).filter(complete)
    busy = F.broadcast(materialise(past.groupBy(entity).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > whole_events)
                                   .select(entity, F.lit(True).alias("_busy"))))
    day = F.when(F.col("_busy"), floor_div(time_col, bucket_seconds)).alias("_day")
    visits = materialise(past.join(busy, entity).groupBy(entity, day, target).agg(
        F.count(F.lit(1)).alias("_n"), F.max(time_col).alias("_last")))
    rows = events.filter(complete).join(busy, entity, "left").select(*events.columns, day)
    for more in _earlier_days(visits, entity, target):
        rows = rows.unionByName(more, allowMissingColumns=True)

    is_event = F.col("_known").isNull()
    is_total = F.col("_known.events").isNotNull()
    sighting = F.row_number().over(Window.partitionBy(entity, "_day", target, is_total).orderBy(time_col)) == 1
    # One shuffle serves both windows.
    rows = rows.repartition(entity, "_day").withColumn(
        "_new", F.when(is_event, sighting.cast("int")).otherwise(F.coalesce("_known.destinations", F.lit(0))))
    # Nothing is earlier than the smallest time, and subtracting from it would overflow.
    time = F.when(F.col(time_col).isNotNull(), F.greatest(F.col(time_col), F.lit(_SMALLEST_TIME + 1)))
    before = Window.partitionBy(entity, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    count = F.when(is_event, 1).otherwise(F.coalesce("_known.events", F.lit(0)))
    last = F.max(F.coalesce("_known.last", time_col)).over(before)
    return rows.select(
        *events.columns, "_known",
        F.coalesce(F.sum(count).over(before), F.lit(0)).cast("bigint").alias("prior_events"),
        F.coalesce(F.sum("_new").over(before), F.lit(0)).cast("bigint").alias("prior_destinations"),
        (F.col(time_col) - last).cast("bigint").alias("seconds_since_last"),
    ).filter("_known IS NULL").drop("_known")
