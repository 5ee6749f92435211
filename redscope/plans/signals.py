"""What lies behind the red-team signals: who connects to where, and which feature values hold up over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope.functions.features import auth_feature_columns, day_index
from redscope.plans.history import labelled_events, log_period
from redscope.plans.periods import period_bounds
from redscope.plans.sql_fragments import LABELLED_CTE
from redscope.schemas import AUTH_FEATURES

RELATIONSHIP = ["source_user", "source_computer", "destination_computer"]
# Days that share one bitmap.
BITS = 64


def auth_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source user, source and destination computer: events, active days, first and last time, red-team events.

    Active days are bits that partial results combine with a bitwise or, so a
    busy relationship shrinks to one row per task before any shuffle.
    """
    day = day_index()
    bit = F.expr(f"shiftleft(1L, CAST(pmod(day, {BITS}) AS INT))")
    events = labelled_events(spark, data_dir).select(*RELATIONSHIP, "event_time", "is_redteam", day.alias("day"))
    spans = events.groupBy(*RELATIONSHIP, F.floor(F.col("day") / BITS).alias("span")).agg(
        F.count(F.lit(1)).alias("events"), F.bit_or(bit).alias("days"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"), F.count_if("is_redteam").alias("redteam"))
    return spans.groupBy(*RELATIONSHIP).agg(
        F.sum("events").alias("events"), F.sum(F.bit_count("days")).cast("bigint").alias("active_days"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("redteam").alias("redteam"))


AUTH_RELATIONSHIPS_SQL = f"""
WITH {LABELLED_CTE}
SELECT source_user, source_computer, destination_computer, count(*) AS events,
       count(DISTINCT floor(event_time / 86400)) AS active_days, min(event_time) AS first_time, max(event_time) AS last_time,
       CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS redteam
FROM labelled GROUP BY ALL
"""


def signal_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature value and period: events, red-team events and accounts, and how much more red-team than usual (lift).

    Events collapse to feature combinations first, together with the account if
    they are red-team, which is rare; only those rows are expanded to one per feature.
    """
    bounds, _ = period_bounds(spark, data_dir)
    schema = "feature string, value string, period string, events bigint, redteam bigint, redteam_users bigint, lift double"
    if bounds is None:
        return spark.createDataFrame([], schema)
    events = labelled_events(spark, data_dir).filter(F.col("event_time") <= bounds[2])
    account = F.when(F.col("is_redteam"), F.col("source_user")).alias("account")
    cells = events.select(log_period(*bounds).alias("period"), account, *auth_feature_columns()).groupBy(
        "period", "account", *AUTH_FEATURES).agg(F.count(F.lit(1)).alias("n"))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in AUTH_FEATURES])
    redteam = F.sum(F.when(F.col("account").isNotNull(), F.col("n")).otherwise(0))
    found = cells.select("period", "account", "n", F.inline(values)).groupBy("feature", "value", "period").agg(
        F.sum("n").alias("events"), redteam.alias("redteam"), F.count_distinct("account").alias("redteam_users"))
    whole = Window.partitionBy("feature", "period")
    usual = F.sum("redteam").over(whole) / F.sum("events").over(whole)
    return found.select("feature", "value", "period", "events", "redteam", "redteam_users",
                        F.try_divide(F.col("redteam") / F.col("events"), usual).alias("lift"))


def _signal_stability_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, period, is_redteam, source_user FROM p" for f in AUTH_FEATURES)
    return f"""
WITH {LABELLED_CTE},
q AS (SELECT quantile_cont(event_time, 0.5) AS a, quantile_cont(event_time, 0.75) AS b, max(event_time) AS last
      FROM labelled WHERE is_redteam),
p AS (SELECT l.*, CASE WHEN event_time <= a THEN 'train' WHEN event_time <= b THEN 'validation' ELSE 'test' END AS period
      FROM labelled l, q WHERE event_time <= last),
t AS (SELECT period, count(*) FILTER (WHERE is_redteam) / count(*) AS usual FROM p GROUP BY period),
v AS (SELECT feature, value, period, count(*) AS events, count(*) FILTER (WHERE is_redteam) AS redteam,
             count(DISTINCT CASE WHEN is_redteam THEN source_user END) AS redteam_users
      FROM ({parts}) GROUP BY ALL)
SELECT feature, value, period, events, CAST(redteam AS BIGINT) AS redteam, redteam_users,
       CASE WHEN usual > 0 THEN redteam / events / usual END AS lift
FROM v JOIN t USING (period)
"""


SIGNAL_STABILITY_SQL = _signal_stability_sql()
