"""How the alert queue is worked off: waiting times and backlog, from what analysts did and when.

Alerts have the recommendation tier of their rule-based risk.  An entry of the
triage log counts when its alert exists, it is not older than the alert, and
its action is known; the others go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.tiers import ESCALATE, INVESTIGATE, LOWER_PRIORITY, alert_risk, recommendation
from redscope.plans.alerts import TRIAGE_TIERS_SQL
from redscope.schemas import TRIAGE
from redscope.sources import sinks, tables

ACTIONS = ["assigned", "closed", "reopened"]
TIERS = [ESCALATE, INVESTIGATE, LOWER_PRIORITY]


def tiered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.alert_queue(spark, data_dir).select("alert_id", "created_at", recommendation(alert_risk()).alias("triage_recommendation"))


def valid_entries(spark: SparkSession, data_dir: str, output_dir: str | None) -> DataFrame:
    """The valid triage entries with their alert's time and tier; the others are written below ``output_dir``."""
    out = output_dir or config.fresh_work_dir(spark, "triage")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.TRIAGE_LOG), tables.table_path(data_dir, tables.ALERT_QUEUE))
    entries = tables.triage_log(spark, data_dir).join(tiered_alerts(spark, data_dir), "alert_id", "left")
    valid = F.coalesce(F.col("action").isin(ACTIONS) & (F.col("acted_at") >= F.col("created_at")), F.lit(False))
    reason = F.when(F.col("created_at").isNull(), "unknown_alert").when(F.col("acted_at") < F.col("created_at"), "before_alert").otherwise("unknown_action")
    sinks.write_table(entries.filter(~valid).select(*TRIAGE.fieldNames(), reason.alias("reason")), f"{out}/quarantine")
    return entries.filter(valid)


def _seconds(interval: str) -> Column:
    """The length of an interval, free of any time zone."""
    units = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(unit), F.col(interval)) * n for unit, n in units.items()), F.lit(0)).cast("double")


def _interpolated(value: str, q: float) -> Column:
    """The linearly interpolated quantile as a weighted sum of the two ordered values beside it (``place`` of ``closed``)."""
    distance = F.abs(F.col("place") - q * (F.col("closed") - 1))
    return F.sum(F.when(distance < 1, F.col(value) * (1 - distance)))


def time_to_triage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per day and tier: alerts, closed ones, and the median and 90 % quantile of the seconds to the first closing."""
    closed = valid_entries(spark, data_dir, output_dir).filter(F.col("action") == "closed")
    waits = closed.groupBy("alert_id").agg(F.min(F.col("acted_at") - F.col("created_at")).alias("wait")).withColumn("wait", _seconds("wait"))
    alerts = tiered_alerts(spark, data_dir).join(waits, "alert_id", "left").withColumn("day", F.to_date("created_at"))
    group = ["day", "triage_recommendation"]
    # Ordered windows spill to disk, while a percentile keeps a whole group in memory.
    ordered = alerts.withColumns({
        "place": F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_last("wait"))) - 1,
        "closed": F.count("wait").over(Window.partitionBy(*group))})
    return ordered.groupBy(*group).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("closed").alias("closed"),
        _interpolated("wait", 0.5).alias("median_seconds"), _interpolated("wait", 0.9).alias("p90_seconds"))


_VALID_SQL = f"""
t AS (SELECT a.alert_id, a.created_at, r.triage_recommendation FROM alert_queue a JOIN ({TRIAGE_TIERS_SQL}) r USING (alert_id)),
v AS (SELECT l.*, t.created_at, t.triage_recommendation FROM triage_log l JOIN t USING (alert_id)
      WHERE acted_at >= created_at AND action IN ('assigned', 'closed', 'reopened'))"""

TIME_TO_TRIAGE_SQL = f"""
WITH {_VALID_SQL},
w AS (SELECT alert_id, date_diff('microsecond', min(created_at), min(acted_at)) / 1e6 AS wait FROM v WHERE action = 'closed' GROUP BY alert_id)
SELECT CAST(created_at AS DATE) AS day, triage_recommendation, count(*) AS alerts, count(wait) AS closed,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM t LEFT JOIN w USING (alert_id) GROUP BY ALL
"""


def queue_backlog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per hour and tier: alerts raised, and alerts still open at the hour's end.

    Each alert opens once; a closing or reopening counts when it changes the
    alert's state.  The backlog is the running sum of these changes per hour.
    """
    entries = valid_entries(spark, data_dir, output_dir)
    decisive = entries.filter(F.col("action") != "assigned")
    before = F.lag("action", 1, "reopened").over(Window.partitionBy("alert_id").orderBy("acted_at", "entry_id"))
    changes = decisive.withColumn("before", before).filter("action != before").select(
        "triage_recommendation", F.col("acted_at").alias("at"), F.lit(0).alias("raised"),
        F.when(F.col("action") == "closed", -1).otherwise(1).alias("change"))
    raised = tiered_alerts(spark, data_dir).select("triage_recommendation", F.col("created_at").alias("at"), F.lit(1).alias("raised"), F.lit(1).alias("change"))
    hourly = raised.unionByName(changes).groupBy("triage_recommendation", F.window("at", "1 hour").alias("hour")).agg(
        F.sum("raised").alias("raised"), F.sum("change").alias("change")).withColumn("hour_start", F.col("hour.start"))
    # An assignment changes nothing, but the table goes on until the last entry.
    ends = raised.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    acted = entries.agg(F.max("acted_at")).first()[0]
    if ends["first"] is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, triage_recommendation string, raised bigint, backlog bigint")
    first, last = (t.replace(minute=0, second=0, microsecond=0) for t in (ends["first"], max(filter(None, (ends["last"], acted)))))
    hours = spark.range(int((last - first).total_seconds()) // 3600 + 1).select(
        (F.lit(first.isoformat(" ")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"),
        F.explode(F.array(*map(F.lit, TIERS))).alias("triage_recommendation"))
    so_far = Window.partitionBy("triage_recommendation").orderBy("hour_start")
    return hours.join(hourly, ["hour_start", "triage_recommendation"], "left").select(
        "hour_start", "triage_recommendation", F.coalesce("raised", F.lit(0)).cast("bigint").alias("raised"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("backlog"))


QUEUE_BACKLOG_SQL = f"""
WITH {_VALID_SQL},
s AS (SELECT alert_id, triage_recommendation, created_at AS moment, -1 AS entry_id, true AS open FROM t
      UNION ALL SELECT alert_id, triage_recommendation, acted_at, entry_id, action = 'reopened' FROM v WHERE action <> 'assigned'),
i AS (SELECT *, lead(moment) OVER (PARTITION BY alert_id ORDER BY moment, entry_id) AS until FROM s),
h AS (SELECT unnest(generate_series(date_trunc('hour', (SELECT min(created_at) FROM t)),
        date_trunc('hour', greatest((SELECT max(created_at) FROM t), (SELECT max(acted_at) FROM v))), INTERVAL 1 HOUR)) AS hour_start),
g AS (SELECT hour_start, triage_recommendation FROM h, (SELECT unnest(['{ESCALATE}', '{INVESTIGATE}', '{LOWER_PRIORITY}']) AS triage_recommendation))
SELECT CAST(hour_start AS TIMESTAMP) AS hour_start, triage_recommendation,
       (SELECT count(*) FROM t WHERE t.triage_recommendation = g.triage_recommendation AND date_trunc('hour', created_at) = g.hour_start) AS raised,
       (SELECT count(*) FROM i WHERE i.triage_recommendation = g.triage_recommendation AND open AND moment < g.hour_start + INTERVAL 1 HOUR
          AND (until IS NULL OR until >= g.hour_start + INTERVAL 1 HOUR)) AS backlog
FROM g
"""
