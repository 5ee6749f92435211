"""Structured Streaming jobs over arriving authentication logs and alerts.

Sources are file streams (new Parquet files landing in a folder).  Every
query writes through a checkpointed sink, so a restart resumes after the last
committed micro-batch and never loses or doubles an event:

* row-wise jobs (featurise + score, label) use the exactly-once file sink;
* running counters add each micro-batch to the version of their state table
  that the batch before it wrote, so a replayed batch counts once and late or
  out-of-order rows still count in the right group;
* the bounded uniform sample counts the copies of each distinct row in a
  streaming aggregation, so every occurrence gets the same seeded uniform as in
  the batch draw; the k smallest are merged per micro-batch into a state table.

State tables have two folders that the batches overwrite in turn.

``run_available`` drives a query to the end of the currently available input
(``trigger(availableNow=True)``); a continuously running deployment uses a
processing-time trigger with the same code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from redscope import config
from redscope.functions.features import auth_feature_columns, hour_start
from redscope.functions.hashing import content_key, seeded_uniform
from redscope.functions.missing import integer_time
from redscope.functions.scorecard import load_scorecard
from redscope.functions.tiers import ESCALATE, INVESTIGATE, LOWER_PRIORITY, recommendation
from redscope.models import logistic
from redscope.operators import labeling, quality, sampling
from redscope.plans import models
from redscope.plans.sql_fragments import LABELLED_CTE, alert_score_sql, auth_score_sql
from redscope.schemas import ALERT, AUTH_CLASSES, AUTH_COLUMNS, AUTH_RAW
from redscope.sources import sinks, tables

FEATURE_OUTPUT = ["time", "authentication_type", "logon_type", "orientation", "success", "hour_of_day",
                  "machine_account", "same_computer"]

_FEATURES_SQL = ("time, authentication_type, logon_type, orientation, success, CAST(hour_of_day AS BIGINT) AS hour_of_day, "
                 "machine_account, same_computer")

# Final results of the streams equal these batch statements over the whole tables.
STREAM_SCORE_AUTH_LOG_SQL = f"""
WITH {LABELLED_CTE}
SELECT {_FEATURES_SQL}, {auth_score_sql('l')} AS redteam_score FROM labelled l
"""

STREAM_LABEL_AUTH_LOG_SQL = f"""
WITH {LABELLED_CTE}
SELECT {_FEATURES_SQL}, CASE WHEN is_redteam THEN 'redteam' ELSE 'normal' END AS redteam FROM labelled
"""

STREAM_PREPARE_COUNTERS_SQL = f"""
WITH {LABELLED_CTE}
SELECT CAST(count(*) AS BIGINT) AS auth_events_scanned,
       CAST((SELECT count(*) FROM auth_log) - count(*) AS BIGINT) AS rows_rejected,
       CAST(count(*) FILTER (WHERE is_redteam) AS BIGINT) AS redteam_events_matched,
       CAST(count(*) FILTER (WHERE NOT is_redteam) AS BIGINT) AS normal_events_seen
FROM labelled
"""

STREAM_TRIAGE_ALERTS_SQL = f"""
SELECT alert_id, created_at, p AS actionable_probability,
       CASE WHEN p >= 0.8 THEN '{ESCALATE}' WHEN p >= 0.5 THEN '{INVESTIGATE}' ELSE '{LOWER_PRIORITY}' END
         AS triage_recommendation
FROM (SELECT alert_id, created_at, {alert_score_sql('s')} AS p FROM alert_queue s)
"""


# ---------------------------------------------------------------------------
# Sources and drivers


def file_stream(spark: SparkSession, source_dir: str, pattern: str, schema,
                max_files: int = config.STREAM_FILES_PER_BATCH) -> DataFrame:
    """A stream of rows from Parquet files, or folders of part files, named like ``pattern`` in ``source_dir``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}*")


def auth_stream(spark: SparkSession, source_dir: str, pattern: str = "auth_log.parquet",
                max_files: int = config.STREAM_FILES_PER_BATCH) -> DataFrame:
    return file_stream(spark, source_dir, pattern, AUTH_RAW, max_files)


def alert_stream(spark: SparkSession, source_dir: str, pattern: str = "alert_queue.parquet",
                 max_files: int = config.STREAM_FILES_PER_BATCH) -> DataFrame:
    return file_stream(spark, source_dir, pattern, ALERT, max_files)


def run_available(queries: list) -> None:
    """Wait until every query has processed all input available at its start."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def _batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                mode: str = "append"):
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _quarantine(raw: DataFrame) -> DataFrame:
    return quality.rejected_auth(raw)


# ---------------------------------------------------------------------------
# Row-wise jobs


def start_score_auth(raw_stream: DataFrame, weights: DataFrame, out: str, available_now: bool = True) -> list:
    """Start featurise-and-score (accepted rows) and quarantine (rejected rows) file-sink queries."""
    card = load_scorecard(weights, "auth")
    scored = quality.accepted_auth(raw_stream).select("time", *auth_feature_columns()).withColumn(
        "redteam_score", card.score())
    return [
        _file_sink(scored, f"{out}/scored", f"{out}/_checkpoints/scored", available_now),
        _file_sink(_quarantine(raw_stream), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now),
    ]


def stream_score_auth_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scorecard scores of the log read as a stream; returns the committed sink."""
    out = output_dir or config.fresh_work_dir(spark, "stream-score")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.AUTH_LOG))
    run_available(start_score_auth(auth_stream(spark, data_dir), tables.feature_weights(spark, data_dir), out))
    return spark.read.parquet(f"{out}/scored")


def start_label_auth(raw_stream: DataFrame, keys_raw: DataFrame, out: str, available_now: bool = True) -> list:
    """Start the stream-static key match (broadcast keys when bounded) and quarantine queries."""
    events = quality.accepted_auth(raw_stream)
    marked = labeling.attach_redteam(events, keys_raw)
    rows = marked.select("time", *auth_feature_columns(),
                         F.when(F.col("is_redteam"), "redteam").otherwise("normal").alias("redteam"))
    return [
        _file_sink(rows, f"{out}/labelled", f"{out}/_checkpoints/labelled", available_now),
        _file_sink(_quarantine(raw_stream), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now),
    ]


def stream_label_auth_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Identifier-free labelled feature rows of the log read as a stream."""
    out = output_dir or config.fresh_work_dir(spark, "stream-label")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.AUTH_LOG))
    run_available(start_label_auth(auth_stream(spark, data_dir), tables.redteam_keys(spark, data_dir), out))
    return spark.read.parquet(f"{out}/labelled")


def start_triage_alerts(alerts: DataFrame, weights: DataFrame, out: str, available_now: bool = True) -> list:
    card = load_scorecard(weights, "alert")
    scored = alerts.select("alert_id", "created_at", card.score().alias("actionable_probability"))
    scored = scored.withColumn("triage_recommendation", recommendation("actionable_probability"))
    return [_file_sink(scored, f"{out}/scored", f"{out}/_checkpoints/scored", available_now)]


def stream_triage_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alert scorecard probability and tier for every arriving alert."""
    out = output_dir or config.fresh_work_dir(spark, "stream-triage")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.ALERT_QUEUE))
    run_available(start_triage_alerts(alert_stream(spark, data_dir), tables.feature_weights(spark, data_dir), out))
    return spark.read.parquet(f"{out}/scored")


def start_score_text(records: DataFrame, model_path: str, threshold: float, out: str, available_now: bool = True) -> list:
    """Start scoring arriving text records with a saved model, and the quarantine of rejected ones."""
    model = logistic.load(model_path, records.sparkSession, AUTH_CLASSES)
    return [
        _file_sink(models.score_raw_log(model, records, threshold), f"{out}/scored", f"{out}/_checkpoints/scored", available_now),
        _file_sink(_quarantine(records), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now),
    ]


def stream_score_text_log(spark: SparkSession, folder: str, model_path: str, threshold_artifact: str, output_dir: str | None = None,
                          max_files: int = config.STREAM_FILES_PER_BATCH) -> DataFrame:
    """Score the text log files that arrive in a folder, plain or gzip, with a tuned model and its saved threshold.

    A restart with the same output folder goes on after the last committed files.
    """
    out = output_dir or config.fresh_work_dir(spark, "stream-text")
    sinks.ensure_distinct_paths(out, folder, model_path, threshold_artifact)
    threshold = models.resolve_threshold(spark, artifact_path=threshold_artifact)
    run_available(start_score_text(tables.stream_auth_text(spark, folder, max_files), model_path, threshold, out))
    return spark.read.parquet(f"{out}/scored")


# ---------------------------------------------------------------------------
# State tables


def _write_version(rows: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write the state after a batch over the one of the batch before last."""
    rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state_dir}/version={batch_id % 2}")


def _read_version(spark: SparkSession, state_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest state, or the newest that a batch older than ``before`` wrote; no rows when there is none."""
    try:
        versions = spark.read.schema(f"{schema}, batch bigint, version int").parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no batch has arrived yet
    older = versions if before is None else versions.filter(F.col("batch") < before)
    newest = older.agg(F.max(F.struct("batch", "version")).alias("at")).first()["at"]
    if newest is None:
        return spark.createDataFrame([], schema)
    # Only this version's folder is read, as the other one may be overwritten meanwhile.
    return spark.read.schema(schema).parquet(f"{state_dir}/version={newest['version']}")


def _running_sums(state_dir: str, keys: str, sums: str, build: Callable[[DataFrame], DataFrame]):
    """foreachBatch function that adds ``build(batch)`` to the state's ``sums`` per ``keys`` (both typed column lists)."""
    schema = f"{keys}, {sums}" if keys else sums
    names, added = ([c.split()[0] for c in part.split(", ") if c] for part in (keys, sums))

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _read_version(batch.sparkSession, state_dir, schema, before=batch_id)
        rows = before.unionByName(build(batch).select(*names, *added))
        _write_version(rows.groupBy(*names).agg(*[F.sum(c).alias(c) for c in added]), state_dir, batch_id)

    return write


COUNTER_SUMS = "scanned bigint, matched bigint, rejected bigint"
VOLUME_KEYS, VOLUME_SUMS = "day date, triage_recommendation string", "alerts bigint, untriaged bigint"
HOURLY_KEYS, HOURLY_SUMS = "hour_start bigint", "events bigint, alerts bigint"


def start_prepare_counters(raw_stream: DataFrame, keys_raw: DataFrame, out: str, available_now: bool = True) -> list:
    def build(batch: DataFrame) -> DataFrame:
        marked = labeling.attach_redteam(quality.with_auth_quality(batch), keys_raw)
        accepted = F.col("reason").isNull()
        return marked.agg(F.count_if(accepted).alias("scanned"), F.count_if(accepted & F.col("is_redteam")).alias("matched"),
                          F.count_if(~accepted).alias("rejected"))

    return [_batch_sink(raw_stream, _running_sums(f"{out}/counters", "", COUNTER_SUMS, build),
                        f"{out}/_checkpoints/counters", available_now)]


def prepare_counters_state(spark: SparkSession, out: str) -> DataFrame:
    state = _read_version(spark, f"{out}/counters", COUNTER_SUMS)
    row = state.agg(F.sum("scanned").alias("s"), F.sum("matched").alias("m"), F.sum("rejected").alias("r"))
    return row.select(
        F.coalesce("s", F.lit(0)).cast("bigint").alias("auth_events_scanned"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.coalesce("m", F.lit(0)).cast("bigint").alias("redteam_events_matched"),
        (F.coalesce("s", F.lit(0)) - F.coalesce("m", F.lit(0))).cast("bigint").alias("normal_events_seen"),
    )


def stream_prepare_counters(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running preparation counters over the log read as a stream (final state)."""
    out = output_dir or config.fresh_work_dir(spark, "stream-counters")
    run_available(start_prepare_counters(auth_stream(spark, data_dir), tables.redteam_keys(spark, data_dir), out))
    return prepare_counters_state(spark, out)


def start_alert_volume(alerts: DataFrame, weights: DataFrame, out: str, available_now: bool = True) -> list:
    from redscope.plans.alerts import volume_per_day

    card = load_scorecard(weights, "alert")

    def build(batch: DataFrame) -> DataFrame:
        return volume_per_day(batch.withColumn("actionable_probability", card.score()))

    return [_batch_sink(alerts, _running_sums(f"{out}/volume", VOLUME_KEYS, VOLUME_SUMS, build),
                        f"{out}/_checkpoints/volume", available_now)]


def alert_volume_state(spark: SparkSession, out: str) -> DataFrame:
    return _read_version(spark, f"{out}/volume", f"{VOLUME_KEYS}, {VOLUME_SUMS}")


def stream_alert_volume_per_day(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alert volume per day and tier over the alert stream; late alerts count in their own day."""
    out = output_dir or config.fresh_work_dir(spark, "stream-volume")
    run_available(start_alert_volume(alert_stream(spark, data_dir), tables.feature_weights(spark, data_dir), out))
    return alert_volume_state(spark, out)


def start_hourly_alerts(raw_stream: DataFrame, weights: DataFrame, out: str, threshold: float,
                        available_now: bool = True) -> list:
    card = load_scorecard(weights, "auth")

    def build(batch: DataFrame) -> DataFrame:
        events = quality.accepted_auth(batch)
        scored = events.select(hour_start().alias("hour_start"), *auth_feature_columns()).withColumn(
            "score", card.score())
        flagged = ~F.isnan("score") & (F.col("score") >= F.lit(float(threshold)))
        return scored.groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"), F.count_if(flagged).alias("alerts"))

    return [_batch_sink(raw_stream, _running_sums(f"{out}/hourly", HOURLY_KEYS, HOURLY_SUMS, build),
                        f"{out}/_checkpoints/hourly", available_now)]


def hourly_alert_state(spark: SparkSession, out: str) -> DataFrame:
    return _read_version(spark, f"{out}/hourly", f"{HOURLY_KEYS}, {HOURLY_SUMS}")


def stream_alert_volume_hourly(spark: SparkSession, data_dir: str, threshold: float = config.DEFAULT_THRESHOLD,
                               output_dir: str | None = None) -> DataFrame:
    """Hourly event and alert counts at a threshold over the log read as a stream."""
    out = output_dir or config.fresh_work_dir(spark, "stream-hourly")
    run_available(start_hourly_alerts(auth_stream(spark, data_dir), tables.feature_weights(spark, data_dir), out,
                                      threshold))
    return hourly_alert_state(spark, out)


# ---------------------------------------------------------------------------
# Sliding alert windows

RATE_STATE = "window_start timestamp_ntz, window_end timestamp_ntz, alerts bigint, latest timestamp_ntz, closed boolean"


def start_alert_rate(alerts: DataFrame, out: str, late_hours: int = config.LATE_ALERT_HOURS, available_now: bool = True) -> list:
    """Start counting alerts in windows of an hour that start every 15 minutes.

    Spark's state store holds one small row per window.  A watermark of Spark's
    own would drop alerts that come after it, so windows are closed here: once the
    latest alert is ``late_hours`` past a window's end, its count goes to the
    ``closed`` table.  A still later alert is added to it and writes the corrected
    count there under its batch; the highest count of a window holds.
    """
    windows = alerts.groupBy(F.window("created_at", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("created_at").alias("latest"))
    state_dir = f"{out}/windows"

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = _read_version(batch.sparkSession, state_dir, RATE_STATE, before=batch_id)
        known = before.withColumn("reported", F.when(F.col("closed"), F.col("alerts")))
        new = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "alerts", "latest",
                           F.lit(False).alias("closed"), F.lit(None).cast("bigint").alias("reported"))
        merged = sampling.materialise(known.unionByName(new).groupBy("window_start", "window_end").agg(
            *[F.max(c).alias(c) for c in ("alerts", "latest", "reported")]))
        horizon = merged.agg((F.max("latest") - F.make_dt_interval(hours=F.lit(late_hours))).alias("h")).first()["h"]
        merged = merged.withColumn("closed", F.coalesce(F.col("window_end") <= F.lit(horizon and horizon.isoformat(" ")).cast("timestamp_ntz"), F.lit(False)))
        final = merged.filter("closed AND (reported IS NULL OR alerts > reported)").select("window_start", "window_end", "alerts")
        final.coalesce(1).write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
        _write_version(merged.drop("reported"), state_dir, batch_id)

    return [_batch_sink(windows, merge, f"{out}/_checkpoints/windows", available_now, mode="update")]


def alert_rate_state(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all windows so far, open and closed."""
    return _read_version(spark, f"{out}/windows", RATE_STATE).select("window_start", "window_end", "alerts")


def alert_rate_window_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             late_hours: int = config.LATE_ALERT_HOURS) -> DataFrame:
    """Alerts per sliding hour over the alert stream; late alerts count in the windows of their creation time."""
    out = output_dir or config.fresh_work_dir(spark, "stream-alert-rate")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.ALERT_QUEUE))
    run_available(start_alert_rate(alert_stream(spark, data_dir), out, late_hours))
    return alert_rate_state(spark, out)


ALERT_RATE_WINDOW_STREAM_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - k * INTERVAL 15 MINUTE AS window_start
           FROM alert_queue, range(4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS alerts FROM w GROUP BY window_start
"""


# ---------------------------------------------------------------------------
# Bounded uniform sample


# State with a row for each distinct event outgrows memory, so RocksDB keeps it on disk, behind one cache per executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; the session's own come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_SAMPLE_COLUMNS = [*AUTH_COLUMNS, "_h1", "_h2", "_occ", "_u"]
_SAMPLE_STATE = ", ".join(f"{c} string" for c in AUTH_COLUMNS) + ", _h1 bigint, _h2 bigint, _occ bigint, _u double"


def start_negative_sample(raw_stream: DataFrame, keys_raw: DataFrame, out: str, k: int, seed: int,
                          available_now: bool = True) -> list:
    """Start the bounded-sample query.

    Spark's state store holds one row for each distinct normal event, with the
    copies that have arrived, on disk.  A micro-batch brings the new count of every
    event it touches; all occurrences of those events are drawn again, which
    gives the ones already in the sample the same numbers as before.
    """
    events = quality.accepted_auth(raw_stream).select(*AUTH_COLUMNS)
    normals = labeling.non_matching_events(events, keys_raw)
    copies = normals.groupBy(*AUTH_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    state_dir = f"{out}/sample"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Several actions use the counts; keeping them avoids updating the state store again.
        counts = batch.persist()
        try:
            before = _read_version(batch.sparkSession, state_dir, _SAMPLE_STATE, before=batch_id)
            drawn = sampling.expand_copies(counts.select(*AUTH_COLUMNS, *content_key(AUTH_COLUMNS), "_m")).withColumn(
                "_u", seeded_uniform(seed, "_h1", "_h2", "_occ"))
            pool = drawn.select(*_SAMPLE_COLUMNS).unionByName(before).distinct()
            most = (counts.agg(F.sum("_m")).first()[0] or 0) + before.count()
            # bottom_k keeps only rows under a cut-off before it materialises anything.
            _write_version(sampling.bottom_k(pool, k, most), state_dir, batch_id)
        finally:
            counts.unpersist()

    with _settings(raw_stream.sparkSession, DISK_STATE):
        return [_batch_sink(copies, merge, f"{out}/_checkpoints/sample", available_now, mode="update")]


def negative_sample_state(spark: SparkSession, out: str) -> DataFrame:
    """The final sample: identifier-free features of the kept events."""
    events = _read_version(spark, f"{out}/sample", _SAMPLE_STATE).withColumn("event_time", integer_time("time"))
    return events.select("time", *auth_feature_columns())


def stream_negative_sample(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           k: int = config.MAX_NEGATIVES, seed: int = config.SEED) -> DataFrame:
    """A bounded uniform sample of normal events maintained across micro-batches (final state)."""
    out = output_dir or config.fresh_work_dir(spark, "stream-sample")
    run_available(start_negative_sample(auth_stream(spark, data_dir), tables.redteam_keys(spark, data_dir), out, k, seed))
    return negative_sample_state(spark, out)
