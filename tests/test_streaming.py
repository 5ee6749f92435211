"""Streaming jobs: restart without loss or duplication, idempotent replay, stream result = batch result."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from redscope.functions.features import auth_feature_columns
from redscope.functions.scorecard import load_scorecard
from redscope.operators import quality
from redscope.plans import auth_log as log_jobs
from redscope.sources import tables
from redscope.streaming import jobs


def _split_log(spark, data_dir: str, target: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files (rows spread by a hash) so they can arrive one by one."""
    raw = tables.auth_log(spark, data_dir).withColumn("_p", F.pmod(F.xxhash64(*tables.AUTH_RAW.fieldNames()), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{target}/staged/part{p}"
        raw.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, staged: str, landing: str, name: str) -> None:
    """Make one staged file arrive in the landing folder under a name the stream picks up."""
    import glob
    import shutil

    src = glob.glob(f"{staged}/*.parquet")[0]
    shutil.copy(src, f"{landing}/auth_log-{name}.parquet")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_scoring_stream_restarts_without_loss_or_duplicates(spark, small_dir, scratch):
    import os

    staged = _split_log(spark, small_dir, scratch, 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out = f"{scratch}/out"
    weights = tables.feature_weights(spark, small_dir)
    for i in (0, 1):
        _land(spark, staged[i], landing, str(i))
    jobs.run_available(jobs.start_score_auth(jobs.auth_stream(spark, landing, "auth_log-*.parquet", 1), weights, out))
    first = spark.read.parquet(f"{out}/scored").count()
    for i in (2, 3):
        _land(spark, staged[i], landing, str(i))
    # Restart from the checkpoint: only the new files are processed.
    jobs.run_available(jobs.start_score_auth(jobs.auth_stream(spark, landing, "auth_log-*.parquet", 1), weights, out))
    # A further restart with nothing new changes nothing.
    jobs.run_available(jobs.start_score_auth(jobs.auth_stream(spark, landing, "auth_log-*.parquet", 1), weights, out))
    card = load_scorecard(weights, "auth")
    batch = quality.accepted_auth(tables.auth_log(spark, small_dir)).select(
        "time", *auth_feature_columns()).withColumn("redteam_score", card.score())
    streamed = spark.read.parquet(f"{out}/scored")
    assert 0 < first < streamed.count()
    assert _sorted(streamed) == _sorted(batch)
    assert spark.read.parquet(f"{out}/quarantine").count() == quality.rejected_auth(
        tables.auth_log(spark, small_dir)).count()


def test_counter_replay_is_idempotent(spark, small_dir, scratch):
    keys = tables.redteam_keys(spark, small_dir)
    raw = tables.auth_log(spark, small_dir)

    def build(batch):
        accepted = quality.accepted_auth(batch)
        return accepted.agg(F.count(F.lit(1)).alias("scanned"))

    state = f"{scratch}/state"
    write = jobs._running_sums(state, "", "scanned bigint", build)
    write(raw, 0)
    write(raw.limit(10), 1)
    write(raw.limit(10), 1)  # replay of batch 1
    one_more = quality.accepted_auth(raw.limit(10)).count()
    assert jobs._read_version(spark, state, "scanned bigint").first()[0] == quality.accepted_auth(raw).count() + one_more
    write(raw.limit(0), 2)
    assert sorted(p.name for p in Path(state).iterdir()) == ["version=0", "version=1"]  # older versions are replaced
    assert keys.count() > 0


def test_counters_stream_equals_batch_statistics(spark, small_dir):
    streamed = jobs.stream_prepare_counters(spark, small_dir).collect()[0].asDict()
    batch = log_jobs.prepare_stats(spark, small_dir).collect()[0].asDict()
    for name, value in streamed.items():
        assert batch[name] == value


def test_stream_sample_over_several_batches_equals_batch_draw(spark, small_dir, scratch):
    import os

    staged = _split_log(spark, small_dir, scratch, 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(3):
        _land(spark, staged[i], landing, str(i))
    keys = tables.redteam_keys(spark, small_dir)
    out = f"{scratch}/sample"
    jobs.run_available(jobs.start_negative_sample(jobs.auth_stream(spark, landing, "auth_log-*.parquet", 1), keys,
                                                  out, k=300, seed=42))
    streamed = jobs.negative_sample_state(spark, out)
    batch = log_jobs.uniform_negative_sample(spark, small_dir, k=300, seed=42)
    batch = batch.withColumn("event_time", F.trim("time").try_cast("bigint")).select("time", *auth_feature_columns())
    assert streamed.count() == 300
    assert _sorted(streamed) == _sorted(batch)


def test_stream_sample_counts_copies_that_arrive_in_different_batches(spark, small_dir, scratch):
    import glob
    import os
    import shutil

    staged = _split_log(spark, small_dir, scratch, 2)
    landing = f"{scratch}/landing-repeat"
    os.makedirs(landing)
    # The first part arrives twice, so every one of its rows has copies in two micro-batches.
    for name, part in (("0", 0), ("1", 1), ("2", 0)):
        _land(spark, staged[part], landing, name)
    combined = f"{scratch}/combined"
    os.makedirs(f"{combined}/auth_log.parquet")
    for path in glob.glob(f"{landing}/*.parquet"):
        shutil.copy(path, f"{combined}/auth_log.parquet/")
    key_src = tables.table_path(small_dir, tables.REDTEAM_KEYS)
    copy = shutil.copytree if os.path.isdir(key_src) else shutil.copy
    copy(key_src, tables.table_path(combined, tables.REDTEAM_KEYS))
    keys = tables.redteam_keys(spark, small_dir)
    batch = log_jobs.uniform_negative_sample(spark, combined, k=250, seed=7)
    batch = batch.withColumn("event_time", F.trim("time").try_cast("bigint")).select("time", *auth_feature_columns())
    out = f"{scratch}/sample-repeat"
    jobs.run_available(jobs.start_negative_sample(jobs.auth_stream(spark, landing, "auth_log-*.parquet", 1), keys,
                                                  out, k=250, seed=7))
    streamed = jobs.negative_sample_state(spark, out)
    assert streamed.count() == 250
    assert _sorted(streamed) == _sorted(batch)


def test_sliding_windows_count_late_alerts_and_survive_restarts(spark, scratch):
    from datetime import datetime, timedelta

    from redscope.schemas import ALERT

    start = datetime(2026, 3, 2)
    # Made-up creation times in minutes, in the order of arrival; the last file holds alerts of long closed windows.
    arrivals = [[5, 20, 20, 61], [500, 7], [900, 899, 880], [3, 480, 900]]
    out, folder = f"{scratch}/out", f"{scratch}/in"

    def arrive(minutes: list[int]) -> None:
        rows = [(i, start + timedelta(minutes=m), *[None] * 10) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, ALERT).coalesce(1).write.mode("append").parquet(f"{folder}/alert_queue.parquet")
        jobs.run_available(jobs.start_alert_rate(jobs.alert_stream(spark, folder), out, late_hours=2))

    expected: dict[int, int] = {}
    for minutes in arrivals:
        arrive(minutes)
        for m in minutes:
            for k in range(4):
                first = (m // 15 - k) * 15
                expected[first] = expected.get(first, 0) + 1
        found = {int((r["window_start"] - start).total_seconds() // 60): r["alerts"] for r in jobs.alert_rate_state(spark, out).collect()}
        assert found == expected
    closed = spark.read.parquet(f"{out}/closed").groupBy("window_start").agg(F.max("alerts").alias("n"), F.count("*").alias("times")).collect()
    final = {int((r["window_start"] - start).total_seconds() // 60): r["n"] for r in closed}
    assert final == {w: n for w, n in expected.items() if w + 60 <= 900 - 120}
    assert {r["times"] for r in closed} >= {1, 2}  # late alerts corrected some windows


def test_text_files_are_scored_as_they_arrive(spark, small_dir, scratch):
    from redscope.plans import models

    models.tune_auth_threshold(spark, small_dir, model_path=f"{scratch}/m", artifact_path=f"{scratch}/a")
    log = tables.auth_log(spark, small_dir)
    halves = [log.filter(F.col("success") == "Success"), log.filter(~F.col("success").eqNullSafe("Success"))]
    for part, packing in zip(halves, ("none", "gzip"), strict=True):
        part.coalesce(1).write.mode("append").options(**tables.TEXT_OPTIONS).csv(f"{scratch}/logs", compression=packing)
        streamed = jobs.stream_score_text_log(spark, f"{scratch}/logs", f"{scratch}/m", f"{scratch}/a", f"{scratch}/out", max_files=1)
    batch = models.score_text_log(spark, f"{scratch}/logs", f"{scratch}/m", threshold_artifact=f"{scratch}/a", gzip_text=False)
    table = models.score_auth_log(spark, small_dir, f"{scratch}/m", threshold_artifact=f"{scratch}/a")
    assert _sorted(streamed) == _sorted(batch) == _sorted(table)


def test_the_sample_keeps_its_counts_on_disk(spark, small_dir, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    jobs.stream_negative_sample(spark, small_dir, f"{scratch}/out", k=10)
    assert "RocksDBStateStoreProvider" in Path(scratch, "out/_checkpoints/sample/offsets/0").read_text()
    assert spark.conf.get(name) == before
