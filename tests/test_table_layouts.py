"""Tables as folders of part files, repeated ingestion, and texts that look like numbers."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from redscope.functions.missing import finite_time, integer_time
from redscope.plans import models, prepare, sample, scorecard
from redscope.schemas import AUTH_COLUMNS
from redscope.sources import tables
from redscope.streaming import jobs


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The smallest tables, with the two streamed ones split into several part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("auth_log", "alert_queue"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    for name in ("redteam_keys", "auth_sample", "feature_weights"):
        shutil.copy(f"{small_dir}/{name}.parquet", out)
    return out


@pytest.mark.parametrize("job", [jobs.stream_score_auth_log, jobs.stream_label_auth_log, jobs.stream_triage_alerts,
                                 jobs.stream_prepare_counters, jobs.stream_negative_sample])
def test_streams_read_tables_of_part_files(spark, small_dir, folder_dir, job):
    one_file, part_files = job(spark, small_dir), job(spark, folder_dir)
    assert one_file.count() > 0
    assert sorted(map(str, part_files.collect())) == sorted(map(str, one_file.collect()))


def test_ingesting_again_replaces_every_day(spark, small_dir, scratch):
    log = tables.auth_log(spark, small_dir)
    first = prepare.ingest(log, scratch + "/out")
    early = log.where(integer_time("time") < 5 * 86400)
    second = prepare.ingest(early, scratch + "/out")
    assert 0 < second["accepted"] < first["accepted"]
    assert spark.read.parquet(scratch + "/out/events").count() == second["accepted"]
    assert spark.read.json(scratch + "/out/counts").first().asDict() == second


def test_gzip_text_keeps_blanks_and_the_model_is_not_overwritten(spark, small_dir, scratch):
    log = tables.auth_log(spark, small_dir).limit(50).withColumn("time", F.lit(" 12")).withColumn("success", F.lit(" "))
    os.makedirs(scratch + "/in")
    log.write.parquet(scratch + "/in/auth_log.parquet")
    models.train_auth_model(spark, small_dir, model_path=scratch + "/model")
    scored = models.score_auth_log(spark, scratch + "/in", model_path=scratch + "/model", threshold=0.5,
                                   output_path=scratch + "/out", gzip_text=True)
    assert {(r["time"], r["success"]) for r in scored.collect()} == {(" 12", " ")}
    with pytest.raises(ValueError, match="must differ"):
        models.score_auth_log(spark, scratch + "/in", model_path=scratch + "/model", threshold=0.5,
                              output_path=scratch + "/model")


def test_only_decimal_numbers_are_times(spark):
    texts = ["12", " 12 ", "+7", "-3", "1.5", ".5", "2e3", "12d", "12f", "0x1p3", "12\n", "NaN", "inf", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "time string")
    found = rows.select("time", integer_time("time").alias("i"), finite_time("time").alias("f")).collect()
    assert {r["time"]: r["i"] for r in found if r["i"] is not None} == {"12": 12, " 12 ": 12, "+7": 7, "-3": -3}
    assert {r["time"] for r in found if r["f"] is not None} == {"12", " 12 ", "+7", "-3", "1.5", ".5", "2e3"}


def test_classes_that_touch_at_one_score_have_no_logistic_calibration(spark, small_dir, monkeypatch):
    cells = spark.createDataFrame([(0.1, 0, 5), (0.5, 3, 4), (0.9, 6, 0)], "score double, pos long, neg long")
    monkeypatch.setattr(scorecard, "_cells", lambda *_: cells)
    with pytest.raises(ValueError, match="separate"):
        scorecard.platt_calibration(spark, small_dir)


def test_missing_columns_are_named_together(spark, small_dir, scratch):
    tables.auth_log(spark, small_dir).drop("time", "success").write.parquet(scratch + "/auth_log.parquet")
    with pytest.raises(ValueError, match="success, time"):
        tables.auth_log(spark, scratch)
    assert set(AUTH_COLUMNS) >= {"success", "time"}


def test_experiment_record_is_written_as_a_document(spark, small_dir, scratch):
    found = sample.experiment_config(spark, small_dir, output_dir=scratch + "/out").first()
    assert spark.read.json(scratch + "/out/experiment_config").first()["random_seed"] == found["random_seed"] == 42


def test_audit_fails_on_wrong_counts_and_marks_unverified_ones(spark, small_dir, scratch):
    found = models.audit_auth_sample(spark, small_dir, output_dir=scratch + "/unverified").first()
    record = spark.read.json(scratch + "/unverified/reconciliation").first()
    assert record["verified"] is False
    models.audit_auth_sample(spark, small_dir, 10 * found["rows"], found["redteam"], scratch + "/verified")
    record = spark.read.json(scratch + "/verified/reconciliation").first()
    assert record["verified"] is True
    assert record["natural_prevalence"] == found["redteam"] / (10 * found["rows"])
    with pytest.raises(ValueError, match="red-team rows"):
        models.audit_auth_sample(spark, small_dir, 10 * found["rows"], found["redteam"] + 1, scratch + "/wrong")
