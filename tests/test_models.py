"""Model pipeline tests: optimality of the fit, encoding rules, class checks and guards."""

from __future__ import annotations

import gzip
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from redscope.models import logistic
from redscope.models.logistic import ModelSpec
from redscope.plans import models as model_jobs
from redscope.sources import tables

SPEC = ModelSpec(("kind",), ("x", "flag"), "label", "bad", "good")


def _toy(spark):
    rows = []
    for i in range(240):
        kind = ["a", "b", "c"][i % 3]
        x = (i * 7) % 23
        flag = i % 5 == 0
        bad = (kind == "a" and x > 8) or (flag and x > 15) or i % 17 == 0
        rows.append((kind, x, flag, "bad" if bad else "good"))
    return spark.createDataFrame(rows, "kind string, x long, flag boolean, label string")


def test_fit_satisfies_first_order_conditions(spark):
    df = _toy(spark)
    model = logistic.fit(df, SPEC)
    cells = logistic.feature_cells(df, SPEC)
    n = df.count()
    counts = {r["_y"]: r["c"] for r in cells.groupBy("_y").agg(F.sum("_n").alias("c")).collect()}
    prepared = model.stages[3].transform(model.stages[2].transform(model.stages[1].transform(
        model.stages[0].transform(cells))))
    pdf = prepared.select(vector_to_array("_features").alias("v"), "_y", "_n").toPandas()
    X = np.array(pdf["v"].tolist())
    y = pdf["_y"].to_numpy()
    w = pdf["_n"].to_numpy() * np.where(y == 1.0, n / (2.0 * counts[1.0]), n / (2.0 * counts[0.0]))
    lr = model.stages[-1]
    beta = lr.coefficients.toArray()
    p = 1.0 / (1.0 + np.exp(-(X @ beta + lr.intercept)))
    grad = X.T @ (w * (p - y)) + beta  # sum of weighted log-loss gradients + L2 term (C = 1)
    grad_intercept = np.sum(w * (p - y))
    assert np.max(np.abs(grad)) < 1e-3
    assert abs(grad_intercept) < 1e-3


def test_fit_with_ten_thousand_categories(spark, scratch):
    spec = ModelSpec(("kind", "name"), ("x",), "label", "bad", "good")
    rows = spark.range(30_000).selectExpr(
        "string(id % 3) AS kind", "concat('n', id % 10000) AS name", "id % 7 AS x",
        "if(id % 10000 < 2000 OR id % 11 = 0, 'bad', 'good') AS label",
    )
    model = logistic.fit(rows, spec)
    logistic.save(model, spec, scratch + "/many", spark)
    scored = logistic.positive_probability(logistic.load(scratch + "/many", spark, ("good", "bad")), rows, "p").toPandas()
    bad = scored["label"] == "bad"
    error = (scored["p"] - bad) * np.where(bad, len(bad) / 2 / bad.sum(), len(bad) / 2 / (~bad).sum())
    beta = {r["feature"]: r["coefficient"] for r in logistic.coefficients(model, spec, spark).collect()}
    assert len(beta) == 10_005
    assert abs(error.sum()) < 1e-5
    for column in ("kind", "name"):  # at the optimum each coefficient balances its category's errors
        for value, total in error.groupby(scored[column]).sum().items():
            assert abs(total + beta[f"categorical__{column}_{value}"]) < 1e-5


def test_unseen_category_encodes_as_all_zeros(spark):
    df = _toy(spark)
    model = logistic.fit(df, SPEC)
    probe = spark.createDataFrame([("zzz", 3, False, "good")], "kind string, x long, flag boolean, label string")
    enc = model.stages[1].transform(model.stages[0].transform(probe)).select(
        vector_to_array("_ohe_kind").alias("v")).collect()[0]["v"]
    assert list(enc) == [0.0, 0.0, 0.0]
    score = logistic.positive_probability(model, probe, "s").collect()[0]["s"]
    assert 0.0 < score < 1.0


def test_scores_depend_only_on_features(spark):
    df = _toy(spark)
    model = logistic.fit(df, SPEC)
    scored = logistic.positive_probability(model, df, "s")
    per_cell = scored.groupBy("kind", "x", "flag").agg(F.countDistinct("s").alias("d"))
    assert per_cell.filter(F.col("d") > 1).count() == 0


def test_saved_model_checks_its_classes(spark, scratch):
    df = _toy(spark)
    model = logistic.fit(df, SPEC)
    logistic.save(model, SPEC, f"{scratch}/m", spark)
    assert logistic.load(f"{scratch}/m", spark, ("good", "bad")) is not None
    with pytest.raises(ValueError, match="classes"):
        logistic.load(f"{scratch}/m", spark, ("normal", "redteam"))


def test_training_gates_reject_tiny_or_one_class_input():
    with pytest.raises(ValueError):
        model_jobs._holdout_gates({"normal": 10, "redteam": 1}, ("normal", "redteam"), 0.25)
    with pytest.raises(ValueError):
        model_jobs._holdout_gates({"normal": 2, "redteam": 2}, ("normal", "redteam"), 0.25)
    with pytest.raises(ValueError):
        model_jobs._holdout_gates({"benign": 2, "actionable": 2}, ("benign", "actionable"), 0.25, 5)
    model_jobs._holdout_gates({"normal": 20, "redteam": 6}, ("normal", "redteam"), 0.25)


def test_threshold_resolution_rules(spark, scratch):
    assert model_jobs.resolve_threshold(spark, 0.7) == 0.7
    assert model_jobs.resolve_threshold(spark) == 0.5
    for bad in (True, float("nan"), 1.5, -0.1, "0.5"):
        with pytest.raises(ValueError):
            model_jobs.resolve_threshold(spark, bad)
    spark.createDataFrame([(None,)], "selected_threshold double").coalesce(1).write.json(f"{scratch}/art")
    with pytest.raises(ValueError, match="no selected threshold"):
        model_jobs.resolve_threshold(spark, None, f"{scratch}/art")
    with pytest.raises(ValueError, match="not both"):
        model_jobs.resolve_threshold(spark, 0.5, f"{scratch}/art")


def test_model_path_equal_to_data_path_is_refused_and_data_kept(spark, small_dir):
    path = tables.table_path(small_dir, tables.AUTH_SAMPLE_TABLE)
    before = os.path.getsize(path)
    with pytest.raises(ValueError, match="must differ"):
        model_jobs.train_auth_model(spark, small_dir, model_path=path)
    assert os.path.getsize(path) == before


def test_train_and_score_round_trip(spark, small_dir, scratch):
    metrics = model_jobs.train_auth_model(spark, small_dir, model_path=f"{scratch}/model").collect()[0]
    assert metrics["test_rows"] == -(-(metrics["train_rows"] + metrics["test_rows"]) // 4)
    assert 0.0 <= metrics["roc_auc"] <= 1.0
    scored = model_jobs.score_auth_sample(spark, small_dir, model_path=f"{scratch}/model",
                                          output_dir=f"{scratch}/scored")
    values = [r["redteam_score"] for r in scored.collect()]
    assert values and all(0.0 <= v <= 1.0 for v in values)
    raw = model_jobs.score_auth_log(spark, small_dir, model_path=f"{scratch}/model", threshold=0.5,
                                    output_path=f"{scratch}/raw", gzip_text=True)
    assert "source_user" not in raw.columns and "predicted_label" in raw.columns
    rows = raw.collect()
    assert all((r["predicted_label"] == "redteam") == (r["redteam_score"] >= 0.5) for r in rows)
    packed = [f"{scratch}/raw/scored/{name}" for name in os.listdir(f"{scratch}/raw/scored") if name.endswith(".gz")]
    assert packed
    # Packed at zlib's fast level, whose files are larger than those of the usual one.
    size, fast, usual = (sum(map(len, files)) for files in zip(*[
        (data, zlib.compress(gzip.decompress(data), 1), zlib.compress(gzip.decompress(data))) for data in (Path(p).read_bytes() for p in packed)], strict=True))
    assert abs(size - fast) < abs(size - usual)
    tables.auth_log(spark, small_dir).write.options(**tables.TEXT_OPTIONS).csv(f"{scratch}/log", compression="gzip")
    text = model_jobs.score_text_log(spark, f"{scratch}/log", f"{scratch}/model", f"{scratch}/text", threshold=0.5)
    assert sorted(map(tuple, text.collect())) == sorted(map(tuple, rows))


def test_tuned_threshold_depends_on_validation_rows_only(spark, small_dir, scratch):
    result = model_jobs.tune_auth_threshold(spark, small_dir, model_path=f"{scratch}/m",
                                            artifact_path=f"{scratch}/a").collect()[0]
    assert result["validation_recall"] >= 0.9
    art = spark.read.json(f"{scratch}/a").collect()[0]
    assert art["selected_threshold"] == pytest.approx(result["selected_threshold"])
    assert len(art["limitations"]) >= 1
    # Change the features of every test-window row (times and labels stay): the threshold must not move.
    b = result["validation_boundary"]
    s = tables.auth_sample(spark, small_dir)
    t = F.trim("time").try_cast("double")
    changed = s.withColumn("authentication_type",
                           F.when(t > F.lit(b), F.lit("NTLM")).otherwise(F.col("authentication_type")))
    changed.write.parquet(f"{scratch}/data/auth_sample.parquet")
    again = model_jobs.tune_auth_threshold(spark, f"{scratch}/data", model_path=f"{scratch}/m2",
                                           artifact_path=f"{scratch}/a2").collect()[0]
    assert again["selected_threshold"] == result["selected_threshold"]
    assert again["validation_recall"] == result["validation_recall"]


def test_tree_ensembles_share_the_holdout_and_rank_better_than_chance(spark, small_dir):
    from redscope.plans import models

    gbt = models.tree_baseline(spark, small_dir).collect()[0]
    forest = models.forest_baseline(spark, small_dir).collect()[0]
    assert (forest["train_rows"], forest["test_rows"], forest["test_redteam"]) == (
        gbt["train_rows"], gbt["test_rows"], gbt["test_redteam"])
    assert 0.5 < forest["roc_auc"] <= 1.0 and 0.0 < forest["average_precision"] <= 1.0


def test_scoring_needs_no_label_and_keeps_extra_columns(spark, small_dir, scratch):
    sample, alerts = (spark.read.parquet(tables.table_path(small_dir, t)) for t in (tables.AUTH_SAMPLE_TABLE, tables.ALERT_QUEUE))
    model_jobs.train_auth_model(spark, small_dir, f"{scratch}/auth")
    model_jobs.train_alert_model(spark, small_dir, f"{scratch}/alert")
    case = F.lit("c-1").alias("case id")
    sample.select(case, *[c for c in sample.columns if c != "redteam"]).write.parquet(f"{scratch}/new/auth_sample.parquet")
    alerts.select(case, *[c for c in alerts.columns if c != "disposition"]).write.parquet(f"{scratch}/new/alert_queue.parquet")
    for job, model, score in ((model_jobs.score_auth_sample, "auth", "redteam_score"), (model_jobs.score_alerts, "alert", "actionable_probability")):
        labelled, unlabelled = job(spark, small_dir, f"{scratch}/{model}"), job(spark, f"{scratch}/new", f"{scratch}/{model}")
        assert unlabelled.columns == ["case id", *[c for c in labelled.columns if c not in ("redteam", "disposition")]]
        assert sorted(r[score] for r in unlabelled.collect()) == sorted(r[score] for r in labelled.collect())
    with pytest.raises(ValueError, match="auth_sample lacks the columns logon_type, success"):
        spark.read.parquet(f"{scratch}/new/auth_sample.parquet").drop("success", "logon_type").write.parquet(f"{scratch}/short/auth_sample.parquet")
        model_jobs.score_auth_sample(spark, f"{scratch}/short", f"{scratch}/auth")


def test_text_log_scores_survive_quotes_and_line_breaks(spark, small_dir, scratch):
    model_jobs.train_auth_model(spark, small_dir, f"{scratch}/model")
    # Made-up log rows whose fields hold every character that text files treat specially.
    odd = ['a,b', 'two\nlines', 'say "hi"', '"quoted"', " blank ", "back\\slash", "cr\rcr", "#x", "?"]
    rows = [(str(i), f"U{i}@D", f'u"{i}"\n2@D', "C1", "C,2", kind, "Network", "LogOn", "Success") for i, kind in enumerate(odd)]
    log = spark.createDataFrame([*rows, rows[0], (None, *rows[0][1:])], tables.AUTH_RAW)
    log.write.parquet(f"{scratch}/data/auth_log.parquet")
    scored = [model_jobs.score_auth_log(spark, f"{scratch}/data", f"{scratch}/model", threshold=0.5)]
    for name, packed in (("plain", "none"), ("packed", "gzip")):
        log.write.options(**tables.TEXT_OPTIONS).csv(f"{scratch}/{name}", compression=packed)
        scored += [model_jobs.score_text_log(spark, f"{scratch}/{name}", f"{scratch}/model", threshold=0.5, gzip_text=g) for g in (True, False)]
    expected = sorted(map(tuple, scored[0].collect()))
    assert sorted(r[1] for r in expected) == sorted([*odd, odd[0]])
    assert all(sorted(map(tuple, s.collect())) == expected for s in scored[1:])


def test_threshold_report_agrees_with_the_tuning(spark, small_dir, scratch):
    report = {(r["window"], r["threshold_name"]): r for r in model_jobs.tuned_threshold_report(spark, small_dir, artifact_path=f"{scratch}/a").collect()}
    tuned = model_jobs.tune_auth_threshold(spark, small_dir).first()
    assert report.keys() == set(model_jobs.REPORTED)
    for r in report.values():
        assert r["true_positives"] + r["false_negatives"] == r["redteam"] and r["false_positives"] + r["true_negatives"] == r["normal"]
    assert report["validation", "selected"]["time_end"] <= tuned["validation_boundary"] < report["test", "selected"]["time_start"]
    assert report["test", "selected"]["threshold"] == report["validation", "selected"]["threshold"] == tuned["selected_threshold"]
    assert report["test", "default"]["redteam_recall"] == tuned["test_recall_at_half"]
    assert report["test", "default"]["roc_auc"] == report["test", "selected"]["roc_auc"]
    with pytest.raises(ValueError, match="must differ"):
        model_jobs.tune_auth_threshold(spark, small_dir, model_path=f"{scratch}/x", artifact_path=f"{scratch}/x")
