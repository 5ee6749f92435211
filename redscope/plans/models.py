"""Model jobs: train, score, tune a threshold, audit and explain.

Every job validates its input first (rejected rows go to a quarantine table,
gates raise ``ValueError``), trains on feature cells (see
``redscope.models.logistic``), and evaluates through score cells (see
``redscope.operators.ranking``).  Outputs are written below the given folder,
or below the session's shared checkpoint folder when none is given.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns
from redscope.functions.missing import finite_time, is_missing
from redscope.functions.tiers import recommendation
from redscope.models import logistic, surprise
from redscope.models.logistic import ModelSpec
from redscope.operators import labeling, quality, ranking, sampling, splits
from redscope.plans import alerts as alert_jobs
from redscope.plans import auth_log as log_jobs
from redscope.plans import sample as sample_jobs
from redscope.schemas import (
    ALERT,
    ALERT_CATEGORICAL,
    ALERT_FEATURES,
    ALERT_NUMERIC,
    AUTH_CATEGORICAL,
    AUTH_FEATURES,
    AUTH_NUMERIC,
    AUTH_SAMPLE,
    AUTH_SAMPLE_COLUMNS,
    METRIC_FIELDS,
)
from redscope.sources import sinks, tables

AUTH_SPEC = ModelSpec(tuple(AUTH_CATEGORICAL), tuple(AUTH_NUMERIC), "redteam", "redteam", "normal")
ALERT_SPEC = ModelSpec(tuple(ALERT_CATEGORICAL), tuple(ALERT_NUMERIC), "disposition", "actionable", "benign")
ALERT_COLUMNS = [f.name for f in ALERT.fields]

INTERPRETATION = (
    "Exploratory coefficient from the biased random-split diagnostic; not a validated or causal importance."
)
THRESHOLD_LIMITATIONS = [
    "Threshold chosen on the validation window only and reported once on the later test window.",
    "Scores are uncalibrated ranking signals for analyst review, not probabilities of compromise.",
    "The prepared sample under-represents normal events, so precision at natural prevalence is far lower.",
]


def _out(spark: SparkSession, given: str | None, name: str) -> str:
    return given if given else config.fresh_work_dir(spark, name)


# ---------------------------------------------------------------------------
# Input validation


def split_auth_rows(sample: DataFrame, require_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) prepared-sample rows; accepted rows carry ``t`` (finite time or null)."""
    bad = ~F.col("redteam").isin("redteam", "normal") | F.col("redteam").isNull()
    for c in AUTH_CATEGORICAL:
        bad = bad | is_missing(c)
    for c in AUTH_NUMERIC:
        bad = bad | F.col(c).isNull()
    t = finite_time("time")
    if require_time:
        bad = bad | t.isNull()
    marked = sample.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    accepted = marked.filter(~F.col("_bad")).drop("_bad").withColumn("t", t)
    rejected = marked.filter(F.col("_bad")).drop("_bad")
    return accepted, rejected


def _class_counts(df: DataFrame, label: str) -> dict[str, int]:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _holdout_gates(counts: dict[str, int], classes: tuple[str, str], fraction: float, minimum_rows: int = 0) -> None:
    n = sum(counts.get(c, 0) for c in classes)
    quality.require(n >= minimum_rows, f"need at least {minimum_rows} labelled rows, found {n}")
    for c in classes:
        quality.require(counts.get(c, 0) >= 2, f"class {c!r} needs at least 2 rows, found {counts.get(c, 0)}")
    test = math.ceil(n * fraction)
    quality.require(test >= 2 and n - test >= 2, f"a {fraction:.0%} holdout of {n} rows leaves too few rows")


def _ranking_row(scored: DataFrame, score: str, positive) -> DataFrame:
    """One row: positives, negatives, roc_auc, average_precision and the confusion counts at 0.5."""
    cells = ranking.score_cells(scored, score, positive)
    summary = ranking.ranking_summary(ranking.cumulative_cells(cells))
    conf = ranking.confusion_from_cells(cells, config.DEFAULT_THRESHOLD)
    return summary.withColumn("_one", F.lit(1)).join(conf.withColumn("_one", F.lit(1)), "_one").drop("_one")


# ---------------------------------------------------------------------------
# Auth model


def auth_holdout(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                 require_time: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate and split 75/25; returns (train, test, rejected)."""
    accepted, rejected = split_auth_rows(tables.auth_sample(spark, data_dir), require_time)
    _holdout_gates(_class_counts(accepted, "redteam"), ("normal", "redteam"), config.TEST_FRACTION)
    split = sampling.materialise(
        sampling.stratified_assign(accepted.select(*AUTH_SAMPLE_COLUMNS), list(AUTH_SAMPLE_COLUMNS), "redteam",
                                   ["redteam", "normal"], config.TEST_FRACTION, seed)
    )
    train, test = (split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    return train, test, rejected


def fit_auth_holdout(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                     require_time: bool = False) -> tuple:
    """Validate, split 75/25 and fit; returns (model, train, test, rejected)."""
    train, test, rejected = auth_holdout(spark, data_dir, seed, require_time)
    return logistic.fit(train, AUTH_SPEC), train, test, rejected


def train_auth_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Fit the red-team model on a stratified 75/25 split, save it, and report holdout metrics."""
    model_path = _out(spark, model_path, "auth-model")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE))
    model, train, test, rejected = fit_auth_holdout(spark, data_dir)
    logistic.save(model, AUTH_SPEC, model_path, spark)
    out = _out(spark, output_dir, "train-auth")
    sinks.write_table(rejected, f"{out}/quarantine")
    scored = logistic.positive_probability(model, test, "score")
    row = _ranking_row(scored, "score", F.col("redteam") == "redteam")
    r = ranking.rates()
    counts = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return row.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one").select(
        F.col("train_rows").cast("bigint"),
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("test_rows"),
        F.col("positives").alias("test_redteam"),
        "roc_auc",
        "average_precision",
        r["precision"].alias("redteam_precision"),
        r["recall"].alias("redteam_recall"),
    )


def _auth_model(spark: SparkSession, data_dir: str, model_path: str | None) -> str:
    """A saved auth model path: the given one, or a model trained now on the prepared sample."""
    if model_path:
        return model_path
    path = config.fresh_work_dir(spark, "auth-model")
    model, _, _, _ = fit_auth_holdout(spark, data_dir)
    logistic.save(model, AUTH_SPEC, path, spark)
    return path


def score_auth_sample(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Prepared rows with every input column plus ``redteam_score`` from a saved model."""
    model = logistic.load(_auth_model(spark, data_dir, model_path), spark, ("normal", "redteam"))
    sample = tables.read_to_score(spark, data_dir, tables.AUTH_SAMPLE_TABLE, AUTH_SAMPLE, AUTH_FEATURES)
    bad = F.lit(False)
    for c in AUTH_CATEGORICAL:
        bad = bad | is_missing(c)
    for c in AUTH_NUMERIC:
        bad = bad | F.col(c).isNull()
    out = _out(spark, output_dir, "score-auth-sample")
    sinks.write_table(sample.filter(bad), f"{out}/quarantine")
    scored = logistic.positive_probability(model, sample.filter(~bad), "redteam_score")
    sinks.write_table(scored, f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def resolve_threshold(spark: SparkSession, threshold=None, artifact_path: str | None = None) -> float:
    """The operating threshold from a number or from a tuning artifact (exactly one of them)."""
    if threshold is not None and artifact_path is not None:
        raise ValueError("give either a threshold or a threshold artifact, not both")
    if artifact_path is not None:
        row = spark.read.schema("selected_threshold double").json(artifact_path).collect()
        if not row or row[0]["selected_threshold"] is None:
            raise ValueError("threshold artifact has no selected threshold")
        threshold = row[0]["selected_threshold"]
    if threshold is None:
        threshold = config.DEFAULT_THRESHOLD
    if isinstance(threshold, bool) or not isinstance(threshold, (int, float)):
        raise ValueError("threshold must be a number")
    threshold = float(threshold)
    if not math.isfinite(threshold) or not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must be a finite number in [0, 1]")
    return threshold


def featurise_raw(raw: DataFrame) -> DataFrame:
    """Identifier-free features of accepted raw events: time text plus the seven features."""
    return quality.accepted_auth(raw).select("time", *auth_feature_columns())


def score_raw_log(model, raw: DataFrame, threshold: float) -> DataFrame:
    scored = logistic.positive_probability(model, featurise_raw(raw), "redteam_score")
    label = F.when(~F.isnan("redteam_score") & (F.col("redteam_score") >= F.lit(threshold)), F.lit("redteam"))
    return scored.withColumn("predicted_label", label.otherwise(F.lit("normal")))


def score_auth_log(spark: SparkSession, data_dir: str, model_path: str | None = None, threshold=None,
                   threshold_artifact: str | None = None, output_path: str | None = None,
                   gzip_text: bool = False) -> DataFrame:
    """Featurise and score the raw log with a saved model, labelling each event at the threshold."""
    model_path = _auth_model(spark, data_dir, model_path)
    return _score_log(tables.auth_log(spark, data_dir), tables.table_path(data_dir, tables.AUTH_LOG), model_path, threshold,
                      threshold_artifact, _out(spark, output_path, "score-auth-log"), gzip_text)


def score_text_log(spark: SparkSession, log_path: str, model_path: str, output_path: str | None = None, threshold=None,
                   threshold_artifact: str | None = None, gzip_text: bool = True) -> DataFrame:
    """Score a headerless comma-separated log, plain or gzip, like ``score_auth_log`` does the table."""
    return _score_log(tables.read_auth_text(spark, log_path), log_path, model_path, threshold, threshold_artifact,
                      _out(spark, output_path, "score-text-log"), gzip_text)


def _score_log(raw: DataFrame, log_path: str, model_path: str, threshold, threshold_artifact: str | None, out: str,
               gzip_text: bool) -> DataFrame:
    spark = raw.sparkSession
    sinks.ensure_distinct_paths(out, log_path, model_path, threshold_artifact)
    t = resolve_threshold(spark, threshold, threshold_artifact)
    model = logistic.load(model_path, spark, ("normal", "redteam"))
    sinks.write_table(quality.rejected_auth(raw), f"{out}/quarantine")
    scored = score_raw_log(model, raw, t)
    if gzip_text:
        options = {**tables.TEXT_OPTIONS, "header": "true"}
        sinks.write_table(scored, f"{out}/scored", fmt="csv", options={**options, **tables.GZIP_OPTIONS})
        return spark.read.schema(scored.schema).options(**options).csv(f"{out}/scored")
    sinks.write_table(scored, f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def auth_feature_importance(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Coefficients per expanded feature of the fitted red-team model, ranked by absolute size."""
    model, _, _, _ = fit_auth_holdout(spark, data_dir)
    table = importance_table(model, spark)
    out = _out(spark, output_dir, "feature-importance")
    sinks.write_table(table, f"{out}/feature_importance")
    return spark.read.parquet(f"{out}/feature_importance")


def importance_table(model, spark: SparkSession) -> DataFrame:
    coefs = logistic.coefficients(model, AUTH_SPEC, spark).filter(F.col("feature") != "intercept")
    ranked = coefs.withColumn("absolute_coefficient", F.abs("coefficient"))
    # The coefficient table has one row per model input (bounded by the vocabulary).
    w = Window.orderBy(F.desc("absolute_coefficient"), F.asc("feature"))
    return ranked.select(
        "feature", "coefficient", "absolute_coefficient", F.row_number().over(w).cast("int").alias("rank"),
        F.lit(INTERPRETATION).alias("interpretation"),
    )


# ---------------------------------------------------------------------------
# Chronological threshold tuning


REPORTED = [("validation", "selected"), ("test", "default"), ("test", "selected")]


def choose_and_evaluate(cells: DataFrame, by: str, target_recall: float) -> tuple[dict, dict[tuple[str, str], dict]]:
    """Choose the threshold on the validation cells and evaluate it there and on the test cells.

    ``cells`` are score cells per ``by`` ('validation' or 'test').  Returns the
    choice (``selected_threshold``, ``achieved_recall``) and the evaluation
    records of ``REPORTED``; only the choice's own window influences it.
    """
    windows = {w: cells.filter(F.col(by) == w).drop(by) for w in ("validation", "test")}
    choice = ranking.threshold_for_recall(ranking.cumulative_cells(windows["validation"]), target_recall).first().asDict()
    thresholds = {"selected": choice["selected_threshold"], "default": config.DEFAULT_THRESHOLD}
    return choice, {(w, name): ranking.metric_bundle(windows[w], thresholds[name]).first().asDict() for w, name in REPORTED}


def _tuned(spark: SparkSession, data_dir: str, target_recall: float, model_path: str | None,
           artifact_path: str | None) -> tuple[DataFrame, list[tuple]]:
    """Fit on the train window and tune; save model and artifact.  Returns the summary row and the report's rows."""
    if not (0.0 < target_recall <= 1.0):
        raise ValueError("target_recall must be in (0, 1]")
    model_path = _out(spark, model_path, "auth-temporal-model")
    artifact_path = _out(spark, artifact_path, "auth-threshold")
    data = tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE)
    sinks.ensure_distinct_paths(model_path, data)
    sinks.ensure_distinct_paths(artifact_path, data, model_path)
    accepted, _ = split_auth_rows(tables.auth_sample(spark, data_dir), require_time=True)
    head = accepted.agg(
        F.max(F.when(F.col("redteam") == "redteam", F.col("t"))).alias("last"),
        F.count_if(F.col("redteam") == "redteam").alias("positives"),
        F.count_distinct(F.when(F.col("redteam") == "redteam", F.col("t"))).alias("distinct_times"),
    ).collect()[0]
    quality.require(head["last"] is not None, "no red-team rows")
    quality.require(head["distinct_times"] >= 3, "need at least 3 distinct red-team times")
    last = float(head["last"])
    labelled = accepted.filter(F.col("t") <= F.lit(last))
    a, b = splits.interpolated_quantiles(accepted.filter(F.col("redteam") == "redteam"), "t", [0.5, 0.75],
                                         head["positives"])
    windowed = sampling.materialise(labelled.withColumn("window", splits.window_label(F.col("t"), a, b)))
    facts = {r["window"]: r for r in windowed.groupBy("window").agg(
        F.count_if(F.col("redteam") == "redteam").alias("redteam"), F.count_if(F.col("redteam") == "normal").alias("normal"),
        F.min("t").alias("time_start"), F.max("t").alias("time_end")).collect()}
    for w in ("train", "validation", "test"):
        for c in ("normal", "redteam"):
            quality.require(w in facts and facts[w][c] >= 2, f"window {w!r} needs at least 2 {c} rows")
    model = logistic.fit(windowed.filter(F.col("window") == "train"), AUTH_SPEC)
    logistic.save(model, AUTH_SPEC, model_path, spark)
    evaluated = logistic.positive_probability(
        model, windowed.filter(F.col("window") != "train"), "score"
    ).withColumn("y", F.col("redteam") == "redteam")
    cells = sampling.materialise(ranking.score_cells(evaluated, "score", "y", ["window"]))
    choice, records = choose_and_evaluate(cells, "window", target_recall)
    rows = {w: facts[w]["normal"] + facts[w]["redteam"] for w in facts}
    tested = [records["test", name] for name in ("selected", "default")]
    row = (
        last, sum(rows.values()), float(a), float(b),
        *[n for w in ("train", "validation", "test") for n in (rows[w], facts[w]["redteam"])],
        choice["selected_threshold"], choice["achieved_recall"],
        *[record[f"redteam_{m}"] for record in tested for m in ("precision", "recall")],
    )
    schema = (
        "last_redteam_time double, labelled_rows bigint, train_boundary double, validation_boundary double, "
        "train_rows bigint, train_redteam bigint, validation_rows bigint, validation_redteam bigint, "
        "test_rows bigint, test_redteam bigint, selected_threshold double, validation_recall double, "
        "test_precision double, test_recall double, test_precision_at_half double, test_recall_at_half double"
    )
    result = spark.createDataFrame([row], schema)
    report = [(w, name, *[facts[w][c] for c in ("time_start", "time_end", "redteam", "normal")], *record.values())
              for (w, name), record in records.items()]
    artifact = result.select(
        "selected_threshold",
        F.lit(float(target_recall)).alias("target_recall"),
        F.struct("last_redteam_time", "labelled_rows", "train_boundary", "validation_boundary").alias("windows"),
        F.struct("train_rows", "train_redteam", "validation_rows", "validation_redteam", "test_rows",
                 "test_redteam").alias("counts"),
        F.struct(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(REPORT_COLUMNS[2:], line[2:], strict=True)]).alias("_".join(line[:2]))
                   for line in report]).alias("metrics"),
        F.array(*[F.lit(x) for x in THRESHOLD_LIMITATIONS]).alias("limitations"),
    )
    sinks.write_document(artifact, artifact_path)
    return result, report


_COUNTED = ("true_positives", "false_positives", "false_negatives", "true_negatives")
METRIC_SCHEMA = ", ".join(f"{m} {'bigint' if m in _COUNTED else 'double'}" for m in METRIC_FIELDS)
REPORT_SCHEMA = ("window string, threshold_name string, time_start double, time_end double, redteam bigint, normal bigint, "
                 + METRIC_SCHEMA)
REPORT_COLUMNS = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]


def tune_auth_threshold(spark: SparkSession, data_dir: str, target_recall: float = config.TARGET_RECALL,
                        model_path: str | None = None, artifact_path: str | None = None) -> DataFrame:
    """Fit on the train window, pick the threshold on validation, report once on test.

    The artifact holds the records of ``tuned_threshold_report`` beside windows,
    counts and limitations.
    """
    return _tuned(spark, data_dir, target_recall, model_path, artifact_path)[0]


def tuned_threshold_report(spark: SparkSession, data_dir: str, target_recall: float = config.TARGET_RECALL,
                           model_path: str | None = None, artifact_path: str | None = None,
                           report_path: str | None = None) -> DataFrame:
    """The evaluation records behind a tuned threshold: validation at it, then test at 0.5 and at it."""
    report_path = _out(spark, report_path, "threshold-report")
    sinks.ensure_distinct_paths(report_path, tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE), model_path, artifact_path)
    report = spark.createDataFrame(_tuned(spark, data_dir, target_recall, model_path, artifact_path)[1], REPORT_SCHEMA)
    sinks.write_table(report, report_path)
    return report


# ---------------------------------------------------------------------------
# Audit


def audit_auth_sample(spark: SparkSession, data_dir: str, auth_events_scanned: int | None = None,
                      redteam_events_matched: int | None = None, output_dir: str | None = None,
                      experiment: str = "auth_sample_audit") -> DataFrame:
    """Audit a prepared sample against its preparation counts and refit a diagnostic model.

    ``auth_events_scanned`` and ``redteam_events_matched`` are the preparation
    statistics of the sample.  When one is omitted, scanned is recomputed from
    the raw log and matched is taken as the sample's own red-team count; the
    written reconciliation record then marks the prevalence as unverified.
    """
    out = _out(spark, output_dir, "audit")
    sinks.ensure_distinct_paths(out, tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE))
    accepted, _ = split_auth_rows(tables.auth_sample(spark, data_dir), require_time=True)
    facts = accepted.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("redteam") == "redteam").alias("redteam"),
        F.min("t").alias("lo"), F.max("t").alias("hi"),
    ).collect()[0]
    rows, redteam = int(facts["rows"]), int(facts["redteam"])
    verified = auth_events_scanned is not None and redteam_events_matched is not None
    if auth_events_scanned is None:
        auth_events_scanned = int(log_jobs._match_totals(spark, data_dir).collect()[0]["scanned"])
    if redteam_events_matched is None:
        redteam_events_matched = redteam
    scanned, matched = int(auth_events_scanned), int(redteam_events_matched)
    quality.require(scanned >= 1, "auth_events_scanned must be at least 1")
    quality.require(0 < matched < scanned, "redteam_events_matched must be between 0 and auth_events_scanned")
    quality.require(redteam == matched, f"sample holds {redteam} red-team rows but preparation matched {matched}")
    quality.require(rows <= scanned, "sample has more rows than events scanned")
    dup = quality.duplicate_row_counts(accepted.select(*AUTH_SAMPLE_COLUMNS)).collect()[0]["duplicate_rows"]
    prevalence = matched / scanned
    lo, hi = float(facts["lo"]), float(facts["hi"])
    first, second = lo + 0.6 * (hi - lo), lo + 0.8 * (hi - lo)
    period = splits.window_label(F.col("t"), first, second)
    span = accepted.groupBy(period.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("redteam") == "redteam").alias("redteam")
    )
    by_period = {r["split"]: (int(r["rows"]), int(r["redteam"])) for r in span.collect()}
    early, middle, late = (by_period.get(p, (0, 0))[1] for p in ("train", "validation", "test"))
    status = sample_jobs.NO_LATER_POSITIVES if middle == 0 and late == 0 else sample_jobs.TUNE_ON_WINDOWS

    model, _, test, _ = fit_auth_holdout(spark, data_dir, require_time=True)
    scored = logistic.positive_probability(model, test, "score")
    m = _ranking_row(scored, "score", F.col("redteam") == "redteam").collect()[0]
    tp, fp, fn, tn = (int(m[c] or 0) for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    fpr = fp / (fp + tn) if fp + tn else 0.0
    den = recall * prevalence + fpr * (1 - prevalence)
    p_at_prev = recall * prevalence / den if den else 0.0

    split_rows = [(p, *by_period.get(p, (0, 0))) for p in ("train", "validation", "test")]
    sinks.write_table(
        spark.createDataFrame(split_rows, "split string, rows bigint, redteam bigint")
        .withColumn("normal", F.col("rows") - F.col("redteam")),
        f"{out}/split_counts",
    )
    sinks.write_document(
        spark.createDataFrame([(None, middle, late, status)],
                              "selected_threshold double, validation_redteam bigint, test_redteam bigint, status string"),
        f"{out}/threshold_status",
    )
    sinks.write_document(
        spark.createDataFrame([(scanned, matched, prevalence, verified)],
                              "auth_events_scanned bigint, redteam_events_matched bigint, natural_prevalence double, "
                              "verified boolean"),
        f"{out}/reconciliation",
    )
    sinks.write_document(sample_jobs.experiment_record(spark, data_dir, experiment), f"{out}/experiment_config")
    sinks.write_table(importance_table(model, spark), f"{out}/feature_importance")
    schema = (
        "rows bigint, redteam bigint, duplicate_rows bigint, natural_prevalence double, early_redteam bigint, "
        "middle_redteam bigint, late_redteam bigint, threshold_status string, roc_auc double, precision double, "
        "recall double, false_positive_rate double, precision_at_prevalence double"
    )
    return spark.createDataFrame(
        [(rows, redteam, int(dup), prevalence, early, middle, late, status, m["roc_auc"], precision, recall, fpr,
          p_at_prev)],
        schema,
    )


# ---------------------------------------------------------------------------
# Alert model


def split_alert_rows(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trainable, rejected) alerts; untriaged alerts are in neither."""
    missing = alert_jobs.alert_feature_missing()
    d = F.col("disposition")
    trainable = alerts.filter(d.isin("actionable", "benign") & ~missing)
    rejected = alerts.filter(d.isNotNull() & (~d.isin("actionable", "benign") | missing))
    return trainable, rejected


def fit_alert_holdout(spark: SparkSession, data_dir: str, seed: int = config.SEED) -> tuple:
    trainable, rejected = split_alert_rows(tables.alert_queue(spark, data_dir))
    _holdout_gates(_class_counts(trainable, "disposition"), ("benign", "actionable"), config.TEST_FRACTION, 5)
    split = sampling.materialise(
        sampling.stratified_assign(trainable, ALERT_COLUMNS, "disposition", ["actionable", "benign"],
                                   config.TEST_FRACTION, seed)
    )
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return logistic.fit(train, ALERT_SPEC), train, test, rejected


def train_alert_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Fit the triage model on triaged alerts with a stratified 75/25 split and report holdout metrics."""
    model_path = _out(spark, model_path, "alert-model")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.ALERT_QUEUE))
    model, train, test, rejected = fit_alert_holdout(spark, data_dir)
    logistic.save(model, ALERT_SPEC, model_path, spark)
    out = _out(spark, output_dir, "train-alert")
    sinks.write_table(rejected, f"{out}/quarantine")
    scored = logistic.positive_probability(model, test, "score")
    row = _ranking_row(scored, "score", F.col("disposition") == "actionable")
    r = ranking.rates()
    counts = train.agg(F.count(F.lit(1)).alias("train_rows"))
    return row.withColumn("_one", F.lit(1)).join(counts.withColumn("_one", F.lit(1)), "_one").select(
        F.col("train_rows").cast("bigint"),
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("test_rows"),
        F.col("positives").alias("test_actionable"),
        "roc_auc",
        r["accuracy"].alias("accuracy"),
        ((r["f1"] + r["normal_f1"]) / 2).alias("macro_f1"),
    )


def score_alerts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Every accepted alert with its model probability and recommendation tier."""
    if model_path is None:
        model_path = config.fresh_work_dir(spark, "alert-model")
        model, _, _, _ = fit_alert_holdout(spark, data_dir)
        logistic.save(model, ALERT_SPEC, model_path, spark)
    model = logistic.load(model_path, spark, ("benign", "actionable"))
    alerts = tables.read_to_score(spark, data_dir, tables.ALERT_QUEUE, ALERT, ALERT_FEATURES)
    missing = alert_jobs.alert_feature_missing()
    out = _out(spark, output_dir, "score-alerts")
    sinks.write_table(alerts.filter(missing), f"{out}/quarantine")
    scored = logistic.positive_probability(model, alerts.filter(~missing), "actionable_probability")
    scored = scored.withColumn("triage_recommendation", recommendation("actionable_probability"))
    sinks.write_table(scored, f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


# ---------------------------------------------------------------------------
# Baseline and full-log training


def holdout_summary(cells: DataFrame, train: DataFrame) -> DataFrame:
    """train_rows, test_rows, test_redteam, roc_auc and average_precision from the test rows' score cells."""
    row = ranking.ranking_summary(ranking.cumulative_cells(cells))
    return row.select(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("test_rows"),
        F.col("positives").alias("test_redteam"), "roc_auc", "average_precision",
    )


def _flags_as_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in ("machine_account", "same_computer")})


def boosted_trees():
    """Gradient-boosted trees over the seven event features."""
    from pyspark.ml.classification import GBTClassifier

    return GBTClassifier(featuresCol="_features", labelCol="_y", weightCol="_w", maxDepth=4, maxIter=40, stepSize=0.1,
                         maxBins=256, seed=config.SEED, predictionCol="_prediction")


def random_forest():
    """A random forest over the seven event features.

    It is fitted on weighted feature cells, so rows are not resampled
    (resampling cells would not resample events); the trees differ by the random
    feature subsets their splits may use.
    """
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(featuresCol="_features", labelCol="_y", weightCol="_w", numTrees=100, maxDepth=8,
                                  maxBins=256, bootstrap=False, featureSubsetStrategy="sqrt", seed=config.SEED,
                                  predictionCol="_prediction")


def fit_trees(cells: DataFrame, classifier):
    """Fit a tree ensemble with balanced class weights on feature cells; categories enter as sorted indices."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    totals = {float(r["_y"]): int(r["n"]) for r in cells.groupBy("_y").agg(F.sum("_n").alias("n")).collect()}
    n = sum(totals.values())
    w = F.when(F.col("_y") == 1.0, F.lit(n / (2.0 * totals[1.0]))).otherwise(F.lit(n / (2.0 * totals[0.0])))
    idx = [f"_i_{c}" for c in AUTH_CATEGORICAL]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=AUTH_CATEGORICAL, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=idx + AUTH_NUMERIC, outputCol="_features", handleInvalid="keep"),
        classifier,
    ])
    return pipeline.fit(_flags_as_numbers(cells.withColumn("_w", w * F.col("_n"))))


def tree_scores(model, df: DataFrame, name: str) -> DataFrame:
    """``df`` plus the ensemble's red-team probability; the flags become numbers."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(_flags_as_numbers(df)).select(*df.columns, vector_to_array("probability")[1].alias(name))


def _tree_holdout(spark: SparkSession, data_dir: str, classifier, model_path: str | None) -> DataFrame:
    """Fit on the train part of the stratified split, save the model and report holdout metrics."""
    model_path = _out(spark, model_path, "tree-model")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE))
    train, test, _ = auth_holdout(spark, data_dir)
    model = fit_trees(logistic.feature_cells(train, AUTH_SPEC), classifier)
    model.write().save(model_path)
    scored = tree_scores(model, test, "score")
    return holdout_summary(ranking.score_cells(scored, "score", F.col("redteam") == "redteam"), train)


def tree_baseline(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Gradient-boosted trees with balanced class weights on the same stratified split as the logistic model."""
    return _tree_holdout(spark, data_dir, boosted_trees(), model_path)


def forest_baseline(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A random forest with balanced class weights on the same stratified split as the logistic model."""
    return _tree_holdout(spark, data_dir, random_forest(), model_path)


def anomaly_baseline(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Rank the holdout events by unusualness, learned from the train events without their labels."""
    model_path = _out(spark, model_path, "surprise-model")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.AUTH_SAMPLE_TABLE))
    train, test, _ = auth_holdout(spark, data_dir)
    model = surprise.fit(train.groupBy(*AUTH_FEATURES).agg(F.count(F.lit(1)).alias("n")), AUTH_FEATURES, "n")
    surprise.save(model, model_path)
    positive = F.col("redteam") == "redteam"
    cells = test.groupBy(*AUTH_FEATURES).agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    scored = surprise.score(surprise.load(spark, model_path), cells, "score")
    return holdout_summary(scored.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")), train)


def class_cells(counts: DataFrame, features: list[str]) -> DataFrame:
    """Training cells (features, ``_y``, ``_n``) from ``redteam`` and ``normal`` counts per feature combination."""
    sides = F.array(F.struct(F.lit(1.0).alias("_y"), F.col("redteam").alias("_n")),
                    F.struct(F.lit(0.0).alias("_y"), F.col("normal").alias("_n")))
    return counts.select(*features, F.inline(sides)).filter(F.col("_n") > 0)


def full_log_training(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the logistic model on every labelled log event at natural prevalence; return coefficients.

    The labelled log is collapsed to feature cells with class counts first, so
    the fit is exact over all events while iterating only over cells.
    """
    events = quality.accepted_auth(tables.auth_log(spark, data_dir))
    counts = labeling.labelled_counts(events, tables.redteam_keys(spark, data_dir), auth_feature_columns())
    cells = sampling.materialise(class_cells(counts, AUTH_FEATURES))
    model = logistic.fit_on_cells(cells, AUTH_SPEC)
    path = _out(spark, model_path, "full-log-model")
    sinks.ensure_distinct_paths(path, tables.table_path(data_dir, tables.AUTH_LOG))
    logistic.save(model, AUTH_SPEC, path, spark)
    return logistic.coefficients(model, AUTH_SPEC, spark)
