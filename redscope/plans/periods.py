"""Model jobs over whole periods of the log: no sampling, and only later events judge a model.

The log is cut by red-team time quantiles before anything else happens
(``history.log_period_bounds``).  Each period collapses to feature cells with class
counts, so one pass over the log serves the fit, the threshold and the test,
and every event of a period counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.features import auth_feature_columns
from redscope.models import logistic
from redscope.models.logistic import ModelSpec
from redscope.operators import history as prior
from redscope.operators import labeling, quality, ranking, sampling
from redscope.plans import models
from redscope.plans.history import labelled_events, log_period, log_period_bounds
from redscope.schemas import AUTH_CATEGORICAL, AUTH_FEATURES, AUTH_NUMERIC
from redscope.sources import sinks, tables

PERIODS = ("train", "validation", "test")


def period_bounds(spark: SparkSession, data_dir: str) -> tuple[tuple | None, int]:
    """The bounds of the log's periods (None without red-team events), and the number of distinct red-team times."""
    events = quality.accepted_auth(tables.auth_log(spark, data_dir))
    positives = labeling.matching_events(events, tables.redteam_keys(spark, data_dir))
    times = sampling.materialise(positives.groupBy("event_time").agg(F.count(F.lit(1)).alias("redteam")))
    bounds = log_period_bounds(times)
    return (None if bounds[2] is None else bounds), times.count()


def _evaluation_bounds(spark: SparkSession, data_dir: str) -> tuple:
    bounds, times = period_bounds(spark, data_dir)
    quality.require(times >= 3, f"need at least 3 distinct red-team times, found {times}")
    return bounds


def _period_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """(period, features, redteam, normal) up to the last red-team event, and the class counts per period."""
    bounds = _evaluation_bounds(spark, data_dir)
    events = quality.accepted_auth(tables.auth_log(spark, data_dir)).filter(F.col("event_time") <= bounds[2])
    groups = [log_period(*bounds).alias("period"), *auth_feature_columns()]
    cells = sampling.materialise(labeling.labelled_counts(events, tables.redteam_keys(spark, data_dir), groups)
                                 .select("period", *AUTH_FEATURES, "redteam", "normal"))
    counts = {r["period"]: r for r in cells.groupBy("period").agg(F.sum("redteam").alias("redteam"), F.sum("normal").alias("normal")).collect()}
    for period in PERIODS:
        for c in ("redteam", "normal"):
            found = counts[period][c] if period in counts else 0
            quality.require(found >= 2, f"period {period!r} needs at least 2 {c} events, found {found}")
    return cells, counts


def _scored_cells(scored: DataFrame, by: str = "period") -> DataFrame:
    return scored.groupBy(by, "score").agg(F.sum("redteam").alias("pos"), F.sum("normal").alias("neg"))


def natural_period_evaluation(spark: SparkSession, data_dir: str, target_recall: float = config.TARGET_RECALL,
                              model_path: str | None = None, artifact_path: str | None = None) -> DataFrame:
    """Train on the first period, choose the threshold on the second, and evaluate once on the third.

    All events of each period count, at their natural prevalence.  The model
    and the threshold with its evaluation records are saved.
    """
    if not 0.0 < target_recall <= 1.0:
        raise ValueError("target_recall must be in (0, 1]")
    model_path = model_path or config.fresh_work_dir(spark, "period-model")
    artifact_path = artifact_path or config.fresh_work_dir(spark, "period-threshold")
    log = tables.table_path(data_dir, tables.AUTH_LOG)
    sinks.ensure_distinct_paths(model_path, log)
    sinks.ensure_distinct_paths(artifact_path, log, model_path)
    cells, counts = _period_cells(spark, data_dir)
    model = logistic.fit_on_cells(models.class_cells(cells.filter(F.col("period") == "train"), AUTH_FEATURES), models.AUTH_SPEC)
    logistic.save(model, models.AUTH_SPEC, model_path, spark)
    later = logistic.positive_probability(model, cells.filter(F.col("period") != "train"), "score")
    choice, records = models.choose_and_evaluate(sampling.materialise(_scored_cells(later)), "period", target_recall)
    schema = f"period string, threshold_name string, redteam bigint, normal bigint, {models.METRIC_SCHEMA}"
    report = [(period, name, counts[period]["redteam"], counts[period]["normal"], *record.values()) for (period, name), record in records.items()]
    sizes = [(p, counts[p]["redteam"], counts[p]["normal"]) for p in PERIODS]
    sinks.write_document(spark.createDataFrame(
        [(choice["selected_threshold"], target_recall, sizes, report)],
        "selected_threshold double, target_recall double, periods array<struct<period: string, redteam: bigint, normal: bigint>>, "
        f"metrics array<struct<{schema.replace(' ', ': ').replace(',: ', ', ')}>>"), artifact_path)
    return spark.createDataFrame(report, schema)


def model_leaderboard(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Compare three kinds of model on the second period, and test only the best on the third.

    The best has the highest average precision, and the first name on a tie.
    The selected model is saved.
    """
    model_path = model_path or config.fresh_work_dir(spark, "selected-model")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.AUTH_LOG))
    cells, _ = _period_cells(spark, data_dir)
    train = sampling.materialise(models.class_cells(cells.filter(F.col("period") == "train"), AUTH_FEATURES))
    candidates = {
        "boosted_trees": (models.fit_trees(train, models.boosted_trees()), models.tree_scores),
        "logistic": (logistic.fit_on_cells(train, models.AUTH_SPEC), logistic.positive_probability),
        "random_forest": (models.fit_trees(train, models.random_forest()), models.tree_scores),
    }

    def evaluated(name: str, period: str) -> tuple[float, float]:
        model, scores = candidates[name]
        scored = _scored_cells(scores(model, cells.filter(F.col("period") == period), "score"))
        row = ranking.ranking_summary(ranking.cumulative_cells(scored.drop("period"))).first()
        return row["roc_auc"], row["average_precision"]

    validation = {name: evaluated(name, "validation") for name in candidates}
    best = max(sorted(candidates), key=lambda name: validation[name][1])
    if best == "logistic":
        logistic.save(candidates[best][0], models.AUTH_SPEC, model_path, spark)
    else:
        candidates[best][0].write().save(f"{model_path}/pipeline")
    tested = {best: evaluated(best, "test")}
    return spark.createDataFrame(
        [(name, *validation[name], name == best, *tested.get(name, (None, None))) for name in sorted(candidates)],
        "candidate string, validation_roc_auc double, validation_average_precision double, selected boolean, "
        "test_roc_auc double, test_average_precision double")


# ---------------------------------------------------------------------------
# History

HISTORY = ["prior_events", "prior_destinations", "seconds_since_last"]
ENTITIES = {"user": "source_user", "host": "source_computer"}
HISTORY_FEATURES = [f"{entity}_{c}" for entity in ENTITIES for c in HISTORY]
# The step of a first event, which has no previous one: beyond the gaps of any log.
NO_PREVIOUS = 40


def _step(name: str):
    """Counts and seconds in steps that double, so that events still collapse to few feature cells."""
    return F.coalesce(F.round(F.log2(F.col(name) + 1.0)), F.lit(NO_PREVIOUS)).cast("int").alias(name)


def history_feature_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The red-team model with and without the history of user and host, compared on the log's last labelled period.

    History counts only strictly earlier events.  Both models are fitted on all
    events of the first period and saved, as ``event`` and ``event_and_history``.
    """
    model_path = model_path or config.fresh_work_dir(spark, "history-models")
    sinks.ensure_distinct_paths(model_path, tables.table_path(data_dir, tables.AUTH_LOG))
    bounds = _evaluation_bounds(spark, data_dir)
    # Later events never change an earlier row's history.
    events = labelled_events(spark, data_dir).filter(F.col("event_time") <= bounds[2])
    rows = events.select("source_user", "source_computer", "destination_computer", "event_time", "is_redteam", *auth_feature_columns())
    for entity, column in ENTITIES.items():
        rows = prior.prior_history(rows, column, log=events).withColumnsRenamed({c: f"{entity}_{c}" for c in HISTORY})
    period = log_period(*bounds).alias("period")
    cells = sampling.materialise(
        rows.select(period, "is_redteam", *AUTH_FEATURES, *map(_step, HISTORY_FEATURES)).filter(F.col("period") != "validation")
        .groupBy("period", *AUTH_FEATURES, *HISTORY_FEATURES)
        .agg(F.count_if("is_redteam").alias("redteam"), F.count_if(~F.col("is_redteam")).alias("normal")))
    train, test = (cells.filter(F.col("period") == p) for p in ("train", "test"))
    sizes = train.agg(F.sum("redteam").alias("redteam"), F.sum("normal").alias("normal")).first()
    results = []
    for name, extra in (("event", []), ("event_and_history", HISTORY_FEATURES)):
        spec = ModelSpec(tuple(AUTH_CATEGORICAL), (*AUTH_NUMERIC, *extra), "redteam", "redteam", "normal")
        grouped = train.groupBy(*spec.features).agg(F.sum("redteam").alias("redteam"), F.sum("normal").alias("normal"))
        model = logistic.fit_on_cells(sampling.materialise(models.class_cells(grouped, spec.features)), spec)
        logistic.save(model, spec, f"{model_path}/{name}", spark)
        scored = _scored_cells(logistic.positive_probability(model, test, "score")).drop("period")
        row = ranking.ranking_summary(ranking.cumulative_cells(scored)).first()
        results.append((name, sizes["redteam"] + sizes["normal"], row["positives"] + row["negatives"], row["positives"], row["roc_auc"], row["average_precision"]))
    return spark.createDataFrame(results, "features string, train_rows bigint, test_rows bigint, test_redteam bigint, roc_auc double, average_precision double")
