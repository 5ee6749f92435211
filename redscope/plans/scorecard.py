"""Evaluation of the fixed auth scorecard on the prepared sample.

The scorecard (``feature_weights`` model 'auth') is a reproducible stand-in
for a fitted model, so every metric here has an exact expected value.  All
metrics go through score cells (one row per distinct score), see
``redscope.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redscope import config
from redscope.functions.hashing import poisson_counts
from redscope.functions.scorecard import load_scorecard
from redscope.operators import ranking, sampling
from redscope.plans import auth_log as log_jobs
from redscope.plans import sample as sample_jobs
from redscope.plans.sql_fragments import (
    CUMULATIVE_CTE,
    LABELLED_CTE,
    SCORED_SAMPLE_CTE,
    auth_score_sql,
)
from redscope.schemas import AUTH_SAMPLE_COLUMNS
from redscope.sources import tables

CONFUSION_THRESHOLDS = [0.1, 0.3, 0.5, 0.7, 0.9]


def _card(spark: SparkSession, data_dir: str):
    return load_scorecard(tables.feature_weights(spark, data_dir), "auth")


def scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sample rows (y, t) with the scorecard ``score``."""
    return sample_jobs.labelled_sample(spark, data_dir).withColumn("score", _card(spark, data_dir).score())


def _cells(spark: SparkSession, data_dir: str, by: list[str] | None = None, rows: DataFrame | None = None) -> DataFrame:
    scored = rows if rows is not None else scored_sample(spark, data_dir)
    return ranking.score_cells(scored, "score", "y", by)


def auth_scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample row, unchanged, with its scorecard score."""
    s = tables.auth_sample(spark, data_dir)
    return s.withColumn("score", _card(spark, data_dir).score())


AUTH_SCORECARD_SCORES_SQL = f"""
SELECT s.*, {auth_score_sql('s')} AS score FROM auth_sample s
"""


def predicted_labels(spark: SparkSession, data_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Rows per (actual, predicted) class at the threshold; all four pairs always present."""
    cells = _cells(spark, data_dir)
    c = ranking.confusion_from_cells(cells, threshold)
    pairs = [
        ("normal", "normal", "true_negatives"),
        ("normal", "redteam", "false_positives"),
        ("redteam", "normal", "false_negatives"),
        ("redteam", "redteam", "true_positives"),
    ]
    return c.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows")) for a, p, n in pairs])
        ).alias("x")
    ).select("x.*")


def _confusion_sql(threshold_expr: str) -> str:
    return f"""
SELECT CAST(count(*) FILTER (WHERE NOT y AND NOT score >= {threshold_expr}) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE NOT y AND score >= {threshold_expr}) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y AND NOT score >= {threshold_expr}) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE y AND score >= {threshold_expr}) AS BIGINT) AS tp
FROM scored"""


PREDICTED_LABELS_SQL = f"""
WITH {SCORED_SAMPLE_CTE},
c AS ({_confusion_sql('0.5')})
SELECT 'normal' AS actual, 'normal' AS predicted, tn AS rows FROM c
UNION ALL SELECT 'normal', 'redteam', fp FROM c
UNION ALL SELECT 'redteam', 'normal', fn FROM c
UNION ALL SELECT 'redteam', 'redteam', tp FROM c
"""


def confusion_matrix(spark: SparkSession, data_dir: str, thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts at each threshold (label order normal, redteam)."""
    thresholds = thresholds or CONFUSION_THRESHOLDS
    cells = _cells(spark, data_dir)
    # Each cell is repeated once per threshold of the short, fixed list.
    paired = cells.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    conf = ranking.confusion_from_cells(paired, F.col("threshold"), ["threshold"])
    return conf.select("threshold", "true_negatives", "false_positives", "false_negatives", "true_positives")


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_SAMPLE_CTE},
g AS (SELECT * FROM (VALUES (0.1), (0.3), (0.5), (0.7), (0.9)) v(threshold))
SELECT CAST(threshold AS DOUBLE) AS threshold,
       CAST(count(*) FILTER (WHERE NOT y AND NOT score >= threshold) AS BIGINT) AS true_negatives,
       CAST(count(*) FILTER (WHERE NOT y AND score >= threshold) AS BIGINT) AS false_positives,
       CAST(count(*) FILTER (WHERE y AND NOT score >= threshold) AS BIGINT) AS false_negatives,
       CAST(count(*) FILTER (WHERE y AND score >= threshold) AS BIGINT) AS true_positives
FROM g, scored GROUP BY threshold
"""


def metric_bundle(spark: SparkSession, data_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """The thirteen-field evaluation record of the scorecard at one threshold."""
    return ranking.metric_bundle(_cells(spark, data_dir), threshold)


def _metric_sql(threshold: float) -> str:
    return f"""
WITH {SCORED_SAMPLE_CTE}, {CUMULATIVE_CTE},
m AS (SELECT max("P") AS P, max("N") AS N, sum(neg * (tp_ge - pos + pos / 2.0)) AS auc_sum,
             sum(CASE WHEN pos > 0 THEN pos * (tp_ge / (tp_ge + fp_ge)) END) AS ap_sum,
             sum(CASE WHEN score >= {threshold} THEN pos ELSE 0 END) AS tp,
             sum(CASE WHEN score >= {threshold} THEN neg ELSE 0 END) AS fp,
             sum(CASE WHEN score >= {threshold} THEN 0 ELSE pos END) AS fn,
             sum(CASE WHEN score >= {threshold} THEN 0 ELSE neg END) AS tn FROM cum),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM m)
SELECT CAST({threshold} AS DOUBLE) AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN auc_sum / (P * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap_sum / P END AS average_precision,
       pr AS redteam_precision, rc AS redteam_recall,
       CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS redteam_f1,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS normal_precision,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS normal_recall,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate,
       CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(fn AS BIGINT) AS false_negatives, CAST(tn AS BIGINT) AS true_negatives
FROM r
"""


METRIC_BUNDLE_SQL = _metric_sql(config.DEFAULT_THRESHOLD)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision / recall / F1 / support, accuracy, macro and weighted averages."""
    conf = ranking.confusion_from_cells(_cells(spark, data_dir), threshold)
    r = ranking.rates()
    per = conf.select(
        "*",
        r["precision"].alias("rp"), r["recall"].alias("rr"), r["f1"].alias("rf"),
        r["normal_precision"].alias("np"), r["normal_recall"].alias("nr"), r["normal_f1"].alias("nf"),
        r["accuracy"].alias("acc"),
        (F.col("true_positives") + F.col("false_negatives")).alias("sr"),
        (F.col("true_negatives") + F.col("false_positives")).alias("sn"),
    )
    total = F.col("sr") + F.col("sn")

    def wavg(a: str, b: str):
        return F.when(total == 0, F.lit(0.0)).otherwise((F.col(a) * F.col("sn") + F.col(b) * F.col("sr")) / total)

    rows = [
        F.struct(F.lit("normal").alias("label"), F.col("np").alias("precision"), F.col("nr").alias("recall"),
                 F.col("nf").alias("f1"), F.col("sn").cast("bigint").alias("support")),
        F.struct(F.lit("redteam").alias("label"), F.col("rp").alias("precision"), F.col("rr").alias("recall"),
                 F.col("rf").alias("f1"), F.col("sr").cast("bigint").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"),
                 F.col("acc").alias("f1"), total.cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("np") + F.col("rp")) / 2).alias("precision"),
                 ((F.col("nr") + F.col("rr")) / 2).alias("recall"), ((F.col("nf") + F.col("rf")) / 2).alias("f1"),
                 total.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("np", "rp").alias("precision"),
                 wavg("nr", "rr").alias("recall"), wavg("nf", "rf").alias("f1"), total.cast("bigint").alias("support")),
    ]
    return per.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_SAMPLE_CTE},
c AS ({_confusion_sql('0.5')}),
r AS (SELECT *, tp + fn AS sr, tn + fp AS sn,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS rp,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rr,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS np,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS nr,
             CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS acc FROM c),
f AS (SELECT *, CASE WHEN rp + rr = 0 THEN 0.0 ELSE 2 * rp * rr / (rp + rr) END AS rf,
             CASE WHEN np + nr = 0 THEN 0.0 ELSE 2 * np * nr / (np + nr) END AS nf, sr + sn AS tot FROM r)
SELECT 'normal' AS label, np AS precision, nr AS recall, nf AS f1, CAST(sn AS BIGINT) AS support FROM f
UNION ALL SELECT 'redteam', rp, rr, rf, CAST(sr AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (np + rp) / 2, (nr + rr) / 2, (nf + rf) / 2, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN tot = 0 THEN 0.0 ELSE (np * sn + rp * sr) / tot END,
       CASE WHEN tot = 0 THEN 0.0 ELSE (nr * sn + rr * sr) / tot END,
       CASE WHEN tot = 0 THEN 0.0 ELSE (nf * sn + rf * sr) / tot END, CAST(tot AS BIGINT) FROM f
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the scorecard on the sample (ties count half)."""
    s = ranking.ranking_summary(ranking.cumulative_cells(_cells(spark, data_dir)))
    return s.select("positives", "negatives", "roc_auc")


ROC_AUC_SQL = f"""
WITH {SCORED_SAMPLE_CTE}, {CUMULATIVE_CTE}
SELECT CAST(max("P") AS BIGINT) AS positives, CAST(max("N") AS BIGINT) AS negatives,
       CASE WHEN max("P") > 0 AND max("N") > 0 THEN sum(neg * (tp_ge - pos + pos / 2.0)) / (max("P") * max("N")) END
         AS roc_auc
FROM cum
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the scorecard on the sample."""
    s = ranking.ranking_summary(ranking.cumulative_cells(_cells(spark, data_dir)))
    return s.select("positives", "average_precision")


AVERAGE_PRECISION_SQL = f"""
WITH {SCORED_SAMPLE_CTE}, {CUMULATIVE_CTE}
SELECT CAST(max("P") AS BIGINT) AS positives,
       CASE WHEN max("P") > 0 THEN sum(CASE WHEN pos > 0 THEN pos * (tp_ge / (tp_ge + fp_ge)) END) / max("P") END
         AS average_precision
FROM cum
"""


def operating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative TP / FP, precision, recall and FPR at every distinct score."""
    return ranking.operating_curve(ranking.cumulative_cells(_cells(spark, data_dir)))


OPERATING_CURVE_SQL = f"""
WITH {SCORED_SAMPLE_CTE}, {CUMULATIVE_CTE}
SELECT score AS threshold, CAST(tp_ge AS BIGINT) AS tp, CAST(fp_ge AS BIGINT) AS fp,
       CASE WHEN tp_ge + fp_ge = 0 THEN 0.0 ELSE tp_ge / (tp_ge + fp_ge) END AS precision,
       CASE WHEN "P" = 0 THEN 0.0 ELSE tp_ge / "P" END AS recall,
       CASE WHEN "N" = 0 THEN 0.0 ELSE fp_ge / "N" END AS false_positive_rate
FROM cum
"""


# ---------------------------------------------------------------------------
# Chronological threshold choice


def _windowed_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_jobs.chronological_windows(spark, data_dir).withColumn(
        "y", F.col("redteam") == "redteam"
    ).withColumn("score", _card(spark, data_dir).score())


def threshold_for_recall(spark: SparkSession, data_dir: str, target_recall: float = config.TARGET_RECALL) -> DataFrame:
    """Highest validation-window score whose recall reaches the target."""
    rows = _windowed_scored(spark, data_dir).filter(F.col("window") == "validation")
    cum = ranking.cumulative_cells(ranking.score_cells(rows, "score", "y"))
    return ranking.threshold_for_recall(cum, target_recall)


def _windowed_sql() -> str:
    from redscope.plans.sample import CHRONO_CTE

    return f"""{CHRONO_CTE},
scored AS (SELECT w.*, {auth_score_sql('w')} AS score FROM w)"""


def _threshold_sql(target: float) -> str:
    return f"""
WITH {_windowed_sql()},
vcells AS (SELECT score, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg
           FROM scored WHERE "window" = 'validation' GROUP BY score),
vcum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp_ge, sum(neg) OVER (ORDER BY score DESC) AS fp_ge,
                sum(pos) OVER () AS "P" FROM vcells),
best AS (SELECT max(score) AS s FROM vcum WHERE "P" > 0 AND tp_ge / "P" >= {target})
SELECT CAST({target} AS DOUBLE) AS target_recall, best.s AS selected_threshold,
       (SELECT tp_ge / "P" FROM vcum WHERE score = best.s) AS achieved_recall,
       (SELECT CAST(tp_ge + fp_ge AS BIGINT) FROM vcum WHERE score = best.s) AS flagged_rows
FROM best
"""


THRESHOLD_FOR_RECALL_SQL = _threshold_sql(config.TARGET_RECALL)


def threshold_comparison(spark: SparkSession, data_dir: str, target_recall: float = config.TARGET_RECALL) -> DataFrame:
    """Test-window metrics at 0.5 and at the validation-selected threshold."""
    scored = _windowed_scored(spark, data_dir)
    cells = ranking.score_cells(scored, "score", "y", ["window"])
    val = cells.filter(F.col("window") == "validation").drop("window")
    chosen = ranking.threshold_for_recall(ranking.cumulative_cells(val), target_recall).collect()[0]["selected_threshold"]
    test = cells.filter(F.col("window") == "test").drop("window")
    pairs = [("default", float(config.DEFAULT_THRESHOLD)), ("selected", None if chosen is None else float(chosen))]
    paired = test.withColumn(
        "_t",
        F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).cast("double").alias("threshold"))
                            for n, t in pairs])),
    ).select("*", "_t.name", "_t.threshold").drop("_t")
    conf = ranking.confusion_from_cells(paired, F.col("threshold"), ["name", "threshold"])
    names = spark.createDataFrame(pairs, "name string, threshold double")
    full = names.join(conf, names["name"] == conf["name"], "left").select(
        names["name"], names["threshold"], *[conf[c] for c in
                                             ["true_positives", "false_positives", "false_negatives", "true_negatives"]])
    r = ranking.rates()
    return full.select(
        "name",
        "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["true_positives", "false_positives", "false_negatives", "true_negatives"]],
    ).select(
        "name", "threshold", "true_positives", "false_positives", "false_negatives", "true_negatives",
        r["precision"].alias("precision"), r["recall"].alias("recall"),
        r["false_positive_rate"].alias("false_positive_rate"),
    )


def _comparison_sql(target: float) -> str:
    return f"""
WITH {_windowed_sql()},
vcells AS (SELECT score, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos FROM scored WHERE "window" = 'validation'
           GROUP BY score),
vcum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp_ge, sum(pos) OVER () AS "P" FROM vcells),
sel AS (SELECT max(score) AS s FROM vcum WHERE "P" > 0 AND tp_ge / "P" >= {target}),
names AS (SELECT 'default' AS name, {config.DEFAULT_THRESHOLD} AS threshold UNION ALL SELECT 'selected', s FROM sel),
c AS (SELECT name, threshold,
             CAST(count(*) FILTER (WHERE y AND score >= threshold) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE NOT y AND score >= threshold) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE y AND NOT coalesce(score >= threshold, false)) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE NOT y AND NOT coalesce(score >= threshold, false)) AS BIGINT) AS tn
      FROM names, scored WHERE "window" = 'test' GROUP BY name, threshold)
SELECT name, threshold, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate
FROM c
"""


THRESHOLD_COMPARISON_SQL = _comparison_sql(config.TARGET_RECALL)


# ---------------------------------------------------------------------------
# Prevalence


def precision_at_prevalence(spark: SparkSession, data_dir: str, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Sample precision re-weighted to the natural red-team prevalence of the full log."""
    conf = ranking.confusion_from_cells(_cells(spark, data_dir), threshold)
    log = log_jobs._match_totals(spark, data_dir)
    row = conf.withColumn("_one", F.lit(1)).join(log.withColumn("_one", F.lit(1)), "_one")
    r = ranking.rates()
    p = F.when(F.col("scanned") > 0, F.col("matched") / F.col("scanned")).otherwise(F.lit(0.0))
    row = row.select(r["recall"].alias("recall"), r["false_positive_rate"].alias("false_positive_rate"),
                     p.alias("prevalence"), r["precision"].alias("sample_precision"))
    num = F.col("recall") * F.col("prevalence")
    den = num + F.col("false_positive_rate") * (F.lit(1.0) - F.col("prevalence"))
    return row.select("*", F.when(den == 0, F.lit(0.0)).otherwise(num / den).alias("precision_at_prevalence"))


PRECISION_AT_PREVALENCE_SQL = f"""
WITH {LABELLED_CTE}, {SCORED_SAMPLE_CTE},
c AS ({_confusion_sql('0.5')}),
l AS (SELECT count(*) AS scanned, count(*) FILTER (WHERE is_redteam) AS matched FROM labelled),
r AS (SELECT CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate,
             CASE WHEN scanned > 0 THEN matched / scanned ELSE 0.0 END AS prevalence,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS sample_precision FROM c, l)
SELECT *, CASE WHEN recall * prevalence + false_positive_rate * (1 - prevalence) = 0 THEN 0.0
               ELSE recall * prevalence / (recall * prevalence + false_positive_rate * (1 - prevalence)) END
          AS precision_at_prevalence
FROM r
"""


# ---------------------------------------------------------------------------
# Calibration


def reliability_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Observed red-team rate against mean score in equal-width score bins."""
    scored = scored_sample(spark, data_dir)
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    agg = scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.count_if(F.col("y")).alias("redteam")
    )
    observed = F.col("redteam") / F.col("rows")
    return agg.select(
        "bin", F.col("rows").cast("bigint"), "mean_score", F.col("redteam").cast("bigint"),
        observed.alias("observed_rate"), (observed - F.col("mean_score")).alias("gap"),
    )


RELIABILITY_BINS_SQL = f"""
WITH {SCORED_SAMPLE_CTE}
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
       CAST(count(*) FILTER (WHERE y) AS BIGINT) AS redteam,
       count(*) FILTER (WHERE y) / count(*) AS observed_rate,
       count(*) FILTER (WHERE y) / count(*) - avg(score) AS gap
FROM scored GROUP BY 1
"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone least-squares calibration map from score to red-team rate at every distinct score.

    The fit runs on score cells (distinct score, row count, positive share)
    with MLlib's weighted pool-adjacent-violators, which is the same
    least-squares problem as the row-level one.
    """
    from pyspark.ml.regression import IsotonicRegression

    cells = _cells(spark, data_dir).select(
        "score", (F.col("pos") + F.col("neg")).alias("rows"), (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("rate")
    )
    model = IsotonicRegression(isotonic=True, featuresCol="score", labelCol="rate", weightCol="w").fit(
        cells.withColumn("w", F.col("rows").cast("double"))
    )
    fitted = model.transform(cells)
    return fitted.select(
        "score", F.col("rows").cast("bigint"),
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("calibrated"),
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-parameter logistic calibration P = 1 / (1 + exp(-(a x score + b))), unpenalised.

    Fitted on score cells with count weights (identical likelihood to the
    row-level fit).  Fails when a class is absent or the scores separate the
    classes, where the maximum-likelihood fit does not exist.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    cells = _cells(spark, data_dir)
    facts = cells.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.min(F.when(F.col("pos") > 0, F.col("score"))).alias("min_pos"),
        F.max(F.when(F.col("pos") > 0, F.col("score"))).alias("max_pos"),
        F.min(F.when(F.col("neg") > 0, F.col("score"))).alias("min_neg"),
        F.max(F.when(F.col("neg") > 0, F.col("score"))).alias("max_neg"),
    ).collect()[0]
    if not facts["P"] or not facts["N"]:
        raise ValueError("Platt calibration needs both classes")
    one_score = facts["min_pos"] == facts["max_pos"] == facts["min_neg"] == facts["max_neg"]
    if not one_score and (facts["max_neg"] <= facts["min_pos"] or facts["max_pos"] <= facts["min_neg"]):
        raise ValueError("scores separate the classes; the logistic calibration has no finite optimum")
    weighted = cells.select("score", F.lit(1.0).alias("label"), F.col("pos").cast("double").alias("w")).unionByName(
        cells.select("score", F.lit(0.0).alias("label"), F.col("neg").cast("double").alias("w"))
    ).filter(F.col("w") > 0)
    data = VectorAssembler(inputCols=["score"], outputCol="features").transform(weighted)
    model = LogisticRegression(weightCol="w", regParam=0.0, standardization=False, maxIter=200, tol=1e-12).fit(data)
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    z = F.lit(slope) * F.col("score") + F.lit(intercept)
    # -log-likelihood per row: log(1 + exp(-z)) for positives, log(1 + exp(z)) for negatives.
    loss = weighted.agg(
        F.sum(F.col("w") * F.when(F.col("label") == 1.0, F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))).alias("l"),
        F.sum("w").alias("n"),
    )
    return loss.select(
        F.col("n").cast("bigint").alias("rows"), F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
        (F.col("l") / F.col("n")).alias("log_loss"),
    )


# ---------------------------------------------------------------------------
# Bootstrap


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str, replicates: int = 200,
                               seed: int = config.SEED) -> DataFrame:
    """Poisson-bootstrap 95 % intervals of ROC-AUC and average precision.

    In each replicate every row has an independent Poisson(1) weight.  Only
    the weights' sums per score and class matter, and the sum over n rows is a
    Poisson(n) count.  It is drawn once per score cell from (seed, score,
    class), so the work depends on the distinct scores, not on the rows, and
    the replicates do not depend on partitioning.
    """
    cells = sampling.materialise(_cells(spark, data_dir))
    weights = poisson_counts(replicates)
    pos, neg = (weights(F.xxhash64(F.lit(seed), "score", F.lit(c)), F.col(c).cast("bigint")).alias(c) for c in ("pos", "neg"))
    drawn = cells.select("score", pos, neg).select("score", F.posexplode(F.arrays_zip("pos", "neg")).alias("replicate", "w"))
    reps = sampling.materialise(drawn.select("replicate", "score", "w.pos", "w.neg"))
    per_rep = ranking.ranking_summary(ranking.cumulative_cells(reps, ["replicate"]), ["replicate"])
    point = ranking.ranking_summary(ranking.cumulative_cells(cells))
    intervals = per_rep.agg(
        F.percentile("roc_auc", [0.025, 0.975]).alias("auc_q"),
        F.percentile("average_precision", [0.025, 0.975]).alias("ap_q"),
        F.count(F.lit(1)).alias("n"),
    )
    row = point.withColumn("_one", F.lit(1)).join(intervals.withColumn("_one", F.lit(1)), "_one")
    out = [
        F.struct(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("estimate"),
                 F.col("auc_q")[0].alias("lower"), F.col("auc_q")[1].alias("upper"),
                 F.col("n").cast("int").alias("replicates")),
        F.struct(F.lit("average_precision").alias("metric"), F.col("average_precision").alias("estimate"),
                 F.col("ap_q")[0].alias("lower"), F.col("ap_q")[1].alias("upper"),
                 F.col("n").cast("int").alias("replicates")),
    ]
    return row.select(F.explode(F.array(*out)).alias("x")).select("x.*")
