"""Jobs against separate pandas and numpy computations over the same tables."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from redscope.models import logistic
from redscope.plans import  history, models, periods, prepare, pseudonyms, scorecard
from redscope.sources import tables

MISSING = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]
CATEGORICAL = ["authentication_type", "logon_type", "orientation", "success"]
NUMERIC = ["hour_of_day", "machine_account", "same_computer"]


def _complete(table: pd.DataFrame) -> pd.DataFrame:
    return table[~table.isna().any(axis=1) & ~table.isin(MISSING).any(axis=1)]


@pytest.fixture(scope="module")
def log(small_dir) -> pd.DataFrame:
    """The usable log events with their features and whether a key matches them."""
    events = _complete(pd.read_parquet(f"{small_dir}/auth_log.parquet"))
    events = events[events["time"].str.strip(" ").str.fullmatch(r"[+-]?[0-9]+")].copy()
    keys = set(_complete(pd.read_parquet(f"{small_dir}/redteam_keys.parquet")).itertuples(index=False, name=None))
    event_keys = events[["time", "source_user", "source_computer", "destination_computer"]].itertuples(index=False, name=None)
    events["redteam"] = [key in keys for key in event_keys]
    events["t"] = events["time"].str.strip(" ").astype("int64")
    events["hour_of_day"] = events["t"] // 3600 % 24
    events["machine_account"] = events["source_user"].str.endswith("$")
    events["same_computer"] = events["source_computer"] == events["destination_computer"]
    return events.reset_index(drop=True)


def _metrics(score: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """Weighted ROC-AUC with ties half, and step-wise average precision."""
    values, place = np.unique(-score, return_inverse=True)
    pos, neg = (np.bincount(place, w * side, len(values)) for side in (y, ~y))
    above, false = np.cumsum(pos), np.cumsum(neg)
    auc = (neg * (above - pos / 2)).sum() / (pos.sum() * neg.sum())
    return auc, (pos * above / np.maximum(above + false, 1)).sum() / pos.sum()


def test_prepared_sample_holds_all_positives_and_a_capped_draw(spark, small_dir, scratch, log):
    sample = prepare.prepare_training_sample(spark, small_dir, scratch + "/out", negative_ratio=3).toPandas()
    matched = int(log["redteam"].sum())
    assert (sample["redteam"] == "redteam").sum() == matched
    assert (sample["redteam"] == "normal").sum() == min(3 * matched, len(log) - matched)
    columns = ["time", *CATEGORICAL, *NUMERIC]
    for label, flag in (("redteam", True), ("normal", False)):
        drawn = sample[sample["redteam"] == label].groupby(columns).size()
        there = log[log["redteam"] == flag].groupby(columns).size()
        assert (drawn <= there.reindex(drawn.index, fill_value=0)).all()
    stats = json.loads(next(Path(scratch, "out/stats").glob("*.json")).read_text())
    raw = len(pd.read_parquet(f"{small_dir}/auth_log.parquet"))
    assert (stats["auth_events_scanned"], stats["rows_rejected"]) == (len(log), raw - len(log))
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == raw - len(log)


def test_negatives_are_sampled_in_the_training_period_only(spark, small_dir, scratch, log):
    found = history.train_period_negative_sample(spark, small_dir, scratch + "/out", negative_ratio=2).toPandas().set_index("period")
    red = log.loc[log["redteam"], "t"]
    a, b = np.quantile(red, [0.5, 0.75])
    used = log[log["t"] <= red.max()]
    period = np.where(used["t"] <= a, "train", np.where(used["t"] <= b, "validation", "test"))
    for name, rows in used.groupby(period):
        positives = int(rows["redteam"].sum())
        normals = len(rows) - positives
        kept = min(normals, 2 * positives) if name == "train" else normals
        assert found.loc[name].tolist() == [len(rows), positives + kept, positives, kept]
        assert spark.read.parquet(f"{scratch}/out/period={name}").count() == positives + kept


def test_full_log_model_is_at_the_optimum(spark, small_dir, scratch, log):
    found = models.full_log_training(spark, small_dir, scratch + "/model").toPandas().set_index("feature")["coefficient"]
    numeric = log[NUMERIC].astype(float)
    spread = numeric.std(ddof=0).replace(0.0, 1.0)
    inputs = {f"categorical__{c}_{v}": (log[c] == v).astype(float) for c in CATEGORICAL for v in sorted(log[c].unique())}
    inputs |= {f"numeric__{c}": (numeric[c] - numeric[c].mean()) / spread[c] for c in NUMERIC}
    assert set(found.index) == {*inputs, "intercept"}
    x = np.column_stack([*inputs.values(), np.ones(len(log))])
    y = log["redteam"].to_numpy(float)
    w = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    penalty = np.ones(x.shape[1])
    penalty[-1] = 0
    beta = found[[*inputs, "intercept"]].to_numpy()
    p = 1 / (1 + np.exp(-x @ beta))
    curve = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
    assert np.abs(np.linalg.solve(curve, x.T @ (w * (p - y)) + penalty * beta)).max() < 1e-6


def test_group_split_covers_every_user_once(spark, small_dir, log):
    found = history.group_disjoint_split(spark, small_dir).toPandas()
    assert found[["users", "events", "redteam"]].sum().tolist() == [log["source_user"].nunique(), len(log), log["redteam"].sum()]
    assert (found["users"] > 0).all()


@pytest.fixture(scope="module")
def scored(spark, small_dir) -> pd.DataFrame:
    return scorecard.scored_sample(spark, small_dir).select("score", "y").toPandas()


def test_isotonic_map_pools_adjacent_violators(spark, small_dir, scored):
    found = scorecard.isotonic_calibration(spark, small_dir).toPandas().sort_values("score")
    pools = []
    for _, rows in scored.groupby("score"):
        pools.append([rows["y"].sum(), len(rows), 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    expected = np.concatenate([np.full(n, total / rows) for total, rows, n in pools])
    assert np.allclose(found["calibrated"], expected, atol=1e-9)


def test_platt_fit_has_no_slope_left(spark, small_dir, scored):
    found = scorecard.platt_calibration(spark, small_dir).first()
    p = 1 / (1 + np.exp(-(found["slope"] * scored["score"] + found["intercept"])))
    assert abs((p - scored["y"]).mean()) < 1e-6 and abs(((p - scored["y"]) * scored["score"]).mean()) < 1e-6


def test_platt_refuses_classes_that_touch_at_one_score(spark, small_dir, monkeypatch):
    cells = spark.createDataFrame([(0.2, 0, 5), (0.5, 3, 4), (0.9, 6, 0)], "score double, pos long, neg long")
    monkeypatch.setattr(scorecard, "_cells", lambda *_: cells)
    with pytest.raises(ValueError, match="separate"):
        scorecard.platt_calibration(spark, small_dir)


def test_bootstrap_intervals_match_row_weights(spark, small_dir, scored):
    found = scorecard.bootstrap_metric_intervals(spark, small_dir).toPandas().set_index("metric")
    score, y = scored["score"].to_numpy(), scored["y"].to_numpy(bool)
    rng = np.random.default_rng(5)
    draws = np.array([_metrics(score, y, rng.poisson(1, len(y))) for _ in range(2000)])
    for i, name in enumerate(["roc_auc", "average_precision"]):
        row = found.loc[name]
        assert row["estimate"] == pytest.approx(_metrics(score, y, np.ones(len(y)))[i])
        spread = np.quantile(draws[:, i], 0.975) - np.quantile(draws[:, i], 0.025)
        assert [row["lower"], row["upper"]] == pytest.approx(np.quantile(draws[:, i], [0.025, 0.975]), abs=0.25 * spread)


def test_audit_checks_counts_and_writes_its_records(spark, small_dir, scratch):
    sample = tables.auth_sample(spark, small_dir)
    with pytest.raises(ValueError, match="preparation matched"):
        models.audit_auth_sample(spark, small_dir, 10**6, 1, scratch + "/refused")
    accepted, _ = models.split_auth_rows(sample, require_time=True)
    matched = accepted.filter("redteam = 'redteam'").count()
    row = models.audit_auth_sample(spark, small_dir, 10**6, matched, scratch + "/out").first()
    assert row["natural_prevalence"] == pytest.approx(matched / 10**6)
    written = {p.name for p in Path(scratch, "out").iterdir()}
    assert written >= {"split_counts", "threshold_status", "reconciliation", "experiment_config", "feature_importance"}
    assert spark.read.json(f"{scratch}/out/reconciliation").first()["verified"]
    ranked = spark.read.parquet(f"{scratch}/out/feature_importance").orderBy("rank").toPandas()
    assert ranked["absolute_coefficient"].is_monotonic_decreasing
    assert np.allclose(ranked["absolute_coefficient"], ranked["coefficient"].abs())


def _periods(log: pd.DataFrame) -> pd.Series:
    times = log.loc[log["redteam"], "t"]
    a, b = np.quantile(times, [0.5, 0.75])
    return pd.Series(np.select([log["t"] > times.max(), log["t"] <= a, log["t"] <= b], ["after", "train", "validation"], "test"), log.index)


def _scores(spark, path: str, rows: pd.DataFrame) -> np.ndarray:
    model = logistic.load(path, spark, ("normal", "redteam"))
    scored = logistic.positive_probability(model, spark.createDataFrame(rows.assign(row=range(len(rows)))), "score").toPandas()
    return scored.sort_values("row")["score"].to_numpy().round(12)


def test_whole_periods_judge_the_model(spark, small_dir, scratch, log):
    found = periods.natural_period_evaluation(spark, small_dir, model_path=f"{scratch}/m", artifact_path=f"{scratch}/a").toPandas()
    report = found.set_index(["period", "threshold_name"])
    period, score, y = _periods(log), _scores(spark, f"{scratch}/m", log[[*CATEGORICAL, *NUMERIC]]), log["redteam"].to_numpy()
    chosen = (period == "validation").to_numpy()
    reached = [s for s in set(score[chosen]) if (score[chosen & y] >= s).mean() >= 0.9]
    for (p, name), row in report.iterrows():
        there = (period == p).to_numpy()
        assert (row["redteam"], row["normal"]) == (y[there].sum(), (~y[there]).sum())
        assert np.allclose([row["roc_auc"], row["average_precision"]], _metrics(score[there], y[there], np.ones(there.sum())))
        threshold = 0.5 if name == "default" else max(reached)
        assert row["threshold"] == pytest.approx(threshold)
        assert row["true_positives"] == (score[there & y] >= threshold).sum() and row["false_positives"] == (score[there & ~y] >= threshold).sum()
    document = json.loads(next(Path(scratch, "a").glob("*.json")).read_text())
    assert document["selected_threshold"] == report.loc[("test", "selected"), "threshold"]
    assert [m["average_precision"] for m in document["metrics"]] == found["average_precision"].tolist()


def test_history_model_sees_only_earlier_events(spark, small_dir, scratch, log):
    found = periods.history_feature_model(spark, small_dir, model_path=f"{scratch}/m").toPandas().set_index("features")
    rows = log.copy()
    for entity, column in (("user", "source_user"), ("host", "source_computer")):
        past: dict[str, list] = {}
        for name, group in log.sort_values("t").groupby([column, "t"], sort=True):
            before = past.setdefault(name[0], [0, set(), None])
            values = [before[0], len(before[1]), 2**periods.NO_PREVIOUS if before[2] is None else name[1] - before[2]]
            for c, v in zip(periods.HISTORY, values, strict=True):
                rows.loc[group.index, f"{entity}_{c}"] = np.floor(np.log2(v + 1) + 0.5)
            past[name[0]] = [before[0] + len(group), before[1] | set(group["destination_computer"]), name[1]]
    period = _periods(log)
    test, y = rows[period == "test"], log.loc[period == "test", "redteam"].to_numpy()
    for name, features in (("event", []), ("event_and_history", periods.HISTORY_FEATURES)):
        score = _scores(spark, f"{scratch}/m/{name}", test[[*CATEGORICAL, *NUMERIC, *features]])
        row = found.loc[name]
        assert (row["train_rows"], row["test_rows"], row["test_redteam"]) == ((period == "train").sum(), len(test), y.sum())
        assert np.allclose([row["roc_auc"], row["average_precision"]], _metrics(score, y, np.ones(len(y))))


def test_only_the_model_that_wins_is_tested(spark, small_dir, scratch):
    board = periods.model_leaderboard(spark, small_dir, model_path=f"{scratch}/m").toPandas()
    assert board["candidate"].tolist() == ["boosted_trees", "logistic", "random_forest"]
    best = board["validation_average_precision"].idxmax()
    assert board.index[board["selected"]].tolist() == board.index[board["test_roc_auc"].notna()].tolist() == [best]
    assert Path(scratch, "m/pipeline").is_dir()


def test_anomaly_baseline_uses_the_common_holdout(spark, small_dir, scratch):
    found = models.anomaly_baseline(spark, small_dir, model_path=f"{scratch}/m").first()
    split = models.train_auth_model(spark, small_dir).first()
    assert [found[c] for c in ("train_rows", "test_rows", "test_redteam")] == [split[c] for c in ("train_rows", "test_rows", "test_redteam")]
    assert 0 <= found["roc_auc"] <= 1


def test_keys_replace_names_one_to_one(spark, small_dir, log):
    found = pseudonyms.deidentify_auth_log(spark, small_dir).toPandas()
    assert len(found) == len(log)
    assert found.groupby("period").size().to_dict() == _periods(log).value_counts().to_dict()
    for columns in pseudonyms.NAMES.values():
        # How often each pair of values occurs does not depend on their names.
        assert sorted(found.groupby([f"{c}_key" for c in columns]).size()) == sorted(log.groupby(columns).size())
        keys, names = (pd.concat([table[c] for c in wanted]) for table, wanted in ((found, [f"{c}_key" for c in columns]), (log, columns)))
        assert sorted(keys.value_counts()) == sorted(names.value_counts())
    assert not set(log["source_user"]) & set(found.astype(str).to_numpy().ravel())
