"""Operator tests on small hand-built rows, each checked against a brute-force computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from redscope.functions.features import hour_of_day
from redscope.functions.missing import finite_time, integer_time
from redscope.operators import history, labeling, quality, ranking, sampling, splits
from redscope.schemas import AUTH_COLUMNS, AUTH_RAW, REDTEAM_RAW


def test_hour_of_day_uses_floor_semantics(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,), (86400,), (-1,), (-3601,)], "t long")
    got = [r[0] for r in df.select(hour_of_day("t")).collect()]
    assert got == [0, 0, 1, 0, 23, 22]


def test_integer_time_accepts_sign_blanks_and_leading_zero(spark):
    values = [" 12", "+12", "012", "-5", "x1", "1.5", "12.0", "inf", "1_0", "", None, "\t12",
              "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "time string")
    got = [r[0] for r in df.select(integer_time("time")).collect()]
    assert got == [12, 12, 12, -5, None, None, None, None, None, None, None, None, None]


def test_finite_time_rejects_infinities_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [" 12 ", "1.5", "inf", "NaN", "x1", ""]], "time string")
    assert [r[0] for r in df.select(finite_time("time")).collect()] == [12.0, 1.5, None, None, None, None]


def _raw(spark, rows):
    return spark.createDataFrame(rows, AUTH_RAW)


def test_quarantine_reasons_and_missing_columns(spark):
    rows = [
        ("10", "U1@D", "U1@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),
        ("x1", "U1@D", "U1@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),
        ("x1", "NA", "U1@D", "C1", "C2", None, "Network", "LogOn", "Success"),
        ("11", "U1@D", "U1@D", "C1", "C2", "?", " ", "LogOn", "Success"),
    ]
    got = {tuple(r[:1]) + (r["reason"], tuple(r["missing_columns"])) for r in
           quality.rejected_auth(_raw(spark, rows)).collect()}
    assert got == {("x1", "bad_time", ()), ("x1", "missing_field", ("source_user", "authentication_type"))}
    assert quality.accepted_auth(_raw(spark, rows)).count() == 2


def _events_and_keys(spark):
    events = _raw(spark, [
        ("100", "U1@D", "X@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),
        ("100", "U1@D", "X@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),  # logged twice
        ("100", "U1@D", "OTHER@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),  # destination user differs
        ("0100", "U1@D", "X@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),  # different text
        ("100", "u1@D", "X@D", "C1", "C2", "NTLM", "Network", "LogOn", "Success"),  # case differs
        ("200", "U2@D", "X@D", "C3", "C3", "Kerberos", "Service", "LogOff", "Fail"),
    ])
    keys = spark.createDataFrame([("100", "U1@D", "C1", "C2"), ("100", "U1@D", "C1", "C2"),
                                  ("999", "U9@D", "C9", "C9"), (None, "U2@D", "C3", "C3")], REDTEAM_RAW)
    return events, keys


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_existence_match_semantics_on_both_join_paths(spark, limit):
    events, keys = _events_and_keys(spark)
    marked = labeling.attach_redteam(events, keys, broadcast_limit=limit)
    flags = sorted((r["time"], r["source_user"], r["destination_user"], r["is_redteam"]) for r in marked.collect())
    assert sum(1 for f in flags if f[3]) == 3
    assert ("0100", "U1@D", "X@D", False) in flags and ("100", "u1@D", "X@D", False) in flags
    assert labeling.matching_events(events, keys, broadcast_limit=limit).count() == 3
    assert labeling.non_matching_events(events, keys, broadcast_limit=limit).count() == 3


def test_labelled_counts_shuffle_path_equals_broadcast_path(spark, small_dir):
    from redscope.sources import tables

    events = quality.accepted_auth(tables.auth_log(spark, small_dir))
    keys = tables.redteam_keys(spark, small_dir)
    group = [hour_of_day().alias("h")]
    a = sorted(map(tuple, labeling.labelled_counts(events, keys, group).collect()))
    b = sorted(map(tuple, labeling.labelled_counts(events, keys, group, broadcast_limit=0).collect()))
    assert a == b


def test_key_broadcast_is_bounded_by_rows_and_bytes(spark):
    _, keys = _events_and_keys(spark)
    # 4 key rows: three of 11 bytes of text and one of 8 (its time is null), 41 bytes in all
    assert labeling.text_fits_in(keys, 4, 41)
    assert not labeling.text_fits_in(keys, 3, 10_000)
    assert not labeling.text_fits_in(keys, 10, 40)
    _, small = labeling.key_table(keys, byte_limit=30)
    assert small  # the two distinct complete keys hold 22 bytes
    _, small = labeling.key_table(keys, byte_limit=21)
    assert not small


def test_key_event_counts_show_listed_and_unmatched_keys(spark):
    events, keys = _events_and_keys(spark)
    got = {(r["time"], r["user"]): (r["listed"], r["events"]) for r in labeling.key_event_counts(events, keys).collect()}
    assert got == {("100", "U1@D"): (2, 3), ("999", "U9@D"): (1, 0)}


# ---------------------------------------------------------------------------
# Sampling


def _dup_frame(spark, n=400, hot=60):
    rows = [(f"r{i % 150}", i % 7) for i in range(n)] + [("hot", 1)] * hot
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "a string, b int")


def test_bottom_k_is_partition_independent_and_counts_occurrences(spark):
    df = _dup_frame(spark)
    total = df.count()
    picks = []
    for parts in (1, 7):
        occ = sampling.occurrences(df.repartition(parts), ["a", "b"], 42)
        picks.append(sorted(map(tuple, sampling.bottom_k(occ, 50, total).select("a", "b").collect())))
    assert picks[0] == picks[1]
    assert len(picks[0]) == 50


def test_bottom_k_matches_brute_force_over_occurrences(spark):
    df = _dup_frame(spark)
    occ = sampling.occurrences(df, ["a", "b"], 7)
    everything = occ.select("a", "b", "_u", "_h1", "_h2", "_occ").toPandas()
    # every occurrence is present once, indices 0..m-1 per content
    assert len(everything) == df.count()
    per = everything.groupby(["a", "b"])["_occ"].agg(["min", "max", "count"])
    assert (per["min"] == 0).all() and (per["max"] == per["count"] - 1).all()
    expected = everything.sort_values(["_u", "_h1", "_h2", "_occ"]).head(40)[["a", "b"]]
    got = sampling.bottom_k(occ, 40, len(everything)).select("a", "b").toPandas()
    assert sorted(map(tuple, expected.values.tolist())) == sorted(map(tuple, got.values.tolist()))


def test_sample_rows_equals_the_full_occurrence_draw(spark):
    # a hot repeated row, rows with a null field, and plain rows
    rows = [(f"r{i % 150}", i % 7) for i in range(400)] + [("hot", 1)] * 300 + [(None, 2)] * 4 + [("n", None)] * 3
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "a string, b int")
    total = len(rows)
    for k in (1, 40, 350):
        occ = sampling.occurrences(df, ["a", "b"], 11)
        expected = sorted(map(repr, map(tuple, sampling.bottom_k(occ, k, total).select("a", "b").collect())))
        for parts, per_pick in ((1, 1), (6, 1), (6, 10**9)):
            got = sampling.sample_rows(df.repartition(parts), ["a", "b"], k, total, 11, rows_per_pick=per_pick)
            assert sorted(map(repr, map(tuple, got.collect()))) == expected
    got_shuffle_join = sampling.sample_rows(df, ["a", "b"], 40, total, 11, broadcast_limit=0, rows_per_pick=1)
    assert got_shuffle_join.count() == 40
    assert sampling.sample_rows(df, ["a", "b"], total + 5, total, 11).count() == total
    assert sampling.sample_rows(df, ["a", "b"], 0, total, 11).count() == 0


def test_bottom_k_returns_everything_when_k_is_large(spark):
    df = _dup_frame(spark, n=30, hot=5)
    occ = sampling.occurrences(df, ["a", "b"], 1)
    assert sampling.bottom_k(occ, 1000, 35).count() == 35


def test_occurrence_uniforms_look_uniform(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("a"))
    u = np.array([r[0] for r in sampling.occurrences(df, ["a"], 42).select("_u").collect()])
    assert abs(u.mean() - 0.5) < 0.01 and 0 < u.min() and u.max() < 1
    hist, _ = np.histogram(u, bins=10, range=(0, 1))
    assert hist.min() > 1800


def test_largest_remainder_quotas_golden(spark):
    counts = spark.createDataFrame([("redteam", 702), ("normal", 14040)], "redteam string, rows long")
    q = {r["redteam"]: r["quota"] for r in
         sampling.largest_remainder_quotas(counts, "redteam", 0.25, ["redteam", "normal"]).collect()}
    assert q == {"redteam": 176, "normal": 3510}


def test_largest_remainder_tie_goes_to_first_class(spark):
    counts = spark.createDataFrame([("redteam", 2), ("normal", 2)], "redteam string, rows long")
    q = {r["redteam"]: r["quota"] for r in
         sampling.largest_remainder_quotas(counts, "redteam", 0.25, ["redteam", "normal"]).collect()}
    assert q == {"redteam": 1, "normal": 0}


def test_first_k_per_group_selects_the_smallest_uniforms(spark):
    rows = [(f"x{i % 300}", "g1" if i % 3 else "g2") for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, g string")
    occ = sampling.occurrences(df, ["a", "g"], 5)
    quotas = spark.createDataFrame([("g1", 777), ("g2", 10)], "g string, quota long")
    marked = sampling.first_k_per_group(occ, "g", quotas).toPandas()
    for g, k in [("g1", 777), ("g2", 10)]:
        part = marked[marked["g"] == g].sort_values(["_u", "_h1", "_h2", "_occ"])
        assert part["_selected"].sum() == k
        assert part["_selected"].head(k).all()


def test_stratified_assignment_is_exact_and_partition_independent(spark):
    rows = [(str(i % 50), "redteam" if i % 9 == 0 else "normal") for i in range(900)]
    df = spark.createDataFrame(rows, "time string, redteam string")
    outs = []
    for parts in (1, 5):
        s = sampling.stratified_assign(df.repartition(parts), ["time", "redteam"], "redteam",
                                       ["redteam", "normal"], 0.25, 42)
        outs.append(sorted(map(tuple, s.collect())))
    assert outs[0] == outs[1]
    tests = [r for r in outs[0] if r[2] == "test"]
    assert len(tests) == math.ceil(900 / 4)
    assert sum(1 for r in tests if r[1] == "redteam") == 25


# ---------------------------------------------------------------------------
# Ranking metrics


def _brute_metrics(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    prev_recall = 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x in pos if x >= s)
        fp = sum(1 for x in neg if x >= s)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
    return auc, ap


@pytest.mark.parametrize("single_window", [True, False])
def test_auc_and_ap_match_brute_force_with_ties(spark, monkeypatch, single_window):
    rng = random.Random(11)
    scores = [round(rng.random(), 2) for _ in range(600)]
    labels = [rng.random() < 0.2 + 0.6 * s for s in scores]
    if not single_window:
        monkeypatch.setattr(ranking, "SINGLE_WINDOW_CELL_LIMIT", 5)
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, y boolean")
    summary = ranking.ranking_summary(ranking.cumulative_cells(ranking.score_cells(df, "score", "y"))).collect()[0]
    auc, ap = _brute_metrics(scores, labels)
    assert summary["roc_auc"] == pytest.approx(auc, abs=1e-12)
    assert summary["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_all_tied_scores_give_half_auc(spark):
    df = spark.createDataFrame([(0.3, True), (0.3, False), (0.3, False)], "score double, y boolean")
    s = ranking.ranking_summary(ranking.cumulative_cells(ranking.score_cells(df, "score", "y"))).collect()[0]
    assert s["roc_auc"] == 0.5
    assert s["average_precision"] == pytest.approx(1 / 3)


def test_threshold_for_recall_with_ties_and_full_recall(spark):
    rows = [(0.9, True), (0.9, False), (0.8, True), (0.7, True), (0.7, False), (0.1, True)]
    cum = ranking.cumulative_cells(ranking.score_cells(spark.createDataFrame(rows, "score double, y boolean"),
                                                       "score", "y"))
    r = ranking.threshold_for_recall(cum, 0.5).collect()[0]
    assert (r["selected_threshold"], r["achieved_recall"], r["flagged_rows"]) == (0.8, 0.5, 3)
    r = ranking.threshold_for_recall(cum, 1.0).collect()[0]
    assert (r["selected_threshold"], r["flagged_rows"]) == (0.1, 6)
    with pytest.raises(ValueError):
        ranking.threshold_for_recall(cum, 0.0)


def test_confusion_treats_nan_scores_as_negative(spark):
    df = spark.createDataFrame([(float("nan"), True), (0.6, False), (0.5, True)], "score double, y boolean")
    c = ranking.confusion_from_cells(ranking.score_cells(df, "score", "y"), 0.5).collect()[0]
    assert (c["true_positives"], c["false_positives"], c["false_negatives"], c["true_negatives"]) == (1, 1, 1, 0)


def test_rates_golden_from_published_confusion_counts(spark):
    df = spark.createDataFrame([(145, 103, 31, 3654)], "true_positives long, false_positives long, "
                                                      "false_negatives long, true_negatives long")
    r = ranking.rates()
    row = df.select(*[v.alias(k) for k, v in r.items()]).collect()[0]
    assert round(row["precision"], 6) == 0.584677
    assert round(row["recall"], 6) == 0.823864
    assert round(row["f1"], 6) == 0.683962
    assert round(row["normal_precision"], 6) == 0.991588
    assert round(row["false_positive_rate"], 6) == 0.027415


# ---------------------------------------------------------------------------
# Quantiles and history


@pytest.mark.parametrize("single_window", [True, False])
def test_interpolated_quantiles_match_numpy(spark, monkeypatch, single_window):
    if not single_window:
        monkeypatch.setattr(splits, "SINGLE_WINDOW_CELL_LIMIT", 3)
    rng = random.Random(5)
    values = [float(rng.randint(0, 300)) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = splits.interpolated_quantiles(df, "t", [0.5, 0.75, 0.1], len(values))
    assert got == pytest.approx(list(np.quantile(values, [0.5, 0.75, 0.1])))


def test_prior_history_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.4 else f"u{rng.randint(0, 5)}", f"d{rng.randint(0, 6)}",
             rng.randint(-90000, 300000)) for _ in range(400)]
    rows += [("hot", "d1", 5), ("hot", "d2", 5), ("hot", "d1", 5)]  # same-second events never count
    df = spark.createDataFrame(rows, "source_user string, destination_computer string, event_time long")
    got = sorted(map(tuple, history.prior_history(df, "source_user", bucket_seconds=3600).select(
        "source_user", "destination_computer", "event_time", "prior_events", "prior_destinations",
        "seconds_since_last").collect()))
    expected = []
    for u, d, t in rows:
        earlier = [(d2, t2) for u2, d2, t2 in rows if u2 == u and t2 < t]
        last = max((t2 for _, t2 in earlier), default=None)
        expected.append((u, d, t, len(earlier), len({d2 for d2, _ in earlier}), None if last is None else t - last))
    assert got == sorted(expected)


def test_gate_counts_shuffle_no_text(spark):
    raw = spark.createDataFrame([("1", *["x"] * 8), ("1", *["x"] * 8), (None, *["x"] * 8), ("", *["x"] * 8)], ", ".join(f"{c} string" for c in AUTH_COLUMNS))
    counts = quality.auth_gate_counts(raw)
    assert counts.select("rows", "missing_time", "bad_time", "duplicate_rows").collect() == [(4, 2, 0, 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("source_user" in line for line in keys)


def test_prior_history_shuffles_the_events_once(spark):
    df = spark.range(1000).selectExpr("concat('u', id % 7) AS source_user", "concat('d', id % 5) AS destination_computer", "id AS event_time", "id AS payload")
    plan = history.prior_history(df, "source_user")._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(source_user" in line and "_day" in line and "REPARTITION_BY_COL" in line for line in plan.splitlines()) == 1
    assert "SortMergeJoin" not in plan


def test_prior_history_of_entities_cut_into_days(spark):
    rng = random.Random(4)
    rows = [("busy" if rng.random() < 0.5 else f"u{rng.randint(0, 9)}", rng.choice(["d1", "d2", "d3", "d4", None]),
             rng.randint(-9000, 30000)) for _ in range(300)] + [("once", "d1", -(2**63))]
    df = spark.createDataFrame(rows, "source_user string, destination_computer string, event_time long")
    whole, cut = (sorted(map(repr, history.prior_history(df, "source_user", bucket_seconds=3600, whole_events=n).collect())) for n in (1000, 40))
    assert len(whole) == len(rows) and whole == cut
