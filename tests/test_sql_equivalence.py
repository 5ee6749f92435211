"""Every job that has a DuckDB reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import importlib

import pytest
from rowcompare import duckdb_for, rows_of, same_rows, sql_rows

MODULES = [
    "redscope.plans.auth_log",
    "redscope.plans.sample",
    "redscope.plans.scorecard",
    "redscope.plans.alerts",
    "redscope.plans.history",
    "redscope.plans.prepare",
    "redscope.plans.signals",
    "redscope.plans.triage",
    "redscope.streaming.jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(name, attr, id=attr[: -len("_SQL")].lower()))
    return out


@pytest.mark.parametrize("module,const", _pairs())
def test_job_matches_reference_sql(spark, small_dir, module, const):
    mod = importlib.import_module(module)
    job = getattr(mod, const[: -len("_SQL")].lower())
    df = job(spark, small_dir)
    cols, expected = sql_rows(duckdb_for(small_dir), getattr(mod, const))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


@pytest.mark.parametrize("name", ["label_counts_by_hour", "feature_cells", "prepare_stats", "natural_prevalence_metrics"])
def test_log_jobs_match_at_larger_scale(spark, mid_dir, name):
    from redscope.plans import auth_log

    df = getattr(auth_log, name)(spark, mid_dir)
    cols, expected = sql_rows(duckdb_for(mid_dir), getattr(auth_log, name.upper() + "_SQL"))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)
