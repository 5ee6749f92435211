"""Shared pieces of the DuckDB reference SQL used to test the Spark jobs.

The reference queries state each result declaratively over the same tables
(registered as views named like the tables) so the tests can compare the
Spark job with an independent engine.
"""

from __future__ import annotations

from redscope.functions.missing import MISSING_TOKENS
from redscope.schemas import AUTH_COLUMNS

TOKEN_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing_sql(col: str) -> str:
    return f'({col} IS NULL OR {col} IN ({TOKEN_LIST_SQL}))'


AUTH_COMPLETE_SQL = " AND ".join(f"NOT {missing_sql(c)}" for c in AUTH_COLUMNS)
KEY_COMPLETE_SQL = " AND ".join(f"NOT {missing_sql(q)}" for q in ['time', '"user"', 'source_computer', 'destination_computer'])
INTEGER_TIME_SQL = "regexp_matches(time, '^ *[+-]?[0-9]+ *$')"
EVENT_TIME_SQL = "TRY_CAST(trim(time) AS BIGINT)"
HOUR_SQL = "(((event_time % 86400) + 86400) % 86400) // 3600"
FINITE_TIME_SQL = "TRY_CAST(trim(time) AS DOUBLE)"

# accepted: usable auth_log rows with event_time; keys: distinct complete keys;
# labelled: accepted rows with is_redteam and the seven features.
LABELLED_CTE = f"""
accepted AS (
  SELECT *, {EVENT_TIME_SQL} AS event_time
  FROM auth_log
  WHERE {AUTH_COMPLETE_SQL} AND {INTEGER_TIME_SQL} AND {EVENT_TIME_SQL} IS NOT NULL
),
keys AS (
  SELECT DISTINCT time, "user", source_computer, destination_computer
  FROM redteam_keys WHERE {KEY_COMPLETE_SQL}
),
labelled AS (
  SELECT a.*,
         EXISTS (SELECT 1 FROM keys k WHERE k.time = a.time AND k."user" = a.source_user
                 AND k.source_computer = a.source_computer
                 AND k.destination_computer = a.destination_computer) AS is_redteam,
         {HOUR_SQL} AS hour_of_day,
         suffix(a.source_user, '$') AS machine_account,
         a.source_computer = a.destination_computer AS same_computer
  FROM accepted a
)"""

# sample: auth_sample rows with an exact class label, positive flag y and parsed time t.
SAMPLE_CTE = f"""
sample AS (
  SELECT *, redteam = 'redteam' AS y,
         CASE WHEN isfinite({FINITE_TIME_SQL}) THEN {FINITE_TIME_SQL} END AS t
  FROM auth_sample WHERE redteam IN ('redteam', 'normal')
)"""


def scorecard_sql(model: str, features: list[tuple[str, str]], alias: str = "s") -> str:
    """Log-odds of a row ``alias`` under the weights of ``model``, snapped to a 1e-9 grid.

    ``features`` lists (feature, kind) in summation order with kind 'level'
    (text or flag compared to the level) or 'numeric' (weight x value).
    """
    parts = [f"(SELECT sum(weight) FROM feature_weights WHERE model = '{model}' AND feature = '(intercept)')"]
    for feature, kind in features:
        if kind == "level":
            parts.append(
                f"coalesce((SELECT sum(weight) FROM feature_weights w WHERE w.model = '{model}' "
                f"AND w.feature = '{feature}' AND w.level IS NOT NULL "
                f"AND w.level = CAST({alias}.{feature} AS VARCHAR)), 0.0)"
            )
        else:
            parts.append(
                f"coalesce((SELECT sum(weight) FROM feature_weights w WHERE w.model = '{model}' "
                f"AND w.feature = '{feature}' AND w.level IS NULL) * {alias}.{feature}, 0.0)"
            )
    return "(round((" + " + ".join(parts) + ") * 1e9) / 1e9)"


AUTH_SCORECARD_FEATURES = [
    ("authentication_type", "level"),
    ("logon_type", "level"),
    ("orientation", "level"),
    ("success", "level"),
    ("same_computer", "level"),
    ("machine_account", "level"),
    ("hour_of_day", "numeric"),
]
ALERT_SCORECARD_FEATURES = [
    ("severity", "level"),
    ("source_reputation", "level"),
    ("known_ioc", "level"),
    ("geo_anomaly", "level"),
    ("unusual_hour", "level"),
    ("asset_criticality", "level"),
    ("alert_type", "level"),
    ("failed_logins", "numeric"),
    ("mitre_tactic", "level"),
]


def auth_score_sql(alias: str = "s") -> str:
    return f"1.0 / (1.0 + exp(-{scorecard_sql('auth', AUTH_SCORECARD_FEATURES, alias)}))"


def alert_score_sql(alias: str = "s") -> str:
    return f"1.0 / (1.0 + exp(-{scorecard_sql('alert', ALERT_SCORECARD_FEATURES, alias)}))"


# scored: sample rows scored by the auth scorecard (score), with y and t.
SCORED_SAMPLE_CTE = SAMPLE_CTE + f""",
scored AS (SELECT s.*, {auth_score_sql('s')} AS score FROM sample s)"""

# cells/cum: distinct-score cells of scored rows with cumulative counts from the top.
CUMULATIVE_CTE = """
cells AS (SELECT score, sum(CASE WHEN y THEN 1 ELSE 0 END) AS pos,
                 sum(CASE WHEN y THEN 0 ELSE 1 END) AS neg FROM scored GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp_ge,
               sum(neg) OVER (ORDER BY score DESC) AS fp_ge,
               sum(pos) OVER () AS "P", sum(neg) OVER () AS "N" FROM cells)"""
