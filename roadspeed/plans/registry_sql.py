"""Reference SQL (DuckDB dialect) for the run-log and registry jobs."""

from roadspeed.plans.feed_sql import WINDOWS_CTE

# Distinct runs with the publication decision.
GATED_RUNS_CTE = """
runs AS (SELECT DISTINCT * FROM model_runs),
gated AS (
  SELECT *,
    coalesce(accuracy > 0.4 AND NOT isnan(accuracy), false) AS accepted,
    CASE WHEN accuracy IS NULL OR isnan(accuracy) THEN 'no_accuracy'
         WHEN accuracy > 0.4 THEN 'accepted' ELSE 'below_threshold' END AS reason,
    'models/model' || target_id || '_' || strftime(timezone('UTC', trained_at), '%Y%m%d%H%M%S')
      AS path
  FROM runs
)"""

GATE_DECISIONS = f"""
WITH {GATED_RUNS_CTE}
SELECT run_id, target_id, accuracy, accepted, reason FROM gated
"""

MODEL_PATHS = f"""
WITH {GATED_RUNS_CTE}
SELECT run_id, target_id, trained_at, path FROM gated WHERE accepted
"""

REGISTRY_ENTRIES = f"""
WITH {GATED_RUNS_CTE}
SELECT run_id, target_id, trained_at, accuracy, path,
       row_number() OVER (PARTITION BY target_id ORDER BY trained_at, run_id)::INTEGER AS version
FROM gated WHERE accepted
"""

LATEST_MODELS = f"""
WITH {GATED_RUNS_CTE}
SELECT target_id, arg_max(run_id, (epoch_us(trained_at), run_id)) AS run_id,
       max(trained_at) AS trained_at,
       arg_max(accuracy, (epoch_us(trained_at), run_id)) AS accuracy,
       arg_max(path, (epoch_us(trained_at), run_id)) AS path
FROM gated WHERE accepted GROUP BY ALL
"""

REGISTRY_AT_MAY_FIRST = f"""
WITH {GATED_RUNS_CTE}
SELECT target_id, arg_max(run_id, (epoch_us(trained_at), run_id)) AS run_id,
       max(trained_at) AS trained_at,
       arg_max(accuracy, (epoch_us(trained_at), run_id)) AS accuracy,
       arg_max(path, (epoch_us(trained_at), run_id)) AS path
FROM gated
WHERE accepted AND epoch_us(trained_at) <= epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00')
GROUP BY ALL
"""

RUN_SUMMARY = f"""
WITH {GATED_RUNS_CTE}
SELECT target_id, count(*)::BIGINT AS runs, count(*) FILTER (WHERE accepted)::BIGINT AS accepted_runs,
       count(*) FILTER (WHERE accuracy IS NULL OR isnan(accuracy))::BIGINT AS no_accuracy_runs,
       max(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS best_accuracy,
       avg(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS mean_accuracy,
       min(trained_at) AS first_run, max(trained_at) AS last_run
FROM gated GROUP BY ALL
"""

MODEL_STALENESS = f"""
WITH {WINDOWS_CTE},
{GATED_RUNS_CTE},
newest AS (SELECT max(minute_s) AS minute_s FROM cells),
latest AS (
  SELECT target_id, arg_max(run_id, (epoch_us(trained_at), run_id)) AS run_id,
         max(trained_at) AS trained_at,
         arg_max(accuracy, (epoch_us(trained_at), run_id)) AS accuracy
  FROM gated WHERE accepted GROUP BY ALL
)
SELECT target_id, run_id, trained_at, accuracy, make_timestamp(minute_s * 1000000) AS feed_minute,
       floor((minute_s - epoch(trained_at)) / 60)::BIGINT AS staleness_minutes
FROM latest, newest
"""

QUERIES = {
    "registry_model_staleness": MODEL_STALENESS,
    "accuracy_gate": GATE_DECISIONS,
    "versioned_model_paths": MODEL_PATHS,
    "register_accepted_models": REGISTRY_ENTRIES,
    "latest_registered_models": LATEST_MODELS,
    "registry_as_of": REGISTRY_AT_MAY_FIRST,
    "model_run_summary": RUN_SUMMARY,
}
