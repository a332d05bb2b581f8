"""SQL equivalents of the pace ratings and the exactly computable model outputs in :mod:`trailflow.queries.learning`."""

from trailflow.queries.common_sql import PASSAGES, SCANS
from trailflow.queries.results_sql import RUNNING_GROUPS_SQL

_SWEEPS = ",\n".join(
    f"""leg_terms_{n} AS MATERIALIZED (
    SELECT from_stage_id, avg(y - term) AS term FROM logs JOIN runner_terms_{n - 1} USING (runner_id) GROUP BY 1),
runner_terms_{n} AS MATERIALIZED (
    SELECT runner_id, avg(y - term) AS term FROM logs JOIN leg_terms_{n} USING (from_stage_id) GROUP BY 1)"""
    for n in range(1, 11)
)

PACE_RATINGS_SQL = f"""WITH {PASSAGES},
logs AS MATERIALIZED (SELECT runner_id, route_id, from_stage_id, ln(leg_ms / 1000) AS y FROM legs),
runner_terms_0 AS (SELECT DISTINCT runner_id, 0 AS term FROM logs),
{_SWEEPS}
SELECT runner_id, route_id, count(*) AS leg_count, exp(term) AS pace_factor
FROM logs JOIN runner_terms_10 USING (runner_id) GROUP BY ALL"""

FORECAST_OUTCOMES_SQL = f"""WITH {PASSAGES}
SELECT l.runner_id, l.route_id, nullif(greatest(epoch_ms(passed_at) - epoch_ms(entered_at), 0), 0) AS actual_ms,
       passed_at IS NULL AS dropped_out
FROM legs l LEFT JOIN passages p ON p.runner_id = l.runner_id AND p.pos = last_pos WHERE l.pos = 1"""

LEG_SHARES_SQL = f"""WITH {PASSAGES}
SELECT runner_id, list(share ORDER BY pos) AS leg_shares
FROM (SELECT *, leg_ms / sum(leg_ms) OVER (PARTITION BY runner_id) AS share FROM legs)
JOIN routes USING (route_id) JOIN (SELECT DISTINCT route_id, last_pos FROM course) USING (route_id)
WHERE route_name = '25KM' AND leg_ms <= 3 * 3600000 GROUP BY runner_id, last_pos HAVING count(*) = last_pos - 1"""

SHADOWING_SQL = f"""WITH {SCANS}
SELECT DISTINCT runner_id, coalesce(1 / (group_size - 1), 0) AS shadowing
FROM scans JOIN runners USING (runner_id) JOIN stages ON stage_id = checkpoint_id
LEFT JOIN ({RUNNING_GROUPS_SQL}) USING (runner_id) WHERE scanned_at IS NOT NULL"""
