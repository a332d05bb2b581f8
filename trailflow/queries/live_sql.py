"""Reference SQL for the final outputs of :mod:`trailflow.queries.live`; alert queries return all candidate alerts."""

from trailflow.queries.common_sql import (
    CANDIDATES,
    CHECKPOINTS,
    PASSAGES,
    SCANS,
    SILVER_INPUTS,
    kept,
    sessions,
    silver_sql,
    timelines,
)

PRIORITY_MERGE_SQL = f"WITH {CANDIDATES} SELECT runner_id, checkpoint_id, time_source, scanned_at FROM {kept()}"

LIVE_TIMELINES_SQL = f"WITH {SILVER_INPUTS} SELECT * FROM {timelines(silver_sql('priority = 0'))} WHERE route IS NOT NULL"

CHECKPOINT_LOAD_SQL = f"""WITH {SCANS}, {CHECKPOINTS},
placed AS (
    SELECT DISTINCT checkin_id, checkpoint_id, created_at > scanned_at + INTERVAL 30 MINUTE AS late,
           time_bucket(INTERVAL 5 MINUTE, scanned_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM scans JOIN points USING (checkpoint_id) WHERE scanned_at IS NOT NULL)
SELECT checkpoint_id, window_start, count(*) FILTER (NOT late) AS on_time_scans, count(*) FILTER (late) AS late_scans
FROM placed GROUP BY ALL"""

DEVICE_SESSIONS_SQL = f"""WITH {SCANS},
taken AS (SELECT DISTINCT * FROM scans WHERE scanned_at IS NOT NULL AND device_id IS NOT NULL)
{sessions("taken", "device_id", "gap >= 600000")}"""

LEADERS_SQL = f"""WITH {PASSAGES}
SELECT stage_id, (row_number() OVER (PARTITION BY stage_id ORDER BY elapsed_ms, runner_id))::INT AS leader_no,
       runner_id, bib_number, elapsed_ms
FROM net_times QUALIFY leader_no <= 10"""

OVERDUE_PASSAGES_SQL = f"""WITH {PASSAGES}
SELECT p.runner_id, p.stage_id, p.passed_at, min(n.passed_at) AS next_seen_at
FROM passages p LEFT JOIN passages n ON n.runner_id = p.runner_id AND n.pos > p.pos AND n.passed_at > p.passed_at
WHERE p.pos < p.last_pos GROUP BY ALL HAVING next_seen_at IS NULL OR next_seen_at > p.passed_at + INTERVAL 2 HOUR"""

WRONG_ROUTE_SCANS_SQL = f"""WITH {SILVER_INPUTS}
SELECT runner_id, checkpoint_id, bib_number, route AS registered_route, checkpoint_route AS scanned_route,
       checkpoint_name, checkin_id
FROM checkins JOIN roster USING (runner_id) JOIN named_points USING (checkpoint_id) WHERE route <> checkpoint_route"""
