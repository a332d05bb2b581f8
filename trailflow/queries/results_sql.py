"""Reference SQL for the jobs in :mod:`trailflow.queries.results`, with exact baselines for the approximate jobs."""

from trailflow.queries.common_sql import (
    AGE_GROUP,
    CHECKPOINTS,
    PASSAGES,
    SCANS,
    SILVER_INPUTS,
    silver_sql,
)

_FINISHERS = f"""{SCANS},
gates AS (
    SELECT runner_id, r.route_id, bib_number, gender, age, min(scanned_at) FILTER (stage_type = 'start') AS started_at,
           min(scanned_at) FILTER (stage_type = 'finish') AS finished_at
    FROM scans JOIN runners r USING (runner_id) JOIN stages s ON stage_id = checkpoint_id AND s.route_id = r.route_id
    GROUP BY ALL),
finishers AS (
    SELECT *, (epoch_ms(finished_at) - epoch_ms(started_at)) // 1000 AS elapsed_seconds
    FROM gates WHERE finished_at > started_at)"""

ROUTE_RESULTS_SQL = f"""WITH {_FINISHERS}
SELECT runner_id, route_id, bib_number, gender, elapsed_seconds,
       rank() OVER (PARTITION BY route_id ORDER BY elapsed_seconds) AS route_rank,
       if(gender IS NULL, NULL, rank() OVER (PARTITION BY route_id, gender ORDER BY elapsed_seconds)) AS gender_rank,
       elapsed_seconds - min(elapsed_seconds) OVER (PARTITION BY route_id) AS behind_seconds
FROM finishers"""

AGE_GROUP_PODIUMS_SQL = f"""WITH {_FINISHERS}
SELECT runner_id, route_id, gender, age_group, elapsed_seconds,
       rank() OVER (PARTITION BY route_id, gender, age_group ORDER BY elapsed_seconds) AS podium_rank
FROM (SELECT *, {AGE_GROUP} AS age_group FROM finishers)
WHERE gender IS NOT NULL AND age_group IS NOT NULL QUALIFY podium_rank <= 3"""

_SIGHTINGS = f"""{SCANS},
sightings AS (
    SELECT * EXCLUDE (route_id) FROM scans JOIN stages ON stage_id = checkpoint_id WHERE scanned_at IS NOT NULL)"""

LAST_SEEN_SQL = f"""WITH {_SIGHTINGS}
SELECT runner_id, bib_number,
       CASE WHEN bool_or(stage_type = 'finish') THEN 'finished' WHEN count(stage_id) > 0 THEN 'out'
            ELSE 'not_seen' END AS race_status,
       first(stage_id ORDER BY scanned_at DESC, stage_id) AS last_stage_id, max(scanned_at) AS last_seen_at,
       count(DISTINCT stage_id) AS stages_seen
FROM runners LEFT JOIN sightings USING (runner_id) GROUP BY 1, 2"""

PARTICIPATION_CUBE_SQL = f"""WITH {_SIGHTINGS},
described AS (
    SELECT route_name AS route, gender, {AGE_GROUP} AS age_group,
           EXISTS (FROM sightings s WHERE s.runner_id = r.runner_id) AS was_seen,
           EXISTS (FROM sightings s WHERE s.runner_id = r.runner_id AND stage_type = 'finish') AS has_finished
    FROM runners r LEFT JOIN routes USING (route_id))
SELECT grouping(route, gender, age_group)::INT AS rolled_up, route, gender, age_group, count(*) AS registered,
       count(*) FILTER (was_seen) AS seen, count(*) FILTER (has_finished) AS finished
FROM described GROUP BY CUBE (route, gender, age_group) HAVING count(*) > 0"""

LEG_SPLITS_SQL = f"""WITH {PASSAGES}
SELECT runner_id, from_stage_id, to_stage_id, leg_ms,
       CASE WHEN isfinite(from_km) AND isfinite(to_km) AND to_km > from_km
            THEN leg_ms / 60000 / (to_km - from_km) END AS pace_min_per_km
FROM legs"""

STAGE_POSITIONS_SQL = f"""WITH {PASSAGES}
SELECT runner_id, stage_id, elapsed_ms, standing,
       lag(standing) OVER (PARTITION BY runner_id ORDER BY pos) - standing AS places_gained
FROM (SELECT *, rank() OVER (PARTITION BY stage_id ORDER BY elapsed_ms) AS standing FROM net_times)"""

LEG_OVERTAKES_SQL = f"""WITH {PASSAGES}
SELECT a.runner_id, from_stage_id, a.to_stage_id,
       count(*) FILTER (a.entered_at > b.entered_at AND a.left_at < b.left_at) AS overtook,
       count(*) FILTER (a.entered_at < b.entered_at AND a.left_at > b.left_at) AS overtaken_by
FROM legs a JOIN legs b USING (from_stage_id) GROUP BY ALL"""

_TAG_COLUMNS = ", ".join(
    f"strftime(min(scanned_at) FILTER (tag = 'CP{n}') + INTERVAL 7 HOUR, '%H:%M:%S') AS cp{n}"
    for n in range(1, 7)
)

SPLIT_MATRIX_SQL = f"""WITH {SILVER_INPUTS}
SELECT runner_id, bib_number, route, {_TAG_COLUMNS}
FROM {silver_sql()} s
LEFT JOIN tag_places t ON t.place_key = s.place_key AND upper(sheet) || 'M' = route AND corrected_route = route
WHERE route IN ('10KM', '25KM') GROUP BY 1, 2, 3"""

ESTIMATED_PASSAGES_SQL = f"""WITH {PASSAGES},
holes AS (
    SELECT runner_id, c.stage_id, c.distance_km, max(p.pos) FILTER (p.pos < c.pos) AS before_pos,
           min(p.pos) FILTER (p.pos > c.pos) AS after_pos
    FROM passages p JOIN course c USING (route_id) GROUP BY ALL HAVING bool_and(p.pos <> c.pos))
SELECT h.runner_id, h.stage_id, b.stage_id AS before_stage_id, a.stage_id AS after_stage_id, b.passed_at AS before_at,
       (epoch_ms(a.passed_at) - epoch_ms(b.passed_at))
           * ((h.distance_km - b.distance_km) / (a.distance_km - b.distance_km))
           AS estimated_ms_after
FROM holes h JOIN passages b ON b.runner_id = h.runner_id AND b.pos = before_pos
JOIN passages a ON a.runner_id = h.runner_id AND a.pos = after_pos
WHERE a.passed_at > b.passed_at AND isfinite(b.distance_km) AND isfinite(a.distance_km)
  AND b.distance_km < h.distance_km AND h.distance_km < a.distance_km"""

COURSE_FUNNEL_SQL = f"""WITH {PASSAGES},
furthest AS (SELECT runner_id, route_id, max(pos) AS pos FROM passages GROUP BY ALL)
SELECT *, passed / nullif(reached, 0) AS read_rate FROM (
    SELECT stage_id, route_id, sequence_order,
           (SELECT count(*) FROM runners r WHERE r.route_id = c.route_id) AS registered,
           (SELECT count(*) FROM passages p WHERE p.stage_id = c.stage_id) AS passed,
           (SELECT count(*) FROM furthest f WHERE f.route_id = c.route_id AND f.pos >= c.pos) AS reached,
           (SELECT count(*) FROM furthest f WHERE f.route_id = c.route_id AND f.pos = c.pos) AS stopped_here
    FROM course c)"""

PLACE_THROUGHPUT_SQL = f"""WITH {SCANS}, {CHECKPOINTS},
arrived AS (
    SELECT runner_id, place_key, time_bucket(INTERVAL 15 MINUTE, min(scanned_at)) AS slot_start
    FROM scans JOIN runners USING (runner_id) JOIN points USING (checkpoint_id)
    WHERE scanned_at >= TIMESTAMP '2025-12-05 17:00' AND scanned_at < TIMESTAMP '2025-12-06 17:00' GROUP BY 1, 2),
slots AS (
    SELECT DISTINCT place_key,
           unnest(range(TIMESTAMP '2025-12-05 17:00', TIMESTAMP '2025-12-06 17:00', INTERVAL 15 MINUTE)) AS slot_start
    FROM points WHERE place_key IS NOT NULL)
SELECT place_key, slot_start, count(runner_id) AS arrivals,
       (sum(count(runner_id)) OVER (PARTITION BY place_key ORDER BY slot_start))::BIGINT AS arrivals_so_far
FROM slots LEFT JOIN arrived USING (place_key, slot_start) GROUP BY 1, 2"""

LEG_OCCUPANCY_SQL = f"""WITH {PASSAGES},
steps AS (
    SELECT from_stage_id, to_stage_id, unnest([entered_at, left_at]) AS moment, unnest([1, -1]) AS step FROM legs),
levels AS (SELECT *, sum(step) OVER (PARTITION BY from_stage_id ORDER BY moment) AS on_leg FROM steps)
SELECT from_stage_id, to_stage_id, count(*) FILTER (step = 1) AS runner_count, max(on_leg)::BIGINT AS peak_runners,
       first(moment ORDER BY on_leg DESC, moment) AS peak_at
FROM levels GROUP BY ALL"""

_COMPANIONS = f"""{_SIGHTINGS},
first_reads AS (
    SELECT runner_id, stage_id, device_id, epoch_ms(scanned_at) AS ms FROM sightings SEMI JOIN runners USING (runner_id)
    QUALIFY row_number() OVER (PARTITION BY runner_id, stage_id ORDER BY scanned_at, checkin_id) = 1),
companions AS MATERIALIZED (
    SELECT a.runner_id AS runner_a, b.runner_id AS runner_b, count(*) AS stages_together,
           max(abs(a.ms - b.ms)) AS max_gap_ms
    FROM first_reads a JOIN first_reads b USING (stage_id, device_id)
    WHERE a.runner_id < b.runner_id AND abs(a.ms - b.ms) <= 5000 GROUP BY ALL HAVING count(*) >= 3)"""

COMPANION_PAIRS_SQL = f"""WITH {_COMPANIONS}
SELECT runner_a, runner_b, stages_together, count(*) AS stages_shared, max_gap_ms
FROM companions JOIN first_reads a ON a.runner_id = runner_a
JOIN first_reads b ON b.runner_id = runner_b AND b.stage_id = a.stage_id GROUP BY ALL"""

RUNNING_GROUPS_SQL = f"""WITH RECURSIVE {_COMPANIONS},
links AS (SELECT unnest([runner_a, runner_b]) AS a, unnest([runner_b, runner_a]) AS b FROM companions),
reach(runner_id, other) AS (SELECT a, a FROM links UNION SELECT runner_id, b FROM reach JOIN links ON a = other)
SELECT runner_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

EXACT_PLACE_VISITORS_SQL = f"""WITH {SCANS}, {CHECKPOINTS}
SELECT place_key, date_trunc('hour', scanned_at) AS hour_start, count(*) AS scan_rows,
       count(DISTINCT runner_id) AS runners
FROM scans JOIN points USING (checkpoint_id)
WHERE scanned_at IS NOT NULL AND runner_id IS NOT NULL AND place_key IS NOT NULL
GROUP BY CUBE (place_key, hour_start) HAVING count(*) > 0"""

SORTED_LEG_TIMES_SQL = f"""WITH {PASSAGES}
SELECT from_stage_id, to_stage_id, count(*) AS runner_count, list(leg_ms ORDER BY leg_ms) AS times
FROM legs GROUP BY ALL"""
