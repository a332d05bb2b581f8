"""SQL equivalents of the jobs in :mod:`trailflow.queries.layers`."""

from trailflow.queries.common_sql import (
    CHECKPOINTS,
    NAMED_CHECKPOINTS,
    ROSTER,
    SCANS,
    SHEET_TIMES,
    SILVER_INPUTS,
    kept,
    format_local_time_sql,
    silver_sql,
    silver_slices_sql,
    timelines,
)

CHECKPOINT_MAP_SQL = (
    f"WITH {CHECKPOINTS}, {NAMED_CHECKPOINTS} SELECT * FROM named_points"
)

RUNNER_ROSTER_SQL = f"WITH {ROSTER} SELECT * FROM roster"

CORRECTED_SCANS_SQL = f"""WITH {SCANS}, {ROSTER}, {CHECKPOINTS}, {NAMED_CHECKPOINTS}
SELECT checkin_id, runner_id, bib_number, s.checkpoint_id, scanned_at,
       CASE WHEN p.checkpoint_id IS NULL THEN 'CheckpointNotFound'
            WHEN checkpoint_route <> route THEN 'WrongRouteAutoCorrect' ELSE 'CorrectRoute' END AS scan_status,
       scan_status = 'WrongRouteAutoCorrect' AS was_corrected, coalesce(checkpoint_route, route) AS corrected_route,
       CASE WHEN was_corrected THEN 'CORRECTED:registered=' || route || ',scanned=' || checkpoint_route
            || ',checkpoint=' || checkpoint_name END AS correction_note
FROM scans s JOIN roster USING (runner_id) LEFT JOIN named_points p ON p.checkpoint_id = s.checkpoint_id"""

SHEET_CLOCK_TIMES_SQL = f"""WITH {SHEET_TIMES}
SELECT sheet, bib, tag, time_text, clock_hours, clock_minutes, scanned_at FROM sheet_times"""

SHEET_SCANS_SQL = f"""WITH {SILVER_INPUTS}
SELECT runner_id, bib_number, checkpoint_id, sequence_order, place_key, scanned_at,
       checkpoint_route AS corrected_route, priority
FROM candidates JOIN named_points USING (checkpoint_id) WHERE priority > 0"""

SILVER_ALL_ROUTES_SQL = f"WITH {SILVER_INPUTS} SELECT * FROM {silver_sql()}"

SILVER_BY_ROUTE_SQL = f"WITH {SILVER_INPUTS} SELECT * FROM {silver_slices_sql()}"

SILVER_STRICT_SQL = rf"""WITH {SILVER_INPUTS},
readings AS (
    SELECT *, string_split(trim(time_text, ' '), '.') AS pieces, TRY_CAST(pieces[1] AS BIGINT) AS h,
           TRY_CAST(rpad(coalesce(pieces[2], ''), 2, '0') AS BIGINT) AS m
    FROM sheet_rows WHERE regexp_full_match(trim(time_text, ' '), '\d\d?(\.\d?\d?)?')),
strict_candidates AS (
    SELECT runner_id, checkpoint_id, scanned_at, priority, time_source FROM candidates WHERE priority = 0
    UNION ALL
    SELECT runner_id, checkpoint_id, TIMESTAMP '2025-12-05 17:00' + to_minutes(h * 60 + m), priority, time_source
    FROM readings JOIN tag_places USING (sheet, tag) JOIN named_points USING (place_key)
    JOIN runners ON bib_number = bib
    WHERE h < 24 AND m < 60 AND checkpoint_route = upper(sheet) || 'M')
SELECT runner_id, bib_number, checkpoint_id, sequence_order, place_key, scanned_at,
       coalesce(checkpoint_route, route) AS corrected_route, route, time_source
FROM roster LEFT JOIN {kept(candidates="strict_candidates")} USING (runner_id)
LEFT JOIN named_points USING (checkpoint_id)"""

SILVER_BY_BATCH_SQL = f"""WITH {SILVER_INPUTS},
states AS (
    SELECT *, 1 AS batch FROM {silver_sql("priority > 0 OR created_at < TIMESTAMP '2025-12-06 01:00'")}
    UNION ALL SELECT *, 2 FROM {silver_sql("priority > 0 OR created_at < TIMESTAMP '2025-12-06 04:00'")}
    UNION ALL SELECT *, 3 FROM {silver_sql("priority > 0 OR created_at < TIMESTAMP '2025-12-06 17:00'")}
    UNION ALL SELECT *, 4 FROM {silver_sql()})
SELECT * EXCLUDE (batch), min(batch) AS batch_no FROM states GROUP BY ALL HAVING max(batch) = 4"""

REFRESHED_SILVER_SQL = f"""WITH {SILVER_INPUTS}
SELECT * FROM {silver_sql("time_source = 'scanner'")} WHERE corrected_route IS DISTINCT FROM '25KM'
UNION ALL SELECT * FROM {silver_sql("time_source <> 'sheet_10k'")} WHERE corrected_route = '25KM'"""

SORTED_SILVER_SQL = f"""WITH {SILVER_INPUTS}
SELECT row_number() OVER (
           ORDER BY bib_number NULLS FIRST, sequence_order NULLS FIRST, runner_id, checkpoint_id NULLS FIRST
       ) AS row_no, *
FROM {silver_sql()}"""

GOLD_TIMELINES_SQL = (
    f"WITH {SILVER_INPUTS} SELECT * FROM {timelines(silver_slices_sql())}"
)

ALL_ROUTE_TIMELINES_SQL = (
    f"WITH {SILVER_INPUTS} SELECT * FROM {timelines(silver_sql())}"
)

RUNNER_TIMELINES_SQL = f"""WITH {SILVER_INPUTS}
SELECT runner_id, bib_number AS bib, route,
       coalesce(list(struct_pack(checkpointId := checkpoint_id, route := corrected_route,
                                 checkpointAt := {format_local_time_sql("scanned_at")})
                     ORDER BY sequence_order NULLS FIRST, scanned_at, checkpoint_id NULLS FIRST)
                FILTER (scanned_at IS NOT NULL), []) AS checkpoints
FROM {silver_sql()} GROUP BY 1, 2, 3"""

TIMELINE_CHANGES_SQL = f"""WITH {SILVER_INPUTS},
provisional AS (
    SELECT route, bib, unnest(checkpoints, recursive := true)
    FROM {timelines(silver_slices_sql("priority = 0 AND created_at < TIMESTAMP '2025-12-06 05:00'"))}),
complete AS (SELECT route, bib, unnest(checkpoints, recursive := true) FROM {timelines(silver_slices_sql())}),
differences AS (
    SELECT *, true AS added FROM (FROM complete EXCEPT ALL FROM provisional)
    UNION ALL SELECT *, false FROM (FROM provisional EXCEPT ALL FROM complete))
SELECT route, bib, if(published, 'changed', 'new') AS change_kind,
       count(*) FILTER (added) AS entries_added, count(*) FILTER (NOT added) AS entries_removed
FROM differences LEFT JOIN (SELECT DISTINCT route, bib, true AS published FROM provisional) USING (route, bib)
GROUP BY ALL"""
