"""SQL equivalents of the jobs in :mod:`trailflow.queries.audits` that produce exact results."""

from trailflow.queries.common_sql import (
    CANDIDATES,
    CHECKPOINTS,
    NAMED_CHECKPOINTS,
    PASSAGES,
    ROSTER,
    SCANS,
    SHEET_TIMES,
    SILVER_INPUTS,
    kept,
    sessions,
)

_CORRECTIONS = f"""{SILVER_INPUTS}, corrections AS (
    SELECT * FROM {kept()} JOIN (SELECT runner_id, route FROM roster) USING (runner_id)
    JOIN named_points USING (checkpoint_id) WHERE priority > 0 OR checkpoint_route <> route)"""

CORRECTION_REPORT_SQL = f"""WITH {_CORRECTIONS}
SELECT runner_id, checkpoint_id, bib_number,
       if(priority > 0, 'Excel Import', 'CORRECTED:registered=' || route || ',scanned=' || checkpoint_route
          || ',checkpoint=' || checkpoint_name) AS correction_note,
       checkpoint_route AS corrected_route
FROM corrections"""

CORRECTION_SUMMARY_SQL = f"""WITH {_CORRECTIONS}
SELECT checkpoint_route AS corrected_route, if(priority > 0, time_source, 'wrong_route') AS reason,
       count(*) AS correction_count, count(DISTINCT runner_id) AS runner_count
FROM corrections GROUP BY ALL"""

SCAN_STATUS_MATRIX_SQL = f"""WITH {ROSTER}, {CHECKPOINTS}, {NAMED_CHECKPOINTS},
matrix AS (
    SELECT route AS registered_route, checkpoint_route AS scanned_route,
           CASE WHEN p.checkpoint_id IS NULL THEN 'CheckpointNotFound'
                WHEN checkpoint_route <> route THEN 'WrongRouteAutoCorrect' ELSE 'CorrectRoute' END AS scan_status,
           count(DISTINCT checkin_id) AS scan_count, count(DISTINCT runner_id) AS runner_count
    FROM checkins c JOIN roster USING (runner_id) LEFT JOIN named_points p ON p.checkpoint_id = c.checkpoint_id
    GROUP BY ALL)
SELECT *, scan_count / sum(scan_count) OVER (PARTITION BY registered_route) AS scan_share FROM matrix"""

MERGE_AUDIT_SQL = f"""WITH {CANDIDATES}
SELECT k.runner_id, k.checkpoint_id, k.time_source, k.scanned_at,
       count(*) FILTER (c.priority = 0) AS scanner_candidates, count(*) FILTER (c.priority > 0) AS sheet_candidates,
       min(c.scanned_at) FILTER (c.priority = 0 AND k.priority > 0) AS displaced_at
FROM {kept()} k JOIN candidates c ON c.runner_id = k.runner_id AND c.checkpoint_id IS NOT DISTINCT FROM k.checkpoint_id
GROUP BY ALL"""

SOURCE_RECONCILIATION_SQL = f"""WITH {CANDIDATES},
sources(time_source, rows_in) AS (
    SELECT 'scanner', count(*) FROM checkins UNION ALL SELECT 'sheet_10k', count(*) FROM excel_10k
    UNION ALL SELECT 'sheet_25k', count(*) FROM excel_25k),
offered AS (
    SELECT time_source, count(*) AS n, if(time_source = 'scanner', count(*), count(DISTINCT row_id)) AS used
    FROM candidates GROUP BY 1),
won AS (SELECT time_source, count(*) AS winners, count(bib_number) AS with_bib FROM {kept()} GROUP BY 1)
SELECT time_source, rows_in, rows_in - coalesce(used, 0) AS rows_dropped, coalesce(n, 0) AS candidates,
       coalesce(n, 0) - coalesce(winners, 0) AS superseded, coalesce(winners - with_bib, 0) AS lost_null_bib,
       coalesce(with_bib, 0) AS rows_out
FROM sources LEFT JOIN offered USING (time_source) LEFT JOIN won USING (time_source)"""

SHEET_REJECTS_SQL = f"""WITH {CANDIDATES}
SELECT sheet, bib, time_text, tag,
       CASE WHEN scanned_at IS NULL THEN 'bad_minutes'
            WHEN NOT EXISTS (FROM runners WHERE bib_number = bib) THEN 'unknown_bib'
            WHEN place_key IS NULL THEN 'unknown_tag' ELSE 'no_checkpoint' END AS reason
FROM sheet_times LEFT JOIN tag_places USING (sheet, tag) ANTI JOIN candidates USING (row_id)"""

SHEET_REPAIRS_SQL = rf"""WITH {SHEET_TIMES},
tidied AS (
    SELECT *, regexp_replace(trim(bib, ' '), '\.0$', '') AS tidy_bib, upper(replace(tag, ' ', '')) AS tidy_tag,
           regexp_replace(translate(trim(time_text, ' '), '๐๑๒๓๔๕๖๗๘๙', '0123456789'),
                          '^(\d\d?)[:,]?(\d\d)$', '\1.\2') AS tidy_time,
           TRY_CAST(split_part(tidy_time, '.', 1) AS BIGINT) AS h,
           TRY_CAST(rpad(split_part(tidy_time, '.', 2), 2, '0') AS BIGINT) AS m
    FROM sheet_times),
repaired AS (
    SELECT sheet, bib, tag, time_text,
           if(EXISTS (FROM runners WHERE bib_number = tidy_bib) AND NOT EXISTS (FROM runners WHERE bib_number = bib),
              tidy_bib, bib) AS repaired_bib,
           if(EXISTS (FROM tag_places p WHERE p.sheet = t.sheet AND p.tag = tidy_tag)
              AND NOT EXISTS (FROM tag_places p WHERE p.sheet = t.sheet AND p.tag = t.tag),
              tidy_tag, tag) AS repaired_tag,
           if(regexp_full_match(tidy_time, '\d\d?(\.\d?\d?)?') AND h < 24 AND m < 60
              AND (h <> clock_hours OR m IS DISTINCT FROM clock_minutes), tidy_time, time_text) AS repaired_time_text
    FROM tidied t)
SELECT *, count(*) AS row_count FROM repaired
WHERE bib <> repaired_bib OR tag <> repaired_tag OR time_text <> repaired_time_text GROUP BY ALL"""

SHEET_CONFLICTS_SQL = f"""WITH {CANDIDATES},
in_silver AS (
    SELECT DISTINCT bib_number AS bib, place_key, scanned_at AS kept_at, time_source
    FROM {kept()} JOIN points USING (checkpoint_id) WHERE priority > 0),
conflicts AS (
    SELECT bib, place_key, count(*) AS row_count, count(DISTINCT scanned_at) AS time_count,
           min(scanned_at) AS earliest_at, max(scanned_at) AS latest_at
    FROM sheet_times JOIN tag_places USING (sheet, tag) WHERE bib IS NOT NULL AND scanned_at IS NOT NULL
    GROUP BY ALL HAVING time_count > 1)
SELECT * FROM conflicts LEFT JOIN in_silver USING (bib, place_key)"""

BIB_SUGGESTIONS_SQL = f"""WITH {CANDIDATES},
unknown AS (
    SELECT DISTINCT sheet, bib, tag, time_text, scanned_at AS written_at, place_key
    FROM sheet_times JOIN tag_places USING (sheet, tag) ANTI JOIN runners ON bib_number = bib WHERE bib IS NOT NULL),
nearby AS (
    SELECT sheet, bib, tag, time_text, runner_id, bib_number,
           min(abs(epoch_ms(scanned_at) - epoch_ms(written_at))) AS gap_ms
    FROM unknown JOIN points USING (place_key) JOIN scans USING (checkpoint_id) JOIN runners USING (runner_id)
    WHERE abs(epoch_ms(scanned_at) - epoch_ms(written_at)) <= 120000 GROUP BY ALL),
fits AS (
    SELECT * FROM nearby WHERE list_bool_or([
        bib[:i - 1] = bib_number[:i - 1]
        AND (bib[i + 1:] = bib_number[i + 1:] OR bib[i:] = bib_number[i + 1:] OR bib[i + 1:] = bib_number[i:])
        FOR i IN range(1, length(bib) + 2)]))
SELECT sheet, bib, tag, time_text, first(runner_id ORDER BY gap_ms, runner_id) AS runner_id,
       first(bib_number ORDER BY gap_ms, runner_id) AS suggested_bib, min(gap_ms) AS gap_ms, count(*) AS fit_count
FROM fits GROUP BY ALL"""

_SCAN_SHEET_COMPARISON = f"""{CANDIDATES}, compared AS (
    SELECT checkpoint_id, device_id, epoch_ms(k.scanned_at) - epoch_ms(s.scanned_at) AS gap_ms
    FROM {kept()} k JOIN scans s USING (runner_id, checkpoint_id) WHERE priority > 0 AND s.scanned_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY runner_id, checkpoint_id ORDER BY s.scanned_at, checkin_id) = 1)"""

SHEET_SCANNER_GAPS_SQL = f"""WITH {_SCAN_SHEET_COMPARISON}
SELECT checkpoint_id, count(*) AS pair_count, median(gap_ms) AS median_gap_ms, max(abs(gap_ms)) AS max_abs_gap_ms,
       count(*) FILTER (abs(gap_ms) > 300000) AS disputed_count
FROM compared GROUP BY 1"""

DEVICE_CLOCK_OFFSETS_SQL = f"""WITH {_SCAN_SHEET_COMPARISON}
SELECT device_id, count(*) AS observation_count, median(-gap_ms) AS offset_ms, abs(offset_ms) > 90000 AS needs_reset
FROM compared WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5"""

CLOCK_ADJUSTED_SCANS_SQL = f"""WITH {SCANS},
timed AS (SELECT DISTINCT * FROM scans WHERE scanned_at IS NOT NULL AND device_id IS NOT NULL),
leads AS (
    SELECT device_id, offset_ms AS lead_ms, 'sheets' AS evidence FROM ({DEVICE_CLOCK_OFFSETS_SQL})
    UNION ALL SELECT device_id, median(epoch_ms(scanned_at) - epoch_ms(created_at)), 'server' FROM timed GROUP BY 1),
usual AS (SELECT evidence, coalesce(median(lead_ms) FILTER (abs(lead_ms) <= 90000), 0) AS ms FROM leads GROUP BY 1),
errors AS (
    SELECT device_id, lead_ms - ms AS offset_ms, evidence FROM leads JOIN usual USING (evidence)
    WHERE lead_ms > 90000 OR lead_ms < if(evidence = 'sheets', -90000, -7 * 86400000)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY evidence = 'sheets' DESC) = 1)
SELECT checkin_id, runner_id, checkpoint_id, device_id, scanned_at, offset_ms,
       scanned_at - to_microseconds(CAST(offset_ms * 1000 AS BIGINT)) AS adjusted_at, evidence
FROM timed JOIN errors USING (device_id)"""

DEVICE_UPLOAD_LAG_SQL = f"""WITH {SCANS},
lags AS (
    SELECT DISTINCT checkin_id, device_id, epoch_us(created_at) - epoch_us(scanned_at) AS lag_us
    FROM scans WHERE device_id IS NOT NULL)
SELECT device_id, count(*) AS scan_count, count(*) - count(lag_us) AS invalid_count,
       median(lag_us) / 1000 AS median_lag_ms, max(lag_us) / 1000 AS max_lag_ms,
       count(*) FILTER (lag_us > 600000000) AS late_count, count(*) FILTER (lag_us < 0) AS future_count
FROM lags GROUP BY 1"""

SCAN_BURSTS_SQL = f"""WITH {SCANS},
taken AS (
    SELECT DISTINCT * FROM scans WHERE scanned_at IS NOT NULL AND runner_id IS NOT NULL AND checkpoint_id IS NOT NULL)
{sessions("taken", "runner_id, checkpoint_id", "gap > 30000")}"""

DANGLING_VALUES_SQL = """SELECT reference_name, missing_value, count(*) AS row_count FROM (
    SELECT 'checkins.runner_id' AS reference_name, runner_id AS missing_value
    FROM checkins ANTI JOIN runners USING (runner_id)
    UNION ALL SELECT 'checkins.checkpoint_id', checkpoint_id FROM checkins ANTI JOIN stages ON stage_id = checkpoint_id
    UNION ALL SELECT 'runners.route_id', route_id FROM runners ANTI JOIN routes USING (route_id)
    UNION ALL SELECT 'stages.route_id', route_id FROM stages ANTI JOIN routes USING (route_id))
GROUP BY ALL"""

BIB_CONFLICTS_SQL = """SELECT bib_number, list(runner_id ORDER BY runner_id) AS runner_ids,
       count(DISTINCT route_id) AS route_count, count(scanned) AS scanned_runners
FROM runners LEFT JOIN (SELECT DISTINCT runner_id, true AS scanned FROM checkins) USING (runner_id)
WHERE bib_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

REGISTRATION_CLUSTERS_SQL = """WITH RECURSIVE
marks AS (
    SELECT runner_id, 'bib ' || bib_number AS mark FROM runners WHERE bib_number <> ''
    UNION ALL SELECT runner_id, 'email ' || lower(trim(email, ' ')) FROM runners WHERE trim(email, ' ') <> ''),
links AS (SELECT x.runner_id AS a, y.runner_id AS b FROM marks x JOIN marks y USING (mark)),
reach(runner_id, other) AS (
    SELECT runner_id, runner_id FROM runners UNION SELECT runner_id, b FROM reach JOIN links ON a = other)
SELECT runner_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1"""

_REGISTERED_ROUTE_TIMES = f"""{CANDIDATES},
own AS (
    SELECT runner_id, bib_number, checkpoint_id, sequence_order
    FROM runners JOIN points USING (route_id) WHERE sequence_order IS NOT NULL),
timed AS (SELECT * FROM own JOIN {kept()} USING (runner_id, bib_number, checkpoint_id) WHERE scanned_at IS NOT NULL)"""

MISSED_CHECKPOINTS_SQL = f"""WITH {_REGISTERED_ROUTE_TIMES}
SELECT runner_id, m.checkpoint_id, m.bib_number, m.sequence_order,
       first(t.checkpoint_id ORDER BY t.sequence_order, t.checkpoint_id) AS next_checkpoint_id
FROM (FROM own ANTI JOIN timed USING (runner_id, checkpoint_id)) m JOIN timed t USING (runner_id)
WHERE t.sequence_order > m.sequence_order GROUP BY ALL"""

BACKWARD_TIMES_SQL = f"""WITH {_REGISTERED_ROUTE_TIMES}
SELECT *, epoch_ms(previous_at) - epoch_ms(scanned_at) AS backward_ms FROM (
    SELECT runner_id, checkpoint_id, scanned_at, lag(checkpoint_id) OVER w AS previous_checkpoint_id,
           lag(scanned_at) OVER w AS previous_at
    FROM timed WINDOW w AS (PARTITION BY runner_id ORDER BY sequence_order, checkpoint_id))
WHERE scanned_at < previous_at"""

ROUTE_SWITCHERS_SQL = f"""WITH {SCANS},
tally AS (
    SELECT runner_id, route_id, count(DISTINCT stage_id) AS n FROM scans JOIN stages ON stage_id = checkpoint_id
    WHERE scanned_at IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL)
SELECT r.runner_id, r.route_id AS registered_route_id, ran.route_id AS ran_route_id, ran.n AS stages_on_ran,
       coalesce(own.n, 0) AS stages_on_registered
FROM runners r JOIN tally ran USING (runner_id)
LEFT JOIN tally own ON own.runner_id = r.runner_id AND own.route_id = r.route_id
WHERE ran.n >= 2 AND ran.route_id IS DISTINCT FROM r.route_id
  AND NOT EXISTS (FROM tally o WHERE o.runner_id = r.runner_id AND o.route_id <> ran.route_id AND o.n >= ran.n)"""

IMPLAUSIBLE_LEGS_SQL = f"""WITH {PASSAGES}
SELECT runner_id, from_stage_id, to_stage_id, leg_ms, median_ms, leg_ms / median_ms AS time_ratio
FROM legs JOIN (SELECT from_stage_id, median(leg_ms) AS median_ms FROM legs GROUP BY 1) USING (from_stage_id)
WHERE leg_ms < median_ms / 2"""

CUTOFF_BREACHES_SQL = f"""WITH {PASSAGES},
late AS (
    SELECT p.*, TRY_CAST(round(distance_km * 900) AS BIGINT) AS limit_seconds,
           elapsed_ms - 1000 * limit_seconds AS over_ms
    FROM passages p JOIN net_times USING (runner_id, stage_id) WHERE distance_km > 0 AND over_ms > 0)
SELECT runner_id, stage_id, bib_number, passed_at, limit_seconds, over_ms,
       pos = min(pos) OVER (PARTITION BY runner_id) AS first_breach,
       EXISTS (FROM passages q WHERE q.runner_id = late.runner_id AND q.pos > late.pos AND q.passed_at > late.passed_at)
           AS went_on
FROM late"""
