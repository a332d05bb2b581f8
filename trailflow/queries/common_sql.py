"""Shared CTEs and SQL helpers. Each statement lists the CTEs it needs in its ``WITH`` clause."""


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a scanner timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
    )


def format_local_time_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp as the local ISO 8601 string (UTC+7) used in timelines."""
    return f"strftime({timestamp} + INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S+07:00')"


def _parse_integer_sql(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^[\s\v]*([+-]?[0-9]{{1,6}})[\s\v]*$', 1) AS BIGINT)"


AGE_GROUP = """CASE WHEN age <= 0 OR age >= 120 THEN NULL WHEN age < 30 THEN 'young' WHEN age < 50 THEN 'middle'
    WHEN age >= 50 THEN 'senior' END"""

SCANS = f"scans AS (SELECT * REPLACE ({parse_timestamp_sql('scanned_at')} AS scanned_at) FROM checkins)"

ROSTER = """roster AS (
    SELECT runner_id, bib_number, route_name AS route FROM runners LEFT JOIN routes USING (route_id))"""

CHECKPOINTS = """points AS (
    SELECT stage_id AS checkpoint_id, route_id, sequence_order, stage_name AS checkpoint_name,
           trim(string_split(stage_name, ':')[-1], ' ') AS place_key
    FROM stages WHERE stage_type = 'checkpoint')"""

NAMED_CHECKPOINTS = """named_points AS (
    SELECT checkpoint_id, route_name AS checkpoint_route, sequence_order, checkpoint_name, place_key
    FROM points LEFT JOIN routes USING (route_id))"""

SHEET_TIMES = f"""sheet_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, 'sheet_' || sheet AS time_source, *
    FROM (SELECT '10k' AS sheet, 1 AS priority, * FROM excel_10k UNION ALL SELECT '25k', 2, * FROM excel_25k)),
sheet_times AS (
    SELECT *, coalesce({_parse_integer_sql("string_split(time_text, '.')[1]")}, 0) AS clock_hours,
           {_parse_integer_sql("rpad(coalesce(string_split(time_text, '.')[2], '00'), 2, '0')")} AS clock_minutes,
           TIMESTAMP '2025-12-05 17:00' + to_minutes(clock_hours * 60 + clock_minutes) AS scanned_at
    FROM sheet_rows)"""

CANDIDATES = f"""{SCANS}, {CHECKPOINTS}, {SHEET_TIMES},
candidates AS (
    SELECT runner_id, bib_number, checkpoint_id, scanned_at, 0 AS priority, 'scanner' AS time_source,
           created_at, NULL AS row_id
    FROM scans JOIN runners USING (runner_id)
    UNION ALL
    SELECT runner_id, bib_number, checkpoint_id, scanned_at, priority, time_source, NULL, row_id
    FROM sheet_times JOIN tag_places USING (sheet, tag) JOIN points USING (place_key) JOIN runners ON bib_number = bib
    WHERE scanned_at IS NOT NULL)"""


def kept(condition: str = "true", candidates: str = "candidates") -> str:
    """Return SQL that deduplicates matching candidates per runner and checkpoint by priority, then earliest time."""
    return f"""(SELECT * FROM {candidates} WHERE {condition} QUALIFY row_number() OVER (
        PARTITION BY runner_id, checkpoint_id ORDER BY priority DESC, scanned_at NULLS LAST) = 1)"""


SILVER_INPUTS = f"{CANDIDATES}, {ROSTER}, {NAMED_CHECKPOINTS}"


def silver_sql(condition: str = "true") -> str:
    """Return SQL that builds silver check-ins from the candidates matching ``condition``."""
    return f"""(SELECT runner_id, bib_number, checkpoint_id, sequence_order, place_key, scanned_at,
               coalesce(checkpoint_route, route) AS corrected_route, route
        FROM roster LEFT JOIN {kept(condition)} USING (runner_id, bib_number)
        LEFT JOIN named_points USING (checkpoint_id))"""


def silver_slices_sql(condition: str = "true") -> str:
    """Return SQL that unions both routes' silver check-ins, each built without the other route's sheet."""
    return f"""(SELECT * FROM {silver_sql(f"time_source <> 'sheet_25k' AND {condition}")} WHERE corrected_route = '10KM'
        UNION ALL
        SELECT * FROM {silver_sql(f"time_source <> 'sheet_10k' AND {condition}")} WHERE corrected_route = '25KM')"""


def timelines(checkins: str) -> str:
    """Return SQL that aggregates silver check-ins into one timeline per route and bib."""
    return f"""(SELECT corrected_route AS route, bib_number AS bib,
               list(struct_pack(checkpointId := checkpoint_id, checkpointAt := {format_local_time_sql("scanned_at")})
                    ORDER BY sequence_order NULLS FIRST, scanned_at, checkpoint_id NULLS FIRST) AS checkpoints
        FROM {checkins} WHERE scanned_at IS NOT NULL GROUP BY 1, 2)"""


PASSAGES = f"""{SCANS},
course AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY sequence_order, stage_id) AS pos,
           count(*) OVER (PARTITION BY route_id) AS last_pos
    FROM stages WHERE route_id IS NOT NULL AND sequence_order IS NOT NULL),
passages AS (
    SELECT runner_id, bib_number, course.route_id, stage_id, pos, last_pos, distance_km, min(scanned_at) AS passed_at
    FROM scans JOIN runners USING (runner_id)
    JOIN course ON stage_id = checkpoint_id AND course.route_id = runners.route_id
    WHERE scanned_at IS NOT NULL GROUP BY ALL),
legs AS (
    SELECT runner_id, a.route_id, a.pos, a.stage_id AS from_stage_id, b.stage_id AS to_stage_id,
           a.passed_at AS entered_at, b.passed_at AS left_at, epoch_ms(b.passed_at) - epoch_ms(a.passed_at) AS leg_ms,
           a.distance_km AS from_km, b.distance_km AS to_km
    FROM passages a JOIN passages b USING (runner_id) WHERE b.pos = a.pos + 1 AND b.passed_at > a.passed_at),
net_times AS (
    SELECT runner_id, p.bib_number, p.stage_id, p.pos, epoch_ms(p.passed_at) - epoch_ms(s.passed_at) AS elapsed_ms
    FROM passages p JOIN passages s USING (runner_id) WHERE s.pos = 1 AND p.passed_at > s.passed_at)"""

JSON_RECORDS = """documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE json_type(body)
                  WHEN 'OBJECT' THEN [body::JSON] WHEN 'ARRAY' THEN json_extract(body, '$[*]') END END AS items,
           coalesce(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, false)
               AS readable
    FROM json_exports),
records AS (
    SELECT file_path, target_table, uploaded_at, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
    FROM documents WHERE readable)"""


def latest_records_sql(table: str) -> str:
    """Return SQL that selects the latest JSON record per id for the given table."""
    return f"""(SELECT * FROM records WHERE target_table = '{table}' AND (item ->> 'id') IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY item ->> 'id' ORDER BY uploaded_at DESC, file_path DESC, record_no DESC) = 1)"""


def sessions(scans: str, keys: str, gap_condition: str) -> str:
    """Return SQL that sessionizes scans, starting a new session when ``gap`` (in ms) satisfies ``gap_condition``."""
    window = f"PARTITION BY {keys} ORDER BY scanned_at, checkin_id"
    return f"""SELECT {keys}, min(scanned_at) AS first_at, max(scanned_at) AS last_at, count(*) AS scan_count
        FROM (SELECT *, count(*) FILTER (gap IS NULL OR {gap_condition}) OVER ({window}) AS session_no
              FROM (SELECT *, epoch_ms(scanned_at) - epoch_ms(lag(scanned_at) OVER ({window})) AS gap FROM {scans}))
        GROUP BY {keys}, session_no"""
