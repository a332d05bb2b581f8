"""SQL equivalents of the JSON jobs in :mod:`trailflow.queries.ingestion`."""

from trailflow.queries.common_sql import (
    JSON_RECORDS,
    SCANS,
    latest_records_sql,
    parse_timestamp_sql,
)

JSON_CHECKINS_SQL = f"""WITH {JSON_RECORDS}
SELECT file_path AS source_file, record_no,
       CASE WHEN json_type(item, 'id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(item ->> 'id' AS BIGINT) END AS checkin_id,
       item ->> 'runner' AS runner_id, item ->> 'checkpoint' AS checkpoint_id, item ->> 'scannedAt' AS scanned_text,
       {parse_timestamp_sql("scanned_text")} AS scanned_at
FROM records WHERE target_table = 'checkins'"""

JSON_FIELD_CENSUS_SQL = f"""WITH {JSON_RECORDS},
fields AS (SELECT *, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS written FROM records)
SELECT target_table, field_name,
       CASE WHEN written = 'VARCHAR' THEN 'string' WHEN written IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(written) END AS json_type,
       count(*) AS record_count, count(DISTINCT file_path) AS file_count, min(uploaded_at) AS first_uploaded_at
FROM fields GROUP BY ALL"""

UPSERTED_ROSTER_SQL = f"""WITH {JSON_RECORDS},
amended AS (
    SELECT item ->> 'id' AS id, item ->> 'bibNumber' AS bib, item ->> 'route' AS route FROM {latest_records_sql("runners")})
SELECT coalesce(id, runner_id) AS runner_id, if(id IS NULL, r.bib_number, bib) AS bib_number,
       if(id IS NULL, r.route_id, route) AS route_id,
       CASE WHEN r.runner_id IS NULL THEN 'inserted'
            WHEN id IS NOT NULL AND (bib IS DISTINCT FROM r.bib_number OR route IS DISTINCT FROM r.route_id)
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM runners r FULL JOIN amended ON id = r.runner_id"""

ROSTER_HISTORY_SQL = f"""WITH {JSON_RECORDS}, {SCANS},
states AS (
    SELECT runner_id, bib_number, route_id, NULL::TIMESTAMP AS valid_from, NULL::VARCHAR AS source_file FROM runners
    UNION ALL
    SELECT item ->> 'id', item ->> 'bibNumber', item ->> 'route', uploaded_at, file_path
    FROM records WHERE target_table = 'runners' AND (item ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item ->> 'id', uploaded_at ORDER BY file_path DESC, record_no DESC) = 1),
changes AS (
    SELECT * FROM states QUALIFY [bib_number, route_id] IS DISTINCT FROM lag([bib_number, route_id]) OVER (
        PARTITION BY runner_id ORDER BY valid_from NULLS FIRST)),
versions AS (
    SELECT runner_id, row_number() OVER w AS version_no, bib_number, route_id, valid_from,
           lead(valid_from) OVER w AS valid_to, source_file
    FROM changes WINDOW w AS (PARTITION BY runner_id ORDER BY valid_from NULLS FIRST))
SELECT v.*, count(DISTINCT checkin_id) FILTER (
           scanned_at >= coalesce(valid_from, '-infinity') AND scanned_at < coalesce(valid_to, 'infinity')
       ) AS scan_count
FROM versions v LEFT JOIN scans USING (runner_id) GROUP BY ALL"""
