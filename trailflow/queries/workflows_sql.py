"""Reference SQL for the expected results of the drills in :mod:`trailflow.queries.workflows`."""

from trailflow.queries.common_sql import (
    SILVER_INPUTS,
    silver_sql,
    silver_slices_sql,
    timelines,
)

_STORED_TABLES = f"""{SILVER_INPUTS}, slices AS MATERIALIZED {silver_slices_sql()}, gold AS {timelines("slices")}"""

STORED_ROW_COUNTS_SQL = f"""WITH {_STORED_TABLES},
stored(layer, route, table_name) AS (
    SELECT 'bronze', unnest(['10KM', '25KM']), 'runners' FROM runners
    UNION ALL SELECT 'bronze', unnest(['10KM', '25KM']), 'routes' FROM routes
    UNION ALL SELECT 'bronze', unnest(['10KM', '25KM']), 'stages' FROM stages
    UNION ALL SELECT 'bronze', unnest(['10KM', '25KM']), 'checkins' FROM checkins
    UNION ALL SELECT 'bronze', '10KM', 'excel_10k' FROM excel_10k
    UNION ALL SELECT 'bronze', '25KM', 'excel_25k' FROM excel_25k
    UNION ALL SELECT 'silver', route, 'runners' FROM roster
    UNION ALL SELECT 'silver', checkpoint_route, 'checkpoints' FROM named_points
    UNION ALL SELECT 'silver', corrected_route, 'checkins' FROM slices
    UNION ALL SELECT 'gold', route, 'timelines' FROM gold),
expected AS (
    SELECT unnest(['bronze', 'bronze', 'bronze', 'bronze', 'bronze', 'silver', 'silver', 'silver', 'gold']) AS layer,
           route,
           unnest(['runners', 'routes', 'stages', 'checkins', sheet, 'runners', 'checkpoints', 'checkins', 'timelines'])
               AS table_name
    FROM (VALUES ('10KM', 'excel_10k'), ('25KM', 'excel_25k')) AS published(route, sheet))
SELECT layer, lower(route) AS route, table_name, coalesce(n, 0) AS row_count
FROM expected LEFT JOIN (SELECT *, count(*) AS n FROM stored GROUP BY ALL) USING (layer, route, table_name)"""

CALL_OUTCOMES_SQL = f"""WITH {_STORED_TABLES}
SELECT * FROM (VALUES
    (1, 'silver', '10km', 1, NULL),
    (2, 'bronze', 'all', 0, (SELECT count(*) FROM checkins)),
    (3, 'bronze', '10km', 0, (SELECT count(*) FROM checkins)),
    (4, 'gold', '10km', 1, NULL),
    (5, 'silver', '10km', 0, (SELECT count(*) FROM slices WHERE corrected_route = '10KM')),
    (6, 'gold', '10km', 0, (SELECT count(*) FROM gold WHERE route = '10KM')),
    (7, 'publish', '10km', 1, NULL),
    (8, 'bronze', '10km', 0, (SELECT count(*) FROM checkins))) AS calls(call_no, step, route, exit_code, row_count)"""


def _route_outcome_sql(route_arg: str, condition: str) -> str:
    is_all = route_arg == "all"
    return f"""(WITH chosen AS (SELECT min(route_name) AS name FROM routes
                                WHERE lower(route_name) = '{route_arg}' AND NOT {is_all}),
    run AS MATERIALIZED (FROM {silver_sql(condition)}, chosen WHERE name IS NULL OR corrected_route = name)
    SELECT '{route_arg}' AS route_argument, name AS route, name IS NULL AND NOT {is_all} AS warned,
           (SELECT count(*) FROM roster WHERE name IS NULL OR roster.route = name) AS runner_rows,
           (SELECT count(*) FROM named_points WHERE name IS NULL OR checkpoint_route = name) AS checkpoint_rows,
           (SELECT count(*) FROM run) AS checkin_rows,
           if(warned, NULL, (SELECT count(*) FROM {timelines("run")})) AS timeline_rows
    FROM chosen)"""


ROUTE_OUTCOMES_SQL = f"""WITH {SILVER_INPUTS}
{_route_outcome_sql("all", "true")} UNION ALL {_route_outcome_sql("10km", "priority <> 2")} UNION ALL {_route_outcome_sql("25km", "priority <> 1")}
UNION ALL {_route_outcome_sql("1_5km", "priority <> 1")} UNION ALL {_route_outcome_sql("10kn", "priority <> 1")}"""
