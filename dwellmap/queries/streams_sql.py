"""Expected final results of the streaming jobs, as DuckDB batch queries over the full input."""

from dwellmap.queries.jobs_sql import with_map_changes_applied
from dwellmap.queries.maps_sql import BUILDING_POI_COUNTS_SQL
from dwellmap.queries.reports_sql import TIMED_STAYS_SQL
from dwellmap.queries.scores_sql import CAPPED_DAY_SCORES_SQL

VISITS_SQL = f"SELECT * EXCLUDE (seconds) FROM ({TIMED_STAYS_SQL})"

USERS_PER_ZONE_SQL = """
WITH latest AS (
    FROM reports WHERE user_id IS NOT NULL AND zone_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) = 1)
SELECT zone_id, count(*) AS live_count,
    count(*) FILTER (ts >= (SELECT max(ts) FROM latest) - INTERVAL 60 MINUTE) AS recent_count,
    max(ts) AS last_ts
FROM latest GROUP BY zone_id
"""

ZONE_OCCUPANCY_SQL = """
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start,
    count(*) AS reports, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM reports)
WHERE zone_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

ENTRY_ALERTS_SQL = f"""
SELECT DISTINCT user_id, zone_id, ts::DATE AS alert_date, score
FROM reports JOIN ({CAPPED_DAY_SCORES_SQL}) USING (zone_id)
WHERE user_id IS NOT NULL AND score_date = ts::DATE - 1 AND score >= 5
"""

REPORT_FACTORS_SQL = """
SELECT id, cause, zone_id, ts, max(factor) AS factor
FROM reports JOIN zone_factors USING (zone_id)
WHERE factor IS NOT NULL AND valid_from <= ts AND (valid_to IS NULL OR valid_to > ts)
GROUP BY ALL
"""

EDITED_BUILDING_COUNTS_SQL = with_map_changes_applied(f"""
SELECT osm_id, part_no, building, poi_count
FROM ({BUILDING_POI_COUNTS_SQL}) JOIN polygons USING (osm_id, part_no)
""")
