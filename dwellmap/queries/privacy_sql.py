"""Expected results of erasure and expiry, in DuckDB SQL over the unmodified source tables."""

from dwellmap.queries.maps_sql import over
from dwellmap.queries.reports_sql import TIMED_STAYS_SQL
from dwellmap.queries.scores_sql import STAY_WEIGHTS_SQL, ZONE_SCORES_SQL
from dwellmap.queries.streams_sql import ENTRY_ALERTS_SQL

_PERSONAL_ROWS = {
    "reports": "FROM reports",
    "report_uploads": "FROM report_uploads",
    "app_users": "SELECT user_id, last_zone_id AS zone_id FROM app_users",
    "user_reviews": "SELECT user_id, NULL::BIGINT AS zone_id FROM user_reviews",
    "stay_weights": STAY_WEIGHTS_SQL,
    "timed_stays": TIMED_STAYS_SQL,
    "stream_entry_alerts": ENTRY_ALERTS_SQL,
}
_ALL_PERSONAL_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS saved_table, zone_id, user_id FROM ({sql})"
    for name, sql in _PERSONAL_ROWS.items()
)
_REMAINING_REPORTS = "FROM reports ANTI JOIN erasure_requests USING (user_id)"

ERASURE_ROW_COUNTS_SQL = f"""
SELECT saved_table, zone_id, count(*) AS rows_before,
    count(*) FILTER ((user_id IN (SELECT user_id FROM erasure_requests)) IS NOT TRUE) AS rows_after,
    NULL::DOUBLE AS old_score, NULL::DOUBLE AS new_score
FROM ({_ALL_PERSONAL_ROWS}) GROUP BY 1, 2
UNION ALL
SELECT 'zone_scores', a.zone_id, 1, (b.zone_id IS NOT NULL)::BIGINT, a.score, b.score
FROM ({ZONE_SCORES_SQL}) a
LEFT JOIN ({over(ZONE_SCORES_SQL, reports=_REMAINING_REPORTS)}) b ON a.zone_id = b.zone_id
"""

ZONES_AFTER_EXPIRY_SQL = f"""
WITH weights AS MATERIALIZED ({STAY_WEIGHTS_SQL})
SELECT zone_id,
    (SELECT count(*) FROM reports WHERE zone_id = z.zone_id AND ts >= '2022-03-21') AS kept_reports,
    (SELECT coalesce(sum(w.stay_reports), 0)::BIGINT FROM weights w WHERE zone_id = z.zone_id)
        AS stay_reports,
    (SELECT count(*) FROM weights WHERE zone_id = z.zone_id) AS users, score
FROM zones z LEFT JOIN ({ZONE_SCORES_SQL}) USING (zone_id)
"""
