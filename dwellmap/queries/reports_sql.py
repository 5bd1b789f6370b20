"""The report queries in DuckDB SQL, kept simple by using full windows and all-pairs joins."""

POSITIONS_SQL = """
SELECT *, 6378137 * radians(longitude::DOUBLE) AS x,
    6378137 * ln(tan(pi() / 4 + radians(latitude::DOUBLE) / 2)) AS y
FROM reports
WHERE abs(longitude) <= 180 AND abs(latitude) <= 85 AND NOT (longitude = 0 AND latitude = 0)
"""

REPORT_NEIGHBOURS_SQL = """
SELECT id, user_id, zone_id, ts,
    lead(zone_id) OVER w AS next_zone, lead(zone_id, 2) OVER w AS second_next_zone,
    lag(zone_id) OVER w AS prev_zone, lag(zone_id, 2) OVER w AS second_prev_zone,
    lead(ts) OVER w AS next_ts, lag(ts) OVER w AS prev_ts
FROM reports
WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, id)
"""

RUN_LENGTHS_SQL = """
SELECT *, count(*) OVER (PARTITION BY user_id, zone_id, run) AS run_length
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, id)
        - row_number() OVER (PARTITION BY user_id, zone_id ORDER BY ts NULLS FIRST, id) AS run
    FROM reports)
WHERE zone_id IS NOT NULL
"""

STAY_REPORTS_SQL = (
    f"SELECT id, user_id, zone_id, ts FROM ({RUN_LENGTHS_SQL}) WHERE run_length >= 3"
)

REPORT_TRANSITIONS_SQL = """
SELECT *, lag(zone_id) OVER w AS from_zone, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_micros
FROM reports
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)
"""

TIMED_STAYS_SQL = f"""
SELECT first(id ORDER BY ts, id) AS first_id, user_id, zone_id, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS reports,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS seconds
FROM (
    SELECT *, count(*) FILTER ((zone_id = from_zone AND gap_micros <= 3600e6) IS NOT TRUE)
        OVER (PARTITION BY user_id ORDER BY ts, id) AS run
    FROM ({REPORT_TRANSITIONS_SQL}))
WHERE zone_id IS NOT NULL
GROUP BY user_id, zone_id, run
HAVING count(*) >= 3
"""

USER_HOME_ZONES_SQL = """
SELECT user_id, zone_id AS home_zone_id, count(*) AS night_reports,
    count(DISTINCT (ts - INTERVAL 6 HOUR)::DATE) AS nights,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM reports
WHERE user_id IS NOT NULL AND zone_id IS NOT NULL AND hour(ts) NOT BETWEEN 6 AND 21
GROUP BY user_id, zone_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, zone_id) = 1
"""

ZONE_WEEK_PROFILE_SQL = """
SELECT zone_id, isodow(slot)::INT AS weekday, hour(slot)::INT AS hour_of_day, count(*) AS presences,
    count(DISTINCT user_id) AS users,
    count(*) * 168 / sum(count(*)) OVER (PARTITION BY zone_id) AS rush_factor
FROM (SELECT DISTINCT user_id, zone_id, date_trunc('hour', ts) AS slot FROM reports)
WHERE user_id IS NOT NULL AND zone_id IS NOT NULL AND slot IS NOT NULL
GROUP BY 1, 2, 3
"""

REPORTING_QUALITY_SQL = f"""
SELECT user_id, count(*) AS reports, count(*) FILTER (gap = 0) AS zero_gaps,
    count(*) FILTER (gap BETWEEN 1 AND 449) AS short_gaps,
    count(*) FILTER (gap > 3600) AS long_gaps, median(gap::DOUBLE) AS median_gap,
    count(*) FILTER (ts < latest_stored) AS late_reports
FROM (
    SELECT *, gap_micros // 1000000 AS gap,
        max(ts) OVER (PARTITION BY user_id ORDER BY id) AS latest_stored
    FROM ({REPORT_TRANSITIONS_SQL}))
GROUP BY user_id
"""

MOVES_SQL = f"""
SELECT id, user_id, ts, from_zone, zone_id AS to_zone
FROM ({REPORT_TRANSITIONS_SQL})
WHERE from_zone != zone_id AND gap_micros <= 3600e6
"""

ZONE_FLOWS_SQL = f"""
SELECT from_zone, to_zone, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS share
FROM ({MOVES_SQL})
GROUP BY from_zone, to_zone
"""

PEAK_CROWDING_SQL = f"""
WITH stays AS ({TIMED_STAYS_SQL})
SELECT zone_id, count(*) AS stays, max(present) AS peak,
    first(start_ts ORDER BY present DESC, start_ts) AS peak_ts
FROM (
    SELECT a.zone_id, a.first_id, a.start_ts, count(*) AS present
    FROM stays a JOIN stays b ON a.zone_id = b.zone_id
        AND a.start_ts BETWEEN b.start_ts AND b.end_ts
    GROUP BY ALL)
GROUP BY zone_id
"""

STAY_OVERLAPS_SQL = f"""
WITH stays AS (
    SELECT *, floor(epoch(start_ts)) AS since, floor(epoch(end_ts)) AS until
    FROM ({TIMED_STAYS_SQL}))
SELECT a.first_id, a.user_id, a.zone_id, count(b.first_id) AS overlapping_stays,
    coalesce(sum(least(a.until, b.until) - greatest(a.since, b.since))
        FILTER (b.first_id IS NOT NULL), 0)::BIGINT AS shared_seconds
FROM stays a LEFT JOIN stays b ON a.zone_id = b.zone_id AND a.user_id != b.user_id
    AND least(a.until, b.until) > greatest(a.since, b.since)
GROUP BY ALL
"""

EXPOSURE_CHAINS_SQL = f"""
WITH RECURSIVE stays AS MATERIALIZED ({TIMED_STAYS_SQL}),
chains AS (
    SELECT user_id, min(start_ts) AS since, 0 AS hops
    FROM stays
    WHERE zone_id = (SELECT zone_id FROM stays GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    GROUP BY user_id
    UNION ALL
    SELECT b.user_id, min(greatest(c.since, a.start_ts, b.start_ts)), c.hops + 1
    FROM chains c JOIN stays a USING (user_id)
    JOIN stays b ON a.zone_id = b.zone_id AND a.user_id != b.user_id
    WHERE c.hops < 3 AND greatest(c.since, a.start_ts, b.start_ts) <= least(a.end_ts, b.end_ts)
    GROUP BY b.user_id, c.hops)
SELECT user_id, min(since) AS exposed_ts, min(hops) AS hops FROM chains GROUP BY user_id
"""

CLOSE_CONTACTS_SQL = f"""
WITH seen AS MATERIALIZED (SELECT *, floor(epoch(ts) / 450)::BIGINT AS slot FROM ({POSITIONS_SQL}))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS encounters,
    count(DISTINCT a.zone_id) AS zones, min(least(a.ts, b.ts)) AS first_ts,
    max(greatest(a.ts, b.ts)) AS last_ts
FROM (SELECT *, slot + unnest([-1, 0, 1]) AS near_slot FROM seen) a
JOIN seen b ON a.zone_id = b.zone_id AND a.near_slot = b.slot AND a.user_id < b.user_id
WHERE abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 450e6 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 100
GROUP BY 1, 2
HAVING count(*) >= 3
"""

CONTACT_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other
    FROM ({CLOSE_CONTACTS_SQL})),
reached AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.user_id = r.user_id) AS contacts
FROM reached r
GROUP BY user_id
"""


def _interpolate_coordinate_sql(column: str) -> str:
    """Build SQL to linearly interpolate a coordinate, rounded half away from zero to 7 decimals."""
    weighted_sum = f"({column} * (steps - step) + next_{column} * step)"
    rounded = (
        f"sign({weighted_sum}) * ((2 * abs({weighted_sum}) + steps) // (2 * steps))"
    )
    return f"(IF(step = 0, {column}, {rounded}) * 0.0000001)::DECIMAL(10, 7)"


RESAMPLED_TRACKS_SQL = f"""
WITH observed AS (
    SELECT user_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, count(*) AS reports,
        last(zone_id ORDER BY ts, id) AS zone_id,
        last([longitude::DECIMAL(20, 7) * 10000000, latitude::DECIMAL(20, 7) * 10000000]::BIGINT[]
            ORDER BY ts, id) FILTER (abs(longitude) <= 180 AND abs(latitude) <= 85
            AND (longitude != 0 OR latitude != 0)) AS spot
    FROM reports WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
paired AS (
    SELECT *, spot[1] AS lon, spot[2] AS lat, lead(spot[1]) OVER w AS next_lon,
        lead(spot[2]) OVER w AS next_lat, lead(zone_id) OVER w AS next_zone,
        date_diff('minute', slot, lead(slot) OVER w) // 15 AS steps
    FROM observed WINDOW w AS (PARTITION BY user_id ORDER BY slot))
SELECT user_id, slot + to_minutes(15 * step) AS slot_ts,
    IF(step = 0 OR zone_id = next_zone, zone_id, NULL) AS zone_id,
    {_interpolate_coordinate_sql("lon")} AS longitude, {_interpolate_coordinate_sql("lat")} AS latitude,
    IF(step = 0, reports, 0) AS reports
FROM (SELECT *, unnest(range(IF(steps <= 4, steps, 1))) AS step FROM paired)
"""

GATHERINGS_SQL = """
WITH present AS (
    SELECT DISTINCT zone_id, date_trunc('hour', ts) AS start_ts, user_id FROM reports
    WHERE user_id IS NOT NULL AND zone_id IS NOT NULL AND ts IS NOT NULL),
slots AS (
    SELECT zone_id, day + to_hours(hour) AS start_ts
    FROM (SELECT DISTINCT zone_id, hour(start_ts) AS hour FROM present),
        (SELECT DISTINCT start_ts::DATE AS day FROM present)),
crowds AS (
    SELECT zone_id, start_ts, count(user_id) AS crowd
    FROM slots LEFT JOIN present USING (zone_id, start_ts) GROUP BY ALL),
crowded AS (
    SELECT *, median(crowd) OVER (PARTITION BY zone_id, hour(start_ts)) AS usual FROM crowds
    QUALIFY crowd >= 2 * usual AND crowd >= usual + 3),
runs AS (
    SELECT *, start_ts - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY start_ts)) AS run
    FROM crowded)
SELECT zone_id, min(start_ts) AS start_ts, count(DISTINCT start_ts)::INT AS hours,
    count(DISTINCT user_id) AS users, max(crowd) AS peak_users,
    first(usual ORDER BY crowd DESC, start_ts) AS usual_users
FROM runs JOIN present USING (zone_id, start_ts) GROUP BY zone_id, run
"""
