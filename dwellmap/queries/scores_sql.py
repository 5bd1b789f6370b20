"""The score queries in DuckDB SQL."""

from itertools import product

from dwellmap.queries.maps_sql import (
    LOCATE_REPORTS_SQL,
    VALID_LINKS_SQL,
    ZONE_ADJACENCY_SQL,
    over,
)
from dwellmap.queries.reports_sql import (
    RUN_LENGTHS_SQL,
    STAY_REPORTS_SQL,
    TIMED_STAYS_SQL,
    USER_HOME_ZONES_SQL,
)


def _build_weights_sql(min_reports: int = 3, exponent: float = 0.25) -> str:
    return f"""
    SELECT user_id, zone_id, count(*) AS stay_reports,
        round(((count(*) - {min_reports}) ** {exponent} + 1) * 100)::BIGINT AS hundredths
    FROM ({RUN_LENGTHS_SQL}) WHERE run_length >= {min_reports} GROUP BY ALL"""


def _scores(
    min_reports: int = 3, exponent: float = 0.25, per_user: bool = False
) -> str:
    return f"""
    SELECT zone_id, count(*) AS users,
        round(sum({"" if per_user else "DISTINCT"} hundredths)::DOUBLE * ratio) / 100 AS score
    FROM ({_build_weights_sql(min_reports, exponent)}) JOIN zones USING (zone_id) GROUP BY zone_id, ratio"""


_CAPPED_SCORE = "CASE WHEN score > 10 THEN 10 ELSE score END"

STAY_WEIGHTS_SQL = f"SELECT * EXCLUDE (hundredths), hundredths / 100 AS weight FROM ({_build_weights_sql()})"

ZONE_SCORES_WITH_USERS_SQL = _scores()
ZONE_SCORES_SQL = f"SELECT zone_id, score FROM ({ZONE_SCORES_WITH_USERS_SQL})"

ZONE_SCORES_PER_USER_SQL = (
    f"SELECT * REPLACE ({_CAPPED_SCORE} AS score) FROM ({_scores(per_user=True)})"
)

ZONE_WEIGHT_COUNTS_SQL = f"""
SELECT zone_id, weight, count(*) AS users FROM ({STAY_WEIGHTS_SQL}) GROUP BY ALL
"""

_LOCATED_REPORTS = f"""
SELECT id, user_id, ts,
    CASE WHEN verdict IN ('filled', 'moved') THEN located_zone_id ELSE zone_id END AS zone_id
FROM reports JOIN ({LOCATE_REPORTS_SQL}) USING (id)
"""
SCORES_BY_POSITION_SQL = over(ZONE_SCORES_WITH_USERS_SQL, reports=_LOCATED_REPORTS)

# Replace user_id with a composite (user, day) key so that each day is scored independently.
_REPORTS_BY_USER_DAY = """
    SELECT * REPLACE ({'id': user_id, 'day': ts::DATE} AS user_id) FROM reports WHERE ts IS NOT NULL
"""
DAILY_ZONE_SCORES_SQL = f"""
SELECT * REPLACE ({_CAPPED_SCORE} AS score)
FROM (
    SELECT zone_id, user_id.day AS score_date, count(*) AS users,
        round(sum(hundredths)::DOUBLE * ratio) / 100 AS score
    FROM ({over(_build_weights_sql(), reports=_REPORTS_BY_USER_DAY)}) JOIN zones USING (zone_id)
    GROUP BY zone_id, score_date, ratio)
"""

SCORE_PARAMETER_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {min_reports} AS min_reports, {exponent}::DOUBLE AS exponent, {per_user} AS per_user, *
    FROM ({_scores(min_reports, exponent, per_user)})"""
    for min_reports, exponent, per_user in product(
        (2, 3, 4, 6), (0.25, 0.5), (False, True)
    )
)

SCORES_WITHOUT_HOME_SQL = f"""
SELECT zone_id, count(*) FILTER (at_home) AS residents, count(*) FILTER (NOT at_home) AS visitors,
    round(coalesce(sum(DISTINCT hundredths) FILTER (NOT at_home), 0)::DOUBLE * ratio) / 100 AS score
FROM (
    SELECT *, (zone_id = home_zone_id) IS TRUE AS at_home
    FROM ({_build_weights_sql()}) LEFT JOIN ({USER_HOME_ZONES_SQL}) USING (user_id))
JOIN zones USING (zone_id)
GROUP BY zone_id, ratio
"""

SCORES_WITH_FACTORS_SQL = f"""
WITH means AS (
    SELECT user_id, zone_id, avg(coalesce((
        SELECT max(factor) FROM zone_factors f WHERE f.zone_id = s.zone_id AND valid_from <= ts
            AND (valid_to IS NULL OR valid_to > ts)), 1)) AS factor
    FROM ({STAY_REPORTS_SQL}) s GROUP BY ALL)
SELECT w.zone_id, ratio * sum(weight) AS base_score, ratio * sum(weight * factor) AS adjusted_score
FROM ({STAY_WEIGHTS_SQL}) w
JOIN means m ON m.zone_id = w.zone_id AND m.user_id IS NOT DISTINCT FROM w.user_id
JOIN zones z ON z.zone_id = w.zone_id
GROUP BY w.zone_id, ratio
"""

ROLLED_UP_SCORES_SQL = f"""
SELECT parent_id, count(*) AS children, count(score) AS scored_children, avg(score) AS mean_score,
    max(score) AS max_score,
    first(child_id ORDER BY score DESC, child_id) FILTER (score IS NOT NULL) AS worst_zone_id
FROM ({VALID_LINKS_SQL}) LEFT JOIN ({ZONE_SCORES_SQL}) ON zone_id = child_id
GROUP BY parent_id
"""

DAY_SCORES_SQL = """
SELECT zone_id, score_date, last(score ORDER BY log_id) AS score
FROM score_log
WHERE zone_id IS NOT NULL AND score_date IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
"""
CAPPED_DAY_SCORES_SQL = (
    f"SELECT * REPLACE ({_CAPPED_SCORE} AS score) FROM ({DAY_SCORES_SQL})"
)

SCORE_TRENDS_SQL = f"""
WITH days AS ({DAY_SCORES_SQL})
SELECT a.zone_id, a.score_date, a.score,
    count(*) FILTER (a.score_date - b.score_date < 7) AS week_days,
    avg(b.score) FILTER (a.score_date - b.score_date < 7) AS week_mean,
    avg(b.score) FILTER (a.score_date - b.score_date >= 7) AS prior_mean,
    week_mean / nullif(prior_mean, 0) AS growth
FROM days a JOIN days b ON a.zone_id = b.zone_id AND a.score_date - b.score_date BETWEEN 0 AND 13
GROUP BY 1, 2, 3
"""

HIGH_SCORE_SPELLS_SQL = f"""
SELECT zone_id, min(score_date) AS start_date, max(score_date) AS end_date, count(*)::INT AS days,
    max(score) AS peak_score, first(score_date ORDER BY score DESC, score_date) AS peak_date
FROM (
    SELECT *,
        score_date - row_number() OVER (PARTITION BY zone_id ORDER BY score_date)::INT AS spell
    FROM ({DAY_SCORES_SQL}) WHERE score >= 5)
GROUP BY zone_id, spell
HAVING count(*) >= 3
"""

TOP_ZONES_PER_PARENT_SQL = f"""
SELECT parent_id, score_date,
    row_number() OVER (PARTITION BY parent_id, score_date ORDER BY score DESC, zone_id)::INT
        AS rank_no,
    zone_id, name, score
FROM ({VALID_LINKS_SQL}) JOIN ({DAY_SCORES_SQL}) ON zone_id = child_id JOIN zones USING (zone_id)
QUALIFY rank_no <= 3
"""

USER_DAILY_EXPOSURE_SQL = f"""
SELECT user_id, start_ts::DATE AS stay_date, count(*) AS stays, count(score) AS scored_stays,
    coalesce(sum(score * seconds / 3600), 0) AS exposure, max(score) AS worst_score
FROM ({TIMED_STAYS_SQL}) s
ASOF LEFT JOIN ({CAPPED_DAY_SCORES_SQL}) d ON s.zone_id = d.zone_id AND start_ts::DATE >= score_date
GROUP BY ALL
"""

HOT_SPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT d.* FROM ({DAY_SCORES_SQL}) d JOIN zones USING (zone_id)
    WHERE NOT is_big AND score >= 5),
beside AS MATERIALIZED (
    SELECT unnest([zone_a, zone_b]) AS one, unnest([zone_b, zone_a]) AS other
    FROM ({ZONE_ADJACENCY_SQL})),
reached AS (
    SELECT score_date, zone_id, zone_id AS member, score FROM hot
    UNION
    SELECT r.score_date, r.zone_id, h.zone_id, h.score
    FROM reached r JOIN beside ON one = member
    JOIN hot h ON h.zone_id = other AND h.score_date = r.score_date)
SELECT score_date, zone_id, min(member) AS cluster_id, count(*) AS cluster_size,
    max(score) AS peak_score
FROM reached GROUP BY ALL
"""

_UNFLAGGED_REPORTS = """
FROM reports ANTI JOIN (
    FROM user_reviews WHERE verdict IN ('flagged', 'cleared')
    QUALIFY review_id = max(review_id) OVER (PARTITION BY user_id) AND verdict = 'flagged'
) USING (user_id)
"""
SCORES_WITHOUT_FALSE_REPORTERS_SQL = f"""
SELECT zone_id, a.users, a.users - coalesce(b.users, 0) AS flagged_users, a.score,
    coalesce(b.score, 0 * a.score) AS clean_score, round(a.score - clean_score, 2) AS fall
FROM ({ZONE_SCORES_WITH_USERS_SQL}) a
LEFT JOIN ({over(ZONE_SCORES_WITH_USERS_SQL, reports=_UNFLAGGED_REPORTS)}) b USING (zone_id)
"""

# For point-in-time scores, replicate each user's reports up to each date, keyed by (user, date).
_REPORTS_AS_OF_DAY = """
    SELECT id, {'id': user_id, 'day': day::DATE} AS user_id, zone_id, ts
    FROM reports, generate_series(DATE '2022-03-07', DATE '2022-04-03', INTERVAL 1 DAY) dates(day)
    WHERE ts IS NULL OR ts::DATE <= day"""
BACKFILLED_SCORES_SQL = over(
    f"""
    FROM (
        SELECT zone_id, user_id.day AS score_date,
            round(sum(DISTINCT hundredths)::DOUBLE * ratio) / 100 AS score
        FROM ({_build_weights_sql()}) JOIN zones USING (zone_id) GROUP BY zone_id, user_id.day, ratio)
    ANTI JOIN score_log USING (zone_id, score_date)""",
    reports=_REPORTS_AS_OF_DAY,
)
