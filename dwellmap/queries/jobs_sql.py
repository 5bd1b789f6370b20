"""DuckDB SQL for the expected output of the batch jobs, excluding job-generated ids."""

from dwellmap.queries.maps_sql import (
    AREA_OF_RINGS,
    ZONE_HIERARCHY_SQL,
    ZONE_RATIOS_PLAIN_SQL,
    ZONE_RATIOS_SQL,
    over,
)
from dwellmap.queries.scores_sql import (
    CAPPED_DAY_SCORES_SQL,
    DAILY_ZONE_SCORES_SQL,
    ZONE_SCORES_SQL,
)
from dwellmap.sources.tables import POINT_TAGS, POLYGON_TAGS, TAG_KEYS

_RUN_DATE = "DATE '2022-04-03'"
_NUMBER_TYPES = "['BIGINT', 'UBIGINT', 'DOUBLE']"

_DISCOVERY_CTES = f"""
hierarchy AS MATERIALIZED ({ZONE_HIERARCHY_SQL}),
all_zones AS MATERIALIZED (
    SELECT zone_id AS stored_id, * FROM zones
    UNION ALL BY NAME
    SELECT *, (SELECT max(zone_id) FROM zones) + row_number() OVER () AS zone_id, 0 AS live_count
    FROM (SELECT DISTINCT child_osm_id AS osm_id, name, is_big, is_relation FROM hierarchy)
    ANTI JOIN zones USING (osm_id))
"""

REFRESHED_ZONES_SQL = f"""
WITH {_DISCOVERY_CTES}
SELECT stored_id, osm_id, coalesce(fresh.ratio, z.ratio) AS ratio,
    (osm_id IN (SELECT parent_osm_id FROM hierarchy)) IS TRUE AS has_children,
    live_count, name, is_relation, is_big
FROM all_zones z LEFT JOIN ({over(ZONE_RATIOS_SQL, zones="FROM all_zones")}) fresh USING (zone_id)
"""

REFRESHED_LINKS_SQL = f"""
WITH {_DISCOVERY_CTES}
SELECT parent_stored_id, parent_osm_id, child_stored_id, child_osm_id, bool_and(is_new) AS is_new
FROM (
    SELECT p.stored_id AS parent_stored_id, parent_osm_id, c.stored_id AS child_stored_id,
        child_osm_id, true AS is_new
    FROM hierarchy JOIN all_zones p ON p.osm_id = parent_osm_id
    JOIN all_zones c ON c.osm_id = child_osm_id
    UNION ALL
    SELECT parent_id, p.osm_id, child_id, c.osm_id, false
    FROM zone_edges JOIN zones p ON p.zone_id = parent_id JOIN zones c ON c.zone_id = child_id
    WHERE p.osm_id IN (SELECT parent_osm_id FROM hierarchy))
GROUP BY ALL
"""


def _updated_ratios_sql(ratios_sql: str) -> str:
    return f"""SELECT zone_id, coalesce(fresh.ratio, z.ratio) AS ratio
    FROM zones z LEFT JOIN ({ratios_sql}) fresh USING (zone_id)"""


RUN_SCORES_SQL = f"""
SELECT *, {_RUN_DATE} AS score_date FROM ({over(ZONE_SCORES_SQL, zones=_updated_ratios_sql(ZONE_RATIOS_SQL))})
"""

DAILY_RUN_SCORES_SQL = over(
    f"""SELECT zone_id, score_date, ratio, score
    FROM ({DAILY_ZONE_SCORES_SQL}) JOIN zones USING (zone_id)""",
    zones=_updated_ratios_sql(ZONE_RATIOS_PLAIN_SQL),
)

ZONES_AFTER_RUN_SQL = f"""
WITH links AS MATERIALIZED ({REFRESHED_LINKS_SQL})
SELECT stored_id, osm_id, ratio,
    (SELECT count(*) FROM links WHERE parent_stored_id IS NOT DISTINCT FROM stored_id
        AND parent_osm_id = osm_id) AS child_links,
    (zone_id IS NOT NULL)::BIGINT AS new_scores, score
FROM ({REFRESHED_ZONES_SQL}) LEFT JOIN ({RUN_SCORES_SQL}) ON zone_id = stored_id
"""

APPENDED_LOG_SQL = f"""
SELECT log_id AS stored_log_id, zone_id, score, score_date FROM score_log
UNION ALL
SELECT NULL, zone_id, score, {_RUN_DATE} FROM ({ZONE_SCORES_SQL})
"""

LOG_WITH_REPLACED_DAY_SQL = f"""
FROM ({APPENDED_LOG_SQL}) WHERE stored_log_id IS NULL OR score_date IS DISTINCT FROM {_RUN_DATE}
"""

REPORTS_PER_DAY_SQL = """
SELECT ts::DATE AS report_date, count(*) AS reports, count(DISTINCT user_id) AS users,
    count(DISTINCT zone_id) AS zones,
    count(*) FILTER (longitude IS NOT NULL AND latitude IS NOT NULL) AS positioned,
    min(id) AS min_id, max(id) AS max_id
FROM reports GROUP BY 1
"""


def _is_valid_coordinate_sql(field: str, max_degrees: int) -> str:
    return f"""(doc ->> '{field}') IS NULL OR json_type(doc, '$.{field}') IN {_NUMBER_TYPES}
        AND abs(try_cast(doc ->> '{field}' AS DOUBLE)) <= {max_degrees}"""


LATEST_UPLOADS_SQL = rf"""
WITH sent AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc, doc ->> 'ts' AS stamp,
        try_cast(stamp[:19] AS TIMESTAMP) AS clock
    FROM report_uploads),
valid AS MATERIALIZED (
    FROM sent
    WHERE regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        AND clock IS NOT NULL AND ({_is_valid_coordinate_sql("lon", 180)}) AND ({_is_valid_coordinate_sql("lat", 90)}))
SELECT report_id AS id, user_id, zone_id,
    clock - to_minutes(CASE WHEN stamp[20] = 'Z' THEN 0
        ELSE (stamp[20] || '1')::INT * (stamp[21:22]::INT * 60 + stamp[24:25]::INT) END) AS ts,
    (doc ->> 'lon')::DECIMAL(10, 7) AS longitude, (doc ->> 'lat')::DECIMAL(10, 7) AS latitude,
    received_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY report_id
    ORDER BY received_at DESC, body DESC, zone_id DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""

INGESTED_REPORTS_SQL = f"""
SELECT * EXCLUDE (received_at), id IN (SELECT id FROM reports) AS replaced
FROM ({LATEST_UPLOADS_SQL})
"""

_MERGED_REPORTS = f"""
WITH winners AS MATERIALIZED (SELECT * EXCLUDE (received_at) FROM ({LATEST_UPLOADS_SQL}))
FROM reports ANTI JOIN winners USING (id) UNION ALL BY NAME FROM winners
"""

SCORES_BEFORE_AFTER_UPLOADS_SQL = f"""
SELECT zone_id, a.score AS old_score, b.score AS new_score,
    CASE WHEN a.zone_id IS NULL THEN 'added' WHEN b.zone_id IS NULL THEN 'removed'
        WHEN a.score IS DISTINCT FROM b.score THEN 'changed' ELSE 'same' END AS status
FROM ({ZONE_SCORES_SQL}) a
FULL JOIN ({over(ZONE_SCORES_SQL, reports=_MERGED_REPORTS)}) b USING (zone_id)
"""

# Normalize every geometry to MultiPolygon nesting depth before validating its coordinate arrays.
_PARSED_CHANGES = r"""
WITH lifted AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(geojson) THEN geojson::JSON END AS doc,
        (doc -> 'coordinates')::VARCHAR AS raw,
        CASE layer || '/' || (doc ->> 'type') WHEN 'point/Point' THEN '[[[' || raw || ']]]'
            WHEN 'polygon/Polygon' THEN '[' || raw || ']' WHEN 'polygon/MultiPolygon' THEN raw
            END AS nested,
        CASE WHEN regexp_full_match(nested, '[-+0-9eE.,\[\]]*') AND NOT contains(nested, '[]')
            THEN try_cast(nested AS DOUBLE[][][][]) END AS parts
    FROM map_changes)
SELECT *, (layer IN ('polygon', 'point') AND (verb = 'delete' OR verb = 'upsert'
    AND (tags IS NULL OR CASE WHEN json_valid(tags) THEN json_type(tags) = 'OBJECT' END)
    AND NOT contains(parts::VARCHAR, 'NULL')
    AND list_bool_and([len(p) = 2 FOR p IN flatten(flatten(parts))])
    AND (layer = 'point' OR list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN flatten(parts)]))
    )) IS TRUE AS valid
FROM lifted
"""

_ADDED_PIECES = f"""
SELECT *, {AREA_OF_RINGS} AS way_area
FROM (
    SELECT change_id, osm_id, layer, tags, (generate_subscripts(parts, 1) - 1)::INT AS part_no,
        unnest([[[{{'x': p[1], 'y': p[2]}} FOR p IN r] FOR r IN s] FOR s IN parts]) AS rings
    FROM changes WHERE valid AND verb = 'upsert')
"""

CHANGE_GEOMETRY_STATS_SQL = f"""
WITH changes AS MATERIALIZED ({_PARSED_CHANGES})
SELECT change_id, valid, sizes.* EXCLUDE (change_id)
FROM changes LEFT JOIN (
    SELECT change_id, count(*)::INT AS pieces, sum(len(flatten(rings)))::INT AS positions,
        min(list_min([v.x FOR v IN flatten(rings)])) AS min_x,
        min(list_min([v.y FOR v IN flatten(rings)])) AS min_y,
        max(list_max([v.x FOR v IN flatten(rings)])) AS max_x,
        max(list_max([v.y FOR v IN flatten(rings)])) AS max_y, coalesce(sum(way_area), 0) AS area
    FROM ({_ADDED_PIECES}) GROUP BY change_id) sizes USING (change_id)
"""


def _merged_layer_sql(layer: str, geometry_columns: str, tags: list[str]) -> str:
    return f"""
    WITH changes AS MATERIALIZED (
        FROM ({_PARSED_CHANGES}) WHERE valid AND layer = '{layer}'
        QUALIFY change_id = max(change_id) OVER (PARTITION BY osm_id))
    SELECT *, false AS changed FROM {layer}s ANTI JOIN changes USING (osm_id)
    UNION ALL
    SELECT osm_id, {geometry_columns}, {", ".join(f"tags ->> '{TAG_KEYS[tag]}'" for tag in tags)}, true
    FROM ({_ADDED_PIECES})"""


def _concat_tags_sql(tags: list[str]) -> str:
    return f"""concat_ws(';', {", ".join(f"'{tag}=' || {tag}" for tag in tags)})"""


_MERGED_POLYGONS = _merged_layer_sql(
    "polygon", "part_no, rings, way_area", POLYGON_TAGS
)
_MERGED_POINTS = _merged_layer_sql("point", "rings[1][1].x, rings[1][1].y", POINT_TAGS)


def with_map_changes_applied(query: str) -> str:
    """Rewrite a query to read the polygon and point layers with all map changes applied."""
    return over(query, polygons=_MERGED_POLYGONS, points=_MERGED_POINTS)


MERGED_MAP_SQL = with_map_changes_applied(f"""
SELECT 'polygon' AS layer, osm_id, part_no, way_area, rings[1][1].x AS x, rings[1][1].y AS y,
    {_concat_tags_sql(POLYGON_TAGS)} AS tags, changed
FROM polygons
UNION ALL
SELECT 'point', osm_id, NULL, NULL, x, y, {_concat_tags_sql(POINT_TAGS)}, changed FROM points
""")

RATIOS_BEFORE_AFTER_CHANGES_SQL = f"""
SELECT zone_id, a.ratio AS old_ratio, b.ratio AS new_ratio
FROM ({ZONE_RATIOS_SQL}) a JOIN ({with_map_changes_applied(ZONE_RATIOS_SQL)}) b USING (zone_id)
"""

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS reference, count(*) AS total_rows,
        count(*) FILTER ({column} IS NULL) AS null_rows,
        count({column}) FILTER (is_orphan) AS orphan_rows,
        count(DISTINCT {column}) FILTER (is_orphan) AS orphan_values
    FROM (SELECT *, {column} NOT IN (SELECT {target}) AS is_orphan FROM {table})"""
    for table, column, target in [
        ("reports", "user_id", "user_id FROM app_users"),
        ("reports", "zone_id", "zone_id FROM zones"),
        ("app_users", "last_zone_id", "zone_id FROM zones"),
        ("zone_edges", "parent_id", "zone_id FROM zones"),
        ("zone_edges", "child_id", "zone_id FROM zones"),
        ("score_log", "zone_id", "zone_id FROM zones"),
        ("zones", "osm_id", "osm_id FROM polygons"),
    ]
)

SURVIVING_ZONES_SQL = """
WITH fate AS MATERIALIZED (
    SELECT zone_id, osm_id, CASE WHEN osm_id IS NULL THEN zone_id
        ELSE min(zone_id) OVER (PARTITION BY osm_id) END AS survivor
    FROM zones),
links AS (
    SELECT DISTINCT p.survivor, coalesce(c.survivor, child_id) AS child
    FROM zone_edges JOIN fate p ON p.zone_id = parent_id LEFT JOIN fate c ON c.zone_id = child_id)
SELECT zone_id, osm_id,
    (SELECT count(*) - 1 FROM fate WHERE survivor = z.zone_id) AS removed,
    (SELECT count(*) FROM reports JOIN fate USING (zone_id) WHERE survivor = z.zone_id) AS reports,
    (SELECT count(*) FROM app_users JOIN fate ON zone_id = last_zone_id
        WHERE survivor = z.zone_id) AS users,
    (SELECT count(*) FROM score_log JOIN fate USING (zone_id)
        WHERE survivor = z.zone_id) AS log_rows,
    (SELECT count(*) FROM links WHERE survivor = z.zone_id AND child != survivor) AS child_links
FROM fate z WHERE zone_id = survivor
"""

LIVE_COUNTS_SQL = """
WITH seen AS (
    SELECT user_id, last(zone_id ORDER BY ts, id) AS latest
    FROM reports SEMI JOIN zones USING (zone_id) WHERE ts IS NOT NULL GROUP BY user_id),
users AS (
    SELECT user_id, last_zone_id, coalesce(latest, last_zone_id) AS zone_id
    FROM app_users LEFT JOIN seen USING (user_id))
SELECT zone_id, count(user_id) AS live_count,
    count(user_id) FILTER (last_zone_id IS DISTINCT FROM zone_id) AS arrived
FROM zones LEFT JOIN users USING (zone_id) GROUP BY zone_id
"""

SCORE_MAP_SQL = f"""
WITH latest AS (
    FROM ({CAPPED_DAY_SCORES_SQL})
    QUALIFY score_date = max(score_date) OVER (PARTITION BY zone_id)),
corners AS (
    SELECT osm_id, part_no, degrees(v.x / 6378137) AS lon, degrees(atan(sinh(v.y / 6378137))) AS lat
    FROM (SELECT osm_id, part_no, unnest(flatten(rings)) AS v FROM polygons))
SELECT zone_id, name, score, score_date, count(DISTINCT part_no)::INT AS pieces,
    count(*)::INT AS positions, min(lon) AS west, min(lat) AS south, max(lon) AS east,
    max(lat) AS north
FROM zones JOIN corners USING (osm_id) LEFT JOIN latest USING (zone_id)
GROUP BY ALL
"""

# An update must match a full rerun on the first run's zones and links, plus the merged tables.
_SECOND_RUN = over(
    f"""SELECT run.*, has_children FROM ({ZONES_AFTER_RUN_SQL}) run JOIN ({REFRESHED_ZONES_SQL}) z
    ON run.stored_id IS NOT DISTINCT FROM z.stored_id
        AND run.osm_id IS NOT DISTINCT FROM z.osm_id""",
    zones="SELECT * EXCLUDE (stored_id) FROM first_zones",
    zone_edges="FROM first_links",
    reports=f"FROM ({_MERGED_REPORTS})",
    polygons=_MERGED_POLYGONS,
    points=_MERGED_POINTS,
)
ZONES_BEFORE_AFTER_UPDATE_SQL = f"""
WITH first_zones AS MATERIALIZED (
    SELECT *,
        coalesce(stored_id, (SELECT max(zone_id) FROM zones) + row_number() OVER ()) AS zone_id
    FROM ({REFRESHED_ZONES_SQL})),
first_links AS MATERIALIZED (
    SELECT p.zone_id AS parent_id, c.zone_id AS child_id
    FROM ({REFRESHED_LINKS_SQL})
    JOIN first_zones p ON p.stored_id IS NOT DISTINCT FROM parent_stored_id
        AND p.osm_id IS NOT DISTINCT FROM parent_osm_id
    JOIN first_zones c ON c.stored_id IS NOT DISTINCT FROM child_stored_id
        AND c.osm_id IS NOT DISTINCT FROM child_osm_id)
SELECT earlier.stored_id, later.osm_id, later.has_children, child_links, earlier.ratio AS old_ratio,
    later.ratio, logged.score AS old_score,
    IF(earlier.stored_id IS NULL, NULL, later.score) AS score
FROM ({_SECOND_RUN}) later
LEFT JOIN first_zones earlier ON earlier.zone_id = later.stored_id
LEFT JOIN ({RUN_SCORES_SQL}) logged ON logged.zone_id = earlier.stored_id
"""
