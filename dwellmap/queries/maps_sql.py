"""The map queries in DuckDB SQL.

The geometry is implemented independently of the library's: it compares all pairs of bounding boxes,
and computes polygon overlays by slab decomposition at every vertex and edge intersection.
"""

from dwellmap.queries.reports_sql import POSITIONS_SQL, STAY_REPORTS_SQL
from dwellmap.rules import REPAIRED_TAGS, TagLists


def over(query: str, **overrides: str) -> str:
    """Wrap ``query`` in CTEs that replace the named input tables with the given subqueries."""
    override_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def _edges(relation: str) -> str:
    return f"""
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring FROM {relation})"""


def _with_bounds_sql(polygons_sql: str) -> str:
    bounds = ", ".join(
        f"list_{agg}([v.{axis} FOR v IN rings[1]]) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return f"SELECT *, {bounds} FROM ({polygons_sql}) WHERE rings IS NOT NULL"


def _overlay_sql(members_sql: str) -> str:
    """Build SQL that overlays two geometries per ``job``.

    The result has their intersection area (``shared``) and whether each extends beyond the other.
    Input rows need ``job``, ``is_a``, ``rings``, and the y range to scan (``low`` to ``high``).
    """
    return f"""
    WITH shapes AS MATERIALIZED (
        SELECT *, row_number() OVER () AS shape,
            min(rings[1][1].x) OVER (PARTITION BY job) AS origin
        FROM ({members_sql})),
    sides AS MATERIALIZED (
        SELECT job, is_a, shape, low, high, p.x - origin AS x, p.y AS y, q.y AS y2,
            q.x - p.x AS dx, q.y - p.y AS dy
        FROM ({_edges("shapes")})
        WHERE p.y != q.y AND greatest(p.y, q.y) > low AND least(p.y, q.y) < high),
    cuts AS (
        SELECT job, least(greatest(unnest([y, y2]), low), high) AS y FROM sides
        UNION
        SELECT job, y FROM (
            SELECT a.job, a.low, a.high,
                ((b.x - a.x) * b.dy - (b.y - a.y) * b.dx) / (a.dx * b.dy - a.dy * b.dx) AS s,
                ((b.x - a.x) * a.dy - (b.y - a.y) * a.dx) / (a.dx * b.dy - a.dy * b.dx) AS t,
                a.y + s * a.dy AS y
            FROM sides a JOIN sides b ON a.job = b.job AND a.shape < b.shape)
        WHERE s > 0 AND s < 1 AND t > 0 AND t < 1 AND y BETWEEN low AND high),
    slabs AS (
        SELECT job, lead(y) OVER (PARTITION BY job ORDER BY y) - y AS height, y FROM cuts),
    hits AS (
        SELECT s.job, s.y + height / 2 AS line, height, is_a, shape,
            x + (line - e.y) * dx / dy AS hit
        FROM slabs s JOIN sides e ON s.job = e.job AND height > 1e-9
            AND (e.y > s.y + height / 2) != (e.y2 > s.y + height / 2)),
    steps AS (
        SELECT *, row_number() OVER (PARTITION BY shape, line ORDER BY hit) % 2 * 2 - 1 AS step
        FROM hits),
    spans AS (
        SELECT job, height, lead(hit) OVER w - hit AS width,
            sum(step * is_a::INT) OVER w > 0 AS in_a, sum(step * (NOT is_a)::INT) OVER w > 0 AS in_b
        FROM steps WINDOW w AS (PARTITION BY job, line ORDER BY hit))
    SELECT job, coalesce(sum(width * height) FILTER (in_a AND in_b), 0) AS shared,
        sum(width * height) FILTER (in_a) AS a_area,
        count(*) FILTER (in_a AND NOT in_b AND width > 1e-9) > 0 AS a_sticks_out,
        count(*) FILTER (in_b AND NOT in_a AND width > 1e-9) > 0 AS b_sticks_out
    FROM spans GROUP BY job"""


_PAIR_MEMBERS = """
    SELECT job, unnest([true, false]) AS is_a, unnest([a_rings, b_rings]) AS rings, low, high
    FROM pairs"""


def _polygons_within_sql(inner_sql: str, outer_sql: str) -> str:
    return f"""
    WITH pairs AS MATERIALIZED (
        SELECT row_number() OVER () AS job, a.osm_id, a.part_no, b.osm_id AS outer_id,
            b.part_no AS outer_part, a.rings AS a_rings, b.rings AS b_rings, a.min_y AS low,
            a.max_y AS high,
            (a.osm_id != b.osm_id AND a.way_area != b.way_area) IS TRUE AS is_strict
        FROM ({_with_bounds_sql(inner_sql)}) a JOIN ({_with_bounds_sql(outer_sql)}) b ON a.min_x >= b.min_x
            AND a.max_x <= b.max_x AND a.min_y >= b.min_y AND a.max_y <= b.max_y)
    SELECT osm_id, part_no, outer_id, outer_part, is_strict
    FROM pairs JOIN ({_overlay_sql(_PAIR_MEMBERS)}) USING (job)
    WHERE NOT a_sticks_out"""


def _point_in_polygon_sql(points_sql: str, polygons_sql: str) -> str:
    """Build SQL that matches each point ``id`` to its containing polygons by ray casting north."""
    return f"""
    SELECT id, osm_id, part_no
    FROM (
        SELECT id, x, y, osm_id, part_no FROM ({points_sql}) s JOIN ({_with_bounds_sql(polygons_sql)})
        ON x > min_x AND x < max_x AND y > min_y AND y < max_y) s
    JOIN ({_edges(f"(SELECT osm_id, part_no, rings FROM ({polygons_sql}))")}) USING (osm_id, part_no)
    GROUP BY ALL
    HAVING count(*) FILTER (
            (p.x > x) != (q.x > x) AND (x - p.x) * (q.y - p.y) / (q.x - p.x) > y - p.y) % 2 = 1
        AND NOT bool_or((q.x - p.x) * (y - p.y) = (q.y - p.y) * (x - p.x)
            AND (x - p.x) * (x - q.x) + (y - p.y) * (y - q.y) <= 0)"""


def _classify_polygons_sql(tags: TagLists) -> str:
    return f"""
    SELECT *, building IS NOT NULL AS is_building,
        (building IN {list(tags.residential)}) IS TRUE AS is_residential,
        (building IS NULL AND boundary IS NULL AND (leisure IN {list(tags.outdoor_leisure)}
            OR landuse IN {list(tags.outdoor_landuse)} OR tourism IN {list(tags.outdoor_tourism)}
            OR landuse LIKE 'greenfield%' OR place IN {list(tags.outdoor_places)} OR area = 'yes'
            OR natural_tag IS NOT NULL)) IS TRUE AS is_outdoor,
        (place IN {list(tags.division_places)}
            OR boundary IN {list(tags.division_boundaries)}) IS TRUE AS is_division
    FROM polygons"""


def _with_features_cte(query: str, tags: TagLists = TagLists()) -> str:
    return (
        f"WITH features AS MATERIALIZED ({_classify_polygons_sql(tags)}) FROM ({query})"
    )


def _weighted_ratio_sql(outdoor: str, commercial: str, house: str) -> str:
    return f"""(0.5e0 * {outdoor} + 0.25e0 * {commercial} + 0.3e0 * {house})
        / nullif({outdoor} + {commercial} + {house}, 0)"""


_ZONE_SHAPES = "FROM polygons WHERE osm_id IN (SELECT osm_id FROM zones)"
_SMALL_ZONES = "(SELECT zone_id, osm_id AS outer_id FROM zones WHERE NOT is_big)"
_SMALL_ZONE_SHAPES = (
    "FROM polygons WHERE osm_id IN (SELECT osm_id FROM zones WHERE NOT is_big)"
)
_BUILDINGS = "FROM polygons WHERE building IS NOT NULL"
_OUTDOOR_FEATURES = "FROM features WHERE is_outdoor"
_POINTS_OF_INTEREST = """
    SELECT row_number() OVER () AS id, osm_id AS point_id, x, y FROM points
    WHERE coalesce(amenity, shop, leisure, office, tourism, sport, religion, historic) IS NOT NULL
"""

POLYGON_CLASSES_SQL = _with_features_cte(
    "SELECT osm_id, part_no, is_building, is_residential, is_outdoor, is_division FROM features"
)

ZONE_GEOMETRIES_SQL = f"""
SELECT zone_id, count(rings) AS pieces, coalesce(sum(len(rings) - 1), 0)::BIGINT AS holes,
    coalesce(sum(list_sum([len(r) - 1 FOR r IN rings])), 0)::BIGINT AS vertices,
    sum(way_area) AS way_area, min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x,
    max(max_y) AS max_y
FROM zones LEFT JOIN ({_with_bounds_sql("FROM polygons")}) USING (osm_id)
GROUP BY zone_id
"""

POLYGONS_WITHIN_ZONES_SQL = f"""
SELECT zone_id, w.osm_id, part_no, bool_or(is_strict) AS is_strict
FROM zones z JOIN ({_polygons_within_sql("FROM polygons", _ZONE_SHAPES)}) w ON z.osm_id = w.outer_id
GROUP BY ALL
"""

BUILDING_POINTS_SQL = f"""
WITH spots AS MATERIALIZED ({_POINTS_OF_INTEREST})
SELECT DISTINCT osm_id, part_no, point_id, x, y
FROM ({_point_in_polygon_sql("FROM spots", _BUILDINGS)}) JOIN spots USING (id)
"""

BUILDING_POI_COUNTS_SQL = f"""
SELECT osm_id, part_no, count(id) AS poi_count
FROM ({_BUILDINGS}) LEFT JOIN ({_point_in_polygon_sql(_POINTS_OF_INTEREST, _BUILDINGS)}) USING (osm_id, part_no)
GROUP BY ALL
"""

_BUILDING_KINDS = f"""
SELECT zone_id, osm_id, part_no, way_area, CASE WHEN is_house THEN 'house'
    WHEN bool_or(is_house) OVER (PARTITION BY zone_id, osm_id) THEN 'skipped'
    ELSE 'commercial' END AS kind
FROM (
    SELECT DISTINCT zone_id, osm_id, part_no, way_area, is_residential OR poi_count = 0 AS is_house
    FROM {_SMALL_ZONES} JOIN ({_polygons_within_sql(_BUILDINGS, _SMALL_ZONE_SHAPES)}) USING (outer_id)
    JOIN features USING (osm_id, part_no) JOIN ({BUILDING_POI_COUNTS_SQL}) USING (osm_id, part_no))
"""
CLASSIFY_BUILDINGS_SQL = _with_features_cte(_BUILDING_KINDS)

_INDOOR_AREAS = f"""
WITH kinds AS MATERIALIZED ({_BUILDING_KINDS})
FROM (
    SELECT zone_id, count(*) FILTER (kind = 'house') AS houses,
        count(*) FILTER (kind = 'commercial') AS commercials,
        coalesce(sum(way_area) FILTER (kind = 'house'), 0) AS house_total,
        coalesce(sum(way_area) FILTER (kind = 'commercial'), 0) AS commercial_total
    FROM {_SMALL_ZONES} LEFT JOIN kinds USING (zone_id) GROUP BY zone_id)
LEFT JOIN (
    SELECT zone_id, fsum(h.way_area) AS house_area, fsum(c.way_area) AS commercial_area
    FROM kinds h JOIN kinds c USING (zone_id)
    WHERE h.kind = 'house' AND c.kind = 'commercial' GROUP BY zone_id) USING (zone_id)
"""
INDOOR_AREAS_SQL = _with_features_cte(_INDOOR_AREAS)

_NESTING_CTES = f"""
members AS MATERIALIZED (
    SELECT DISTINCT zone_id, osm_id, part_no
    FROM {_SMALL_ZONES} JOIN ({_polygons_within_sql(_OUTDOOR_FEATURES, _SMALL_ZONE_SHAPES)}) USING (outer_id) WHERE is_strict),
nests AS MATERIALIZED (
    SELECT m.zone_id, w.* FROM ({_polygons_within_sql(_OUTDOOR_FEATURES, _OUTDOOR_FEATURES)}) w
    JOIN members m USING (osm_id, part_no)
    JOIN members o ON o.zone_id = m.zone_id AND o.osm_id = outer_id AND o.part_no = outer_part
    WHERE is_strict)
"""

NESTED_OUTDOOR_PAIRS_SQL = _with_features_cte(f"""
WITH {_NESTING_CTES}
SELECT m.zone_id, m.osm_id AS parent_osm_id, m.part_no AS parent_part_no, way_area AS parent_area,
    n.osm_id AS child_osm_id, n.part_no AS child_part_no
FROM members m JOIN polygons USING (osm_id, part_no)
LEFT JOIN nests n ON n.zone_id = m.zone_id AND outer_id = m.osm_id AND outer_part = m.part_no
""")

_NESTING_COUNTS = f"""
WITH {_NESTING_CTES}
SELECT *, max(containers) OVER (PARTITION BY zone_id, osm_id) = 0 AS is_outermost
FROM (
    SELECT *,
        (SELECT count(*) FROM nests n WHERE n.zone_id = m.zone_id AND n.osm_id = m.osm_id
            AND n.part_no = m.part_no) AS containers,
        (SELECT count(*) FROM nests n WHERE n.zone_id = m.zone_id AND outer_id = m.osm_id
            AND outer_part = m.part_no) AS nested
    FROM members m)
"""
NESTED_OUTDOOR_FEATURES_SQL = _with_features_cte(_NESTING_COUNTS)

_OUTERMOST_FEATURES = f"""
SELECT zone_id, osm_id, max(way_area) AS way_area
FROM ({_NESTING_COUNTS}) JOIN polygons USING (osm_id, part_no)
WHERE is_outermost GROUP BY ALL
"""
OUTERMOST_OUTDOOR_FEATURES_SQL = _with_features_cte(_OUTERMOST_FEATURES)

_OUTDOOR_AREAS = f"""
SELECT zone_id, count(osm_id) AS features, fsum(way_area) AS outdoor_area
FROM {_SMALL_ZONES} LEFT JOIN ({_OUTERMOST_FEATURES}) USING (zone_id)
GROUP BY zone_id
"""
OUTDOOR_AREAS_SQL = _with_features_cte(_OUTDOOR_AREAS)


def _zone_ratios_sql(outdoor: str, house: str, commercial: str) -> str:
    return f"""
    SELECT *, {_weighted_ratio_sql("outdoor_area", "commercial_area", "house_area")} AS ratio
    FROM (
        SELECT zone_id, floor({outdoor})::BIGINT AS outdoor_area,
            floor({house})::BIGINT AS house_area, floor({commercial})::BIGINT AS commercial_area
        FROM ({_OUTDOOR_AREAS}) JOIN ({_INDOOR_AREAS}) USING (zone_id))"""


_PAIRED_RATIOS = _zone_ratios_sql("outdoor_area", "house_area", "commercial_area")
ZONE_RATIOS_SQL = _with_features_cte(_PAIRED_RATIOS)
ZONE_RATIOS_PLAIN_SQL = _with_features_cte(
    _zone_ratios_sql("coalesce(outdoor_area, 0)", "house_total", "commercial_total")
)
ZONE_RATIOS_CUSTOM_TAGS_SQL = f"""
SELECT zone_id, a.ratio AS default_ratio, b.ratio AS custom_ratio
FROM ({ZONE_RATIOS_SQL}) a JOIN ({_with_features_cte(_PAIRED_RATIOS, REPAIRED_TAGS)}) b USING (zone_id)
"""

UNRATED_ZONES_SQL = f"""
SELECT zone_id, CASE WHEN pieces = 0 THEN 'no_shape' WHEN houses = 0 THEN 'no_houses'
    WHEN commercials = 0 THEN 'no_businesses' WHEN features = 0 THEN 'no_open_ground'
    ELSE 'no_areas' END AS reason, zones.ratio AS stored_ratio
FROM zones JOIN ({ZONE_RATIOS_SQL}) fresh USING (zone_id)
JOIN ({ZONE_GEOMETRIES_SQL}) USING (zone_id)
JOIN ({INDOOR_AREAS_SQL}) USING (zone_id) JOIN ({OUTDOOR_AREAS_SQL}) USING (zone_id)
WHERE fresh.ratio IS NULL
"""

_CANDIDATE_PARENTS = """FROM polygons WHERE osm_id IN (
    SELECT osm_id FROM zones UNION SELECT osm_id FROM features WHERE is_division)"""
ZONE_HIERARCHY_SQL = _with_features_cte(f"""
WITH RECURSIVE nests AS MATERIALIZED (
    SELECT DISTINCT outer_id AS parent_osm_id, osm_id AS child_osm_id
    FROM ({_polygons_within_sql("FROM features WHERE is_division", _CANDIDATE_PARENTS)}) WHERE is_strict),
parents AS (
    SELECT osm_id FROM zones
    UNION
    SELECT child_osm_id FROM parents JOIN nests ON parent_osm_id = osm_id)
SELECT parent_osm_id, child_osm_id, first(name ORDER BY part_no) AS name,
    first(place IS NULL ORDER BY part_no) AS is_big, child_osm_id < 0 AS is_relation
FROM nests JOIN features ON osm_id = child_osm_id AND is_division
WHERE parent_osm_id IN (FROM parents)
GROUP BY parent_osm_id, child_osm_id
""")

VALID_LINKS_SQL = """
SELECT DISTINCT parent_id, child_id FROM zone_edges
WHERE parent_id != child_id
    AND parent_id IN (SELECT zone_id FROM zones) AND child_id IN (SELECT zone_id FROM zones)
"""

ZONE_LINK_CLOSURE_SQL = f"""
WITH RECURSIVE links AS ({VALID_LINKS_SQL}),
walks AS (
    SELECT [parent_id, child_id] AS path FROM links
    UNION ALL
    SELECT list_append(path, child_id) FROM walks JOIN links ON parent_id = path[-1]
    WHERE NOT list_contains(path, child_id)),
paths AS (
    SELECT path[1] AS ancestor_id, path[-1] AS descendant_id, min(len(path) - 1)::INT AS hops
    FROM walks GROUP BY ALL)
SELECT *, EXISTS (
    FROM paths b WHERE b.ancestor_id = a.descendant_id AND b.descendant_id = a.ancestor_id
) AS in_cycle
FROM paths a
"""

ZONE_ADJACENCY_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT DISTINCT osm_id, least(p, q) AS a, greatest(p, q) AS b
    FROM ({_edges(f"({_SMALL_ZONE_SHAPES})")})),
stretches AS MATERIALIZED (
    SELECT DISTINCT e.osm_id AS one, f.osm_id AS other,
        greatest(e.a, f.a) AS s, least(e.b, f.b) AS t
    FROM sides e JOIN sides f ON e.a.x <= f.b.x AND f.a.x <= e.b.x AND e.osm_id != f.osm_id
    WHERE (e.b.x - e.a.x) * (f.a.y - e.a.y) = (e.b.y - e.a.y) * (f.a.x - e.a.x)
        AND (e.b.x - e.a.x) * (f.b.y - e.a.y) = (e.b.y - e.a.y) * (f.b.x - e.a.x) AND s < t),
pieces AS (
    SELECT DISTINCT one, other, v, lead(v) OVER (PARTITION BY one, other, s, t ORDER BY v) AS w
    FROM stretches
    JOIN (SELECT DISTINCT one, other, unnest([s, t]) AS v FROM stretches) USING (one, other)
    WHERE v >= s AND v <= t AND (t.x - s.x) * (v.y - s.y) = (t.y - s.y) * (v.x - s.x))
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
    sum(sqrt((w.x - v.x) ** 2 + (w.y - v.y) ** 2)) AS shared_length
FROM pieces JOIN {_SMALL_ZONES} a ON a.outer_id = one JOIN {_SMALL_ZONES} b ON b.outer_id = other
WHERE a.zone_id < b.zone_id
GROUP BY ALL
"""

_RING_AREAS = """[abs(list_sum([(r[i].x - r[1].x) * (r[i + 1].y - r[1].y)
    - (r[i + 1].x - r[1].x) * (r[i].y - r[1].y) FOR i IN range(1, len(r))])) / 2 FOR r IN rings]"""
AREA_OF_RINGS = f"(2 * ({_RING_AREAS})[1] - list_sum({_RING_AREAS}))"

AUDIT_POLYGON_AREAS_SQL = f"""
SELECT osm_id, part_no, CASE WHEN rings IS NULL THEN 'no_shape' WHEN way_area IS NULL THEN 'no_area'
    WHEN abs(way_area - true_area) > true_area / 1000 THEN 'mismatch' END AS problem,
    way_area, true_area
FROM (SELECT *, {AREA_OF_RINGS} AS true_area FROM polygons)
WHERE problem IS NOT NULL
"""

_BOXES_OVERLAP = "a.min_x < b.max_x AND b.min_x < a.max_x AND a.min_y < b.max_y AND b.min_y < a.max_y"

OVERLAPPING_OUTDOOR_PAIRS_SQL = _with_features_cte(f"""
WITH pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS job, a.osm_id AS a_osm_id, a.part_no AS a_part_no,
        b.osm_id AS b_osm_id, b.part_no AS b_part_no, a.rings AS a_rings, b.rings AS b_rings,
        least(a.min_y, b.min_y) AS low, greatest(a.max_y, b.max_y) AS high
    FROM ({_with_bounds_sql(_OUTDOOR_FEATURES)}) a JOIN ({_with_bounds_sql(_OUTDOOR_FEATURES)}) b ON {_BOXES_OVERLAP}
    WHERE a.osm_id < b.osm_id)
SELECT a_osm_id, a_part_no, b_osm_id, b_part_no, shared AS shared_area
FROM pairs JOIN ({_overlay_sql(_PAIR_MEMBERS)}) USING (job)
WHERE round(shared, 7) > 1 AND a_sticks_out AND b_sticks_out
""")

_COVER_MEMBERS = f"""
    SELECT DISTINCT a.osm_id AS job, a.osm_id = b.osm_id AS is_a, b.rings,
        min(a.min_y) OVER (PARTITION BY a.osm_id) AS low,
        max(a.max_y) OVER (PARTITION BY a.osm_id) AS high
    FROM ({_with_bounds_sql(_SMALL_ZONE_SHAPES)}) a JOIN ({_with_bounds_sql("FROM features")}) b ON {_BOXES_OVERLAP}
    WHERE b.is_outdoor OR a.osm_id = b.osm_id"""

EXACT_OUTDOOR_COVER_SQL = _with_features_cte(f"""
SELECT zone_id, shared AS covered_area, a_area AS ground
FROM {_SMALL_ZONES} JOIN ({_overlay_sql(_COVER_MEMBERS)}) ON job = outer_id
""")

LOCATE_REPORTS_SQL = f"""
WITH around AS (
    SELECT id, list(zone_id ORDER BY way_area NULLS LAST, zone_id) AS zone_ids
    FROM ({_point_in_polygon_sql(POSITIONS_SQL, _ZONE_SHAPES)})
    JOIN polygons USING (osm_id, part_no) JOIN zones USING (osm_id)
    GROUP BY id)
SELECT id, zone_ids[1] AS located_zone_id, CASE
    WHEN id NOT IN (SELECT id FROM ({POSITIONS_SQL})) THEN 'no_position'
    WHEN zone_ids IS NULL THEN 'outside'
    WHEN zone_id IS NULL THEN 'filled'
    WHEN list_contains(zone_ids, zone_id) THEN 'confirmed' ELSE 'moved' END AS verdict
FROM reports LEFT JOIN around USING (id)
"""

STAY_SURROUNDINGS_SQL = _with_features_cte(f"""
WITH staying AS MATERIALIZED (FROM ({POSITIONS_SQL}) SEMI JOIN ({STAY_REPORTS_SQL}) USING (id)),
sorted AS (
    SELECT id, zone_id, CASE WHEN bool_or(NOT is_residential AND poi_count > 0) THEN 'commercial'
        WHEN bool_or(is_building) THEN 'house' WHEN bool_or(is_outdoor) THEN 'outdoor' END AS kind
    FROM staying
    LEFT JOIN ({_point_in_polygon_sql("FROM staying", "FROM features WHERE is_building OR is_outdoor")})
        USING (id)
    LEFT JOIN features USING (osm_id, part_no)
    LEFT JOIN ({BUILDING_POI_COUNTS_SQL}) USING (osm_id, part_no)
    GROUP BY ALL)
SELECT zone_id, count(*) FILTER (kind = 'commercial') AS commercial,
    count(*) FILTER (kind = 'house') AS house, count(*) FILTER (kind = 'outdoor') AS outdoor,
    count(*) FILTER (kind IS NULL) AS elsewhere,
    {_weighted_ratio_sql("outdoor", "commercial", "house")} AS observed_ratio
FROM sorted GROUP BY zone_id
""")

BUSIEST_BUILDINGS_SQL = f"""
SELECT zone_id,
    row_number() OVER (PARTITION BY zone_id ORDER BY visitors DESC, reports DESC, osm_id)::INT
        AS rank_no,
    osm_id, visitors, reports
FROM (
    SELECT k.zone_id, osm_id, count(DISTINCT user_id) AS visitors, count(DISTINCT id) AS reports
    FROM ({CLASSIFY_BUILDINGS_SQL}) k
    JOIN ({_point_in_polygon_sql(POSITIONS_SQL, _BUILDINGS)}) USING (osm_id, part_no) JOIN reports r USING (id)
    WHERE kind = 'commercial' AND user_id IS NOT NULL
    GROUP BY ALL)
QUALIFY rank_no <= 5
"""

_VENUES = """
    SELECT DISTINCT ON (osm_id) osm_id AS id, x, y, coalesce(shop, amenity) AS kind FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND kind IS NOT NULL ORDER BY osm_id, x, y, kind"""
NEAREST_SAFER_VENUES_SQL = f"""
WITH located AS (
    SELECT id, first(zone_id ORDER BY way_area NULLS LAST, zone_id) AS zone_id
    FROM ({_point_in_polygon_sql(_VENUES, _ZONE_SHAPES)})
    JOIN polygons USING (osm_id, part_no) JOIN zones USING (osm_id) GROUP BY id),
latest AS (
    SELECT zone_id, least(last(score ORDER BY score_date, log_id), 10) AS score
    FROM score_log WHERE score IS NOT NULL AND score_date IS NOT NULL GROUP BY zone_id),
scored AS MATERIALIZED (FROM ({_VENUES}) JOIN located USING (id) JOIN latest USING (zone_id)),
pairs AS (
    SELECT a.id AS osm_id, a.kind, a.zone_id, b.id AS safer_osm_id, b.score AS safer_score,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM scored a JOIN scored b ON a.kind = b.kind WHERE a.score >= 5 AND b.score < 5)
SELECT osm_id,
    row_number() OVER (PARTITION BY osm_id ORDER BY distance, safer_osm_id)::INT AS rank_no,
    * EXCLUDE (osm_id)
FROM pairs QUALIFY rank_no <= 3
"""
