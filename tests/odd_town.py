"""A small synthetic town for the tests, made up mostly of edge-case rows.

It covers nulls throughout, ties, sub-second timestamps, a heavily skewed user, a daylight saving
transition, duplicate zones and geometries, multipart features, cycles, and deliberately malformed
JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import mosaics

FIRST_DAY = datetime(2022, 3, 12, 20)
ZONE_IDS = range(1, 25)
HALF_UNIT = 32


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    shapes = mosaics.random_nested_mosaics(rng, side=7, count=260)
    polygons = _random_polygons(rng, shapes)
    reports = _random_reports(rng)
    osm_ids = sorted({row["osm_id"] for row in polygons[:30]})
    return {
        "polygons": polygons,
        "points": _add_duplicates(
            rng, [_random_point(rng, rng.randrange(150)) for _ in range(160)]
        ),
        "reports": reports,
        "zones": [_random_zone(rng, zone_id, osm_ids) for zone_id in ZONE_IDS],
        "zone_edges": [
            {
                "edge_id": n,
                "parent_id": _random_zone_id(rng),
                "child_id": _random_zone_id(rng),
            }
            for n in range(36)
        ],
        "app_users": [
            {"user_id": n, "last_zone_id": _random_zone_id(rng)} for n in range(3, 30)
        ],
        "score_log": [_random_score_log_row(rng, n) for n in range(900)],
        "zone_factors": _add_duplicates(
            rng, [_random_bulletin(rng) for _ in range(90)]
        ),
        "report_uploads": _add_duplicates(
            rng, [_random_upload(rng, len(reports)) for _ in range(300)]
        ),
        "map_changes": _add_duplicates(
            rng, [_random_map_change(rng, n, polygons, shapes) for n in range(90)]
        ),
        "user_reviews": [_random_review(rng, n) for n in range(50)],
        "erasure_requests": [
            {"request_id": n, "user_id": user_id}
            for n, user_id in enumerate([2, 2, 4, 7, 99, None])
        ],
    }


def _maybe_null(
    rng: random.Random, value: object, null_probability: float = 0.06
) -> object:
    return None if rng.random() < null_probability else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_zone_id(rng: random.Random) -> int | None:
    return _maybe_null(
        rng, rng.choice([1, 1, 2, 3, rng.choice(ZONE_IDS), rng.randrange(1, 29)])
    )


def _to_map_coordinates(x: float, y: float) -> tuple[float, float]:
    return (x - 5) * HALF_UNIT, (y - 6) * HALF_UNIT


def _random_tags(rng: random.Random, is_large: bool) -> dict[str, str]:
    division_tags = [
        {"place": "neighbourhood"},
        {"boundary": "postal_code"},
        {"place": "county"},
    ]
    outdoor_tags = [
        {"leisure": "park"},
        {"natural_tag": ""},
        {"landuse": "orchard"},
        {"area": "yes"},
    ]
    building_tags = [
        {"building": value}
        for value in ("yes", "", "house", "House", "apartments", "retail")
    ]
    candidates = (
        division_tags * 3 + outdoor_tags
        if is_large
        else building_tags + outdoor_tags + division_tags[:1]
    )
    return {
        **rng.choice(candidates),
        **rng.choice([{}] * 30 + candidates),
        "name": rng.choice(["", 'Ø "1"\n']),
    }


def _random_polygons(rng: random.Random, shapes: list[mosaics.Mosaic]) -> list[dict]:
    rows: list[dict] = []
    for n, shape in enumerate(sorted(shapes, key=len, reverse=True)):
        rings = mosaics.mosaic_to_rings(rng, shape, _to_map_coordinates)
        for _ in range(1 + (rng.random() < 0.1)):
            is_extra_part = rows and rng.random() < 0.2
            osm_id = (
                rng.choice(rows[-25:])["osm_id"]
                if is_extra_part
                else len(rows) * rng.choice([1, -1])
            )
            area = rng.choice([float(len(shape) * HALF_UNIT**2)] * 9 + [0.0, 1000.5])
            rows.append(
                {
                    "osm_id": osm_id,
                    "part_no": sum(row["osm_id"] == osm_id for row in rows),
                    "rings": _maybe_null(rng, rings, 0.03),
                    "way_area": _maybe_null(rng, area),
                    **_random_tags(rng, is_large=n < 40),
                }
            )
    return rows


def _random_point(rng: random.Random, osm_id: int) -> dict:
    x, y = _to_map_coordinates(rng.randrange(29) / 2, rng.randrange(29) / 2)
    tag = rng.choice([{}, {"shop": ""}, {"historic": "ruins"}])
    return {"osm_id": osm_id, "x": _maybe_null(rng, x), "y": _maybe_null(rng, y), **tag}


def _random_zone(rng: random.Random, zone_id: int, osm_ids: list[int]) -> dict:
    return {
        "zone_id": zone_id,
        "ratio": _maybe_null(
            rng, rng.choice([0.25, 0.5, rng.uniform(0.25, 0.5)]), 0.15
        ),
        "name": _maybe_null(rng, rng.choice(["", "Old Town", 'say "hi"\\\r\n', "港"])),
        "osm_id": _maybe_null(rng, rng.choice([*osm_ids, 9999])),
        "is_big": rng.choice([False] * 5 + [True, None]),
        "live_count": _maybe_null(rng, 3),
    }


def _random_reports(rng: random.Random) -> list[dict]:
    zone_centres = [
        _to_map_coordinates(rng.uniform(-1, 15), rng.uniform(-1, 15)) for _ in range(29)
    ]
    rows = []
    for user_id, count in [
        (None, 500),
        (1, 700),
        *((n, rng.randrange(1, 70)) for n in range(2, 26)),
    ]:
        ts, zone_id = FIRST_DAY + timedelta(
            minutes=15 * rng.randrange(200)
        ), _random_zone_id(rng)
        for _ in range(count):
            gaps = [900] * 12 + [
                0,
                0,
                0.4,
                60,
                449,
                450,
                3600,
                3600.5,
                rng.choice([3601, 40000]),
            ]
            ts += timedelta(seconds=rng.choice(gaps))
            zone_id = _random_zone_id(rng) if rng.random() < 0.22 else zone_id
            x, y = (rng.gauss(mean, 9) for mean in zone_centres[zone_id or 0])
            lon_lat = [math.degrees(x / 6378137), math.degrees(y / 6378137)]
            longitude, latitude = rng.choice(
                [lon_lat] * 30 + [(0, 0), (0.01, -149), (181, 1)]
            )
            rows.append(
                {
                    "user_id": user_id,
                    "zone_id": zone_id,
                    "ts": _maybe_null(
                        rng, rng.choice([ts] * 90 + [datetime(2000, 1, 1)]), 0.02
                    ),
                    "longitude": _maybe_null(rng, Decimal(f"{longitude:.7f}"), 0.02),
                    "latitude": Decimal(f"{latitude:.7f}"),
                }
            )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return [{"id": n, **row} for n, row in enumerate(rows)]


def _random_score_log_row(rng: random.Random, log_id: int) -> dict:
    score_date = rng.choice(
        [date(2022, 4, 3), *[FIRST_DAY.date() + timedelta(rng.randrange(-9, 9))] * 15]
    )
    return {
        "log_id": log_id,
        "zone_id": _maybe_null(rng, rng.randrange(1, 27)),
        "score": _maybe_null(rng, rng.choice([0.0, 4.99, 5.0, 5.0, 7.25, 12.5])),
        "score_date": _maybe_null(rng, score_date),
    }


def _random_review(rng: random.Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "user_id": _maybe_null(rng, rng.randrange(16)),
        "verdict": rng.choice(
            ["flagged", "flagged", "cleared", "pending", "Flagged", None]
        ),
        "reviewed_at": FIRST_DAY - timedelta(review_id),
    }


def _random_bulletin(rng: random.Random) -> dict:
    start = FIRST_DAY + timedelta(
        minutes=rng.choice([15, 37]) * rng.randrange(-20, 300)
    )
    return {
        "zone_id": _random_zone_id(rng),
        "valid_from": _maybe_null(
            rng, rng.choice([start] * 20 + [datetime(1999, 1, 1)])
        ),
        "valid_to": _maybe_null(
            rng, start + timedelta(minutes=rng.choice([-60, 0, 15, 50, 600, 4000]))
        ),
        "cause": rng.choice([None, "night", "Night", "weather"]),
        "factor": _maybe_null(rng, rng.choice([0.5, 0.8, 1.3, 2.0])),
    }


def _random_upload(rng: random.Random, report_count: int) -> dict:
    sent_at = FIRST_DAY + timedelta(minutes=rng.randrange(3000))
    body = json.dumps(
        {
            "ts": sent_at.isoformat() + rng.choice(["Z", "Z", "+05:30", "-00:45", ""]),
            "lon": rng.choice([1.25, -180, 0.12345678, None, None, 180.5, "1"]),
            **rng.choice([{}, {"lat": 90}, {"lat": -0.5, "debug": {"ts": 0}}]),
        }
    )
    return {
        "report_id": rng.randrange(report_count - 90, report_count + 60),
        "user_id": _maybe_null(rng, rng.randrange(1, 6)),
        "zone_id": _random_zone_id(rng),
        "received_at": FIRST_DAY + timedelta(days=rng.randrange(3, 7)),
        "body": rng.choice(
            [body] * 15 + [None, "", body[:-1], body + "}", f"[{body}]"]
        ),
    }


def _random_map_change(
    rng: random.Random, change_id: int, polygons: list[dict], shapes: list
) -> dict:
    parts = [
        [
            [list(v.values()) for v in r]
            for r in mosaics.mosaic_to_rings(rng, shape, _to_map_coordinates)
        ]
        for shape in rng.choices(shapes, k=2)
    ]
    valid_geometries = [("Polygon", parts[0]), ("MultiPolygon", parts)] * 4
    invalid_geometries = [
        ("Polygon", []),
        ("Polygon", parts),
        ("Polygon", [parts[0][0][:3]]),
        ("Point", [1]),
    ]
    if rng.random() < 0.6:
        layer = "polygon"
        osm_id = rng.choice(polygons[::5])["osm_id"]
        tags = _random_tags(rng, is_large=False)
        geometry_type, coordinates = rng.choice(valid_geometries + invalid_geometries)
    else:
        layer = "point"
        osm_id = rng.randrange(140, 160)
        tags = rng.choice([{}, {"shop": "x"}])
        geometry_type = "Point"
        coordinates = _to_map_coordinates(rng.randrange(29) / 2, rng.randrange(29) / 2)
    return {
        "change_id": change_id,
        "osm_id": osm_id,
        "layer": rng.choice([layer] * 20 + ["line", None]),
        "verb": rng.choice(["upsert"] * 14 + ["delete"] * 4 + ["UPSERT", None]),
        "changed_at": _maybe_null(rng, FIRST_DAY + timedelta(hours=rng.randrange(48))),
        "geojson": _maybe_null(
            rng, json.dumps({"coordinates": coordinates, "type": geometry_type})
        ),
        "tags": rng.choice(
            [json.dumps(tags).replace("_tag", "")] * 14 + [None, "[]", "{"]
        ),
    }
