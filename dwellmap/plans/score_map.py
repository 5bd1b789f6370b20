"""Publish the zones and their latest scores as newline-delimited GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geojson
from dwellmap.functions.sql_text import make_struct
from dwellmap.operators.score_history import get_latest_scores
from dwellmap.operators.scores import cap_score
from dwellmap.operators.zones import get_zone_polygons
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table

SCORE_MAP = Table("score_map", "feature string")
FEATURE_DDL = """type string,
    properties struct<zone_id: bigint, name: string, score: double, score_date: date>,
    geometry struct<type: string, coordinates: array<array<array<array<double>>>>>"""


def build_score_features(
    zones: DataFrame, polygons: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Build a GeoJSON ``feature`` per zone that has a geometry (in degrees), with its score."""
    # The format puts all parts of a zone on one line, so they must be collected into one row.
    multipolygons = (
        get_zone_polygons(zones, polygons)
        .selectExpr(
            "osm_id", "part_no", f"{geojson.coordinates_in_degrees('rings')} AS piece"
        )
        .groupBy("osm_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(part_no, piece))).piece AS coordinates"
            )
        )
    )
    feature = make_struct(
        type="'Feature'",
        properties="struct(zone_id, name, score, score_date)",
        geometry=make_struct(type="'MultiPolygon'", coordinates="coordinates"),
    )
    return (
        zones.join(get_latest_scores(score_log), "zone_id", "left")
        .withColumn("score", cap_score(F.col("score")))
        .join(multipolygons, "osm_id")
        .select(
            F.to_json(F.expr(feature), {"ignoreNullFields": "false"}).alias("feature")
        )
    )


def export_score_map(
    store: Store, zones: DataFrame, polygons: DataFrame, score_log: DataFrame
) -> str:
    """Overwrite the published map, and return the directory that contains its text files."""
    store.overwrite(
        SCORE_MAP, build_score_features(zones, polygons, score_log), file_format="text"
    )
    return store.folders(SCORE_MAP)[0]


def read_score_map(store: Store) -> DataFrame:
    """Read and parse the published GeoJSON features."""
    reader = store.spark.read.schema(FEATURE_DDL).option("mode", "FAILFAST")
    return reader.json(store.folders(SCORE_MAP))
