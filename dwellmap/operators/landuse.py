"""Land use: each zone's outdoor, residential and commercial areas, and the ratio derived from them.

All geometry is handled by three independent spatial joins: features in zones, points of interest
(POIs) in buildings, and outdoor features in other outdoor features. They run concurrently for all
zones, and the rules are then applied as plain joins and aggregations over their small results.
Those are keyed by ``zone_osm_id``, so duplicate zones add no work.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import tags as tagging
from dwellmap.operators import buildings, open_ground
from dwellmap.operators.zones import (
    filter_near_zones,
    join_to_zones,
    get_zone_polygons,
    filter_small_zones,
    find_features_within_zones,
)
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import RatioRules, TagLists


def classify_polygons(polygons: DataFrame, tags: TagLists = TagLists()) -> DataFrame:
    """Flag each polygon as building, residential, outdoor or admin division; several may apply."""
    predicates = {
        "is_building": tagging.is_building(),
        "is_residential": tagging.is_residential(tags),
        "is_outdoor": tagging.is_outdoor(tags),
        "is_division": tagging.is_admin_division(tags),
    }
    flags = (
        predicate.eqNullSafe(True).alias(name) for name, predicate in predicates.items()
    )
    return polygons.select("osm_id", "part_no", *flags)


def weighted_ratio(
    outdoor_col: str, commercial_col: str, house_col: str, rules: RatioRules
) -> Column:
    """Average the class weights, weighted by the three columns; null if the columns sum to 0."""
    return F.expr(f"""try_divide(
            {float(rules.outdoor_weight)}D * {outdoor_col}
            + {float(rules.commercial_weight)}D * {commercial_col}
            + {float(rules.house_weight)}D * {house_col},
            double({outdoor_col}) + {commercial_col} + {house_col})""")


def compute_class_areas(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    *tag_variants: TagLists,
    outlines: DataFrame | None = None,
) -> list[DataFrame]:
    """Compute indoor and outdoor totals per ``zone_osm_id`` for every ``osm_id`` in ``zones``.

    Returns one DataFrame per tag variant; the variants share the spatial joins. Callers that have
    already selected the polygons for ``zones`` can pass them as ``outlines``.
    """
    if outlines is None:
        outlines = materialize(
            get_zone_polygons(zones, polygons).select("osm_id", "way_area", "rings")
        )
    any_outdoor = reduce(or_, map(tagging.is_outdoor, tag_variants))
    outdoor_polygons = polygons.filter(any_outdoor)
    land_use_polygons = polygons.filter(tagging.is_building() | any_outdoor)
    # Variants with the same POI columns share their POI counts.
    poi_variants = {tags.poi_columns: tags for tags in tag_variants}
    commercial_candidates = polygons.filter(
        ~reduce(and_, map(tagging.is_residential, tag_variants))
    )
    zone_features, nested_shapes, *poi_counts = materialize_all(
        polygons.sparkSession,
        lambda: find_features_within_zones(zones, outlines, land_use_polygons),
        lambda: open_ground.find_nested_shapes(
            filter_near_zones(zones, outlines, outdoor_polygons)
        ),
        *(
            partial(buildings.poi_counts, commercial_candidates, points, tags)
            for tags in poi_variants.values()
        ),
    )
    poi_counts_by_columns = dict(zip(poi_variants, poi_counts, strict=True))

    def compute_totals(tags: TagLists) -> DataFrame:
        zone_buildings = buildings.select_buildings(
            zone_features, poi_counts_by_columns[tags.poi_columns], tags
        )
        outdoor_totals = open_ground.aggregate_outdoor_totals(
            open_ground.filter_outdoor_features(zone_features, tags), nested_shapes
        )
        return buildings.aggregate_indoor_totals(zone_buildings).join(
            outdoor_totals, "zone_osm_id", "full"
        )

    return [compute_totals(tags) for tags in tag_variants]


def compute_ratios_from_areas(
    zones: DataFrame, areas: DataFrame, rules: RatioRules = RatioRules()
) -> DataFrame:
    """Compute ``zone_ratios`` from ``compute_class_areas`` output covering at least the small zones."""
    indoor_suffix = "total" if rules.plain_areas else "area"
    floored_areas = areas.selectExpr(
        "zone_osm_id",
        "floor(outdoor_area) AS outdoor_area",
        f"floor(house_{indoor_suffix}) AS house_area",
        f"floor(commercial_{indoor_suffix}) AS commercial_area",
    )
    zone_areas = join_to_zones(filter_small_zones(zones), floored_areas, "left")
    if rules.plain_areas:
        zone_areas = zone_areas.fillna(0)
    ratio = weighted_ratio("outdoor_area", "commercial_area", "house_area", rules)
    return zone_areas.withColumn("ratio", ratio)


def zone_ratios(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    rules: RatioRules = RatioRules(),
) -> DataFrame:
    """Compute each small zone's three class areas, in whole square metres, and its ``ratio``."""
    (areas,) = compute_class_areas(
        filter_small_zones(zones), polygons, points, rules.tags
    )
    return compute_ratios_from_areas(zones, areas, rules)


def find_unrated_zones(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    rules: RatioRules = RatioRules(),
) -> DataFrame:
    """Find small zones whose computed ratio is null, with the first ``reason`` and the stored ratio."""
    small_zones = filter_small_zones(zones)
    (areas,) = compute_class_areas(small_zones, polygons, points, rules.tags)
    unrated_zones = compute_ratios_from_areas(zones, areas, rules).filter(
        "ratio IS NULL"
    )
    ids_with_shape = (
        get_zone_polygons(small_zones, polygons)
        .selectExpr("osm_id", "true AS is_drawn")
        .distinct()
    )
    reason = """CASE
        WHEN is_drawn IS NULL THEN 'no_shape'
        WHEN coalesce(houses, 0) = 0 THEN 'no_houses'
        WHEN commercials = 0 THEN 'no_businesses'
        WHEN features IS NULL THEN 'no_open_ground'
        ELSE 'no_areas' END"""
    return (
        small_zones.join(unrated_zones, "zone_id", "left_semi")
        .join(ids_with_shape, "osm_id", "left")
        .join(areas.withColumnRenamed("zone_osm_id", "osm_id"), "osm_id", "left")
        .selectExpr("zone_id", f"{reason} AS reason", "ratio AS stored_ratio")
    )
