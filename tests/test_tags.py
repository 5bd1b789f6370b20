"""Tag classification tests. Every value is listed explicitly to catch accidental removals."""

from dwellmap.operators.buildings import select_poi_points
from dwellmap.operators.landuse import classify_polygons
from dwellmap.sources.tables import POINTS, POLYGONS
from tests.support import assert_same_rows, make_df

# Expected polygon flags, in order: building, residential, outdoor, division.
BUILDING = (True, False, False, False)
HOME = (True, True, False, False)
OUTDOOR = (False, False, True, False)
DIVISION = (False, False, False, True)
NO_FLAGS = (False, False, False, False)

# Tag values by (column, expected flags), including near misses that must not match.
CLASSES = {
    (
        "building",
        HOME,
    ): """house apartment detached semidetached terraced condominium dormitory
        bungalow chalet cabin cottage duplex flat houseboat hut maisonette mansion mews mobile_home
        semidetached_house terraced_house retirement_home town_house villa yurt""",
    ("building", BUILDING): "yes no apartments House house;garage",
    (
        "leisure",
        OUTDOOR,
    ): """park beach_resort dog_park fishing garden marina golf_course
        miniature_golf nature_reserve outdoor_seating pitch playground resort slipway sports_centre
        sports_center stadium summer_camp swimming_area track picinc picnic_site""",
    ("leisure", NO_FLAGS): "picnic Park parks",
    (
        "landuse",
        OUTDOOR,
    ): """farmland farmyard flowerbed forest meadow orcahrd vineyard aquaculture
        basin resevoir salt_pond grass plant_nursery recreation_ground religious village_green
        winter_sports greenfield greenfield_site""",
    ("landuse", NO_FLAGS): "orchard reservoir allotments old_greenfield",
    (
        "tourism",
        OUTDOOR,
    ): "camp_pitch camp_site caravan_site picnic_site theme_park zoo",
    ("place", OUTDOOR): "farm square",
    ("place", DIVISION): "neighbourhood county municipality",
    ("place", NO_FLAGS): "suburb neighborhood",
    ("boundary", DIVISION): "administrative postal_code",
    ("area", OUTDOOR): "yes",
    ("area", NO_FLAGS): "no",
    ("natural_tag", OUTDOOR): "wood anything",
}


def test_tag_values_map_to_expected_classes(spark):
    cases = [
        (column, v, flags)
        for (column, flags), text in CLASSES.items()
        for v in text.split()
    ]
    polygons = [
        {"osm_id": n, column: value} for n, (column, value, _) in enumerate(cases)
    ]
    classes = classify_polygons(make_df(spark, POLYGONS, polygons)).drop("part_no")
    assert_same_rows(classes, [(n, *flags) for n, (*_, flags) in enumerate(cases)])


def test_selects_points_with_any_poi_tag(spark):
    columns = "amenity shop leisure office tourism sport religion historic".split()
    points = [{"osm_id": n, column: ""} for n, column in enumerate(columns)] + [
        {"osm_id": 9}
    ]
    assert_same_rows(
        select_poi_points(make_df(spark, POINTS, points)).select("point_id"),
        zip(range(8)),
    )
