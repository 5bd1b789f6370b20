"""The containment join must not collect edges that cannot affect the result."""

from dwellmap.primitives import spatial
from dwellmap.sources.tables import RINGS_TYPE
from tests.metering import measure_step
from tests.support import assert_same_rows, circle, make_df, collect_sorted_rows


def test_identical_polygons_match_without_edge_checks(spark, monkeypatch):
    captured_patches = []
    original_patches = spatial._patches

    def spy_patches(*args, **kwargs):
        captured_patches.append(original_patches(*args, **kwargs))
        return captured_patches[-1]

    monkeypatch.setattr(spatial, "_patches", spy_patches)
    parks = [(n, [circle(20 * n, 50, x=1000 * n)]) for n in (1, 2, 3)]
    inner, outer = (
        make_df(spark, f"{name} int, rings {RINGS_TYPE}", parks * 2) for name in "ab"
    )
    assert_same_rows(
        spatial.join_polygons_within(inner, outer), [(1, 1), (2, 2), (3, 3)]
    )
    assert captured_patches[0].filter("size(_patch.edges) > 0").isEmpty()


def test_outer_polygons_are_not_shuffled_per_edge(spark):
    # Each park has 400 edges and a hole. One lawn lies inside the park; another encloses the hole.
    centres = {n: 3000 * n for n in range(5)}
    parks = [
        (n, [circle(400, 900, x=x), circle(40, 50, x=x)]) for n, x in centres.items()
    ]
    lawns = [(n, [circle(8, 100, x=x + 500)]) for n, x in centres.items()]
    lawns += [(-1, [circle(8, 100, x=x)]) for x in centres.values()]
    benches = [
        (n, float(x + offset), 1.0)
        for n, x in centres.items()
        for offset in (0, 500, 901)
    ]
    outer = make_df(spark, f"park int, rings {RINGS_TYPE}", parks)
    polygon_matches = spatial.join_polygons_within(
        make_df(spark, f"lawn int, rings {RINGS_TYPE}", lawns), outer
    )
    point_matches = spatial.join_points_within(
        make_df(spark, "bench int, x double, y double", benches), outer
    )
    for metrics in (
        measure_step(spark, lambda: collect_sorted_rows(polygon_matches)),
        measure_step(
            spark, lambda: collect_sorted_rows(point_matches.select("bench", "park"))
        ),
    ):
        assert sorted(metrics.result) == [(n, n) for n in centres]
        assert metrics.rows_shuffled < 400 * len(parks) / 2
