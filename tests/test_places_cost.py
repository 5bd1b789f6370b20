"""Frequent-place clustering must not replicate every grid cell to all of its neighbours."""

import math

from dwellmap.functions.projection import EARTH_RADIUS
from dwellmap.operators import places
from tests.metering import measure_step
from tests.support import at, make_df, collect_sorted_rows

REPORTS_DDL = (
    "id bigint, user_id bigint, ts timestamp_ntz, longitude double, latitude double"
)


def test_neighbour_search_shuffles_few_rows_per_cell(spark, monkeypatch):
    street = [(20 * step + 1, 1) for step in range(-100, 100) for _ in range(4)]
    # Two reports at one location are too few to form a place, however often they are compared.
    points = street + [(1, 500)] * 2
    coordinates = ([math.degrees(v / EARTH_RADIUS) for v in point] for point in points)
    reports_df = make_df(
        spark,
        REPORTS_DDL,
        [(n, 1, at(0), *position) for n, position in enumerate(coordinates)],
    )
    shuffle_counts = []
    original_neighbouring_cells = places._neighbouring_cells

    def spy_neighbouring_cells(cells_df):
        shuffle_counts.append(
            measure_step(
                spark, original_neighbouring_cells(cells_df).toArrow
            ).rows_shuffled
        )
        return original_neighbouring_cells(cells_df)

    monkeypatch.setattr(places, "_neighbouring_cells", spy_neighbouring_cells)
    assert collect_sorted_rows(
        places.find_frequent_places(reports_df).select("place_id", "reports")
    ) == [(0, len(street))]
    assert shuffle_counts[0] < 5 * len(set(street))
