"""Spatially indexed street map storage that lets a job read only the areas it needs.

Each layer is sorted along a Z-order curve, and every row stores its bounding box in four top-level
columns. Queries prune partitions by curve key, and Parquet prunes row groups and pages by bounding
box. Edits reference features by id, so a narrow secondary index, sorted by id, maps each feature to
its curve keys.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame

from dwellmap.functions import curve, geometry
from dwellmap.functions.geometry import BoundingBox
from dwellmap.primitives.scratch import materialize
from dwellmap.sources.layout import KeyRanges, cluster_ranges, aggregate_key_ranges
from dwellmap.sources.store import Store
from dwellmap.sources.tables import POINTS, POLYGONS, Table

_BOUNDS = {
    POLYGONS: geometry.bounds("rings"),
    POINTS: BoundingBox.at("x", "y").as_struct(),
}
_STORED_BOX = BoundingBox(*BoundingBox._fields)
_MAX_FILTER_BOXES = 16


class MapStore:
    """Indexed access to the ``POLYGONS`` and ``POINTS`` layers. Use ``Store.read`` for full scans."""

    def __init__(self, store: Store) -> None:
        self._store = store

    def save(self, polygons: DataFrame, points: DataFrame) -> None:
        """Overwrite both map layers and rebuild their id indexes."""

        def save_layer(layer: Table, df: DataFrame) -> None:
            self._store.overwrite(
                _spatial_index_table(layer), _add_spatial_index_columns(layer, df)
            )
            self._store.overwrite(
                _id_index_table(layer), self._store.read(_spatial_index_table(layer))
            )

        layers = {POLYGONS: polygons, POINTS: points}
        self._store.together(*(partial(save_layer, *layer) for layer in layers.items()))

    def features(self, layer: Table, ids: DataFrame) -> DataFrame:
        """Return all rows whose ``osm_id`` is in ``ids``."""
        return self._rows_at(layer, self._locate(layer, ids))

    def near(self, layer: Table, boxes: DataFrame, box_column: str) -> DataFrame:
        """Return all rows whose bounds intersect a box in the struct column ``box_column``.

        The result may include false positives.
        """
        # Grouping takes several passes, so materialize the boxes to avoid recomputing them.
        bounds = materialize(boxes.select(f"{box_column}.*")).dropna()
        indexed = bounds.selectExpr(
            "*", f"{curve.encode_curve_key(_STORED_BOX)} AS curve"
        )
        groups = aggregate_key_ranges(indexed, "curve", *_STORED_BOX.over_rows())
        ranges = (
            span for group in groups for span in curve.get_covering_ranges(*group[2:])
        )
        predicates = []
        for cluster in cluster_ranges(groups, _MAX_FILTER_BOXES):
            _, _, min_xs, min_ys, max_xs, max_ys = zip(*cluster)
            envelope = min(min_xs), min(min_ys), max(max_xs), max(max_ys)
            predicates.append(
                _STORED_BOX.meets(BoundingBox(*(f"{coord!r}D" for coord in envelope)))
            )
        keys = KeyRanges.covering("curve", ranges)
        where = " OR ".join(predicates) or "false"
        return layer.conform(
            self._store.read(_spatial_index_table(layer), keys=keys, where=where)
        )

    def replace(self, layer: Table, ids: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Replace the rows for each ``osm_id`` in ``ids`` with ``new_rows``; return the old rows."""
        index_entries = self._locate(layer, ids)
        indexed = _add_spatial_index_columns(layer, new_rows)
        old_rows = self._rows_at(layer, index_entries)
        self._store.together(
            lambda: self._store.merge(
                _spatial_index_table(layer), indexed, outdated=index_entries
            ),
            lambda: self._store.merge(
                _id_index_table(layer), indexed, outdated=ids.select("osm_id")
            ),
        )
        return old_rows

    def _locate(self, layer: Table, ids: DataFrame) -> DataFrame:
        return materialize(
            self._store.lookup(_id_index_table(layer), ids.select("osm_id"))
        )

    def _rows_at(self, layer: Table, index_entries: DataFrame) -> DataFrame:
        return layer.conform(
            self._store.lookup(_spatial_index_table(layer), index_entries)
        )


def _add_spatial_index_columns(layer: Table, df: DataFrame) -> DataFrame:
    with_bounds = layer.conform(df).selectExpr("*", f"{_BOUNDS[layer]} AS _box")
    return with_bounds.selectExpr(
        "*", "_box.*", f"{curve.encode_curve_key(BoundingBox.of('_box'))} AS curve"
    )


@cache
def _spatial_index_table(layer: Table) -> Table:
    """Define the layer's table with spatial index columns. Features are always replaced in full."""
    ddl = f"{layer.ddl}, curve bigint, {', '.join(f'{field} double' for field in BoundingBox._fields)}"
    return Table(layer.name, ddl, key=("curve", "osm_id"), sorted_by="curve")


@cache
def _id_index_table(layer: Table) -> Table:
    ddl = "osm_id bigint, curve bigint"
    return Table(f"places_of_{layer.name}", ddl, key=("osm_id",), sorted_by="osm_id")
