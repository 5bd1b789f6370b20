"""Predicates on map tags, written as simple comparisons to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmap.rules import TagLists


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_building() -> Column:
    """Test whether a feature is a building. Any non-null ``building`` tag counts, even "no"."""
    return F.col("building").isNotNull()


def is_residential(tags: TagLists = TagLists()) -> Column:
    """Test whether a building is tagged as residential."""
    return F.col("building").isin(*tags.residential)


def is_outdoor(tags: TagLists = TagLists()) -> Column:
    """Test whether a polygon is an outdoor area. Buildings and boundaries are excluded."""
    outdoor_conditions = [
        F.col("leisure").isin(*tags.outdoor_leisure),
        F.col("landuse").isin(*tags.outdoor_landuse),
        *(
            F.col("landuse").startswith(prefix)
            for prefix in tags.outdoor_landuse_prefixes
        ),
        F.col("tourism").isin(*tags.outdoor_tourism),
        F.col("place").isin(*tags.outdoor_places),
        F.col("area") == "yes",
        F.col("natural_tag").isNotNull(),
    ]
    return (
        F.col("building").isNull()
        & F.col("boundary").isNull()
        & _any_of(outdoor_conditions)
    )


def is_admin_division(tags: TagLists = TagLists()) -> Column:
    """Test whether a polygon is an administrative division."""
    has_place_tag = F.col("place").isin(*tags.division_places)
    return has_place_tag | F.col("boundary").isin(*tags.division_boundaries)


def is_point_of_interest(tags: TagLists = TagLists()) -> Column:
    """Test whether a point is a point of interest, such as a shop or an office."""
    return _any_of(F.col(name).isNotNull() for name in tags.poi_columns)
