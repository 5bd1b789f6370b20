"""Spherical Mercator projection between reported longitude/latitude and map metres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0


def has_valid_position() -> Column:
    """Test whether a report can be projected. Phones without a GPS fix send nulls or (0, 0)."""
    return F.expr(
        """(abs(longitude) <= 180 AND abs(latitude) <= 85 AND (longitude != 0 OR latitude != 0))
        IS TRUE"""
    )


def projected_coordinates() -> dict[str, Column]:
    """Return the projected ``x`` and ``y`` columns, in map metres, for a valid position."""
    return {
        "x": F.expr(f"{EARTH_RADIUS}D * radians(longitude)"),
        "y": F.expr(f"{EARTH_RADIUS}D * ln(tan(pi() / 4 + radians(latitude) / 2))"),
    }


def project_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with an invalid position and project the rest to ``x`` and ``y`` in map metres."""
    valid_reports = reports.filter(has_valid_position())
    return valid_reports.withColumns(projected_coordinates()).drop(
        "longitude", "latitude"
    )


def longitude_sql(x: str) -> str:
    """Return SQL that converts a projected ``x`` to longitude."""
    return f"degrees({x} / {EARTH_RADIUS}D)"


def latitude_sql(y: str) -> str:
    """Return SQL that converts a projected ``y`` to latitude."""
    return f"degrees(2 * atan(exp({y} / {EARTH_RADIUS}D)) - pi() / 2)"
