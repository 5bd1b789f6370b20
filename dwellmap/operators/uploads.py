"""Parsing, validation and deduplication of raw phone uploads into reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions.strict_json import parse_object, raw_fields

# An ISO 8601 timestamp with second precision, followed by Z or a +HH:MM / -HH:MM offset.
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Parse ``ts`` (UTC), ``longitude`` and ``latitude``, and add a ``reason`` to invalid uploads."""
    offset_minutes_sql = """IF(substr(sent.ts, 20) = 'Z', 0,
        int(substr(sent.ts, 20, 3)) * 60 + int(substr(sent.ts, 20, 1) || substr(sent.ts, 24)))"""
    utc_ts_sql = f"""IF(sent.ts RLIKE r'{_TIME_PATTERN}',
        try_cast(left(sent.ts, 19) AS TIMESTAMP_NTZ) - INTERVAL '1' MINUTE * {offset_minutes_sql}, NULL)"""
    reason_sql = f"""CASE
        WHEN sent IS NULL OR raw.fault IS NOT NULL THEN 'body is not a JSON object'
        WHEN ts IS NULL THEN 'ts is not a real time with an offset'
        WHEN NOT {_is_valid_coordinate_sql("lon", 180)} THEN 'lon is not a longitude'
        WHEN NOT {_is_valid_coordinate_sql("lat", 90)} THEN 'lat is not a latitude' END"""
    return (
        uploads.selectExpr(
            "*",
            f"{parse_object('body', 'ts string, lon variant, lat variant')} AS sent",
            f"{raw_fields('body', 'lon', 'lat')} AS raw",
        )
        .selectExpr("*", f"{utc_ts_sql} AS ts")
        .selectExpr(
            *uploads.columns,
            "ts",
            "try_cast(sent.lon AS DECIMAL(10, 7)) AS longitude",
            "try_cast(sent.lat AS DECIMAL(10, 7)) AS latitude",
            f"{reason_sql} AS reason",
        )
    )


def get_invalid_uploads(validated_uploads: DataFrame) -> DataFrame:
    """Return the invalid rows from ``validate_uploads``."""
    return validated_uploads.filter("reason IS NOT NULL")


def get_valid_uploads(validated_uploads: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_uploads``. Each row is one version of report ``id``."""
    return (
        validated_uploads.filter("reason IS NULL")
        .drop("reason")
        .withColumnRenamed("report_id", "id")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate reports by ``id``, keeping the most recently received version.

    Ties are broken by the greatest body, zone and user, so the result is deterministic regardless
    of arrival order.
    """
    version_struct = (
        "struct(received_at, body, zone_id, user_id, ts, longitude, latitude)"
    )
    return (
        versions.groupBy("id")
        .agg(F.expr(f"max({version_struct}) AS latest"))
        .select("id", "latest.*")
    )


def _is_valid_coordinate_sql(field: str, max_abs: int) -> str:
    """Build a predicate accepting an in-range number, or a missing or null value (no GPS fix)."""
    is_number = f"schema_of_variant(sent.{field}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    in_range = f"abs(try_cast(sent.{field} AS DOUBLE)) <= {max_abs}"
    return f"(raw.{field} IS NULL OR ({is_number} AND {in_range}) IS TRUE)"
