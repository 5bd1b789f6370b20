"""Input table definitions: schemas and storage partitioning."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Partitioning:
    """A partition column computed by ``expression``, a SQL expression over column ``source``."""

    column: str
    expression: str
    source: str


def partition_by_date(column: str, source: str) -> Partitioning:
    """Partition by date, so that jobs read and rewrite only the dates they need."""
    return Partitioning(column, f"CAST({source} AS DATE)", source)


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and optional partitioning.

    Incrementally updated tables also have a ``key``: the columns that upserts match on. The key
    need not be unique, but it must determine the partition.

    Tables used for lookups are ``sorted_by`` an integer column, which must be part of the key if
    there is one. Without explicit partitioning, they are range-partitioned on that column, and the
    ranges are split as the table grows.
    """

    name: str
    ddl: str
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()
    sorted_by: str | None = None
    has_bloom_filter: bool = False

    @property
    def has_key_ranges(self) -> bool:
        return self.partitioning is None and self.sorted_by is not None

    @property
    def has_partitions(self) -> bool:
        return self.partitioning is not None or self.has_key_ranges

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, raising ``SchemaError`` if any is missing or mistyped."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return df if df.columns == self.columns else df.selectExpr(*self.columns)


class SchemaError(ValueError):
    """Raised when data doesn't match a table's declared schema."""


class Source(Protocol):
    """Interface for reading tables from a data source."""

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


def string_columns_ddl(columns: Iterable[str]) -> str:
    """Return the DDL for a list of string columns."""
    return ", ".join(f"{column} string" for column in columns)


RINGS_TYPE = "array<array<struct<x:double,y:double>>>"

# Tag columns of the polygon and point layers, and the OSM tag key for each column.
POLYGON_TAGS = (
    "name building boundary leisure area place tourism landuse natural_tag".split()
)
POINT_TAGS = "amenity shop leisure office tourism sport religion historic".split()
TAG_KEYS = {column: column.removesuffix("_tag") for column in POLYGON_TAGS + POINT_TAGS}

REPORTS = Table(
    "reports",
    """id bigint, longitude decimal(10,7), latitude decimal(10,7), user_id bigint, zone_id bigint,
    ts timestamp_ntz""",
    partition_by_date("report_date", "ts"),
    key=("id", "user_id", "ts"),
    sorted_by="user_id",
    has_bloom_filter=True,
)
APP_USERS = Table(
    "app_users",
    """user_id bigint, settings string, last_interaction timestamp_ntz, account_ref string,
    session_ref string, last_zone_id bigint""",
)
ZONES = Table(
    "zones",
    """zone_id bigint, ratio double, has_children boolean, live_count bigint, name string,
    osm_id bigint, is_relation boolean, is_big boolean""",
)
ZONE_EDGES = Table("zone_edges", "edge_id bigint, parent_id bigint, child_id bigint")
SCORE_LOG = Table(
    "score_log",
    "log_id bigint, zone_id bigint, score double, score_date date",
    partition_by_date("score_date", "score_date"),
)
POLYGONS = Table(
    "polygons",
    f"osm_id bigint, part_no int, rings {RINGS_TYPE}, way_area double, {string_columns_ddl(POLYGON_TAGS)}",
    key=("osm_id",),
)
POINTS = Table(
    "points",
    f"osm_id bigint, x double, y double, {string_columns_ddl(POINT_TAGS)}",
    key=("osm_id",),
)
REPORT_UPLOADS = Table(
    "report_uploads",
    "report_id bigint, user_id bigint, zone_id bigint, received_at timestamp_ntz, body string",
)
MAP_CHANGES = Table(
    "map_changes",
    """change_id bigint, osm_id bigint, layer string, verb string, changed_at timestamp_ntz,
    geojson string, tags string""",
)
ZONE_FACTORS = Table(
    "zone_factors",
    "zone_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, cause string, factor double",
)
USER_REVIEWS = Table(
    "user_reviews",
    "review_id bigint, user_id bigint, verdict string, reviewed_at timestamp_ntz",
)
ERASURE_REQUESTS = Table(
    "erasure_requests", "request_id bigint, user_id bigint, requested_at timestamp_ntz"
)
