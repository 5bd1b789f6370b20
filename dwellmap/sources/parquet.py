"""Read input tables from a folder with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.sources.files import FileSystemClient
from dwellmap.sources.tables import Table


class ParquetFolder:
    """A read-only source that validates every table against its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: Table) -> bool:
        return f"{table.name}.parquet" in FileSystemClient(
            self.spark, self.folder
        ).names(".")

    def read(self, table: Table) -> DataFrame:
        # Passing the schema to the reader would silently fill missing columns with nulls.
        return table.conform(
            self.spark.read.parquet(f"{self.folder}/{table.name}.parquet")
        )


def load(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Load one table from a folder."""
    return ParquetFolder(spark, folder).read(table)


def load_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Load tables from a folder concurrently and return them in the requested order."""
    return run_concurrently(
        spark, *(partial(load, spark, folder, table) for table in tables)
    )
