"""Source tables of the traceability model, read as Parquet from a folder.

The ERP tables (orders, instructions, material master, bill of materials,
processes, work centers) and the shop-floor feeds (routings, kanbans, reports,
event log, designed process) each live in ``<folder>/<name>.parquet``. Reading
is lazy: Catalyst pushes the filters and projections of the jobs down into the
Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ERP_TABLES = ("salesorder", "kanban_produceinstruction", "material", "bom", "processes", "workcenter")
FEED_TABLES = ("routing_segment", "production_kanban", "production_report", "event_log")
INTENT_TABLES = ("event_type", "event_trigger")
SOURCE_TABLES = ERP_TABLES + FEED_TABLES + INTENT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Sources:
    """Lazy accessor for the source tables of one folder: ``Sources(spark, d).bom``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        return self.table(name)
