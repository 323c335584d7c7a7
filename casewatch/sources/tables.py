"""Job inputs: named tables read with their declared schemas."""

from __future__ import annotations

import logging
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from casewatch.codes import DEFAULT_LISTS
from casewatch.schemas import SCHEMAS, to_ddl
from casewatch.sources.versions import VersionedTables

log = logging.getLogger(__name__)

# Raw feeds and their keys. Parsing is expensive, so even a single small file is repartitioned across all cores.
RAW_FEEDS = {
    "raw_reports": ["record_id"],
    "response_pages": ["batch_id", "page_no", "attempt"],
}


class Tables:
    """Provides access to tables by name, as in `tables.drugs` or `tables["drugs"]`.

    A DataFrame passed by keyword takes precedence. Otherwise the table is read from the first folder that has it,
    either from a store pinned to one version or from `<name>.parquet`. The two lookup lists have built-in defaults.
    """

    def __init__(self, spark: SparkSession, *folders: str, **overrides: DataFrame):
        self.spark = spark
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}
        self._folders = [VersionedTables(spark, folder) for folder in folders]
        self._versions = [folder.current() for folder in self._folders]

    def locations(self, name: str) -> list[str]:
        """Return the URIs a table is read from, or an empty list if it is overridden or has no files."""
        if name in self._given:
            return []
        for folder, version in zip(self._folders, self._versions):
            if name in version.folders:
                return [
                    folder.files.absolute(folder.path(data_folder))
                    for data_folder in version.folders[name]
                ]
            if folder.files.exists(parquet_path := folder.path(f"{name}.parquet")):
                return [folder.files.absolute(parquet_path)]
        return []

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy pinned to the same versions, with the given tables overridden."""
        updated = copy(self)
        updated._given, updated._opened = self._given | overrides, {}
        return updated

    def __contains__(self, name: str) -> bool:
        return name in self._given or bool(self.locations(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            return _cast_to_schema(self._given[name], name)
        locations = self.locations(name)
        if locations:
            df = self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(*locations)
            return (
                ensure_min_partitions(df, *RAW_FEEDS[name]) if name in RAW_FEEDS else df
            )
        if name in DEFAULT_LISTS:
            log.warning("the source has no %s, so the default list is used", name)
            return self.spark.createDataFrame(
                DEFAULT_LISTS[name], to_ddl(SCHEMAS[name])
            )
        raise FileNotFoundError(
            f"no table {name} in {[folder.root for folder in self._folders]}"
        )


Source = str | Tables


def open_tables(spark: SparkSession, source: Source, slug: str | None = None) -> Tables:
    """Open a folder as `Tables`, or reuse an existing instance. A `slug`, watched or not, replaces the watchlist."""
    tables = source if isinstance(source, Tables) else Tables(spark, str(source))
    if slug is None:
        return tables
    matching_entries = tables.watchlist.where(col("slug") == slug)
    entry = matching_entries.agg(
        coalesce(F.min("ord"), lit(0)).alias("ord"),
        coalesce(F.min("slug"), lit(slug)).alias("slug"),
        F.min("label").alias("label"),
    )
    return tables.replacing(watchlist=entry)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Ensure a file scan has at least one partition per core. Large tables already do and are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SCHEMAS[name].items()
        )
    )
