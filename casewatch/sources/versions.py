"""Atomic commits across multiple Parquet tables.

New rows are staged in new folders that are not yet visible to readers. A small JSON manifest then lists the folders
that make up each table. Readers use the latest manifest, so they see all of a commit or none of it, and a failed
job leaves no partial writes visible. Data is never overwritten or deleted. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import to_ddl
from casewatch.sources.files import Files, unique_name

# An append-only table may accumulate this many folders below this size before they are compacted.
MAX_SMALL_FOLDERS, SMALL_BYTES = 16, 256 << 20


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version after this one read the tables."""


@dataclass(frozen=True)
class Version:
    """A manifest of each table's folders and the metadata (`notes`) committed with them. Version 0 has no file."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def replacing(self, folders: dict[str, str]) -> Version:
        return replace(
            self,
            folders=self.folders
            | {table: [folder] for table, folder in folders.items()},
        )

    def adding(self, folders: dict[str, str]) -> Version:
        appended = {
            table: [*self.folders.get(table, []), folder]
            for table, folder in folders.items()
        }
        return replace(self, folders=self.folders | appended)

    def without(self, table: str, *folders: str | None) -> Version:
        excluded = set(folders)
        remaining = [
            folder for folder in self.folders.get(table, []) if folder not in excluded
        ]
        return replace(self, folders=self.folders | {table: remaining})

    def noting(self, **notes: Any) -> Version:
        return replace(self, notes=self.notes | notes)


def empty_frame(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    columns = [f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in schema.items()]
    return spark.range(0, numPartitions=1).selectExpr(*columns)


class VersionedTables:
    """Reads and writes the versioned tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, root)
        self._versions = f"{self.root}/_versions"

    def _newest_number(self) -> int:
        """Find the latest version number. Numbers have no gaps, so binary search avoids listing every manifest."""
        low, high = 0, 1
        while self.files.exists(f"{self._versions}/{high}.json"):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(f"{self._versions}/{mid}.json"):
                low = mid
            else:
                high = mid
        return low

    def current(self) -> Version:
        number = self._newest_number()
        return (
            Version(
                **json.loads(self.files.read_text(f"{self._versions}/{number}.json"))
            )
            if number
            else Version()
        )

    def path(self, folder: str) -> str:
        """Resolve a folder path. Managed folders are relative so the root can be moved; external ones are URIs."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def read(self, folders: list[str], schema: dict[str, str]) -> DataFrame:
        if not folders:
            # The filter lets Spark optimize away joins with this DataFrame; an empty range alone does not.
            return empty_frame(self.spark, schema).where("false")
        return self.spark.read.schema(to_ddl(schema)).parquet(*map(self.path, folders))

    def stage(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder, which stays invisible until a published version lists it."""
        folder = f"{table}/{unique_name('rows')}"
        rows.write.parquet(self.path(folder))
        return folder

    def merging_small(
        self,
        version: Version,
        table: str,
        schema: dict[str, str],
        keep: Collection[str] = (),
        limit: int | None = None,
    ) -> Version:
        """Return the version with small folders compacted if there are more than `limit`. Skips folders in `keep`."""
        limit = limit or MAX_SMALL_FOLDERS
        folders = version.folders.get(table, [])
        if len(folders) <= limit:
            return version
        small_folders = [
            f
            for f in folders
            if f not in keep and self.files.bytes_in(self.path(f)) < SMALL_BYTES
        ]
        if len(small_folders) <= limit:
            return version
        compacted_folder = self.stage(
            table, self.read(small_folders, schema).hint("rebalance")
        )
        return version.without(table, *small_folders).adding({table: compacted_folder})

    def publish(self, changed: Version) -> Version:
        """Commit `changed` as the next version. It must be derived from the current version."""
        version = replace(changed, number=changed.number + 1)
        try:
            self.files.publish(
                self._versions,
                f"{version.number}.json",
                json.dumps(asdict(version), indent=1).encode(),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {changed.number}"
            ) from error
        return version
