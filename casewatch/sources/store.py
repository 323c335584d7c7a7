"""The report store: reports, patients, drugs, reactions and the audit log, which are always committed together."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from casewatch.schemas import (
    AUDIT_LOG_SCHEMA,
    REPORT_TABLES,
    SCHEMAS,
    STORE_TABLES,
    primary_key,
)
from casewatch.session import parallel_map
from casewatch.sources import versions
from casewatch.sources.files import unique_name
from casewatch.sources.parts import (
    BORROWED_PARTITION_ID,
    PartitionSizes,
    equal_width_partitions,
    first_id,
    get_partition_lower_bounds,
    partition_for_id,
    target_partition_size,
    get_partition_sizes,
    find_mergeable_partitions,
)
from casewatch.sources.scratch import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup,
    materialize,
    new_scratch_path,
    unseen,
)
from casewatch.sources.tables import Tables
from casewatch.sources.versions import Version, VersionedTables, empty_frame

PRIMARY_KEYS = tuple(primary_key(table) for table in STORE_TABLES)

# Schemas of the append-only tables.
_LOG_SCHEMAS = {
    "etl_runs": AUDIT_LOG_SCHEMA,
    "rejects": SCHEMAS["rejects"],
    "barred": {"safety_report_id": "string"},
}


class Store(VersionedTables):
    """The report store at `root`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or new_scratch_path(spark, "store"))

    def exists(self) -> bool:
        return self.current().number > 0

    def tables(self) -> Tables:
        """Return a snapshot of all tables that is isolated from later changes."""
        return Tables(self.spark, self.root)

    def audit_log(self) -> DataFrame:
        """Return etl_runs with each run's load name, batch id and error count."""
        return self.read(self.current().folders.get("etl_runs", []), AUDIT_LOG_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return the records rejected by loads, with their original payloads and validation errors."""
        return self.read(self.current().folders.get("rejects", []), SCHEMAS["rejects"])

    def reset(self) -> Store:
        """Replace the store's contents with the five empty tables, using their declared schemas."""
        version = self._rewritten(
            {table: empty_frame(self.spark, SCHEMAS[table]) for table in STORE_TABLES}
        )
        self.publish(_with_last_keys(version, dict.fromkeys(PRIMARY_KEYS, 0)))
        return self

    def copy_from(self, tables: Tables) -> Store:
        """Replace the store's contents with a copy of the given tables."""
        self.publish(self._rewritten({table: tables[table] for table in STORE_TABLES}))
        return self

    def or_empty(self) -> Store:
        """Return this store, initializing it with empty tables if it doesn't exist yet."""
        return self if self.exists() else self.reset()

    def or_working_copy(self, tables: Tables) -> Store:
        """Return this store, initializing it as a shallow clone of `tables` if it doesn't exist yet.

        Data files are immutable, so the clone references them instead of copying. The source tables are never modified.
        """
        if not self.exists():
            self.publish(
                Version(
                    folders={
                        table: self._borrow(tables, table) for table in STORE_TABLES
                    }
                )
            )
        return self

    def barred_ids(self, version: Version | None = None) -> DataFrame:
        """Return the permanently withdrawn ids, which are excluded from all future loads."""
        return self.read(
            (version or self.current()).folders.get("barred", []),
            _LOG_SCHEMAS["barred"],
        )

    def withdraw(self, requests: DataFrame, lasting: bool = False) -> None:
        """Delete reports and their child rows by `safety_report_id`. If `lasting`, block the ids from future loads."""
        # Record the maximum keys first so that the keys of deleted reports are never reused.
        version = updated = self.with_last_keys(self.current())
        requested_ids = materialize_lookup(
            requests.select("safety_report_id").dropna().distinct()
        )
        reports = self.read(version.folders["reports"], SCHEMAS["reports"])
        folder = new_scratch_path(self.spark, "withdrawn")
        withdrawn_ids = materialize(
            reports.join(requested_ids, "safety_report_id").select("report_id"), folder
        )
        if old_partitions := self.parts_holding(version, withdrawn_ids):
            # A broadcast join keeps the rows clustered by partition.
            is_clustered = (
                BORROWED_PARTITION_ID not in old_partitions
                and is_broadcastable(self.spark, folder)
            )
            new_partitions = self.successors(version, old_partitions)
            updated = self._rewriting(
                version,
                old_partitions,
                new_partitions,
                broadcast_if_small(withdrawn_ids, folder),
                is_clustered,
            )
            updated = _with_last_keys(updated, version.notes["last_keys"])
        if (
            lasting
            and not (
                new_barred_ids := unseen(requested_ids, self.barred_ids(version))
            ).isEmpty()
        ):
            updated = updated.adding({"barred": self.stage("barred", new_barred_ids)})
        if updated is not version:
            self.publish(self.tidied(updated))

    def compact(self) -> None:
        """Merge small adjacent partitions and small log folders, and rewrite borrowed files into this store.

        The data is unchanged, and partitions and folders that are already large are not rewritten.
        """
        version = self.with_last_keys(self.current())
        if BORROWED_PARTITION_ID in get_partition_lower_bounds(version):
            version = self._rewriting(
                version,
                {BORROWED_PARTITION_ID},
                self.successors(version, {BORROWED_PARTITION_ID}),
            )
        self.publish(self.tidied(version, limit=1))

    def tidied(self, version: Version, limit: int | None = None) -> Version:
        """Return the version with small partitions and folders compacted if there are more than `limit`. This runs
        at the end of every change, so the folder list stays short regardless of the number of small loads.
        """
        partition_sizes = get_partition_sizes(version)
        merge_groups = find_mergeable_partitions(partition_sizes)
        if sum(map(len, merge_groups)) > (limit or versions.MAX_SMALL_FOLDERS):
            merged_sizes = {
                group[0]: sum(partition_sizes[bound] for bound in group)
                for group in merge_groups
            }
            version = self._rewriting(version, set().union(*merge_groups), merged_sizes)
        # Don't compact the run folders of unfinished loads, because a restart needs to find them.
        open_load_folders = version.notes.get("open_loads", {}).values()
        for table, schema in _LOG_SCHEMAS.items():
            version = self.merging_small(
                version, table, schema, open_load_folders, limit
            )
        return version

    def parts_holding(self, version: Version, reports: DataFrame) -> set[int]:
        """Return the lower bounds of the partitions that contain the given stored reports, by `report_id`."""
        lower_bounds = reports.selectExpr(
            partition_for_id("report_id", get_partition_lower_bounds(version))
        ).distinct()
        return {bound for (bound,) in lower_bounds.collect()}

    def successors(self, version: Version, old_partitions: set[int]) -> PartitionSizes:
        """Return the target partitions for a rewrite. Existing ranges are kept, and borrowed files get new ones."""
        sizes = get_partition_sizes(version)
        new_partitions = {
            bound: sizes[bound] for bound in old_partitions - {BORROWED_PARTITION_ID}
        }
        if BORROWED_PARTITION_ID in old_partitions:
            borrowed = self.read_parts(version, "reports", {BORROWED_PARTITION_ID})
            min_id, max_id, count = borrowed.selectExpr(
                "min(report_id)", "max(report_id)", "count(report_id)"
            ).first()
            new_partitions |= equal_width_partitions(
                min_id,
                max_id,
                count,
                target_partition_size(count + sum(sizes.values())),
            ) or {0: 0}
        return new_partitions

    def read_parts(
        self, version: Version, table: str, lower_bounds: set[int]
    ) -> DataFrame:
        return self.read(
            [
                folder
                for folder in version.folders[table]
                if first_id(folder) in lower_bounds
            ],
            SCHEMAS[table],
        )

    def write_parts(
        self,
        df: DataFrame,
        partitions: PartitionSizes,
        folder: str,
        is_clustered: bool = False,
    ) -> None:
        """Write report table rows to a new folder, with one subfolder per non-empty partition.

        Set `is_clustered` to skip the shuffle when the rows come directly from the files of these same partitions.
        """
        partitioned = df.selectExpr(
            "*", f"{partition_for_id('report_id', partitions)} AS first_id"
        )
        partitioned = (
            partitioned if is_clustered else partitioned.hint("rebalance", "first_id")
        )
        partitioned.sortWithinPartitions("first_id", "report_id").write.partitionBy(
            "first_id"
        ).parquet(self.path(folder))

    def swapping_parts(
        self,
        version: Version,
        old_partitions: set[int],
        new_partitions: PartitionSizes,
        staged_folders: dict[str, str],
    ) -> Version:
        """Return a version in which each table's `old_partitions` are replaced by its staged `write_parts` output."""
        folders = {}
        for table, folder in staged_folders.items():
            retained_folders = [
                path
                for path in version.folders[table]
                if first_id(path) not in old_partitions
            ]
            names = sorted(
                name
                for name in self.files.names_in(self.path(folder))
                if name.startswith("first_id=")
            )
            folders[table] = retained_folders + [
                f"{folder}/{name}" for name in names
            ] or [self._stage_empty(table)]
        sizes = {
            bound: size
            for bound, size in get_partition_sizes(version).items()
            if bound not in old_partitions
        } | new_partitions
        updated = version.noting(
            parts={str(bound): size for bound, size in sizes.items()}
        )
        return replace(updated, folders=version.folders | folders)

    def stage_all(self, dfs: dict[str, DataFrame]) -> dict[str, str]:
        """Stage multiple tables concurrently."""
        return dict(
            zip(
                dfs,
                parallel_map(
                    self.spark, lambda table: self.stage(table, dfs[table]), dfs
                ),
            )
        )

    def with_last_keys(self, version: Version) -> Version:
        """Record the high-water mark of each surrogate key so that new keys can start above it.

        Foreign keys are included, since a new report could otherwise match orphaned child rows. Only folders added
        since the high-water marks were last recorded are scanned.
        """
        last_keys = dict(version.notes.get("last_keys", dict.fromkeys(PRIMARY_KEYS, 0)))
        scanned_folders = set(version.notes.get("measured_folders", []))
        scans = []
        for table in STORE_TABLES:
            if folders := [
                folder
                for folder in version.folders[table]
                if folder not in scanned_folders
            ]:
                key_exprs = [
                    key if key in SCHEMAS[table] else f"0L AS {key}"
                    for key in PRIMARY_KEYS
                ]
                scans.append(self.read(folders, SCHEMAS[table]).selectExpr(*key_exprs))
        if scans:
            max_keys = (
                reduce(DataFrame.union, scans)
                .selectExpr(*(f"max({key})" for key in PRIMARY_KEYS))
                .first()
            )
            last_keys = {
                key: max(last_keys[key], max_value or 0)
                for key, max_value in zip(PRIMARY_KEYS, max_keys)
            }
        return _with_last_keys(version, last_keys)

    def _rewriting(
        self,
        version: Version,
        old_partitions: set[int],
        new_partitions: PartitionSizes,
        deleted_ids: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> Version:
        def rewrite_table(table: str) -> str:
            df = self.read_parts(version, table, old_partitions)
            folder = f"{table}/{unique_name('rows')}"
            remaining = (
                df
                if deleted_ids is None
                else df.join(deleted_ids, "report_id", "left_anti").select(*df.columns)
            )
            self.write_parts(remaining, new_partitions, folder, is_clustered)
            return folder

        staged_folders = dict(
            zip(REPORT_TABLES, parallel_map(self.spark, rewrite_table, REPORT_TABLES))
        )
        return self.swapping_parts(
            version, old_partitions, new_partitions, staged_folders
        )

    def _stage_empty(self, table: str) -> str:
        return self.stage(table, empty_frame(self.spark, SCHEMAS[table]))

    def _borrow(self, tables: Tables, table: str) -> list[str]:
        if table == "etl_runs" and table not in tables:
            return [self._stage_empty(table)]
        return tables.locations(table) or [self.stage(table, tables[table])]

    def _rewritten(self, dfs: dict[str, DataFrame]) -> Version:
        return Version(self.current().number).replacing(self.stage_all(dfs))


def _with_last_keys(version: Version, last_keys: dict[str, int]) -> Version:
    folders = [folder for table in STORE_TABLES for folder in version.folders[table]]
    return version.noting(last_keys=last_keys, measured_folders=folders)
