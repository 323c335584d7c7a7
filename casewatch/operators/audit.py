"""Load audit log: one run per batch, which transitions from `started` to `complete` or `error`."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casewatch.codes import ENDPOINT
from casewatch.functions import exprs
from casewatch.operators.numbering import reserve_slots, surrogate_key
from casewatch.schemas import AUDIT_LOG_SCHEMA
from casewatch.sources.store import Store
from casewatch.sources.versions import Version

log = logging.getLogger(__name__)


class LoadAudit:
    """Tracks the runs of one load. Open runs are stored in a dedicated folder that is replaced on each update."""

    def __init__(self, store: Store, name: str, sequence: int):
        self._store = store
        self._name = name
        self._sequence = sequence
        self.label = f"{name}#{sequence}"

    def is_complete(self) -> bool:
        return (
            self._store.current().notes.get("complete_loads", {}).get(self._name, -1)
            >= self._sequence
        )

    def runs(self) -> DataFrame:
        """Read this load's runs from the audit log."""
        return self._store.audit_log().where(col("load_name") == self.label)

    def open_runs(self, version: Version) -> DataFrame:
        """Read this load's runs from a version in which they are still open, without scanning the full log."""
        return self._store.read([self._open_folder(version)], AUDIT_LOG_SCHEMA)

    def start(self, records: DataFrame, batches: DataFrame | None) -> Version:
        """Publish the runs as `started`, reusing those of an earlier, unfinished attempt if there is one."""
        version = self._store.with_last_keys(self._store.current())
        runs = (
            self.open_runs(version)
            if self._open_folder(version)
            else self._new_runs(version, records, batches)
        )
        return self._publish_open(version, runs, "started", None)

    def completed_runs(self, version: Version, outcomes: DataFrame) -> DataFrame:
        """Build the final audit rows. `outcomes` has `batch_id` and `rejected` for each record that was not skipped."""
        counts = outcomes.groupBy("batch_id").agg(
            *exprs("count_if(NOT rejected) AS loaded", "count_if(rejected) AS errors")
        )
        updates = {
            "rows_loaded": "coalesce(loaded, 0)",
            "rows_errored": "coalesce(errors, 0)",
            "rows_skipped": "rows_extracted - coalesce(loaded + errors, 0)",
            "status": "'complete'",
            "completed_at": "greatest(started_at, current_timestamp())",
        }
        columns = (
            f"{updates.get(column, column)} AS {column}" for column in AUDIT_LOG_SCHEMA
        )
        return (
            self.open_runs(version)
            .join(counts, "batch_id", "left")
            .selectExpr(*columns)
        )

    def closing(self, version: Version, completed_folder: str) -> Version:
        """Return a version that replaces the open runs with the staged `completed_runs` and marks the load complete."""
        open_loads = {
            label: folder
            for label, folder in version.notes["open_loads"].items()
            if label != self.label
        }
        complete_loads = version.notes.get("complete_loads", {}) | {
            self._name: self._sequence
        }
        return self._swapping(version, completed_folder).noting(
            open_loads=open_loads, complete_loads=complete_loads
        )

    @contextmanager
    def logging_failure(self) -> Iterator[None]:
        """If the block raises, mark the open runs as `error` with the exception message and re-raise."""
        try:
            yield
        except Exception as error:
            try:
                version = self._store.current()
                if self._open_folder(version):
                    self._publish_open(
                        version,
                        self.open_runs(version),
                        "error",
                        f"{type(error).__name__}: {error}",
                    )
            except Exception:
                log.exception(
                    "the runs of %s could not be marked as failed and stay 'started'",
                    self.label,
                )
            raise

    def _open_folder(self, version: Version) -> str | None:
        return version.notes.get("open_loads", {}).get(self.label)

    def _swapping(self, version: Version, folder: str) -> Version:
        return version.without("etl_runs", self._open_folder(version)).adding(
            {"etl_runs": folder}
        )

    def _publish_open(
        self, version: Version, runs: DataFrame, status: str, message: str | None
    ) -> Version:
        updated_runs = runs.withColumns(
            {"status": lit(status), "error_message": lit(message).cast("string")}
        )
        folder = self._store.stage(
            "etl_runs", updated_runs.selectExpr(*AUDIT_LOG_SCHEMA)
        )
        open_loads = version.notes.get("open_loads", {}) | {self.label: folder}
        return self._store.publish(
            self._swapping(version, folder).noting(open_loads=open_loads)
        )

    def _new_runs(
        self, version: Version, records: DataFrame, batches: DataFrame | None
    ) -> DataFrame:
        batch_sizes = records.groupBy("batch_id").count()
        batch_metadata = (
            batch_sizes.withColumn("drug_name", lit(""))
            if batches is None
            else batch_sizes.join(batches, "batch_id", "full")
        )
        return (
            reserve_slots(
                batch_metadata, "batch_id", {"slot": "1"}, spread_by="batch_id"
            )
            .withColumn("load_name", lit(self.label))
            .selectExpr(
                "load_name",
                "batch_id",
                f"{surrogate_key('slot', version.notes['last_keys']['etl_run_id'])} AS etl_run_id",
                "coalesce(drug_name, '') AS drug_name",
                f"'{ENDPOINT}' AS endpoint",
                "coalesce(count, 0) AS rows_extracted",
                "0L AS rows_loaded",
                "0L AS rows_skipped",
                "0L AS rows_errored",
                "current_timestamp() AS started_at",
                "CAST(NULL AS timestamp) AS completed_at",
            )
        )
