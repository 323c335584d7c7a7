"""Load raw records into the store. Loads are audited, atomic and restartable."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from casewatch.operators.admission import (
    RECORD_KEY,
    DedupRule,
    first_batch_wins,
    clear_valid_payloads,
    get_rejected_records,
)
from casewatch.operators.audit import LoadAudit
from casewatch.operators.numbering import reserve_slots, surrogate_key
from casewatch.operators.records import (
    HEADER_COLUMNS,
    IS_UNREADABLE,
    PATIENT_COLUMNS,
    clean_records,
    validate_records,
)
from casewatch.schemas import REPORT_TABLES, SCHEMAS
from casewatch.session import parallel_map
from casewatch.sources.files import Files, unique_name
from casewatch.sources.parts import (
    PartitionSizes,
    equal_width_partitions,
    target_partition_size,
    get_partition_sizes,
)
from casewatch.sources.scratch import materialize_lookup
from casewatch.sources.store import Store
from casewatch.sources.versions import Version


class Load:
    """A load of any number of batches, each of which gets its own run in the audit log.

    `records` has `batch_id`, `record_id` (unique within its batch) and `payload`. `batches` has `batch_id` and
    `drug_name`; it names the runs and may list batches without records. `rule` is the deduplication rule.
    Records whose id is on the store's blocklist are skipped. The store is created if it doesn't exist.

    `run` publishes two versions of the store: one that logs the runs as started, and one that adds all rows and
    completes the runs. `name` is the input's idempotency key. A later load with the same name is a no-op if this
    one finished; otherwise it resumes this load's runs and reuses its completed writes. A stream uses a single
    name and numbers its micro-batches with `sequence`.
    """

    def __init__(
        self,
        store: Store,
        records: DataFrame,
        *,
        batches: DataFrame | None = None,
        rule: DedupRule = first_batch_wins,
        name: str | None = None,
        sequence: int = 0,
    ):
        self.store = store
        self._audit = LoadAudit(store, name or unique_name("load"), sequence)
        self._raw = records.select(*RECORD_KEY, "payload")
        self._batches = batches
        self._rule = rule

    def run(self) -> Load:
        """Run the load end to end. On failure, its runs are marked as `error` and the stored data is unchanged."""
        if not self._audit.is_complete():
            with self._audit.logging_failure():
                self.start().finish()
        return self

    def start(self) -> StagedLoad:
        """Log the runs as started, then parse and deduplicate the records. This is the first phase of `run`."""
        self.store.or_empty()
        version = self._audit.start(self._raw, self._batches)
        return StagedLoad(self.store, version, self._audit, self._raw, self._rule)

    def runs(self) -> DataFrame:
        """Return the audit log rows for this load."""
        return self._audit.runs()

    def totals(self) -> dict[str, int]:
        """Return the loaded, skipped and rejected record counts across all batches."""
        sum_exprs = (
            "sum(rows_loaded) AS loaded",
            "sum(rows_skipped) AS skipped",
            "sum(rows_errored) AS errors",
        )
        return self.runs().selectExpr(*sum_exprs).fillna(0).first().asDict()


class StagedLoad:
    """A load whose parsed records, dedup decisions and keys are staged on disk to keep all tables consistent."""

    def __init__(
        self,
        store: Store,
        version: Version,
        audit: LoadAudit,
        raw_records: DataFrame,
        rule: DedupRule,
    ):
        self._store = store
        self._version = version
        self._audit = audit
        self._files = Files(store.spark, store.root)
        # Staged output is only valid for the stored reports it was checked against, so hash their folders into its path.
        staging_key = json.dumps(
            [
                audit.label,
                *(version.folders.get(table) for table in (*REPORT_TABLES, "barred")),
            ]
        )
        self._work_folder = (
            f"loads/{hashlib.sha256(staging_key.encode()).hexdigest()[:32]}"
        )

        self._records = self._staged("records", _parse_and_clean(raw_records))
        decisions = _with_key_slots(
            self._judged(rule), self._records, audit.open_runs(version)
        )
        self._verdicts = self._staged("verdicts", decisions)
        self._followups = self._verdicts.where("reason = 'followup'")
        self._old_parts, self._new_parts = self._plan_parts()

    def write(self, table: str) -> str:
        """Write one table's rows to a staging folder not yet visible to readers, and return the folder."""
        folder = self._finished_attempt(table)
        if folder is None:
            folder = f"{self._work_folder}/{table}/{unique_name('rows')}"
            if table in REPORT_TABLES:
                self._store.write_parts(self._rows(table), self._new_parts, folder)
            else:
                self._rows(table).write.parquet(self._store.path(folder))
        return folder

    def finish(self) -> None:
        """Write the remaining tables and publish all tables atomically with the completed runs."""
        tables = [*REPORT_TABLES, "rejects", "etl_runs"]
        staged_folders = dict(
            zip(tables, parallel_map(self._store.spark, self.write, tables))
        )
        version = self._audit.closing(self._version, staged_folders.pop("etl_runs"))
        version = version.adding({"rejects": staged_folders.pop("rejects")})
        version = self._store.swapping_parts(
            version, self._old_parts, self._new_parts, staged_folders
        )
        self._store.publish(self._store.tidied(version))
        self._files.remove_temporary_folders()

    def _judged(self, rule: DedupRule) -> DataFrame:
        """Apply the dedup rule. Stored reports are filtered to incoming ids so a small load never shuffles the store."""
        incoming_ids = materialize_lookup(
            self._records.select("safety_report_id").distinct()
        )
        existing_reports = self._store.read(
            self._version.folders["reports"], SCHEMAS["reports"]
        )
        records = self._records
        if "barred" in self._version.folders:
            blocked_ids = self._store.barred_ids(self._version).join(
                incoming_ids, "safety_report_id", "left_semi"
            )
            records = records.join(
                materialize_lookup(blocked_ids), "safety_report_id", "left_anti"
            )
        return rule(
            records,
            existing_reports.join(incoming_ids, "safety_report_id", "left_semi"),
        )

    def _plan_parts(self) -> tuple[set[int], PartitionSizes]:
        """Return the partitions affected by follow-ups, and those to write: replacements plus any for new reports."""
        new_id_expr = f"IF(reason = 'new', {surrogate_key('report_slot', self._version.notes['last_keys']['report_id'])}, NULL)"
        min_id, max_id, new_count, followup_count = self._verdicts.selectExpr(
            f"min({new_id_expr})",
            f"max({new_id_expr})",
            "count_if(reason = 'new')",
            "count_if(reason = 'followup')",
        ).first()
        old_partitions = (
            self._store.parts_holding(self._version, self._followups)
            if followup_count
            else set()
        )
        target_size = target_partition_size(
            new_count + sum(get_partition_sizes(self._version).values())
        )
        return old_partitions, self._store.successors(
            self._version, old_partitions
        ) | equal_width_partitions(min_id, max_id, new_count, target_size)

    def _rows(self, table: str) -> DataFrame:
        if table == "etl_runs":
            outcomes = self._verdicts.selectExpr(
                "batch_id", "reason = 'overflow' AS rejected"
            )
            unreadable = self._records.where(IS_UNREADABLE).selectExpr(
                "batch_id", "true"
            )
            return self._audit.completed_runs(self._version, outcomes.union(unreadable))
        if table == "rejects":
            rejects = get_rejected_records(self._records, self._verdicts)
            return rejects.withColumn("load_name", lit(self._audit.label)).selectExpr(
                *SCHEMAS[table]
            )
        accepted = self._records.join(
            self._verdicts.where("reason != 'overflow'"), RECORD_KEY
        )
        incoming_rows = _build_table_rows(
            accepted, table, self._version.notes["last_keys"]
        )
        if self._old_parts:
            existing_rows = self._store.read_parts(
                self._version, table, self._old_parts
            )
            return incoming_rows.unionByName(
                existing_rows.join(self._followups, "report_id", "left_anti")
            )
        return incoming_rows

    def _staged(self, step: str, df: DataFrame) -> DataFrame:
        if folder := self._finished_attempt(step):
            path = self._store.path(folder)
        else:
            path = self._files.temporary_folder(
                self._store.path(f"{self._work_folder}/{step}"), "rows"
            )
            df.write.parquet(path)
        return self._store.spark.read.schema(df.schema).parquet(path)

    def _finished_attempt(self, step: str) -> str | None:
        step_folder = f"{self._work_folder}/{step}"
        attempts = (
            f"{step_folder}/{name}"
            for name in self._files.names_in(self._store.path(step_folder))
        )
        return next(
            (
                folder
                for folder in attempts
                if self._files.exists(self._store.path(f"{folder}/_SUCCESS"))
            ),
            None,
        )


def _parse_and_clean(raw_records: DataFrame) -> DataFrame:
    return clear_valid_payloads(
        clean_records(validate_records(raw_records))
    ).selectExpr(
        *RECORD_KEY,
        "safety_report_id",
        "status",
        "faults",
        "payload",
        *HEADER_COLUMNS,
        *PATIENT_COLUMNS,
        "drugs",
        "reactions",
        "size(drugs) AS drug_count",
        "size(reactions) AS reaction_count",
    )


def _with_key_slots(
    decisions: DataFrame, records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the run id and creation time to each dedup decision, and reserve key slots for all of the record's rows."""
    with_counts = decisions.join(
        records.select(*RECORD_KEY, "drug_count", "reaction_count"), RECORD_KEY
    )
    with_runs = with_counts.join(
        runs.selectExpr("batch_id", "etl_run_id", "started_at AS created_at"),
        "batch_id",
    )
    slot_counts = {
        "report_slot": "1",
        "drug_slot": "drug_count",
        "reaction_slot": "reaction_count",
    }
    return reserve_slots(with_runs, "batch_id, record_id, report_id", slot_counts)


def _build_table_rows(
    accepted: DataFrame, table: str, last_keys: dict[str, int]
) -> DataFrame:
    """Build one table's rows from the accepted records. Follow-ups keep their existing `report_id`."""
    report_id_expr = (
        f"coalesce(report_id, {surrogate_key('report_slot', last_keys['report_id'])})"
    )
    df = accepted.withColumn("report_id", expr(report_id_expr))
    if table == "patients":
        df = df.selectExpr(
            "*",
            f"{surrogate_key('report_slot', last_keys['patient_id'])} AS patient_id",
        )
    elif table != "reports":
        entity = table.removesuffix("s")
        df = df.selectExpr(
            "report_id",
            "created_at",
            "lane",
            f"{entity}_slot AS slot",
            f"posexplode({table})",
        )
        df = df.selectExpr(
            "*",
            "col.*",
            f"{surrogate_key('slot + pos', last_keys[f'{entity}_id'])} AS {entity}_id",
        )
    return df.selectExpr(*SCHEMAS[table])
