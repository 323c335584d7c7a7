"""A persisted table of drug-reaction counts, maintained incrementally from the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from casewatch.codes import IS_SUSPECT
from casewatch.functions import exprs
from casewatch.operators.cohorts import select_drug_names, select_reaction_terms
from casewatch.operators.instalments import increment_number, stored_by_instalment
from casewatch.operators.pairing import pair_in_reports
from casewatch.session import parallel_map
from casewatch.sources.results import CountTable
from casewatch.sources.scratch import materialize_lookup, materialize, unseen
from casewatch.sources.tables import Tables

_LEDGER_SCHEMA = {"report_id": "bigint"}


class ReactionCounts:
    """Pair count (`n`) and `report_count` per suspect `generic_name` and `reaction_term`, stored under `root`.

    Two ledgers of report keys, `added` and `withdrawn`, are committed atomically with the counts. This makes adding
    and withdrawing idempotent, even if increments or requests repeat or overlap. Withdrawing a report reads its
    stored rows, so withdraw it here before deleting it from the store.
    """

    def __init__(self, tables: Tables, root: str):
        self._tables = tables
        key_schema = {"generic_name": "string", "reaction_term": "string"}
        self._counts = CountTable(tables.spark, root, key_schema, ["n", "report_count"])

    def rows(self) -> DataFrame:
        return self._counts.rows()

    def add(self, condition: Column | str = "true", instalments: int = 1) -> None:
        """Add the reports that match `condition` and have never been counted, in increments by load time."""
        reports = self._tables.reports.where(condition).join(
            self._ledger("added"), "report_id", "left_anti"
        )
        self._book("added", reports, 1, instalments)

    def withdraw(self, requests: DataFrame) -> None:
        """Subtract the currently counted reports whose `safety_report_id` is in `requests`."""
        requested_ids = materialize_lookup(
            requests.select("safety_report_id").distinct()
        )
        reports = materialize_lookup(
            self._tables.reports.join(requested_ids, "safety_report_id").select(
                *_LEDGER_SCHEMA
            )
        )
        added_reports = self._ledger("added").join(reports, "report_id", "left_semi")
        self._book(
            "withdrawn",
            added_reports.join(unseen(reports, self._ledger("withdrawn")), "report_id"),
            -1,
            1,
        )

    def _ledger(self, name: str) -> DataFrame:
        return self._counts.read(
            self._counts.current().folders.get(name, []), _LEDGER_SCHEMA
        )

    def _book(
        self, ledger_name: str, reports: DataFrame, sign: int, instalments: int
    ) -> None:
        """Update the counts and ledger. Child tables are read once, and all deltas are materialized before merging."""
        increment_expr = (
            increment_number(reports, "created_at", instalments)
            if instalments > 1
            else "0"
        )
        pending_reports = materialize_lookup(
            reports.selectExpr("report_id", f"{increment_expr} AS instalment")
        )
        # Keys increase with each load, so a key range filter lets the scans skip files from all other loads.
        min_id, max_id = (
            pending_reports.selectExpr("min(report_id)", "max(report_id)")
            .fillna(0)
            .first()
        )

        def materialize_pending_rows(df: DataFrame) -> DataFrame:
            in_range = df.where(f"report_id BETWEEN {min_id}L AND {max_id}L")
            return materialize(in_range.join(pending_reports, "report_id", "left_semi"))

        child_tables = select_drug_names(
            self._tables.drugs, IS_SUSPECT
        ), select_reaction_terms(self._tables.reactions)
        deltas = stored_by_instalment(
            pair_in_reports(
                pending_reports,
                *parallel_map(
                    self._tables.spark, materialize_pending_rows, child_tables
                ),
                repeats="count",
            )
            .groupBy("instalment", "generic_name", "reaction_term")
            .agg(
                *exprs(
                    f"{sign} * sum(pairs) AS n", f"{sign} * count(*) AS report_count"
                )
            )
        )
        for increment in range(instalments):
            increment_filter = f"instalment = {increment}"
            staged_entries = self._counts.stage(
                ledger_name,
                pending_reports.where(increment_filter).select(*_LEDGER_SCHEMA),
            )
            version = self._counts.merged(
                self._counts.current(), deltas.where(increment_filter)
            ).adding({ledger_name: staged_entries})
            self._counts.publish(
                self._counts.merging_small(version, ledger_name, _LEDGER_SCHEMA)
            )
