"""An incrementally loaded star schema over the store. Surrogate keys never change once assigned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from casewatch.operators.cohorts import deduplicate_patients
from casewatch.operators.instalments import increment_number, stored_by_instalment
from casewatch.operators.numbering import reserve_slots, surrogate_key
from casewatch.schemas import SCHEMAS, SERIOUSNESS_FLAGS
from casewatch.session import parallel_map
from casewatch.sources.scratch import materialize_lookup
from casewatch.sources.tables import Tables
from casewatch.sources.versions import VersionedTables

_FLAG_SCHEMA = dict.fromkeys(SERIOUSNESS_FLAGS, "boolean")
_PATIENT_SCHEMA = {
    column: SCHEMAS["patients"][column] for column in ("age_years", "sex", "weight_kg")
}

STAR_SCHEMAS = {
    "dim_date": {
        "date_key": "bigint",
        "receipt_date": "date",
        "year": "int",
        "quarter": "int",
    },
    "dim_drug": {"drug_key": "bigint", "generic_name": "string"},
    "dim_reaction": {"reaction_key": "bigint", "reaction_term": "string"},
    "fact_report": {"report_id": "bigint", "date_key": "bigint"}
    | _FLAG_SCHEMA
    | _PATIENT_SCHEMA,
    "report_drugs": {
        "report_id": "bigint",
        "drug_key": "bigint",
        "drug_role": "string",
    },
    "report_reactions": {"report_id": "bigint", "reaction_key": "bigint"},
}

# The dimension each fact or bridge table references. A dimension's first two columns are its surrogate and natural keys.
_DIMENSION_BY_TABLE = {
    "fact_report": "dim_date",
    "report_drugs": "dim_drug",
    "report_reactions": "dim_reaction",
}
_DERIVED_COLUMNS = {
    "year": "year(receipt_date) AS year",
    "quarter": "quarter(receipt_date) AS quarter",
}


class StarSchema(VersionedTables):
    """The `STAR_SCHEMAS` tables stored under `root`. Null is treated as a regular member of each dimension."""

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(self.current().folders.get(table, []), STAR_SCHEMAS[table])

    def extend(self, tables: Tables, instalments: int = 1) -> None:
        """Load reports not yet in the model, with their child rows. Each increment commits atomically across all tables."""
        increment_expr = increment_number(tables.reports, "created_at", instalments)
        new_reports_df = tables.reports.join(
            self["fact_report"], "report_id", "left_anti"
        )
        pending_ids_df = materialize_lookup(
            new_reports_df.selectExpr("report_id", f"{increment_expr} AS instalment")
        )
        source_dfs = (
            tables.reports.join(pending_ids_df, "report_id").join(
                deduplicate_patients(tables.patients), "report_id", "left"
            ),
            tables.drugs.select("report_id", "generic_name", "drug_role")
            .join(pending_ids_df, "report_id")
            .distinct(),
            tables.reactions.select("report_id", "reaction_term")
            .join(pending_ids_df, "report_id")
            .distinct(),
        )
        pending_by_table = dict(
            zip(
                _DIMENSION_BY_TABLE,
                parallel_map(self.spark, stored_by_instalment, source_dfs),
            )
        )
        for increment in range(instalments):
            self._add(
                {
                    table: df.where(f"instalment = {increment}")
                    for table, df in pending_by_table.items()
                }
            )

    def violations(self) -> DataFrame:
        """Check for unique, non-null keys and referential integrity. Return each violated `rule` with its `count`."""
        violation_dfs = []
        for table, columns in STAR_SCHEMAS.items():
            keys = list(columns)[: None if table.startswith("report_") else 1]
            invalid_keys_df = (
                self[table]
                .groupBy(*keys)
                .count()
                .where(f"count > 1 OR {keys[0]} IS NULL")
            )
            violation_dfs.append(
                invalid_keys_df.selectExpr(f"'key of {table}' AS rule")
            )
        relationships = [
            *_DIMENSION_BY_TABLE.items(),
            ("report_drugs", "fact_report"),
            ("report_reactions", "fact_report"),
        ]
        for table, parent_table in relationships:
            key = next(iter(STAR_SCHEMAS[parent_table]))
            orphan_keys_df = (
                self[table]
                .select(key)
                .distinct()
                .join(self[parent_table], key, "left_anti")
            )
            violation_dfs.append(
                orphan_keys_df.selectExpr(f"'link from {table} to {parent_table}'")
            )
        return reduce(DataFrame.union, violation_dfs).groupBy("rule").count()

    def _add(self, increment: dict[str, DataFrame]) -> None:
        version = self.current()
        for staged in parallel_map(
            self.spark, lambda table: self._stage(table, increment[table]), increment
        ):
            version = version.adding(staged)
        for table, columns in STAR_SCHEMAS.items():
            version = self.merging_small(version, table, columns)
        self.publish(version)

    def _stage(self, table: str, df: DataFrame) -> dict[str, str]:
        """Stage new members of the table's dimension, then the table's rows with surrogate keys replacing natural keys."""
        dimension = _DIMENSION_BY_TABLE[table]
        key, natural_key, *_ = STAR_SCHEMAS[dimension]
        dimension_df = self[dimension]
        max_key = dimension_df.selectExpr(f"coalesce(max({key}), 0)").first()[0]
        new_members_df = reserve_slots(
            df.select(natural_key)
            .distinct()
            .subtract(dimension_df.select(natural_key)),
            natural_key,
            {"slot": "1"},
        )
        column_exprs = _DERIVED_COLUMNS | {
            key: f"{surrogate_key('slot', max_key)} AS {key}"
        }
        staged_folder = self.stage(
            dimension,
            new_members_df.selectExpr(
                *(column_exprs.get(name, name) for name in STAR_SCHEMAS[dimension])
            ),
        )

        key_lookup_df = materialize_lookup(
            dimension_df.union(
                self.read([staged_folder], STAR_SCHEMAS[dimension])
            ).selectExpr(key, f"{natural_key} AS member")
        )
        keyed_df = df.join(
            key_lookup_df, df[natural_key].eqNullSafe(key_lookup_df["member"])
        ).select(*STAR_SCHEMAS[table])
        return {dimension: staged_folder, table: self.stage(table, keyed_df)}
