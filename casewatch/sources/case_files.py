"""A copy of the store optimized for looking up complete cases, built using only Spark's partitioned writes.

All four tables are partitioned by the report's receipt year and sorted by `report_id`. A fifth table, partitioned
by a hash of `safety_report_id`, is an index that maps each source id to its year and `report_id`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, xxhash64

from casewatch.functions.lists import collect_ordered_list
from casewatch.operators.cohorts import deduplicate_patients
from casewatch.schemas import CHILD_TABLES, SCHEMAS, to_ddl, primary_key
from casewatch.session import parallel_map
from casewatch.sources.files import Files
from casewatch.sources.scratch import materialize_lookup
from casewatch.sources.tables import Tables

ID_BUCKETS = 16

_NULL_DATE_SENTINEL = -(2**31)
_BUCKET_EXPR = f"int(pmod(xxhash64(safety_report_id), {ID_BUCKETS})) AS bucket"
_HEADER_COLUMNS = (
    "report_id",
    "safety_report_id",
    "receipt_date",
    "serious",
    "serious_death",
)
_CHILD_COLUMNS = {
    "drugs": "medicinal_product, generic_name, manufacturer_name, drug_role, indication",
    "reactions": "reaction_term, outcome",
}


class CaseFiles:
    """Case files under `root`. A case is one row with report and patient columns and arrays of drugs and reactions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def exists(self) -> bool:
        return Files(self._spark, self._root).exists(f"{self._root}/ids/_SUCCESS")

    def write(self, tables: Tables) -> None:
        """Write all report tables, excluding orphaned child rows. The id index is written last."""
        reports = tables.reports.selectExpr(
            "*", f"coalesce(year(receipt_date), {_NULL_DATE_SENTINEL}) AS year"
        )
        report_years = materialize_lookup(reports.select("report_id", "year"))
        dfs = {"reports": reports} | {
            table: tables[table].join(report_years, "report_id")
            for table in CHILD_TABLES
        }
        parallel_map(
            self._spark,
            lambda table: self._write(table, dfs[table], "year", "report_id"),
            dfs,
        )
        id_index = reports.selectExpr(
            "safety_report_id", "report_id", "year", _BUCKET_EXPR
        )
        self._write("ids", id_index, "bucket", "safety_report_id")

    def in_period(self, start_date: date, end_date: date) -> DataFrame:
        """Return the cases received between `start_date` and `end_date`, inclusive."""
        year_filter = col("year").between(start_date.year, end_date.year)
        date_filter = col("receipt_date").between(start_date, end_date)
        return self._cases(
            self._read("reports").where(year_filter & date_filter), year_filter
        )

    def with_ids(self, ids: DataFrame) -> DataFrame:
        """Return the cases whose `safety_report_id` is in `ids`."""
        requested_ids = materialize_lookup(
            ids.selectExpr("safety_report_id", _BUCKET_EXPR).distinct()
        )
        buckets = requested_ids.agg(collect_set("bucket")).first()[0]
        id_index = self._spark.read.schema(
            "safety_report_id string, report_id bigint, year int, bucket int"
        )
        id_index = id_index.parquet(f"{self._root}/ids").where(
            col("bucket").isin(buckets)
        )
        matched_ids = materialize_lookup(
            id_index.join(requested_ids, "safety_report_id", "left_semi")
        )
        years, min_id, max_id = matched_ids.selectExpr(
            "collect_set(year)", "min(report_id)", "max(report_id)"
        ).first()
        scan_filter = col("year").isin(years) & col("report_id").between(
            min_id or 0, max_id or 0
        )
        return self._cases(
            self._read("reports")
            .where(scan_filter)
            .join(matched_ids, "report_id", "left_semi"),
            scan_filter,
        )

    def _cases(self, reports: DataFrame, scan_filter: Column) -> DataFrame:
        reports = materialize_lookup(reports.select(*_HEADER_COLUMNS))
        child_dfs = {
            table: self._read(table)
            .where(scan_filter)
            .join(reports, "report_id", "left_semi")
            for table in CHILD_TABLES
        }
        cases = reports.join(
            deduplicate_patients(child_dfs["patients"]), "report_id", "left"
        )
        for table, fields in _CHILD_COLUMNS.items():
            child_array = expr(
                collect_ordered_list(f"struct({fields})", primary_key(table))
            ).alias(table)
            cases = cases.join(
                child_dfs[table].groupBy("report_id").agg(child_array),
                "report_id",
                "left",
            )
        array_exprs = (
            f"coalesce({table}, array()) AS {table}" for table in _CHILD_COLUMNS
        )
        return cases.selectExpr(
            *reports.columns, "sex", "age_years", "weight_kg", *array_exprs
        )

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.schema(
            to_ddl(SCHEMAS[table] | {"year": "int"})
        ).parquet(f"{self._root}/{table}")

    def _write(
        self, table: str, df: DataFrame, partition_col: str, sort_col: str
    ) -> None:
        # The row hash lets a report with very many rows be split across range partitions.
        partitioned = df.repartitionByRange(
            partition_col, sort_col, xxhash64(*df.columns)
        )
        partitioned.sortWithinPartitions(partition_col, sort_col).write.partitionBy(
            partition_col
        ).parquet(f"{self._root}/{table}")
