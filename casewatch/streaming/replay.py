"""Replay stored tables through a streaming job to backfill its state or test it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators.instalments import NUM_INCREMENTS, increment_number
from casewatch.schemas import SCHEMAS, to_ddl
from casewatch.session import parallel_map
from casewatch.sources.files import Files
from casewatch.sources.scratch import new_scratch_path
from casewatch.sources.tables import RAW_FEEDS, Tables
from casewatch.streaming.live import LiveJob

# The column that defines each table's arrival order.
ARRIVAL_ORDER = {
    "raw_reports": "record_id",
    "response_pages": "fetched_at",
    "reports": "created_at",
    "drugs": "created_at",
    "withdrawals": "requested_at",
}


def read_landing(
    spark: SparkSession, table: str, folder: str, batch_bytes: int | None = 64 << 30
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's declared schema.

    A backlog is processed oldest file first, in micro-batches of at most `batch_bytes`.
    """
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(folder)


class Replay:
    """Delivers tables to the landing folders `<root>/landing/<table>` incrementally, in arrival order.

    `root` must be a new folder. Files added to the landing folders later are picked up by the same streams.
    """

    def __init__(
        self,
        tables: Tables,
        names: Iterable[str],
        root: str | None = None,
        instalments: int = NUM_INCREMENTS,
    ):
        self.root = root or new_scratch_path(tables.spark, "stream")
        self._tables = tables
        self._names = list(names)
        self._instalments = instalments
        self._files = Files(tables.spark, self.root)

    def stream(self, table: str) -> DataFrame:
        landing_path = f"{self.root}/landing/{table}"
        self._files.make_folder(landing_path)
        # An increment's files are unordered, so it must be one micro-batch. Use more increments for smaller batches.
        return read_landing(self._tables.spark, table, landing_path, batch_bytes=None)

    def run(self, job: LiveJob) -> DataFrame:
        """Deliver and process each increment. The job stops between increments and resumes from its checkpoint."""
        parallel_map(self._tables.spark, self._cut, self._names)
        for increment in range(self._instalments):
            for table in self._names:
                staging_path = f"{self.root}/waiting/{table}/instalment={increment}"
                if self._files.exists(staging_path):
                    self._files.move(
                        staging_path,
                        f"{self.root}/landing/{table}/instalment-{increment}",
                    )
            job.catch_up()
        return job.result()

    def _cut(self, table: str) -> None:
        df = self._tables[table]
        increment_expr = increment_number(df, ARRIVAL_ORDER[table], self._instalments)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        # Repartition because an increment may span only a few input files, which would limit parsing parallelism.
        if table in RAW_FEEDS:
            df = df.repartition(
                max(num_cores, len(df.inputFiles()) // self._instalments),
                *RAW_FEEDS[table],
            )
        df = df.selectExpr("*", f"{increment_expr} AS instalment")
        df.write.partitionBy("instalment").parquet(f"{self.root}/waiting/{table}")
