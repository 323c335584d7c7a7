"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from casewatch.sources.files import Files, unique_name

# Maximum on-disk size of a lookup table that may be broadcast.
BROADCAST_BYTES = 16 << 20

_application_folders: dict[str, str] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        scratch_root = _get_scratch_root(spark)
        _application_folders[app_id] = Files(spark, scratch_root).application_folder(
            scratch_root, "casewatch"
        )
    return f"{_application_folders[app_id]}/{unique_name(label)}"


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default in a new scratch folder, and read it back.

    This avoids recomputation, truncates the lineage, and gives Spark accurate size statistics for choosing
    between broadcast and shuffle joins. An existing folder is never overwritten.
    """
    spark = frame.sparkSession
    folder = folder or new_scratch_path(spark, "step")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side (few rows per key) of a join whose other side may be skewed.

    A small lookup is broadcast, so the hot key's rows are not shuffled. Otherwise both sides feed the join through
    a plain shuffle, the only plan shape in which adaptive query execution splits a skewed partition.
    """
    folder = new_scratch_path(frame.sparkSession, "lookup")
    return broadcast_if_small(materialize(frame, folder), folder)


def broadcast_if_small(df: DataFrame, folder: str) -> DataFrame:
    return df.hint("broadcast") if is_broadcastable(df.sparkSession, folder) else df


def is_broadcastable(spark: SparkSession, folder: str) -> bool:
    """Return whether the table in `folder` is small enough to broadcast."""
    return Files(spark, folder).bytes_in(folder) <= BROADCAST_BYTES


def unseen(keys: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows of `keys`, a `materialize_lookup` result, that are not in the much larger `history`.

    An anti join alone would shuffle the entire history, so a semi join first filters it to these keys during the scan.
    """
    return keys.join(
        history.join(keys, keys.columns, "left_semi"), keys.columns, "left_anti"
    )
