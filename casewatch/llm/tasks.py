"""Helpers for running vectorized Python on executors over size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import casewatch
from casewatch.llm.arrays import (
    SLICE_BYTES,
    binary_to_ragged,
    lengths_to_offsets,
    slices,
)
from casewatch.sources.files import Files, unique_name
from casewatch.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

# For operations that need dozens of bytes of memory per byte of text.
SMALL_SLICE_BYTES = SLICE_BYTES // 4

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_DISTRIBUTION_LOCK = Lock()
_distributed_app_ids: set[str] = set()

# Objects cached by this worker process, for its most recent step only.
_worker_cache: dict[str, dict[tuple, object]] = {}


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it need not be installed on them."""
    root = Path(casewatch.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _DISTRIBUTION_LOCK:
        if app_id in _distributed_app_ids or not root.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in root.rglob("*.py"):
                archive.write(module, module.relative_to(root.parent))
        scratch_dir, _, name = f"{new_scratch_path(spark, 'casewatch')}.zip".rpartition(
            "/"
        )
        files = Files(spark, scratch_dir)
        files.publish(scratch_dir, name, buffer.getvalue())
        spark.sparkContext.addPyFile(files.absolute(f"{scratch_dir}/{name}"))
        _distributed_app_ids.add(app_id)


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model. Its size must be bounded by its parameters and not grow with the corpus."""
    distribute_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(model)


def kept(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return `factory(*args)`, cached per worker. Must be called inside a task. The result is reused across tasks
    and evicted when the worker starts another step, so lookup tables don't accumulate in memory over a long job.
    """
    (cache,) = _worker_cache.values()
    if (key := (factory, *args)) not in cache:
        cache[key] = factory(*args)
    return cache[key]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `compute` to each slice of `input_col`."""
    step_id = _prepare_step(df)
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _activate_step_cache(step_id)
        for batch in batches:
            for row_slice in slices(_cumulative_sizes(batch), slice_bytes):
                yield pa.record_batch(compute(batch[row_slice])).select(
                    names
                ).to_struct_array()

    computed = arrow_udf(compute_columns, return_type)(input_col)
    return df.withColumns({name: computed[name] for name in names})


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Iterator[dict[str, object]]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, sliced by the size of the last column. `func` yields dicts of named columns."""
    step_id = _prepare_step(df)

    def process_partition(batches: Batches) -> Batches:
        _activate_step_cache(step_id)
        sliced = (
            batch[rows]
            for batch in batches
            for rows in slices(_cumulative_sizes(batch.columns[-1]), slice_bytes)
        )
        return map(pa.record_batch, func(sliced))

    return df.mapInArrow(process_partition, schema)


def distributed_bincount(
    df: DataFrame, get_bins: Callable[[pa.RecordBatch], np.ndarray], n_bins: int
) -> np.ndarray:
    """Count each index below `n_bins` returned by `get_bins` over all rows. Tasks pre-aggregate before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[dict[str, object]]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            counts += np.bincount(get_bins(batch), minlength=n_bins)
        nonzero_bins = np.flatnonzero(counts)
        yield {"cell": nonzero_bins, "n": counts[nonzero_bins]}

    partial_counts = map_slices(
        df, count_partition, "cell bigint, n bigint", SMALL_SLICE_BYTES
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_bins, np.int64)
    totals[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _prepare_step(df: DataFrame) -> str:
    """Distribute the library and return a unique step id. Unless the session sets its own limit, cap Arrow batches
    at the slice size, because several copies of each batch are held off-heap."""
    spark = df.sparkSession
    distribute_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)
    return unique_name("step")


def _activate_step_cache(step_id: str) -> None:
    if step_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step_id] = {}
        pa.default_memory_pool().release_unused()


def _cumulative_sizes(column: pa.Array) -> np.ndarray:
    """Return the cumulative row sizes of a column, counted in bytes or primitive values."""
    if pa.types.is_primitive(column.type):
        return np.arange(len(column) + 1)
    if pa.types.is_list(column.type):
        return _cumulative_sizes(column.flatten())[
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ]
    return binary_to_ragged(column)[1]
