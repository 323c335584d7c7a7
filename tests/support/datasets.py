"""Helpers for managing a directory of Parquet test tables and comparing results."""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewatch.schemas import SCHEMAS

INPUT_TABLES = [table for table in SCHEMAS if table != "rejects"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,1)": pa.decimal128(5, 1),
    "decimal(6,2)": pa.decimal128(6, 2),
}


def get_shared_data_dir() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


class Dataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list) -> Dataset:
        """Write the input tables as Parquet. Each row is a tuple of all columns or a dict (omitted columns are null)."""
        for table in INPUT_TABLES:
            schema = pa.schema(
                {
                    column: _ARROW_TYPES[dtype]
                    for column, dtype in SCHEMAS[table].items()
                }
            )
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(table, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet"
            )
        return cls(folder)

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in INPUT_TABLES:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return pa.table(connection.sql(statement)).to_pylist()

    def run(self, spark, jobs: list) -> JobResults:
        return JobResults(spark, self.folder, jobs)


class JobResults:
    """Result rows keyed by job. Jobs run concurrently because small jobs mostly wait; failures are isolated per job."""

    def __init__(self, spark, folder: str, jobs: list):
        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                job: pool.submit(lambda job=job: collect_dicts(job(spark, folder)))
                for job in jobs
            }

    def __getitem__(self, job) -> list[dict]:
        return self._futures[job].result()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def only(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order. Floats are compared with a small tolerance."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted), f"columns {list(got)} are not {list(wanted)}"
        assert _is_close(got, wanted), f"\n  actual {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(value):
    if isinstance(value, dict | list | tuple):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    return (
        (0,)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
