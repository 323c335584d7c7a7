"""Archives of unmodified raw records, used to replay a load without access to the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import documents, exprs
from casewatch.operators.numbering import BLOCK_BITS, with_running_totals
from casewatch.sources.files import unique_name
from casewatch.sources.scratch import materialize_lookup, materialize, new_scratch_path
from casewatch.sources.versions import VersionedTables, empty_frame

# A JSON array is not splittable, so a large archive is written as multiple files of about this size.
FILE_BYTES = 8 << 20

# Target uncompressed bytes per sort task. JSON compresses so well that tasks sized by shuffle bytes would spill.
TASK_BYTES = 64 << 20

# Without its native library, Hadoop forks a process for each local file and folder it creates. To limit that, use
# one folder per file and skip checksum files on local disks. Other file systems keep their own checksums.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_BLOCK_EXPR = f"shiftright(record_id, {BLOCK_BITS})"

# Supported partition keys, each with its data type and shard count. Spark lists a large folder with one task per
# entry, which would be slow for thousands of batches without sharding.
_PARTITION_KEYS = {"brand": ("string", 1), "batch_id": ("bigint", 64)}


class Archive:
    """One archive per `brand` or `batch_id`, stored as a sequence of files that each contain a JSON array.

    Files are stored under `generation=<write>/shard=<n>/<key>=<value>,<position of its first record>`. Each
    write creates a new generation, and each key is read from the latest generation that contains it. A generation
    is dropped from the manifest once all of its archives have been superseded.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, key: str = "brand"
    ):
        self._folder = VersionedTables(
            spark, root or new_scratch_path(spark, "archive")
        )
        self._key = key
        self._key_type, self._shards = _PARTITION_KEYS[key]
        self.root = self._folder.root

    def write(
        self,
        records: DataFrame,
        keys: DataFrame | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Overwrite the archives for the keys in `records`, leaving all others unchanged.

        `records` needs the key column, `record_id` for ordering and `payload`, which must be JSON. Keys in `keys`
        that have no records get an empty archive. `records` is scanned twice, so it should be materialized.
        """
        key = self._key
        partition_exprs = {
            "shard": f"pmod(xxhash64({key}), {self._shards})",
            key: f"concat(coalesce(url_encode(CAST({key} AS string)), ''), ',', first_pos)",
        }
        version = self._folder.current()
        generation = unique_name(f"generation={version.number + 1:010d}")
        write_array_files(
            records,
            key,
            keys,
            file_bytes,
            self._folder.path(generation),
            partition_exprs,
        )
        if any(
            name.startswith("shard=")
            for name in self._folder.files.names_in(self._folder.path(generation))
        ):
            generations = [*version.folders.get("generations", []), generation]
            self._folder.publish(
                replace(version, folders={"generations": self._live(generations)})
            )

    def read(self) -> DataFrame:
        """Return the key, zero-based `pos` and JSON text `payload` of every archived record, of any JSON type."""
        key = self._key
        generations = self._folder.current().folders.get("generations", [])
        if not generations:
            return empty_frame(
                self._folder.spark,
                {key: self._key_type, "pos": "bigint", "payload": "string"},
            )
        files = self._files(generations)
        if len(generations) > 1:
            files = files.join(
                materialize_lookup(self._newest(files)),
                [key, "generation"],
                "left_semi",
            )
        return explode_array_files(files).selectExpr(
            key, "first_pos + pos AS pos", "payload"
        )

    def _files(self, generations: list[str]) -> DataFrame:
        # Also match the legacy layout, which has a folder per key with a subfolder per `first_pos`.
        key_pattern = "(?:__HIVE_DEFAULT_PARTITION__(?=/))?([^/,]*)"
        path_pattern = f"/generation=([^/]+)/shard=[0-9]+/{self._key}={key_pattern}(?:,|/first_pos=)([0-9]+)/[^/]+$"
        generation, key, first_pos = (
            f"regexp_extract(_metadata.file_path, '{path_pattern}', {n})"
            for n in (1, 2, 3)
        )
        folders = [self._folder.path(name) for name in generations]
        return self._folder.spark.read.text(
            folders, wholetext=True, recursiveFileLookup=True
        ).selectExpr(
            "value",
            f"{generation} AS generation",
            # The key is encoded three times: by `write`, in the partition folder name, and in the URI.
            f"CAST(url_decode(url_decode(url_decode({key}))) AS {self._key_type}) AS {self._key}",
            f"bigint({first_pos}) AS first_pos",
            "_metadata.file_path AS file",
        )

    def _newest(self, files: DataFrame) -> DataFrame:
        return (
            files.where("first_pos = 0")
            .groupBy(self._key)
            .agg(*exprs("max(generation) AS generation"))
        )

    def _live(self, generations: list[str]) -> list[str]:
        if len(generations) == 1:
            return generations
        active_generations = (
            self._newest(self._files(generations))
            .select("generation")
            .distinct()
            .collect()
        )
        return sorted(f"generation={row.generation}" for row in active_generations)


def write_array_files(
    records: DataFrame,
    key: str,
    keys: DataFrame | None,
    file_bytes: int,
    root: str,
    partition_exprs: dict[str, str],
) -> None:
    """Write records as JSON array files under the new folder `root`. See `Archive.write`.

    `partition_exprs` maps partition columns to expressions over the key and `first_pos`. The last must uniquely
    identify a file. Each payload is shuffled and sorted once and written as a line, so a whole file is never
    aggregated into a single row.
    """
    records = records.selectExpr(
        key, f"coalesce(record_id, {-(2**63)}L) AS record_id", "payload"
    )
    record_sizes = materialize(
        records.groupBy(key, "record_id").agg(
            *exprs("count(*) AS copies", "sum(octet_length(payload)) AS bytes")
        )
    )
    in_range = f"{key} <=> owner AND {_BLOCK_EXPR} = block AND record_id BETWEEN lowest AND highest"
    assigned = records.where("payload IS NOT NULL").join(
        _compute_file_ranges(record_sizes, key, file_bytes), F.expr(in_range)
    )
    assigned = assigned.select(key, "first_pos", "record_id", "payload")
    if keys is not None:
        assigned = assigned.union(
            keys.select(key)
            .subtract(record_sizes.select(key).distinct())
            .selectExpr(key, "0L", "0L", "''")
        )

    total_bytes = record_sizes.selectExpr("sum(bytes)").first()[0] or 0
    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // TASK_BYTES),
    )
    window = f"OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY record_id)"
    prefix = f"IF(lag(record_id) {window} IS NULL, '[', '')"
    suffix = f"IF(lead(record_id) {window} IS NULL, ']', ',')"
    lines = (
        assigned.selectExpr(
            *(f"{expr} AS {name}" for name, expr in partition_exprs.items()),
            "record_id",
            "payload",
        )
        .repartition(num_partitions, list(partition_exprs)[-1])
        .selectExpr(*partition_exprs, f"concat({prefix}, payload, {suffix}) AS value")
    )
    # The window already sorts the lines by partition columns, as the writer requires, and then by record id.
    lines.write.options(**_RAW_LOCAL_FS_OPTIONS).partitionBy(*partition_exprs).text(
        root
    )


def _compute_file_ranges(
    record_sizes: DataFrame, key: str, file_bytes: int
) -> DataFrame:
    """Return each file's `lowest` and `highest` record id per `block`, with its key (`owner`) and `first_pos`."""
    return materialize_lookup(
        with_running_totals(
            record_sizes,
            key,
            "record_id",
            {"pos": "copies", "bytes_before": "coalesce(bytes, 0)"},
        )
        .groupBy(
            *exprs(
                f"{key} AS owner",
                f"bytes_before DIV {file_bytes} AS file",
                f"{_BLOCK_EXPR} AS block",
            )
        )
        .agg(
            *exprs(
                "min(pos) AS pos",
                "min(record_id) AS lowest",
                "max(record_id) AS highest",
            )
        )
        .selectExpr(
            "owner",
            "block",
            "lowest",
            "highest",
            "min(pos) OVER (PARTITION BY owner, file) AS first_pos",
        )
    )


def explode_array_files(files: DataFrame) -> DataFrame:
    """Explode each `file` into `pos` and `payload` rows. A corrupt file fails the job instead of reading as empty."""
    array_exprs = ", ".join(
        documents.value_at(path, "array<variant>") for path in ("", ".results")
    )
    return (
        documents.with_parsed_document(files, "value", documents.NUMBERS_RESTORABLE)
        .selectExpr(
            "*",
            f"posexplode(coalesce({array_exprs}, raise_error('no JSON list of records in ' || file)))",
        )
        .selectExpr("*", f"{documents.to_json_text('col')} AS payload")
    )
