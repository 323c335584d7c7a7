"""Dump files for exchanging raw reports. `<brand>_raw.json` holds a JSON array or a response page with `results`.

Each file must fit in one task, so a large dump is split into files of the same name in numbered folders. Characters
that are invalid in a file name, or that would make the file hidden, are percent-encoded.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from casewatch.session import parallel_map
from casewatch.sources.archive import FILE_BYTES, explode_array_files, write_array_files
from casewatch.sources.files import Files
from casewatch.sources.scratch import materialize_lookup, materialize
from casewatch.sources.tables import ensure_min_partitions

_DUMP_SUFFIX = "_raw.json"


def write_dumps(
    records: DataFrame, brands: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write a dump for each of `brands` to the new `folder`. `records` needs `brand`, `record_id` and `payload`."""
    spark = records.sparkSession
    files = Files(spark, folder)
    if files.exists(folder):
        raise FileExistsError(folder)
    encoded_name = (
        f"replace(replace(url_encode(brand || '{_DUMP_SUFFIX}'), '+', ' '), '*', '%2A')"
    )
    safe_name = (
        f"regexp_replace(regexp_replace({encoded_name}, '^_', '%5F'), '^[.]', '%2E')"
    )
    # Spark chooses its own file names, so stage each file in a partition that encodes its target path, then move it.
    staging_dir = files.temporary_folder(folder, "_drafts")
    write_array_files(
        records,
        "brand",
        brands,
        file_bytes,
        staging_dir,
        {"place": f"first_pos || '/' || {safe_name}"},
    )

    def move_to_target(partition_dir: str) -> None:
        (part_file,) = (
            name
            for name in files.names_in(f"{staging_dir}/{partition_dir}")
            if name.startswith("part-")
        )
        target = f"{folder}/{unquote(partition_dir.removeprefix('place='))}"
        files.make_folder(target.rpartition("/")[0])
        files.move(f"{staging_dir}/{partition_dir}/{part_file}", target)

    parallel_map(
        spark,
        move_to_target,
        [name for name in files.names_in(staging_dir) if name.startswith("place=")],
    )
    files.remove_temporary_folders()


def read_dumps(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read all JSON files under `path` as `records` and `batches` for a `Load`. Batch ids follow brand order."""
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
    listing = spark.read.load(path, "binaryFile", **read_options)
    listing = listing.selectExpr(
        "_metadata.file_name", "_metadata.file_path AS file", "path"
    )
    brand_by_file = {
        row.file_name: unquote(row.path.rpartition("/")[2])
        .removesuffix(".json")
        .removesuffix("_raw")
        for row in listing.dropDuplicates(["file_name"]).collect()
    }
    batch_ids = {
        brand: batch_id
        for batch_id, brand in enumerate(sorted(set(brand_by_file.values())))
    }
    rows = [
        (file_name, batch_ids[brand], brand)
        for file_name, brand in brand_by_file.items()
    ]
    dumps = materialize_lookup(
        spark.createDataFrame(
            rows, "file_name string, batch_id bigint, drug_name string"
        )
    )

    folder_number = (
        "coalesce(try_cast(regexp_extract(file, '/([0-9]+)/[^/]*$') AS bigint), -1)"
    )
    file_order = listing.join(dumps, "file_name").selectExpr(
        "file",
        "batch_id",
        f"bigint(row_number() OVER (PARTITION BY batch_id ORDER BY {folder_number}, file)) AS place",
    )
    files = spark.read.text(path, wholetext=True, **read_options).selectExpr(
        "value", "_metadata.file_path AS file"
    )
    exploded = explode_array_files(files.join(materialize_lookup(file_order), "file"))
    records = materialize(
        exploded.selectExpr(
            "batch_id", "shiftleft(place, 32) + pos AS record_id", "payload"
        )
    )
    return (
        ensure_min_partitions(records, "batch_id", "record_id"),
        dumps.select("batch_id", "drug_name").distinct(),
    )
