"""The four report tables share the same `report_id` range partitions, so a change rewrites only those it affects.

Partition folders are named `first_id=<n>`, and each range extends to the next partition's lower bound. Files that a
working copy borrows (references without copying) are unpartitioned. They are assigned `BORROWED_PARTITION_ID` and
are split into partitions the first time a change affects them.
"""

from __future__ import annotations

from math import isqrt

from casewatch.schemas import REPORT_TABLES
from casewatch.sources.versions import Version

BORROWED_PARTITION_ID = -(2**63)

# Maps each partition's lower bound to its approximate report count.
PartitionSizes = dict[int, int]


def target_partition_size(num_reports: int) -> int:
    """Return the target reports per partition. Partition count and rewrite cost both grow as sqrt(`num_reports`)."""
    return max(1024, 32 * isqrt(num_reports))


def equal_width_partitions(
    min_id: int | None, max_id: int | None, num_reports: int, target_size: int
) -> PartitionSizes:
    """Split the report id range from `min_id` to `max_id` into equal-width partitions."""
    num_partitions = -(-num_reports // target_size)
    return {
        min_id
        + (max_id + 1 - min_id) * i // num_partitions: num_reports // num_partitions
        for i in range(num_partitions)
    }


def get_partition_sizes(version: Version) -> PartitionSizes:
    return {
        int(lower_bound): num_reports
        for lower_bound, num_reports in version.notes.get("parts", {}).items()
    }


def get_partition_lower_bounds(version: Version) -> set[int]:
    return {
        first_id(folder) for table in REPORT_TABLES for folder in version.folders[table]
    }


def first_id(folder: str) -> int:
    """Return a folder's partition lower bound. Another store's partitions, referenced by URI, count as borrowed."""
    _, separator, lower_bound = folder.rpartition("/first_id=")
    return (
        int(lower_bound) if separator and ":/" not in folder else BORROWED_PARTITION_ID
    )


def partition_for_id(id_col: str, lower_bounds: set[int] | PartitionSizes) -> str:
    """Build a SQL expression that finds an id's partition by binary search.

    Null ids and ids below the lowest bound map to the first partition.
    """
    sorted_bounds = sorted(lower_bounds) or [0]
    bounds_expr = f"from_json('{sorted_bounds}', 'array<bigint>')"
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(sorted_bounds).bit_length()))
    )
    step_lambda = (
        f"(at, step) -> IF(get({bounds_expr}, at + step) <= {id_col}, at + step, at)"
    )
    return f"{bounds_expr}[aggregate(array({steps}), 0, {step_lambda})]"


def find_mergeable_partitions(partition_sizes: PartitionSizes) -> list[list[int]]:
    """Return groups of two or more adjacent partitions whose combined size fits the target partition size."""
    target_size = target_partition_size(sum(partition_sizes.values()))
    groups = []
    group_size = 0
    for lower_bound in sorted(partition_sizes):
        if not groups or group_size + partition_sizes[lower_bound] > target_size:
            groups.append([])
            group_size = 0
        groups[-1].append(lower_bound)
        group_size += partition_sizes[lower_bound]
    return [group for group in groups if len(group) > 1]
