"""Incrementally maintained result tables. Updates are idempotent: a replayed change is applied only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from casewatch.functions import exprs
from casewatch.sources.scratch import broadcast_if_small, materialize_lookup, unseen
from casewatch.sources.versions import Version, VersionedTables

# A CountTable or KeyedTable is compacted into one folder once it has accumulated more than this many changes.
COMPACT_AFTER = 32


class ResultTable(VersionedTables):
    """An append-only table. Subclasses implement other merge strategies."""

    def __init__(self, spark: SparkSession, root: str, schema: dict[str, str]):
        super().__init__(spark, root)
        self.schema = schema

    def rows(self) -> DataFrame:
        return self._rows_of(self.current())

    def apply(self, changes: DataFrame, sequence: int) -> None:
        """Apply batches of changes in `sequence` order, for example from `foreachBatch`."""
        version = self.current()
        if sequence > version.notes.get("sequence", -1):
            self.publish(self.merged(version, changes).noting(sequence=sequence))
        else:
            # A replayed micro-batch must still be executed, or it would be missing from the streaming state.
            changes.write.format("noop").mode("append").save()

    def merged(self, version: Version, changes: DataFrame) -> Version:
        """Stage the changes and return an unpublished version that includes them."""
        updated = version.adding(
            {"rows": self.stage("rows", changes.select(*self.schema))}
        )
        return self.merging_small(updated, "rows", self.schema)

    def _rows_of(self, version: Version) -> DataFrame:
        return self.read(version.folders.get("rows", []), self.schema)


class CountTable(ResultTable):
    """Counts per key, updated with positive or negative deltas. Write cost is proportional to the size of the change.
    Rows whose counts are all zero are dropped."""

    def __init__(
        self, spark: SparkSession, root: str, keys: dict[str, str], counts: list[str]
    ):
        super().__init__(spark, root, keys | dict.fromkeys(counts, "bigint"))
        self._keys, self._counts = list(keys), counts

    def merged(self, version: Version, changes: DataFrame) -> Version:
        updated = version.adding({"rows": self.stage("rows", self._summed(changes))})
        if len(updated.folders["rows"]) > COMPACT_AFTER:
            return updated.replacing(
                {"rows": self.stage("rows", self._rows_of(updated))}
            )
        return updated

    def count_new(
        self, keys: DataFrame, compute_deltas: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Add the deltas from `compute_deltas` for the keys not seen in any previous call.

        The keys are committed together with the counts, so replaying a change at any later time adds nothing.
        """
        version = self.current()
        schema = dict(keys.dtypes)
        seen_keys = self.read(version.folders.get("seen", []), schema)
        new_keys_dir = self.stage(
            "seen", unseen(materialize_lookup(keys.distinct()), seen_keys)
        )
        deltas = compute_deltas(
            broadcast_if_small(
                self.read([new_keys_dir], schema), self.path(new_keys_dir)
            )
        )
        self.publish(
            self.merging_small(
                self.merged(version, deltas).adding({"seen": new_keys_dir}),
                "seen",
                schema,
            )
        )

    def _rows_of(self, version: Version) -> DataFrame:
        return self._summed(super()._rows_of(version))

    def _summed(self, deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy(*self._keys).agg(
            *exprs(*(f"sum({column}) AS {column}" for column in self._counts))
        )
        return totals.where(" OR ".join(f"{column} != 0" for column in self._counts))


class KeyedTable(ResultTable):
    """The latest row per key, updated with full-row upserts. Write cost is proportional to the size of the change."""

    def __init__(
        self, spark: SparkSession, root: str, schema: dict[str, str], key: str
    ):
        super().__init__(spark, root, schema)
        self._key = key

    def merged(self, version: Version, changes: DataFrame) -> Version:
        def stage_rows(df: DataFrame) -> dict[str, str]:
            write_version = lit(version.number + 1).cast("bigint")
            return {
                "rows": self.stage(
                    "rows",
                    df.select(*self.schema).withColumn("written_in", write_version),
                )
            }

        updated = version.adding(stage_rows(changes))
        if len(updated.folders["rows"]) > COMPACT_AFTER:
            return updated.replacing(stage_rows(self._rows_of(updated)))
        return updated

    def _rows_of(self, version: Version) -> DataFrame:
        return (
            self.read(
                version.folders.get("rows", []), self.schema | {"written_in": "bigint"}
            )
            .groupBy(self._key)
            .agg(
                expr(f"max_by(struct({', '.join(self.schema)}), written_in) AS newest")
            )
            .select("newest.*")
        )
