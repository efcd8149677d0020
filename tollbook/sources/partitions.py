"""Partitioning of published tables, and upserts that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tollbook.functions.dates import month_start
from tollbook.sources.releases import Draft
from tollbook.sources.scratch import materialize


def write_book_table(
    draft: Draft,
    table: str,
    df: DataFrame,
    watch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Replace a table of the data model. Payments are partitioned by month start date."""
    if table == "payments":
        return draft.write_partitions(table, df, month_start("created_at"), watch=watch)
    return draft.write(table, watch(df))


@dataclass(frozen=True)
class PartitionedTable:
    """A table's name, key columns, and partition expression over those key columns."""

    name: str
    key: Sequence[str]
    by: str

    def upsert(
        self, draft: Draft, updates_df: DataFrame, replaces: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows by key and return the contents of the rewritten partitions.

        `replaces` holds the distinct keys to delete, and defaults to the keys of `updates_df`.
        """
        if self.name not in draft:
            return draft.write_partitions(self.name, updates_df, self.by)
        if replaces is None:
            updates_df = replaces = materialize(updates_df, "changes")
        affected_partitions = self._partitions_of(replaces)
        if affected_partitions:
            unchanged_df = draft.read(self.name, affected_partitions).join(
                replaces, list(self.key), "left_anti"
            )
            draft.write_partitions(
                self.name,
                updates_df.unionByName(unchanged_df),
                self.by,
                affected_partitions,
            )
        return draft.read(self.name, affected_partitions)

    def _partitions_of(self, keys_df: DataFrame) -> list[str]:
        return [
            label
            for (label,) in keys_df.selectExpr(f"string({self.by})")
            .distinct()
            .collect()
        ]
