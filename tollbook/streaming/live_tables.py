"""Tables published as changelogs because they are too large to rewrite in every micro-batch.

Each batch appends one partition to `<name>_changes`, and the current table is obtained by merging
all of its rows on read. The newest partitions are periodically compacted into one, once their
combined size reaches that of the preceding partition. This keeps the partition count low and
rewrites a row only as often as the table doubles in size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tollbook.functions.columns import aliased_columns
from tollbook.model.schemas import ACCOUNT_ACTIVITY
from tollbook.operators.bitmaps import bitmap_union_expr
from tollbook.operators.counting import ConditionCounter
from tollbook.sources.releases import Draft, Release

_MIN_PARTITIONS_TO_COMPACT = 8


@dataclass(frozen=True)
class LiveTable:
    """A changelog-backed table, whose `net` function merges changes into fewer equivalent rows."""

    name: str
    net: Callable[[DataFrame], DataFrame]

    @property
    def changes(self) -> str:
        """The name of the published changelog table."""
        return f"{self.name}_changes"

    def read(self, release: Release) -> DataFrame:
        """Return the current table. Filters on its key are pushed down to the file scan."""
        return self.net(release[self.changes]).drop("sign")

    def record(self, draft: Draft, changes: DataFrame) -> None:
        """Append one batch's changes, tracking each partition's row count in the release notes."""
        partition_sizes = draft.notes.setdefault(self.changes, {})
        if to_compact := _select_partitions_to_compact(partition_sizes):
            changes = self.net(
                draft.read(self.changes, to_compact).unionByName(changes)
            )
        row_counter = ConditionCounter({"rows": "true"})
        draft.append(self.changes, row_counter.watch(changes), replacing=to_compact)
        for partition in to_compact:
            del partition_sizes[partition]
        partition_sizes[str(draft.number)] = row_counter.counts["rows"]


def _select_partitions_to_compact(partition_sizes: dict[str, int]) -> list[str]:
    """Return the longest suffix of partitions whose first is no larger than the rest combined."""
    partitions = list(partition_sizes)
    row_counts = list(partition_sizes.values())
    starts = range(len(row_counts) - _MIN_PARTITIONS_TO_COMPACT + 1)
    return next(
        (partitions[i:] for i in starts if row_counts[i] <= sum(row_counts[i + 1 :])),
        [],
    )


def _get_latest_status(statuses: DataFrame) -> DataFrame:
    """Return each payment's latest row. A row changes only when its version count increases."""
    latest_expr = (
        f"max_by(struct({', '.join(statuses.drop('payment_id').columns)}), versions)"
    )
    return (
        statuses.groupBy("payment_id")
        .agg(*aliased_columns(row=latest_expr))
        .select("payment_id", "row.*")
    )


def _sum_balances(entries: DataFrame) -> DataFrame:
    amount_types = dict(entries.drop("account_id").dtypes)
    sums = aliased_columns(
        **{
            name: f"CAST(sum({name}) AS {dtype})"
            for name, dtype in amount_types.items()
        }
    )
    is_nonzero = " OR ".join(f"{name} <> 0" for name in amount_types)
    return entries.groupBy("account_id").agg(*sums).filter(is_nonzero)


def _apply_retractions(entries: DataFrame) -> DataFrame:
    """Cancel inserted rows (`sign` 1) against their matching retractions (`sign` -1)."""
    grouped = entries.groupBy(*entries.drop("sign").columns)
    return grouped.agg(*aliased_columns(sign="tinyint(sum(sign))")).filter("sign <> 0")


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*bitmaps.drop("members").columns).agg(
        *aliased_columns(members=bitmap_union_expr("members"))
    )


PAYMENT_STATUS = LiveTable("payment_status", _get_latest_status)
MERCHANT_BALANCES = LiveTable("merchant_balances", _sum_balances)
STUCK_PAYMENTS = LiveTable("stuck_payments", _apply_retractions)
WAITING_PAYMENTS = LiveTable("waiting_payments", _apply_retractions)
MARGIN_JOURNAL = LiveTable("margin_journal", lambda entries: entries)
ACTIVITY_BITMAPS = LiveTable(ACCOUNT_ACTIVITY, _merge_bitmaps)

_LIVE_TABLES = [
    PAYMENT_STATUS,
    MERCHANT_BALANCES,
    STUCK_PAYMENTS,
    WAITING_PAYMENTS,
    MARGIN_JOURNAL,
    ACTIVITY_BITMAPS,
]


def read_live_tables(release: Release) -> dict[str, DataFrame]:
    """Read every live table that has a changelog in the release, keyed by table name."""
    return {
        table.name: table.read(release)
        for table in _LIVE_TABLES
        if table.changes in release
    }
