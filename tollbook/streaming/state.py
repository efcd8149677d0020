"""Track payment versions in Spark's state store and emit signed changes as new ones arrive.

A rule defines which versions to retain and which of those determine the payment's outcome. When
the outcome changes, the old one is retracted with sign -1 and the new one is emitted with sign 1.
Downstream sums stay correct under refunds, duplicates and out-of-order events without rescanning
history.

Each state row holds a bucket of consecutive IDs, which amortizes the call overhead across new
payments because their IDs are close together. A batch of k IDs reads and writes at most k rows of
bounded size, regardless of how old the IDs are.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import epoch_micros
from tollbook.model.schemas import to_ddl
from tollbook.sources.shipping import ship_package

# Changing this value breaks compatibility with existing state.
IDS_PER_ROW = 64

_TYPICAL_VERSION_COUNT = 8
_STATE_SCHEMA = (
    "ids ARRAY<BIGINT>, times ARRAY<BIGINT>, marks ARRAY<BOOLEAN>, facts ARRAY<STRING>"
)
_CHANGE_SCHEMA = {
    "payment_id": "BIGINT",
    "sign": "TINYINT",
    "outcome": "STRING",
    "clock": "BIGINT",
}
# An empty outcome is a safe sentinel because no real change has one.
_PADDING_ROW = (0, 0, "", 0)
_MIN_ROWS_PER_CALL = 16


class Version(NamedTuple):
    """A payment version: event time in microseconds, a flag, and an opaque `facts` payload."""

    payment_id: int
    time: int
    is_marked: bool
    facts: str | None


class VersionRule(NamedTuple):
    """Two selection functions over one payment's versions, which are sorted by event time.

    `keep` selects a bounded subset that yields the same outcome as the full history, whatever
    arrives later. `decide` selects the versions whose payloads form the outcome, if there is one.
    """

    keep: Callable[[list[Version]], list[Version]]
    decide: Callable[[list[Version]], list[Version]]


LATEST_IF_MARKED = VersionRule(
    keep=lambda versions: versions[-1:],
    decide=lambda versions: [version for version in versions[-1:] if version.is_marked],
)


def compute_signed_changes(
    stream: DataFrame, rule: VersionRule, flag_expr: str, payload_expr: str
) -> DataFrame:
    """Compute outcome changes from a stream of versions with `payment_id` and `updated_at`.

    `flag_expr` and `payload_expr` are SQL expressions for a boolean and a struct. Each change has a
    `payment_id`, a `sign` and an `outcome`, which is an array of payloads. Rows with sign 0 are
    heartbeats: they only ensure a batch's maximum `clock` is its latest event time, in microseconds.
    """
    ship_package(stream.sparkSession)
    outcome_type = (
        stream.selectExpr(f"array({payload_expr})").schema[0].dataType.simpleString()
    )
    versions = stream.select(
        "payment_id",
        *aliased_columns(
            time=epoch_micros("updated_at"),
            is_marked=f"({flag_expr}) IS TRUE",
            facts=f"to_json({payload_expr})",
        ),
    )
    pruned = versions.mapInArrow(partial(_prune_before_shuffle, rule), versions.schema)
    buckets = with_columns(pruned, row=f"payment_id DIV {IDS_PER_ROW}").groupBy("row")
    changes = buckets.applyInPandasWithState(
        lambda _, pdfs, state: _update_state(rule, pdfs, state),
        to_ddl(_CHANGE_SCHEMA),
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    ).where("outcome IS DISTINCT FROM ''")
    return with_columns(
        changes,
        outcome=f"from_json(outcome, '{outcome_type}', map('mode', 'FAILFAST'))",
    )


def _group_by_payment(columns: Iterable[list]) -> dict[int, list[Version]]:
    versions = defaultdict(list)
    for version in map(Version._make, zip(*columns)):
        versions[version.payment_id].append(version)
    return versions


def _prune_versions(rule: VersionRule, versions: list[Version]) -> list[Version]:
    """Return the versions the rule retains plus the latest. Timestamp ties keep the first arrival."""
    if len(versions) == 1:
        return versions
    sorted_versions = sorted(
        {version.time: version for version in reversed(versions)}.values()
    )
    return sorted({*rule.keep(sorted_versions), sorted_versions[-1]})


def _prune_before_shuffle(
    rule: VersionRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune versions map-side as well, so a hot payment ID cannot overload one task."""
    for batch in batches:
        _, inverse_indices, counts = np.unique(
            batch["payment_id"], return_inverse=True, return_counts=True
        )
        is_hot_key = counts[inverse_indices] > _TYPICAL_VERSION_COUNT
        hot_payments = _group_by_payment(batch.filter(is_hot_key).to_pydict().values())
        retained = [
            version
            for versions in hot_payments.values()
            for version in _prune_versions(rule, versions)
        ]
        yield batch.filter(~is_hot_key)
        yield pa.RecordBatch.from_struct_array(
            pa.array(retained, pa.struct(batch.schema))
        )


def _update_state(
    rule: VersionRule, pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = _group_by_payment(state.getOption or ())
    updated = {}
    max_times = []
    for pdf in pdfs:
        columns = {name: pdf[name].tolist() for name in Version._fields}
        max_times.append(max(columns["time"]))
        for payment_id, incoming in _group_by_payment(columns.values()).items():
            updated[payment_id] = _prune_versions(
                rule, updated.get(payment_id, previous[payment_id]) + incoming
            )

    stored_versions = list(chain.from_iterable((previous | updated).values()))
    if any(
        versions != previous[payment_id] for payment_id, versions in updated.items()
    ):
        state.update(tuple(map(list, zip(*stored_versions))))
    max_event_time = max(max_times)
    changes = [(min(updated), 0, None, max_event_time)]
    for payment_id, versions in updated.items():
        old_outcome = _compute_outcome(rule, previous[payment_id])
        new_outcome = _compute_outcome(rule, versions)
        if old_outcome != new_outcome:
            signed = ((-1, old_outcome), (1, new_outcome))
            changes += [
                (payment_id, sign, f"[{outcome}]", max_event_time)
                for sign, outcome in signed
                if outcome
            ]
    yield pd.DataFrame(
        _pad_changes(changes, len(stored_versions)), columns=list(_CHANGE_SCHEMA)
    )


def _pad_changes(changes: list[tuple], num_versions: int) -> list[tuple]:
    """Pad the changes to at least one output row per version in the state row.

    A Python worker buffers state rows until it has an Arrow batch of output to send them with, so
    thousands could accumulate when outcomes are rare. Padding bounds the state in a batch by its
    row count. The padding rows are filtered out as soon as they leave Python.
    """
    return changes + [_PADDING_ROW] * (
        max(num_versions, _MIN_ROWS_PER_CALL) - len(changes)
    )


def _compute_outcome(rule: VersionRule, versions: list[Version]) -> str:
    return (
        ",".join(version.facts for version in rule.decide(versions)) if versions else ""
    )
