"""Alerts for payments that stay pending too long."""

from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import epoch_micros, micros_to_timestamp
from tollbook.session import run_steps_concurrently
from tollbook.sources.releases import Draft
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source
from tollbook.streaming.live_tables import STUCK_PAYMENTS, WAITING_PAYMENTS
from tollbook.streaming.runner import StreamOptions, maintain_tables, read_stream
from tollbook.streaming.state import VersionRule, Version, compute_signed_changes

_MICROS_PER_HOUR = 3_600_000_000
_IS_OPEN = "status = 'pending' AND is_deleted IS NOT TRUE"


def stream_stuck_pending(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    hours: int = 24,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `stuck_payments`: payments pending longer than `hours`, and when they resolved.

    Uses event time, taken as the latest `updated_at` seen. A late version can move either end of a
    pending interval, and any alert it invalidates is retracted. Pending payments that are not yet
    overdue are stored in `waiting_payments`, so only those need checking as time advances. `hours`
    cannot be changed for an existing output directory.
    """
    timeout_micros = hours * _MICROS_PER_HOUR

    def update_tables(draft: Draft, batch: DataFrame) -> None:
        changes = materialize(batch, "changes")
        [(batch_max_time,)] = changes.selectExpr("max(clock)").collect()
        times = (
            time
            for time in (batch_max_time, draft.notes.get("clock_micros"))
            if time is not None
        )
        max_event_time = draft.notes["clock_micros"] = max(times, default=None)

        is_overdue = f"{epoch_micros('pending_since')} < {(max_event_time or 0) - timeout_micros}L"
        is_alert = f"resolved_at IS NOT NULL OR {is_overdue}"
        intervals = _extract_pending_intervals(changes)
        alerts, waiting = intervals.filter(is_alert), intervals.filter(
            f"NOT ({is_alert})"
        )
        if WAITING_PAYMENTS.changes in draft:
            newly_overdue = WAITING_PAYMENTS.net(
                draft[WAITING_PAYMENTS.changes]
            ).filter(is_overdue)
            alerts = alerts.unionByName(newly_overdue)
            waiting = waiting.unionByName(with_columns(newly_overdue, sign="-sign"))
        run_steps_concurrently(
            spark,
            lambda: STUCK_PAYMENTS.record(draft, alerts),
            lambda: WAITING_PAYMENTS.record(draft, waiting),
        )

    payload_expr = (
        f"struct({epoch_micros('updated_at')} AS time, payment_system_id, status)"
    )
    attempts = read_stream(spark, source, "payment_attempts", pace)
    changes = compute_signed_changes(
        attempts, build_pending_rule(timeout_micros), _IS_OPEN, payload_expr
    )
    state_signature = f"{STUCK_PAYMENTS.name} after {hours} hours"
    return STUCK_PAYMENTS.read(
        maintain_tables(changes, output, pace, update_tables, state_signature)
    )


def build_pending_rule(patience: int) -> VersionRule:
    """Build a rule that selects the first pending version and the one resolving it, if any.

    A payment that resolves within the timeout (`patience`, in microseconds) has no outcome.
    """
    return VersionRule(
        partial(_select_boundary_candidates, patience),
        partial(_find_pending_interval, patience),
    )


def _find_pending_interval(patience: int, versions: list[Version]) -> list[Version]:
    remaining = iter(versions)
    if start := next((version for version in remaining if version.is_marked), None):
        end = next((version for version in remaining if not version.is_marked), None)
        if end is None or end.time - start.time > patience:
            return [start, end] if end else [start]
    return []


def _select_boundary_candidates(
    patience: int, versions: list[Version]
) -> list[Version]:
    """Select the first pending version and the first and last non-pending version per time bucket.

    Buckets are one timeout (`patience`) wide, so if a version in the middle of a bucket would end a
    pending interval, the bucket's last version also ends it within the timeout. A payment's state
    is therefore bounded by elapsed time, regardless of how many versions it has.
    """
    candidates = [version for version in versions if version.is_marked][:1]
    start_time = candidates[0].time if candidates else versions[-1].time
    non_pending = (version for version in versions if not version.is_marked)
    for _, bucket in groupby(
        non_pending, lambda version: version.time // max(patience, 1)
    ):
        first, *rest = bucket
        candidates += [first, *rest[-1:]]
        if candidates[-1].time > start_time:
            break
    return candidates


def _extract_pending_intervals(changes: DataFrame) -> DataFrame:
    return changes.filter("sign <> 0").select(
        "payment_id",
        *aliased_columns(
            payment_system_id="outcome[0].payment_system_id",
            pending_since=micros_to_timestamp("outcome[0].time"),
            resolved_at=micros_to_timestamp("get(outcome, 1).time"),
            resolved_status="get(outcome, 1).status",
        ),
        "sign",
    )
