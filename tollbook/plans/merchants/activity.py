"""Daily merchant activity bitmaps per provider, and exact distinct counts derived from them.

Distinct counts are not additive, but bitmaps can be merged. The ledger is therefore aggregated to
daily bitmaps once, and any window, month or set of providers is counted without rescanning it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import StorageError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.dates import date_literal, month_start, timestamp_literal
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import ACCOUNT_ACTIVITY
from tollbook.operators.activity import (
    compute_monthly_flows,
    compute_rolling_distinct_counts,
)
from tollbook.operators.bitmaps import (
    bitmap_agg_expr,
    bitmap_block_expr,
    bitmap_count_expr,
    bitmap_union_expr,
)
from tollbook.sources.releases import publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, has_table, read_table

_PROVIDER = "payment_system_id"
_DAY = "activity_date"
_MONTH = "payment_month"


def build_daily_bitmaps(payments: DataFrame) -> DataFrame:
    """Build one bitmap of merchants with a valid payment per provider, day and ID block."""
    group_columns = aliased_columns(
        **{_DAY: "CAST(created_at AS DATE)"}, block=bitmap_block_expr("account_id")
    )
    valid_payments = payments.filter(f"{IS_VALID_PAYMENT} AND account_id IS NOT NULL")
    return valid_payments.groupBy(_PROVIDER, *group_columns).agg(
        *aliased_columns(members=bitmap_agg_expr("account_id"))
    )


def publish_account_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months: Sequence[date] = (),
) -> DataFrame:
    """Publish daily active-merchant bitmaps per provider and return a summary of each stored month.

    If `months` is given (as any date in each month), only those months are read from the ledger
    and overwritten; other partitions are untouched. When overlaid on the model tables, the bitmaps
    replace the ledger as the input to `active_accounts` and `provider_merchant_flows`.
    """
    payments = read_table(spark, source, "payments")
    month_starts = {day.replace(day=1) for day in months}
    if month_starts:
        payments = payments.filter(
            " OR ".join(map(_created_in_month_predicate, sorted(month_starts)))
        )
    with publishing(spark, output) as release:
        if month_starts and ACCOUNT_ACTIVITY not in release:
            raise StorageError(
                "publish the activity of all months before refreshing some"
            )
        partitions_to_replace = [start.isoformat() for start in month_starts] or None
        bitmaps = build_daily_bitmaps(payments)
        stored_bitmaps = release.write_partitions(
            ACCOUNT_ACTIVITY, bitmaps, month_start(_DAY), partitions_to_replace
        )
    blocks = _with_month(stored_bitmaps).groupBy(_MONTH, "block")
    blocks = blocks.agg(
        *aliased_columns(bitmaps="count(*)", members=bitmap_union_expr("members"))
    )
    summary_columns = aliased_columns(
        stored_bitmaps="sum(bitmaps)", transacting_accounts=bitmap_count_expr("members")
    )
    return blocks.groupBy(_MONTH).agg(*summary_columns)


def active_accounts(
    spark: SparkSession, source: Source, *, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact counts of active merchants over trailing windows, per provider and day.

    A merchant is active on any day it has a valid payment. Each length in `windows`, in days, adds
    a column such as `active_accounts_7d`. Rows with a null provider are platform totals. Days on
    which all counts are 0 are omitted, as are days after the last activity in the ledger.
    """
    bitmaps = _load_activity_bitmaps(spark, source)
    with_platform_rows = with_columns(
        bitmaps, **{_PROVIDER: f"explode(array({_PROVIDER}, NULL))"}
    )
    window_sizes = {f"active_accounts_{days}d": days for days in windows}
    return compute_rolling_distinct_counts(
        with_platform_rows, _PROVIDER, _DAY, window_sizes
    ).filter(_build_max_date_predicate(_DAY, bitmaps))


def provider_merchant_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each provider's monthly inflows and outflows of active merchants.

    Active merchants are `retained` from the previous month, `won` if they used only other providers
    that month, `returned` after a month or more without payments, or `new` to the platform. The
    rest of the previous month's merchants are `lost` if they now use only other providers, or
    `lapsed` if they use none. `exclusive` merchants use a single provider in the month.

    Rows with a null provider are platform totals. A month is included if it or the previous month
    has active merchants, up to the last month in the ledger.
    """
    bitmaps = _load_activity_bitmaps(spark, source)
    flows = compute_monthly_flows(_with_month(bitmaps), _PROVIDER, _MONTH, "accounts")
    return flows.filter(_build_max_date_predicate(_MONTH, bitmaps))


def _load_activity_bitmaps(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's stored bitmaps, or build them from a single scan of its ledger."""
    if has_table(spark, source, ACCOUNT_ACTIVITY):
        return read_table(spark, source, ACCOUNT_ACTIVITY)
    return materialize(
        build_daily_bitmaps(read_table(spark, source, "payments")), "activity"
    )


def _with_month(bitmaps: DataFrame) -> DataFrame:
    return with_columns(bitmaps, **{_MONTH: month_start(_DAY)})


def _created_in_month_predicate(month: date) -> str:
    """Build a range predicate, which allows file skipping where a function of `created_at` would not."""
    start = timestamp_literal(month)
    return f"(created_at >= {start} AND created_at < {start} + INTERVAL 1 MONTH)"


def _build_max_date_predicate(date_column: str, bitmaps: DataFrame) -> str:
    [(max_date,)] = bitmaps.selectExpr(f"max({_DAY})").collect()
    return f"{date_column} <= {date_literal(max_date or date.min)}"
