"""Stateless streaming updates to the active-merchant bitmaps.

Bitmap union is idempotent, so a batch does not need to know which merchants earlier batches saw.
It publishes its own bitmaps, at most one per payment, and they are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import aliased_columns
from tollbook.operators.bitmaps import bitmap_count_expr
from tollbook.plans.merchants.activity import build_daily_bitmaps
from tollbook.sources.releases import Draft
from tollbook.sources.tables import Source
from tollbook.streaming.live_tables import ACTIVITY_BITMAPS
from tollbook.streaming.runner import StreamOptions, maintain_tables, read_stream


def stream_account_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain `account_activity` as payments are booked, handling duplicates and late data.

    Returns the daily merchant count per provider. The output supports the same reports as that of
    `publish_account_activity`; use that job instead if payments can change after booking.
    """
    table = ACTIVITY_BITMAPS

    def update_tables(draft: Draft, batch: DataFrame) -> None:
        table.record(draft, build_daily_bitmaps(batch))

    payments = read_stream(spark, source, "payments", pace)
    bitmaps = table.read(
        maintain_tables(payments, output, pace, update_tables, table.name)
    )
    by_provider_day = bitmaps.groupBy("payment_system_id", "activity_date")
    return by_provider_day.agg(
        *aliased_columns(transacting_accounts=bitmap_count_expr("members"))
    )
