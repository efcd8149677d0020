"""Tuning settings that control how a job is distributed. They do not affect results."""

import re

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tollbook.hotKeyRows"
PERIODS_PER_ACCOUNT = "spark.tollbook.periodsPerAccount"

_SIZE = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_SIZE_PREFIXES = ["", "k", "m", "g", "t", "p"]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed before it can be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def get_max_periods_per_account(spark: SparkSession) -> int:
    """Return the maximum number of subscription periods per account to collect into one row."""
    return int(spark.conf.get(PERIODS_PER_ACCOUNT, "128"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, prefix = _SIZE.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)
