"""Register published tables as Spark SQL temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table in a mapping, such as a `Release`, as a temporary view of the same name.

    All tables are opened before any view is replaced. A release's files are immutable, so its views
    show a consistent snapshot until they are registered again.
    """
    for name, df in dict(tables).items():
        df.createOrReplaceTempView(name)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temporary views and a copy of the current configuration."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
