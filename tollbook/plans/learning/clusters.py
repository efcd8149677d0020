"""Cluster merchants by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.functions.money import total
from tollbook.operators.usage import aggregate_provider_usage
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_table

_FEATURES = {
    "frequency": "ln(successful_payments)",
    "size": "ln(DOUBLE(gross_payment_volume) / successful_payments)",
    "spread": "DOUBLE(payment_systems_used)",
}
# K-means always converges, so it needs no iteration limit.
_UNLIMITED_ITERATIONS = 2**31 - 1
_MIN_TASKS = 4
_MERCHANTS_PER_TASK = 100_000


def merchant_behaviour_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster merchants with k-means on payment frequency, payment size and provider count."""
    payments = read_table(spark, source, "payments").filter(
        "account_id IS NOT NULL AND amount > 0"
    )
    merchants = materialize(
        aggregate_provider_usage(payments, payments="count(*)")
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                successful_payments="sum(payments)",
                gross_payment_volume=total("sum(volume)"),
                payment_systems_used="count(*)",
            )
        ),
        "merchants",
    )
    # Round the statistics so that floating-point summation order cannot change the scaled features.
    stats = merchants.selectExpr(
        "count(*) AS merchants",
        *(
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9)) AS {name}"
            for name, expr in _FEATURES.items()
        ),
    ).collect()[0]
    if not any(stats[name][1] for name in _FEATURES):
        # The input is empty or every feature is constant, and k-means needs two distinct points.
        return with_columns(merchants, cluster_id="0")

    z_scores = {
        name: _z_score_expr(expr, *stats[name]) for name, expr in _FEATURES.items()
    }
    features_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(with_columns(merchants, **z_scores))
    # Centroid initialization depends on partitioning and row order, so pin both for reproducibility.
    num_partitions = max(_MIN_TASKS, stats.merchants // _MERCHANTS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "account_id"
    ).sortWithinPartitions("account_id")
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=0.01,
        predictionCol="cluster_id",
    )
    return (
        kmeans.fit(train_df)
        .transform(features_df)
        .select(*merchants.columns, "cluster_id")
    )


def _z_score_expr(expr: str, mean: float, stddev: float) -> str:
    return f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
