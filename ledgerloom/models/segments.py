"""Customer segmentation by total balance, posting count and mean posting amount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, log1p, stddev_pop, struct

from ledgerloom.models import activity
from ledgerloom.sources.scratch import materialize_with_count

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("total_balance", "posting_count", "mean_amount")


def segment_customers(
    customer_mart: DataFrame,
    accounts: DataFrame,
    postings: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> DataFrame:
    """Return active customers with their ``FEATURE_COLUMNS`` and a k-means ``segment``.

    Features are log-transformed and standardized so that neither the currency unit nor a few very
    wealthy customers dominate the clustering.
    """
    active_customers, customer_count = materialize_with_count(
        customer_mart.filter(col("total_balance") < float("inf"))
        .join(activity.customer_activity(accounts, postings), "customer_id")
        .withColumn("mean_amount", activity.mean_amount())
        .select("customer_id", *FEATURE_COLUMNS)
    )
    if not customer_count:
        return active_customers.withColumn("segment", lit(0))

    log_features = {f"scaled_{name}": log1p(name) for name in FEATURE_COLUMNS}
    stat_exprs = (struct(avg(expr), stddev_pop(expr)) for expr in log_features.values())
    stats = active_customers.agg(*stat_exprs).first()
    scaled_features = {
        name: (expr - mean) / stddev if stddev else lit(0.0)
        for (name, expr), (mean, stddev) in zip(
            log_features.items(), stats, strict=True
        )
    }
    vectors = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(active_customers.withColumns(scaled_features))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return (
        k_means.fit(vectors)
        .transform(vectors)
        .select(*active_customers.columns, "segment")
    )
