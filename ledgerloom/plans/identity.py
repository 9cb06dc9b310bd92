"""Know-your-customer checks: records that may belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    nullif,
)

from ledgerloom.functions.text import folded, normalize_whitespace, trigrams
from ledgerloom.operators.frames import with_column_once
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.similarity import find_similar_pairs
from ledgerloom.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers into connected components linked by shared emails or addresses."""
    address = nullif(folded("address"), lit(""))
    links = array(concat(lit("email:"), "email"), concat(lit("address:"), address))
    nodes = materialize(
        customers.filter("customer_id IS NOT NULL").select(
            col("customer_id").alias("node"), array_compact(links).alias("links")
        )
    )
    components = connected_components(
        nodes.select("node", explode("links").alias("link"))
    )
    components = materialize(components)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return nodes.join(
        lookup_join(components, clusters, "component"), "node", "left"
    ).select(
        col("node").alias("customer_id"),
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def similar_customers(
    customers: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Fuzzy-match pairs of customers by the trigram similarity of their name and address."""
    match_text = normalize_whitespace(
        lower(concat_ws(" ", "first_name", "last_name", "address"))
    )
    with_address = customers.filter(
        col("customer_id").isNotNull() & col("address").rlike(r"\S")
    )
    normalized = with_address.select(
        col("customer_id").alias("id"), match_text.alias("text")
    )
    tokenized = with_column_once(normalized, "elements", trigrams(col("text")))
    return find_similar_pairs(tokenized, threshold).toDF(
        "customer_id_a", "customer_id_b", "similarity"
    )
