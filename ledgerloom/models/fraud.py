"""Score postings for fraud using only the account history available at posting time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from ledgerloom.functions.times import MICROS_PER_SECOND, epoch_micros
from ledgerloom.models.classifier import ScoringResult, train_and_score
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    previous_row,
    running_min,
    running_sum,
    with_window_measures,
)
from ledgerloom.plans import ledger
from ledgerloom.sources.scratch import materialize

BURST_WINDOW_SECONDS = 900
# Log amounts are summed as scaled integers so that features do not depend on partitioning.
_LOG_SCALE = 1_000_000


def build_posting_features(postings: DataFrame) -> DataFrame:
    """Build one row of point-in-time features per posting in a single ordered scan per account.

    Postings that differ only by id are grouped before the scan, so ids do not affect the features.
    """
    base_df = materialize(
        postings.select(
            "transaction_id",
            "account_id",
            epoch_micros("transaction_date").alias("at"),
            (log1p("amount") * _LOG_SCALE).cast("bigint").alias("size"),
            ledger.is_debit().alias("is_debit"),
            ledger.is_at_night().alias("is_at_night"),
            (col("amount") == floor("amount")).alias("is_whole"),
        )
    )
    group_keys = base_df.drop("transaction_id").columns
    group_log_sum = col("size") * col("copies")
    history = with_window_measures(
        materialize(base_df.groupBy(group_keys).agg(count("*").alias("copies"))),
        ["account_id"],
        ["at", "size", "is_debit", "is_whole"],
        number=running_sum("copies"),
        size_so_far=running_sum(group_log_sum),
        first_at=running_min("at"),
        before=previous_row("at", "size", "is_debit"),
    )

    gap = (col("at") - col("before.at")) / MICROS_PER_SECOND
    mean_gap = (col("at") - col("first_at")) / MICROS_PER_SECOND / col("number")
    mean_log_amount = try_divide(
        col("size_so_far") - group_log_sum, col("number") - col("copies")
    )
    features = {
        "is_debit": col("is_debit"),
        "is_at_night": col("is_at_night"),
        "is_whole": col("is_whole"),
        "log_amount": col("size") / _LOG_SCALE,
        "log_history": log("number"),
        "above_usual_amount": (col("size") - mean_log_amount) / _LOG_SCALE,
        "sooner_than_usual": greatest(log1p(mean_gap) - log1p(gap), lit(0.0)),
        "in_debit_burst": col("is_debit")
        & col("before.is_debit")
        & (gap <= BURST_WINDOW_SECONDS)
        & (mean_gap > BURST_WINDOW_SECONDS),
        "repeats_amount": col("size") == col("before.size"),
        "log_copies": log("copies"),
    }
    feature_cols = (
        zeroifnull(expr.cast("double")).alias(name) for name, expr in features.items()
    )
    return lookup_join(base_df, history, group_keys).select(
        "transaction_id", *feature_cols
    )


def score_postings(
    features: DataFrame, fraud_labels: DataFrame, test_from: date, model_path: str
) -> ScoringResult:
    """Train the fraud model, save it, and score every posting."""
    return train_and_score(
        features, fraud_labels, "transaction_id", "is_fraud", test_from, model_path
    )
