"""Unsupervised anomaly detection for accounts.

Accounts are ranked by Mahalanobis distance, which also detects unusual combinations of
individually normal features, such as large transactions on a nearly empty account. Outliers
inflate the covariance they are measured against, so the model is fitted twice, the second time
without the outliers found by the first fit.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from ledgerloom.functions.times import truncate_to_hour
from ledgerloom.models import activity
from ledgerloom.operators.frames import with_column_once
from ledgerloom.operators.ordered import row_number, with_window_measures
from ledgerloom.sources.scratch import materialize

FEATURE_COLUMNS = (
    "balance",
    "activity",
    "amount_size",
    "largest_amount",
    "debit_share",
    "night_share",
    "bursts",
)
# 99th percentile of the chi-squared distribution with one degree of freedom per feature.
SQUARED_DISTANCE_THRESHOLD = 18.48

# Avoids division by zero when a feature is constant across all accounts.
_VARIANCE_FLOOR = 1e-6


def build_account_features(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Build ``FEATURE_COLUMNS`` for each account in silver or with postings; null where unknown."""
    account_totals = activity.account_activity(
        postings,
        F.max("amount").alias("largest"),
        count_distinct(truncate_to_hour("transaction_date")).alias("active_hours"),
    )
    posting_count = col("posting_count")
    exprs = (
        when(isnotnull("current_balance"), activity.log_money("current_balance")),
        log(posting_count),
        log(activity.mean_amount()),
        log(col("largest") / activity.mean_amount()),
        activity.debit_share(),
        activity.night_share(),
        (posting_count - col("active_hours"))
        / (posting_count + activity.PRIOR_POSTINGS),
    )
    feature_cols = (
        expr.alias(name) for name, expr in zip(FEATURE_COLUMNS, exprs, strict=True)
    )
    return (
        accounts.filter("account_id IS NOT NULL")
        .join(account_totals, "account_id", "full")
        .select(
            "account_id", "customer_id", "account_type", "posting_count", *feature_cols
        )
        .fillna({"posting_count": 0})
    )


def rank_accounts(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return every account with its ``anomaly_rank``, score and top contributing feature.

    The model is fitted on accounts with no missing features. When scoring, missing features are
    imputed with the mean.
    """
    features = materialize(build_account_features(accounts, postings))
    complete_rows = features.dropna(subset=FEATURE_COLUMNS)
    inliers = _with_mahalanobis_distance(complete_rows, complete_rows).filter(
        col("squared") <= SQUARED_DISTANCE_THRESHOLD
    )
    contributions = (
        F.expr(f"struct(due_to_{name} AS part, '{name}' AS trait)")
        for name in FEATURE_COLUMNS
    )
    scored = _with_mahalanobis_distance(features, inliers).select(
        *features.drop(*FEATURE_COLUMNS).columns,
        F.round(sqrt(greatest("squared", lit(0.0))), 6).alias("anomaly_score"),
        greatest(*contributions)["trait"].alias("main_factor"),
    )
    ranked = with_window_measures(
        materialize(scored).withColumn("highest_first", -col("anomaly_score")),
        [],
        ["highest_first", "account_id"],
        anomaly_rank=row_number(),
    )
    return ranked.select("anomaly_rank", *scored.columns)


def _with_mahalanobis_distance(
    features: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Add the ``squared`` distance from ``reference_df`` and each feature's contribution to it."""
    means, covariance = _compute_mean_and_covariance(reference_df)
    precision = np.linalg.pinv(
        covariance + _VARIANCE_FLOOR * np.eye(len(FEATURE_COLUMNS)), hermitian=True
    )
    deviation_cols = [f"off_{name}" for name in FEATURE_COLUMNS]
    deviations = (
        col(name) - mean
        for name, mean in zip(FEATURE_COLUMNS, means.tolist(), strict=True)
    )
    features = features.withColumns(
        dict(zip(deviation_cols, map(zeroifnull, deviations), strict=True))
    )

    def compute_contribution(index: int) -> Column:
        terms = zip(deviation_cols, precision[index].tolist(), strict=True)
        return col(deviation_cols[index]) * sum(
            col(name) * weight for name, weight in terms
        )

    contributions = {
        f"due_to_{name}": compute_contribution(index)
        for index, name in enumerate(FEATURE_COLUMNS)
    }
    return with_column_once(
        features.withColumns(contributions), "squared", sum(map(col, contributions))
    )


def _compute_mean_and_covariance(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of ``FEATURE_COLUMNS`` in a single aggregation."""
    num_features = len(FEATURE_COLUMNS)
    upper_indices = np.triu_indices(len(FEATURE_COLUMNS))
    terms = [
        *FEATURE_COLUMNS,
        *(
            f"{FEATURE_COLUMNS[i]} * {FEATURE_COLUMNS[j]}"
            for i, j in zip(*upper_indices, strict=True)
        ),
    ]
    averages = features.selectExpr(
        *(f"zeroifnull(avg({term}))" for term in terms)
    ).first()
    means = np.array(averages[:num_features])
    second_moments = np.zeros((num_features, num_features))
    second_moments[upper_indices] = second_moments.T[upper_indices] = averages[
        num_features:
    ]
    return means, second_moments - np.outer(means, means)
