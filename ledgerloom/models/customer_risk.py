"""Predict the probability that a customer is labelled high-risk from balances and activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p, zeroifnull

from ledgerloom.models import activity
from ledgerloom.models.classifier import ScoringResult, train_and_score


def build_customer_features(
    customer_mart: DataFrame, accounts: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build one feature row per non-null ``customer_id``, even without accounts or postings."""
    customer_totals = activity.customer_activity(accounts, postings)
    customers = customer_mart.filter("customer_id IS NOT NULL").join(
        customer_totals, "customer_id", "left"
    )
    features = {
        "log_balance": activity.log_money("total_balance"),
        # The mart also reports unknown balances as 0, so 0 is less informative than a low balance.
        "has_balance": col("total_balance") > 0,
        "log_accounts": log1p("number_of_accounts"),
        "log_postings": log1p(zeroifnull("posting_count")),
        "log_mean_amount": log1p(zeroifnull(activity.mean_amount())),
        "debit_share": activity.debit_share(),
        "night_share": activity.night_share(),
    }
    return customers.select(
        "customer_id",
        *(expr.cast("double").alias(name) for name, expr in features.items())
    )


def score_customers(
    features: DataFrame, risk_labels: DataFrame, test_from: date, model_path: str
) -> ScoringResult:
    """Train the risk model, save it, and score every customer."""
    return train_and_score(
        features, risk_labels, "customer_id", "is_high_risk", test_from, model_path
    )
