"""Train the customer risk and fraud classifiers and write their scores to gold."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.jobs.gold import CUSTOMER_360
from ledgerloom.models import customer_risk, fraud
from ledgerloom.plans.ledger import to_postings
from ledgerloom.sources.lake import Lake

RISK_SCORES = "customer_risk_scores"
FRAUD_SCORES = "fraud_scores"


def score_risk(
    lake: Lake, labels: DataFrame, test_from: date, model_path: str
) -> float | None:
    """Write each customer's risk score and return the ROC AUC on the out-of-time test set."""
    features = customer_risk.build_customer_features(
        lake.gold(CUSTOMER_360.name).read(),
        lake.silver("accounts").read(),
        _read_postings(lake),
    )
    result = customer_risk.score_customers(features, labels, test_from, model_path)
    lake.gold(RISK_SCORES).overwrite(result.scores)
    return result.test_auc


def score_fraud(
    lake: Lake, labels: DataFrame, test_from: date, model_path: str
) -> float | None:
    """Write each posting's fraud score and return the ROC AUC on the out-of-time test set."""
    features = fraud.build_posting_features(_read_postings(lake))
    result = fraud.score_postings(features, labels, test_from, model_path)
    lake.gold(FRAUD_SCORES).overwrite(result.scores)
    return result.test_auc


def _read_postings(lake: Lake) -> DataFrame:
    return to_postings(lake.silver("transactions").read())
