"""Models trained on the extracts: risk and fraud scores, segments, a forecast and anomalies."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import anomalies, customer_risk, forecast, fraud, segments
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.sources.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

RISK_TEST_FROM = date(2026, 2, 1)
FRAUD_TEST_FROM = date(2025, 10, 1)
HISTORY_FROM = date(2025, 1, 1)
FORECAST_FROM = date(2025, 12, 1)
FORECAST_TO = date(2025, 12, 31)


def customer_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with a risk model trained on labels before ``RISK_TEST_FROM``."""
    inputs = QueryInputs(spark, data_dir)
    model_path = f"{scratch_folder(spark)}/customer_risk"
    features_df = customer_risk.build_customer_features(
        inputs.customer_mart(), inputs.accounts(), inputs.postings()
    )
    result = customer_risk.score_customers(
        features_df, inputs.risk_labels(), RISK_TEST_FROM, model_path
    )
    return result.scores.withColumnRenamed("score", "risk_score")


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting with a fraud model trained on labels before ``FRAUD_TEST_FROM``."""
    inputs = QueryInputs(spark, data_dir)
    model_path = f"{scratch_folder(spark)}/fraud"
    features_df = fraud.build_posting_features(inputs.postings())
    result = fraud.score_postings(
        features_df, inputs.fraud_labels(), FRAUD_TEST_FROM, model_path
    )
    return result.scores.withColumnRenamed("score", "fraud_score")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active customers into four segments by balance, activity and transaction size."""
    inputs = QueryInputs(spark, data_dir)
    return segments.segment_customers(
        inputs.customer_mart(), inputs.accounts(), inputs.postings()
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one month of forecast and actual daily credit and debit counts."""
    postings_df = QueryInputs(spark, data_dir).postings()
    forecast_df = materialize(
        forecast.forecast_volume(postings_df, HISTORY_FROM, FORECAST_FROM, FORECAST_TO)
    )
    for error_metrics in forecast.compute_forecast_errors(forecast_df).collect():
        log.info("%s: mean absolute error %.1f, baseline %.1f", *error_metrics)
    return forecast_df.drop("baseline_count")


def account_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by behavioural anomaly score for risk review."""
    inputs = QueryInputs(spark, data_dir)
    return anomalies.rank_accounts(inputs.accounts(), inputs.postings())
