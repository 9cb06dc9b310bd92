"""Risk signals, funds tracing and know-your-customer (KYC) checks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import identity, risk
from ledgerloom.queries.inputs import QueryInputs


def duplicate_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits repeated within one minute under a different transaction ID."""
    return risk.repeated_charges(QueryInputs(spark, data_dir).postings())


def debit_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that bring an account's debit count to five or more within one hour."""
    return risk.velocity_alerts(QueryInputs(spark, data_dir).postings())


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that exceed five times their account's median amount."""
    return risk.unusual_amounts(QueryInputs(spark, data_dir).postings())


def debits_after_email_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report debits made within one day after a customer's email changed."""
    inputs = QueryInputs(spark, data_dir)
    return risk.find_debits_after_email_change(
        inputs.customers(), inputs.accounts(), inputs.postings(), inputs.customer_feed()
    )


def transfer_leg_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the debit and credit legs of each internal transfer."""
    return risk.transfers(QueryInputs(spark, data_dir).postings())


def fraud_funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts that funds from a confirmed fraud could have reached through transfers."""
    inputs = QueryInputs(spark, data_dir)
    return risk.trace_fraud_funds(inputs.postings(), inputs.fraud_labels())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared emails and addresses."""
    return identity.identity_clusters(QueryInputs(spark, data_dir).customers())


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate customers, using fuzzy matching to tolerate typos."""
    return identity.similar_customers(QueryInputs(spark, data_dir).customers())
