"""Reports and risk signals as gold tables, built and refreshed like the two core marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.jobs.gold import MARTS, POSTINGS, Mart
from ledgerloom.models import anomalies
from ledgerloom.plans import (
    estimates,
    identity,
    integrity,
    ledger,
    reports,
    risk,
    statements,
)

_CUSTOMER_ACCOUNT_SOURCES = ("customers", "accounts")


def _make_postings_report(
    name: str, build: Callable[..., DataFrame], *sources: str
) -> Mart:
    """Define a report whose ``build`` takes the silver ``sources``, then the ledger postings."""

    def build_from_silver(*tables: DataFrame) -> DataFrame:
        *other_tables, transactions = tables
        return build(*other_tables, ledger.to_postings(transactions))

    return Mart(name, (*sources, "transactions"), build_from_silver)


REPORTS = (
    Mart(
        "top_customers_by_product",
        _CUSTOMER_ACCOUNT_SOURCES,
        reports.top_customers_by_product,
    ),
    Mart("balance_deciles", _CUSTOMER_ACCOUNT_SOURCES, reports.balance_deciles),
    Mart(
        "timeline_violations",
        (*_CUSTOMER_ACCOUNT_SOURCES, "transactions"),
        integrity.timeline_violations,
    ),
    Mart("customer_identity_clusters", ("customers",), identity.identity_clusters),
    Mart("similar_customers", ("customers",), identity.similar_customers),
    _make_postings_report("movements_cube", reports.movements_cube, "accounts"),
    _make_postings_report(
        "customer_activity_360", reports.customer_activity, *_CUSTOMER_ACCOUNT_SOURCES
    ),
    _make_postings_report(
        "cohort_activity", reports.cohort_activity, *_CUSTOMER_ACCOUNT_SOURCES
    ),
    _make_postings_report("daily_cash_flow", statements.daily_cash_flow),
    _make_postings_report("account_running_balance", statements.running_balances),
    _make_postings_report("account_monthly_statements", statements.monthly_statements),
    _make_postings_report("duplicate_charge_suspects", risk.repeated_charges),
    _make_postings_report("debit_velocity_alerts", risk.velocity_alerts),
    _make_postings_report("unusual_amounts", risk.unusual_amounts),
    _make_postings_report("transfer_leg_matching", risk.transfers),
    _make_postings_report("approx_active_accounts", estimates.active_accounts),
    _make_postings_report("approx_amount_quantiles", estimates.amount_quantiles),
    _make_postings_report("approx_busiest_accounts", estimates.busiest_accounts),
    _make_postings_report("audit_sample", estimates.audit_sample),
    _make_postings_report(
        "account_anomaly_ranking", anomalies.rank_accounts, "accounts"
    ),
)

GOLD_TABLES = {mart.name: mart for mart in (*MARTS, POSTINGS, *REPORTS)}
