"""Tests that evaluate the models on held-out data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerloom.entities import TRANSACTIONS
from ledgerloom.functions.times import time_literal
from ledgerloom.models import classifier, forecast, fraud
from ledgerloom.plans.ledger import to_postings
from ledgerloom.plans.silver import build_silver_table
from ledgerloom.queries import scoring
from ledgerloom.queries.inputs import QueryInputs
from tests.comparison import assert_same_rows
from tests.rows import BRONZE_TRANSACTION_SCHEMA, make_transaction

LABEL_SCHEMA = "id int, verdict boolean, reviewed_on date"
EARLY, LATE = date(2025, 1, 1), date(2025, 6, 1)


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    margins = np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    return float((np.sign(margins).mean() + 1) / 2)


@pytest.mark.parametrize(
    ("query", "labels", "test_from", "least_auc"),
    [
        (scoring.customer_risk_model, "risk_labels", scoring.RISK_TEST_FROM, 0.75),
        (scoring.fraud_score_model, "fraud_labels", scoring.FRAUD_TEST_FROM, 0.85),
    ],
)
def test_scores_meet_minimum_auc_on_test_split(
    spark, data_root, query, labels, test_from, least_auc
):
    data_dir = data_root / "sf0.1"
    scores_pdf = query(spark, str(data_dir)).toDF("id", "split", "score").toPandas()
    labels_pdf = pd.read_parquet(data_dir / f"{labels}.parquet").dropna()
    joined_pdf = scores_pdf.merge(labels_pdf.set_axis(["id", "verdict", "day"], axis=1))
    assert scores_pdf.id.is_unique and scores_pdf.score.between(0, 1).all()
    assert (
        joined_pdf.split == np.where(joined_pdf.day < test_from, "train", "test")
    ).all()
    assert (scores_pdf.split == "unlabelled").sum() == len(scores_pdf) - len(joined_pdf)
    test_pdf = joined_pdf[joined_pdf.split == "test"]
    assert pairwise_auc(test_pdf.score, test_pdf.verdict.astype(bool)) >= least_auc


def test_customers_with_unusual_or_missing_amounts_are_scored(spark, extracts):
    scores_pdf = scoring.customer_risk_model(spark, extracts).toPandas()
    assert (
        len(scores_pdf)
        == QueryInputs(spark, extracts).customers().dropna(subset="customer_id").count()
    )
    assert scores_pdf.risk_score.between(0, 1).all()


def test_held_out_labels_affect_auc_but_not_scores(frame, tmp_path):
    features_df = frame("id int, size double", *((n, float(n % 10)) for n in range(60)))

    def train(flip_test_labels: bool) -> classifier.ScoringResult:
        train_rows = ((n, n % 10 > 4, EARLY) for n in range(30))
        test_rows = ((n, (n % 10 > 4) != flip_test_labels, LATE) for n in range(30, 50))
        labels_df = frame(LABEL_SCHEMA, *train_rows, *test_rows)
        path = str(tmp_path / f"model-{flip_test_labels}")
        return classifier.train_and_score(
            features_df, labels_df, "id", "verdict", LATE, path
        )

    baseline, flipped = train(False), train(True)
    assert_same_rows(flipped.scores.collect(), baseline.scores.collect())
    assert (baseline.test_auc, flipped.test_auc) == (1.0, 0.0)


@pytest.mark.parametrize("labels", [[], [(1, False, EARLY)], [(1, True, EARLY)]])
def test_scoring_handles_empty_or_single_class_training_set(frame, tmp_path, labels):
    features_df = frame("id int, size double", (1, 1.0), (2, 2.0))
    result = classifier.train_and_score(
        features_df,
        frame(LABEL_SCHEMA, *labels),
        "id",
        "verdict",
        LATE,
        str(tmp_path / "model"),
    )
    assert [0 <= row.score <= 1 for row in result.scores.collect()] == [True, True]
    assert result.test_auc is None


def test_area_under_roc_gives_ties_half_credit(frame):
    scores_pdf = pd.DataFrame(
        {"score": [0.1, 0.4, 0.4, 0.4, 0.9], "label": [0.0, 1.0, 0.0, 0.0, 1.0]}
    )
    auc = classifier.area_under_roc(
        frame("score double, label double", *scores_pdf.values.tolist())
    )
    assert auc == pytest.approx(pairwise_auc(scores_pdf.score, scores_pdf.label == 1))


def test_fraud_features_do_not_leak_future_data(spark, extracts):
    postings_df = QueryInputs(spark, extracts).postings()
    history_df = postings_df.where(
        col("transaction_date") < time_literal(datetime(2025, 3, 1, 13))
    )
    full_data_features_df = fraud.build_posting_features(postings_df).join(
        history_df, "transaction_id", "semi"
    )
    assert_same_rows(
        full_data_features_df.collect(),
        fraud.build_posting_features(history_df).collect(),
    )


def test_fraud_features_do_not_depend_on_ids(frame):
    def build_features(ids: str) -> list[tuple]:
        rows = (
            make_transaction(key, "a", amount)
            for key, amount in zip(ids, "5557", strict=True)
        )
        postings_df = to_postings(
            build_silver_table(frame(BRONZE_TRANSACTION_SCHEMA, *rows), TRANSACTIONS)
        )
        features_by_id = {
            key: values
            for key, *values in fraud.build_posting_features(postings_df).collect()
        }
        return [features_by_id[key] for key in ids]

    features = build_features("abcd")
    assert (
        features == build_features("zyxw")
        and features[0] == features[1] == features[2] != features[3]
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, data_root
):
    segments_pdf = scoring.customer_segments(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    log_features = np.log1p(
        segments_pdf[["total_balance", "posting_count", "mean_amount"]]
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.6 * (points**2).to_numpy().sum()
    )


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    forecast_pdf = scoring.daily_volume_forecast(spark, data_dir).toPandas()
    history_df = (
        QueryInputs(spark, data_dir)
        .postings()
        .where("transaction_date >= '2025-01-01' AND transaction_date < '2025-12-01'")
    )
    assert len(forecast_pdf) == 62
    for transaction_type, count in (
        history_df.groupBy("transaction_type").count().collect()
    ):
        group_pdf = forecast_pdf[forecast_pdf.transaction_type == transaction_type]
        daily_mean = count / (scoring.FORECAST_FROM - scoring.HISTORY_FROM).days
        forecast_mae = (group_pdf.forecast_count - group_pdf.actual_count).abs().mean()
        assert forecast_mae <= 0.8 * (daily_mean - group_pdf.actual_count).abs().mean()


def test_forecast_does_not_use_data_from_forecast_period(spark, extracts):
    postings_df = QueryInputs(spark, extracts).postings()
    history_df = postings_df.where(
        col("transaction_date") < time_literal(scoring.FORECAST_FROM)
    )
    period = (scoring.HISTORY_FROM, scoring.FORECAST_FROM, scoring.FORECAST_TO)
    full_data_forecast, history_only_forecast, empty_input_forecast = (
        forecast.forecast_volume(df, *period).drop("actual_count").collect()
        for df in (postings_df, history_df, postings_df.limit(0))
    )
    assert_same_rows(full_data_forecast, history_only_forecast)
    assert {row.forecast_count for row in empty_input_forecast} == {0.0}


def test_account_with_debit_burst_ranks_as_most_anomalous(spark, extracts):
    rows = sorted(scoring.account_anomaly_ranking(spark, extracts).collect())
    scores = [row.anomaly_score for row in rows]
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    assert scores == sorted(scores, reverse=True)
    assert (rows[0].account_id, rows[0].main_factor) == ("a-hot", "bursts")

    inputs = QueryInputs(spark, extracts)
    account_ids_df = (
        inputs.accounts()
        .select("account_id")
        .union(inputs.postings().select("account_id"))
    )
    assert_same_rows(
        ([row.account_id] for row in rows), account_ids_df.dropna().distinct().collect()
    )
