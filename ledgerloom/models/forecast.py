"""Forecast daily posting counts using a linear trend with multiplicative weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
)

from ledgerloom.functions.times import truncate_to_day
from ledgerloom.plans.ledger import CREDIT, DEBIT


def forecast_volume(
    postings: DataFrame, history_from: date, forecast_from: date, forecast_to: date
) -> DataFrame:
    """Return the actual, forecast and baseline counts per forecast day and transaction type.

    The model is fitted only on days from ``history_from`` up to, but excluding, ``forecast_from``,
    which also keeps placeholder dates out of the trend. The baseline is the mean over those days.
    """
    days = explode(sequence(lit(history_from), lit(forecast_to))).alias("movement_date")
    calendar = postings.sparkSession.range(1).select(days)
    calendar = calendar.withColumn("transaction_type", explode(lit([CREDIT, DEBIT])))
    grouped = postings.groupBy(
        truncate_to_day("transaction_date").alias("movement_date"), "transaction_type"
    )
    daily_counts = calendar.join(grouped.count(), calendar.columns, "left").fillna(
        {"count": 0}
    )

    # These windows run on aggregated data, with one row per day and transaction type.
    type_window = Window.partitionBy("transaction_type")
    weekday_window = Window.partitionBy("transaction_type", weekday("movement_date"))
    day_offset = datediff("movement_date", lit(forecast_from))
    history_count = when(day_offset < 0, col("count"))
    weekday_factor = try_divide(
        avg(history_count).over(weekday_window), avg(history_count).over(type_window)
    )
    deseasonalized = try_divide(history_count, col("factor"))
    slope = regr_slope(deseasonalized, day_offset).over(type_window)
    trend = (
        regr_intercept(deseasonalized, day_offset).over(type_window)
        + slope * day_offset
    )
    return (
        daily_counts.withColumn("factor", weekday_factor)
        .select(
            *calendar.columns,
            col("count").alias("actual_count"),
            greatest(trend * col("factor"), lit(0.0)).alias("forecast_count"),
            avg(history_count).over(type_window).alias("baseline_count"),
        )
        .filter(day_offset >= 0)
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the baseline per transaction type."""
    return forecast.groupBy("transaction_type").agg(
        avg(F.abs(col("forecast_count") - col("actual_count"))).alias("forecast_error"),
        avg(F.abs(col("baseline_count") - col("actual_count"))).alias("baseline_error"),
    )
