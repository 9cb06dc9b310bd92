"""Data quality reports on the rows that silver rejects, their source files and load times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from ledgerloom.entities import LINEAGE_COLUMNS, TRANSACTIONS, Entity
from ledgerloom.functions.times import truncate_to_day
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.survivors import flag_latest, keep_latest
from ledgerloom.plans import silver
from ledgerloom.sources.scratch import materialize

# The nightly load ingests each day's transactions on the following day.
ON_TIME_DAYS = 1
# A load's baseline is the median row count for the same weekday over the preceding weeks, given
# enough history. A load is anomalous if it is above or below that by more than the anomaly factor.
LOAD_BASELINE_WEEKS = 6
MIN_BASELINE_LOADS = 3
LOAD_ANOMALY_FACTOR = 2


def rejections(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return every bronze row excluded from silver, with its rejection reason and lineage.

    Keys are counted first so that only rows with duplicate keys are sorted. Most keys are unique,
    and their rows are validated directly. ``checked_value`` is the value the first rule checks.
    """
    key = entity.key
    repeated_keys = materialize(
        bronze.groupBy(key).count().filter("count > 1").select(key)
    )
    invalid = silver.with_reason(bronze, entity).filter("reason IS NOT NULL")
    rejected_unique = lookup_join(invalid, repeated_keys, key, "anti", nulls_match=True)

    duplicates = lookup_join(bronze, repeated_keys, key, "semi", nulls_match=True)
    duplicates = silver.with_reason(
        flag_latest(duplicates, [key], LINEAGE_COLUMNS, "survives"), entity
    )
    reason = when(col("survives"), col("reason")).otherwise("duplicate")
    rejected_duplicates = (
        duplicates.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("survives")
    )

    rule_columns = (
        col(rule.column) for rule in entity.rules if rule.column in bronze.columns
    )
    return rejected_unique.unionByName(rejected_duplicates).select(
        col(key).alias("row_key"),
        next(rule_columns, lit(None)).cast("string").alias("checked_value"),
        "reason",
        *LINEAGE_COLUMNS,
    )


def delivery_scorecard(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows with null keys, duplicate keys or rule violations in each source file."""
    non_null_key_count = count(entity.key)
    invalid_count = count("reason")
    validated = silver.with_reason(bronze, entity)
    return validated.groupBy("source_file").agg(
        count("*").alias("row_count"),
        (count("*") - non_null_key_count).alias("null_key_rows"),
        (non_null_key_count - count_distinct(entity.key)).alias("repeated_key_rows"),
        invalid_count.alias("invalid_rows"),
        (invalid_count / count("*")).alias("invalid_share"),
    )


def duplicate_keys(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Report duplicate keys and whether an invalid record superseded a valid one."""
    data_columns = [name for name in bronze.columns if name not in LINEAGE_COLUMNS]
    variants = (
        bronze.groupBy(data_columns)
        .agg(
            count("*").alias("copies"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max(struct(*LINEAGE_COLUMNS)).alias("lineage"),
        )
        .transform(silver.with_reason, entity)
        .withColumn("passes", isnull("reason"))
    )
    latest_record = F.max(struct("lineage", *data_columns, "passes"))
    return (
        variants.groupBy(col(entity.key).alias("row_key"))
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first_seen").alias("first_seen"),
            F.max("lineage.ingestion_timestamp").alias("last_seen"),
            (bool_or("passes") & ~latest_record["passes"]).alias("lost_valid_copy"),
        )
        .filter("copies > 1")
    )


def reconcile_layers(bronze: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Reconcile daily transaction counts from bronze to silver, and check that gold matches."""
    day = truncate_to_day("transaction_date").alias("movement_date")
    layer_counts = [
        bronze.groupBy(day).agg(count("*").alias("loaded")),
        silver.validate_rows(silver.deduplicate(bronze, TRANSACTIONS), TRANSACTIONS)
        .groupBy(day)
        .agg(
            count("*").alias("unique"),
            count_if(isnull(silver.FAILED_RULE_COLUMN)).alias("clean"),
        ),
        daily_mart.select(
            truncate_to_day("movement_date"), col("transaction_count").alias("reported")
        ),
    ]
    bronze_count, unique_count, silver_count, gold_count = (
        zeroifnull(F.sum(name)) for name in ("loaded", "unique", "clean", "reported")
    )
    return (
        union_all(layer_counts)
        .groupBy("movement_date")
        .agg(
            bronze_count.alias("bronze_rows"),
            (bronze_count - unique_count).alias("duplicate_rows"),
            (unique_count - silver_count).alias("invalid_rows"),
            silver_count.alias("silver_rows"),
            gold_count.alias("gold_count"),
            (gold_count == silver_count).alias("is_balanced"),
        )
    )


def compute_arrival_lags(bronze: DataFrame) -> DataFrame:
    """Summarize, per transaction date, the lag in days until valid transactions were first loaded.

    The exact 95th percentile comes from a histogram of whole-day lags, to avoid sorting the rows.
    """
    deduplicated = silver.deduplicate(
        bronze, TRANSACTIONS, first_seen=F.min("ingestion_timestamp")
    )
    day = truncate_to_day("transaction_date")
    histogram = (
        silver.filter_valid_rows(deduplicated, TRANSACTIONS)
        .filter("transaction_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(
            day.alias("movement_date"),
            datediff(truncate_to_day("first_seen"), day).alias("lag"),
        )
        .count()
    )
    day_window = Window.partitionBy("movement_date")
    cumulative_count = F.sum("count").over(day_window.orderBy("lag"))
    lag = col("lag")
    return (
        histogram.withColumn(
            "covers_p95", cumulative_count * 100 >= F.sum("count").over(day_window) * 95
        )
        .groupBy("movement_date")
        .agg(
            F.sum("count").alias("transaction_count"),
            F.sum(when(lag > ON_TIME_DAYS, col("count")).otherwise(0)).alias(
                "late_count"
            ),
            F.max(lag).alias("max_lag_days"),
            F.min(when(col("covers_p95"), lag)).alias("p95_lag_days"),
        )
    )


def build_load_calendar(bronze: DataFrame, end_date: date) -> DataFrame:
    """Count the rows loaded each day from the first load to ``end_date`` and flag anomalies.

    Missing or truncated deliveries leave no invalid rows for other checks to find. The baseline is
    a median that ignores missing loads and is robust to one outlier, such as the initial load. With
    too little history ``usual_rows`` is null and any load passes.
    """
    daily_counts = bronze.groupBy(
        truncate_to_day("ingestion_timestamp").alias("load_date")
    ).count()
    first_day = F.min("load_date")
    last_day = lit(end_date).cast("date")
    date_range = daily_counts.agg(
        when(first_day <= last_day, sequence(first_day, last_day)).alias("days")
    )
    calendar = date_range.select(explode("days").alias("load_date")).join(
        daily_counts, "load_date", "left"
    )
    # The window is cheap because its input has only one row per day.
    weekday_window = Window.partitionBy(weekday("load_date")).orderBy("load_date")
    baseline_window = weekday_window.rowsBetween(-LOAD_BASELINE_WEEKS, -1)
    has_history = count("count").over(baseline_window) >= MIN_BASELINE_LOADS
    median = when(has_history, percentile("count", 0.5).over(baseline_window))
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * LOAD_ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * LOAD_ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    metrics = [zeroifnull("count").alias("row_count"), median.alias("usual_rows")]
    return calendar.select("load_date", *metrics).withColumn("status", status)


def find_corrections(bronze: DataFrame) -> DataFrame:
    """Find and classify each change that a later load made to a transaction's silver state.

    Records are deduplicated by id within each load, so a window partition has at most one row per
    load. A change only in an amount's formatting is not a correction.
    """
    key = TRANSACTIONS.key
    load_column = "ingestion_timestamp"
    resend_flags = bronze.groupBy(key).agg(
        (F.min(load_column) < F.max(load_column)).alias("is_resent")
    )
    resent_records = lookup_join(bronze, resend_flags.filter("is_resent"), key, "semi")
    versions = silver.validate_rows(
        keep_latest(resent_records, [key, load_column], ["source_file"]), TRANSACTIONS
    )
    transitions = versions.select(key, struct("*").alias("new")).withColumn(
        "old", F.lag("new").over(Window.partitionBy(key).orderBy(f"new.{load_column}"))
    )
    was_valid, is_valid = (
        isnull(f"{side}.{silver.FAILED_RULE_COLUMN}") for side in ("old", "new")
    )
    correction = (
        when(~is_valid, when(was_valid, "voided"))
        .when(~was_valid, "repaired")
        .when(expr("old.amount != new.amount"), "amount")
        .when(expr("old.account_id IS DISTINCT FROM new.account_id"), "account")
        .when(
            expr("old.transaction_date IS DISTINCT FROM new.transaction_date"), "date"
        )
        .when(
            expr("old.transaction_type IS DISTINCT FROM new.transaction_type"), "type"
        )
    )
    return transitions.select(
        key,
        when(isnotnull("old"), correction).alias("correction"),
        col("old.amount").alias("old_amount"),
        col("new.amount").alias("new_amount"),
        col(f"old.{load_column}").alias("old_loaded_at"),
        col(f"new.{load_column}").alias("new_loaded_at"),
    ).filter("correction IS NOT NULL")
