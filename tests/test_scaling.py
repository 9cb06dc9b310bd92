"""Test physical plan properties that results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, rand, spark_partition_id

from ledgerloom.jobs.gold import CUSTOMER_360, DAILY_MOVEMENTS
from ledgerloom.operators.changes import MergeSpec, merge_rows, assign_from_source
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import (
    MAX_SLICES,
    SLICE_ROWS_CONF_KEY,
    row_number,
    with_window_measures,
)
from ledgerloom.operators.survivors import flag_latest
from ledgerloom.plans import marts
from ledgerloom.queries.inputs import QueryInputs
from ledgerloom.sources.scratch import (
    CHECKPOINT_DIR_CONF_KEY,
    materialize,
    scratch_folder,
)

ROWS = 600_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on key 0; disable broadcasts and coalescing."""
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 10) AS key"
    )


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the largest fraction of rows output by a single task in the final stage."""
    tagged_df = df.withColumn("task", spark_partition_id())
    task_sizes_df = tagged_df.groupBy("task").agg(
        count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    counts = [task.rows for task in task_sizes_df.collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_join_with_own_aggregate_splits_hot_key(skewed):
    assert (
        max_task_row_fraction(lookup_join(skewed, skewed.groupBy("key").count(), "key"))
        < 0.15
    )


def test_window_measures_split_hot_key(skewed):
    assert (
        max_task_row_fraction(
            with_window_measures(skewed, ["key"], ["id"], line=row_number())
        )
        < 0.15
    )


def test_window_measures_handle_max_slices(spark, configure):
    configure({SLICE_ROWS_CONF_KEY: 1})
    numbered_df = with_window_measures(
        spark.range(MAX_SLICES), [], ["id"], line=row_number()
    )
    assert numbered_df.filter("line = id + 1").count() == MAX_SLICES


def test_flag_latest_distributes_hot_key_across_tasks(skewed):
    assert (
        max_task_row_fraction(flag_latest(skewed, ["key"], ["id"], "survives")) < 0.15
    )


def test_merge_distributes_null_keys_across_tasks(skewed):
    df = skewed.selectExpr("id", "if(key = 0, NULL, id) AS key")
    spec = MergeSpec(
        ["key"], update=assign_from_source("id"), insert=assign_from_source("id", "key")
    )
    assert max_task_row_fraction(merge_rows(df, df, spec)) < 0.15


def test_merge_with_small_source_does_not_shuffle_target(spark, plan_of):
    target_df = spark.range(10**9).withColumn("name", rand())
    source_df = spark.range(5)
    spec = MergeSpec(["id"], update={"name": lit(0)}, insert=assign_from_source("id"))
    plan = plan_of(merge_rows(target_df, source_df, spec))
    assert (
        "BroadcastHashJoin LeftOuter" in plan and "BroadcastHashJoin LeftSemi" in plan
    )


def test_marts_prune_columns_and_aggregate_before_shuffle(spark, extracts, plan_of):
    inputs = QueryInputs(spark, extracts)
    daily_plan = plan_of(DAILY_MOVEMENTS.build(materialize(inputs.transactions())))
    assert (
        "partial_sum" in daily_plan
        and "source_file" not in daily_plan
        and "account_id" not in daily_plan
    )

    mart_df = CUSTOMER_360.build(
        materialize(inputs.customers()), materialize(inputs.accounts())
    )
    top_customers_plan = plan_of(marts.richest_customers(mart_df))
    assert (
        "TakeOrderedAndProject" in top_customers_plan
        and "partial_sum" in top_customers_plan
    )
    assert not re.search("address|opened_at|Python", top_customers_plan)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir)
