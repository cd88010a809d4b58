"""Tests for the operators that handle skewed keys, checked against plain Python results."""

import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadscout import Fees
from spreadscout.operators import costs
from spreadscout.operators.medians import exact_median
from spreadscout.operators.running import (
    BLOCK_COL,
    OrderedBlocks,
    running_count,
    running_max,
    running_sum,
    with_running,
)
from spreadscout.operators.skew import lookup_join
from tests.samples import create_ledger_df, trade
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

pytestmark = pytest.mark.usefixtures("as_if_large")

NO_FEES = Fees(broker=0, tax=0)


@pytest.fixture
def groups():
    rng = random.Random(2)
    group_sizes = {None: 120, 1: 1, 2: 500, 3: 2, 4: 77}
    return {
        key: [rng.randint(-50, 50) for _ in range(size)]
        for key, size in group_sizes.items()
    }


@pytest.fixture
def table(spark, groups):
    rows = [
        {"key": key, "step": step, "value": value}
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_skewed_group_is_split_into_balanced_blocks(table):
    blocks = OrderedBlocks.split(table, ["key"], ["step"])
    assert (
        max(collect_sorted_values(blocks.rows.groupBy(BLOCK_COL).count(), "count"))
        <= 120
    )


def test_running_aggregates_accumulate_across_blocks(table, groups):
    result_df = with_running(
        table,
        ["key"],
        ["step"],
        place=running_count(),
        total=running_sum("value"),
        peak_before=running_max("value").before(),
    )
    expected = [
        (key, step, values[step], step + 1, total, max(values[:step], default=None))
        for key, values in groups.items()
        for step, total in enumerate(accumulate(values))
    ]
    assert_same_rows(result_df, expected)


def test_blocks_are_stable_after_losing_shuffle_and_cached_data(spark, table):
    blocks = OrderedBlocks.split(table, ["key"], ["step"]).with_running(
        total=running_sum("value")
    )
    original_rows = collect_rows(blocks.rows)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(blocks.rows, original_rows)


def test_running_count_ranks_globally_without_partition_keys(spark):
    ranked_df = with_running(
        spark.range(300), [], [F.desc("id")], place=running_count()
    )
    assert_same_rows(ranked_df, [(row_id, 300 - row_id) for row_id in range(300)])


def test_exact_median_handles_odd_and_even_counts(table, groups):
    medians_df = exact_median(table.dropna(), ["key"], "value")
    assert_same_rows(
        medians_df, [(key, statistics.median(groups[key])) for key in (1, 2, 3, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, how
):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    fact_df = spark.range(900, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(0, 900, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup_join(fact_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    if how != "left_anti":
        key_partitions = collect_rows(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
        assert (
            len({partition_id for key, partition_id in key_partitions if key == 0}) >= 3
        )


def test_average_cost_carries_forward_when_inventory_never_reaches_zero(spark):
    rng = random.Random(3)
    trades = []
    expected = []
    inventory = 0
    avg_cost = 0.0
    for txn_id in range(400):
        quantity = rng.randint(1, 30)
        price = rng.uniform(1, 100)
        if inventory > quantity and rng.random() < 0.5:
            trades.append(trade(txn_id, "sell", quantity, price))
            inventory -= quantity
        else:
            trades.append(trade(txn_id, "buy", quantity, price))
            inventory, avg_cost = inventory + quantity, (
                inventory * avg_cost + quantity * price
            ) / (inventory + quantity)
        expected.append((txn_id, 1, inventory, avg_cost, 0, avg_cost))
    assert_same_rows(
        costs.average_cost(create_ledger_df(spark, trades), NO_FEES), expected
    )


def test_fifo_cost_keeps_precision_for_small_sale_after_large_trades(spark):
    trades = [
        trade(1, "buy", 10**12, 1e6),
        trade(2, "sell", 10**12, 1e6),
        trade(3, "sell", 5, 0.5),
        trade(4, "buy", 1, 0.01),
        trade(5, "buy", 2, 0.02),
        trade(6, "sell", 1, 9.0),
    ]
    assert_same_rows(
        costs.fifo_profit(create_ledger_df(spark, trades), NO_FEES).filter(
            "transactionid > 2"
        ),
        [(3, 1, 5, 3, 2, 0.05, 1.5, 1.45), (6, 1, 1, 0, 0, 0, 0, 0)],
    )
