"""Inventory cost basis using FIFO and moving average costing.

Both methods are defined sequentially, and trades can be heavily skewed towards one item. They are
rewritten as running aggregates, which `OrderedBlocks` distributes across many tasks.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.running import (
    BLOCK_COL,
    OrderedBlocks,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from spreadscout.operators.trades import signed_quantity, trade_value, get_valid_trades
from spreadscout.session import materialize
from spreadscout.settings import Fees

TRADE_ORDER = ("traded_at", "transactionid")


def fifo_profit(ledger: DataFrame, fees: Fees) -> DataFrame:
    """Compute each sale's profit after fees, matching the k-th unit sold to the k-th unit bought.

    Each trade covers an interval of cumulative units, counted separately for purchases and sales.
    Every interval start begins a segment where one lot overlaps one sale. Costs are summed over
    these segments, since subtracting two large running totals would lose precision on small sales.
    """
    is_buy, quantity = F.col("buy"), F.col("quantity")
    trades_with_offsets = with_running(
        _select_valid_trades(ledger),
        keys=["type_id", "buy"],
        order=TRADE_ORDER,
        start=running_sum("quantity").before(),
    )
    trade_interval = F.struct(
        (F.col("start") + quantity).alias("end"), "transactionid", "quantity", "price"
    )
    segments = with_running(
        trades_with_offsets.drop("traded_at"),
        keys=["type_id"],
        order=["start", "buy"],
        lot=running_max(F.when(is_buy, trade_interval)),
        sale=running_max(F.when(~is_buy, trade_interval)),
    )
    overlap_end = F.least(F.zeroifnull("lot.end"), "sale.end")
    units = F.greatest(overlap_end - F.col("start"), F.lit(0))
    cost = F.zeroifnull(F.sum(units * F.col("lot.price"))) * fees.buy_factor
    proceeds = F.sum(units) * F.first("sale.price") * fees.sell_factor
    return (
        segments.filter(F.col("sale").isNotNull())
        .groupBy("sale.transactionid", "type_id", "sale.quantity")
        .agg(
            F.sum(units).alias("matched_units"),
            F.count_if(units > 0).alias("n_lots"),
            cost.alias("cost_isk"),
            proceeds.alias("proceeds_isk"),
            (proceeds - cost).alias("profit_isk"),
        )
    )


def average_cost(ledger: DataFrame, fees: Fees) -> DataFrame:
    """Compute the stock, moving average cost and break-even sale price after every trade.

    Stock is floored at zero. The cumulative units sold without stock therefore equal the largest
    deficit in the running unit balance so far, and the stock is the balance plus that deficit.
    """
    is_buy, balance = F.col("buy"), F.col("balance")
    blocks = (
        OrderedBlocks.split(_select_valid_trades(ledger), ["type_id"], TRADE_ORDER)
        .with_running(balance=running_sum(signed_quantity()))
        .with_running(lowest_before=running_min("balance").before())
    )
    unclamped_stock = balance - F.least("lowest_before", F.lit(0))
    stock = F.greatest(unclamped_stock, F.lit(0))
    # Each trade is an affine transform of the average cost: c -> `kept * c + added`.
    transforms = blocks.rows.select(
        BLOCK_COL,
        "type_id",
        *TRADE_ORDER,
        stock.alias("stock_units"),
        (stock - unclamped_stock).alias("uncovered_units"),
        F.when(is_buy, (stock - F.col("quantity")) / stock)
        .otherwise(1.0)
        .alias("kept"),
        F.when(is_buy, trade_value() / stock).otherwise(0.0).alias("added"),
    )
    composed = materialize(_compose_within_blocks(transforms))
    block_transforms = composed.groupBy(BLOCK_COL, "type_id").agg(
        F.max_by(F.struct("kept", "added"), F.struct(*TRADE_ORDER)).alias("map")
    )
    block_start_cost = F.aggregate(
        F.collect_list("map").over(blocks.earlier_blocks),
        F.lit(0.0),
        lambda acc, transform: transform["kept"] * acc + transform["added"],
    )
    cost = F.when(
        F.col("stock_units") > 0, F.col("kept") * F.zeroifnull("start") + F.col("added")
    )
    return (
        replace(blocks, rows=composed)
        .with_carry(block_transforms, {"start": block_start_cost})
        .select(
            "transactionid",
            "type_id",
            "stock_units",
            cost.alias("average_cost"),
            "uncovered_units",
            (cost * fees.buy_factor / fees.sell_factor).alias("break_even_price"),
        )
    )


def _select_valid_trades(ledger: DataFrame) -> DataFrame:
    return get_valid_trades(ledger).select(
        "type_id", *TRADE_ORDER, "buy", "quantity", "price"
    )


def _compose_within_blocks(transforms: DataFrame) -> DataFrame:
    """Cumulatively compose the affine transforms (`kept`, `added`) within each item and block.

    `transforms` must come directly from a block scan, which colocates each group in one partition.
    """

    # Nested so that it is serialized by value and executors do not need to import this package.
    def compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*last_row, batch])
            block_ids = rows[BLOCK_COL].to_numpy()
            type_ids = rows["type_id"].to_numpy()
            group_ids = np.cumsum(
                np.r_[False, (np.diff(block_ids) != 0) | (np.diff(type_ids) != 0)]
            )
            scale = np.array(rows["kept"])
            offset = np.array(rows["added"])
            # Prefix scan: each pass doubles the number of trades composed into a row.
            stride = 1
            while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
                offset[stride:] += np.where(
                    same_group, scale[stride:] * offset[:-stride], 0
                )
                scale[stride:] *= np.where(same_group, scale[:-stride], 1)
                stride *= 2
            for name, values in (("kept", scale), ("added", offset)):
                rows = rows.set_column(
                    rows.schema.get_field_index(name),
                    rows.field(name),
                    pa.array(values),
                )
            yield rows.slice(len(rows) - len(batch))
            last_row = [rows[-1:]]

    sorted_transforms = transforms.sortWithinPartitions(
        "type_id", BLOCK_COL, *TRADE_ORDER
    )
    return sorted_transforms.mapInArrow(compose_batches, transforms.schema)
