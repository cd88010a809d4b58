"""Incremental ledger loading: identify pulled trades that have not been stored yet.

`pulled` rows include the `modified_at` and `file_path` of their pull, and pulls are applied in that
order. The operators are equivalent to applying the pulls sequentially, but do not loop over them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.running import running_max, with_running
from spreadscout.operators.skew import broadcast_if_small, lookup_join
from spreadscout.session import materialize

PULL_ORDER = ("modified_at", "file_path")


def high_water(ledger: DataFrame) -> Column:
    """Return the highest stored trade id as a scalar subquery, or 0 for an empty ledger."""
    return ledger.agg(F.zeroifnull(F.max("transactionid"))).scalar()


def filter_above_high_water_mark(pulled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return pulled rows whose id exceeds `high_water`, the highest id stored before their pull.

    This needs only a single value from the ledger, but it drops late-arriving trades.
    """
    pulls = with_running(
        pulled.groupBy(*PULL_ORDER).agg(F.max("transactionid").alias("highest")),
        keys=[],
        order=PULL_ORDER,
        highest_before=running_max("highest").before(),
    )
    high_water_mark = F.greatest("highest_before", high_water(ledger))
    return pulled.join(
        pulls.select("file_path", high_water_mark.alias("high_water")), "file_path"
    ).filter(F.col("transactionid") > F.col("high_water"))


def filter_not_in_ledger(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the trades that are not in the ledger. `trades` must have distinct ids."""
    trades = materialize(trades)
    ids = trades.select("transactionid")
    n_ids, min_id = ids.agg(F.count("*"), F.min("transactionid")).first()
    # Ids increase over time, so this filter usually limits the scan to recent ledger rows.
    recent_ids = ledger.filter(F.col("transactionid") >= F.lit(min_id)).select(
        "transactionid"
    )
    stored_ids = lookup_join(
        recent_ids, ids, ["transactionid"], "left_semi", most_rows=n_ids
    )
    return trades.join(
        broadcast_if_small(stored_ids.distinct(), n_ids), "transactionid", "left_anti"
    )


def find_new_trades(pulled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each unstored id's rows from the first pull containing it, including late arrivals."""
    first_pulls = pulled.groupBy("transactionid").agg(
        F.min(F.struct(*PULL_ORDER))["file_path"].alias("file_path")
    )
    new_trade_keys = filter_not_in_ledger(first_pulls, ledger)
    return pulled.join(new_trade_keys, ["transactionid", "file_path"], "left_semi")


def reconcile(pulled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count stored and pulled rows per trade id and classify it as stored, doubled, new or late."""
    pull_counts = pulled.groupBy("transactionid", *PULL_ORDER).agg(
        F.count("*").alias("n_pulled")
    )
    stored_ids = ledger.select("transactionid", F.lit(True).alias("is_stored"))
    status = (
        F.when(F.col("n_stored") == 1, "stored")
        .when(F.col("n_stored") > 1, "doubled")
        .when(F.col("transactionid") > high_water(ledger), "new")
        .otherwise("late")
    )
    return (
        stored_ids.unionByName(pull_counts, allowMissingColumns=True)
        .groupBy("transactionid")
        .agg(
            F.count("is_stored").alias("n_stored"),
            F.zeroifnull(F.sum("n_pulled")).alias("n_pulled"),
            F.count("n_pulled").alias("n_files"),
            F.min("modified_at").alias("first_pulled"),
        )
        .withColumn("status", status)
    )
