"""Streaming hourly bars and trading sessions computed from the ledger.

Late trades must not be dropped, so there is no watermark: the state store retains every trade
for deduplication.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadscout.functions.times import minutes_between
from spreadscout.operators import sessions
from spreadscout.operators.trades import filter_well_formed_trades
from spreadscout.session import cached
from spreadscout.sources.keyed_tables import KeyedTable, partition_by_date
from spreadscout.sources.tables import Commit, Table
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming import batches
from spreadscout.streaming.batches import CATCH_UP, Pace
from spreadscout.streaming.inputs import read_table_stream


def hourly_bars(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the account's trades aggregated by item, side and hour."""
    columns = """
        type_id long, transactiontype string, hour_start timestamp_ntz, n_trades long, units long,
        value_isk double, low_price double, high_price double, last_price double,
        last_trade struct<traded_at: timestamp_ntz, transactionid: long>"""
    return warehouse.keyed_table(
        "hourly_bars", columns, sessions.BAR_KEY, partition_by_date("hour_start")
    )


def trading_sessions(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the account's trading sessions per item."""
    columns = """
        type_id long, first_trade timestamp_ntz, last_trade timestamp_ntz, n_trades long,
        bought_units long, sold_units long"""
    key_columns = ["type_id", "last_trade"]
    return warehouse.keyed_table(
        "trading_sessions", columns, key_columns, partition_by_date("last_trade")
    )


def follow_hourly_bars(
    ledger: Table, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Incrementally update `hourly_bars`, writing only the hours that changed."""
    bars_table = hourly_bars(warehouse)

    def upsert_bars(batch: DataFrame, commit: Commit) -> None:
        if _skip_if_committed(batch, bars_table, commit):
            return
        new_bars = sessions.hourly_bars(batch)
        # Don't cache the initial backfill: with no stored bars to look up, it is read only once.
        with cached(new_bars) if bars_table.log.exists() else nullcontext():
            partial_bars = new_bars.unionByName(bars_table.read(matching=new_bars))
            bars_table.upsert(sessions.merge_bars(partial_bars), commit)

    trades = _deduplicate_trade_stream(
        read_table_stream(ledger, warehouse, "hourly_bars", pace)
    )
    return batches.start_batches(trades, warehouse, "hourly_bars", upsert_bars, pace)


def follow_sessions(
    ledger: Table, warehouse: Warehouse, pace: Pace = CATCH_UP, gap_minutes: int = 30
) -> StreamingQuery:
    """Incrementally update `trading_sessions`. A gap longer than `gap_minutes` ends a session."""
    sessions_table = trading_sessions(warehouse)

    def upsert_sessions(batch: DataFrame, commit: Commit) -> None:
        if _skip_if_committed(batch, sessions_table, commit):
            return
        with cached(sessions.partial_sessions(batch, gap_minutes)) as new_sessions:
            affected = _get_affected_sessions(sessions_table, new_sessions, gap_minutes)
            merged = sessions.merge_sessions(
                new_sessions.unionByName(affected), gap_minutes
            )
            sessions_table.upsert(merged, commit, clearing=affected)

    trades = _deduplicate_trade_stream(
        read_table_stream(ledger, warehouse, "sessions", pace)
    )
    return batches.start_batches(trades, warehouse, "sessions", upsert_sessions, pace)


def _deduplicate_trade_stream(ledger: DataFrame) -> DataFrame:
    """Emit each well-formed trade once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` would shuffle every duplicate of a trade to one task, whereas an
    aggregation combines them map-side. A trade is new if all its duplicates share one batch time.
    """
    trades = filter_well_formed_trades(ledger).drop("clientid", "stationid")
    return (
        trades.withColumn("batch_time", F.current_timestamp())
        .groupBy(*trades.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _skip_if_committed(batch: DataFrame, table: KeyedTable, commit: Commit) -> bool:
    """Return whether the batch is already committed to `table`.

    If so, it is still evaluated with a no-op write so that its streaming state is saved.
    """
    is_committed = table.log.version().includes(commit)
    if is_committed:
        batch.write.format("noop").mode("append").save()
    return is_committed


def _get_affected_sessions(
    table: KeyedTable, new_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored sessions that had not yet expired at their item's earliest new trade."""
    earliest_trades = new_sessions.groupBy("type_id").agg(
        F.min("first_trade").alias("earliest")
    )
    lookback_start = F.min("first_trade") - F.make_dt_interval(mins=F.lit(gap_minutes))
    min_date = new_sessions.agg(lookback_start.cast("date")).first()[0]
    return (
        table.read(matching=earliest_trades, within=F.col("date") >= F.lit(min_date))
        .join(earliest_trades, "type_id")
        .filter(minutes_between(F.col("last_trade"), F.col("earliest")) <= gap_minutes)
        .drop("earliest")
    )
