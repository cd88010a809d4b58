"""Extract, upsert and compact complete order books from the snapshot log."""

from bisect import bisect_right
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout import schemas
from spreadscout.functions.times import timestamp_ntz_literal, minutes_between
from spreadscout.operators.quotes import SNAPSHOT_KEY, latest_snapshot_times
from spreadscout.operators.running import running_sum, with_running
from spreadscout.operators.skew import lookup_join, salted_join
from spreadscout.session import materialize, rows_per_task

# Column holding the number of identical input rows that a compacted row represents.
COPY_COUNT_COL = "_copies"

_FILE_SORT_COLUMNS = ("type_id", "recorded", "order_id", "price")


def latest_books(orders: DataFrame) -> DataFrame:
    """Return the rows of each item's latest snapshot.

    Uses a join because a ranking window would send an item's entire book to one task. Include the
    partition column `capture_date` in `orders` to enable partition pruning. It is dropped from the
    result.
    """
    return _filter_to_snapshots(orders, materialize(latest_snapshot_times(orders)))


def _filter_to_snapshots(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter `orders` to `snapshots`, a materialized result of `latest_snapshot_times`.

    Dates without a requested snapshot are pruned. The oldest snapshots, up to the broadcast limit,
    are matched with a broadcast semi join during the scan. That covers the few stale books, so only
    the recent dates, which hold most books, are shuffled.
    """
    columns = orders.drop("capture_date").columns
    date_col = F.col("capture_date")
    order_log = (
        orders if "capture_date" in orders.columns else with_capture_date(orders)
    )
    snapshots = with_capture_date(snapshots.dropna(subset="recorded"))
    # Safe to collect: one row per calendar date.
    date_counts = sorted(snapshots.groupBy(date_col).count().collect())
    dates = [day for day, _ in date_counts]
    cumulative_counts = list(accumulate(n for _, n in date_counts))
    n_old_dates = bisect_right(cumulative_counts, rows_per_task(orders.sparkSession))
    is_old = date_col.isin(dates[:n_old_dates])
    is_recent = date_col.isin(dates[n_old_dates:])
    join_keys = list(SNAPSHOT_KEY)
    matches = order_log.filter(is_old).join(
        F.broadcast(snapshots.filter(is_old)), join_keys, "left_semi"
    )
    if n_old_dates < len(dates):
        recent_snapshots = snapshots.filter(is_recent).select(
            *join_keys, F.col("n_rows").alias("count")
        )
        recent_matches = salted_join(
            order_log.filter(is_recent),
            recent_snapshots,
            join_keys,
            "left_semi",
            sizes=recent_snapshots,
        )
        matches = matches.unionByName(recent_matches)
    return matches.select(*columns)


def item_book(orders: DataFrame, type_id: int) -> DataFrame:
    """Return one item's current book, with bids and asks numbered together by ascending price."""
    output_columns = ["price", "order_id", "buy", "volume", "location_id", "issued"]
    item_orders = orders.filter(F.col("type_id") == type_id)
    book = item_orders.filter(
        F.col("recorded") == item_orders.agg(F.max("recorded")).scalar()
    )
    # Duplicate rows have no tiebreaker, so assign each group a position range and then explode it.
    row_groups = with_running(
        book.groupBy(*output_columns).agg(F.count("*").alias("copies")),
        keys=[],
        order=[F.asc_nulls_last(name) for name in output_columns],
        last=running_sum("copies"),
    )
    chunk_size = rows_per_task(orders.sparkSession)
    chunk_starts = F.sequence(
        F.col("last") - F.col("copies") + 1, "last", F.lit(chunk_size)
    )
    positions = F.sequence("start", F.least(F.col("start") + (chunk_size - 1), "last"))
    return (
        row_groups.withColumn("start", F.explode(chunk_starts))
        .repartition("start")
        .select(F.explode(positions).alias("book_position"), *output_columns)
        .orderBy("book_position")
    )


def upsert_books(stored_orders: DataFrame, captures: DataFrame) -> DataFrame:
    """Upsert `captures` into `stored_orders` and return each item's latest book.

    A capture has `type_id`, `recorded` and an array of `records`. It replaces the stored book only
    if it is strictly newer. A newer capture replaces the book even if it is empty.
    """
    capture_times = captures.select("type_id", F.col("recorded").alias("captured"))
    retained_snapshots = materialize(
        latest_snapshot_times(stored_orders)
        .join(capture_times, "type_id", "left")
        .filter(F.col("captured").isNull() | (F.col("captured") <= F.col("recorded")))
        .drop("captured")
    )
    retained_orders = _filter_to_snapshots(stored_orders, retained_snapshots)
    newer_captures = captures.join(retained_snapshots, "type_id", "left_anti")
    new_orders = newer_captures.select(F.inline("records"), "recorded")
    return retained_orders.unionByName(new_orders)


def with_capture_date(orders: DataFrame) -> DataFrame:
    """Add `capture_date`, the date of `recorded`."""
    return orders.withColumn("capture_date", F.col("recorded").cast("date"))


def compact(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, add `COPY_COUNT_COL` and `capture_date`, and repartition for writing.

    Range partitioning writes a low-volume date to one file and splits a high-volume date across
    several. Sorting by item lets single-item queries skip most of each file.
    """
    sort_columns = ["capture_date", *_FILE_SORT_COLUMNS]
    deduplicated = with_capture_date(_merge_duplicates(orders, F.count("*")))
    return deduplicated.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _merge_duplicates(orders: DataFrame, count_agg: Column) -> DataFrame:
    """Deduplicate on the `schemas.ORDERS` columns, storing `count_agg` in `COPY_COUNT_COL`."""
    # Spark sorts by these keys before it shuffles, and an item's rows compress better together.
    keys = [
        *_FILE_SORT_COLUMNS,
        *(name for name in schemas.ORDERS.names if name not in _FILE_SORT_COLUMNS),
    ]
    columns = orders.drop(COPY_COUNT_COL).columns
    non_key_aggs = (F.first(name).alias(name) for name in columns if name not in keys)
    return (
        orders.groupBy(*keys)
        .agg(count_agg.alias(COPY_COUNT_COL), *non_key_aggs)
        .select(*columns, COPY_COUNT_COL)
    )


def find_new_rows(incoming: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return the distinct `incoming` rows that were not already in the log.

    `compacted` is the result of compacting the log together with `incoming`. A row is new if no
    copies remain after subtracting the incoming ones. Only the incoming snapshots are compared,
    and earlier dates are pruned.
    """
    start_date = incoming.agg(F.min("recorded").cast("date")).scalar()
    # An incoming row that was already stored has at least two copies.
    duplicates = compacted.filter(F.col(COPY_COUNT_COL) > 1)
    recent_duplicates = duplicates.filter(F.col("capture_date") >= start_date).select(
        *incoming.columns, COPY_COUNT_COL
    )
    matched_duplicates = lookup_join(
        recent_duplicates,
        incoming.select(*SNAPSHOT_KEY).distinct(),
        SNAPSHOT_KEY,
        "left_semi",
    )
    signed_counts = incoming.withColumn(COPY_COUNT_COL, F.lit(-1)).unionByName(
        matched_duplicates
    )
    return (
        _merge_duplicates(signed_counts, F.sum(COPY_COUNT_COL))
        .filter(F.col(COPY_COUNT_COL) <= 0)
        .drop(COPY_COUNT_COL)
    )


def compaction_report(compacted: DataFrame) -> DataFrame:
    """Summarize a compaction's input and output counts per item and capture date."""
    snapshot_stats = compacted.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(COPY_COUNT_COL).alias("rows_in"),
        F.count("*").alias("rows_kept"),
        F.zeroifnull(F.sum("volume")).alias("units_kept"),
    )
    return (
        with_capture_date(snapshot_stats)
        .groupBy("type_id", "capture_date")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            F.sum("rows_kept").alias("rows_kept"),
            F.count("*").alias("n_snapshots"),
            F.sum("units_kept").alias("units_kept"),
        )
    )


def snapshot_freshness(
    orders: DataFrame, watched_items: DataFrame, now: datetime
) -> DataFrame:
    """Report each item's staleness and longest snapshot gap, including uncaptured watched items."""
    prev_recorded = F.lag("recorded").over(
        Window.partitionBy("type_id").orderBy("recorded")
    )
    capture_stats = (
        orders.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("gap", minutes_between(prev_recorded, F.col("recorded")))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.max("recorded").alias("last_recorded"),
            F.max("gap").alias("longest_gap_minutes"),
        )
    )
    watched = watched_items.withColumn("watched", F.lit(True))
    return capture_stats.join(watched, "type_id", "full").select(
        "type_id",
        F.col("watched").isNotNull().alias("watched"),
        F.zeroifnull("n_snapshots").alias("n_snapshots"),
        "last_recorded",
        minutes_between(F.col("last_recorded"), timestamp_ntz_literal(now)).alias(
            "minutes_stale"
        ),
        "longest_gap_minutes",
    )
