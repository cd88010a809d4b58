"""Daily history: derived columns, deduplication, upserts and data quality checks.

An item may have any number of rows for one day. Operators deduplicate them by aggregation before
applying a window, which limits each item's window partition to one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.pricing import turnover, volume_split

DAY_KEY = ("type_id", "trade_date")
DAY_VALUE_COLUMNS = ("low_price", "high_price", "avg_price", "volume", "order_count")


def with_turnover(history: DataFrame) -> DataFrame:
    """Add `volume_isk`."""
    return history.withColumn("volume_isk", turnover())


def enrich(history: DataFrame) -> DataFrame:
    """Add `volume_isk`, `high_vol` and `low_vol`."""
    return history.withColumns({"volume_isk": turnover(), **volume_split()})


def latest_captures(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per item and day, keeping the most recently recorded values."""
    return history.groupBy(*DAY_KEY).agg(
        *(F.max_by(name, "recorded").alias(name) for name in DAY_VALUE_COLUMNS)
    )


def latest_priced_days(history: DataFrame) -> DataFrame:
    """Return the latest captures that have a positive average price."""
    return latest_captures(history).filter(F.col("avg_price") > 0)


def merge_history(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Upsert `downloaded` into `stored`, returning one row per item and day with its `outcome`.

    The latest capture takes precedence. Ties go to the stored row, then to the downloaded row with
    the greatest `file_path` and `position`.
    """
    candidates = stored.withColumn("is_stored", F.lit(True)).unionByName(
        downloaded.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    capture = F.struct(
        "recorded",
        "is_stored",
        "file_path",
        "position",
        F.struct(*DAY_VALUE_COLUMNS).alias("day"),
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("winner.is_stored"), "kept")
        .when(F.col("winner.day") == F.col("before.day"), "confirmed")
        .otherwise("revised")
    )
    return (
        candidates.groupBy(*DAY_KEY)
        .agg(
            F.max(capture).alias("winner"),
            F.max(F.when(F.col("is_stored"), capture)).alias("before"),
        )
        .select(*DAY_KEY, "winner.day.*", "winner.recorded", outcome.alias("outcome"))
    )


def quality_report(history: DataFrame, today: date) -> DataFrame:
    """Count the missing days, duplicates and invalid values that distort each item's averages."""
    low = F.col("low_price")
    high = F.col("high_price")
    average = F.col("avg_price")
    quality_checks = {
        "n_incomplete": low.isNull()
        | high.isNull()
        | average.isNull()
        | F.isnull("volume"),
        "n_flat": high == low,
        "n_inverted": high < low,
        "n_avg_outside": (average < low) | (average > high),
        "n_future": F.col("trade_date") > today,
    }
    daily_counts = history.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_rows"),
        (F.max("recorded") > F.min("recorded")).alias("recaptured"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    expected_days = F.datediff(F.max("trade_date"), F.min("trade_date")) + 1
    return daily_counts.groupBy("type_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_days"),
        (expected_days - F.count("*")).alias("n_missing_days"),
        F.count_if("recaptured").alias("n_recaptured_days"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )
