"""Daily price time series: weekly bars, forward fill, volatility, spikes, smoothing and trends.

All metrics are computed from `latest_priced_days`, which returns at most one row per item and date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spreadscout.functions.pricing import turnover
from spreadscout.functions.times import in_last_days
from spreadscout.operators.history import DAY_KEY, latest_priced_days
from spreadscout.operators.liquidity import days_around, with_day_number

# Smoothing weights grow exponentially within a run of days. This length limit prevents overflow.
_SMOOTHING_RUN_LENGTH = 256


def price_series_window() -> WindowSpec:
    """Return a window over each item's daily rows, oldest first."""
    return Window.partitionBy("type_id").orderBy("trade_date")


def log_return() -> Column:
    """Return the log return relative to the previous calendar day, or null after a gap."""
    is_consecutive = (
        F.datediff("trade_date", F.lag("trade_date").over(price_series_window())) == 1
    )
    return F.when(
        is_consecutive,
        F.log(F.col("avg_price") / F.lag("avg_price").over(price_series_window())),
    )


def weekly_bars(history: DataFrame) -> DataFrame:
    """Compute OHLC bars and the volume-weighted price per item and week, starting on Monday."""
    return (
        latest_priced_days(history)
        .groupBy("type_id", F.trunc("trade_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("avg_price", "trade_date").alias("open_price"),
            F.max_by("avg_price", "trade_date").alias("close_price"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("volume_isk"),
        )
        .withColumn("weighted_price", F.try_divide("volume_isk", "volume"))
    )


def forward_fill_prices(history: DataFrame, today: date) -> DataFrame:
    """Forward-fill each item's price for every date from its first priced day through `today`."""
    fill_end_date = F.date_sub(F.lead("trade_date").over(price_series_window()), 1)
    gap_days = F.datediff(F.coalesce(fill_end_date, F.lit(today)), "trade_date")
    return (
        latest_priced_days(history.filter(F.col("trade_date") <= today))
        .withColumn("idle_days", gap_days)
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            "type_id",
            F.date_add("trade_date", "days_stale").alias("trade_date"),
            F.col("avg_price").alias("price"),
            "days_stale",
            F.zeroifnull(F.when(F.col("days_stale") == 0, F.col("volume"))).alias(
                "volume"
            ),
        )
    )


def volatility(history: DataFrame) -> DataFrame:
    """Compute the standard deviation of daily log returns and the maximum drawdown per item."""
    drawdown = 1 - F.col("avg_price") / F.max("avg_price").over(price_series_window())
    return (
        latest_priced_days(history)
        .select("type_id", log_return().alias("log_return"), drawdown.alias("drawdown"))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("n_days"),
            F.count("log_return").alias("n_returns"),
            F.stddev_samp("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def detect_spikes(
    history: DataFrame, days: int = 30, min_baseline: int = 10, factor: float = 1.5
) -> DataFrame:
    """Find days whose price is over `factor` times above or below the prior `days`-day median."""
    price = F.col("avg_price")
    median = F.col("median_price")
    baseline_size = F.size("baseline")
    # The median lies between the min and max, so this prefilter drops most days without sorting.
    is_candidate = (price > factor * F.array_min("baseline")) | (
        F.array_max("baseline") > factor * price
    )
    sorted_baseline = F.sort_array("baseline")
    lower, upper = (
        F.get(sorted_baseline, (n / 2).cast("int"))
        for n in (baseline_size - 1, baseline_size)
    )
    direction = F.when(price > factor * median, "up").when(
        median > factor * price, "down"
    )
    return (
        with_day_number(latest_priced_days(history))
        .withColumn(
            "baseline", F.collect_list("avg_price").over(days_around(-days, -1))
        )
        .filter((baseline_size >= min_baseline) & is_candidate)
        .select(
            *DAY_KEY,
            "avg_price",
            baseline_size.cast("long").alias("n_baseline"),
            ((lower + upper) / 2).alias("median_price"),
        )
        .withColumns({"ratio": price / median, "direction": direction})
        .filter(F.col("direction").isNotNull())
    )


def smoothed_prices(
    history: DataFrame, fast_span: int = 7, slow_span: int = 30
) -> DataFrame:
    """Compute fast and slow exponential moving averages, seeded with each item's first price."""
    fast_partial, fast_ema = _exponential_moving_average(fast_span, "fast_in_run")
    slow_partial, slow_ema = _exponential_moving_average(slow_span, "slow_in_run")
    return (
        latest_priced_days(history)
        .withColumn("step", F.row_number().over(price_series_window()) - 1)
        .select("*", fast_partial, slow_partial)
        .select(
            *DAY_KEY,
            "avg_price",
            fast_ema.alias("fast_price"),
            slow_ema.alias("slow_price"),
        )
    )


def fit_trends(
    history: DataFrame, today: date, days: int = 30, min_days: int = 5
) -> DataFrame:
    """Fit a least-squares trend to each item's log prices and project tomorrow's price."""
    x = F.datediff("trade_date", F.lit(today))
    y = F.log("avg_price")
    return (
        latest_priced_days(history.filter(in_last_days(today, days)))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("n_days"),
            F.exp(F.regr_slope(y, x)).alias("daily_factor"),
            F.exp(F.regr_intercept(y, x)).alias("fitted_today"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("projected_tomorrow", F.col("fitted_today") * F.col("daily_factor"))
    )


def _exponential_moving_average(span: int, partial_col: str) -> tuple[Column, Column]:
    """Compute `ema = alpha * price + decay * previous ema` in two stages of window functions.

    Within a fixed-length run of days, the recurrence unrolls into an exponentially weighted sum of
    prices. The first column is this partial sum, aliased as `partial_col`. The second is the full
    EMA, which adds the run's decayed initial value, accumulated from the preceding runs.
    """
    if span < 2:
        raise ValueError("A smoothing span is at least two days")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    offset = F.col("step") % _SMOOTHING_RUN_LENGTH
    run_window = Window.partitionBy("type_id", F.col("step") - offset).orderBy("step")
    weighted_sum = F.sum(alpha * F.col("avg_price") * F.pow(decay, -offset)).over(
        run_window
    )

    preceding_window = price_series_window().rowsBetween(Window.unboundedPreceding, -1)
    initial_ema = F.aggregate(
        F.collect_list(
            F.when(offset == _SMOOTHING_RUN_LENGTH - 1, F.col(partial_col))
        ).over(preceding_window),
        F.first("avg_price").over(price_series_window()),
        lambda acc, run_sum: acc * decay**_SMOOTHING_RUN_LENGTH + run_sum,
    )
    ema = initial_ema * F.pow(decay, offset + 1) + F.col(partial_col)
    return (weighted_sum * F.pow(decay, offset)).alias(partial_col), ema
