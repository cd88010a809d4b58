"""Forecast each item's daily volume over a seven-day horizon.

One global model covers all items. It predicts the deviation of a day's log volume from the item's
long-run mean, given the day of the week and the item's recent momentum relative to that mean.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.models.linear import LinearModel, fit_least_squares
from spreadscout.operators.history import latest_captures

_DAYS_PER_WEEK = 7
_HALF_LIVES = (2, 7, 21)
_FEATURES = (
    *(f"momentum_{days}" for days in _HALF_LIVES),
    *(f"weekday_{day}" for day in range(1, _DAYS_PER_WEEK)),
)


def fit(history: DataFrame, as_of_date: date, training_weeks: int = 4) -> LinearModel:
    """Fit the model on weekly forecast origins in the `training_weeks` before `as_of_date`."""
    origins = [
        as_of_date - timedelta(weeks=lag) for lag in range(1, training_weeks + 1)
    ]
    examples = _build_horizon_features(history, origins).filter(
        F.col("actual_volume").isNotNull()
    )
    return fit_least_squares(
        examples, _FEATURES, F.log1p("actual_volume") - F.col("level")
    )


def forecast(history: DataFrame, model: LinearModel, as_of_date: date) -> DataFrame:
    """Forecast the seven days after `as_of_date`, with the long-run baseline and any actuals."""
    predicted_volume = F.expm1(F.col("level") + model.predictor())
    return _build_horizon_features(history, [as_of_date]).select(
        "type_id",
        "trade_date",
        F.greatest(predicted_volume, F.lit(0.0)).alias("forecast_volume"),
        F.expm1("level").alias("baseline_volume"),
        "actual_volume",
    )


def _build_horizon_features(history: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Build one row per item, forecast origin and horizon day, with features as of the origin."""
    daily_history = latest_captures(
        history.filter(F.col("trade_date") <= max(origins) + timedelta(_DAYS_PER_WEEK))
    )
    age_days = F.datediff("origin", "trade_date")
    log_volume = F.log1p("volume")
    level = F.avg(F.when(age_days >= 0, log_volume))

    def momentum(half_life: int) -> Column:
        weight = F.when(age_days >= 0, F.pow(0.5, age_days / half_life))
        # Adding 1 to the denominator shrinks the estimate toward zero when recent data is sparse.
        return (F.sum(weight * log_volume) - F.sum(weight) * level) / (
            F.sum(weight) + 1
        )

    item_features = (
        daily_history.filter(F.col("volume") > 0)
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .groupBy("type_id", "origin")
        .agg(
            # Floating-point sums depend on row order, so round to keep forecasts deterministic.
            F.round(level, 11).alias("level"),
            *(
                F.round(momentum(days), 6).alias(f"momentum_{days}")
                for days in _HALF_LIVES
            ),
            F.array(
                *(
                    F.max(F.when(age_days == -horizon, F.col("volume")))
                    for horizon in range(1, _DAYS_PER_WEEK + 1)
                )
            ).alias("week"),
        )
    )
    weekday = F.weekday("trade_date")
    return (
        item_features.filter(F.col("level").isNotNull())
        .select("*", F.posexplode("week").alias("index", "actual_volume"))
        .withColumn("trade_date", F.date_add("origin", F.col("index") + 1))
        .withColumns(
            {
                f"weekday_{day}": (weekday == day).cast("int")
                for day in range(1, _DAYS_PER_WEEK)
            }
        )
    )
