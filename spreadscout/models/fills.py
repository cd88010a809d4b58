"""Predict the probability that an open order is partially filled by its item's next snapshot."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.times import timestamp_ntz_literal, minutes_between
from spreadscout.models.linear import LinearModel, fit_logistic
from spreadscout.operators.lifecycles import (
    ORDER_KEY,
    item_timeline_window,
    order_timeline_window,
    order_observations,
)
from spreadscout.operators.quotes import SNAPSHOT_KEY, hub_quotes, station_summaries
from spreadscout.operators.skew import lookup_join
from spreadscout.session import materialize

_EXAMPLE_KEY = (*ORDER_KEY, "recorded")
_OUTCOME_COLUMNS = ("next_snapshot", "filled")


def build_examples(orders: DataFrame) -> DataFrame:
    """Build features and the `filled` label for each order observation that has a later snapshot.

    Features use only the observation's own snapshot and the order's earlier history.
    """
    attribute_aggs = (
        F.max(name).alias(name)
        for name in ("buy", "location_id", "issued", "volume_entered")
    )
    volume = F.col("volume")
    observations = order_observations(orders, *attribute_aggs).withColumns(
        {
            "just_filled": F.lag("volume").over(order_timeline_window()) > volume,
            "just_repriced": F.lag("price").over(order_timeline_window())
            != F.col("price"),
            "next_sighting": F.lead("recorded").over(order_timeline_window()),
            "shrinks": F.lead("volume").over(order_timeline_window()) < volume,
        }
    )
    is_filled = F.col("shrinks") & (F.col("next_sighting") == F.col("next_snapshot"))
    return materialize(
        lookup_join(
            observations, _snapshot_quotes(orders), SNAPSHOT_KEY, sized_by="n_rows"
        ).select(
            *_EXAMPLE_KEY,
            "next_snapshot",
            is_filled.eqNullSafe(True).alias("filled"),
            *(
                F.zeroifnull(value.cast("int")).alias(name)
                for name, value in _feature_columns().items()
            ),
        )
    )


def fit(examples: DataFrame, cutoff: datetime) -> LinearModel:
    """Fit a logistic model on the examples whose outcome was known before `cutoff`."""
    training_examples = examples.filter(
        F.col("next_snapshot") < timestamp_ntz_literal(cutoff)
    )
    features = examples.drop(*_EXAMPLE_KEY, *_OUTCOME_COLUMNS).columns
    return fit_logistic(training_examples, features, F.col("filled"))


def predict(examples: DataFrame, model: LinearModel, cutoff: datetime) -> DataFrame:
    """Return the label and `fill_probability` for examples recorded at or after `cutoff`."""
    probability = 1 / (1 + F.exp(-model.predictor()))
    return examples.filter(F.col("recorded") >= timestamp_ntz_literal(cutoff)).select(
        *_EXAMPLE_KEY, "filled", probability.alias("fill_probability")
    )


def _snapshot_quotes(orders: DataFrame) -> DataFrame:
    """Return the hub and best prices for every snapshot except each item's latest."""
    cleaned_orders = orders.withColumn(
        "price", F.when(F.col("price") > 0, F.col("price"))
    )
    return (
        hub_quotes(station_summaries(cleaned_orders), SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "hub_id",
            "n_orders",
            F.col("n_orders").alias("n_rows"),
            "max_buy",
            "min_sell",
            F.lead("recorded").over(item_timeline_window()).alias("next_snapshot"),
        )
        .filter(F.col("next_snapshot").isNotNull())
    )


def _feature_columns() -> dict[str, Column]:
    """Return low-cardinality features, so even billions of examples aggregate into few groups."""
    log_price = F.log("price")
    price_gap = F.when(F.col("buy"), F.log("max_buy") - log_price).otherwise(
        log_price - F.log("min_sell")
    )
    hours_open = minutes_between(F.col("issued"), F.col("recorded")) / 60
    return {
        # One indicator per threshold captures nonlinear effects of the gap to the best price.
        **{
            f"behind_{pct}_percent": price_gap > pct / 100
            for pct in (1, 2, 4, 6, 10, 15, 25)
        },
        "no_best_price": price_gap.isNull(),
        "book_size": F.floor(F.log("n_orders")),
        "age": F.floor(F.log1p(F.greatest(hours_open, F.lit(0)))),
        "at_hub": F.col("location_id") == F.col("hub_id"),
        "divisible": F.col("volume") > 1,
        "untouched": F.col("volume") >= F.col("volume_entered"),
        "just_filled": F.col("just_filled"),
        "just_repriced": F.col("just_repriced"),
    }
