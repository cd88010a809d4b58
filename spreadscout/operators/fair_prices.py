"""Fair price estimation by sigma clipping: drop log price outliers until convergence."""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.skew import lookup_join
from spreadscout.session import materialize

# Added to the clipping threshold so that floating-point error never separates equal prices.
_TOLERANCE = 1e-6


def clipped_fair_prices(orders: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Compute each item's geometric mean price, clipping log prices at `sigma` standard deviations.

    Orders are first counted per distinct price. The retained prices always form an interval, so
    each iteration is one aggregation that narrows every item's bounds. Items that have converged
    are excluded from later iterations.
    """
    price_counts = materialize(
        orders.filter(F.col("price") > 0)
        .groupBy("type_id", "price")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    log_price = F.log("price")
    center = F.col("center")
    bounds = price_counts.groupBy("type_id").agg(
        F.sum(n).alias("n_prices"),
        (F.sum(n * log_price) / F.sum(n)).alias("center"),
        F.lit(-math.inf).alias("floor"),
        F.lit(math.inf).alias("ceiling"),
        F.count("*").alias("n_levels"),
    )
    # Center the moments on the previous mean to keep the variance numerically stable.
    mean_shift = F.sum(n * (log_price - center)) / F.sum(n)
    variance = F.sum(n * (log_price - center) ** 2) / F.sum(n) - mean_shift**2
    mean, threshold = F.col("mean"), F.col("reach")
    converged = (
        F.greatest(mean - F.log("lowest_kept"), F.log("highest_kept") - mean)
        <= threshold
    )

    results = []
    for iteration in count():
        inliers = materialize(
            lookup_join(price_counts, bounds, ["type_id"], sized_by="n_levels").filter(
                log_price.between(F.col("floor"), F.col("ceiling"))
            )
        )
        price_counts = inliers.select("type_id", "price", "n")
        item_stats = materialize(
            inliers.groupBy("type_id", "n_prices", "center").agg(
                F.count("*").alias("n_levels"),
                F.sum(n).alias("n_kept"),
                (center + mean_shift).alias("mean"),
                (sigma * F.sqrt(F.greatest(variance, F.lit(0))) + _TOLERANCE).alias(
                    "reach"
                ),
                F.min("price").alias("lowest_kept"),
                F.max("price").alias("highest_kept"),
            )
        )
        results.append(
            item_stats.filter(converged).select(
                "type_id",
                "n_prices",
                "n_kept",
                F.lit(iteration).alias("n_rounds"),
                F.exp(mean).alias("fair_price"),
                "lowest_kept",
                "highest_kept",
            )
        )
        bounds = item_stats.filter(~converged).select(
            "type_id",
            "n_prices",
            mean.alias("center"),
            (mean - threshold).alias("floor"),
            (mean + threshold).alias("ceiling"),
            "n_levels",
        )
        if bounds.isEmpty():
            return reduce(DataFrame.union, results)
