"""Cluster items into market segments by turnover, price level and trading frequency."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.pricing import turnover
from spreadscout.functions.times import in_last_days
from spreadscout.models.storage import SavedModel, stable
from spreadscout.session import materialize

PROFILE_FEATURES = ("log_turnover", "log_price", "days_traded")

_ITEMS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class SegmentModel(SavedModel):
    """Scaling parameters for `PROFILE_FEATURES` and the cluster centers in standardized space."""

    means: list[float]
    deviations: list[float]
    centers: list[list[float]]

    def standardized(self) -> list[Column]:
        """Return an item's features as z-scores. A zero-variance feature becomes 0."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                PROFILE_FEATURES, self.means, self.deviations, strict=True
            )
        ]

    def segment(self) -> Column:
        """Return the index of the cluster center nearest to an item."""
        features = self.standardized()
        distances = F.array(
            *(
                sum(
                    (feature - value) ** 2
                    for feature, value in zip(features, center, strict=True)
                )
                for center in self.centers
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def build_item_profiles(history: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Compute `PROFILE_FEATURES` per item over the window's days with positive price and volume."""
    traded_in_window = (
        in_last_days(today, days) & (F.col("avg_price") > 0) & (F.col("volume") > 0)
    )
    return materialize(
        history.filter(traded_in_window)
        .groupBy("type_id")
        .agg(
            F.log(F.avg(turnover())).alias("log_turnover"),
            F.log(F.avg("avg_price")).alias("log_price"),
            F.count_distinct("trade_date").alias("days_traded"),
        )
    )


def fit(profiles: DataFrame, n_segments: int = 6, seed: int = 0) -> SegmentModel:
    """Run k-means on the standardized profiles. Segments are numbered by ascending turnover."""
    n_items, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(name)) for name in PROFILE_FEATURES)),
        F.array(*(F.zeroifnull(F.stddev_pop(name)) for name in PROFILE_FEATURES)),
    ).first()
    model = SegmentModel(
        [*map(stable, means)], [*map(stable, stddevs)], [[0.0] * len(PROFILE_FEATURES)]
    )
    if n_items == 0:
        return model
    # Initial centers are sampled by position, so partitioning and order must depend only on the data.
    feature_vectors = (
        profiles.repartition(
            max(_MIN_PARTITIONS, n_items // _ITEMS_PER_PARTITION), "type_id"
        )
        .sortWithinPartitions("type_id")
        .select(array_to_vector(F.array(*model.standardized())).alias("features"))
    )
    kmeans_model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(
        feature_vectors
    )
    return replace(
        model,
        centers=sorted(
            [*map(stable, center)] for center in kmeans_model.clusterCenters()
        ),
    )
