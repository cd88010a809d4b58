"""Mix sources to target weights by Poisson sampling with replacement.

A source's sampling rate is its target size in the mix divided by its actual size. Each of its
documents is replicated a Poisson-distributed number of times, with that rate as the mean. Sampling
depends only on the seed and the document, so the mix is deterministic across reruns, task retries
and different partitionings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.llm.expressions import text_size, unpack_struct
from spreadscout.operators.skew import lookup_join
from spreadscout.session import materialize, get_shuffle_partitions


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute `n_docs`, `size` in bytes, `target_weight` and sampling `rate` for each `source`.

    `weights` are relative byte shares, normalised to sum to one over the sources present. Unlisted
    sources get zero weight. If `weights` is omitted, each weight is proportional to
    `size ** (1 / temperature)`, which upsamples small sources at temperatures above one. The
    expected size of the mix is `epochs` times the corpus size. Null is treated as its own source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights must not be negative"
        )
    source_stats = materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum(text_size("text")).alias("size")
        )
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum(weight)).first()
    target_weight = weight / total_weight if total_weight else F.lit(0.0)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return source_stats.withColumns({"target_weight": target_weight, "rate": rate})


def mix_sources(
    docs: DataFrame,
    rates: DataFrame | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents at their source's rate and return them in a global random order.

    `rates` is the output of `compute_source_rates`, computed with default settings if omitted. If
    `annotate` is true, four columns are added or replaced: the source's `target_weight` and `rate`,
    the document's zero-based `copy` index, and `shuffle_key`, the ascending sort key.

    Sampling is seeded by `doc_id` and `text`, either of which may be null. Rows that match on both
    get the same number of copies. Long texts are weighted by byte size and never truncated. Other
    columns pass through, and empty input returns no rows.
    """
    rates = compute_source_rates(docs) if rates is None else rates
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("source_key")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity")
    with_rates = lookup_join(
        docs.select(F.struct("*").alias("doc"), source_key, doc_hash),
        rates.select(source_key, "n_docs", "target_weight", "rate"),
        ["source_key"],
        sized_by="n_docs",
    )
    n_copies = poisson_quantile(
        _hash_to_unit_interval(F.col("identity")), F.col("rate")
    )
    shuffle_key = _hash_to_unit_interval(F.xxhash64("identity", "copy"))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    # The keys are uniform, so equal-width ranges balance the partitions without a sampling pass.
    mixed = (
        with_rates.select(
            "*",
            F.posexplode(F.array_repeat(F.lit(True), n_copies)).alias("copy", "drawn"),
        )
        .withColumn("shuffle_key", shuffle_key)
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    annotation_cols = (
        ("target_weight", "rate", "copy", "shuffle_key") if annotate else ()
    )
    return unpack_struct(
        mixed, "doc", **{name: F.col(name) for name in annotation_cols}
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    Terms are computed in log space because the first term underflows for large means. The search
    is truncated where the remaining tail probability is below double precision.
    """
    counts = F.sequence(F.lit(1), (mean + 9 * F.sqrt(mean) + 12).cast("int"))

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / count)).alias("log_term"),
            cdf.alias("below"),
            F.when(cdf <= probability, count).otherwise(acc["count"]).alias("count"),
        )

    initial = F.struct(
        (-mean).alias("log_term"), F.lit(0.0).alias("below"), F.lit(0).alias("count")
    )
    return F.when(mean > 0, F.aggregate(counts, initial, add_term)["count"]).otherwise(
        0
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / float(1 << 52)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    source = F.col("source")
    source_weight = F.zeroifnull(F.try_element_at(weight_map, source))
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(source_weight)
