"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spreadscout.session import materialize, rows_per_task, get_shuffle_partitions

# The broadcast threshold in bytes is this row size multiplied by `rows_per_task`.
_NARROW_ROW_BYTES = 32
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sized_by: str | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Join a large `facts` table to a narrow `lookup` table with one row per join key.

    The lookup is materialized and its size estimated first. A small lookup is broadcast to avoid
    shuffling the facts; adaptive query execution would only choose a broadcast after that shuffle.
    A large lookup falls back to `salted_join`. `sized_by` names a lookup column with the
    approximate fact count per key, which avoids counting the facts. It is dropped from the result.
    `most_rows` is a trusted upper bound on the lookup's row count, which may skip the size estimate.
    """
    _validate_join_type(how)
    row_limit = rows_per_task(facts.sparkSession)
    is_small = most_rows is not None and most_rows <= row_limit
    lookup = lookup if is_small else materialize(lookup)
    sizes = lookup.select(*on, F.col(sized_by).alias("count")) if sized_by else None
    lookup = lookup.drop(sized_by) if sized_by else lookup
    if is_small or _estimate_size_in_bytes(lookup) <= row_limit * _NARROW_ROW_BYTES:
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, sizes)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its share of the facts.

    A key is hot if it holds more than one shuffle partition's share of the facts. There are fewer
    hot keys than partitions, so they are safe to broadcast. `sizes` provides the fact `count` per
    join key. If it is omitted, the facts are counted, so they should be cheap to rescan.
    """
    _validate_join_type(how)
    on = list(on)
    total_rows = facts.agg(F.count("*")) if sizes is None else sizes.agg(F.sum("count"))
    sizes = facts.groupBy(*on).count() if sizes is None else sizes
    key_share = F.try_divide("count", total_rows.scalar())
    partitions_needed = F.ceil(key_share * get_shuffle_partitions(facts.sparkSession))
    hot_keys = sizes.select(*on, partitions_needed.alias("_pieces")).filter(
        F.col("_pieces") > 1
    )
    hot_keys = F.broadcast(materialize(hot_keys.repartition(1)))
    n_salts = F.coalesce("_pieces", F.lit(1))
    # Salting by input partition ID also spreads duplicate rows and is stable across task retries.
    salted = facts.join(hot_keys, on, "left").withColumn(
        "_salt", F.spark_partition_id() % n_salts
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*on, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count bound, `most_rows`, fits in one task."""
    return F.broadcast(df) if most_rows <= rows_per_task(df.sparkSession) else df


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join keeps or drops facts, so it cannot be {how!r}")


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size as 8 bytes per value plus the string length of variable-width values."""
    variable_sizes = [
        F.zeroifnull(F.octet_length(df[field.name].cast("string")))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = sum(variable_sizes, F.lit(8 * len(df.columns)).cast("long"))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
