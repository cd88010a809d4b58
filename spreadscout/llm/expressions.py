"""Column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def digest(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a UTF-8 string or binary column."""
    return F.unhex(F.sha2(content, 256))


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length plus one for a trailing separator. Null is treated as empty."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1


def unpack_struct(rows: DataFrame, struct_col: str, **new_cols: Column) -> DataFrame:
    """Expand `struct_col` into top-level columns, adding or replacing those in `new_cols`.

    Operators wrap their input in a struct to avoid name collisions with their working columns.
    """
    struct = F.col(struct_col)
    for name, col in new_cols.items():
        struct = struct.withField(name, col)
    return rows.select(struct.alias(struct_col)).select(f"{struct_col}.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def search_sorted_floor(bounds: Sequence[int], value: Column) -> Column:
    """Binary search ascending `bounds` for the index of the last bound <= `value`, or 0 if none."""
    bounds_array = F.array(*(F.lit(bound).cast("long") for bound in bounds))
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
