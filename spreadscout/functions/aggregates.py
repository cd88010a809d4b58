"""Aggregate expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 instead of null."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
