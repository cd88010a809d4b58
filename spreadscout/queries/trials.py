"""Support for running a job against a data directory without modifying it."""

from pyspark.sql import SparkSession

from spreadscout.plans.runs import Run
from spreadscout.session import new_scratch_path
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse


def create_scratch_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    empty: bool = False,
) -> Run:
    """Create a run that reads landed files from `data_dir` and writes to a new scratch warehouse.

    The scratch warehouse is seeded with the tables in `data_dir` unless `empty` is true.
    """
    source = Warehouse.existing(spark, data_dir)
    scratch = Warehouse(
        spark, new_scratch_path(spark), origin=None if empty else source
    )
    return Run("trial", Landing(spark, data_dir), scratch, settings)
