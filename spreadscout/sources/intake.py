"""Tracking of the landed files a job has claimed, so each capture is ingested only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadscout.operators.skew import lookup_join
from spreadscout.session import cached
from spreadscout.sources.landing import capture_sort_key
from spreadscout.sources.tables import Commit, Table
from spreadscout.sources.warehouse import Warehouse

_CLAIMED_FILES_SCHEMA = "file_path string, capture struct<second: long, is_packed: boolean>, taken_by string"


def claim_new_files(
    files: DataFrame, warehouse: Warehouse, name: str, commit: Commit
) -> DataFrame:
    """Claim and return each path's latest capture, if it is newer than any in `taken/<name>`.

    Claims are recorded in that table before the files are loaded, so a retry with the same
    `commit` gets the same files regardless of what has landed since. Only paths and timestamps
    are shuffled to select them.
    """
    claims = Table(
        warehouse.spark,
        f"{warehouse.root}/taken/{name}",
        StructType.fromDDL(_CLAIMED_FILES_SCHEMA),
    )
    claim_id = f"{commit.writer}/{commit.sequence}"
    capture_time = F.col("capture.second")
    files = files.withColumn("capture", capture_sort_key())
    latest_captures = files.groupBy("file_path").agg(
        F.max("capture").alias("capture"), F.count("*").alias("n")
    )
    # A micro-batch reads file bodies even when only paths are selected, so cache the listing.
    with cached(latest_captures) as candidates:
        new_files = candidates.drop("n")
        if claims.exists():
            recent_claims = claims.read().filter(
                capture_time >= (candidates.agg(F.min(capture_time)).first()[0] or 0)
            )
            last_claimed = recent_claims.groupBy("file_path").agg(
                F.max(capture_time).alias("known")
            )
            is_new = F.isnull("known") | (capture_time > F.col("known"))
            new_files = (
                new_files.join(last_claimed, "file_path", "left")
                .filter(is_new)
                .drop("known")
            )
        claims.append(new_files.withColumn("taken_by", F.lit(claim_id)), commit)
        claimed = claims.read().filter(F.col("taken_by") == claim_id).drop("taken_by")
        (num_unclaimed,) = (
            candidates.select("n")
            .union(claimed.select(F.lit(-1)))
            .agg(F.sum("n"))
            .first()
        )
    if num_unclaimed:
        files = lookup_join(files, claimed, claimed.columns, "left_semi")
    return files.drop("capture")
