"""Pipeline that turns raw documents into training shards.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `benchmark` tables, and processes the full output of the previous stage. Each stage
preserves the schema of `docs`, except the last, which adds `shard` and `slot`. Null, empty and
duplicate rows are handled as documented by each operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spreadscout.llm import decontamination, mixing, near_duplicates, quality, sharding
from spreadscout.llm.queries import read_table
from spreadscout.llm.scratch import keep, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with no text."""
    return quality.drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to upweight small sources, and randomize their order."""
    return mixing.mix_sources(docs, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 16 shards of roughly equal byte size."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
