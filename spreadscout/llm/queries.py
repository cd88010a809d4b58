"""Named queries that run each operator with production settings on a data directory.

The directory contains the tables `documents` (`doc_id`, `text`, `source`), `pages` (`page_id`,
`url`, `html`) and `benchmark` (`item_id`, `text`), each stored as `<table>.parquet`. Queries never
write to it. For operators with large outputs, the query returns sizes and checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout.llm import (
    decontamination,
    extraction,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    sharding,
    substrings,
    warc,
)
from spreadscout.llm.expressions import digest, null_to_empty, text_size
from spreadscout.session import new_scratch_path

PSEUDONYM_KEY = "spark.spreadscout.pseudonymSecret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record and return the index read back from the archive."""
    archive_path = new_scratch_path(spark)
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_index(spark, archive_path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = F.col("overlap")
    return decontamination.find_overlaps(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(overlap["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["item_ids"], ","), 256).alias("items_sha256"),
        (overlap["n_hit"] > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    texts = extraction.extract_text(pages)
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards, keeping identical texts in the same shard.

    `law` is always `bytes`, since shards are balanced by byte size. `grown_shard` is always null,
    because adding a shard moves the shard boundaries.
    """
    text = null_to_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        digest(text).alias("digest"),
    )
    return sharding.assign_shards(
        docs, 16, F.col("size"), F.col("digest"), F.col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    assessed = docs.select("doc_id", quality.assess_quality("text").alias("verdict"))
    return assessed.select("doc_id", "verdict.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and summarize each document's removed and kept bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return substrings.remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal data in each document and count the replaced values.

    The secret key is read from `spark.spreadscout.pseudonymSecret`. If that is unset, a publicly
    known default is used, which is fine for a demo but provides no protection.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = F.array_join(F.array_sort(F.array_distinct("findings.kind")), ",")
    return pseudonyms.pseudonymize(
        docs, spark.conf.get(PSEUDONYM_KEY, "public")
    ).select(
        "doc_id",
        "text",
        F.size("findings").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )
