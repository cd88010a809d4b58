"""Tests for the corpus pipeline on synthetic documents with injected defects."""

import random
from pathlib import Path

import corpus_pipeline
from spreadscout.llm.scratch import temporary_tables
from tests.llm import samples
from tests.llm.samples import apply_random_edits, prose, table
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
QUESTION = prose(999, 30)


def write_tables(spark, data_dir, rows):
    docs_df = samples.with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean = [(n, prose(n, 80), ("web", "web", "books", None)[n % 4]) for n in range(60)]
    clean += [(None, prose(60, 80), "web"), (61, prose(61, 50_000), "web")]
    low_quality = [(100, None, None), (101, "", "web"), (102, "buy now " * 50, "web")]
    near_duplicate = apply_random_edits(clean[3][1], 1, random.Random(0))
    duplicates = [clean[1], (110, clean[2][1], None), (111, near_duplicate, "web")]
    contaminated = [(120, f"{prose(120, 40)} {QUESTION.upper()}", "web")]
    docs_df = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )
    columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(collect_rows(docs_df, "doc_id", "text", "source"))

    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs
    assert_same_rows(filtered, clean + duplicates + contaminated)
    assert_same_rows(deduplicated, clean + contaminated)
    assert_same_rows(decontaminated, clean)
    assert set(mixed) < set(clean) and len(set(mixed)) < len(mixed)
    assert_same_rows(sharded, mixed)
    assert docs_df.columns == [*columns, "shard", "slot"]
    assert samples.preserves_conflicting_columns(docs_df.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_temporary_tables_delete_files_and_restore_conf(spark):
    with temporary_tables(spark) as materialize:
        materialized_df = materialize(spark.range(3).distinct())
        files = [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.parent.parent.exists() for file in files)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
