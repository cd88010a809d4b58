import re

import pytest

from spreadscout.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="overlap"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="groups",
        ),
        pytest.param(
            queries.quality_verdicts, queries_sql.QUALITY_MEASURES, id="quality"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    columns, expected = run_sql(sql, data_root / "sf0.01")
    result_df = query(spark, str(data_root / "sf0.01"))
    assert result_df.columns[: len(columns)] == columns
    assert_same_rows(result_df.select(columns), expected)


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.document_shards, queries.pseudonymized_documents],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, data_root, query):
    plan = (
        query(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
