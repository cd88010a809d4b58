"""Compare each query with its reference SQL on the sample data."""

import importlib
import importlib.util

import pytest

from spreadscout.queries import QUERIES
from spreadscout.queries.loads_sql import REJECTION_REASONS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_columns_and_rows,
    run_selected_queries,
    session_conf,
)


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := get_reference_sql(name))}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def split_outcomes(request, spark, data_dir):
    with session_conf(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, data_dir, name):
    assert_matches_sql(outcomes[name].result(), REFERENCE_SQL[name], data_dir)


def test_rejection_reasons_match_reference_sql(spark, data_dir):
    rejected_df = QUERIES["rejected_files"](spark, str(data_dir)).dropna(
        subset="detail"
    )
    assert_matches_sql(
        collect_columns_and_rows(rejected_df.drop("detail")),
        REJECTION_REASONS,
        data_dir,
    )
