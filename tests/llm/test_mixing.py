import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from spreadscout.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows, collect_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    """Return documents from three sources whose total bytes are in the ratio 64:16:4."""
    templates = (
        [("web", "x" * 19)] * 16 + [("books", "x" * 39)] * 2 + [(None, "x" * 9)] * 2
    )
    rows = [(n, text, source) for n, (source, text) in enumerate(templates * 1000)]
    return table(spark, rows, DOCS_WITH_SOURCE_SCHEMA)


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    probabilities = (1e-9, 0.1, 0.5, 0.9, 0.999999)
    cases = [
        (p, mean) for p in probabilities for mean in (0.0, 0.01, 0.7, 3.0, 40.0, 5000.0)
    ]
    df = table(spark, cases, "p double, mean double")
    assert_same_rows(
        df.withColumn("k", poisson_quantile(F.col("p"), F.col("mean"))),
        [(p, mean, expected_quantile(p, mean) if mean else 0) for p, mean in cases],
    )


def test_temperature_upsamples_small_sources(docs):
    rates = compute_source_rates(docs, temperature=2, epochs=2).select(
        "source", "target_weight", "rate"
    )
    assert_same_rows(
        rates, [("web", 8 / 14, 1.5), ("books", 4 / 14, 3.0), (None, 2 / 14, 6.0)]
    )


def test_mix_matches_explicit_weights(docs):
    mixed = mix_sources(
        docs, compute_source_rates(docs, {"web": 3, None: 1, "absent": 9})
    )
    sizes = dict(collect_rows(mixed.groupBy("source").agg(F.sum(F.length("text") + 1))))
    assert sizes == pytest.approx({"web": 315_000, None: 105_000}, rel=0.03)


def test_shuffle_order_is_global_and_independent_of_partitioning(request, docs):
    columns = ("shuffle_key", "doc_id", "copy")
    rows = collect_rows(mix_sources(docs), *columns)
    assert rows == sorted(rows) != collect_rows(mix_sources(docs, seed=1), *columns)
    assert sum(doc_id for _, doc_id, _ in rows[:2000]) / 2000 == pytest.approx(
        10_000, rel=0.05
    )
    copy_counts = Counter(doc_id for _, doc_id, _ in rows)
    assert {row[1:] for row in rows} == {
        (n, copy) for n in copy_counts for copy in range(copy_counts[n])
    }
    request.getfixturevalue("as_if_large")
    assert collect_rows(mix_sources(docs.repartition(5)), *columns) == rows


def test_handles_edge_case_rows_and_sources_above_broadcast_limit(spark, as_if_large):
    rows = [(1, None, None), (None, "", "a"), (2, "twice", "a"), (2, "twice", "a")]
    rows += [(3, prose(1, 2000), "b"), *((10 + n, "text", f"s{n}") for n in range(60))]
    docs = samples.with_conflicting_columns(
        table(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    ).withColumn("rate", F.lit("?"))
    mixed = mix_sources(
        docs, compute_source_rates(docs, temperature=1, epochs=20), annotate=False
    )
    assert mixed.columns == docs.columns
    result = mixed.collect()
    assert {row[:3] for row in result} == set(rows) and {
        row.rate for row in result
    } == {"?"}
    assert sum(row.doc_id == 2 for row in result) % 2 == 0
    assert samples.preserves_conflicting_columns(result)


def test_empty_input_or_weights_yield_no_rows(spark, docs):
    assert mix_sources(table(spark, [], DOCS_WITH_SOURCE_SCHEMA)).collect() == []
    assert mix_sources(docs, compute_source_rates(docs, {})).collect() == []
