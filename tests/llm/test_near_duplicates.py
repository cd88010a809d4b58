import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from spreadscout.llm import near_duplicates
from spreadscout.llm.components import connected_components
from tests.llm import samples
from tests.llm.samples import apply_random_edits, prose, table
from tests.support import assert_same_rows


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width=5, threshold_percent=80):
    shingle_sets = enumerate(shingles(text, width) for _, text in rows)
    return [
        (
            left,
            right,
            len(left_set & right_set),
            len(left_set & right_set) / len(left_set | right_set),
        )
        for (left, left_set), (right, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]


def brute_force_clusters(rows, width=5, threshold_percent=80):
    clusters = [{index} for index in range(len(rows))]
    for left, right, *_ in brute_force_similar_pairs(rows, width, threshold_percent):
        for index in (merged := clusters[left] | clusters[right]):
            clusters[index] = merged
    cluster_ids = [
        min((rows[index][0] for index in cluster), key=samples.nulls_last)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles(text, width)), cluster_ids[i])
        for i, (doc_id, text) in enumerate(rows)
    ]


def make_near_duplicate_groups():
    """Generate test documents with several kinds of overlap.

    Includes clusters near the similarity threshold at several document lengths, a chain of
    successive edits, and documents that share a common passage.
    """
    rng, texts = random.Random(0), []
    for n_words in (12, 30, 60, 150, 400):
        base = prose(n_words, n_words)
        texts += [
            apply_random_edits(base, rng.randrange(n_words // 30 + 2), rng, 3)
            for _ in range(40)
        ]
        texts += [
            " ".join(base.split()[: -rng.randrange(1, n_words // 3)]) for _ in range(6)
        ]
    texts.append(prose(1, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [f"{prose(2, 60)} {prose(1000 + n, 5 + n)}" for n in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_edge_case_rows():
    words = prose(3, 14).split()
    long_text = prose(4, 120_000)
    return [
        (1, " ".join(words)),
        (2, "\n\t".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
        *[
            (doc_id, text)
            for doc_id, text in [(4, None), (5, None), (6, ""), (7, " \n")]
        ],
        *[
            (8, "two words"),
            (9, " Two\x0bwords "),
            (10, "two\xa0words"),
            (11, "É"),
            (12, "é"),
        ],
        *[(13, prose(5, 30))] * 2,
        (13, prose(6, 30)),
        (None, prose(6, 30)),
        (None, prose(7, 30)),
        (14, long_text),
        (-15, apply_random_edits(long_text, 500, random.Random(1))),
    ]


@pytest.mark.parametrize("boundary", [0, 56, 10_000])
def test_clusters_are_independent_of_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(near_duplicates, "cheapest_boundary", lambda sets: boundary)
    result = near_duplicates.group_near_duplicates(
        table(spark, make_near_duplicate_groups()), chunk_shingles=400
    )
    assert_same_rows(result, brute_force_clusters(make_near_duplicate_groups()))


def test_clusters_dense_overlaps_with_large_data_config(spark, as_if_large):
    rows = [(n, prose(n, 1 + n % 14, vocabulary=5)) for n in range(300)]
    result = near_duplicates.group_near_duplicates(
        table(spark, rows), 2, 60, chunk_shingles=900
    )
    assert_same_rows(result, brute_force_clusters(rows, 2, 60))


def test_finds_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "cheapest_boundary", lambda sets: 56)
    rows = list(enumerate(sorted({text for _, text in make_near_duplicate_groups()})))
    pairs = near_duplicates.find_similar_pairs(table(spark, rows), chunk_shingles=900)
    assert_same_rows(pairs, brute_force_similar_pairs(rows))


def test_link_counts_include_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "cheapest_boundary", lambda sets: 56)
    texts = [text for _, text in make_near_duplicate_groups()]
    rows = [*make_edge_case_rows(), *enumerate(texts + texts[::7], start=100)]
    degrees = Counter(
        node for pair in brute_force_similar_pairs(rows) for node in pair[:2]
    )
    rows_by_id_desc = sorted(
        rows, key=lambda row: samples.nulls_last(row[0]), reverse=True
    )
    min_id_by_text = {text or "": doc_id for doc_id, text in rows_by_id_desc}
    docs = samples.with_conflicting_columns(table(spark, rows))
    assert_same_rows(
        near_duplicates.count_links(docs, chunk_shingles=900),
        [
            (doc_id, min_id_by_text[text or ""], degrees[i])
            for i, (doc_id, text) in enumerate(rows)
        ],
    )


def test_handles_edge_case_rows(spark):
    docs = samples.with_conflicting_columns(table(spark, make_edge_case_rows()))
    assert_same_rows(
        near_duplicates.group_near_duplicates(docs),
        brute_force_clusters(make_edge_case_rows()),
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs).collect()
    ids = sorted((row.doc_id for row in deduplicated), key=samples.nulls_last)
    assert ids == [-15, 1, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 13, None]
    assert samples.preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert near_duplicates.group_near_duplicates(table(spark, [])).collect() == []
    assert near_duplicates.count_links(table(spark, [])).collect() == []


def test_size_boundary_minimizes_estimated_cost(spark):
    costs = [(8, 8, 3, 50), (32, 32, 40, 30), (64, 64, 90, 200), (1024, 900, 9000, 500)]
    costs_df = table(
        spark, costs, "size long, n_shared long, light_cost long, heavy_cost long"
    )
    assert 64 < near_duplicates.cheapest_boundary(costs_df) <= 1024


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 60)]
    expected += [(node, 1000) for node in (*range(1001, 1100), 2000)]
    assert_same_rows(
        connected_components(table(spark, edges, "left long, right long")), expected
    )
