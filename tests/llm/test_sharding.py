import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from spreadscout.llm import queries
from spreadscout.llm.sharding import assign_shards, shard_documents
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, shards_left):
        if shards_left == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, shards_left - 1))
            for end in ends
        )

    return min_capacity(0, n_shards)


def sum_sizes_by_key(rows, key):
    sizes = Counter()
    for row in rows:
        sizes[row[key]] += row.size
    return [sizes[key_value] for key_value in sorted(sizes)]


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard(spark, rows, n_shards):
    df = table(spark, rows, "id long, group long, size long")
    columns = F.col("size"), F.col("group"), F.col("id")
    return assign_shards(df, n_shards, *columns, probes=1).collect()


@pytest.mark.parametrize("n_shards", [1, 5, 16])
def test_minimizes_largest_shard_size(spark, as_if_large, n_shards):
    rng = random.Random(n_shards)
    rows = [
        (n, rng.randrange(300), int(rng.lognormvariate(4, 1.5)) + 1) for n in range(700)
    ]
    sharded_rows = sorted(
        shard(spark, rows, n_shards), key=lambda row: (row.shard, row.slot)
    )
    assert [row[:3] for row in sharded_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    assert max(sum_sizes_by_key(sharded_rows, "shard")) == min_shard_capacity(
        sum_sizes_by_key(sharded_rows, "group"), n_shards
    )
    assert sharded_rows[-1].shard < n_shards
    assert_contiguous_positions(sharded_rows)


def test_skewed_group_leaves_other_shards_balanced(spark, as_if_large):
    rows = [(n, n, 1) for n in range(601) if n != 200] + [(200, 200, 1)] * 900
    sharded_rows = shard(spark, rows, 7)
    assert sum_sizes_by_key(sharded_rows, "shard") == [
        100,
        100,
        900,
        100,
        100,
        100,
        100,
    ]
    assert_contiguous_positions(sharded_rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (3, "same"),
        (3, "same"),
        (4, prose(1, 200_000)),
    ]
    docs_df = samples.with_conflicting_columns(table(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    sharded_rows = shard_documents(docs_df).collect()
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert len({(row.text or "", row.shard) for row in sharded_rows}) == 3
    assert samples.preserves_conflicting_columns(sharded_rows)
    assert_contiguous_positions(sharded_rows)
    assert shard_documents(table(spark, [])).collect() == []


def test_query_on_stored_documents(spark, data_root):
    sharded_rows = queries.document_shards(spark, str(data_root / "sf0.01")).collect()
    stored_rows = samples.read_stored_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    )
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in stored_rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded_rows
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    assert len({(row.text_crc32, row.shard) for row in sharded_rows}) == len(
        {text for _, text in stored_rows}
    )
    sizes = sum_sizes_by_key(sharded_rows, "shard")
    assert len(sizes) == 16 and max(sizes) < 1.1 * sum(sizes) / 16
    assert_contiguous_positions(sharded_rows)
