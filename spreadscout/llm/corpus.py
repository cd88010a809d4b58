"""Deduplicated corpus texts and corpus-wide fingerprint frequency counts.

Most fingerprints in a corpus, such as its shingles, occur once and are useless for duplicate
detection. This module identifies the repeated ones without shuffling one row per fingerprint.
Texts are processed in blocks. Each block sends its distinct fingerprints, four bytes each, to hash
buckets for aggregation, and receives global counts for those that occur more than once. This
pre-aggregation limits skew: even a fingerprint present in every text is sent only once per block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spreadscout.llm import arrays
from spreadscout.llm.expressions import digest, null_to_empty
from spreadscout.llm.scratch import Store
from spreadscout.operators.skew import salted_join
from spreadscout.session import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20
# Offset range reserved per partition. Allows half a million partitions of 16 TB each.
_PARTITION_SPAN = 1 << 44

# Maps texts to their 64-bit fingerprints, with one entry per occurrence to be counted.
Fingerprints = Callable[[pa.Array], np.ndarray]
# Maps fingerprints to their corpus-wide frequencies.
Frequencies = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """The deduplicated texts of a set of documents. Null text is treated as empty.

    `catalog` holds each text's `digest`, its number of `copies`, their minimum `doc_id` as
    `first_id`, and its `offset`. The offset is the text's start position when all texts are
    concatenated at least one byte apart, ordered by `first_id` (nulls last) and then by digest.
    It also serves as the text's unique id. `texts` has the columns `block`, `offset` and `text`.
    """

    catalog: DataFrame
    texts: DataFrame
    n_blocks: int
    store: Store

    @classmethod
    def of(cls, docs: DataFrame, store: Store) -> Self:
        """Build a corpus from `docs`. Duplicates are combined map-side before any shuffle."""
        text = null_to_empty("text")
        docs = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
        digest_stats = docs.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text") + 1).cast("long").alias("size"),
        )
        order_by = [F.asc_nulls_last("first_id"), "digest"]
        catalog = store(_add_offsets(digest_stats, order_by, "size"))
        # Use a multiple of the partition count so the shuffle by digest never splits a block.
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        total_bytes = catalog.agg(F.sum("size")).first()[0] or 1
        n_blocks = n_partitions * math.ceil(total_bytes / (n_partitions * _BLOCK_BYTES))
        texts = store(
            docs.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(catalog.select("digest", "offset"), "digest")
            .select(F.pmod(F.hash("digest"), n_blocks).alias("block"), "offset", "text")
            .sortWithinPartitions("block")
        )
        return cls(catalog, texts, n_blocks, store)

    def map_with_frequencies(
        self,
        fingerprint_fn: Fingerprints,
        map_fn: Callable[[pa.RecordBatch, Frequencies], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across the corpus, then apply `map_fn` to each block.

        `map_fn` receives the block's `offset` and `text` columns, sorted by offset, and a frequency
        lookup. Frequencies are consistent across blocks and never undercounted. About one in 3,000
        is overcounted due to collisions, as a fingerprint is keyed by its bucket plus 32 more bits.
        """
        n_buckets = self.n_blocks

        def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, length in zip(
                    *arrays.find_runs(batch["block"].to_numpy()), strict=True
                ):
                    yield _count_block_fingerprints(
                        batch.slice(start, length), fingerprint_fn, n_buckets
                    )

        def map_block(texts: pa.Table, global_counts: pa.Table) -> pa.Table:
            (block,) = texts.sort_by("offset").combine_chunks().to_batches()
            return map_fn(block, _build_frequency_lookup(global_counts, n_buckets))

        def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
            # One task per id. Hash partitioning would sometimes assign several ids to one task.
            return df.repartitionById(n_buckets, id_col).groupBy(id_col)

        partial_counts = self.texts.select("block", "text").mapInArrow(
            count_blocks, _COUNTS_SCHEMA
        )
        global_counts = self.store(
            group_by_id(partial_counts, "bucket").applyInArrow(
                _merge_bucket_counts, _COUNTS_SCHEMA
            )
        )
        cogrouped = group_by_id(self.texts, "block").cogroup(
            group_by_id(global_counts, "block")
        )
        return cogrouped.applyInArrow(map_block, schema)


def _add_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str
) -> DataFrame:
    """Add each row's start `offset`, accumulating `size_col` over rows sorted by `order_by`.

    Each partition starts at its own fixed base offset, so no cross-partition totals are needed.
    The gaps depend on range-partition sampling, so the result must be materialized before reuse.
    """

    def assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = end = TaskContext.get().partitionId() * _PARTITION_SPAN
        for batch in batches:
            bounds = end + arrays.lengths_to_offsets(batch[size_col].to_numpy())
            if (end := bounds[-1]) - start > _PARTITION_SPAN:
                raise OverflowError(
                    "Too much text in one partition; use more shuffle partitions"
                )
            yield batch.append_column("offset", pa.array(bounds[:-1]))

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.mapInArrow(
        assign_offsets, f"{df.schema.toNullable().toDDL()}, offset long"
    )


def join_by_digest(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join `results` to `docs` on `digest`, using the `copies` counts to salt skewed keys."""
    key_counts = results.select("digest", F.col("copies").alias("count"))
    return salted_join(docs, results.drop("copies"), ["digest"], sizes=key_counts).drop(
        "digest"
    )


# One row per (block, bucket): fingerprint residues and their counts, both packed as uint32.
_COUNTS_SCHEMA = "block int, bucket int, residues binary, counts binary"


def _fingerprint_keys(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return keys with the bucket in the high 32 bits and the residue in the low 32 bits."""
    shift = np.uint64(32)
    buckets = ((fingerprints >> shift) * np.uint64(n_buckets)) >> shift
    return ((buckets << shift) | fingerprints.astype(np.uint32)).view(np.int64)


def _count_block_fingerprints(
    block: pa.RecordBatch, fingerprint_fn: Fingerprints, n_buckets: int
) -> pa.RecordBatch:
    texts = block["text"]
    fingerprints = np.concatenate(
        [fingerprint_fn(texts[chunk]) for chunk in arrays.slice_texts(texts)]
    )
    keys, counts = np.unique(
        _fingerprint_keys(fingerprints, n_buckets), return_counts=True
    )
    starts, lengths = arrays.find_runs(keys >> 32)
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "bucket": (keys[starts] >> 32).astype(np.int32),
            "residues": _pack_binary(keys, lengths),
            "counts": _pack_binary(counts, lengths),
        }
    )


def _merge_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide totals and drop fingerprints that occur once."""
    residues, row_indices = _unpack_binary(tallies["residues"])
    _, inverse = np.unique(residues, return_inverse=True)
    totals = np.bincount(inverse, _unpack_binary(tallies["counts"])[0])[inverse]
    is_repeated = totals > 1
    lengths = np.bincount(row_indices[is_repeated], minlength=len(tallies))
    global_counts = {
        "block": tallies["block"],
        "bucket": tallies["bucket"],
        "residues": _pack_binary(residues[is_repeated], lengths),
        "counts": _pack_binary(
            np.minimum(totals[is_repeated], np.iinfo(np.uint32).max), lengths
        ),
    }
    return pa.table(global_counts).filter(lengths > 0)


def _build_frequency_lookup(global_counts: pa.Table, n_buckets: int) -> Frequencies:
    global_counts = global_counts.sort_by("bucket")
    residues, row_indices = _unpack_binary(global_counts["residues"])
    keys = (
        global_counts["bucket"].to_numpy().astype(np.int64)[row_indices] << 32
    ) | residues
    order = np.argsort(keys, kind="stable")
    # Append a sentinel key so that searchsorted always returns a valid index.
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    counts = np.append(
        _unpack_binary(global_counts["counts"])[0][order].astype(np.int64), 1
    )

    def lookup_frequencies(fingerprints: np.ndarray) -> np.ndarray:
        query_keys, inverse = np.unique(
            _fingerprint_keys(fingerprints, n_buckets), return_inverse=True
        )
        indices = np.searchsorted(keys, query_keys)
        return np.where(keys[indices] == query_keys, counts[indices], 1)[inverse]

    return lookup_frequencies


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (4 * arrays.lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack_binary(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened uint32 values and the row index of each value."""
    values = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
    return values, arrays.parent_indices(pc.binary_length(packed).to_numpy() // 4)
