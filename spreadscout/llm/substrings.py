"""Exact substring deduplication: remove passages seen earlier in the corpus, using suffix arrays.

A *window* is `length` consecutive bytes of a text. A suffix array over the whole corpus would not
fit on one machine, so windows are partitioned into small buckets, with identical windows always in
the same bucket, and a suffix array is built per bucket (see `lyndon`):

1. A window's *core* is its minimizer: the third of the window whose leading bytes hash lowest.
   Consecutive windows usually share a core and are shuffled together as one *piece* of text.
2. A piece whose core is unique in the corpus contains no duplicate window and is not shuffled.
3. The remaining pieces are bucketed by core, deduplicating identical pieces along the way.
   Identical windows are adjacent in the bucket's suffix array, and the first occurrence is kept.
4. An oversized bucket is not sorted. Its pieces are split into narrower pieces with longer cores
   and repartitioned, down to single windows if necessary.

Hashes are only used for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.llm import arrays, lyndon
from spreadscout.llm.corpus import Corpus, Frequencies, join_by_digest
from spreadscout.llm.expressions import digest, null_to_empty, unpack_struct
from spreadscout.llm.scratch import Store, keep, temporary_tables
from spreadscout.operators.skew import lookup_join

# Buckets with more pieces than this are repartitioned.
_BUCKET_PIECES = 16
# Target size in bytes of the batch of buckets that a task sorts at once.
_SORT_BYTES = 1 << 19
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_PIECE_SCHEMA = "struct<start: long, core: int, data: binary>"
_TEXT_PIECES_SCHEMA = (
    f"offset long, doubted {_SPANS_SCHEMA}, pieces array<{_PIECE_SCHEMA}>"
)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add `removed`, the maximal spans of repeated bytes in `text`, and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if it is in a window that also occurs earlier, either in a
    document with a smaller `doc_id` or at an earlier position in the same document. Windows may
    overlap, never cross documents, and are compared on the original input. A span boundary can
    split a multibyte character, so `kept` is binary; use `make_valid_utf8` to convert it to text.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by SHA-256. Rows with the same id and text count as one document and all get the same
    result. Texts are never truncated, and empty input returns no rows. Existing `removed` and
    `kept` columns are replaced and all others pass through.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    with temporary_tables(docs.sparkSession) as store:
        corpus = Corpus.of(docs, store)
        spans = corpus.catalog.join(
            _find_repeated_spans(corpus, length), "offset", "left"
        )
        spans_by_digest = keep(spans.select("digest", "copies", "first_id", "spans"))
    packed = docs.select(
        F.struct("*").alias("doc"), digest(null_to_empty("text")).alias("digest")
    )
    data = null_to_empty("doc.text").cast("binary")
    size = F.octet_length(data)
    is_later_copy = ~F.col("doc.doc_id").eqNullSafe(F.col("first_id")) & (
        size >= length
    )
    full_span = F.array(F.struct(F.lit(0), size)).cast(_SPANS_SCHEMA)
    removed = F.coalesce(
        F.when(is_later_copy, full_span), "spans", F.array().cast(_SPANS_SCHEMA)
    )
    annotated = join_by_digest(packed, spans_by_digest).withColumn("removed", removed)
    return unpack_struct(
        annotated,
        "doc",
        removed=F.col("removed"),
        kept=_remove_spans(data, F.col("removed")),
    )


def _find_repeated_spans(corpus: Corpus, length: int) -> DataFrame:
    """Return the `spans` to remove from the first copy of each text that may contain repeats."""
    candidates = corpus.store(
        corpus.map_with_frequencies(
            lambda texts: _split_into_pieces(texts, length)["hash"],
            partial(_find_candidate_pieces, length=length),
            _TEXT_PIECES_SCHEMA,
        )
    )
    pieces = candidates.select("offset", F.inline("pieces"))
    originals = (
        _find_first_occurrences(pieces, length, corpus.store)
        .groupBy("offset")
        .agg(F.collect_list(F.struct("start", "end")).alias("originals"))
    )
    window_ranges = candidates.select("offset", "doubted").join(
        originals, "offset", "left"
    )
    compute_spans = partial(_compute_removal_spans, length=length)
    offset = F.col("offset")
    relative_spans = F.transform(
        "spans", lambda span: F.struct(span.start - offset, span.end - offset)
    )
    removal_spans = window_ranges.mapInArrow(
        compute_spans, f"offset long, spans {_SPANS_SCHEMA}"
    )
    return removal_spans.withColumn("spans", relative_spans.cast(_SPANS_SCHEMA))


def _find_first_occurrences(pieces: DataFrame, length: int, store: Store) -> DataFrame:
    """Return the ranges of corpus positions (`start`, `end`) where a window first occurs.

    Each piece has its text's `offset`, its `start` in the corpus, its `data`, and the position of
    its `core` within `data`. In each pass, a piece contains at most `width` windows.
    """
    max_width = length - _core_length(length) + 1
    widths = sorted({max_width, round(max_width**0.5), 1}, reverse=True)
    results = []
    for width, next_width in zip(widths, [*widths[1:], None], strict=True):
        min_aggs = (F.min(name).alias(name) for name in ("offset", "start"))
        bucket = F.xxhash64(
            F.substr("data", F.col("core") + 1, F.lit(length - width + 1))
        )
        pieces = store(
            pieces.groupBy("data", "core").agg(*min_aggs).withColumn("bucket", bucket)
        )
        if next_width is None:
            results.append(_sort_buckets(pieces, length))
            break
        bucket_counts = pieces.groupBy("bucket").count()
        oversized = store(
            bucket_counts.filter(F.col("count") > _BUCKET_PIECES).select("bucket")
        )
        results.append(
            _sort_buckets(
                lookup_join(pieces, oversized, ["bucket"], "left_anti"), length
            )
        )
        if oversized.isEmpty():
            break
        pieces = _split_into_bands(
            lookup_join(pieces, oversized, ["bucket"], "left_semi"), length, next_width
        )
    return reduce(DataFrame.union, results)


def _split_into_bands(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces into bands of `width` windows by the distance from window start to core.

    Identical windows have the same distance, so they get the same band. The new core is the
    substring shared by all windows of a full band.
    """
    core = F.col("core")
    last_window = F.octet_length("data") - length
    bands = F.sequence(F.floor((core - last_window) / width), F.floor(core / width))
    new_core = (core - F.col("band") * width).cast("int")
    first = F.greatest(new_core - (width - 1), F.lit(0))
    last = F.least(new_core, last_window)
    return pieces.withColumn("band", F.explode(bands)).select(
        "offset",
        (F.col("start") + first).alias("start"),
        (new_core - first).alias("core"),
        F.substr("data", first + 1, last - first + length).alias("data"),
    )


def _sort_buckets(pieces: DataFrame, length: int) -> DataFrame:
    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            _, counts = arrays.find_runs(batch["bucket"].to_numpy())
            shares_bucket = np.repeat(counts > 1, counts)
            yield _singleton_bucket_windows(batch.filter(~shares_bucket), length)
            if shares_bucket.any():
                yield _first_occurrences_in_batch(batch.filter(shares_bucket), length)

    # Buckets in a batch are sorted in lockstep, so batching similar sizes minimizes wasted work.
    bucket_size = F.sum(F.octet_length("data")).over(Window.partitionBy("bucket"))
    return (
        pieces.withColumn("size", bucket_size)
        .sortWithinPartitions("size", "bucket")
        .select("bucket", "offset", "start", "data")
        .mapInArrow(sort_partition, "offset long, start long, end long")
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `_SORT_BYTES` without splitting a bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts, _ = arrays.find_runs(buffer["bucket"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(buffer["data"]).to_numpy(), starts)
        *full_chunks, last_chunk = arrays.slice_by_size(sizes, _SORT_BYTES)
        yield from (
            buffer[starts[chunk.start] : starts[chunk.stop]] for chunk in full_chunks
        )
        buffer = buffer[starts[last_chunk.start] :]
    if buffer is not None:
        yield buffer


def _singleton_bucket_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the full window range of each piece in a singleton bucket.

    The windows of a piece are all distinct, because each has the core at a different offset.
    """
    starts = pieces["start"].to_numpy()
    sizes = pc.binary_length(pieces["data"]).to_numpy()
    ends = starts + sizes - length + 1
    return pa.record_batch({"offset": pieces["offset"], "start": starts, "end": ends})


def _first_occurrences_in_batch(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Build a suffix array per bucket and keep the earliest of each run of identical windows."""
    data, sizes = arrays.flatten_text_bytes(pieces["data"])
    bucket_starts, _ = arrays.find_runs(pieces["bucket"].to_numpy())
    suffixes = lyndon.build_suffix_arrays(data, np.add.reduceat(sizes, bucket_starts))
    piece_idx = arrays.parent_indices(sizes)
    local_pos = arrays.concat_ranges(0, sizes)
    windows = suffixes[(local_pos + length <= sizes[piece_idx])[suffixes]]
    window_bytes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
        windows
    ]
    run_starts, counts = arrays.find_runs(window_bytes)
    positions = pieces["start"].to_numpy()[piece_idx[windows]] + local_pos[windows]
    is_original = positions == np.repeat(
        np.minimum.reduceat(positions, run_starts), counts
    )
    originals = np.sort(windows[is_original])
    starts, ends = arrays.merge_spans(originals, originals + 1)
    positions = pieces["start"].to_numpy()[piece_idx[starts]] + local_pos[starts]
    offsets = pieces["offset"].to_numpy()[piece_idx[starts]]
    return pa.record_batch(
        {"offset": offsets, "start": positions, "end": positions + ends - starts}
    )


def _core_length(length: int) -> int:
    """Return a third of the window length, rounded down to a multiple of 8 bytes (minimum 8)."""
    return 8 * max(length // 24, 1)


def _split_into_pieces(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Return each piece's `text` index, `start` in that text, `n_windows`, `core` and core `hash`."""
    data, sizes = arrays.flatten_text_bytes(texts)
    words = arrays.sliding_uint64(data)
    cores = _minimizer_offsets(words, length - _core_length(length) + 1)
    text_starts = arrays.lengths_to_offsets(sizes)[:-1]
    window_ends = text_starts + np.maximum(sizes - length + 1, 0)
    is_boundary = np.append(arrays.run_start_mask(cores), True)
    is_boundary[text_starts] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(text_starts, boundaries[:-1], side="right") - 1
    is_piece = boundaries[:-1] < window_ends[text_idx]
    text_idx = text_idx[is_piece]
    starts = boundaries[:-1][is_piece]
    core_words = (
        words[cores[starts] + offset] for offset in range(0, _core_length(length), 8)
    )
    return {
        "text": text_idx,
        "start": starts - text_starts[text_idx],
        "n_windows": np.diff(boundaries)[is_piece],
        "core": cores[starts] - starts,
        "hash": reduce(
            arrays.combine_hashes, core_words, np.zeros(len(starts), np.uint64)
        ),
    }


def _minimizer_offsets(words: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the index of the lowest-hash word among the `n_candidates` starting at each position."""
    # Store the position in the low 32 bits so that hash ties resolve to the leftmost word.
    minima = words * arrays.GOLDEN
    minima.view(np.uint32)[::2] = np.arange(len(words), dtype=np.uint32)
    buffer, width = minima.copy(), 1
    while step := min(width, n_candidates - width):
        np.minimum(minima[:-step], minima[step:], out=buffer[:-step])
        minima, buffer, width = buffer, minima, width + step
    return minima.view(np.uint32)[::2]


def _find_candidate_pieces(
    block: pa.RecordBatch, frequencies: Frequencies, length: int
) -> pa.Table:
    """Return each text's candidate window ranges (`doubted`), whose cores occur more than once.

    The corresponding `pieces` are included, deduplicated within the block.
    """
    seen, output_batches = set(), []
    for chunk in arrays.slice_texts(block["text"]):
        texts = block["text"][chunk]
        offsets = block["offset"][chunk].to_numpy()
        all_pieces = _split_into_pieces(texts, length)
        is_candidate = frequencies(all_pieces["hash"]) > 1
        text_idx, start, n_windows, core = (
            all_pieces[name][is_candidate]
            for name in ("text", "start", "n_windows", "core")
        )
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        new_pieces = {}
        byte_ranges = zip(
            *np.stack([text_idx, start, start + n_windows + length - 1]).tolist(),
            strict=True,
        )
        for piece_idx, (row, byte_start, byte_end) in enumerate(byte_ranges):
            if (data := text_bytes[row][byte_start:byte_end]) not in seen:
                seen.add(data)
                new_pieces[piece_idx] = data
        new_idx = np.fromiter(new_pieces, np.int64)
        start = offsets[text_idx] + start
        pieces = {
            "start": start[new_idx],
            "core": core[new_idx].astype(np.int32),
            "data": pa.array(new_pieces.values(), pa.binary()),
        }
        columns = {
            "offset": offsets,
            "doubted": _group_by_text(
                offsets, _merge_span_fields(start, start + n_windows)
            ),
            "pieces": _group_by_text(offsets, pieces),
        }
        output_batches.append(pa.record_batch(columns).take(np.unique(text_idx)))
    return pa.Table.from_batches(output_batches)


def _compute_removal_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's byte spans covered by windows in `doubted` but not in `originals`."""
    for batch in batches:
        batch = batch.sort_by("offset")
        offsets = batch["offset"].to_numpy()
        (candidate_starts, candidate_ends), (original_starts, original_ends) = (
            batch[name].flatten().flatten() for name in ("doubted", "originals")
        )
        # The originals are disjoint and within the candidate ranges, so starts and ends alternate.
        starts = np.sort(np.concatenate([candidate_starts, original_ends]))
        ends = np.sort(np.concatenate([original_starts, candidate_ends]))
        is_nonempty = starts < ends
        spans = _merge_span_fields(starts[is_nonempty], ends[is_nonempty] + length - 1)
        yield pa.record_batch(
            {"offset": offsets, "spans": _group_by_text(offsets, spans)}
        )


def _merge_span_fields(starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(("start", "end"), arrays.merge_spans(starts, ends), strict=True))


def _group_by_text(
    offsets: np.ndarray, fields: dict[str, np.ndarray | pa.Array]
) -> pa.ListArray:
    """Group structs into one list per text. They must be sorted by `start` in the corpus."""
    counts = np.diff(
        np.searchsorted(fields["start"], offsets), append=len(fields["start"])
    )
    return arrays.to_list_array(pa.record_batch(fields).to_struct_array(), counts)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, which must be sorted and disjoint."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
            bounds = [
                0,
                *(span[key] for span in text_spans for key in ("start", "end")),
                len(text),
            ]
            return b"".join(
                map(text.__getitem__, map(slice, bounds[::2], bounds[1::2]))
            )

        rows = zip(texts, span_lists, strict=True)
        deduplicated = (
            remove_from_text(text.as_py(), text_spans.as_py())
            for text, text_spans in rows
        )
        return pa.array(deduplicated, pa.binary())

    return remove_spans_udf(data, spans)
