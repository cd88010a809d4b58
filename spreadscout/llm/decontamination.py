"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and a word is a
run of digits, ASCII letters and non-ASCII characters. The automaton holds every word n-gram of
every item. It scans each document once, and matches are mapped back to offsets in the original
text. The documents are never shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.llm import arrays
from spreadscout.llm.automaton import Automaton
from spreadscout.llm.expressions import unpack_struct
from spreadscout.operators.running import running_sum, with_running
from spreadscout.session import materialize

_AUTOMATON_BYTES = 8 << 20
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Translation table for UTF-8 bytes: lower-cases A to Z and maps non-word bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_OVERLAP_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Add or replace `overlap`, a struct of the matches between each `text` and the `benchmark`.

    Each of an item's `fields`, such as its question and answer, is split into n-grams of `window`
    words. A shorter field yields a single n-gram. `overlap` contains the document's `n_words`;
    `n_hit`, the number of words covered by a matching n-gram; the distinct matching `item_ids`,
    as sorted strings; and the merged `spans` of matched words, as word and code point offsets.

    Null and empty texts have no words, in both inputs. An item with a null `item_id` still matches
    but is not listed. Each row is scanned in full and independently, so ids and rows may be null
    or duplicated. Other columns pass through. Empty `docs` returns no rows, and an empty
    `benchmark` produces no matches.

    The automaton is broadcast. With 10-grams it takes about 170 bytes per benchmark word, or 30
    per byte of prose. A benchmark larger than `automaton_bytes` is therefore split into parts of
    that size and scanned in one pass per part, with the same result.
    """
    scanned = _scan_overlaps(docs, benchmark, fields, window, automaton_bytes)
    return unpack_struct(scanned, "doc", overlap=F.col("overlap"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return the documents in which `find_overlaps` finds no match, with columns unchanged."""
    scanned = _scan_overlaps(docs, benchmark, fields, window, automaton_bytes)
    return scanned.filter(F.col("overlap.n_hit") == 0).select("doc.*")


def _scan_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    part_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    items = _partition_benchmark(benchmark, fields, part_bytes)
    parts = sorted(part for (part,) in items.select("part").distinct().collect()) or [0]
    scanned = docs.select(
        F.struct("*").alias("doc"), F.lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    for part in parts:
        if part:
            # Materialize between passes so that no task needs two automata in memory at once.
            scanned = materialize(scanned)
        scan_udf = _build_scanner(items.filter(F.col("part") == part), window)
        scanned = scanned.withColumn("overlap", scan_udf("doc.text", "overlap"))
    return scanned


def _partition_benchmark(
    benchmark: DataFrame, fields: Sequence[str], part_bytes: int
) -> DataFrame:
    """Assign each item text to a `part`. A part exceeds `part_bytes` by less than one item."""
    texts = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array_compact(F.array(*fields))).alias("text"),
    ).distinct()
    bytes_before = running_sum(
        F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    ).before()
    with_offsets = with_running(
        texts, [], ["text", "item_id"], bytes_before=bytes_before
    )
    return materialize(
        with_offsets.withColumn("part", F.floor(F.col("bytes_before") / part_bytes))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened, normalised words of `texts` and the text index of each word."""
    data, sizes = arrays.flatten_text_bytes(texts.fill_null(""))
    buffers = map(
        pa.py_buffer,
        (
            arrays.lengths_to_offsets(sizes),
            data.tobytes().translate(_NORMALISATION_TABLE),
        ),
    )
    return arrays.split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def _build_automaton(texts: pa.Array, window: int) -> Automaton:
    """Build an automaton over all n-grams, each labelled with the index of its text."""
    words, text_indices = _tokenize(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    starts = arrays.concat_ranges(arrays.lengths_to_offsets(n_words)[:-1], n_windows)
    labels = arrays.parent_indices(n_windows)
    return Automaton.of(words, starts, np.minimum(n_words, window)[labels], labels)


def _build_scanner(items: DataFrame, window: int) -> Callable[..., Column]:
    """Build a UDF that merges a text's matches against `items` into its previous overlap."""
    rows = items.select("item_id", "text").collect()
    driver_automaton = _build_automaton(
        pa.array([row.text for row in rows], pa.string()), window
    )
    # Broadcast only the arrays, since executors may be unable to import the Automaton class.
    broadcast = items.sparkSession.sparkContext.broadcast(
        (vars(driver_automaton), [row.item_id for row in rows])
    )

    @F.arrow_udf(_OVERLAP_SCHEMA)
    def scan_udf(texts: pa.Array, prev_overlaps: pa.Array) -> pa.Array:
        automaton_fields, item_ids = broadcast.value
        automaton = Automaton(**automaton_fields)
        overlaps = []
        for chunk in arrays.slice_texts(texts):
            overlaps += _overlaps(
                automaton, item_ids, texts[chunk], prev_overlaps[chunk]
            )
        return pa.array(overlaps, prev_overlaps.type)

    return scan_udf


def _overlaps(
    automaton: Automaton,
    item_ids: Sequence[str | None],
    texts: pa.Array,
    prev_overlaps: pa.Array,
) -> Iterator[dict]:
    """Yield each text's overlap, merged with the results of previous passes."""
    words, text_indices = _tokenize(texts)
    matches = automaton.find(words, text_indices)
    word_bounds = arrays.lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    ).tolist()
    match_bounds = np.searchsorted(matches.ends, word_bounds, "right").tolist()
    for row, overlap in enumerate(prev_overlaps.to_pylist()):
        start, end = word_bounds[row : row + 2]
        overlap = overlap or {
            "n_words": end - start,
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
        }
        match_slice = slice(*match_bounds[row : row + 2])
        if match_slice.start < match_slice.stop:
            hits = (
                np.column_stack(
                    [matches.firsts[match_slice], matches.ends[match_slice]]
                )
                - start
            ).tolist()
            hits += [
                [span["first_word"], span["end_word"]] for span in overlap["spans"]
            ]
            spans = _locate_spans(
                texts[row].as_buffer().to_pybytes().decode(errors="replace"), hits
            )
            matched_ids = {
                item_ids[label]
                for label in automaton.labels_of(matches.states[match_slice])
            }
            overlap |= {
                "n_hit": sum(span["end_word"] - span["first_word"] for span in spans),
                "item_ids": sorted(matched_ids.union(overlap["item_ids"]) - {None}),
                "spans": spans,
            }
        yield overlap


def _locate_spans(text: str, hits: list[list[int]]) -> list[dict[str, int]]:
    """Merge the word ranges in `hits` and add their code point offsets in the original text."""
    starts, ends = arrays.merge_spans(*np.array(sorted(hits)).T)
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_offsets[start][0],
            "end": word_offsets[end - 1][1],
        }
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
