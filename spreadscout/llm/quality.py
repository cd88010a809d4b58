"""Quality filters that reject documents that are too short or too repetitive.

Repetition is measured with a suffix array over each document's words. Suffixes with a common prefix
are adjacent in the array, so the longest common prefix (LCP) of a suffix with either neighbor is
the longest repeated sequence starting at that position. This finds repeats of every length at once,
whereas counting n-grams needs one pass per length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.llm import arrays

_SYMBOLS = b"#*$%&|<>"
_ASSESSMENT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "n_repeats": "long",
    "covered_chars": "long",
    "longest_repeat": "long",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeats of `long_repeat` words or more. In addition, repeats of `short_repeat` words or more may
    cover at most `max_covered_percent` of the characters in words, and no repeat may exceed
    `max_repeat` words.
    """

    min_words: int = 20
    long_repeat: int = 8
    max_repeat_percent: int = 30
    short_repeat: int = 5
    max_covered_percent: int = 35
    max_repeat: int = 200

    def __post_init__(self) -> None:
        if min(self.long_repeat, self.short_repeat) < 1:
            raise ValueError("A repeat has at least one word")


def assess_quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct column with a text's quality metrics and whether it passes `rules`.

    Words are split on ASCII whitespace and compared exactly.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in long repeats, including first occurrences and overlaps.
    - `n_repeats`: the number of maximal repeat occurrences of at least `short_repeat` words.
    - `covered_chars`: the number of code points in the words of those repeats.
    - `longest_repeat`: the length in words of the longest repeated sequence.
    - `base_failed` and `kept`: whether the text fails a base rule, and whether it passes all rules.

    A null or empty text has no words, so it fails. Texts are never truncated.
    """

    @F.arrow_udf(", ".join(map(" ".join, _ASSESSMENT_FIELDS.items())))
    def assess_batch(texts: pa.Array) -> pa.Array:
        metric_batches = (
            _compute_metrics(texts[row_slice], rules)
            for row_slice in arrays.slice_texts(texts)
        )
        return pa.concat_arrays(
            [_apply_rules(metrics, rules) for metrics in metric_batches]
        )

    return assess_batch(text)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents whose `text` passes `rules`, with all columns unchanged.

    Rows are evaluated independently, so nulls and duplicate ids or rows are allowed. Empty input
    gives empty output.
    """
    return docs.filter(assess_quality("text", rules)["kept"])


def repeat_lengths(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that repeats within its text.

    `word_ids` holds the concatenated words of several texts, and `text_indices` the text of each.
    """
    suffixes, ranks = _build_suffix_array(word_ids, text_indices)
    lcp = _common_prefix_lengths(suffixes[:-1], suffixes[1:], ranks)
    lengths = np.zeros(len(word_ids) + 1, dtype=np.int64)
    lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return lengths[:-1]


def _build_suffix_array(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with suffix ranks by 1, 2, 4, ... words.

    Each text uses a disjoint alphabet, so no common prefix crosses a text boundary. A sentinel
    follows the last text. Each round sorts only the suffixes that are still tied.
    """
    size = len(word_ids) + 1
    suffixes = np.arange(size)
    rank = np.zeros(size, dtype=np.int32)
    ranks = []
    tied = np.arange(size)
    keys = np.append(text_indices * size + word_ids, -1)
    while True:
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied][order]
        starts, lengths = arrays.find_runs(keys[order])
        suffixes[tied], rank[sorted_suffixes] = sorted_suffixes, np.repeat(
            tied[starts], lengths
        )
        tied = tied[np.repeat(lengths > 1, lengths)]
        if not len(tied):
            return suffixes, ranks
        positions = suffixes[tied]
        keys = (
            rank[positions].astype(np.int64) * size
            + rank[positions + (1 << len(ranks))]
        )
        ranks.append(rank.copy())


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Return the LCP length in words of each pair of suffixes, using binary lifting over `ranks`."""
    lcp = np.zeros(len(left), dtype=np.int64)
    if ranks:
        pairs = np.flatnonzero(ranks[0][left] == ranks[0][right])
        left = left[pairs]
        right = right[pairs]
        length = lcp[pairs]
        for level, rank in reversed(list(enumerate(ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        lcp[pairs] = length
    return lcp


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    words, text_indices = arrays.split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    char_counts = pc.utf8_length(words).to_numpy()
    lengths = repeat_lengths(word_ids, text_indices)
    # A repeat is maximal unless it is a suffix of one that starts a word earlier.
    is_maximal = lengths >= np.append(0, lengths[:-1])

    def find_repeats(min_length: int) -> np.ndarray:
        return np.flatnonzero(is_maximal & (lengths >= min_length))

    def find_covered_words(starts: np.ndarray) -> np.ndarray:
        span_starts, span_ends = arrays.merge_spans(starts, starts + lengths[starts])
        return arrays.concat_ranges(span_starts, span_ends - span_starts)

    def sum_per_text(
        indices: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        weights = None if weights is None else weights[indices]
        return np.bincount(text_indices[indices], weights, minlength=len(texts)).astype(
            np.int64
        )

    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return {
        "n_words": sum_per_text(slice(None)),
        "word_chars": sum_per_text(slice(None), char_counts),
        "n_symbols": np.array([_count_symbols(text) for text in encoded]),
        "n_dup_lines": np.array([_count_repeated_lines(text) for text in encoded]),
        "n_repeat_words": sum_per_text(
            find_covered_words(find_repeats(rules.long_repeat))
        ),
        "n_repeats": sum_per_text(find_repeats(rules.short_repeat)),
        "covered_chars": sum_per_text(
            find_covered_words(find_repeats(rules.short_repeat)), char_counts
        ),
        "longest_repeat": longest_repeat,
    }


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _apply_rules(metrics: dict[str, np.ndarray], rules: QualityRules) -> pa.StructArray:
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    passed = (
        ~base_failed
        & (
            100 * metrics["covered_chars"]
            <= rules.max_covered_percent * metrics["word_chars"]
        )
        & (metrics["longest_repeat"] <= rules.max_repeat)
    )
    assessments = pa.record_batch(
        metrics | {"base_failed": base_failed, "kept": passed}
    )
    return assessments.select(list(_ASSESSMENT_FIELDS)).to_struct_array()
