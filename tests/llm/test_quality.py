from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadscout.llm import arrays, quality
from tests.llm import samples
from tests.llm.samples import prose, table


def collect_quality_verdicts(spark, *texts):
    docs_df = table(spark, list(enumerate(texts)))
    assessed_rows = docs_df.select("doc_id", quality.assess_quality("text")).collect()
    return [verdict for _, verdict in sorted(assessed_rows)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=40), max_size=5))
def test_repeat_lengths_match_brute_force(texts):
    def max_repeat_length(text, start):
        other_suffixes = (text[i:] for i in range(len(text) + 1) if i != start)
        return max(
            len(commonprefix([text[start:], suffix])) for suffix in other_suffixes
        )

    _, word_ids = np.unique(list("".join(texts)), return_inverse=True)
    actual = quality.repeat_lengths(
        word_ids, arrays.parent_indices(np.int64([*map(len, texts)]))
    )
    assert actual.tolist() == [
        max_repeat_length(text, start) for text in texts for start in range(len(text))
    ]


def test_computes_quality_metrics(spark):
    repeated_line = "a b c d é f g h"
    (verdict,) = collect_quality_verdicts(
        spark, f"{repeated_line}\n \n#1 <b>\xa0|\n \n{repeated_line}\nb c d é f"
    )
    assert verdict.asDict() == {
        "n_words": 23,
        "word_chars": 28,
        "n_symbols": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 16,
        "base_failed": True,
        "kept": False,
        "n_repeats": 3,
        "covered_chars": 21,
        "longest_repeat": 8,
    }


def test_each_rule_rejects_independently(spark):
    def make_text_with_repeat(n_repeated, n_other):
        return f"{prose(1, n_repeated)} {prose(2, n_other)} {prose(1, n_repeated)}"

    short_repeats_text = " ".join(
        f"{prose(3, 6)} {prose(10 + i, 6)}" for i in range(10)
    )
    texts = [
        prose(1, 20),
        prose(1, 19),
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
    ]
    verdicts = collect_quality_verdicts(
        spark,
        *texts,
        short_repeats_text,
        make_text_with_repeat(200, 5000),
        make_text_with_repeat(201, 5000),
    )
    assert [verdict.base_failed for verdict in verdicts] == [
        False,
        True,
        False,
        True,
    ] + [False] * 3
    assert [verdict.kept for verdict in verdicts] == [
        True,
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_handles_blank_and_very_long_texts(spark):
    *blank, repetitive, long = collect_quality_verdicts(
        spark, None, "", " \n\n ", "ha " * 300_000, prose(4, 300_000)
    )
    assert all(
        tuple(verdict) == (0, 0, 0, 0, 0, True, False, 0, 0, 0) for verdict in blank
    )
    assert (repetitive.n_repeat_words, repetitive.longest_repeat) == (300_000, 299_999)
    assert (long.n_words, long.kept) == (300_000, True)


def test_filters_rows_independently(spark):
    rows = [
        (1, prose(1, 50)),
        (1, prose(1, 50)),
        (1, "short"),
        (None, prose(1, 50)),
        (2, None),
    ]
    filtered_rows = quality.drop_low_quality(
        samples.with_conflicting_columns(table(spark, rows))
    ).collect()
    assert sorted((row.doc_id for row in filtered_rows), key=samples.nulls_last) == [
        1,
        1,
        None,
    ]
    assert samples.preserves_conflicting_columns(filtered_rows)
    assert quality.drop_low_quality(table(spark, [])).collect() == []
