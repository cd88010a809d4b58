import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadscout.llm import lyndon, queries
from spreadscout.llm.substrings import remove_repeats
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows


def brute_force_dedup(rows, length):
    """Return each row's ID, removed spans and kept bytes by tracking every window seen so far."""
    seen_windows, results = set(), {}
    documents = {(doc_id, (text or "").encode()) for doc_id, text in rows}

    def sort_key(document):
        return samples.nulls_last(document[0]), hashlib.sha256(document[1]).digest()

    for doc_id, data in sorted(documents, key=sort_key):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                removed_mask[start : start + length] = b"\1" * length
            seen_windows.add(data[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id, data] = [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], kept_bytes
    return [(doc_id, *results[doc_id, (text or "").encode()]) for doc_id, text in rows]


def extract_removals(rows):
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_match_naive_sort(strings):
    expected, offset = [], 0
    for string in strings:
        suffixes = sorted((string[start:], start) for start in range(len(string)))
        expected += [offset + start for _, start in suffixes]
        offset += len(string)
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.int64([*map(len, strings)])
    assert lyndon.build_suffix_arrays(data, lengths).tolist() == expected


def test_handles_edge_case_rows(spark):
    passage = prose(1, 40)
    other_passage = prose(2, 40)
    rows = [
        (5, f"later {passage} end"),
        (-3, f"first: {passage}"),
        (6, f"({other_passage[:99]})"),
        (7, f"[{other_passage[:100]}]"),
        (8, f"<{other_passage[:100]}>"),
        (9, "é" * 50_000),
        (10, prose(3, 30) + passage[:60]),
        (11, passage[60:120] + prose(4, 30)),
        *[(12, prose(5, 30))] * 2,
        (13, prose(5, 30)),
        *[(14, prose(6, 30) + suffix) for suffix in ("a", "b")],
        *[(doc_id, "short") for doc_id in (15, 16)],
        (17, None),
        (18, ""),
        (19, "\0" * 150),
        (None, prose(5, 30)),
        (None, prose(7, 30) + passage),
        (20, prose(8, 150_000) + passage),
    ]
    result = remove_repeats(
        samples.with_conflicting_columns(table(spark, rows))
    ).collect()
    assert_same_rows(extract_removals(result), brute_force_dedup(rows, 100))
    assert samples.preserves_conflicting_columns(result)


@pytest.mark.parametrize("length", [100, 12])
def test_deduplicates_common_lines_in_varied_contexts(spark, as_if_large, length):
    rng = random.Random(length)
    common_line = prose(9, 40)

    def random_text(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(length_limit)))

    prefix_lengths = [length // 2, length - 8, length - 2, length + 20]
    rows = [
        (
            n,
            random_text(40)
            + common_line[: rng.choice(prefix_lengths)]
            + random_text(200),
        )
        for n in range(400)
    ]
    result = remove_repeats(table(spark, rows), length).collect()
    assert_same_rows(extract_removals(result), brute_force_dedup(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_query_on_stored_documents(spark, data_root):
    rows = samples.read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 100):
        n_removed = sum(end - start for start, end in spans)
        checksum = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), checksum)
        )
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.01")), expected
    )
