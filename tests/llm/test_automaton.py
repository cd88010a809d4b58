import random

import numpy as np
import pyarrow as pa
import pytest

from spreadscout.llm import arrays
from spreadscout.llm.automaton import Automaton
from tests.llm.samples import prose


def build_automaton(patterns):
    words, pattern_ids = arrays.split_words(pa.array(patterns, pa.string()))
    lengths = np.bincount(pattern_ids, minlength=len(patterns))
    return Automaton.of(
        words,
        arrays.lengths_to_offsets(lengths)[:-1],
        lengths,
        np.arange(len(patterns)),
    )


def find_matches(patterns, texts):
    automaton = build_automaton(patterns)
    match_arrays = automaton.find(*arrays.split_words(pa.array(texts, pa.string())))
    matches = zip(*match_arrays, strict=True)
    return [
        (start, end, automaton.labels_of(np.array([state])))
        for start, end, state in matches
    ]


def brute_force_matches(patterns, texts):
    patterns, offset = [pattern.split() for pattern in patterns], 0
    for words in map(str.split, texts):
        for end in range(1, len(words) + 1):
            matched_ids = {
                i
                for i, pattern in enumerate(patterns)
                if words[:end][-len(pattern) :] == pattern
            }
            if matched_ids:
                yield offset + end - max(
                    len(patterns[i]) for i in matched_ids
                ), offset + end, matched_ids
        offset += len(words)


@pytest.mark.parametrize("seed", range(40))
def test_nested_and_repeated_patterns_match_brute_force(seed):
    rng = random.Random(seed)
    patterns = [
        prose(rng.random(), rng.randint(1, 9), 2 + seed % 3) for _ in range(seed)
    ]
    texts = [
        prose(rng.random(), rng.choice([0, 1, 5, 300]), 3) for _ in range(seed % 9)
    ]
    assert find_matches(patterns, texts) == list(brute_force_matches(patterns, texts))


def test_finds_pattern_longer_than_scan_lane_at_any_offset():
    pattern = prose(1, 130)
    texts = [f"{prose(2, prefix_length)} {pattern}" for prefix_length in range(60)]
    assert find_matches([pattern], texts) == list(brute_force_matches([pattern], texts))


def test_matches_do_not_cross_text_boundaries():
    assert find_matches(["a b"], ["a", "b a", "", "b", "a b"]) == [(4, 6, {0})]


def test_ten_word_windows_use_at_most_170_bytes_per_word():
    words = pa.array(prose(1, 20_000, vocabulary=2000).split())
    starts = np.arange(len(words) - 9)
    automaton = Automaton.of(words, starts, np.full(len(starts), 10), starts)
    assert sum(array.nbytes for array in vars(automaton).values()) <= 170 * len(words)
