import re

import pytest

from spreadscout.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm import samples
from tests.llm.samples import prose, table
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 18, 150])
def test_single_and_multi_pass_match_brute_force(spark, automaton_bytes):
    items = [(n, prose(n, 3 + n % 7, vocabulary=5)) for n in range(14)]
    items += [(2, "W0, w0"), (None, "é"), (20, None), (21, "?!"), items[3]]
    rows = [(n % 50, prose(100 + n, n % 40, vocabulary=5)) for n in range(120)]
    rows += [(None, "É é-é xé"), (1, None), (2, "w00 w0 w01"), (3, "W0_w0")]
    rows.append((4, prose(1, 20_000, vocabulary=5)))
    docs = table(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    result = find_overlaps(docs, benchmark, window=4, automaton_bytes=automaton_bytes)
    assert_same_rows(
        result.select("doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"),
        [(doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows],
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    # Synthetic benchmark items.
    items = [("q7", "Where is the Café?", "On Main Street"), ("q8", "Unasked", None)]
    benchmark = table(spark, items, "item_id string, question string, answer string")
    text = "😀 Quiz: WHERE is... the\ncafé? Well, on main-street!"
    (row,) = find_overlaps(
        table(spark, [(1, text)]), benchmark, ("question", "answer")
    ).collect()
    matched_texts = [text[span.start : span.end] for span in row.overlap.spans]
    assert matched_texts == ["WHERE is... the\ncafé", "on main-street"]
    assert row.overlap.item_ids == ["q7"]


def test_drops_only_contaminated_rows(spark):
    item_words = prose(1, 30).split()
    rows = [
        (1, " ".join(item_words[5:15])),
        (1, " ".join(item_words[5:14])),
        (2, None),
        (2, None),
    ]
    docs = samples.with_conflicting_columns(table(spark, rows))
    clean_rows = drop_contaminated(
        docs, table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    ).collect()
    assert_same_rows([row[:2] for row in clean_rows], rows[1:])
    assert samples.preserves_conflicting_columns(clean_rows)


def test_multi_megabyte_benchmark_uses_single_pass(spark, capsys):
    items = [(n, prose(n, 100)) for n in range(3000)]
    rows = [(n, f"Seen: {' '.join(text.split()[40:52])}.") for n, text in items[::500]]
    result = find_overlaps(table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    result.explain()
    assert "ExistingRDD[doc#" not in capsys.readouterr().out
    overlaps = result.select("doc_id", "overlap.n_hit", "overlap.item_ids")
    assert_same_rows(overlaps, [(n, 12, [str(n)]) for n, _ in rows])


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_overlaps(
            table(spark, []), table(spark, [(1, "text")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
