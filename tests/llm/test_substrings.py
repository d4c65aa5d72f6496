"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from barlab.llm.substrings import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.corpus import (
    documents,
    normalize_row_order,
    generate_words,
    text_of,
    add_conflicting_columns,
    words,
)


def deduplicate_substrings_brute_force(rows, window_size):
    """Return (doc_id, word count, removed word count, remaining words) for each row."""

    def iter_windows(doc_words):
        return enumerate(zip(*(doc_words[offset:] for offset in range(window_size))))

    min_doc_id_by_window, results = {}, []
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, window in iter_windows(words(text)):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        doc_words, removed_positions = words(text), set()
        for start, window in iter_windows(doc_words):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        results.append(
            (doc_id, len(doc_words), len(removed_positions), remaining_words)
        )
    return normalize_row_order(results)


def outcome(deduped_df):
    return normalize_row_order(
        (r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in deduped_df.collect()
    )


@pytest.mark.parametrize(
    ("search", "vocabulary"),
    [
        (RepeatSearchConfig(), 2),
        (RepeatSearchConfig(hot_occurrences=3), 2),
        (RepeatSearchConfig(min_words=4, anchor_words=4, hot_occurrences=4), 7),
        (RepeatSearchConfig(min_words=6, anchor_words=1), 4),
    ],
)
def test_random_texts_with_many_repeats_match_brute_force(spark, search, vocabulary):
    rng = random.Random(3)
    doc_ids = rng.sample(range(-500, 500), 150)
    rows = [
        (doc_id, text_of(generate_words(doc_id, rng.randint(0, 80), vocabulary)))
        for doc_id in doc_ids
    ]
    expected = deduplicate_substrings_brute_force(rows, search.min_words)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert outcome(remove_repeats(documents(spark, rows), search)) == expected


def test_seed_spanning_arrow_batches_keeps_first_occurrence(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    passage = generate_words("passage", 30)
    rows = [
        (n, text_of(generate_words(n, 10), passage[n % 9 :], generate_words(-n - 1, 5)))
        for n in range(60)
    ]
    assert outcome(
        remove_repeats(documents(spark, rows))
    ) == deduplicate_substrings_brute_force(rows, 13)


def test_periodic_sequences_match_brute_force(spark):
    rng = random.Random(5)

    def make_periodic_words():
        period = rng.choice([1, 2, 5, 13, 14])
        return (generate_words(period, period) * 90)[
            rng.randrange(period) : rng.randint(10, 90)
        ]

    rows = [
        (
            n // 2,
            text_of(
                make_periodic_words(),
                generate_words(n + 20, n % 3),
                make_periodic_words(),
            ),
        )
        for n in range(80)
    ]
    rng.shuffle(rows)
    deduped_df = remove_repeats(
        documents(spark, rows), RepeatSearchConfig(hot_occurrences=2)
    )
    assert outcome(deduped_df) == deduplicate_substrings_brute_force(rows, 13)


def test_repeats_are_maximal_and_meet_minimum_length(spark):
    long_span = generate_words(1, 60)
    min_span = generate_words(2, 13)
    short_span = generate_words(3, 12)
    rows = [
        (1, text_of(long_span, short_span)),
        (2, text_of(min_span)),
        (3, text_of(["x"], long_span, min_span, ["y"], short_span, ["z"], min_span)),
    ]
    repeats = (
        find_repeats(documents(spark, rows)).select("doc_id", "start", "end").collect()
    )
    assert normalize_row_order(repeats) == [(3, 1, 74), (3, 88, 101)]


def test_removing_repeats_preserves_surrounding_bytes(spark):
    passage = generate_words(1, 13)
    rows = [
        (1, text_of(passage)),
        (2, " Über\t\n" + "\r\n".join(passage) + "  no\xa0break\n"),
    ]
    deduped_df = remove_repeats(documents(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: rows[0][1],
        2: " Über\t\nno\xa0break\n",
    }


def test_handles_edge_case_rows(spark):
    passage = text_of(generate_words(1, 20))
    long_doc_words = generate_words(2, 150_000)
    rows = [(None, passage), (None, None), (1, None), (2, ""), (3, " \n ")]
    rows += [
        (4, f"{passage} {passage}"),
        (4, passage),
        (5, passage),
        (5, passage),
        (5, "short"),
    ]
    rows += [
        (6, text_of(long_doc_words)),
        (7, text_of(long_doc_words[70_000:], ["end"])),
        (8, "ha " * 5000),
    ]
    rows += [(2**63 - 1, "ha " * 5000), (-(2**63), text_of(long_doc_words[:13]))]
    conflicting_columns = "repeats seeds start end text_key n_words n_removed"
    deduped_df = remove_repeats(
        add_conflicting_columns(documents(spark, rows), conflicting_columns)
    )
    assert outcome(deduped_df) == deduplicate_substrings_brute_force(rows, 13)
    assert normalize_row_order(
        deduped_df.select("repeats", "text_key").distinct().collect()
    ) == [("mine",) * 2]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
