"""Test the largest differencing method (Karmarkar-Karp) and lossless sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlab.llm.bpe import TOKEN_ID_DTYPE, tokenizer_path
from barlab.llm.packing import (
    PackingConfig,
    assemble_sequences,
    largest_differencing,
    pack_documents,
    plan_windows,
)
from tests.llm.corpus import (
    documents,
    normalize_row_order,
    generate_words,
    text_of,
    add_conflicting_columns,
)

SEPARATOR_ID = 2


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path("word_bpe_49k.json")


def assert_packed(pieces, rows, tokenizer_file, capacity):
    """Assert that sequences are contiguous, fit the capacity and hold each token exactly once."""
    reference = Tokenizer.from_file(tokenizer_file)
    sequence_lengths = defaultdict(int)
    expected = []
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.length * TOKEN_ID_DTYPE.itemsize == len(piece.token_ids) > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    for doc_id, text in rows:
        ids = [
            *reference.encode(text or "", add_special_tokens=False).ids,
            SEPARATOR_ID,
        ]
        expected += [(doc_id, len(ids), pos, token) for pos, token in enumerate(ids)]
    assert normalize_row_order(expected) == normalize_row_order(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    )


@pytest.mark.parametrize(
    ("count", "totals"), [(2, [14, 16]), (3, [8, 11, 11]), (1, [30])]
)
def test_largest_differencing_on_textbook_example(count, totals):
    assert [
        total for total, _ in largest_differencing([8, 7, 6, 5, 4], count)
    ] == totals


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=30))
def test_two_way_partition_matches_naive_differencing(lengths):
    remaining = sorted(lengths)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    (small_total, small_indices), (large_total, large_indices) = largest_differencing(
        lengths, 2
    )
    assert large_total - small_total == remaining[0]
    assert sorted(small_indices + large_indices) == list(range(len(lengths)))


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=60), st.integers(1, 128))
def test_windows_fit_capacity_and_count_is_near_optimal(sizes, capacity):
    boundaries, windows = plan_windows(
        np.array(sizes), PackingConfig(SEPARATOR_ID, capacity)
    )
    assert set(np.cumsum(sizes)) <= set(boundaries)
    assert sorted(np.concatenate(windows)) == list(range(len(boundaries) - 1))
    assert max(np.diff(boundaries)[window].sum() for window in windows) <= capacity
    assert len(windows) <= 1.01 * np.ceil(sum(sizes) / capacity) + 1


def test_adds_windows_until_none_exceeds_capacity():
    boundaries, windows = plan_windows(
        np.array([6, 6, 6]), PackingConfig(SEPARATOR_ID, capacity=10)
    )
    assert boundaries.tolist() == [0, 6, 12, 18] and len(windows) == 3


def test_multi_pool_packing_is_order_independent_with_low_padding(spark, tokenizer):
    rng = random.Random(5)
    rows = [
        (i, text_of(generate_words(i, int(rng.lognormvariate(3.5, 1)))))
        for i in range(600)
    ]
    config = PackingConfig(SEPARATOR_ID, capacity=256, pool_bytes=60_000)
    packed_df = pack_documents(documents(spark, rows), tokenizer, config)
    pieces = packed_df.collect()
    assert_packed(pieces, rows, tokenizer, 256)
    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(7), tokenizer, config
    )
    assert normalize_row_order(repacked_df.collect()) == normalize_row_order(pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256, 9).collect()
    }
    assert sum(piece.length for piece in pieces) > 0.97 * 256 * len(sequences)
    for piece in pieces:
        ids = sequences[piece.sequence_id].token_ids
        assert ids[piece.offset * TOKEN_ID_DTYPE.itemsize :].startswith(piece.token_ids)
    for row in sequences.values():
        num_tokens = sum(row.piece_lengths)
        assert np.frombuffer(row.token_ids, TOKEN_ID_DTYPE)[num_tokens:].tolist() == [
            9
        ] * (256 - num_tokens)


def test_edge_case_rows(spark, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, text_of(generate_words(1, 30_000))),
        (3, "same id"),
    ]
    rows += [(4, text_of(generate_words(2, 40)))] * 100
    docs_df = add_conflicting_columns(
        documents(spark, rows), "pool load start length offset token_ids"
    )
    pieces = pack_documents(
        docs_df, tokenizer, PackingConfig(SEPARATOR_ID, pool_bytes=2000)
    ).collect()
    assert_packed(pieces, rows, tokenizer, 4096)


def test_empty_input(spark, tokenizer):
    assert pack_documents(
        documents(spark, []), tokenizer, PackingConfig(SEPARATOR_ID)
    ).isEmpty()
