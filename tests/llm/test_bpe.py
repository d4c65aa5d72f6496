"""Test byte-pair encoding against a naive implementation and the ``tokenizers`` library."""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlab.llm import bpe
from tests.llm.corpus import (
    documents,
    normalize_row_order,
    generate_words,
    table,
    text_of,
    add_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "İ",
    "ΟΔΟΣ",
    "é",
]
EDGE_CASE_STRINGS += [
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    " ",
    "́",
    "\0",
    "😀",
    "123",
    "</w>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both_encoders(request):
    tokenizer_json = Path(bpe.tokenizer_path(request.param)).read_text(encoding="utf-8")
    return bpe.TextEncoder(tokenizer_json, bpe.merge_engine), Tokenizer.from_str(
        tokenizer_json
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.randoms(use_true_random=False))
def test_apply_merges_matches_naive_scan(symbols, rng):
    merges = {}
    for new_id in range(3, 15):
        merges.setdefault(
            (rng.randrange(new_id), rng.randrange(new_id)), (len(merges), new_id)
        )
    expected = list(symbols)
    while candidates := [
        (merges[pair], i) for i, pair in enumerate(pairwise(expected)) if pair in merges
    ]:
        (_, merged_id), pos = min(candidates)
        expected[pos : pos + 2] = [merged_id]
    assert bpe.apply_merges(symbols, merges) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_on_arbitrary_text(both_encoders, texts):
    encoder, reference = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(both_encoders, monkeypatch):
    encoder, reference = both_encoders
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 100)
    for text in (text_of(generate_words(seed, 50, 100)) for seed in range(3)):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_reference_on_edge_case_rows(spark, name):
    path = bpe.tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    rows = [(None, "No id"), (1, None), (2, ""), (3, " \n"), (4, "twice"), (4, "twice")]
    rows += [
        (5, "".join(EDGE_CASE_STRINGS)),
        (6, "ab" * 20_000),
        (7, text_of(generate_words(1, 100_000))),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "token_ids words")
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes(), decoded, "mine")
        )
    result_df = bpe.decode(bpe.encode(docs_df, path), path).select(
        "doc_id", "token_ids", "text", "words"
    )
    assert normalize_row_order(result_df.collect()) == normalize_row_order(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    ids = [reference.token_to_id("a"), 4_000_000, reference.encode("😀").ids[0]]
    tokens_df = table(
        spark,
        [(1, np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes()), (2, None)],
        "id int, token_ids binary",
    )
    assert dict(bpe.decode(tokens_df, path).select("id", "text").collect()) == {
        1: "a�",
        2: "",
    }


def test_rejects_tokenizer_with_unsupported_features(spark, tmp_path):
    spec = json.loads(
        Path(bpe.tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    spec["model"] |= {"dropout": 0.1, "vocab": {}, "merges": []}
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "dropout.json"))


def test_empty_input(spark):
    path = bpe.tokenizer_path(TOKENIZER_FILES[0])
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).isEmpty()


@pytest.mark.parametrize("engine", [bpe.merge_engine, bpe.library_engine])
@pytest.mark.parametrize("text", ["a ~ b~ ~c ~~ \xa0 d", "a \xa0 b"])
def test_encode_handles_marker_character_and_zero_token_words(engine, text):
    tokenizer_json = Path(bpe.tokenizer_path(TOKENIZER_FILES[0])).read_text(
        encoding="utf-8"
    )
    ids, _ = bpe.TextEncoder(tokenizer_json, engine).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
