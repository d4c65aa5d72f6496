"""Test each stage of the corpus pipeline on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from barlab.sources.scratch import stage
from tests.llm.corpus import (
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
    words,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean_docs = {i: generate_words(i, 200 + 10 * i) for i in range(60)}
    original_words = generate_words("own", 300)
    defective_docs = {
        100: ["too", "short"],
        101: [f"#{word.upper()}$%" for word in generate_words("junk", 200)],
        102: clean_docs[1],
        103: clean_docs[2] + ["one", "more"],
        104: original_words[:150] + clean_docs[3][20:80] + original_words[150:],
    }
    docs_df = documents(
        spark,
        [
            (doc_id, text_of(doc_words))
            for doc_id, doc_words in (clean_docs | defective_docs).items()
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes = docs_df.dtypes
    for (name, transform), remaining_ids in zip(
        corpus_pipeline.STAGES, [{102, 103, 104}, {104}, {104}]
    ):
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            clean_docs.keys() | remaining_ids
        )
    assert {row.doc_id: words(row.text) for row in docs_df.collect()} == clean_docs | {
        104: original_words
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    ) == [*clean_docs, 104]


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("jaccard_join", [None, None, 1, 2, 3, 5]),
        ("substring_dedup", [None, None, 1, 2, 3, 3, 5]),
        ("packing", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, left):
    text = text_of(generate_words(1, 80))
    rows = [
        (None, None, None, None),
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
    ]
    rows += [(4, text, None, None), (5, text_of(generate_words(2, 60_000)))]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row n_words n_removed kept text_key repeats pool"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    if name == STAGE_NAMES[-1]:
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == left


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
