"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest

from barlab.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from barlab.llm.shingles import SimilarityConfig, find_pairs_within, build_shingle_sets
from tests.llm.corpus import (
    documents,
    normalize_row_order,
    generate_words,
    text_of,
    add_conflicting_columns,
    words,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    doc_words = words((text or "").translate(_LOWER))
    starts = range(max(len(doc_words) - size + 1, 1) if doc_words else 0)
    return frozenset(tuple(doc_words[start : start + size]) for start in starts)


def find_similar_pairs_brute_force(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    threshold_pct = round(100 * similarity.threshold)
    return {
        (right_id, left_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def components(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots


def generate_near_duplicates(seed):
    """Generate near-duplicate stars and chains, exact copies, boilerplate and random overlap."""
    rng, texts = random.Random(seed), []

    def apply_random_edits(doc_words, num_edits):
        doc_words = list(doc_words)
        for pos in rng.sample(range(len(doc_words)), num_edits):
            doc_words[pos] = f"edit{rng.randrange(10**6)}"
        return doc_words

    center = generate_words("center", 100)
    boilerplate = generate_words("boilerplate", 60)
    texts += [apply_random_edits(center, rng.randint(0, 6)) for _ in range(90)]
    for length in (40, 70):
        texts.append(generate_words(length, length))
        for _ in range(50):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2)))
    texts += [boilerplate + generate_words(i, rng.randint(1, 40)) for i in range(60)]
    texts += [generate_words(i, rng.randint(1, 30), 2) for i in range(70)]
    rng.shuffle(texts)
    return list(map(text_of, texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(1, 0.5), SimilarityConfig(2, 0.8), SimilarityConfig(3, 1)],
)
def test_task_local_join_matches_brute_force(similarity):
    texts = generate_near_duplicates(1)
    pair_indices = find_pairs_within(
        build_shingle_sets(pa.array(texts), similarity.shingle_words), similarity
    )
    assert {
        (a, b) for a, b in zip(*pair_indices) if a > b
    } == find_similar_pairs_brute_force(texts, similarity)


@pytest.mark.parametrize(
    ("similarity", "region_docs"),
    [(SimilarityConfig(3, 0.9), 256), (SimilarityConfig(2, 0.8), 12)],
)
def test_groups_match_brute_force(spark, similarity, region_docs):
    texts = generate_near_duplicates(2)
    groups_df = find_similar_groups(
        documents(spark, enumerate(texts)), similarity, region_docs
    )
    rows = groups_df.orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == components(
        len(texts), find_similar_pairs_brute_force(texts, similarity)
    )
    shingle_counts = [len(shingles(text, similarity.shingle_words)) for text in texts]
    assert [row.n_shingles for row in rows] == shingle_counts


def test_recursive_partitioning_preserves_all_pairs(spark):
    texts = generate_near_duplicates(3)
    similarity = SimilarityConfig(2, 0.85)
    first_id_by_shingles = {}
    canonical_ids = [
        first_id_by_shingles.setdefault(shingles(text, 2), i)
        for i, text in enumerate(texts)
    ]
    expected = [
        (i, canonical_id, True)
        for i, canonical_id in enumerate(canonical_ids)
        if i != canonical_id
    ]
    expected += [
        (*pair, False)
        for pair in find_similar_pairs_brute_force(texts, similarity)
        if set(pair) <= set(canonical_ids)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, enumerate(texts)), similarity, region_docs=8
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    short_doc = [f"w{i}" for i in range(12)]
    long_doc = generate_words(1, 120_000)
    num_shingles = len(shingles(text_of(long_doc), 3))
    cases = [
        (1, text_of(short_doc), 10, 1),
        (2, text_of(short_doc[:11]), 9, 1),
        (3, text_of(short_doc[:10]), 8, 3),
        (4, "Two\twords", 1, 4),
        (5, " two WORDS\n", 1, 4),
        (5, " two WORDS\n", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, None, 0, 8),
        (9, "", 0, 9),
        (10, " \n", 0, 10),
        (None, text_of(short_doc), 10, None),
        (11, text_of(long_doc), num_shingles, -12),
        (-12, text_of(long_doc, ["more"]), num_shingles + 1, -12),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    groups_df = find_similar_groups(
        add_conflicting_columns(docs_df, "region shingles root node"),
        SimilarityConfig(3, 0.9),
    )
    assert normalize_row_order(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == (normalize_row_order((case[0], *case[2:]) for case in cases))


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    original = generate_words(1, 200)
    expected_rows = [
        (1, text_of(original)),
        (3, "other"),
        (4, None),
        (5, None),
        (None, text_of(original)),
    ]
    duplicate_rows = [
        (2, text_of(original, ["more"])),
        (3, "other"),
        (6, text_of(original).upper()),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, expected_rows + duplicate_rows),
        "text_key component_id row position",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert normalize_row_order(
        row[:2] for row in deduped_df.collect()
    ) == normalize_row_order(expected_rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
