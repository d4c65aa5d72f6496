"""Test the built-in corpus queries on sample data against Python reference implementations."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barlab.llm import queries
from barlab.llm.bpe import tokenizer_path
from barlab.sources.tables import get_input_path
from tests.llm.corpus import words

QUERIES = [
    queries.quality_verdicts,
    queries.jaccard_components,
    queries.nearest_neighbours,
    queries.hilbert_shards,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.url_verdicts,
    queries.bpe_round_trip,
    queries.packed_sequences,
]


@pytest.fixture(scope="module")
def result(spark, markets):
    """Run the queries concurrently, since planning dominates the runtime on data this small."""

    def run_query(query):
        return query(spark, markets["sample"]).collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def column(markets):
    """Return a function that reads a sample table column, keyed by the first (ID) column."""

    def read_column(table_name, column_name):
        table = pq.read_table(get_input_path(markets["sample"], table_name))
        return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return {doc_id: text or "" for doc_id, text in column("documents", "text").items()}


@pytest.fixture(scope="module")
def tokenizer():
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    reference.no_truncation()
    reference.no_padding()
    return reference


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer):
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_substring_dedup_removes_only_previously_seen_ngrams(result, texts):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        doc_words = words(text)
        ngrams = [
            tuple(doc_words[start : start + 13]) for start in range(len(doc_words) - 12)
        ]
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(13)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(removed_positions),
                sha256(deduped_text.encode()),
            )
        )
        seen.update(ngrams)
    assert sorted(result(queries.substring_dedup)) == expected


def test_jaccard_components_match_brute_force(result, texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        doc_words = words(text.encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(doc_words[pos : pos + 3])
            for pos in range(max(len(doc_words) - 2, bool(doc_words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = (
            0 < 9 * max(len(left), len(right)) <= 10 * min(len(left), len(right))
        )
        if passes_size_filter and 19 * len(left & right) >= 9 * (
            len(left) + len(right)
        ):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert sorted(result(queries.jaccard_components)) == expected


def test_shards_are_balanced_and_contain_each_document_once(result, texts):
    rows = result(queries.hilbert_shards)
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in payloads.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    shard_sizes = Counter(row.shard for row in rows)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    expected_slots = [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard] or 1)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_bpe_digests_match_reference(result, token_ids, tokenizer):
    def compute_digests(ids):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode())

    expected = [(doc_id, *compute_digests(ids)) for doc_id, ids in token_ids.items()]
    assert sorted(result(queries.bpe_round_trip)) == expected


def test_packs_each_token_once_with_low_padding(result, token_ids):
    pieces = result(queries.packed_sequences)
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        ids = [*token_ids[piece.doc_id], 2][piece.start : piece.start + piece.length]
        assert piece.start == doc_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.98 * 4096 * len(sequence_lengths)


def test_url_verdicts_use_longest_matching_rule(result, column):
    def classify_url(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", f"{url or ''}#://").groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]

    expected = [
        (page_id, *classify_url(url)) for page_id, url in column("pages", "url").items()
    ]
    assert sorted(result(queries.url_verdicts)) == expected


def test_quality_verdicts_keep_documents_labelled_clean(result, column):
    labels = column("labels", "quality")
    kept_by_label = defaultdict(list)
    for row in result(queries.quality_verdicts):
        if not row.base_failed:
            kept_by_label[labels.get(row.doc_id)].append(row.kept)
    assert np.mean(kept_by_label[1]) >= 0.98 and np.mean(kept_by_label[0]) <= 0.5


def test_nearest_neighbours_meet_recall_target_with_exact_scores(result, column):
    vectors = column("embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(result(queries.nearest_neighbours)):
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        neighbours_by_query[row.query_id].append(row.vec_id)
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = [
            vec_id
            for vec_id in ids[np.argsort(-matrix @ vectors[query_id])]
            if vec_id != query_id
        ]
        assert len(neighbours_by_query[query_id]) == 20
        hits += [vec_id in neighbours_by_query[query_id] for vec_id in ranked_ids[:20]]
    assert np.mean(hits) >= 0.9


def test_warc_round_trip_deduplicates_payloads(result, column):
    first_id_by_payload, expected = {}, []
    for page_id, html in column("pages", "html").items():
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert sorted(result(queries.warc_round_trip)) == expected
