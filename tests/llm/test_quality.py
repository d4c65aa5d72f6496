"""Test text counts, the robust MCD estimator and quality verdicts on synthetic data."""

import re
from collections import Counter

import numpy as np
import pytest

from barlab.llm.mcd import McdEstimator
from barlab.llm.quality import drop_low_quality, evaluate_quality, compute_text_counts
from barlab.sources.scratch import staging
from tests.llm.corpus import (
    documents,
    normalize_row_order,
    generate_words,
    table,
    text_of,
    add_conflicting_columns,
    words,
)


def compute_expected_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        len("".join(doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_python_reference(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "x\nx\nx\r\n\n\n x",
        "😀\xa0#<b> 5%",
    ]
    texts += [
        text_of(generate_words(seed, 60, 4)).replace("ba ", "\n") for seed in range(20)
    ]
    texts += [text_of(generate_words(1, 150_000, 60))]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    counts = (
        compute_text_counts(documents(spark, enumerate(texts)))
        .select(columns)
        .collect()
    )
    assert sorted(counts) == [
        (i, *compute_expected_counts(text)) for i, text in enumerate(texts)
    ]


def test_mcd_estimate_is_robust_to_outlier_masking(spark):
    rng = np.random.default_rng(7)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    outliers = rng.normal([3, -3], 0.5, (1000, 2))
    rows = [("mixed", *point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("moved", *point) for point in (inliers + 10).tolist()]
    mcd = McdEstimator(floors=[0.01, 0.01])
    with staging(spark, "test") as materialize:
        fits = mcd.fit(
            table(spark, rows, "group string, x0 double, x1 double"), materialize
        ).collect()
    assert len(fits) == 2
    for fit in fits:
        np.testing.assert_allclose(fit.center, 10 * (fit.group == "moved"), atol=0.1)
        estimated_covariance = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        np.testing.assert_allclose(estimated_covariance, covariance, atol=0.1)
    assert mcd.quantile(0.975) == pytest.approx(7.3778, abs=1e-4)


def test_detects_outliers_per_group_without_python_udfs(spark, written_plans):
    def make_text(seed):
        return text_of(generate_words(seed, 60 + 7 * (seed % 50)))

    valid_rows = [(i, make_text(i), "en", "web") for i in range(100)]
    valid_rows += [
        (i, make_text(i).upper(), "en", "telegrams") for i in range(100, 135)
    ]
    valid_rows += [
        (135, make_text(135), "en", "tiny"),
        (136, make_text(136).upper(), "rare", "web"),
    ]
    outlier_rows = [
        (i, make_text(i).replace(" ", " #$ "), "en", "web") for i in range(200, 220)
    ]
    outlier_rows += [
        (220, make_text(220).upper(), "en", "web"),
        (221, make_text(221), "en", "telegrams"),
    ]
    outlier_rows += [(222, re.sub("[aeiou]", "7", make_text(222)), "en", "tiny")]
    verdicts = evaluate_quality(documents(spark, valid_rows + outlier_rows)).collect()
    assert not any(row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in verdicts if not row.kept) == [
        row[0] for row in outlier_rows
    ]
    assert [row.doc_id for row in verdicts if row.distance is None] == [136]
    assert not re.search("Python|InPandas|InArrow", "".join(written_plans))


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words,
        unique_words[:49],
        unique_words + ["again"] * 50,
        unique_words + ["again"] * 51,
    ]
    verdicts_df = evaluate_quality(documents(spark, enumerate(map(text_of, texts))))
    rows = verdicts_df.orderBy("doc_id").select("base_failed", "kept").collect()
    assert rows == [(False, True), (True, False), (False, True), (True, False)]


def test_edge_case_rows(spark):
    clean_text = text_of(generate_words(1, 80))
    valid_rows = [(1, clean_text, None, None)] * 40 + [
        (None, clean_text, None, None),
        (2, clean_text, "", None),
    ]
    low_quality_rows = [
        (None, None, None, None),
        (1, "", None, None),
        (3, clean_text.upper(), None, None),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, valid_rows + low_quality_rows),
        "kept group own words n_words text_key",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert normalize_row_order(
        row[:4] for row in filtered_df.collect()
    ) == normalize_row_order(valid_rows)


def test_same_id_and_text_are_evaluated_independently_per_group(spark):
    uppercase_text = text_of(generate_words(0, 80)).upper()
    rows = [(i, text_of(generate_words(i, 80)), "en", "web") for i in range(1, 41)]
    rows += [(0, uppercase_text, "en", "web"), (0, uppercase_text, "rare", "web")]
    filtered_df = drop_low_quality(documents(spark, rows)).where("doc_id = 0")
    assert [row.lang for row in filtered_df.collect()] == ["rare"]


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()
