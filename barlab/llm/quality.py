"""Document quality filtering with two fixed rules and per-group outlier detection.

Text statistics vary by language and source, so each (language, source) pair gets its own robust
estimate, and a document is rejected if its statistics are too far from it. Everything runs in the
JVM, and evaluation reads the text once and never shuffles it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    nvl2,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from barlab.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    empty_if_null,
    document_join_condition,
    text_key,
    split_words,
)
from barlab.llm.mcd import MAX_BROADCAST_ESTIMATES, McdEstimator
from barlab.scaling.skew import broadcast_if_small
from barlab.sources.scratch import stage, staging

# Maps each feature, transformed to be roughly normal, to its noise floor (a standard deviation).
# Ratios use the arcsine square root transform. The duplicate line ratio is smoothed, since one
# duplicate in three lines is not evidence of low quality.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.10,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is an outlier if the tail probability
    of its distance under a normal distribution is below ``tail``. A group needs at least
    ``min_peers`` documents to get an estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_peers: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return :func:`compute_text_counts` plus ``base_failed``, ``distance`` and ``kept`` per row.

    Estimates are fitted on all documents that pass the base rules, and ``distance`` is their
    Mahalanobis distance. If a (language, source) group is too small, it falls back to the language's
    estimate; if that group is also too small, the distance is null and only the base rules apply.
    A null language or source is treated as a regular value, and null text has no words and fails.
    Duplicate rows are each counted and get the same result. Extra columns are ignored.
    """
    mcd = McdEstimator(floors=list(_STATISTICS.values()))
    features = {f"x{i}": expr(statistic) for i, statistic in enumerate(_STATISTICS)}
    group_keys = {
        "own": to_json(array("lang", "source")),
        "wider": to_json(array("lang")),
    }
    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    with staging(docs.sparkSession, "quality") as materialize:
        counts = materialize(
            compute_text_counts(docs).withColumn("base_failed", base_failed)
        )
        passing_docs = counts.filter("not base_failed").withColumns(
            {**features, **group_keys}
        )
        points = passing_docs.select(
            explode(array(*group_keys)).alias("group"), *features
        )
        group_sizes = points.groupBy("group").count()
        eligible_groups = broadcast_if_small(
            materialize(group_sizes.filter(col("count") >= rules.min_peers))
        )
        estimates = materialize(
            mcd.fit(
                materialize(points.join(eligible_groups, "group", "left_semi")),
                materialize,
            )
        )

        distance = sqrt(F.abs(mcd.distance())).alias("distance")
        scored_docs = (
            passing_docs.join(
                eligible_groups.withColumnRenamed("group", "own"), "own", "left"
            )
            .withColumn("group", nvl2("count", "own", "wider"))
            .join(
                broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "group", "left"
            )
            .select(*counts.columns, distance)
            .unionByName(counts.filter("base_failed"), allowMissingColumns=True)
        )
        is_inlier = coalesce(
            col("distance") ** 2 <= mcd.quantile(1 - rules.tail), lit(True)
        )
        return stage(
            scored_docs.withColumn("kept", is_inlier & ~col("base_failed")), "verdicts"
        )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all input columns unchanged."""
    failed_docs = evaluate_quality(docs, rules).filter("not kept")
    rejected_keys = broadcast_if_small(
        failed_docs.select("doc_id", "text_key", "lang", "source")
    )
    group_conditions = [
        docs[name].eqNullSafe(rejected_keys[name]) for name in ("lang", "source")
    ]
    return docs.join(
        rejected_keys,
        [document_join_condition(docs, rejected_keys), *group_conditions],
        "left_anti",
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``lang``, ``source`` and full-text counts for each row.

    ``word_chars`` counts the code points in words; ``n_symbols``, ``n_capitals`` and
    ``n_non_letters`` count subsets of them. ``n_lines`` counts lines containing a word,
    ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` the words in
    trigrams that occur more than once.
    """
    text = empty_if_null("text")
    tokenized = docs.select(
        *["doc_id", text_key(), "lang", "source", "text"],
        split_words("text").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": evaluate_once(col("words"), _count_repeated_words),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("doc_id", "text_key", "lang", "source", *count_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), sorting hashes so duplicates are adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_trigrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        return size(
            array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
        )

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        all_unique = size(array_distinct(hashes)) == size(hashes)
        return when(all_unique, 0).otherwise(
            evaluate_once(sort_array(trigrams), count_covered_words)
        )

    trigram_end_words = F.slice(words, 3, size(words))
    hashes = transform(
        trigram_end_words,
        lambda end_word, i: xxhash64(words[i], words[i + 1], end_word),
    )
    return evaluate_once(hashes, count_from_hashes)
