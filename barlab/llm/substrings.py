"""Exact substring deduplication: remove passages found in earlier documents using seed-and-extend.

1. Winnowing gives every window of ``min_words`` words an anchor: its short n-gram with the smallest
   hash. Identical windows get identical anchors, and neighbouring windows usually share one.
2. Documents are joined on their anchors. An anchor shared by at least two documents is a seed.
3. All occurrences of a seed are extended together, word by word, to the left and to the right.
   Those that match an earlier document for at least ``min_words`` words are repeats.
4. A document's overlapping repeats are merged into maximal spans.

Hashes only generate candidates; repeats are verified against the words, so the result is exact.
Verification shuffles only the few words around each seed and never compares occurrences pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from barlab.llm.batches import (
    Batches,
    from_byte_buffer,
    factorize,
    lengths_to_offsets,
    split_batches,
    run_starts,
    concat_ranges,
)
from barlab.llm.columns import document_join_condition, text_key, unique_column_name
from barlab.llm.words import WordIndex, hash_ngrams
from barlab.sources.scratch import Hold, stage, staging

_ROW_KEY_COLUMNS = ["doc_id", "text_key"]
_SPAN_SCHEMA = "doc_id long, text_key long, start long, end long"
# ``context`` holds the words [start, end) of a document, ``lead`` of which precede the anchor.
# A span that consists of one repeated window stores only that window as its context.
_OCCURRENCE_SCHEMA = f"{_SPAN_SCHEMA}, seed long, lead long, context binary"

# Each text joins to one small row, so a shuffle hash join avoids sorting and spilling the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. Only ``min_words`` affects the result; the others tune performance.

    Longer anchors match by chance less often, but there are more of them. To avoid task skew, an
    anchor with more than ``hot_occurrences`` occurrences is partitioned by its surrounding words.
    """

    min_words: int = 13
    anchor_words: int = 5
    hot_occurrences: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")


def find_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the maximal repeated spans as ``doc_id``, ``text_key`` and word range ``[start, end)``.

    A word is repeated if it lies in a window of ``min_words`` words that also appears in a document
    with a smaller ``doc_id``. Repeats within a document, or between rows with the same id, do not
    count. Rows with a null id or text are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    with staging(docs.sparkSession, "seeds") as materialize:
        seeded = texts.join(
            _seeds_by_document(texts, search, materialize).hint(_SHUFFLE_HASH_HINT),
            "doc_id",
        )
        matches = (
            seeded.select("*", text_key())
            .mapInArrow(partial(_find_seed_occurrences, search), _OCCURRENCE_SCHEMA)
            .repartition("seed")
            .sortWithinPartitions("seed", "doc_id")
            .mapInArrow(partial(_extend_seeds, search), _SPAN_SCHEMA)
        )
        return stage(_merge_overlapping_spans(matches), "repeats")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping every row.

    Each word is removed with its trailing whitespace; all other bytes and null texts are preserved.
    ``n_words`` is the original word count and ``n_removed`` the number of words removed. They
    overwrite any columns with the same names, and other columns pass through.
    """
    spans_col = unique_column_name(docs, "repeats")
    spans = collect_list(struct("start", "end")).alias(spans_col)
    repeats = (
        find_repeats(docs, search)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(spans)
        .hint(_SHUFFLE_HASH_HINT)
    )
    docs = docs.withColumns(
        dict.fromkeys(["n_words", "n_removed"], lit(0).cast("long"))
    )
    joined = docs.join(repeats, document_join_condition(docs, repeats), "left").select(
        docs["*"], spans_col
    )
    return joined.mapInArrow(partial(_remove_spans, spans_col), docs.schema)


def _seeds_by_document(
    texts: DataFrame, search: RepeatSearchConfig, materialize: Hold
) -> DataFrame:
    """Return the ``seeds`` and their ``hot_seeds`` subset for each document that shares an anchor."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, search), "anchor long, doc_id long"
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (count("*") > search.hot_occurrences).alias("hot"),
        )
        .filter("shared")
    )
    return materialize(
        anchors.join(shared_anchors, "anchor")
        .groupBy("doc_id")
        .agg(
            collect_set("anchor").alias("seeds"),
            collect_set(when(col("hot"), col("anchor"))).alias("hot_seeds"),
        )
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans."""
    window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("repeat", count_if("opens").over(window))
        .groupBy(*_ROW_KEY_COLUMNS, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("repeat")
    )


class _AnchoredWindows:
    """The sliding windows of a batch, each with its ``row``, start, anchor position and anchor hash."""

    def __init__(self, batch: pa.RecordBatch, search: RepeatSearchConfig) -> None:
        self.words = WordIndex(batch["text"])
        counts = np.maximum(self.words.counts - search.min_words + 1, 0)
        self.row = np.repeat(np.arange(batch.num_rows), counts)
        self.start = concat_ranges(self.words.first, counts)
        self.word_hashes = self.words.hashes()

        ngrams_per_window = search.min_words - search.anchor_words + 1
        ngrams = np.pad(
            hash_ngrams(self.word_hashes, search.anchor_words), (0, ngrams_per_window)
        )
        anchor_offsets = np.lib.stride_tricks.sliding_window_view(
            ngrams, ngrams_per_window
        ).argmin(axis=1)
        self.anchor_at = self.start + anchor_offsets[self.start]
        self.anchor = ngrams[self.anchor_at].view(np.int64)


def _extract_anchors(
    search: RepeatSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        windows = _AnchoredWindows(batch, search)
        first_windows = run_starts(windows.anchor_at)
        doc_ids = batch["doc_id"].take(windows.row[first_windows])
        yield pa.record_batch(
            {"anchor": windows.anchor[first_windows], "doc_id": doc_ids}
        )


def _find_seed_occurrences(
    search: RepeatSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each occurrence of a seed with the words of the windows it anchors.

    Windows of a hot seed are emitted individually, keyed by their own hash. Those that match an earlier
    document in the batch are resolved here and emitted without a context. A span that consists of one
    repeated window, such as a word written a thousand times, is emitted as a single occurrence.
    """
    size = search.min_words
    for batch in split_batches(batches):
        windows = _AnchoredWindows(batch, search)
        first_windows = run_starts(windows.anchor_at)
        counts = np.diff(first_windows, append=len(windows.start))
        is_seed, is_hot = (
            np.asarray(pc.is_in(windows.anchor[first_windows], batch[name].flatten()))
            for name in ("seeds", "hot_seeds")
        )
        cold_windows = first_windows[is_seed & ~is_hot]
        lengths = counts[is_seed & ~is_hot] + size - 1
        yield _build_occurrence_batch(
            batch, windows, cold_windows, lengths, windows.anchor[cold_windows], lengths
        )
        if not is_hot.any():
            continue

        hot_windows = concat_ranges(first_windows[is_hot], counts[is_hot])
        lengths = np.full(len(hot_windows), size)
        doc_ids = batch["doc_id"].to_numpy()[windows.row[hot_windows]]
        group_ids = factorize(
            windows.words.excerpts(windows.start[hot_windows], lengths)
        )
        is_repeat = _has_earlier(group_ids, doc_ids)
        span_heads, lengths = _merge_equal_windows(
            windows, hot_windows[~is_repeat], group_ids[~is_repeat], size
        )
        hashes = hash_ngrams(windows.word_hashes, size)[windows.start[span_heads]].view(
            np.int64
        )
        yield _build_occurrence_batch(
            batch, windows, span_heads, lengths, hashes, np.full(len(span_heads), size)
        )

        repeats = hot_windows[is_repeat]
        runs = run_starts(
            windows.start[repeats] + windows.row[repeats] - np.arange(len(repeats))
        )
        lengths = np.diff(runs, append=len(repeats)) + size - 1
        yield _build_occurrence_batch(
            batch, windows, repeats[runs], lengths, doc_ids[is_repeat][runs], None
        )


def _merge_equal_windows(
    windows: _AnchoredWindows, indices: np.ndarray, group_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent identical windows; return each span's first window and word count."""
    order = np.argsort(group_ids, kind="stable")
    indices = indices[order]
    group_ids = group_ids[order]
    starts = windows.start[indices]
    is_boundary = (
        (np.diff(group_ids) != 0)
        | (np.diff(windows.row[indices]) != 0)
        | (np.diff(starts) > size)
    )
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return indices[is_first], starts[is_last] - starts[is_first] + size


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    windows: _AnchoredWindows,
    indices: np.ndarray,
    lengths: np.ndarray,
    seeds: np.ndarray,
    context_lengths: np.ndarray | None,
) -> pa.RecordBatch:
    """Build a batch of occurrences that start at the given windows and span ``lengths`` words."""
    rows = windows.row[indices]
    starts = windows.start[indices]
    starts_in_doc = starts - windows.words.first[rows]
    is_resolved = context_lengths is None
    contexts = (
        pa.nulls(len(rows))
        if is_resolved
        else windows.words.excerpts(starts, context_lengths)
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _ROW_KEY_COLUMNS},
            "start": starts_in_doc,
            "end": starts_in_doc + lengths,
            "seed": seeds,
            "lead": windows.anchor_at[indices] - starts,
            "context": contexts.cast(pa.binary()),
        }
    )


def _extend_seeds(
    search: RepeatSearchConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Extend occurrences into matching spans. The input must be sorted by seed and document.

    A seed may continue into the next batch, which needs only the first occurrence of each context.
    """
    carryover = []
    for batch in split_batches(batches):
        yield batch.filter(batch["context"].is_null()).select(
            [*_ROW_KEY_COLUMNS, "start", "end"]
        )
        batch = pa.concat_batches(
            [*carryover, batch.filter(batch["context"].is_valid())]
        )
        if batch.num_rows:
            yield _extend_occurrences(batch, search)
            last_group = batch.filter(pc.equal(batch["seed"], batch["seed"][-1]))
            carryover = [
                last_group.take(
                    np.unique(factorize(last_group["context"]), return_index=True)[1]
                )
            ]


def _extend_occurrences(
    occurrences: pa.RecordBatch, search: RepeatSearchConfig
) -> pa.RecordBatch:
    """Return the span of each occurrence that matches earlier documents for at least ``min_words``."""
    size = search.min_words
    words = WordIndex(occurrences["context"])
    codes = factorize(words.values())
    doc_ids = occurrences["doc_id"].to_numpy()
    lead = occurrences["lead"].to_numpy()

    def refine_groups(offsets: range) -> list[np.ndarray]:
        """Return group ids for each step from the anchor; occurrences that still match share an id."""
        groups_by_step = [np.zeros(len(lead), np.int64)]
        for offset in offsets:
            word_codes = codes.take(words.first + lead + offset, mode="clip")
            groups_by_step.append(
                factorize(groups_by_step[-1] * len(codes) + word_codes)
            )
        return groups_by_step

    max_left = size - search.anchor_words
    left_groups = refine_groups(range(-1, -max_left - 1, -1))
    right_groups = refine_groups(range(size))
    left = np.zeros_like(lead)
    right = np.zeros_like(lead)
    for num_left in range(max_left + 1):
        eligible = np.flatnonzero(
            (num_left <= lead) & (size - num_left <= words.counts - lead)
        )
        group_ids = factorize(
            left_groups[num_left][eligible] * len(lead)
            + right_groups[size - num_left][eligible]
        )
        matched = eligible[_has_earlier(group_ids, doc_ids[eligible])]
        left[matched], right[matched] = num_left, np.maximum(
            right[matched], size - num_left
        )

    anchor_pos = occurrences["start"].to_numpy() + lead
    beyond_context = occurrences["end"].to_numpy() - (anchor_pos - lead + words.counts)
    keys = {name: occurrences[name] for name in _ROW_KEY_COLUMNS}
    spans = pa.record_batch(
        {**keys, "start": anchor_pos - left, "end": anchor_pos + right + beyond_context}
    )
    return spans.filter(right > 0)


def _has_earlier(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each item's group contains a smaller document id."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _remove_spans(repeats: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordIndex(batch["text"])
        texts = batch["text"]
        rows = pc.list_parent_indices(batch[repeats]).to_numpy()
        start, end = (field.to_numpy() for field in batch[repeats].flatten().flatten())
        word_starts = np.append(words.starts, len(words.data))
        byte_start = word_starts[words.first[rows] + start]
        byte_end = np.minimum(
            word_starts[words.first[rows] + end], words.text_offsets[rows + 1]
        )

        removed_bytes, removed_words = (
            np.bincount(rows, lengths, batch.num_rows).astype(np.int64)
            for lengths in (byte_end - byte_start, end - start)
        )
        cleaned_texts = from_byte_buffer(
            np.delete(words.data, concat_ranges(byte_start, byte_end - byte_start)),
            words.text_offsets - lengths_to_offsets(removed_bytes),
        )
        columns = {name: batch[name] for name in batch.schema.names if name != repeats}
        columns["text"] = pc.if_else(
            texts.is_null(), texts, cleaned_texts.cast(texts.type)
        )
        yield pa.record_batch(
            {**columns, "n_words": words.counts, "n_removed": removed_words}
        )
