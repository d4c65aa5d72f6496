"""Pack documents into training sequences of nearly equal length.

Documents are hash-partitioned into pools of a few megabytes, which also mixes the sources. Within a
pool, the largest differencing method of Karmarkar and Karp (1982) assigns document pieces to context
windows, starting from the minimum window count and increasing it until none exceeds capacity.
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from barlab.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    groups,
    lengths_to_offsets,
    concat_ranges,
)
from barlab.llm.bpe import (
    TOKEN_ID_DTYPE,
    library_engine,
    broadcast_tokenizer,
    get_worker_encoder,
)
from barlab.llm.columns import empty_if_null, text_key

# Per-row overhead added to the text size, which bounds the row count in pools of tiny documents.
_ROW_BYTES = 64

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``separator`` is the token id appended to every document. Only documents longer than ``capacity``
    are split, unless a pool would exceed its minimum window count by more than the fraction
    ``max_padding``; then its longest pieces are halved. ``pool_bytes`` is the mean text size per pool.
    """

    separator: int
    capacity: int = 4096
    max_padding: float = 0.01
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and pool_bytes must be positive, and max_padding at least 0"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file and pack them, returning one row per piece.

    A piece's ``token_ids`` are ``length`` of the ``doc_tokens`` tokens of document ``doc_id``, from
    position ``start``, placed at ``offset`` in sequence ``sequence_id``. Sequences have no gaps, but
    sequence ids are not consecutive. Null or empty text yields only the separator, rows with null or
    duplicate ids are packed normally, and extra columns are ignored. The result is independent of
    row order and partitioning, so a retried task produces the same sequences.
    """
    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    pool_id = pmod(
        xxhash64("doc_id", "text"), lit(ceil(total_bytes / packing.pool_bytes))
    )
    partitioned = texts.withColumn("pool", pool_id).repartition("pool")
    pack_partition = partial(
        _pack_pools, broadcast_tokenizer(docs.sparkSession, tokenizer_path), packing
    )
    return partitioned.sortWithinPartitions("pool", "doc_id", text_key()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int, pad_token_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids`` padded to capacity and ``piece_lengths``."""
    piece = struct("offset", "length", "token_ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_token_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def largest_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into windows, returning the total length and items of each non-empty window.

    Each item starts as its own partial partition. The two with the largest imbalance are merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A partition
    stores only non-empty windows, in ascending order of total, so adding an item is a binary search.
    """
    heap = [(-length, item, [(length, (item,))]) for item, length in enumerate(lengths)]
    heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heappop(heap), heappop(heap)
        smaller, merged = sorted([first, second], key=len)
        overlap = max(0, len(smaller) + len(merged) - num_windows)
        window_pairs = zip(merged[:overlap], reversed(smaller[:overlap]))
        combined = [
            (left[0] + right[0], left[1] + right[1]) for left, right in window_pairs
        ]
        del merged[:overlap]
        for window in combined + smaller[overlap:]:
            insort(merged, window)
        min_total = merged[0][0] if len(merged) == num_windows else 0
        heappush(heap, (min_total - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def plan_windows(
    doc_lengths: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Split concatenated documents, returning the piece offsets and each window's piece indices."""
    capacity = packing.capacity
    doc_offsets = lengths_to_offsets(doc_lengths)
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = np.repeat(
        doc_offsets[:-1], piece_counts
    ) + capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(piece_offsets, doc_offsets[-1])
    max_extra_windows = int(ceil(doc_offsets[-1] / capacity) * packing.max_padding) + 1
    while True:
        lengths = np.diff(piece_offsets)
        full_pieces, short_pieces = np.flatnonzero(lengths == capacity), np.flatnonzero(
            lengths < capacity
        )
        min_windows = ceil(lengths[short_pieces].sum() / capacity)
        for num_windows in range(min_windows, min_windows + max_extra_windows + 1):
            windows = largest_differencing(lengths[short_pieces].tolist(), num_windows)
            if not windows or windows[-1][0] <= capacity:
                return piece_offsets, [
                    *full_pieces[:, None],
                    *(short_pieces[sorted(items)] for _, items in windows),
                ]
        longest_pieces = short_pieces[
            4 * lengths[short_pieces] > 3 * lengths[short_pieces].max()
        ]
        piece_offsets = np.union1d(
            piece_offsets, piece_offsets[longest_pieces] + lengths[longest_pieces] // 2
        )


def _pack_pools(
    shared: Broadcast, packing: PackingConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for pool_id, pool_batches in groups(batches, "pool"):
        encoder = get_worker_encoder(shared, library_engine)
        next_sequence_id = pool_id << 32
        for _, chunk_batches in groups(
            _assign_chunk_ids(pool_batches, 2 * packing.pool_bytes), "load"
        ):
            chunk = pa.concat_batches(list(chunk_batches))
            pieces = _pack_chunk(
                chunk["doc_id"],
                *encoder.encode(chunk["text"]),
                packing,
                next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _assign_chunk_ids(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Assign rows to chunks of about ``max_bytes``; only duplicates or huge texts need several."""
    bytes_seen = 0
    for batch in batches:
        offsets = (
            bytes_seen
            + to_byte_buffer(batch["text"])[1]
            + _ROW_BYTES * np.arange(batch.num_rows + 1)
        )
        bytes_seen = offsets[-1]
        yield batch.append_column("load", pa.array(offsets[:-1] // max_bytes))


def _pack_chunk(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    packing: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], packing.separator)
    doc_lengths = np.diff(offsets) + 1
    piece_offsets, windows = plan_windows(doc_lengths, packing)
    piece_indices = np.concatenate(windows)
    piece_counts = [len(window) for window in windows]
    lengths = np.diff(piece_offsets)[piece_indices]
    doc_offsets = lengths_to_offsets(doc_lengths)
    doc_indices = (
        np.searchsorted(doc_offsets, piece_offsets[piece_indices], side="right") - 1
    )
    packed_offsets = lengths_to_offsets(lengths)[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_offsets[piece_indices] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": first_sequence_id
            + np.repeat(np.arange(len(windows)), piece_counts),
            "offset": packed_offsets
            - np.repeat(
                packed_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
            ),
            "token_ids": from_byte_buffer(token_ids, piece_offsets)
            .take(piece_indices)
            .cast(pa.binary()),
        }
    )
