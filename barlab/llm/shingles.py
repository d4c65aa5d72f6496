"""Build word shingle sets and compare them by exact Jaccard similarity within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlab.llm.batches import factorize, lengths_to_offsets, run_starts
from barlab.llm.words import WordIndex, hash_ngrams

# Maximum Jaccard distance at which a document is assigned to a pivot's partition.
PIVOT_RADIUS = 0.5

# Widens the triangle inequality bounds to allow for rounding. Matching itself uses integer arithmetic.
TOLERANCE = 1e-9

# A shingle code packs its byte length, capped at _LONGEST, above a hash of _HASH_BITS bits.
_LONGEST, _HASH_BITS = 63, 57

# Maximum number of sets compared without further partitioning, and shingles per matrix product.
_LEAF_SETS, _BLOCK_SHINGLES = 16, 4096

ShingleSets = Sequence[np.ndarray]
IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size, ``shingle_words``, and the Jaccard ``threshold`` at which two texts match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def radius(self) -> float:
        """An upper bound on the Jaccard distance between matching sets."""
        return 1 - self.threshold + TOLERANCE

    def links(self, overlap, total_size):
        """Return whether two sets match, given their overlap and summed sizes as arrays or columns."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (total_size - overlap) * numerator


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted codes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``size`` words forms a single shingle, and one without words has none. Longer
    shingles get smaller codes, so a set starts with those least likely to be shared by chance.
    """
    words = WordIndex(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    ngrams, sets = hash_ngrams(hashes, size), []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        end = start + count
        width = max(1, min(size, count))
        text_ngrams = (
            ngrams[start:end]
            if width == size
            else hash_ngrams(hashes[start:end], width)
        )
        offsets = byte_offsets[start : end + 1]
        length_bits = np.maximum(_LONGEST - (offsets[width:] - offsets[:-width]), 0)
        hash_bits = (
            text_ngrams[: len(length_bits)] >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        codes = np.sort(length_bits << _HASH_BITS | hash_bits)
        sets.append(codes[run_starts(codes)])
    return sets


def find_pairs_within(sets: ShingleSets, similarity: SimilarityConfig) -> IndexPairs:
    """Return the index pairs of all matching sets, possibly with duplicates."""
    pairs = []
    for partition in _partition_by_pivot(sets, similarity):
        members = [sets[index] for index in partition]
        pairs.append(
            partition[np.stack(find_pairs_between(members, members, similarity))]
        )
    return tuple(np.hstack(pairs))


def find_pairs_between(
    left: ShingleSets, right: ShingleSets, similarity: SimilarityConfig
) -> IndexPairs:
    """Return the index pairs of matching sets across two lists, using incidence matrix products."""
    set_ids, codes = _incidence_indices([*left, *right])
    counts = np.bincount(codes)
    left_counts = np.bincount(codes[set_ids < len(left)], minlength=len(counts))
    is_shared = (0 < left_counts) & (left_counts < counts)
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    set_ids = set_ids[is_shared[codes]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    width = is_shared.sum()
    for start in range(0, width, _BLOCK_SHINGLES):
        in_block = (start <= columns) & (columns < start + _BLOCK_SHINGLES)
        block = np.zeros(
            (len(left) + len(right), min(_BLOCK_SHINGLES, width - start)), np.float32
        )
        block[set_ids[in_block], columns[in_block] - start] = 1
        overlap += (block[: len(left)] @ block[len(left) :].T).astype(np.int64)
    return np.nonzero(
        similarity.links(overlap, np.add.outer(_set_sizes(left), _set_sizes(right)))
    )


def build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> IndexPairs:
    """Link each node to the smallest in its connected component, minimizing the number of edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    neighbours = np.roll(endpoints, len(src))
    roots = np.arange(len(nodes))
    while (roots[endpoints] != roots[neighbours]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
        roots = roots[roots]
    return nodes, nodes[roots]


def _partition_by_pivot(
    sets: ShingleSets, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield the set indices of each pivot's partition, with a margin for matches across its boundary."""
    if len(sets) <= _LEAF_SETS:
        yield np.arange(len(sets))
        return
    sizes, (set_ids, codes) = _set_sizes(sets), _incidence_indices(sets)
    shared_counts = np.bincount(
        set_ids[np.bincount(codes)[codes] > 1], minlength=len(sets)
    )
    pending = similarity.links(shared_counts, sizes + shared_counts)
    in_pivot = np.zeros(len(codes), bool)
    while pending.sum() > _LEAF_SETS:
        codes = codes[pending[set_ids]]
        set_ids = set_ids[pending[set_ids]]
        pivot = set_ids[0]
        in_pivot[:] = False
        in_pivot[codes[: sizes[pivot]]] = True
        overlap = np.bincount(set_ids[in_pivot[codes]], minlength=len(sets))
        distance = 1 - overlap / (sizes + sizes[pivot] - overlap)
        yield np.flatnonzero(pending & (distance <= PIVOT_RADIUS + similarity.radius))
        pending &= distance > PIVOT_RADIUS
    yield np.flatnonzero(pending)


def _set_sizes(sets: ShingleSets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _incidence_indices(sets: ShingleSets) -> IndexPairs:
    """Return the set index and factorized code of every element of every set."""
    elements = np.concatenate([np.empty(0, np.int64), *sets])
    return np.repeat(np.arange(len(sets)), _set_sizes(sets)), factorize(elements)
