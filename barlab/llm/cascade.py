"""Exact set membership using a Bloom filter cascade.

The first level stores the listed keys, the second the unlisted keys that are false positives of
the first, the third the listed keys that are false positives of the second, and so on until a level
has no false positives. A key is listed if it passes an odd number of levels. The result is exact
for every key the cascade was built over, at a few bytes per listed key. See Larisch et al.,
"CRLite" (2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from barlab.llm.batches import Batches, split_batches
from barlab.sources.scratch import Hold

# Size limit per level (about 50 million keys), since the driver and every worker hold it in memory.
MAX_LEVEL_BYTES = 128 << 20

# Maximum false positive rate used to size a level. Lower values give fewer, larger levels.
_MAX_FALSE_POSITIVE_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose hash functions are determined by ``seed``."""

    seed: int
    probes: int
    words: np.ndarray

    def bits_of(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash function."""
        digests = b"".join(
            xxhash.xxh3_128_digest(key, self.seed) for key in keys.to_pylist()
        )
        position, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for _ in range(self.probes):
            bit_index = (position % np.uint64(64 * len(self.words) - 1)).astype(
                np.int64
            )
            yield bit_index >> 6, 1 << (bit_index & 63)
            position = position + stride

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        return np.all(
            [
                self.words[word_index] & mask != 0
                for word_index, mask in self.bits_of(keys)
            ],
            axis=0,
        )


def is_listed(cascade: list[BloomFilter], keys: pa.Array) -> np.ndarray:
    """Return a boolean mask of listed keys. The result is undefined for keys outside the universe."""
    keys = keys.cast(pa.large_binary()).dictionary_encode()
    listed_mask = np.zeros(len(keys.dictionary), bool)
    candidates = np.arange(len(keys.dictionary))
    for level in cascade:
        candidates = candidates[level.passes(keys.dictionary.take(candidates))]
        listed_mask[candidates] ^= True
    return listed_mask[keys.indices.to_numpy()]


def build_cascade(
    listed: DataFrame, universe: DataFrame, materialize: Hold
) -> list[BloomFilter]:
    """Build a cascade that distinguishes the ``listed`` keys from the rest of the ``universe``.

    Both inputs need a non-null string column ``key``. The universe may contain duplicates. It is
    scanned twice and never shuffled, as only the first level's few false positives are kept from it.
    """
    listed, universe = (
        df.select(col("key").cast("binary")) for df in (listed, universe)
    )
    included = materialize(listed.distinct())
    excluded = universe
    num_excluded = universe.count()
    cascade = []
    while num_included := included.count():
        level = _build_bloom_filter(
            included,
            len(cascade),
            num_included,
            min(_MAX_FALSE_POSITIVE_RATE, num_included / max(num_excluded, 1)),
        )
        false_positives = (
            _apply_bloom_filter(excluded, level)
            .distinct()
            .join(included, "key", "left_anti")
        )
        cascade.append(level)
        included, excluded, num_excluded = (
            materialize(false_positives),
            included,
            num_included,
        )
    return cascade


def _build_bloom_filter(
    keys: DataFrame, seed: int, num_keys: int, false_positive_rate: float
) -> BloomFilter:
    """Build a partial Bloom filter per partition and merge them with a bitwise OR."""
    num_hashes = math.ceil(-math.log2(false_positive_rate))
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
    if 8 * num_words > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{num_keys} keys need a filter of over {MAX_LEVEL_BYTES} bytes"
        )

    def build_partial_filter(batches: Batches) -> Iterator[pa.RecordBatch]:
        partial_filter = BloomFilter(seed, num_hashes, np.zeros(num_words, np.int64))
        for batch in split_batches(batches):
            for word_index, mask in partial_filter.bits_of(batch["key"]):
                np.bitwise_or.at(partial_filter.words, word_index, mask)
        nonzero_indices = np.flatnonzero(partial_filter.words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": partial_filter.words[nonzero_indices]}
        )

    partial_filters = keys.mapInArrow(build_partial_filter, "word long, bits long")
    merged = partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = BloomFilter(seed, num_hashes, np.zeros(num_words, np.int64))
    bloom_filter.words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bloom_filter


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    filter_broadcast = keys.sparkSession.sparkContext.broadcast(vars(bloom_filter))

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.filter(
                BloomFilter(**filter_broadcast.value).passes(batch["key"])
            )

    return keys.mapInArrow(filter_batches, keys.schema)
