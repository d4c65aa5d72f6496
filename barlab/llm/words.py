"""Vectorized word tokenization for batches of texts, so that no Python code runs per word."""

import numpy as np
import pyarrow as pa
import xxhash

from barlab.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    concat_binary_runs,
    lengths_to_offsets,
    concat_ranges,
)


class WordIndex:
    """An index of words split on ASCII whitespace, numbered across all texts. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_offsets[t]`` and has
    ``counts[t]`` words starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = to_byte_buffer(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & after)
        self.ends = np.flatnonzero(is_boundary & before)
        word_offsets = np.searchsorted(self.starts, self.text_offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_byte_buffer(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each span, joined by single spaces."""
        return concat_binary_runs(
            self.values().take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
            b" ",
        )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of the input."""
    ngrams = np.zeros(len(hashes), np.uint64)
    for offset in range(min(size, len(hashes))):
        factor = np.uint64(xxhash.xxh3_64_intdigest(b"", offset) | 1)
        ngrams[: len(hashes) - offset] += hashes[offset:] * factor
    return ngrams
