"""Byte-pair encoding (BPE) and decoding with a vocabulary in the ``tokenizers`` JSON format.

The library is used only for normalisation and pre-tokenization, so that Unicode handling matches
the original tokenizer exactly. Encoding and decoding are narrow transformations with no shuffle.
Token ids are stored as data loaders read them: one binary value of little-endian uint32s.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barlab.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    concat_binary_runs,
    lengths_to_offsets,
    split_batches,
)
from barlab.llm.words import WordIndex

TOKEN_ID_DTYPE = np.dtype("<u4")

# Size in bytes above which a Python worker clears its cache of words and token ids.
_MEMORY_BYTES = 64 << 20

# Bytes of text per cache lookup batch.
_LOOKUP_BYTES = 6 << 20

# Engine call overhead exceeds the cost of one word, so words are batched, each followed by a marker.
_WORDS_PER_CALL, _MARKER = 128, "~"

# Maps a pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

# Factory that takes a tokenizer file's contents and returns a function from texts to their token ids.
Engine = Callable[[str], Callable[[list[str]], Iterable[list[int]]]]


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. The tokenizer file only needs to exist on the driver.

    Null and empty texts produce no ids. Special tokens are recognised in the text but never added.
    An existing ``token_ids`` column is overwritten, and other columns pass through.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    _require_supported(json.loads(tokenizer_broadcast.value["file"]))

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer_broadcast, merge_engine)
        for batch in split_batches(batches, _LOOKUP_BYTES):
            ids = from_byte_buffer(*encoder.encode(batch["text"])).cast(pa.binary())
            yield batch.drop_columns("text").append_column("token_ids", ids)

    docs = docs.drop("token_ids")
    schema = docs.drop("text").withColumn("token_ids", lit(None).cast("binary")).schema
    return docs.mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    If the tokenizer has no decoder, tokens are joined with spaces. With the byte-level decoder,
    their underlying bytes are concatenated and invalid UTF-8 becomes U+FFFD. Special tokens are
    kept, unknown ids are skipped, and null decodes to an empty string.
    """
    spec = json.loads(Path(tokenizer).read_text(encoding="utf-8"))
    _require_supported(spec)
    decode_table = tokens.sparkSession.sparkContext.broadcast(_build_decode_table(spec))
    tokens = tokens.drop("text")
    schema = tokens.withColumn("text", lit(None).cast("string")).schema
    return tokens.mapInArrow(
        partial(_decode_batches, decode_table, bool(spec["decoder"])), schema
    )


def apply_merges(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on a tie, in O(n log n).

    The symbols form a doubly linked list, and a priority queue holds the candidate merges. An entry
    is skipped as stale if either of its symbols has since been merged with another.
    """
    queue = [
        (merge, index)
        for index, pair in enumerate(pairwise(symbols))
        if (merge := merges.get(pair))
    ]
    heapify(queue)
    # The trailing None is a sentinel for both ends, since index -1 also refers to it.
    symbols = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    while queue:
        merge, index = heappop(queue)
        successor = next_index[index]
        if merges.get((symbols[index], symbols[successor])) is not merge:
            continue
        merged = merge[1]
        left = prev_index[index]
        right = next_index[successor]
        symbols[index], symbols[successor] = merged, None
        next_index[index], prev_index[right] = right, index
        if merge := merges.get((symbols[left], merged)):
            heappush(queue, (merge, left))
        if merge := merges.get((merged, symbols[right])):
            heappush(queue, (merge, index))
    return [symbol for symbol in symbols if symbol is not None]


def merge_engine(file: str) -> Callable[[list[str]], Iterable[list[int]]]:
    """Build an encoding function backed by :func:`apply_merges`. Implements :data:`Engine`."""
    spec = json.loads(file)
    pre_tokenize = _build_pre_tokenizer(spec)
    vocabulary = spec["model"]["vocab"]
    word_suffix = spec["model"].get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = {
        (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")

    @lru_cache(maxsize=1 << 16)
    def encode_piece(piece: str) -> list[int]:
        symbols = map(vocabulary.get, [*piece[:-1], piece[-1:] + word_suffix])
        return apply_merges(
            [symbol for symbol in symbols if symbol is not None], merges
        )

    def encode_text(text: str) -> list[int]:
        ids = []
        for segment in special_regex.split(text):
            if segment in special_tokens:
                ids.append(special_tokens[segment])
            elif segment:
                for piece in pre_tokenize(segment):
                    ids += encode_piece(piece)
        return ids

    return partial(map, encode_text)


def library_engine(file: str) -> Callable[[list[str]], Iterable[list[int]]]:
    """Build an encoding function that calls ``tokenizers`` per text. Implements :data:`Engine`."""
    tokenizer = Tokenizer.from_str(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_without_offsets = partial(
        tokenizer.encode_batch_fast, add_special_tokens=False
    )
    return lambda texts: (encode_without_offsets([text])[0].ids for text in texts)


class TextEncoder:
    """Batch text encoder that caches token ids per word if the tokenizer drops whitespace."""

    def __init__(self, file: str, engine: Engine) -> None:
        self._engine = engine(file)
        self._by_word = _drops_whitespace(json.loads(file))
        (self._marker,) = self._engine([_MARKER])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text."""
        if self._by_word:
            words = WordIndex(texts)
            units, counts = words.values(), words.counts
        else:
            units = from_byte_buffer(*to_byte_buffer(texts))
            counts = np.ones(len(texts), np.int64)
        units = units.dictionary_encode()
        data, offsets = to_byte_buffer(
            self._look_up(units.dictionary).take(units.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[lengths_to_offsets(counts)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, distinct_units: pa.Array) -> pa.Array:
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._known, distinct_units).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_units), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = distinct_units.filter(cache_indices < 0)
        units = [unit.decode(errors="replace") for unit in cache_misses.to_pylist()]
        starts = range(0, len(units), _WORDS_PER_CALL)
        encoded = [
            self._encode_new(units[start : start + _WORDS_PER_CALL]) for start in starts
        ]
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_new(self, units: list[str]) -> pa.Array:
        """Encode uncached units, falling back to one at a time if any contains the marker's id."""
        if self._by_word and len(self._marker) == 1:
            ids = np.array(
                *self._engine([f" {_MARKER} ".join([*units, ""])]), TOKEN_ID_DTYPE
            )
            ends = np.flatnonzero(ids == self._marker[0])
            if len(ends) == len(units):
                return from_byte_buffer(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
        encoded = list(self._engine(units))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        return from_byte_buffer(ids, lengths_to_offsets([*map(len, encoded)]))

    def _forget(self) -> None:
        self._known = self._ids = pa.array([], pa.large_binary())


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. It is a few megabytes for any corpus size."""
    return spark.sparkContext.broadcast(
        {"file": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer_broadcast: Broadcast, engine: Engine) -> TextEncoder:
    """Return this Python worker's encoder, cached in the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = TextEncoder(
            tokenizer_broadcast.value["file"], engine
        )
    return tokenizer_broadcast.value["encoder"]


def _build_pre_tokenizer(spec: dict) -> Callable[[str], list[str]]:
    """Build a function that splits text into pieces with the spec's normaliser and pre-tokenizer."""
    minimal_spec = {
        **spec,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(minimal_spec))
    normalize = tokenizer.normalizer.normalize_str if spec["normalizer"] else str
    if not spec["pre_tokenizer"]:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [piece for piece, _ in pre_tokenize(normalize(text))]


def _drops_whitespace(spec: dict) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the whole text."""
    if any(re.search(r"\s", token["content"]) for token in spec["added_tokens"]):
        return False
    pre_tokenize = _build_pre_tokenizer(spec)
    sample_text = " It's  a\tb\n\n1\r\n2\v,\f. c "
    return pre_tokenize(sample_text) == [
        piece for word in sample_text.split() for piece in pre_tokenize(word)
    ]


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    options = [
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ]
    flags = ["single_word", "lstrip", "rstrip", "normalized"]
    unsupported = {name for name in options if model.get(name)}
    unsupported |= {
        flag for token in spec["added_tokens"] for flag in flags if token[flag]
    }
    unsupported |= {model["type"], decoder["type"]} - {"BPE", "ByteLevel"}
    if unsupported:
        raise ValueError(
            f"unsupported in a tokenizer file: {', '.join(sorted(unsupported))}"
        )


def _build_decode_table(spec: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with nulls for unused ids and a trailing null."""
    # Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 onwards.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    for token, token_id in spec["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            raw_bytes = spec["decoder"] and token.translate(codepoint_to_byte).encode(
                "latin-1"
            )
            id_to_bytes[token_id] = raw_bytes or token.encode()
    return pa.array(
        map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
    )


def _decode_batches(
    spellings: Broadcast, byte_level: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["token_ids"])
        token_bytes = spellings.value.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(spellings.value) - 1)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        if token_bytes.null_count:
            offsets = lengths_to_offsets(np.asarray(token_bytes.is_valid()))[offsets]
        texts = concat_binary_runs(
            token_bytes.drop_null(), offsets, b"" if byte_level else b" "
        )
        if byte_level:
            texts = pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
        yield batch.append_column("text", texts.cast(pa.string()))
