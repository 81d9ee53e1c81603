"""Tokenization with a per-worker cache, so that each worker encodes a distinct piece of text roughly once.

Tokenizers that pre-tokenize text into words never emit a token that crosses a word boundary. Splitting at a subset of
those boundaries first therefore leaves the output unchanged, and pieces repeat so often that most are cache hits.
"""

import gc
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldstack.llm.batches import (
    iter_block_slices,
    expand_ranges,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
)

PieceEncoder = Callable[[list[str]], Iterable[Sequence[int]]]

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Never split on characters used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>|_/")
_UNSPLIT_SPECIAL_TOKEN = re.compile(r"<[\w|/]*>")
_ENDS_WORD = np.isin(np.arange(256), list(_ALPHANUMERIC))
_FOLLOWS_WORD = np.isin(np.arange(256), list(f" \n{_PUNCTUATION}".encode())).tobytes()
# None of these bytes starts a whitespace character in UTF-8.
_BEGINS_WORD = np.isin(
    np.arange(256), [*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PROBE_TEXT = "It's 12, or  3.5; Été: où?\n\n Yes!! ok \n end\nSo.\nÀ \n7\n\nb\r\n"
_PROBE_TEXT += "".join(f"a{char}1{char}" for char in _PUNCTUATION)
# Latin, Greek and Cyrillic letters, none of which combines with an adjacent letter during normalization.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x180), *range(0x391, 0x3CA), *range(0x410, 0x450)]),
    )
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def build_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that splits text into words using the tokenizer's normalizer and pre-tokenizer."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if not tokenizer.pre_tokenizer:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def build_plain_word_normalizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Return a :func:`build_word_splitter` fast path for words of common letters with an optional leading space.

    The returned function normalizes a word one character at a time. It returns ``None`` for any other piece, and for
    every piece if per-character normalization does not match the tokenizer's behavior.
    """
    split = build_word_splitter(tokenizer)
    letters = "".join(letter for letter in _LETTERS if len(split(letter)) == 1)
    char_map = {ord(char): "".join(split(char)) for char in f" {letters}"}
    if not can_split_at_words(tokenizer) or any(
        split(w) != [w.translate(char_map)] for w in (letters, f" {letters}")
    ):
        return lambda piece: None
    is_plain = re.compile(f" ?[{letters}]+").fullmatch
    return lambda piece: is_plain(piece) and piece.translate(char_map)


def split_into_pieces(texts: pa.Array, at_words: bool = True) -> pa.ListArray:
    """Split texts between a word and its punctuation, and before a space or around a newline that precedes a word.

    The split is lossless.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        positions = (
            np.flatnonzero(
                np.frombuffer(data[1:-1].tobytes().translate(_FOLLOWS_WORD), bool)
            )
            + 1
        )
        delimiters = data.take(positions)
        precedes_word = _BEGINS_WORD.take(data.take(positions + 1))
        is_boundary[positions] = _ENDS_WORD.take(data.take(positions - 1)) | (
            (delimiters == ord(" ")) & precedes_word
        )
        line_ends = positions[(delimiters == ord("\n")) & precedes_word]
        is_boundary[line_ends] = is_boundary[line_ends + 1] = True
        # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(pieces, np.searchsorted(boundaries, offsets))


def can_split_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether every kind of split point is a tokenizer word boundary and no added token could be affected."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    tokens_are_safe = all(
        _UNSPLIT_SPECIAL_TOKEN.fullmatch(t.content)
        and not (t.lstrip or t.rstrip or t.single_word)
        for t in added_tokens
    )
    split = build_word_splitter(tokenizer)
    pieces = split_into_pieces(pa.array([_PROBE_TEXT]))[0].as_py()
    return tokens_are_safe and split(_PROBE_TEXT) == [
        word for piece in pieces for word in split(piece)
    ]


class TextEncoder:
    """Batch text encoder that wraps a piece encoder in a fixed-size, direct-mapped cache with vectorized lookups.

    A piece shorter than 24 bytes hashes to a single slot, which stores its bytes next to the location of its token ids
    in a pool. A colliding piece evicts the existing entry, and the cache is cleared when the pool is full. Longer
    pieces are encoded once per batch.
    """

    _KEY_BYTES = 24
    # Sentinel for empty slots. Only an empty piece would have this key, and pieces are never empty.
    _VACANT = np.uint64(2**64 - 1)
    # Sized so that the working arrays fit in the CPU cache.
    _PIECES_PER_STEP = 2**13

    def __init__(
        self,
        encode: PieceEncoder,
        at_words: bool,
        slot_bits: int = 21,
        pool_ids: int = 2**23,
    ):
        self._encode = encode
        self._at_words = at_words
        self._slot_bits = slot_bits
        self._table = np.full((2**slot_bits, self._KEY_BYTES // 8 + 1), self._VACANT)
        self._filling = np.triu(
            np.full((self._KEY_BYTES + 1, self._KEY_BYTES), 0xFF, np.uint8)
        ).view(np.uint64)
        self._pool = np.empty(pool_ids, np.int32)
        self._pool_ids = pool_ids
        self._used = 0

    def _keys_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key and slot. Keys are the leading bytes padded with 0xFF, unused in UTF-8."""
        data, offsets = flatten_bytes(pieces)
        padded = np.concatenate([data, np.zeros(self._KEY_BYTES, np.uint8)])
        byte_windows = np.ndarray(len(data), f"V{self._KEY_BYTES}", padded, strides=1)
        keys = (
            byte_windows[offsets[:-1]].view(np.uint64).reshape(-1, self._KEY_BYTES // 8)
        )
        keys |= self._filling.take(np.diff(offsets), axis=0, mode="clip")
        slots = mix64(keys[:, 0] + mix64(keys[:, 1] + 3 * keys[:, 2])) >> (
            64 - self._slot_bits
        )
        return keys, slots.view(np.int64)

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's (start, length) range in the token id pool, and the indices of the cache misses."""
        ranges = np.empty(len(pieces), np.uint64)
        is_miss = np.empty(len(pieces), bool)
        for block in iter_block_slices(len(pieces), self._PIECES_PER_STEP):
            keys, slots = self._keys_of(pieces[block])
            cached = self._table.take(slots, axis=0)
            is_miss[block] = (
                (cached[:, 0] != keys[:, 0])
                | (cached[:, 1] != keys[:, 1])
                | (cached[:, 2] != keys[:, 2])
            )
            ranges[block] = cached[:, 3]
        return ranges.view(np.int32).reshape(-1, 2), np.flatnonzero(is_miss)

    def _remember(self, pieces: pa.Array, ranges: np.ndarray) -> None:
        keys, slots = self._keys_of(pieces)
        cacheable = np.flatnonzero(np.diff(flatten_bytes(pieces)[1]) < self._KEY_BYTES)
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._table[unique_slots] = np.hstack([keys, ranges.view(np.uint64)])[
            cacheable[first_indices]
        ]

    def _add_to_pool(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces, append their token ids to the pool, and return each piece's (start, length) range."""
        # Release each list as soon as it is copied. Keeping thousands alive would trigger garbage collection.
        token_ids, ends = array("i"), [0]
        for encoded in self._encode(pieces):
            token_ids.extend(encoded)
            ends.append(len(token_ids))
        offsets = self._used + np.array(ends)
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, offsets[-1] - len(self._pool)))
        self._pool[self._used : offsets[-1]] = token_ids
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], np.diff(offsets)]).astype(np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self._used >= self._pool_ids:
            self._table[:], self._used = self._VACANT, 0
        pieces = split_into_pieces(texts, self._at_words)
        ranges, miss_indices = self._look_up(pieces.values)
        uncached = pieces.values.take(miss_indices).dictionary_encode()
        new_ranges = self._add_to_pool(
            uncached.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        self._remember(uncached.dictionary, new_ranges)
        ranges[miss_indices] = new_ranges[uncached.indices]
        return to_list_array(
            self._pool.take(expand_ranges(*ranges.T)),
            lengths_to_offsets(ranges[:, 1])[pieces.offsets],
        )


def broadcast_encoder(
    spark: SparkSession,
    factory: Callable[..., PieceEncoder],
    factory_args: tuple,
    at_words: bool,
) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to get their worker's encoder, which wraps ``factory(*factory_args)``.

    Workers reuse broadcast values across tasks, so storing the encoder in one preserves its cache.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": factory_args})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast_state.value:
            # Free memory left on this worker by earlier jobs before allocating a new cache.
            gc.collect()
            pa.default_memory_pool().release_unused()
            broadcast_state.value["encoder"] = TextEncoder(
                factory(*broadcast_state.value["arguments"]), at_words
            )
        return broadcast_state.value["encoder"]

    return get_encoder
