"""Byte-pair encoding (BPE) over a trie of distinct words, and decoding.

Dropping the last token of an encoding leaves the encoding of a shorter prefix. The state of a prefix is therefore just
its last token, and the state of the next longer prefix is the unique token that ends there and is compatible with the
state at its start position. A depth-first traversal of the trie keeps these states on a stack, so each prefix is
encoded once no matter how many words share it. Encoding time is linear in word length.

Each worker encodes the words it hasn't seen yet, with no shuffle. The ``tokenizers`` library is used only for
normalization and pre-tokenization, so that words follow its Unicode tables exactly.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldstack.llm.batches import Batches, iter_block_slices, map_batches
from foldstack.llm.corpus import text_or_empty
from foldstack.llm.pieces import (
    PieceEncoder,
    can_split_at_words,
    build_plain_word_normalizer,
    build_word_splitter,
    broadcast_encoder,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Adjacent pieces share prefixes once sorted, and a small trie fits in the CPU cache.
_PIECES_PER_TRIE = 256
_CACHED_STEPS = 2**15
_CACHED_PAIRS = 80_000
_WORD = ""


def _stay_apart(
    left: int, right: int, ranks: Mapping, origins: Mapping, until: float = math.inf
) -> bool:
    """Return whether no merge ranked below ``until`` crosses the boundary while two adjacent tokens are built.

    Undoes the tokens' merges in reverse order. Each pair exposed at the boundary would have merged if it ranked before
    the merge that consumed either of its tokens. On equal ranks, the leftmost merge is applied first.
    """
    while ranks.get((left, right), math.inf) >= until:
        left_rank, _, left_edge = origins[left]
        right_rank, right_edge, _ = origins[right]
        if left_rank > right_rank:
            left, until = left_edge, left_rank
        elif right_rank >= 0:
            right, until = right_edge, right_rank + 1
        else:
            return True
    return False


def build_merge_tables(model: Mapping) -> dict:
    """Build the :class:`TrieEncoder` arguments from the ``model`` section of a tokenizer file.

    Tokens that are unreachable because an earlier merge always takes precedence are omitted.
    """
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"Only BPE models without any of {_UNSUPPORTED_OPTIONS} are supported"
        )
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    ranks = {
        (vocabulary[left], vocabulary[right]): rank
        for rank, (left, right) in enumerate(merges)
    }
    ids = {
        token: token_id
        for token, token_id in vocabulary.items()
        if len(token.removesuffix(suffix)) == 1
    }
    origins = dict.fromkeys(ids.values(), (-1, None, None))
    seen_tokens = set(ids)
    for rank, (left, right) in enumerate(merges):
        if left not in seen_tokens or right not in seen_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before one that makes its parts"
            )
        seen_tokens.add(left + right)
        if (
            left in ids
            and right in ids
            and _stay_apart(ids[left], ids[right], ranks, origins, until=rank)
        ):
            ids[left + right] = vocabulary[left + right]
            origins[ids[left + right]] = (rank, ids[left], ids[right])
    return {"ids": ids, "ranks": ranks, "origins": origins, "suffix": suffix}


def _step(
    tail: str, symbol: str, ids: Mapping[str, int], starts: set[str]
) -> tuple[str, tuple[tuple[int, int], ...]]:
    """Return the next tail and the ``(id, length)`` of each token ending at ``symbol``, longest first.

    The tail is the longest suffix of the input so far that is in ``starts``, the set of proper token prefixes.
    """
    suffixes = [tail[offset:] + symbol for offset in range(len(tail) + 1)]
    tokens = tuple(
        (ids[suffix], len(suffixes) - offset)
        for offset, suffix in enumerate(suffixes)
        if suffix in ids
    )
    return next((suffix for suffix in suffixes if suffix in starts), ""), tokens


class TrieEncoder:
    """BPE encoder for normalized words.

    ``origins`` maps each token id to its merge rank and the two merged ids. ``suffix`` is the end-of-word marker.
    """

    def __init__(
        self, ids: Mapping[str, int], ranks: Mapping, origins: Mapping, suffix: str
    ):
        self._ids, self._suffix = ids, suffix
        prefixes = {
            token[:end]
            for token in ids
            for end in range(len(token.removesuffix(suffix)))
        }
        self._step = lru_cache(_CACHED_STEPS)(partial(_step, ids=ids, starts=prefixes))
        self._stay_apart = lru_cache(_CACHED_PAIRS)(
            partial(_stay_apart, ranks=ranks, origins=origins)
        )

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts keyed by symbol. As in ``tokenizers``, out-of-vocabulary symbols are skipped."""
        root = {}
        for word in words:
            node = root
            for symbol in (*word[:-1], word[-1:] + self._suffix):
                if symbol in self._ids:
                    node = node.setdefault(symbol, {})
            node.setdefault(_WORD, []).append(word)
        return root

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each word."""
        # For each prefix on the path to the current node, track its last token and that token's start depth.
        encoded, states = {}, [(-1, 0)]
        stack = [(1, "", symbol, child) for symbol, child in self._trie(words).items()]
        while stack:
            depth, tail, symbol, node = stack.pop()
            del states[depth:]
            if symbol == _WORD:
                encoded.update(dict.fromkeys(node, _backtrack_token_ids(states)))
                continue
            tail, candidates = self._step(tail, symbol)
            for token_id, length in candidates:
                if length == depth or self._stay_apart(
                    states[depth - length][0], token_id
                ):
                    break
            states.append((token_id, depth - length))
            for symbol, child in node.items():
                stack.append((depth + 1, tail, symbol, child))
        return encoded


def _backtrack_token_ids(states: list[tuple[int, int]]) -> list[int]:
    ids, end = [], len(states) - 1
    while end:
        token_id, end = states[end]
        ids.append(token_id)
    return ids[::-1]


def _build_piece_encoder(
    tables: Mapping, splitter_json: str, specials: Mapping[str, int]
) -> PieceEncoder:
    """Build a trie-based piece encoder. Special tokens are matched before normalization."""
    splitter = Tokenizer.from_str(splitter_json)
    trie = TrieEncoder(**tables)
    split = build_word_splitter(splitter)
    normalize = build_plain_word_normalizer(splitter)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
    )
    special_ids = {token_id: [token_id] for token_id in specials.values()}

    def pre_tokenize(piece: str) -> list[str | int]:
        if word := normalize(piece):
            return [word]
        parts = special_pattern.split(piece)
        return [
            unit
            for part in parts
            for unit in ([specials[part]] if part in specials else split(part))
        ]

    def encode(pieces: list[str]) -> Iterator[tuple[int, ...]]:
        ordered, encoded = sorted(pieces), {}
        for block in iter_block_slices(len(ordered), _PIECES_PER_TRIE):
            parsed = list(map(pre_tokenize, ordered[block]))
            ids = (
                trie.encode(set(chain.from_iterable(parsed)) - special_ids.keys())
                | special_ids
            )
            encoded.update(
                zip(
                    ordered[block],
                    [
                        tuple(chain.from_iterable(map(ids.get, units)))
                        for units in parsed
                    ],
                )
            )
        return map(encoded.get, pieces)

    return encode


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode the full text of each row into ``doc_id`` and ``ids``, matching the ``tokenizers`` library.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to their ids. Null or
    empty text produces an empty array. Rows with a null or duplicate ``doc_id`` are encoded like any other.
    """
    config = json.loads(tokenizer_json)
    added_tokens = config.get("added_tokens", [])
    if any(
        token.get(option)
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    ):
        raise ValueError(
            "Only added tokens that are matched as they are written are supported"
        )
    specials = {token["content"]: token["id"] for token in added_tokens}
    splitter_json = json.dumps(
        config | {"model": {"type": "BPE", "vocab": specials, "merges": []}}
    )
    split_at_words = can_split_at_words(Tokenizer.from_str(splitter_json))
    encoder_args = (build_merge_tables(config["model"]), splitter_json, specials)
    get_encoder = broadcast_encoder(
        docs.sparkSession, _build_piece_encoder, encoder_args, split_at_words
    )

    def encode_batches(batches: Batches) -> Batches:
        encode_texts = get_encoder()
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode_texts(batch["text"])}
            )

    input_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_batches(input_df, encode_batches, "doc_id bigint, ids array<int>")


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def decode(ids: Column, tokenizer_json: str) -> Column:
    """Decode an array of token ids to text, including special tokens, matching the ``tokenizers`` library.

    Without a decoder, tokens are joined with spaces; a byte-level decoder restores the bytes. Unknown ids are
    skipped, an empty array produces an empty string, and null stays null.
    """
    config = json.loads(tokenizer_json)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {
        token["id"]: token["content"] for token in config.get("added_tokens", [])
    }

    def join_tokens(tokens: Mapping[int, str], separator: str) -> Column:
        tokens_json = json.dumps(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
        )
        lookup = F.from_json(F.lit(tokens_json), "array<string>")
        return F.array_join(
            F.transform(ids, lambda token_id: F.get(lookup, token_id)), separator
        )

    if config.get("decoder") is None:
        return join_tokens(id_to_token, " ").alias("text")
    if config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"The decoder {config['decoder']['type']} is not supported")
    alphabet = _byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )

    hex_digits = join_tokens(
        {token_id: to_bytes(token).hex() for token_id, token in id_to_token.items()}, ""
    )
    return F.make_valid_utf8(F.unhex(hex_digits).cast("string")).alias("text")
