"""Tests for the trie encoder against a reference BPE implementation and the ``tokenizers`` library."""

import itertools
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldstack.llm import bpe
from foldstack.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from foldstack.llm.pieces import (
    TextEncoder,
    split_into_pieces,
    can_split_at_words,
    read_tokenizer,
    build_word_splitter,
    broadcast_encoder,
)
from tests.llm.texts import make_partitioned_df

FRAGMENTS = [
    *"ab Z9 .,;:!?'\"<>|-\n\t\r\x0b\x00",
    *(" ", " ", "the", "'s", "'LL", "ing", "aaaa", "<|endoftext|>", "</w>"),
    *(
        "é",
        "é",
        "́",
        "İ",
        "Σ",
        "ß",
        " ",
        "\u0085",
        " ",
        "　",
        "漢",
        "한",
        "ᅡ",
        "🙂",
        "٣",
        "ก",
    ),
]


def make_fuzz_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(itertools.pairwise(symbols))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_trie_encoder_matches_reference_on_all_short_words(suffix):
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in itertools.product("ab", repeat=size)
    ]
    for rng in map(random.Random, range(25)):
        tokens, merges = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"])), []
        while len(merges) < 14:
            left = rng.choice([token for token in tokens if "<" not in token])
            right = rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        tables = bpe.build_merge_tables(
            {
                "type": "BPE",
                "vocab": vocabulary,
                "merges": merges,
                "end_of_word_suffix": suffix,
            }
        )
        for word, ids in bpe.TrieEncoder(**tables).encode(words).items():
            assert [tokens[token_id] for token_id in ids] == reference_bpe_merge(
                [*word[:-1], word[-1] + suffix], merges
            )


def test_split_into_pieces_is_lossless():
    texts = make_fuzz_texts(500)
    assert [
        "".join(pieces)
        for pieces in split_into_pieces(pa.array(["x", *texts])[1:]).to_pylist()
    ] == texts


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_splits_around_newlines_align_with_word_boundaries(name):
    split = build_word_splitter(Tokenizer.from_str(read_tokenizer(name)))
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("sé.' \n", repeat=size)
    ]
    for text, pieces in zip(texts, split_into_pieces(pa.array(texts)).to_pylist()):
        assert [word for piece in pieces for word in split(piece)] == split(
            text
        ), ascii(text)


def test_empty_cache_slot_matches_no_piece():
    encoder = TextEncoder(
        lambda pieces: map(str.encode, pieces), at_words=True, slot_bits=4
    )
    assert encoder(pa.array(["\0" * 30, "", "\0" * 24])).to_pylist() == [
        [0] * 30,
        [],
        [0] * 24,
    ]


def test_cache_collisions_do_not_corrupt_encoding():
    encoder = TextEncoder(
        lambda pieces: map(str.encode, pieces), at_words=True, slot_bits=4, pool_ids=900
    )
    texts = [
        *make_fuzz_texts(600),
        *(
            "a" * length + suffix
            for length in range(20, 27)
            for suffix in ("", "\0", "b")
        ),
    ]
    for start in [
        *range(0, len(texts), 7),
        len(texts),
        len(texts) - 21,
        len(texts) - 20,
    ]:
        batch = texts[start : start + 20]
        assert list(
            map(bytes, encoder(pa.array(batch, pa.string())).to_pylist())
        ) == list(map(str.encode, batch))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_tokenizers_library_on_fuzz_texts(spark, name):
    config = read_tokenizer(name)
    texts = make_fuzz_texts(6_000)
    tokenizer = Tokenizer.from_str(config)
    encoded_df = bpe.encode_documents(
        make_partitioned_df(spark, enumerate(texts)), config
    )
    decoded_df = encoded_df.select(
        "*", bpe.decode(F.col("ids"), config), bpe.decode(F.reverse("ids"), config)
    )
    assert can_split_at_words(tokenizer)
    for doc_id, ids, text, reversed_text in decoded_df.collect():
        assert (
            ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        ), ascii(texts[doc_id])
        assert [text, reversed_text] == tokenizer.decode_batch(
            [ids, ids[::-1]], skip_special_tokens=False
        )
        assert text == texts[doc_id] or name == WORD_TOKENIZER


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(spark):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert not can_split_at_words(tokenizer)
    encoded_df = bpe.encode_documents(
        make_partitioned_df(spark, [(1, "Yes, we do.")]), json.dumps(config)
    )
    assert encoded_df.collect() == [(1, tokenizer.encode("Yes, we do.").ids)]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="Only BPE"):
        bpe.build_merge_tables({"type": "BPE", "dropout": 0.1})
    with pytest.raises(ValueError, match="comes before"):
        bpe.build_merge_tables(
            {
                "type": "BPE",
                "vocab": {"a": 0, "aa": 1, "aaa": 2},
                "merges": ["aa a", "a a"],
            }
        )


def test_worker_reuses_encoder_across_tasks(spark):
    build_count = spark.sparkContext.accumulator(0)
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    get_encoder = broadcast_encoder(spark, build_count.add, (1,), at_words=True)

    def load_encoder(batches):
        get_encoder()
        return batches

    spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        load_encoder, "id long"
    ).collect()
    assert 0 < build_count.value < num_tasks
