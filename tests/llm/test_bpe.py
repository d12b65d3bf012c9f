"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from jobdeck.llm import bpe
from jobdeck.llm.merges import MergeTransducer, sufficient_lookahead
from jobdeck.llm.queries import tokenizer_path
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    drop_null_ids,
    make_doc_rows,
    generate_text,
)

TOKENIZER_EDGE_CASES = [
    "It's we'll I'M 'tis !'s 2024 ½² aaaaaaa !!!!!!!!!",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "é ́e Å ΣΑΣ ẞ 漢字かな交じり文 한글 \x85 \x1c ​ ﻿",
    " ".join(f"{chr(codepoint)} a{chr(codepoint)}'s" for codepoint in range(0x400)),
    "".join(random.Random(1).choices(string.ascii_lowercase, k=12_000)),
    "a" * 9001 + "é" * 5000 + "ha" * 4000,
    *(text for text in EDGE_CASE_TEXTS if text is not None),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def check(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    reference = Tokenizer.from_file(path)
    encoder = bpe.Encoder(path)
    decoder = bpe.Decoder(path)

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert decoder.decode(ids, offsets) == [
            reference.decode(token_ids, skip_special_tokens=False)
            for token_ids in expected
        ]

    return assert_matches_reference


def test_matches_reference_on_edge_cases(check):
    check(TOKENIZER_EDGE_CASES)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab'sé İ1\n<|>"), max_size=5))
def test_matches_reference_on_arbitrary_text(check, texts):
    check(texts)


def test_lookahead_covers_full_merge_chain():
    assert sufficient_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1


@pytest.mark.parametrize("seed", range(25))
def test_minimum_window_matches_whole_word_tokenization(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    for _ in range(12):
        candidates = [
            pair
            for pair in product(tokens, repeat=2)
            if "".join(pair) not in tokens and len("".join(pair)) < 5
        ]
        merges.append(rng.choice(candidates))
        tokens.append("".join(merges[-1]))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    transducer = MergeTransducer(vocabulary, merges, alphabet="abc", word_end="")
    transducer.window = transducer.lookahead + max(map(len, tokens))
    word = rng.choices(range(3), k=400)
    expected = BPE(vocabulary, merges).tokenize(
        "".join("abc"[letter] for letter in word)
    )
    assert transducer.encode(np.array(word), np.array([0, 400]))[0].tolist() == [
        token.id for token in expected
    ]


def test_rejects_merge_that_depends_on_later_merge():
    with pytest.raises(ValueError, match="later merge"):
        MergeTransducer({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], "a", "")


def test_streaming_decoder_buffers_incomplete_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    decoder = bpe.Decoder(path)
    ids = np.array(reference.encode("a𒀀").ids)
    assert [text for text in decoder.stream(ids[:, None]) if text] == ["a", "𒀀"]
    corrupt_ids = np.random.default_rng(0).choice([*range(256), 50_256, 99_999], 2000)
    assert "".join(decoder.stream(corrupt_ids[:, None])) == reference.decode(
        corrupt_ids.tolist(), skip_special_tokens=False
    )


def test_encodes_and_decodes_dataframe_row_by_row(spark, crowded):
    rows = make_doc_rows([*TOKENIZER_EDGE_CASES[:3], generate_text("long", 30_000)])
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in drop_null_ids(rows):
        ids = reference.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes(),
                reference.decode(ids, False),
            )
        )
    encoded_df = bpe.encode(
        make_docs_df(spark, rows), tokenizer_path(), with_decoded=True
    )
    assert_rows(encoded_df, expected)
    assert_rows(
        bpe.decode(encoded_df, tokenizer_path()), [(row[0], row[3]) for row in expected]
    )
    assert "hashpartitioning" not in get_physical_plan(encoded_df)


def test_readable_decoding_restores_words(spark):
    encoded_df = bpe.encode(
        make_docs_df(spark, [(1, "Café  olé, 世界"), (2, None)]), tokenizer_path()
    )
    assert_rows(
        bpe.decode(encoded_df, tokenizer_path(), readable=True),
        [(1, "café olé , 世界 "), (2, "")],
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    encoded_df = bpe.encode(
        spark.sql("SELECT 1 AS doc_id, string(X'6120FF') AS text"), tokenizer_path()
    )
    assert_rows(
        bpe.decode(encoded_df, tokenizer_path(), readable=True),
        [(1, "a \N{REPLACEMENT CHARACTER} ")],
    )
