"""Test encoding against SentencePiece and a reference BPE encoder, and check lossless round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_edge_case_docs,
    create_docs_df,
    random_text,
    with_clashing_columns,
)
from tillhouse.llm.arrays import mix64
from tillhouse.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode,
    encode_documents,
    pair_keys,
)

FRAGMENTS = [
    " ",
    "   ",
    "the",
    "ing",
    "a" * 70,
    "-" * 9,
    "é",
    "\n",
    "\0",
    "😀",
    "𝔘",
    "<s>",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=8).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_encode(processor, text, key, dropout):
    """Encode with naive BPE dropout, rescanning the whole text for the best merge at each step."""
    piece_to_id = processor.piece_to_id
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    dropped_merges = set()
    while candidates := [
        (-processor.get_score(piece_to_id(left[1] + right[1])), n, left, right)
        for n, (left, right) in enumerate(zip(symbols, symbols[1:]))
        if piece_to_id(left[1] + right[1]) > 258 and (left, right) not in dropped_merges
    ]:
        _, n, left, right = min(candidates)
        pair_key = pair_keys(
            np.array([piece_to_id(left[1])]), piece_to_id(right[1])
        ).view(np.uint64)
        draw = mix64(mix64(mix64(np.array([key])) + np.uint64(left[0])) + pair_key)[
            0
        ] >> np.uint64(32)
        if draw < round(dropout * 2**32):
            dropped_merges.add((left, right))
        else:
            symbols[n : n + 2] = [(left[0], left[1] + right[1])]
    symbol_pieces = [
        [p] if piece_to_id(p) else [f"<0x{byte:02X}>" for byte in p.encode()]
        for _, p in symbols
    ]
    return [piece_to_id(piece) for pieces in symbol_pieces for piece in pieces]


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, max_size=5), st.sampled_from([0.1, 0.5, 1.0]))
def test_encoding_matches_sentencepiece_and_reference_encoder(
    model, library, texts, dropout
):
    texts = [text.replace("▁", "") for text in texts]
    text_array = pa.array(texts, pa.string())
    keys = np.arange(len(texts))
    assert model.encode(text_array, keys, 0).to_pylist() == [
        library.encode(text) for text in texts
    ]
    expected = [
        reference_encode(library, text, key, dropout) for key, text in enumerate(texts)
    ]
    assert model.encode(text_array, keys, dropout).to_pylist() == expected


def test_round_trip_is_lossless_and_independent_of_partitioning(spark, model):
    extra_docs = [
        (5000, random_text(random.Random(0), 100_000)),
        (5001, "a" * 5000),
        (5002, " ▁ a▁ "),
    ]
    docs_df = with_clashing_columns(
        create_docs_df(spark, make_edge_case_docs() + extra_docs)
    )

    def encode_and_decode(df):
        encoded_df = encode_documents(df, model, dropout=0.2)
        decoded_col = decode(model, col("token_ids")).alias("decoded")
        return encoded_df.select(
            "doc_id", "text", "token_ids", "n_tokens", decoded_col
        ).collect()

    results = encode_and_decode(docs_df)
    assert all(row.decoded == row.text for row in results)
    assert {row.text: row.n_tokens for row in results if not row.text} == {
        None: None,
        "": 0,
    }
    assert sorted(map(str, results)) == sorted(
        map(str, encode_and_decode(docs_df.repartition(3)))
    )


def test_seed_changes_tokens_and_higher_dropout_increases_token_count(spark, model):
    docs_df = create_docs_df(
        spark, [(1, "Unbelievable internationalization everywhere. " * 20)]
    )

    def tokenize(dropout, seed):
        return tuple(encode_documents(docs_df, model, dropout, seed).first().token_ids)

    assert len({tokenize(0.1, seed) for seed in range(3)}) == 3
    assert (
        len(tokenize(0, 0))
        < len(tokenize(0.1, 0))
        < len(tokenize(0.5, 0))
        < len(tokenize(1, 0))
        == 921
    )


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(
    spark, model, library
):
    ids = [
        1,
        *library.encode("so far"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    ids_df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert ids_df.select(decode(model, col("ids"))).first()[0] == "so far�"


def test_handles_empty_input(spark, model):
    assert encode_documents(create_docs_df(spark, []), model).collect() == []
