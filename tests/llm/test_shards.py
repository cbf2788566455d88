"""Tests for column packing and shard exchanges, with and without relays."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import bag
from tests.llm.corpus import create_docs_df
from tests.work_done import work_of
from tillhouse.llm import shards
from tillhouse.llm.arrays import TokenizedTexts
from tillhouse.llm.packing import pack_parts, unpack_and_concat
from tillhouse.sources.scratch import Workspace


@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.binary()), min_size=1),
    st.data(),
)
def test_packed_columns_round_trip(rows, data):
    numbers = np.array([row[0] for row in rows])
    texts = pa.array([row[1] for row in rows])
    columns = [numbers, np.sort(numbers), np.sort(numbers.view(np.uint64)), texts]
    offsets = sorted({0, len(rows)} | data.draw(st.sets(st.integers(0, len(rows)))))
    restored, restored_offsets = unpack_and_concat(pack_parts(columns, offsets))
    assert [c.tolist() for c in restored] == [
        c.tolist() for c in columns
    ] and restored_offsets == offsets


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aAZé\0@[") | st.text() | st.none()))
def test_tokenization_and_case_folding_are_ascii_only(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), fold_case=True)
    expected = [(text or "").encode().lower().split() for text in texts]
    phrases = words.phrases(words.firsts[:-1], words.counts).to_pylist()
    assert [phrase.split() for phrase in phrases] == expected
    tokens = sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(words.hashes()))
        == len(set(tokens))
    )


@pytest.mark.parametrize(("fan_out_bits", "most_messages"), [(8, 36_000), (3, 8_000)])
def test_exchange_routes_each_response_to_its_record(
    spark, tmp_path, monkeypatch, fan_out_bits, most_messages
):
    monkeypatch.setattr(shards, "_FAN_OUT_BITS", fan_out_bits)
    docs = [
        (n, " ".join(str(n * step % 1009) for step in range(500)))
        for n in range(1, 128)
    ]

    def build_requests(shard):
        words = sorted(
            b" ".join(shard[-1].to_pylist()).split(), key=lambda word: int(word) % 128
        )
        return np.array([int(word) % 128 for word in words]), [pa.array(words)]

    def respond(bucket, words):
        counts = Counter(words.to_pylist())
        return np.array([counts[word] * 1000 + bucket for word in words.to_pylist()])

    with Workspace(spark) as workspace:
        doc_shards = shards.Shards.of_distinct_texts(
            create_docs_df(spark, docs), "doc_id", "text", 100, workspace
        )
        responses = []
        metrics = work_of(
            spark,
            tmp_path,
            lambda: responses.append(doc_shards.exchange(128, build_requests, respond)),
        )
        result_df = doc_shards.rows(
            lambda shard, response: (*build_requests(shard)[1], response),
            "word binary, got long",
            *responses,
        )
        counts = Counter(word for _, text in docs for word in text.encode().split())
        assert bag(result_df) == {
            (w, n * 1000 + int(w) % 128): n for w, n in counts.items()
        }
        assert metrics.shuffled < most_messages
