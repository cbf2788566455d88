"""Test byte- and word-level substring deduplication against a brute-force index of all windows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    make_edge_case_docs,
    create_docs_df,
    random_text,
    with_clashing_columns,
)
from tillhouse.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes


def brute_force_repeated_spans(docs, length, in_words):
    def tokenize(text):
        data = (text or "").encode()
        return tuple(data.split()) if in_words else data

    min_id_by_window = {}
    for doc_id, tokens in ((i, tokenize(text)) for i, text in docs if i is not None):
        for start in range(len(tokens) - length + 1):
            window = tokens[start : start + length]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))

    results = Counter()
    for doc_id, tokens in ((i, tokenize(text)) for i, text in docs):
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[tokens[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        remaining_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        text = (
            b" ".join(remaining_tokens).decode()
            if in_words
            else bytes(remaining_tokens)
        )
        results[doc_id, len(tokens), sum(removal_mask), spans, text] += 1
    return results


def collect_results(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row[3])), row[4]) for row in df.collect()
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 4000), (9, 20_000), (2, 1 << 20)]
)
def test_byte_dedup_matches_brute_force(spark, length, shard_bytes):
    docs = make_edge_case_docs(length)
    docs_df = with_clashing_columns(create_docs_df(spark, docs))
    result_df = remove_repeated_bytes(docs_df, length, shard_bytes=shard_bytes)
    assert collect_results(result_df) == brute_force_repeated_spans(
        docs, length, in_words=False
    )


@pytest.mark.parametrize(("window", "crowd"), [(13, 2000), (13, 5), (26, 3), (1, 10)])
def test_word_dedup_matches_brute_force(spark, window, crowd):
    docs = make_edge_case_docs(window + crowd)
    docs_df = with_clashing_columns(create_docs_df(spark, docs))
    result_df = remove_repeated_words(docs_df, window, shard_bytes=4000, crowd=crowd)
    assert collect_results(result_df) == brute_force_repeated_spans(
        docs, window, in_words=True
    )


def test_min_length_is_inclusive_and_matches_do_not_cross_document_boundaries(spark):
    passage = "".join(map(chr, range(40, 100)))
    halves = [(4, passage[:30]), (5, passage[30:])]
    docs = [(1, passage), (2, f"!{passage[:49]}!"), (3, f"!{passage[5:55]}!"), *halves]
    rows = remove_repeated_bytes(create_docs_df(spark, docs)).collect()
    assert {row.doc_id: row.n_removed for row in rows} == {
        1: 0,
        2: 0,
        3: 50,
        4: 0,
        5: 0,
    }


def test_finds_duplicate_window_at_every_pair_of_offsets(spark):
    docs = []
    for first_offset in range(7):
        for second_offset in range(7):
            window = [f"w{first_offset}-{second_offset}-{n}" for n in range(13)]
            for offset in (first_offset, second_offset):
                padding = [f"p{len(docs)}-{n}" for n in range(offset)]
                docs.append(
                    (len(docs), " ".join([*padding, *window, f"end{len(docs)}"]))
                )
    rows = remove_repeated_words(
        create_docs_df(spark, docs), shard_bytes=1000
    ).collect()
    assert {row.doc_id: row.n_removed for row in rows} == {
        n: 13 * (n % 2) for n in range(98)
    }


@pytest.mark.parametrize(
    ("remove", "length", "in_words"),
    [(remove_repeated_bytes, 50, False), (remove_repeated_words, 13, True)],
)
def test_handles_texts_exceeding_shard_size_and_empty_input(
    spark, remove, length, in_words
):
    long_text = random_text(random.Random(1), 40_000)
    docs = [
        (1, long_text),
        (2, f"start {long_text[-500:]}"),
        (3, long_text[:100_000] + "!" + long_text[100_000:]),
    ]
    for input_docs in (docs, [(1, None), (2, "")], []):
        result_df = remove(
            create_docs_df(spark, input_docs), length, shard_bytes=100_000
        )
        assert collect_results(result_df) == brute_force_repeated_spans(
            input_docs, length, in_words
        )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
