"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import bag
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_edge_case_docs,
    apply_random_edits,
    create_docs_df,
    random_text,
    with_clashing_columns,
)
from tillhouse.llm import prefix_links
from tillhouse.llm.jaccard_join import (
    choose_match_count,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(docs, threshold=Fraction(3, 4), shingle_size=5):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    rows = [(doc_id, get_shingles(text)) for doc_id, text in docs if doc_id is not None]
    docs_with_ids = [
        (doc_id, text or "") for doc_id, text in docs if doc_id is not None
    ]
    canonical_ids = [
        min(i for i, other_text in docs_with_ids if other_text == text)
        for _, text in docs_with_ids
    ]
    labels = list(canonical_ids)
    for (a, (_, left)), (b, (_, right)) in combinations(enumerate(rows), 2):
        if (
            left
            and labels[a] != labels[b]
            and len(left & right) >= threshold * len(left | right)
        ):
            old_label, new_label = labels[b], labels[a]
            labels = [new_label if label == old_label else label for label in labels]
    min_id_by_label = {
        n: min(row[0] for row, m in zip(rows, labels) if m == n) for n in set(labels)
    }
    results = [
        (i, len(shingles), min_id_by_label[label] if shingles else i)
        for (i, shingles), label in zip(rows, labels)
    ]
    return Counter(results + [(None, None, None)] * (len(docs) - len(rows)))


@pytest.mark.parametrize(
    ("threshold", "length"), [(Fraction(3, 4), 5), (Fraction(2, 5), 2)]
)
def test_clusters_match_brute_force(spark, threshold, length):
    docs = make_edge_case_docs(length)
    docs_df = with_clashing_columns(create_docs_df(spark, docs))
    clusters_df = cluster_near_duplicates(docs_df, threshold, length, shard_bytes=4000)
    assert bag(clusters_df) == brute_force_clusters(docs, threshold, length)


def test_dense_and_chained_clusters_near_threshold_match_brute_force(
    spark, as_if_large, monkeypatch
):
    for name, limit in {
        "_SHINGLES_PER_TILE": 3000,
        "_POSTINGS_PER_SALT": 40,
        "_PROBES_PER_POSTING": 0,
    }.items():
        monkeypatch.setattr(prefix_links, name, limit)
    rng = random.Random(3)
    original = random_text(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(300)]
    chain = [random_text(rng, 100)]
    while len(chain) < 60:
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 3)))
    words = random_text(rng, 600).split()
    texts += chain + [" ".join(words[n : n + 60]) for n in rng.sample(range(540), 90)]
    docs = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    assert bag(
        cluster_near_duplicates(create_docs_df(spark, docs), shard_bytes=50_000)
    ) == brute_force_clusters(docs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(104)]
    rng = random.Random(0)
    head = random_text(rng, 30_000)
    tail = random_text(rng, 30_000)
    docs = [(3, " ".join(words)), (2, " ".join(words[:79])), (1, " ".join(words[26:]))]
    docs += [
        (4, f"{head} {tail}"),
        (5, f"{head} {tail[::-1]}"),
        (6, f"{head[9000:]} {tail}"),
    ]
    cluster_rows = cluster_near_duplicates(
        create_docs_df(spark, docs), shard_bytes=100_000
    ).collect()
    assert {row[0]: row[2] for row in cluster_rows} == {
        1: 1,
        2: 2,
        3: 2,
        4: 4,
        5: 5,
        6: 4,
    }


def test_prefixes_extend_while_posting_lists_are_short():
    assert choose_match_count(np.full(400, 3), 400, 300) == 8
    skewed_frequencies = np.array([2] * 101 + [50_000] * 299)
    assert choose_match_count(skewed_frequencies, 400, 300) == 1
    assert choose_match_count(np.array([2]), 1, 1) == 1


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(0), 80)
    docs = [(2, text), (2, text), (3, text + " more"), (4, None), (5, ""), (None, text)]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(create_docs_df(spark, docs))
    )
    assert bag(deduped_df) == Counter((*docs[n], *CLASHING_NAMES) for n in (0, 3, 4, 5))


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_docs_df(spark, [])).collect() == []
