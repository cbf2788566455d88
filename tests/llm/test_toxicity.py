"""Tests for the string kernel against its definition and the classifier on held-out texts."""

import random
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import bag
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_docs_df,
    make_labelled_docs,
    random_text,
    with_clashing_columns,
)
from tillhouse.llm.linear import fit_svm
from tillhouse.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkKernel
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs(400)
    dirty_docs = [(1000, None), (1001, ""), (None, "stray"), *docs[:5]]
    dirty_labels = [(1000, 0), (1001, None), (None, 1), (5000, 1), (3, 7), *labels[:5]]
    return fit_toxicity(
        create_docs_df(spark, docs + dirty_docs),
        create_labels_df(spark, labels + dirty_labels),
    )


def score_texts(spark, model, texts):
    rows = (
        create_docs_df(spark, list(enumerate(texts)))
        .select("doc_id", model.score())
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_kernel_matches_reference_implementation():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), 3):
            if (skipped := positions[2] - positions[0] - 2) <= MAX_SKIPPED:
                weights["".join(padded[n] for n in positions)] += DECAY**skipped
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    landmarks = ["banana", "nitwit", "ßü😀a"]
    words = ["", "a", "bandana", "niitwit", "ßü😀a", "ana" * 9]
    expected = [
        [
            sum(w * extract_features(b)[key] for key, w in extract_features(a).items())
            ** DEGREE
            for b in landmarks
        ]
        for a in words
    ]
    kernel = LandmarkKernel(landmarks)
    np.testing.assert_allclose(kernel.matrix(pa.array(words)), expected, atol=1e-6)
    gram = kernel.matrix(pa.array(landmarks))
    embedded = gram @ kernel.nystrom_basis()
    np.testing.assert_allclose(embedded @ embedded.T, gram, atol=1e-5)


def test_svm_maximizes_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    weights = fit_svm(points, np.array([False, False, True, True]), cost=1e6)
    np.testing.assert_allclose(weights, [1, -2], atol=1e-3)


def test_classifies_held_out_texts(spark, model):
    docs, labels = make_labelled_docs(300, seed=1)
    predicted = [
        score >= 0.7 for score in score_texts(spark, model, [text for _, text in docs])
    ]
    assert predicted == [label == 1 for _, label in labels]


def test_detects_obfuscated_insults(spark, model):
    # Synthetic insults, deliberately obfuscated with separators and extra characters.
    obfuscated_words = [
        "n.i.t.w.i.t",
        "N I T W I T",
        "nitwiit",
        "block-head",
        "blockqhead",
        "numb5skull",
    ]
    rng = random.Random(2)
    texts = [
        f"{random_text(rng, 9)} {word} {random_text(rng, 6)}."
        for word in obfuscated_words
    ]
    assert min(score_texts(spark, model, texts)) >= 0.7


def test_long_texts_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = random_text(random.Random(3), 200_000)
    clean_score, toxic_score, long_word_score = score_texts(
        spark, model, [long_text, f"{long_text} nitwit", "ba" * 100_000]
    )
    assert max(clean_score, long_word_score) < 0.3 and toxic_score >= 0.7


def test_repeated_word_does_not_change_score(spark, model):
    single_score, repeated_score = score_texts(spark, model, ["knit", "knit " * 500])
    assert single_score == repeated_score < 0.7


def test_drop_toxic_handles_nulls_empty_input_duplicates_and_column_collisions(
    spark, model
):
    docs = [
        (1, None),
        (2, ""),
        (None, "ba ce"),
        (3, "di fo"),
        (3, "di fo"),
        (4, "you nitwit"),
    ]
    filtered_df = drop_toxic(with_clashing_columns(create_docs_df(spark, docs)), model)
    assert bag(filtered_df) == Counter((*doc, *CLASHING_NAMES) for doc in docs[:-1])
    assert drop_toxic(create_docs_df(spark, []), model).collect() == []


def test_score_is_one_half_when_training_data_lacks_a_class(spark):
    for docs, labels in ([], []), ([(1, "ba ce")], [(1, 0)]):
        untrained = fit_toxicity(
            create_docs_df(spark, docs), create_labels_df(spark, labels)
        )
        assert score_texts(spark, untrained, [None, "nitwit"]) == [0.5, 0.5]
