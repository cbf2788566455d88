"""Scoring toxicity with a support vector machine over a subsequence string kernel.

The kernel between two sentences is the sum of `string_kernel` over their pairs of distinct words.
Nyström's method replaces it by the similarities to a few landmark words, on which a linear machine
is fitted. A sentence's margin is then a sum over its words, so a task evaluates each word once.

The machine learns from labelled sentences. Where a label is for a longer text, all sentences of a
clean one are clean, and the worst sentence of a toxic one is toxic (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002). A text is judged by its two worst sentences, not by
a sum or a mean, and by how many it has, since the worst of many looks worse by chance.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    octet_length,
    xxhash64,
)

from tillhouse.llm.arrays import (
    TokenizedTexts,
    sizes_to_segment_ids,
    ranges,
    run_start_mask,
    slice_by_size,
    slice_texts,
)
from tillhouse.llm.columns import alias_by_position, sanitize_text
from tillhouse.llm.linear import fit_logistic, fit_svm, sigmoid
from tillhouse.llm.string_kernel import LandmarkKernel
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import briefly_materialized

_SLICE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 1_000_000
_MAX_SENTENCE_WORDS = 32
_SPELT_OUT_LETTERS = 4
_TRAINING_PASSES = 4
_CALIBRATION_FOLDS = 8
_CLEAN_SENTENCES_PER_PASS = 3000
_ATTRIBUTION_PASSES = 12
_MISCLASSIFICATION_COST = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted machine, with the weights and the intercept that turn its evidence into log odds."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    calibration: np.ndarray

    def score(self, text_column: str = "text") -> Column:
        """How likely each whole text is toxic, from 0 to 1. Null and empty score as no words."""

        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = pa.array([], pa.large_string())
            weights = np.empty(0)
            for texts in batches:
                for part in slice_texts(texts, _SLICE_BYTES):
                    if len(known) > _MAX_CACHED_WORDS:
                        known, weights = known[:0], weights[:0]
                    sentences = _Sentences(texts[part])
                    words = sentences.vocabulary
                    new = words.filter(pc.invert(pc.is_in(words, known)))
                    known = pa.concat_arrays([known, new])
                    weights = np.append(
                        weights, self.kernel.weighted_sums(new, self.coefficients)
                    )
                    evidence = sentences.evidence(
                        weights[pc.index_in(words, known).to_numpy()]
                    )
                    yield pa.array(
                        sigmoid(evidence @ self.calibration[:-1] + self.calibration[-1])
                    )

        # Marked like this, the function is not run a second time for a filter on its result.
        return arrow_udf(scored, "double").asNondeterministic()(
            sanitize_text(text_column)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    landmarks: int = 256,
    sample_rows: int = 4000,
    sample_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit on at most `sample_rows` labelled texts of `sample_bytes` in all, half for each label.

    The sample is drawn by a hash of the id, and holds whole texts only. Labels other than 0 and 1
    and rows without an id or a partner are ignored. Equal texts count once, as toxic if any label
    says so. Without both labels there is nothing to learn, and every text scores one half.
    """
    sample = _sample_labelled_texts(
        docs, labels, id_column, text_column, label_column, sample_rows, sample_bytes
    )
    toxic = sample["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return ToxicityModel(LandmarkKernel([]), np.empty(0), np.zeros(4))

    sentences = _Sentences(sample["text"].combine_chunks())
    blame, texts_with, clean_texts_with = _attribute_toxicity(sentences, toxic)
    kernel = _choose_landmarks(sentences.vocabulary, blame, clean_texts_with, landmarks)
    basis = kernel.nystrom_basis().astype(np.float32)
    examples, machine = _train_classifier(
        sentences, toxic, kernel, basis, blame / (texts_with + 1)
    )
    calibration = _fit_calibration(sentences, toxic, kernel, basis, examples, machine)
    return ToxicityModel(kernel, basis @ machine[:-1], calibration)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """The rows that score below `threshold`, with all their columns; repeated rows fare alike."""
    carried = alias_by_position(docs.columns)
    scored = docs.select(*carried.values(), model.score(text_column).alias("score"))
    return scored.where(col("score") < threshold).select(*carried).toDF(*docs.columns)


class _Sentences:
    """Texts as sentences of distinct words. Every text has one, if only of the empty word.

    A word is the letters and digits between white space, in lower case, so punctuation within it
    hides nothing. A run of single characters is one word that has been spelt out.
    """

    def __init__(self, texts: pa.Array):
        parts = list(slice_texts(texts, _SLICE_BYTES))
        vocabularies, codes, sizes, owners = zip(
            *[_split_sentences(texts[part]) for part in parts]
        )
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        renumbered = np.split(
            merged.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
        )
        self.vocabulary = merged.dictionary
        self.codes = np.concatenate([new[old] for new, old in zip(renumbered, codes)])
        self.sizes = np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.concatenate(
            [own + part.start for own, part in zip(owners, parts)]
        )
        self.firsts = np.flatnonzero(run_start_mask(self.owners))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """For each sentence, the sum of the values of its words."""
        return np.add.reduceat(word_values[self.codes], self.starts)

    def evidence(self, word_weights: np.ndarray) -> np.ndarray:
        """Per text, its two greatest margins and the log of their number. Repeats count once."""
        margins = self.sums(word_weights)
        margins = margins[np.lexsort((-margins, self.owners))]
        distinct = run_start_mask(self.owners, margins)
        margins = margins[distinct]
        firsts = np.flatnonzero(run_start_mask(self.owners[distinct]))
        counts = np.diff(firsts, append=len(margins))
        second = np.where(counts > 1, margins.take(firsts + 1, mode="clip"), 0)
        return np.column_stack([margins[firsts], second, np.log(counts)])

    def kernel_rows(self, kernel: LandmarkKernel, chosen: np.ndarray) -> np.ndarray:
        """The kernel between the chosen sentences and the landmarks."""
        parts = [np.empty((0, len(kernel.landmarks)), np.float32)]
        for part in slice_by_size(self.sizes[chosen], 16_384):
            sizes = self.sizes[chosen[part]]
            codes = self.codes[ranges(self.starts[chosen[part]], sizes)]
            used, codes = np.unique(codes, return_inverse=True)
            by_word = kernel.matrix(self.vocabulary.take(used))[codes]
            parts.append(np.add.reduceat(by_word, np.cumsum(sizes) - sizes))
        return np.concatenate(parts)

    def with_inserted_letters(self, chosen: np.ndarray) -> pa.Array:
        """The chosen sentences as someone might disguise them, with a letter added to each word."""
        rng = random.Random(0)

        def disguise(word: str) -> str:
            if len(word) < _SPELT_OUT_LETTERS:
                return word
            place = rng.randrange(1, len(word))
            return word[:place] + rng.choice([word[place], "x"]) + word[place:]

        texts = []
        for start, size in zip(self.starts[chosen], self.sizes[chosen]):
            words = self.vocabulary.take(self.codes[start : start + size]).to_pylist()
            texts.append(" ".join(map(disguise, words)))
        return pa.array(texts)


def _split_sentences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, their codes sentence by sentence, and each sentence's size and text."""
    stop = pa.scalar(" .", texts.type)
    nothing = pa.scalar("", texts.type)
    ended = pc.binary_join_element_wise(
        pc.replace_substring(texts, "\n", ". "), stop, nothing
    )
    words = TokenizedTexts(ended)
    single = words.sizes() == 1
    heads = run_start_mask(single, words.owners)
    runs = np.diff(np.flatnonzero(heads), append=len(heads))
    starts = np.flatnonzero(
        heads | ~single | np.repeat(runs < _SPELT_OUT_LETTERS, runs)
    )
    tokens = words.cut_at(starts).cast(pa.large_string()).dictionary_encode()
    owners = words.owners[starts]
    token_codes = tokens.indices.to_numpy()

    bare = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
    )
    bare = bare.dictionary_encode()
    codes = bare.indices.to_numpy()[token_codes]

    closing = pc.match_substring_regex(tokens.dictionary, r"[.!?。] $")
    opening = run_start_mask(owners)
    opening[1:] |= closing.to_numpy(zero_copy_only=False)[token_codes[:-1]]
    lengths = np.diff(np.flatnonzero(opening), append=len(opening))
    places = ranges(np.zeros_like(lengths), lengths)
    sentence_of = np.cumsum(places % _MAX_SENTENCE_WORDS == 0)
    distinct = np.flatnonzero(~pd.Index(sentence_of << 32 | codes).duplicated())
    firsts = np.flatnonzero(run_start_mask(sentence_of[distinct]))
    sizes = np.diff(firsts, append=len(distinct))
    return bare.dictionary, codes[distinct], sizes, owners[distinct[firsts]]


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    rows: int,
    size: int,
) -> pa.Table:
    """Distinct texts with their labels. Only the at most `rows` drawn ids are broadcast or ranked."""
    by_id = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where(col("label").isin(0, 1) & isnotnull("id"))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    present = by_id.join(texts.select("id"), "id", "left_semi").withColumn(
        "draw", xxhash64("id")
    )

    def first_of_each_label(candidates: DataFrame) -> DataFrame:
        halves = [
            candidates.where(col("label") == label).orderBy("draw") for label in (0, 1)
        ]
        return union_all(*[half.limit(rows // 2) for half in halves])

    drawn = (
        texts.join(broadcast(first_of_each_label(present)), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        .where(col("size") <= size // 2)
    )
    with briefly_materialized(drawn) as stored:
        so_far = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
        sizes = first_of_each_label(stored.drop("text")).withColumn("so_far", so_far)
        fitting = broadcast(sizes.where(col("so_far") <= size // 2))
        return stored.join(fitting, "draw", "left_semi").toArrow().sort_by("draw")


def _attribute_toxicity(
    sentences: _Sentences, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: how many toxic texts it explains, how many texts hold it, and how many clean ones.

    Each toxic text shares out one unit of blame among its words, by their blame per text so far.
    So the rare words of an often copied text do not pass for insults, as they would by counts.
    """
    width = len(sentences.vocabulary)
    owners = sentences.owners.astype(np.int64)[sizes_to_segment_ids(sentences.sizes)]
    pairs = np.sort(owners * width + sentences.codes)
    texts, words = np.divmod(pairs[run_start_mask(pairs)], width)
    texts_with = np.bincount(words, minlength=width)
    texts, words = texts[toxic[texts]], words[toxic[texts]]
    blame = np.bincount(words, minlength=width).astype(float)
    clean_texts_with = texts_with - blame
    for _ in range(_ATTRIBUTION_PASSES):
        suspicion = (blame / (texts_with + 1) / (clean_texts_with + 1))[words]
        blame = np.bincount(
            words, suspicion / np.bincount(texts, suspicion)[texts], width
        )
    return blame, texts_with, clean_texts_with


def _choose_landmarks(
    vocabulary: pa.Array, blame: np.ndarray, clean_texts_with: np.ndarray, count: int
) -> LandmarkKernel:
    """The most blamed words, and for a third the clean ones most easily mistaken for them."""
    suspects = np.argsort(-blame, kind="stable")[: count - count // 3]
    clean = np.setdiff1d(np.flatnonzero(clean_texts_with), suspects)
    near = LandmarkKernel(vocabulary.take(suspects).to_pylist())
    likeness = near.weighted_sums(
        vocabulary.take(clean), np.minimum(blame[suspects], 1)
    )
    confusable = np.argsort(
        -likeness * np.log1p(clean_texts_with[clean]), kind="stable"
    )
    chosen = np.append(suspects, clean[confusable[: count // 3]])
    return LandmarkKernel(vocabulary.take(chosen).to_pylist())


class _TrainingExamples(NamedTuple):
    """Labelled sentences and their texts. Last come the disguised ones, one for each toxic text."""

    features: np.ndarray
    positive: np.ndarray
    owners: np.ndarray


def _train_classifier(
    sentences: _Sentences,
    toxic: np.ndarray,
    kernel: LandmarkKernel,
    basis: np.ndarray,
    suspicion: np.ndarray,
) -> tuple[_TrainingExamples, np.ndarray]:
    """Fit in passes, each on the worst sentences of toxic texts and on more of the hardest clean.

    Until there is a machine, sentences are ranked by the `suspicion` of their words.
    """
    unused = np.flatnonzero(~toxic[sentences.owners])
    used = unused[:: len(unused) // _CLEAN_SENTENCES_PER_PASS + 1]
    unused = np.setdiff1d(unused, used, assume_unique=True)
    clean = [sentences.kernel_rows(kernel, used)]
    machine = None
    for _ in range(_TRAINING_PASSES):
        if machine is not None:
            suspicion = kernel.weighted_sums(sentences.vocabulary, basis @ machine[:-1])
        sums = sentences.sums(suspicion)
        hardest, unused = np.split(
            unused[np.argsort(-sums[unused])], [_CLEAN_SENTENCES_PER_PASS]
        )
        used = np.append(used, hardest)
        clean.append(sentences.kernel_rows(kernel, hardest))
        witnesses = np.lexsort((-sums, sentences.owners))[sentences.firsts[toxic]]
        altered = _Sentences(sentences.with_inserted_letters(witnesses))
        disguised = altered.kernel_rows(kernel, altered.firsts)
        features = (
            np.vstack([*clean, sentences.kernel_rows(kernel, witnesses), disguised])
            @ basis
        )
        owners = sentences.owners[np.concatenate([used, witnesses, witnesses])]
        machine = fit_svm(
            features, toxic[owners], _MISCLASSIFICATION_COST, start=machine
        )
    return _TrainingExamples(features, toxic[owners], owners), machine


def _fit_calibration(
    sentences: _Sentences,
    toxic: np.ndarray,
    kernel: LandmarkKernel,
    basis: np.ndarray,
    examples: _TrainingExamples,
    machine: np.ndarray,
) -> np.ndarray:
    """Weights for a text's evidence, learned from machines that did not see that text.

    On its own examples a machine is too sure, even of a wrong label (Platt, 1999). Each toxic text
    counts a second time, with its worst sentence in disguise.
    """
    fold_of = np.argsort(np.argsort(toxic, kind="stable")) % _CALIBRATION_FOLDS
    others = [fold_of[examples.owners] != fold for fold in range(_CALIBRATION_FOLDS)]
    machines = [
        fit_svm(
            examples.features[rows],
            examples.positive[rows],
            _MISCLASSIFICATION_COST,
            start=machine,
        )
        for rows in others
    ]
    by_fold = np.array(machines)[:, :-1]
    weights = kernel.weighted_sums(sentences.vocabulary, basis @ by_fold.T)
    evidence = np.array([*map(sentences.evidence, weights.T)])[
        fold_of, np.arange(len(toxic))
    ]

    disguised = evidence[toxic]
    disguised[:, 0] = (
        examples.features[-len(disguised) :] * by_fold[fold_of[toxic]]
    ).sum(axis=1)
    disguised[:, 1] = disguised[:, :2].min(axis=1)
    # Uncentred, the length would take over part of the intercept and so hide insults in long texts.
    centre = np.array([0, 0, evidence[:, 2].mean()])
    outcomes = np.append(toxic, np.ones(len(disguised)))
    calibration = fit_logistic(
        np.vstack([evidence, disguised]) - centre, outcomes, ridge=0.1
    )
    calibration[-1] -= centre @ calibration[:-1]
    return calibration
