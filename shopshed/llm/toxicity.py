"""Predicting several kinds of toxicity with a chain of linear classifiers.

Each link of the chain sees the words of a text and the probabilities that the links before it gave (Read et al.,
"Classifier Chains for Multi-label Classification", 2011). In training those probabilities come from models that never
saw the text, so a link learns to trust them only as far as they hold on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shopshed.llm.arrays import (
    LOW_BYTE_MASKS,
    TextBuffer,
    changes,
    sliding_uint64,
    flatten_list_array,
    hash_slices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    sigmoid,
    split_text_batches,
)
from shopshed.llm.corpus import sample_labelled_texts, text_or_empty
from shopshed.partitioning import repartition_if_small

FEATURE_BITS = 31
# A word also counts by its first bytes, which its inflected forms share.
STEM_BYTES = range(4, 9)
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
PORTION_BYTES, PAIRS_AT_ONCE = 1 << 20, 1 << 18

# A link weighs only its cues: features that are clearly more common in its category than outside it. Otherwise a long
# text would be judged by the sum of thousands of chance weights, and not by the few words that matter.
MIN_CUE_TEXTS, MIN_CUE_RATIO = 3, 10.0
# A cue is so unlikely by chance that at most this many of all features would pass for one.
EXPECTED_SPURIOUS_FEATURES = 30
PENALTY, ITERATIONS = 0.1, 300


class HashedFeatures(NamedTuple):
    """Which text has which hashed feature, each pair once, and the number of texts."""

    text: np.ndarray
    feature: np.ndarray
    texts: int

    def among(self, cues: np.ndarray) -> HashedFeatures:
        """Only the given sorted features, numbered by their place among them."""
        return HashedFeatures(
            *map(np.concatenate, zip(*self.matches(cues))), self.texts
        )

    def matches(self, cues: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same as texts and places, a block at a time, so that little memory is needed however many match."""
        is_possible = np.zeros(1 << 20, bool)
        is_possible[cues % len(is_possible)] = True
        for start in range(0, len(self.feature) + 1, PAIRS_AT_ONCE):
            block = self.feature[start : start + PAIRS_AT_ONCE]
            rows = np.flatnonzero(is_possible[block & (len(is_possible) - 1)])
            place = np.searchsorted(cues, block[rows]) % max(len(cues), 1)
            found = cues[place] == block[rows]
            yield self.text[start + rows[found]], place[found]


class CategoryClassifier(NamedTuple):
    """A logistic regression on the presence of its cues, and on the probabilities of the earlier categories."""

    cues: np.ndarray
    cue_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def probabilities(
        self, features: HashedFeatures, earlier: np.ndarray
    ) -> np.ndarray:
        present = features.among(self.cues)
        by_cues = np.bincount(
            present.text, self.cue_weights[present.feature], features.texts
        )
        return sigmoid(by_cues + earlier @ self.chain_weights + self.bias)


class ClassifierChain(NamedTuple):
    """One link for each category, in the order of prediction."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, features: HashedFeatures) -> np.ndarray:
        """A row for each text and a column for each category."""
        found = np.empty((features.texts, 0))
        for link in self.links:
            found = np.column_stack([found, link.probabilities(features, found)])
        return found


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_examples: int = 16_000,
    max_bytes: int = 32 << 20,
) -> ClassifierChain:
    """Train a chain over ``categories``, which are columns of 0 or 1 in ``labels``, in that order.

    The sample of labelled texts is bounded by ``max_examples`` and ``max_bytes``. Rows with a null label are ignored.
    A category without a positive example is never predicted.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in split_text_batches(batches, PORTION_BYTES):
            found = extract_text_features(batch["text"])
            lists = to_list_array(
                found.feature,
                lengths_to_offsets(np.bincount(found.text, minlength=found.texts)),
            )
            yield batch.drop_columns(["text"]).append_column("features", lists)

    marks = array(*(labels[category] == 1 for category in categories)).alias("marks")
    usable = labels.dropna(subset=list(categories)).select(
        col("doc_id").cast("long"), marks
    )
    # Folds go by content, so that a copy of a text cannot give away its label.
    fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
    examples = (
        sample_labelled_texts(documents, usable, max_examples, max_bytes)
        .select("doc_id", "marks", fold, make_valid_utf8("text").alias("text"))
        .orderBy("doc_id")
        .mapInArrow(
            featurise,
            "doc_id long, marks array<boolean>, fold long, features array<int>",
        )
        .toArrow()
    )
    feature, offsets = flatten_list_array(examples["features"])
    # Copying the other columns lets go of the buffers that they share with the features.
    examples = examples.drop_columns("features").take(np.arange(len(examples)))
    numbers = np.arange(len(examples), dtype=np.min_scalar_type(len(examples)))
    features = HashedFeatures(
        np.repeat(numbers, np.diff(offsets)), feature, len(examples)
    )
    targets = flatten_list_array(examples["marks"])[0].reshape(-1, len(categories))
    return ClassifierChain(
        tuple(categories),
        train_classifiers(features, targets, examples["fold"].to_numpy()),
    )


def with_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``toxicity``, a struct of each category's probability, from every word of the text. Nothing is shuffled.

    It replaces a column of that name. Null, empty and wordless texts get the probabilities of a text without cues.
    Every row is scored by itself, whatever its id.
    """

    def score(column: pa.Array) -> pa.Array:
        parts = split_text_batches([pa.record_batch({"text": column})], PORTION_BYTES)
        found = np.concatenate(
            [
                chain.probabilities(extract_text_features(batch["text"]))
                for batch, _ in parts
            ]
        )
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in found.T], chain.categories
        )

    fields = ", ".join(f"`{category}` double" for category in chain.categories)
    # Marked as not deterministic only so that a filter on the result does not have the texts scored twice.
    scored = arrow_udf(score, f"struct<{fields}>").asNondeterministic()
    return repartition_if_small(documents).withColumn(
        "toxicity", scored(make_valid_utf8(text_or_empty()))
    )


def extract_text_features(column: pa.Array) -> HashedFeatures:
    """The hashed lower-case words and stems of each text."""
    texts = TextBuffer(pc.utf8_lower(column))
    starts, ends, offsets = texts.words(IS_WORD_BYTE)
    text = np.repeat(np.arange(len(column)), np.diff(offsets)) << FEATURE_BITS
    pairs = [text | _to_feature_ids(hash_slices(texts.data, starts, ends))]
    heads = sliding_uint64(texts.data)[starts]
    lengths = ends - starts
    for size in STEM_BYTES:
        longer = np.flatnonzero(lengths > size)
        pairs.append(
            text[longer] | _to_feature_ids(mix64(heads[longer] & LOW_BYTE_MASKS[size]))
        )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[changes(pairs)]
    return HashedFeatures(
        pairs >> FEATURE_BITS,
        (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32),
        len(column),
    )


def train_classifiers(
    features: HashedFeatures, targets: np.ndarray, fold: np.ndarray
) -> tuple[CategoryClassifier, ...]:
    """A link for each column of ``targets``, each trained on out-of-fold predictions of the columns before."""
    links, earlier = [], np.empty((features.texts, 0))
    for number, target in enumerate(targets.T, 1):
        links.append(
            _train_classifier(features, earlier, target, np.ones(features.texts, bool))
        )
        if number < targets.shape[1]:
            earlier = np.column_stack(
                [earlier, predict_out_of_fold(features, earlier, target, fold)]
            )
    return tuple(links)


def predict_out_of_fold(
    features: HashedFeatures, earlier: np.ndarray, target: np.ndarray, fold: np.ndarray
) -> np.ndarray:
    """Each text's probability from a link whose cues and weights come from the other folds alone."""
    predicted = np.zeros(features.texts)
    for own in np.unique(fold):
        link = _train_classifier(features, earlier, target, fold != own)
        predicted[fold == own] = link.probabilities(features, earlier)[fold == own]
    return predicted


def _to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _train_classifier(
    features: HashedFeatures,
    earlier: np.ndarray,
    target: np.ndarray,
    is_used: np.ndarray,
) -> CategoryClassifier:
    """Minimise the penalised log loss by resilient propagation (Riedmiller and Braun, 1993), which needs no tuning."""
    cues = _select_features(features, target & is_used, ~target & is_used)
    present = features.among(cues)
    dense = np.column_stack([earlier, np.ones(features.texts)])
    weights, last_slope = np.zeros((2, len(cues) + dense.shape[1]))
    strides = np.full(len(weights), 0.1)
    for _ in range(ITERATIONS):
        logits = (
            np.bincount(present.text, weights[present.feature], features.texts)
            + dense @ weights[len(cues) :]
        )
        errors = (sigmoid(logits) - target) * is_used
        slope = np.concatenate(
            [
                np.bincount(present.feature, errors[present.text], len(cues)),
                errors @ dense,
            ]
        )
        # The bias has no penalty, but one imagined clean text, which settles it where there are no examples.
        slope += np.append(PENALTY * weights[:-1], sigmoid(weights[-1]) - 0.01)
        turned = slope * last_slope < 0
        strides = np.minimum(
            strides * np.where(turned, 0.5, np.where(last_slope == 0, 1.0, 1.2)), 1.0
        )
        last_slope = np.where(turned, 0.0, slope)
        weights -= np.sign(last_slope) * strides
        # No cue may excuse a text.
        np.maximum(weights[: len(cues)], 0, out=weights[: len(cues)])
    return CategoryClassifier(
        cues, weights[: len(cues)], weights[len(cues) : -1], float(weights[-1])
    )


def _select_features(
    features: HashedFeatures, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """The features that mark the positive texts, by the likelihood ratio of their counts (Dunning, 1993)."""
    candidates, inside = np.unique(
        features.feature[is_positive[features.text]], return_counts=True
    )
    tested = max(len(candidates), 1)
    candidates, inside = (
        candidates[inside >= MIN_CUE_TEXTS],
        inside[inside >= MIN_CUE_TEXTS],
    )
    in_negatives = (
        place[is_negative[text]] for text, place in features.matches(candidates)
    )
    outside = sum(
        np.bincount(places, minlength=len(candidates)) for places in in_negatives
    )
    share = (is_positive.sum() + 0.5) / (is_positive.sum() + is_negative.sum() + 1)
    total = inside + outside
    evidence = inside * np.log(inside / (total * share))
    evidence += outside * np.log(np.maximum(outside, 1) / (total * (1 - share)))
    is_cue = (inside / share >= MIN_CUE_RATIO * outside / (1 - share)) & (
        evidence >= np.log(tested / EXPECTED_SPURIOUS_FEATURES)
    )
    return candidates[is_cue]
