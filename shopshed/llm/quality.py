"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. The byte embeddings of each chunk pass through a convolution, max pooling
and a hidden layer. The chunk logits are then averaged to produce one probability per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopshed.llm.arrays import (
    TextBuffer,
    expand_counts,
    lengths_to_offsets,
    sigmoid,
    split_text_batches,
)
from shopshed.llm.corpus import sample_labelled_texts, text_or_empty
from shopshed.partitioning import repartition_if_small

CHUNK = 128
FILTER_WIDTH = 4
EMBEDDING = 8
FILTERS = 32
HIDDEN = 16
# Chunks overlap just enough for every convolution window to fit within one chunk.
STRIDE = CHUNK - FILTER_WIDTH + 1
PAD_ID = 256
# Chunks per convolution batch, sized to fit in the CPU cache.
CHUNKS_PER_BATCH = 32
PORTION_BYTES = 1 << 20
# Minibatch size, and the number of chunks randomly sampled from each text to estimate its mean logit.
TEXTS_PER_STEP, CHUNKS_PER_TEXT = 24, 8
LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """The network weights. The same structure is used for gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        counts = _count_chunks(texts)
        chunks = _chunks(texts, *expand_counts(counts))
        batches = (
            chunks[start : start + CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), CHUNKS_PER_BATCH)
        )
        pooled = (
            np.concatenate([self.responses(batch).max(axis=0) for batch in batches])
            + self.filter_bias
        )
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = (
            np.add.reduceat(
                activations @ self.output,
                lengths_to_offsets(counts)[:-1],
                dtype=np.float64,
            )
            / counts
        )
        return sigmoid(logits + self.output_bias)

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, chunk and filter."""
        embedded = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_WIDTH, axis=0), axis=0
        )
        return (embedded.reshape(-1, FILTER_WIDTH * EMBEDDING) @ self.filters).reshape(
            STRIDE, len(chunks), FILTERS
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean log loss. Each text must have the same number of consecutive chunks."""
        responses = self.responses(chunks)
        n_chunks = len(chunks) // len(labels)
        pooled = responses.max(axis=0) + self.filter_bias
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        errors = (
            sigmoid(
                (activations @ self.output).reshape(-1, n_chunks).mean(axis=1)
                + self.output_bias
            )
            - labels
        )
        grad_logits = np.repeat(errors, n_chunks).astype(self.output.dtype) / len(
            chunks
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        max_windows = windows[np.arange(len(chunks))[:, None], responses.argmax(axis=0)]
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(max_windows.ravel(), column, PAD_ID + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            np.einsum(
                "cfi,cf->if",
                self.embedding[max_windows].reshape(len(chunks), FILTERS, -1),
                grad_pooled,
            ),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the documents in ``labels`` (``doc_id``, ``quality`` of 0 or 1), using only text bytes as features.

    The sample is limited by ``max_examples`` and ``max_bytes``. Training runs full epochs until it has taken at least
    ``steps`` steps. Null labels are ignored. With no training examples, the network scores every text 0.5.
    """
    sample = sample_labelled_texts(
        documents, labels.select("doc_id", "quality"), max_examples, max_bytes
    )
    examples = (
        sample.withColumn("text", col("text").cast("binary"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        TextBuffer(examples["text"]), examples["quality"].to_numpy() == 1, steps, seed
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, computed over each full text.

    Null text is treated as empty, and empty text is scored as one chunk of padding. Each input row produces one output
    row, including rows with null or duplicate ids.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in split_text_batches(batches, PORTION_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": network.probabilities(texts)}
            )

    inputs = documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return repartition_if_small(inputs).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def train(texts: TextBuffer, labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Minimise the log loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    counts = _count_chunks(texts)
    moments1, moments2 = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = _build_minibatches(len(labels), steps, rng)
    for step, batch in enumerate(batches, 1):
        text_indices = np.repeat(batch, CHUNKS_PER_TEXT)
        chunks = _chunks(texts, text_indices, rng.integers(counts[text_indices]))
        if step == 1:
            # The max-pooled values are all large and similar. Centre them to avoid dead ReLUs at initialisation.
            network.filter_bias[:] = -network.responses(chunks).max(axis=0).mean(axis=0)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, network.gradients(chunks, labels[batch]), moments1, moments2
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _build_minibatches(
    texts: int, steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return minibatches of text indices, adding shuffled epochs until there are at least ``steps`` batches."""
    batches: list[np.ndarray] = []
    while texts and len(batches) < steps:
        batches += np.array_split(rng.permutation(texts), -(-texts // TEXTS_PER_STEP))
    return batches


def _init_network(rng: np.random.Generator) -> ByteNetwork:
    fan_in = FILTER_WIDTH * EMBEDDING
    weights = ByteNetwork(
        embedding=rng.normal(0, 0.3, (PAD_ID + 1, EMBEDDING)),
        filters=rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        filter_bias=np.zeros(FILTERS),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
        hidden_bias=np.zeros(HIDDEN),
        output=np.zeros(HIDDEN),
        output_bias=np.zeros(1),
    )
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def _count_chunks(texts: TextBuffer) -> np.ndarray:
    return 1 + np.maximum(0, -(-(texts.lengths - CHUNK) // STRIDE))


def _chunks(texts: TextBuffer, text: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Extract chunks by text and chunk index. A text's last chunk is right-aligned, so only short texts are padded."""
    lengths = texts.lengths[text]
    starts = texts.offsets[text] + np.minimum(
        number * STRIDE, np.maximum(lengths - CHUNK, 0)
    )
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    chunks = data.take(starts[:, None] + np.arange(CHUNK), mode="clip").astype(np.int16)
    chunks[np.arange(CHUNK) >= lengths[:, None]] = PAD_ID
    return chunks
