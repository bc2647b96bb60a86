from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from shopshed.llm import jobs, quality
from shopshed.llm.arrays import TextBuffer
from shopshed.session import small_frame
from tests.llm.support import (
    index_by_id,
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sample_dir, sorted_tuples

# Synthetic training data: plain prose as positives, junk text as negatives.
GOOD = [random_text(n, 80) for n in range(20)]
JUNK = [random_text(n, 80).upper().replace(" ", "!! ") for n in range(20)]


def train_model(steps: int) -> quality.ByteNetwork:
    return quality.train(
        TextBuffer(pa.array(GOOD + JUNK)), np.arange(40) < 20, steps, seed=0
    )


def test_scores_match_reference_forward_pass():
    network = train_model(20)
    texts = ["", "é", GOOD[0][:128], JUNK[0], GOOD[1] * 3]

    def logit(chunk):
        windows = (
            chunk[offset : offset + quality.FILTER_WIDTH]
            for offset in range(quality.STRIDE)
        )
        responses = [
            np.concatenate(network.embedding[window]) @ network.filters
            for window in windows
        ]
        hidden = (
            np.max(responses, axis=0) + network.filter_bias
        ) @ network.hidden + network.hidden_bias
        return (
            sum(max(unit, 0) * weight for unit, weight in zip(hidden, network.output))
            + network.output_bias[0]
        )

    def reference_score(text):
        data = [*text.encode()] + [quality.PAD_ID] * (
            quality.CHUNK - len(text.encode())
        )
        starts = [
            *range(0, len(data) - quality.CHUNK, quality.STRIDE),
            len(data) - quality.CHUNK,
        ]
        return 1 / (
            1
            + np.exp(
                -np.mean(
                    [logit(data[start : start + quality.CHUNK]) for start in starts]
                )
            )
        )

    assert network.probabilities(TextBuffer(pa.array(texts))) == approx(
        [*map(reference_score, texts)], abs=1e-4
    )


def test_training_samples_every_text(monkeypatch):
    original_chunks, seen = quality._chunks, set()
    monkeypatch.setattr(
        quality, "_chunks", lambda *args: seen.update(args[1]) or original_chunks(*args)
    )
    quality.train(
        TextBuffer(pa.array(GOOD * 50)), np.arange(1_000) < 500, steps=3, seed=0
    )
    assert len(seen) == 1_000


def test_gradients_match_finite_differences():
    network = quality.ByteNetwork(
        *(weights.astype(float) for weights in train_model(3))
    )
    rng = np.random.default_rng(0)
    chunks = rng.integers(256, size=(4, quality.CHUNK), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def loss(model):
        scores = model.probabilities(
            TextBuffer(pa.array([chunk.tobytes() for chunk in chunks]))
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        delta, weights = 1e-7 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_diff = loss(network._replace(**{name: weights + delta})) - loss(
            network._replace(**{name: weights - delta})
        )
        assert loss_diff / 2 == approx((gradient * delta).sum(), rel=1e-3, abs=1e-15)


def test_score_uses_entire_text_and_is_independent_of_adjacent_rows():
    network = train_model(3)
    text = random_text("long", 3_000)
    corrupted = [
        text[:offset] + "!!!!!!" + text[offset + 6 :]
        for offset in (0, len(text) // 2, len(text) - 6)
    ]
    scores = network.probabilities(
        TextBuffer(pa.array([text, *corrupted, "short", JUNK[0], "short"]))
    )
    assert len(set(scores[:4])) == 4 and scores[4] == approx(scores[6], abs=1e-7)


def test_handles_edge_case_rows(spark):
    corpus = documents(
        spark, [*GOOD, *JUNK, None, "", random_text("long", 300_000)], odd_ids=True
    )
    label_rows = [(n, int(n < 20)) for n in range(40)] + [
        (0, 1),
        (40, None),
        (None, 0),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        small_frame(spark, label_rows, "doc_id long, quality int")
    )
    scored_rows = sorted_tuples(
        quality.score_quality(corpus, quality.fit_quality(corpus, labels, steps=40))
    )
    scores = dict(scored_rows)
    assert (
        len(scored_rows) == 45
        and scores[40] == approx(scores[41])
        and 0 <= scores[40] <= 1
    )
    assert [scores[n] >= 0.5 for n in (*range(40), 42, None)] == [True] * 20 + [
        False
    ] * 20 + [True] * 2
    untrained_model = quality.fit_quality(corpus.limit(0), labels)
    assert set(
        sorted_tuples(quality.score_quality(corpus, untrained_model), "score")
    ) == {(0.5,)}
    assert quality.score_quality(corpus.limit(0), untrained_model).count() == 0


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    labels = read_sample_table("labels").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    scores = index_by_id(jobs.quality_scores(spark, sample_dir("sf0.01")))
    assert [scores[doc_id]["held_out"] for doc_id in labels.doc_id] == held_out.tolist()
    for label, rows in labels[held_out].groupby("quality"):
        assert (
            np.mean([scores[doc_id]["predicted"] == label for doc_id in rows.doc_id])
            >= 0.9
        )

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(read_sample_table("documents"), tmp_path / "documents.parquet")
    rerun_scores = index_by_id(jobs.quality_scores(spark, str(tmp_path)))
    assert [rerun_scores[doc_id]["score"] for doc_id in scores] == approx(
        [row["score"] for row in scores.values()], abs=1e-5
    )
