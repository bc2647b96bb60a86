from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopshed.llm import jobs, toxicity
from shopshed.llm.corpus import is_held_out
from shopshed.session import small_frame
from tests.llm.support import (
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_dir, sorted_tuples

# Placeholder insult and threat tokens: nonsense words that appear only in positive examples.
INSULT, THREAT = "grobnik", "zarquell"


def make_toxicity_features(flags: np.ndarray) -> toxicity.HashedFeatures:
    return toxicity.extract_text_features(
        pa.array(
            [
                f"{random_text(n, 20)} {INSULT * int(flag)}"
                for n, flag in enumerate(flags)
            ]
        )
    )


def test_chained_classifier_learns_from_previous_probability():
    rng = np.random.default_rng(0)
    is_insult = np.arange(600) % 2 == 0
    is_severe = rng.random(600) < np.where(is_insult, 0.7, 0.3)
    features = make_toxicity_features(is_insult)
    classifiers = toxicity.train_classifiers(
        features, np.column_stack([is_insult, is_severe]), np.arange(600) % 3
    )
    severe_probs = toxicity.ClassifierChain(
        ("insult", "severe"), classifiers
    ).probabilities(features)[:, 1]
    assert (
        len(classifiers[1].cues) == 0
        and severe_probs[is_insult].min() > 0.6
        and severe_probs[~is_insult].max() < 0.4
    )


def test_probabilities_match_reference_classifier_chain():
    is_insult = np.arange(200) % 2 == 0
    features = make_toxicity_features(is_insult)
    targets = np.column_stack(
        [is_insult, np.arange(200) % 4 == 0, np.arange(200) % 3 == 0]
    )
    chain = toxicity.ClassifierChain(
        ("a", "b", "c"),
        toxicity.train_classifiers(features, targets, np.arange(200) % 3),
    )
    for text_index, actual_probs in enumerate(chain.probabilities(features)):
        text_features, expected_probs = (
            set(features.feature[features.text == text_index]),
            [],
        )
        for classifier in chain.links:
            logit = classifier.bias + sum(
                weight
                for feature, weight in zip(classifier.cues, classifier.cue_weights)
                if feature in text_features
            )
            logit += sum(
                weight * probability
                for weight, probability in zip(classifier.chain_weights, expected_probs)
            )
            expected_probs.append(1 / (1 + np.exp(-logit)))
        assert np.allclose(actual_probs, expected_probs)


def test_out_of_fold_predictions_ignore_own_fold_labels():
    target = np.arange(300) % 5 == 0
    fold = np.arange(300) % 3
    features = make_toxicity_features(target)
    flipped = target ^ (fold == 0)
    before, after = (
        toxicity.predict_out_of_fold(features, np.empty((300, 0)), labels, fold)
        for labels in (target, flipped)
    )
    assert np.array_equal(before[fold == 0], after[fold == 0]) and not np.allclose(
        before[fold == 1], after[fold == 1]
    )


def test_handles_edge_case_rows(spark):
    texts = [
        f"{random_text(n, 30)} {INSULT * (n % 4 == 1)} {THREAT * (n % 5 == 1)}"
        for n in range(200)
    ]
    texts += [
        None,
        "",
        "?!",
        random_text("long", 200_000),
        f"{random_text('long', 200_000)} {INSULT.upper()}!",
    ]
    label_rows = [(n, int(n % 4 == 1), int(n % 5 == 1)) for n in range(200)] + [
        (0, 0, 0),
        (200, None, 1),
        (None, 1, 1),
    ]
    corpus = documents(spark, texts, odd_ids=True)
    labels = with_conflicting_columns(
        small_frame(spark, label_rows, "doc_id long, insult int, threat int")
    )

    def fit_predict(corpus_df, labels_df):
        scored_df = toxicity.with_toxicity(
            corpus_df, toxicity.fit_toxicity(corpus_df, labels_df, ["insult", "threat"])
        )
        return sorted_tuples(
            scored_df.selectExpr(
                "doc_id",
                "int(toxicity.insult > 0.5) AS a",
                "int(toxicity.threat > 0.5) AS b",
            )
        )

    predictions = fit_predict(corpus, labels)
    assert len(predictions) == 207
    assert set(predictions) == {
        *label_rows[:200],
        (204, 1, 0),
        *((n, 0, 0) for n in (200, 201, 202, 203, None)),
    }
    assert {row[1:] for row in fit_predict(corpus, labels.limit(0))} == {(0, 0)}
    assert fit_predict(corpus.limit(0), labels) == []


def test_held_out_accuracy_on_sample_data(spark):
    corpus, labels = (
        jobs.read_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = toxicity.with_toxicity(
        corpus, jobs.fit_toxicity_chain(corpus, labels.where(~is_held_out()))
    )
    # Exclude low-quality texts labelled toxic, since many no longer contain the words that made them toxic.
    eval_df = scored_df.join(
        labels.where(is_held_out()).where("quality = 1 OR toxic = 0"), "doc_id"
    )
    predictions_df = eval_df.selectExpr(
        "toxic", "int(toxicity.toxic >= 0.5) AS rejected"
    )
    rejection_rates = dict(
        sorted_tuples(predictions_df.groupBy("toxic").avg("rejected"))
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.01
    all_toxic_df = scored_df.join(
        labels.where(is_held_out()).where("toxic = 1"), "doc_id"
    )
    assert all_toxic_df.selectExpr("avg(int(toxicity.toxic >= 0.5))").first()[0] >= 0.85


def test_job_scores_every_document(spark):
    scores = index_by_id(jobs.toxicity_scores(spark, sample_dir("sf0.01")))
    assert len(scores) == 1_000 and all(
        row["toxic"] == (row["score"] >= 0.5) for row in scores.values()
    )
