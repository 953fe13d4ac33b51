"""Test the positive-unlabeled (PU) quality classifier. The low-quality texts are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from matchcast.llm import quality_classifier
from matchcast.llm.quality_classifier import (
    KNOTS,
    DEFAULT_WEIGHTS,
    classify_quality,
    score_quality,
)
from matchcast.llm.text_features import (
    FEATURES,
    TRIGRAM_BUCKETS,
    text_features,
    hash_trigrams,
)
from matchcast.llm.texts import Texts
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, select_columns, collect_dicts

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
)


def is_good(doc_id):
    return doc_id % 10 < 7


def make_web_documents(doc_ids):
    texts = ((n, generate_text(n, 60 + n % 200)) for n in doc_ids)
    return [
        document(n, text if is_good(n) else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in texts
    ]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = make_web_documents(range(1500)) + make_edge_case_documents()
    trusted_ids = [(n,) for n in range(600) if is_good(n)] + [(0,), (None,), (77_777,)]
    scores, model = classify_quality(
        create_documents_df(spark, rows),
        spark.createDataFrame(trusted_ids, "doc_id long"),
    )
    return rows, collect_dicts(scores), model


def test_estimates_positive_class_prior(fitted):
    assert fitted[2].prior == pytest.approx(0.7, abs=0.03)


def test_rejects_unseen_low_quality_text_without_negative_labels(spark, fitted):
    scores = collect_dicts(
        score_quality(
            create_documents_df(spark, make_web_documents(range(2000, 2400))), fitted[2]
        )
    )
    assert (
        sum((row["score"] >= 0.7) == is_good(row["doc_id"]) for row in scores)
        >= 0.98 * 400
    )


def test_edge_case_rows_get_valid_scores_based_only_on_text(fitted):
    rows, scores, _ = fitted
    assert_rows_equal(select_columns(scores, "doc_id"), select_columns(rows, "doc_id"))
    assert all(0 <= row["score"] <= 1 for row in scores)
    empty_doc_ids = {row["doc_id"] for row in rows if not row["text"]} - {None}
    assert len({row["score"] for row in scores if row["doc_id"] in empty_doc_ids}) == 1


def test_text_features_match_hand_computed_values():
    texts = Texts.of(pa.array(["Go", "Go Go on!\nGo Go on!", None]))
    is_rare = np.zeros(TRIGRAM_BUCKETS, bool)
    is_rare[hash_trigrams(Texts.of(pa.array(["on!", "oGo"])))[0]] = True
    feature_rows = text_features(texts, is_rare).tolist()
    _, features, null_text_features = (dict(zip(FEATURES, row)) for row in feature_rows)
    assert features["rare_trigrams"] == pytest.approx(2 / 17)
    assert features["capitals"] == pytest.approx(4 / 19)
    assert features["stutters"] == pytest.approx(2 / 6)
    assert features["repeated_pairs"] == pytest.approx(2 / 5)
    assert features["repeated_lines"] == pytest.approx(1 / 2)
    assert {name for name, value in null_text_features.items() if value} == {"brevity"}


def test_rejects_high_quality_text_with_randomized_letters(spark, corpus):
    docs = corpus.documents()
    positive_labels = corpus.labels().filter("quality = 1")
    _, model = classify_quality(docs, corpus.training_labels().filter("quality = 1"))
    rng = random.Random(0)
    scrambled_rows = [
        document(
            0,
            re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), row["text"]),
        )
        for row in collect_dicts(docs.join(positive_labels, "doc_id"))
    ]
    scores = [
        row["score"]
        for row in collect_dicts(
            score_quality(create_documents_df(spark, scrambled_rows), model)
        )
    ]
    assert len(scores) > 300 and max(scores) < 0.7


def test_fit_minimizes_risk_when_non_negative_clamp_is_active(spark):
    rng = np.random.default_rng(0)
    is_trusted = np.arange(400) < 100
    prior = 0.9
    l2_penalty = 0.01
    features = (
        rng.random((400, len(FEATURES))) ** np.where(is_trusted, 6, 2)[:, None]
    ).astype("f")
    features_df = spark.createDataFrame(
        pa.table([*features.T, is_trusted], [*FEATURES, "trusted"])
    )
    basis_columns = [
        np.interp(x, interval, (0, 1))
        for x in features.T
        for interval in zip(KNOTS, KNOTS[1:])
    ]
    design_matrix = np.column_stack([np.ones(400), *basis_columns])

    def compute_reference_risk(weights):
        pos_loss, neg_loss = (
            np.log1p(np.exp(sign * design_matrix @ weights)) for sign in (-1, 1)
        )
        pos_risk = prior * pos_loss[is_trusted].mean()
        neg_risk = neg_loss.mean() - prior * neg_loss[is_trusted].mean()
        return (
            pos_risk
            + max(neg_risk, 0)
            + l2_penalty / 2 * ((weights - DEFAULT_WEIGHTS) ** 2).sum(),
            pos_risk,
            neg_risk,
        )

    risk = quality_classifier._Risk(features_df, 100, 400, l2_penalty)
    initial_model = quality_classifier.QualityModel(
        (0.0,) * len(DEFAULT_WEIGHTS), prior, np.zeros(0)
    )
    best_weights = np.array(risk.minimise(initial_model, tolerance=1e-7).weights)
    perturbations = 0.02 * rng.normal(size=(200, len(best_weights)))
    assert (
        compute_reference_risk(best_weights)[0]
        < min(
            compute_reference_risk(best_weights + delta)[0] for delta in perturbations
        )
        + 1e-5
    )

    point = risk.measure(2 * best_weights)
    steps = 1e-6 * np.eye(len(best_weights))
    expected_risk, *risk_terms = compute_reference_risk(point.weights)
    assert risk_terms[1] < 0 and risk.value(point, prior) == pytest.approx(
        expected_risk
    )
    finite_differences = (
        np.array([compute_reference_risk(point.weights + step)[1:] for step in steps])
        - risk_terms
    )
    neg_risk_gradient = (
        point.all_as_bad.gradient - prior * point.trusted_as_bad.gradient
    )
    gradients = np.column_stack(
        [prior * point.trusted_as_good.gradient, neg_risk_gradient]
    )
    assert gradients == pytest.approx(finite_differences / 1e-6, abs=1e-5)


def test_scores_default_to_one_half_without_trusted_documents(spark, no_documents):
    scores, _ = classify_quality(
        create_documents_df(spark, make_web_documents(range(3))), no_documents
    )
    assert [row["score"] for row in collect_dicts(scores)] == [0.5] * 3
    assert collect_dicts(classify_quality(no_documents, no_documents)[0]) == []
