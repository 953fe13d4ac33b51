"""A quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

The corpus is a mixture of positives (good text, like the trusted documents) and negatives. Given
the class ``prior``, the negative-class risk is the loss on all documents minus ``prior`` times the
loss on the trusted ones. Training minimises this unbiased risk, with the negative-class term
clamped at zero (Kiryo et al., 2017). The prior is estimated from the scores (Garg et al., 2021).

The texts are scanned twice: to count corpus trigrams and to extract features. Each training step
aggregates the small feature rows of *all* documents. Only fixed-size sums reach the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.frames import doc_id, materialize, text
from matchcast.llm.tasks import map_partitions, split_batches, make_text_udf
from matchcast.llm.text_features import (
    FEATURES,
    TRIGRAM_BUCKETS,
    rare_bucket_mask,
    text_features,
    hash_trigrams,
)
from matchcast.llm.texts import Texts

# The log-odds are a sum of piecewise linear functions, one per feature, with these knots.
KNOTS = (0.0, 0.01, 0.05, 0.15, 0.4, 1.0)

_N_WEIGHTS = 1 + len(FEATURES) * (len(KNOTS) - 1)
_SCORE_BINS = 1000
_INITIAL_PRIOR = 0.5

# The L2 penalty shrinks weights towards these values. All are 0 except the last two segments of the
# rare-trigram ratio, so unusual spelling counts as noise unless trusted documents show otherwise.
DEFAULT_WEIGHTS = np.append(np.zeros(_N_WEIGHTS - 2), [-4.0, -4.0])


class QualityModel(NamedTuple):
    """The fitted weights, with the class prior and rare-trigram mask of the training corpus."""

    weights: tuple[float, ...]
    prior: float
    is_rare: np.ndarray

    def score(self) -> Column:
        """Return the positive-class probability from :func:`extract_quality_features` columns."""
        segment_weights = iter(self.weights[1:])
        terms = [
            f"{next(segment_weights)!r}D * least(greatest(({name} - {low}D) / {high - low}D, 0D), 1D)"
            for name in FEATURES
            for low, high in zip(KNOTS, KNOTS[1:], strict=False)
        ]
        return F.expr(
            f"0.5D + 0.5D * tanh(({self.weights[0]!r}D + {' + '.join(terms)}) / 2)"
        )


def classify_quality(
    docs: DataFrame, trusted: DataFrame
) -> tuple[DataFrame, QualityModel]:
    """Fit a model on ``docs``, using the ids in ``trusted`` as positives, and score every row.

    Returns ``doc_id, score`` for every row, and the model. Scores depend only on the text, so
    identical texts score equally; null is treated as empty. Duplicate rows all contribute to the
    fit, while duplicate or null trusted ids are ignored. With no trusted documents, every score is
    0.5. Long texts are not truncated. Other columns are ignored, and empty input produces empty
    output.
    """
    trusted_ids = trusted.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    is_rare = rare_trigrams(docs)
    features = (
        extract_quality_features(docs, is_rare)
        .join(trusted_ids, "doc_id", "left")
        .fillna({"trusted": False})
    )
    features = materialize(features.hint("rebalance"), "text-features")
    model = fit_quality_model(features, is_rare)
    return features.select("doc_id", model.score().alias("score")), model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row of any corpus, without a shuffle."""
    return extract_quality_features(docs, model.is_rare).select(
        "doc_id", model.score().alias("score")
    )


def rare_trigrams(docs: DataFrame) -> np.ndarray:
    """Return a boolean mask of the trigram hash buckets that are rare in the corpus."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(TRIGRAM_BUCKETS, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                hash_trigrams(Texts.of(batch["text"]))[0], None, TRIGRAM_BUCKETS
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        docs.select(text()), count_trigrams, "cell int, n long"
    )
    bucket_counts = partial_counts.groupBy("cell").sum("n").toArrow()
    totals = np.zeros(TRIGRAM_BUCKETS, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return rare_bucket_mask(totals)


def extract_quality_features(docs: DataFrame, is_rare: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and one column per feature."""
    spark = docs.sparkSession
    schema = ", ".join(f"{name} float" for name in FEATURES)
    features_udf = make_text_udf(
        spark, lambda texts: text_features(Texts.of(texts), is_rare).T, schema
    )
    return docs.select(doc_id(), features_udf(text()).alias("features")).select(
        "doc_id", "features.*"
    )


def fit_quality_model(
    features: DataFrame, is_rare: np.ndarray, l2_strength: float = 2.0
) -> QualityModel:
    """Fit a model to features with a ``trusted`` flag. ``l2_strength`` scales the L2 penalty.

    The initial fit is only used for ranking, so any prior works. It trains on half of the trusted
    documents; the prior is estimated from the held-out half because training scores are optimistic.
    """
    is_trusted = F.col("trusted")
    is_train = F.xxhash64("doc_id") >= 0
    count_exprs = (
        F.count_if(is_trusted),
        F.count_if(is_trusted & is_train),
        F.count("*"),
    )
    n_trusted, n_train, n_rows = features.agg(*count_exprs).first()
    model = QualityModel((0.0,) * _N_WEIGHTS, _INITIAL_PRIOR, is_rare)
    if 0 < n_train < n_trusted:
        train, held_out = (
            features.withColumn("trusted", is_trusted & c)
            for c in (is_train, ~is_train)
        )
        model = _Risk(train, n_train, n_rows, l2_strength / n_train).minimise(model)
        model = model._replace(prior=estimate_prior(held_out, model.score()))
    if n_trusted:
        model = _Risk(features, n_trusted, n_rows, l2_strength / n_trusted).minimise(
            model
        )
    return model


def estimate_prior(
    features: DataFrame, score: Column, confidence: float = 0.9
) -> float:
    """Estimate the fraction of positive documents using best bin estimation.

    Above a threshold that almost no negatives reach, the prior is the fraction of the corpus
    divided by the fraction of trusted documents. The threshold with the lowest upper confidence
    bound is used.
    """
    bins = features.groupBy(F.floor(score * _SCORE_BINS).alias("bin"))
    counts = np.array(
        sorted(bins.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True)
    )
    cum_trusted = np.cumsum(counts[:, 1])
    cum_total = np.cumsum(counts[:, 2])
    log_term = math.log(4 / (1 - confidence))
    error = sum(
        math.sqrt(log_term / (2 * cum_counts[-1]))
        for cum_counts in (cum_trusted, cum_total)
    )
    trusted_frac, total_frac = (
        cum_counts[cum_trusted > 0] / cum_counts[-1]
        for cum_counts in (cum_trusted, cum_total)
    )
    best_bin = np.argmin((total_frac + error) / trusted_frac)
    return min(1.0, float(total_frac[best_bin] / trusted_frac[best_bin]))


class _Loss(NamedTuple):
    """A mean logistic loss, with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class _RiskTerms(NamedTuple):
    """The three loss terms of the risk, evaluated at ``weights``."""

    weights: np.ndarray
    trusted_as_good: _Loss
    trusted_as_bad: _Loss
    all_as_bad: _Loss


class _Risk(NamedTuple):
    """``prior * trusted_as_good + max(0, all_as_bad - prior * trusted_as_bad) + penalty``."""

    measured: DataFrame
    n_trusted: int
    n_rows: int
    penalty: float

    def measure(self, weights: np.ndarray) -> _RiskTerms:
        """Evaluate the loss terms at ``weights`` in one pass over all rows."""

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            sums = np.ravel(sum(_loss_sums(batch, weights) for batch in batches))
            yield [np.arange(len(sums)), sums.astype(float)]

        partial_sums = map_partitions(
            self.measured.drop("doc_id"), sum_losses, "at long, part double"
        )
        sums = (
            partial_sums.groupBy("at")
            .sum("part")
            .toArrow()
            .sort_by("at")[1]
            .to_numpy()
            .reshape(3, -1)
        )
        means = sums / np.array([[self.n_trusted], [self.n_trusted], [self.n_rows]])
        return _RiskTerms(weights, *map(_unpack_loss, means))

    def value(self, terms: _RiskTerms, prior: float) -> float:
        """Compute the regularised risk from evaluated loss terms."""
        negative_risk = terms.all_as_bad.value - prior * terms.trusted_as_bad.value
        squared_norm = np.square(terms.weights - DEFAULT_WEIGHTS).sum()
        return (
            prior * terms.trusted_as_good.value
            + max(0.0, negative_risk)
            + self.penalty * squared_norm / 2
        )

    def minimise(
        self, initial_model: QualityModel, tolerance: float = 2e-3
    ) -> QualityModel:
        """Run Newton's method with step halving until the risk changes by under ``tolerance``."""
        current = self.measure(np.array(initial_model.weights))
        prior = initial_model.prior
        step = self._newton_step(current, prior)
        improvement = math.inf
        while abs(improvement) >= tolerance:
            candidate = self.measure(current.weights + step)
            improvement = self.value(current, prior) - self.value(candidate, prior)
            if improvement > 0:
                current = candidate
                step = self._newton_step(candidate, prior)
            else:
                step = step / 2
        return initial_model._replace(weights=tuple(current.weights.round(8).tolist()))

    def _newton_step(self, terms: _RiskTerms, prior: float) -> np.ndarray:
        """Compute a Newton step for a risk that is non-smooth where its negative-class term is 0.

        ``max(0, negative_risk)`` is the maximum of ``multiplier * negative_risk`` over multipliers
        in [0, 1], and the risk is convex for each multiplier. Bisection finds the multiplier whose
        step brings the negative-class term to zero.
        """
        weights, trusted_as_good, trusted_as_bad, all_as_bad = terms
        loss_pairs = zip(all_as_bad, trusted_as_bad, strict=True)
        negative_risk = _Loss(
            *(
                corpus_term - prior * trusted_term
                for corpus_term, trusted_term in loss_pairs
            )
        )
        gradient = prior * trusted_as_good.gradient + self.penalty * (
            weights - DEFAULT_WEIGHTS
        )
        hessian = prior * trusted_as_good.hessian + self.penalty * np.eye(_N_WEIGHTS)
        low, high = 0.0, 1.0
        for _ in range(20):
            multiplier = (low + high) / 2
            step = -np.linalg.solve(
                hessian + multiplier * negative_risk.hessian,
                gradient + multiplier * negative_risk.gradient,
            )
            predicted = (
                negative_risk.value
                + negative_risk.gradient @ step
                + step @ negative_risk.hessian @ step / 2
            )
            low, high = (multiplier, high) if predicted > 0 else (low, multiplier)
        return step


def _loss_sums(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Sum the value, gradient and Hessian upper triangle of each :class:`_RiskTerms` loss."""
    features = np.column_stack([batch[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    basis = np.clip((features[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    inputs = np.column_stack([np.ones(len(batch)), basis.reshape(len(batch), -1)])
    trusted = inputs[batch["trusted"].to_numpy(zero_copy_only=False)]

    def sum_negative_loss(rows: np.ndarray) -> np.ndarray:
        log_odds = rows @ weights
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        hessian = ((rows.T * (probs * (1 - probs))) @ rows)[np.triu_indices(_N_WEIGHTS)]
        return np.concatenate(
            [[np.logaddexp(0, log_odds).sum()], probs @ rows, hessian]
        )

    return np.stack(
        [
            sum_negative_loss(-trusted),
            sum_negative_loss(trusted),
            sum_negative_loss(inputs),
        ]
    )


def _unpack_loss(sums: np.ndarray) -> _Loss:
    upper = np.zeros((_N_WEIGHTS, _N_WEIGHTS))
    upper[np.triu_indices(_N_WEIGHTS)] = sums[1 + _N_WEIGHTS :]
    return _Loss(sums[0], sums[1 : 1 + _N_WEIGHTS], upper + np.triu(upper, 1).T)
