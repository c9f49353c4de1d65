"""PII detection and redaction using weak supervision (Ratner et al., "Data Programming", 2016).

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. No manual
labels are needed: expectation-maximisation estimates each labeler's reliability from labeler
agreement across the corpus, and a logistic regression span classifier is trained on the resulting
probabilistic labels.

Text is processed only by built-in Spark functions and is never shuffled. Each candidate has a few
low-cardinality categorical features (``traits``), so training needs only the count of each feature
combination: on the order of ten thousand rows at most, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import lengths_to_offsets, sigmoid
from plantlake.llm.pii_labelers import (
    ABSTAIN,
    FOR,
    PII_KINDS,
    LABELERS,
    Kind,
    by_form,
    prefilter_flags,
)
from plantlake.llm.spans import apply_edits, disjoint_edits, find_all, let

BASE_KINDS = tuple(kind for kind in PII_KINDS if kind.base)

_LENGTH_BOUNDS = (12, 24)
# Cardinality of each feature: PII kind, labeler votes, length bucket and letter/digit class.
_FEATURE_CARDINALITIES = np.array(
    [len(PII_KINDS), *[3] * len(LABELERS), len(_LENGTH_BOUNDS) + 1, 3]
)
_FEATURE_OFFSETS = lengths_to_offsets(_FEATURE_CARDINALITIES)

# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_EM_ITERATIONS = 200
_NEWTON_STEPS = 30
_L2_PENALTY = 0.1


def _extract_candidates(kind: Kind, text: Column) -> Column:
    def featurize(match: Column) -> Column:
        length_bucket = sum(
            (match.end - match.start > bound).cast("int") for bound in _LENGTH_BOUNDS
        )
        char_class = F.when(~match.value.rlike("[0-9]"), 0).when(
            match.value.rlike("[A-Za-z]"), 1
        )
        votes = (labeler(kind, match) for labeler in LABELERS)
        features = F.array(
            F.lit(PII_KINDS.index(kind)), *votes, length_bucket, char_class.otherwise(2)
        )
        return F.struct(
            match.start.alias("start"), features.alias("traits"), match.end.alias("end")
        )

    matches = F.filter(
        find_all(text, kind.pattern), lambda m: m.end - m.start >= kind.shortest
    )
    return F.transform(matches, featurize)


@cache
def candidates(column: str, kinds: tuple[Kind, ...] = PII_KINDS) -> Column:
    """Return each candidate span's ``start``, ``traits`` and ``end``, sorted by start, then kind.

    The expression is large, so it is cached per ``column`` name and ``kinds``.
    """
    text = F.col(column)

    def find_candidates(flags: Column) -> Column:
        per_kind = (
            F.when(flags[kind.needs], _extract_candidates(kind, text)) for kind in kinds
        )
        return F.sort_array(F.flatten(F.array_compact(F.array(*per_kind))))

    return let(prefilter_flags(text), find_candidates)


def _is_base(candidate: Column) -> Column:
    return F.lit([kind.base for kind in PII_KINDS])[candidate.traits[0]]


def _is_well_formed(candidate: Column) -> Column:
    return candidate.traits[1 + LABELERS.index(by_form)] == FOR


def _as_span(candidate: Column) -> Column:
    return F.struct(
        F.lit([kind.name for kind in PII_KINDS])[candidate.traits[0]].alias("kind"),
        candidate.start.alias("start"),
        candidate.end.alias("end"),
        _is_base(candidate).alias("base"),
    )


def base_spans(column: str) -> Column:
    """Find well-formed emails, IP addresses, card numbers and phone numbers without a model."""
    return F.transform(
        F.filter(candidates(column, BASE_KINDS), _is_well_formed), _as_span
    )


def build_redaction_edits(spans: Column) -> Column:
    """Build edits that replace each span with a placeholder for its kind, such as ``[EMAIL]``."""
    return disjoint_edits(
        spans, lambda span: F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and the PII probability of each row
    of ``votes`` (-1, 0 or 1 per labeler, weighted by ``counts``).

    Assumes that labelers make independent errors and are no worse than chance.
    """
    # A single vote carries no agreement signal, so it cannot inform its labeler's accuracy.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_ITERATIONS):
        pii_probs = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        total = counts @ np.abs(votes) + _PRIOR_VOTES
        reliabilities = np.clip(
            (correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total, 0.55, 0.99
        )
    return reliabilities, pii_probs


def _train_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels by Newton's method, regularised towards ``prior``."""
    weights = np.zeros_like(prior)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier with ``reliabilities`` by labeler name and a weight per feature value."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def _accepts(self, candidate: Column) -> Column:
        weights = F.lit(list(self.weights))
        features = candidate.traits
        offsets = enumerate(_FEATURE_OFFSETS[:-1].tolist())
        logit = sum(weights[features[index] + offset] for index, offset in offsets)
        has_positive_vote = F.array_contains(F.slice(features, 2, len(LABELERS)), FOR)
        base_rule = F.when(_is_base(candidate), _is_well_formed(candidate))
        return base_rule.otherwise(has_positive_vote & (logit > 0))

    def spans(self, column: str) -> Column:
        """Return the ``kind``, ``start`` and exclusive ``end`` (in code points) of every PII span
        in the full text, sorted by start, then kind. Null or empty text has no spans.

        Well-formed spans of ``base`` kinds are always included. Other kinds need a positive labeler
        vote and a positive classifier prediction. Spans of different kinds may overlap.
        """
        return F.transform(
            F.filter(candidates(column), lambda span: self._accepts(span)), _as_span
        )

    def redact(self, column: str) -> Column:
        """Replace PII spans with placeholders. Overlapping spans share the first span's
        placeholder. Null text and text without spans are returned unchanged."""
        return apply_edits(F.col(column), build_redaction_edits(self.spans(column)))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidates in the ``text`` column, including those in duplicate rows.

    Other columns are ignored. If there are no candidates, all labelers are weighted equally.
    """
    codes = docs.select(F.explode(candidates("text").traits).alias("traits"))
    histogram = sorted(codes.groupBy("traits").count().collect())
    codes = np.array([row["traits"] for row in histogram], np.int64).reshape(
        -1, len(_FEATURE_CARDINALITIES)
    )
    counts = np.array([row["count"] for row in histogram], np.float64)

    votes = codes[:, 1 : 1 + len(LABELERS)] - ABSTAIN
    reliabilities, pii_probs = estimate_reliabilities(votes, counts)
    features = np.eye(_FEATURE_OFFSETS[-1])[codes + _FEATURE_OFFSETS[:-1]].sum(axis=1)
    # For features unseen in the corpus, the classifier falls back to the weighted vote.
    prior = np.zeros(_FEATURE_OFFSETS[-1])
    log_odds = np.outer(np.log(reliabilities / (1 - reliabilities)), [-1, 0, 1])
    prior[_FEATURE_OFFSETS[1] : _FEATURE_OFFSETS[1 + len(LABELERS)]] = log_odds.ravel()
    weights = _train_classifier(features, pii_probs, counts * votes.any(axis=1), prior)
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(dict(zip(names, reliabilities.tolist())), tuple(weights.tolist()))
