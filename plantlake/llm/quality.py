"""A document quality classifier based on random-indexing word vectors.

Each word has a fixed, sparse, random index vector. Its embedding is the sum of the index vectors of
its neighbours across the corpus (Sahlgren, 2005), computed in a single unsupervised pass. Documents
are represented by the mean and standard deviation of their word vectors. A two-layer MLP is trained
on these features and calibrated by temperature scaling on held-out examples (Guo et al., 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    sigmoid,
    span_hashes,
)
from plantlake.llm.tasks import Batches, map_batches, make_text_udf
from plantlake.llm.texts import iter_text_chunks, translate, to_utf8_buffers
from plantlake.session import materialize

# Words are hashed into this many buckets, so the model size is independent of the corpus.
WORD_HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
MAX_EXAMPLES = 30_000

# The four non-zero entries of each sparse index vector.
_INDEX_SIGNS = (1, -1, 1, -1)
# Word repetition rates are computed for each lookback window from one word up to this size.
_REPEAT_WINDOW_WORDS = 6
NUM_FEATURES = 2 * EMBEDDING_DIM + _REPEAT_WINDOW_WORDS + 1
_WORD_BATCH_SIZE = 1 << 14

# Byte class lookup table: 0 for whitespace, 1 for punctuation, 2 for word bytes.
_BYTE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 1 if chr(byte) in string.punctuation else 2
    for byte in range(256)
)

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
# The L2 penalty is divided by the number of examples, so it acts as a prior.
_L2_PENALTY = 10.0
_CALIBRATE_EVERY = 5


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each token (word or punctuation run) and per-text token offsets."""
    data, offsets = to_utf8_buffers(texts)
    byte_classes = translate(data, _BYTE_CLASSES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    stops = boundaries[token_runs + 1]
    buckets = span_hashes(data, starts, stops).view(np.int64) & (WORD_HASH_BUCKETS - 1)
    return buckets, np.searchsorted(starts, offsets)


def _context_sums(batches: Batches) -> Batches:
    # A word has one index vector as a left neighbour and another as a right neighbour.
    index_dims = np.random.default_rng(0).integers(
        EMBEDDING_DIM, size=(2, len(_INDEX_SIGNS), WORD_HASH_BUCKETS)
    )
    sums = np.zeros(WORD_HASH_BUCKETS * EMBEDDING_DIM, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            buckets, text_offsets = _hash_words(texts)
            has_previous = np.ones(len(buckets) + 1, bool)
            has_previous[text_offsets] = False
            left_words = buckets[has_previous[1:]]
            right_words = buckets[has_previous[:-1]]
            for side, (words, neighbours) in enumerate(
                [(right_words, left_words), (left_words, right_words)]
            ):
                row_offsets = words * EMBEDDING_DIM
                for dims, sign in zip(index_dims[side], _INDEX_SIGNS):
                    np.add.at(sums, row_offsets + dims[neighbours], sign)
    sums = sums.reshape(WORD_HASH_BUCKETS, EMBEDDING_DIM)
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_buckets, "sums": matrix_to_list_array(sums[nonzero_buckets])}
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per word hash bucket from the full corpus; unseen buckets are zero."""
    partial_sums = map_batches(
        docs.select("text"), _context_sums, "slot long, sums array<long>"
    )
    totals = F.expr(
        f"array({', '.join(f'sum(sums[{d}])' for d in range(EMBEDDING_DIM))})"
    )
    table = partial_sums.groupBy("slot").agg(totals.alias("sums")).toArrow()
    sums = np.zeros((WORD_HASH_BUCKETS, EMBEDDING_DIM))
    sums[table["slot"].to_numpy()] = list_array_to_matrix(table["sums"], EMBEDDING_DIM)
    # The signed square root prevents the most frequent neighbours from dominating.
    damped = np.sign(sums) * np.sqrt(np.abs(sums))
    return (damped / np.linalg.norm(damped, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute per-text features: word vector mean and standard deviation, word repetition rates
    and log word count. A text without words gets all zeros."""
    buckets, text_offsets = _hash_words(texts)
    sums, square_sums = np.zeros((2, len(texts), EMBEDDING_DIM))
    repeat_counts = np.zeros((len(texts), _REPEAT_WINDOW_WORDS))
    for row, (text_start, text_end) in enumerate(pairwise(text_offsets.tolist())):
        text_buckets = buckets[text_start:text_end]
        for start in range(0, len(text_buckets), _WORD_BATCH_SIZE):
            batch_vectors = vectors.take(
                text_buckets[start : start + _WORD_BATCH_SIZE], axis=0
            )
            sums[row] += np.einsum("wd->d", batch_vectors)
            square_sums[row] += np.einsum("wd,wd->d", batch_vectors, batch_vectors)
        is_repeat = np.zeros(len(text_buckets), bool)
        for lag in range(1, _REPEAT_WINDOW_WORDS + 1):
            is_repeat[lag:] |= text_buckets[lag:] == text_buckets[:-lag]
            repeat_counts[row, lag - 1] = np.count_nonzero(is_repeat)
    word_counts = np.diff(text_offsets)[:, None]
    means = sums / word_counts.clip(1)
    stds = np.sqrt((square_sums / word_counts.clip(1) - means**2).clip(0))
    return np.hstack(
        [means, stds, repeat_counts / word_counts.clip(1), np.log1p(word_counts)]
    )


class MlpClassifier:
    """A binary classifier with standardised inputs and one ReLU hidden layer, trained with Adam."""

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit the classifier, holding out every fifth example for temperature calibration."""
        self._random = np.random.default_rng(0)
        self._centre = 0.0
        self._scale = 1.0
        self.temperature = 1.0
        hidden_weights = self._random.normal(
            0, NUM_FEATURES**-0.5, (NUM_FEATURES, _HIDDEN_UNITS)
        )
        self._weights = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATE_EVERY == 0
        if len(labels):
            self._centre = features.mean(axis=0)
            self._scale = features.std(axis=0).clip(1e-3)
            self._train(
                (features[~is_holdout] - self._centre) / self._scale,
                labels[~is_holdout],
            )
        if is_holdout.any():
            self._calibrate(self._logits(features[is_holdout]), labels[is_holdout])

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self._centre) / self._scale)[1]

    def _train(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        hidden_weights, _, output_weights, _ = self._weights
        penalty = _L2_PENALTY / max(len(labels), 10 * _BATCH_SIZE)
        moments = [np.zeros((2, *weights.shape)) for weights in self._weights]
        for step in range(1, _TRAINING_STEPS + 1):
            batch = self._random.integers(len(labels), size=_BATCH_SIZE)
            hidden, logits = self._forward(inputs[batch])
            logit_grads = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
            hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
            gradients = (
                inputs[batch].T @ hidden_grads + penalty * hidden_weights,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + penalty * output_weights,
                logit_grads.sum(keepdims=True),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, (first_moment, second_moment), gradient in zip(
                self._weights, moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        # Platt's target smoothing prevents overconfidence on small, separable calibration sets.
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
            negatives + 2
        )
        temperatures = np.geomspace(0.25, 4, 81)
        scaled_logits = logits / temperatures[:, None]
        losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
        self.temperature = float(temperatures[losses.argmin()])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits(features) / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Fitted word vectors and classifier. About 8 MB, regardless of corpus size."""

    vectors: np.ndarray
    network: MlpClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null is scored as an empty string, and identical texts get identical scores.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            features = pool_word_vectors(texts, broadcast_model.value.vectors)
            return pa.array(
                broadcast_model.value.network.probabilities(features).round(12)
            )

        return make_text_udf(score_batch, "double")(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the classifier on ``labels`` (``doc_id``,
    ``quality``) for at most ``max_examples`` documents, sampled by a hash of the id.

    Labels other than 0 and 1, and labels with no matching document, are ignored; multiple labels
    for one id are averaged. Training examples are deduplicated. With no examples, every score is
    0.5. Extra columns are ignored.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(
            pool_word_vectors(texts, broadcast_vectors.value)
        ),
        "array<double>",
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "label",
        F.xxhash64("doc_id", "text").alias("draw"),
        features_udf("text").alias("features"),
    )
    distinct_examples = materialize(examples, "examples").dropDuplicates(["draw"])
    # Several texts may share an id, so apply the limit again.
    sampled_hashes = (
        distinct_examples.select("draw").orderBy("draw").limit(max_examples)
    )
    table = (
        distinct_examples.join(F.broadcast(sampled_hashes), "draw")
        .toArrow()
        .sort_by("draw")
    )
    features = list_array_to_matrix(table["features"], NUM_FEATURES)
    return QualityModel(vectors, MlpClassifier(features, table["label"].to_numpy()))
