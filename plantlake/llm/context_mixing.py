"""Bit-level context-mixing language model, based on Mahoney's PAQ compressors (2005).

Each bit is predicted from five contexts: the previous one to four bytes and the current word
prefix. A mixer computes a weighted sum of their logits, with a gate selecting the weight set from
the evidence levels of the two longest contexts. An adaptive probability map (APM) refines the sum.

All predictions for a byte depend only on its *byte context*: the byte, the previous four bytes and
a hash of the word prefix, packed into 64 bits. The corpus can therefore be aggregated losslessly
into byte context counts. Predictor counts are summed from that table, and the mixer and APM are
trained online over all of it. Scoring never updates the model, so a document's score does not
depend on the other documents in its task.

Counts stay in a table with no collisions between contexts. Costs of the most frequent byte contexts
are broadcast for map-side lookup. The remaining byte contexts are joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import (
    to_list_array,
    find_run_boundaries,
    sigmoid,
    to_struct_array,
)
from plantlake.llm.context_counts import (
    NUM_EVIDENCE_LEVELS,
    NUM_PREDICTORS,
    ContextBlock,
    BlockPredictions,
    PredictorCounts,
    count_predictor_keys,
    build_context_blocks,
)
from plantlake.llm.situations import (
    BYTE_SHIFT,
    hash_contexts,
    count_byte_contexts,
    extract_contexts,
)
from plantlake.llm.tasks import Batches, map_batches, make_text_udf
from plantlake.session import materialize

EPOCHS = 2
MAX_COMMON_CONTEXTS = 1 << 21

# Each byte's bits (MSB first) and each bit's tree node: a leading 1, then the preceding bits.
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_NODES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)

_NUM_GATES = NUM_EVIDENCE_LEVELS * NUM_EVIDENCE_LEVELS * 8
_MAP_STEPS = 24
_LEARNING_RATE = 0.1

# The broadcast cost table has 2**_ENTRY_BITS slots, indexed by the high bits of a context hash.
# Each slot stores the remaining hash bits as a tag, followed by the fixed-point cost.
_ENTRY_BITS = 22
_COST_MASK = np.uint64((1 << _ENTRY_BITS) - 1)
_STEPS_PER_BIT = 1 << 14

_CONTEXT_BATCH_SIZE = 1024
_TEXT_STATS_SCHEMA = "struct<steps: bigint, n_bytes: bigint, rare: array<bigint>>"


class _MixerInputs(NamedTuple):
    """Per-bit predictor logits, gates, tree nodes and target bits for a batch of byte contexts."""

    logits: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def _iter_minibatches(block: ContextBlock) -> Iterator[tuple[_MixerInputs, np.ndarray]]:
    """Yield a block's mixer inputs and values in minibatches."""
    for start in range(0, len(block.situations), _CONTEXT_BATCH_SIZE):
        batch = slice(start, start + _CONTEXT_BATCH_SIZE)
        byte = block.situations[batch] >> BYTE_SHIFT & 0xFF
        nodes = _NODES.take(byte, axis=0)
        bits = _BITS.take(byte, axis=0).astype(np.float32)
        logits, levels = block.predictions(batch)
        gates = (
            levels[-2] * NUM_EVIDENCE_LEVELS
            + levels[-1]
            + NUM_EVIDENCE_LEVELS * NUM_EVIDENCE_LEVELS * np.arange(8)
        )
        yield _MixerInputs(logits * (2 * bits - 1), gates, nodes, bits), block.values[
            batch
        ]


class Mixer:
    """Gated logistic mixer. The flat ``parameters`` array holds the weights followed by the APM,
    which has one correction per tree node and quantized mixed logit."""

    def __init__(self, parameters: np.ndarray | None = None) -> None:
        if parameters is None:
            weights = np.full(NUM_PREDICTORS * _NUM_GATES, 1 / NUM_PREDICTORS)
            parameters = np.concatenate([weights, np.zeros(256 * _MAP_STEPS)])
        self.parameters = parameters.astype(np.float32)
        self._squares = np.ones(len(parameters))

    def _predict(
        self, inputs: _MixerInputs
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed logit, APM index and refined logit for each bit."""
        weights, corrections = np.split(self.parameters, [NUM_PREDICTORS * _NUM_GATES])
        gated_weights = weights.reshape(NUM_PREDICTORS, _NUM_GATES).take(
            inputs.gates, axis=1
        )
        mixed = (gated_weights * inputs.logits).sum(axis=0)
        bins = np.clip(mixed + _MAP_STEPS / 2, 0, _MAP_STEPS - 1).astype(np.int64)
        apm_indices = inputs.nodes * _MAP_STEPS + bins
        return mixed, apm_indices, mixed + corrections.take(apm_indices)

    def code_lengths(self, inputs: _MixerInputs) -> np.ndarray:
        """Return the code length, in bits, of each context's target byte."""
        error_logits = self._predict(inputs)[2] * (1 - 2 * inputs.bits)
        return np.log2(
            (1 + np.exp(error_logits.clip(-60, 60))).prod(axis=1, dtype=np.float64)
        )

    def learn(self, inputs: _MixerInputs, counts: np.ndarray) -> None:
        """Apply one AdaGrad step to the weights (mixed error) and the APM (refined error)."""
        mixed, apm_indices, refined = self._predict(inputs)
        mixed, refined = (
            (sigmoid(z) - inputs.bits) * counts[:, None] for z in (mixed, refined)
        )
        gates = inputs.gates.ravel()
        gradient = np.concatenate(
            [
                np.bincount(gates, (mixed * logits).ravel(), _NUM_GATES)
                for logits in inputs.logits
            ]
            + [np.bincount(apm_indices.ravel(), refined.ravel(), 256 * _MAP_STEPS)]
        )
        self._squares += gradient**2
        self.parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squares)


def _train_epoch(predictions: BlockPredictions, initial_mixer: Mixer) -> Mixer:
    """Train one mixer online per task, then average their parameters weighted by sample count."""

    def train_partition(blocks: Iterable[ContextBlock]) -> Batches:
        mixer = Mixer(initial_mixer.parameters)
        n_samples = 0
        for block in blocks:
            for inputs, counts in _iter_minibatches(block):
                mixer.learn(inputs, counts)
            n_samples += block.values.sum()
        if n_samples:
            yield pa.record_batch(
                {"seen": [n_samples], "parameters": [mixer.parameters]}
            )

    task_params = predictions.map(
        train_partition, "seen bigint, parameters array<float>"
    )
    values = task_params.select(
        "seen", F.posexplode("parameters").alias("number", "value")
    )
    mean = F.sum(F.col("seen") * F.col("value").cast("double")) / F.sum("seen")
    means = values.groupBy("number").agg(mean.alias("mean")).toArrow().sort_by("number")
    return Mixer(means["mean"].to_numpy()) if len(means) else initial_mixer


def _steps(mixer: Mixer, block: ContextBlock) -> np.ndarray:
    """Return each byte context's cost as a fixed-point integer, so sums are order-independent."""
    costs = np.concatenate(
        [mixer.code_lengths(inputs) for inputs, _ in _iter_minibatches(block)]
    )
    return np.rint(costs * _STEPS_PER_BIT).clip(1, _COST_MASK).astype(np.int64)


class _CommonCostTable:
    """Hash table of costs, built from byte contexts in descending frequency order. Contexts that
    collide with an occupied slot go into a sorted overflow array."""

    def __init__(self, contexts: np.ndarray, steps: np.ndarray) -> None:
        hashes = hash_contexts(contexts)
        steps = steps.view(np.uint64)
        slots, first_indices = np.unique(
            hashes >> (64 - _ENTRY_BITS), return_index=True
        )
        self._table = np.zeros(1 << _ENTRY_BITS, np.uint64)
        self._table[slots] = hashes[first_indices] << _ENTRY_BITS | steps[first_indices]
        hashes = np.delete(hashes, first_indices)
        steps = np.delete(steps, first_indices)
        order = np.argsort(hashes)
        self._codes = hashes[order]
        self._steps = steps[order]

    def tally(self, texts: pa.Array) -> pa.Array:
        """Return each text's total cost for common contexts, byte length and rare contexts."""
        contexts, offsets = extract_contexts(texts)
        hashes = hash_contexts(contexts)
        slots = (hashes >> (64 - _ENTRY_BITS)).view(np.int64)
        tags = hashes << _ENTRY_BITS
        # Costs are never zero, so one check detects both empty slots and tag mismatches.
        steps = self._table.take(slots) ^ tags
        misses = np.flatnonzero(steps - 1 >= _COST_MASK)
        steps[misses] = 0
        if len(self._codes):
            positions = np.searchsorted(self._codes, hashes[misses]).clip(
                max=len(self._codes) - 1
            )
            in_overflow = self._codes[positions] == hashes[misses]
            steps[misses[in_overflow]] = self._steps[positions[in_overflow]]
            misses = misses[~in_overflow]
        return to_struct_array(
            steps=np.add.reduceat(steps, offsets[:-1]).view(np.int64),
            n_bytes=np.diff(offsets),
            rare=to_list_array(contexts[misses], np.searchsorted(misses, offsets)),
        )


@dataclass(frozen=True)
class MixingModel:
    """A corpus's byte context counts (``situations``) with the fitted predictors and mixer."""

    situations: DataFrame
    predictors: PredictorCounts
    mixer: Mixer

    def _priced(self, contexts: DataFrame) -> pa.Table:
        """Score a bounded set of byte contexts and collect ``item``, ``value`` and ``steps``."""
        mixer = self.mixer

        def compute_costs(blocks: Iterable[ContextBlock]) -> Batches:
            for block in blocks:
                columns = [block.situations, block.values, _steps(mixer, block)]
                yield pa.record_batch(columns, ["item", "value", "steps"])

        predictions = self.predictors.evidence(build_context_blocks(contexts))
        return predictions.map(
            compute_costs, "item bigint, value bigint, steps bigint"
        ).toArrow()

    def costs(self, contexts: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each context's target byte."""
        queries = pa.table({"item": contexts, "place": np.arange(len(contexts))})
        scored = self._priced(self.situations.sparkSession.createDataFrame(queries))
        return scored.sort_by("value")["steps"].to_numpy() / _STEPS_PER_BIT

    def _common_costs(self, common: int) -> _CommonCostTable:
        """Build a cost lookup table for up to ``common`` of the most frequent byte contexts."""
        hist = (
            self.situations.groupBy("count")
            .agg(F.count("*").alias("situations"))
            .toArrow()
        )
        hist = hist.sort_by([("count", "descending")])
        excluded = hist["count"].to_numpy()[
            hist["situations"].to_numpy().cumsum() > common
        ]
        scored = self._priced(
            self.situations.filter(F.col("count") > int(excluded.max(initial=0)))
        )
        scored = scored.sort_by([("value", "descending")])
        return _CommonCostTable(scored["item"].to_numpy(), scored["steps"].to_numpy())

    def score(
        self, docs: DataFrame, *cols: Column | str, common: int = MAX_COMMON_CONTEXTS
    ) -> DataFrame:
        """Return ``cols`` and a ``code`` struct for each row: the text's total code length
        (``bits``) and its length as read by the model (``n_bytes``).

        A null or empty text is a single end-of-text byte. Identical texts get identical scores.
        Costs for up to ``common`` byte contexts are broadcast; this does not affect the results.
        """
        mixer = self.mixer

        def sum_by_row(blocks: Iterable[ContextBlock]) -> Batches:
            for block in blocks:
                run_starts = find_run_boundaries(block.values)[:-1]
                sums = np.add.reduceat(_steps(mixer, block), run_starts)
                yield pa.record_batch({"row": block.values[run_starts], "steps": sums})

        costs_bc = docs.sparkSession.sparkContext.broadcast(self._common_costs(common))
        stats_udf = make_text_udf(
            lambda texts: costs_bc.value.tally(texts), _TEXT_STATS_SCHEMA
        )
        stats = docs.select(
            F.struct(*cols).alias("kept"), stats_udf("text").alias("tally")
        )
        stats = stats.select(
            "kept", "tally.*", F.monotonically_increasing_id().alias("row")
        )
        stats = materialize(stats, "tallies")

        rare_costs = (
            self.predictors.evidence(
                build_context_blocks(stats.select(F.explode("rare"), "row"))
            )
            .map(sum_by_row, "row bigint, steps bigint")
            .groupBy("row")
            .agg(F.sum("steps").alias("rare_steps"))
        )
        bits = (F.col("steps") + F.zeroifnull("rare_steps")) / _STEPS_PER_BIT
        code = F.struct(bits.alias("bits"), "n_bytes").alias("code")
        return stats.join(rare_costs, "row", "left").select("kept.*", code)


def fit_mixing_model(docs: DataFrame, epochs: int = EPOCHS) -> MixingModel:
    """Fit the model on every byte of ``text``, including duplicate rows. With empty input, each
    byte costs eight bits. Model size grows with the number of distinct contexts."""
    context_counts = count_byte_contexts(docs)
    blocks = build_context_blocks(context_counts)
    predictors = count_predictor_keys(blocks, context_counts.count())
    predictions = predictors.evidence(blocks, counted=True).stored()
    mixer = Mixer()
    for _ in range(epochs):
        mixer = _train_epoch(predictions, mixer)
    return MixingModel(context_counts, predictors, mixer)
