"""Toxicity scoring with a small convolutional network and per-language threshold calibration.

Each word is represented as the sum of two hashed embeddings, one for the word and one for its prefix (stem), so
the model generalizes to unseen forms of an insult. Convolutional filters of several widths are followed by global
max pooling, so an abusive phrase has the same weight regardless of document length.
"""

from dataclasses import dataclass
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.hashing import random_fraction
from ticketmill.llm.arrays import counts_to_bounds, ranges, mix64
from ticketmill.llm.corpus import map_texts
from ticketmill.llm.labelled import (
    Sample,
    SampleLimits,
    draw_sample,
    resolve_labels,
    sigmoid,
)
from ticketmill.llm.texts import Texts, pieces
from ticketmill.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_HASH_BUCKETS = 2**20
_MAX_EMBEDDINGS = 2**15
_EMBEDDING_DIM = 8
_STEM_BYTES = 6

# The width of each filter, in words.
_FILTER_WIDTHS = np.repeat([1, 2, 3], 6)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())

_BATCH_SIZE = 32
_EPOCHS = 2
_MIN_STEPS = 300
_WEIGHT_DECAY = 1e-3

# Assumed fraction of incorrect labels, which keeps the network from overfitting to mislabelled examples.
_LABEL_NOISE = 0.02

# For embeddings, filters, biases, head and intercept. Embeddings use a lower rate to avoid memorizing texts.
_LEARNING_RATES = (0.05, 0.1, 0.1, 0.1, 0.1)

_CALIBRATION_FRACTION = 0.1
_SCORE_STEPS = 200


def detect_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `toxic`) and classify every row of `docs`, which must also have `lang`.

    Returns `doc_id`, `lang`, the `score` from 0 to 1, the language's `threshold` and whether the row is
    `flagged`. The score depends only on the text. The network is trained on a sample within `limits`, and the
    thresholds are calibrated on the remaining labelled rows, a holdout of at least 10%.

    A null or empty text scores the same as one that activates no filter. Without labelled rows every score is 0.
    Null ids and duplicate rows are scored like any other row; see `resolve_labels` for label edge cases.
    """
    resolved_labels = resolve_labels(labels, "toxic")
    is_training = (
        random_fraction(limits.seed, "calibration", "doc_id") >= _CALIBRATION_FRACTION
    )
    sample = draw_sample(docs, resolved_labels.filter(is_training), limits)
    scored = score_toxicity(
        docs.select("doc_id", "lang", "text"), fit_network(sample, limits.seed)
    )
    scores = materialize(
        scored.select("doc_id", F.col("lang").cast("string"), "score"), "toxicity"
    )

    training_ids = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": sample.doc_ids}))
    )
    return flag_by_language(
        scores,
        calibrate_thresholds(
            scores.join(
                resolved_labels.join(training_ids, "doc_id", "left_anti"), "doc_id"
            )
        ),
    )


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `score`, `threshold` (from `calibrate_thresholds`) and `flagged`.

    A null `lang` is treated as its own language. Languages without a threshold use `DEFAULT_THRESHOLD`.
    """
    scores = scored.select("doc_id", "lang", "score")
    thresholds = materialize(
        thresholds.withColumnRenamed("lang", "calibrated"), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scores.join(
        thresholds, F.col("lang").eqNullSafe(F.col("calibrated")), "left"
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged")
    )


def score_toxicity(docs: DataFrame, network: "Network") -> DataFrame:
    """Add a toxicity `score` computed over each full text. Requires no shuffle."""
    return map_texts(
        docs,
        lambda texts: {"score": network.score(texts)},
        "score double",
        piece_bytes=2**17,
    )


def calibrate_thresholds(examples: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the `threshold` on `score` that maximizes F1 against `label` for each `lang`.

    The threshold is the midpoint of the gap below the lowest flagged score. Languages with fewer than
    `min_examples` of either class are omitted.
    """
    score_bin = F.least(F.floor(F.col("score") * _SCORE_STEPS), F.lit(_SCORE_STEPS - 1))
    counts = examples.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(F.desc("step"))
    f1 = (
        2
        * F.sum("toxic").over(descending_window)
        / (F.sum("rows").over(descending_window) + F.sum("toxic").over(lang_window))
    )
    midpoint = (F.col("step") + F.lead("step", 1, -1).over(descending_window) + 1) / (
        2 * _SCORE_STEPS
    )
    return (
        counts.withColumn(
            "choice", F.struct(f1.alias("f1"), midpoint.alias("threshold"))
        )
        .groupBy("lang")
        .agg(
            F.max("choice").alias("best"),
            F.least(F.sum("toxic"), F.sum("rows") - F.sum("toxic")).alias("fewest"),
        )
        .filter(F.col("fewest") >= min_examples)
        .select("lang", "best.threshold")
    )


@dataclass(frozen=True)
class Network:
    """A text CNN over hashed features. `slots` maps hash buckets to rows of `embeddings`; row 0 is all zeros.

    `tags` stores the full hash that each row was trained on. Other hashes in the same bucket map to row 0;
    otherwise long texts would be flagged because of hash collisions with insults.
    """

    slots: np.ndarray
    tags: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    head: np.ndarray
    intercept: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        embedding_ids, bounds = self.look_up(*_hash_words(texts))
        pooled = np.maximum.reduceat(
            self.filters @ self.windows(embedding_ids).T, bounds[:-1], axis=1
        )
        return self.output(np.maximum(pooled.T + self.biases, 0))

    def look_up(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of the words, zero-padded after each text, and the text boundaries."""
        embedding_ids = self.slots[
            (hashes & np.uint64(_HASH_BUCKETS - 1)).view(np.int64)
        ]
        bounds = counts_to_bounds(counts + _MAX_FILTER_WIDTH)
        padded = np.zeros((2, bounds[-1]), np.int64)
        padded[:, ranges(bounds[:-1], counts)] = embedding_ids * (
            self.tags[embedding_ids] == hashes
        )
        return padded, bounds

    def windows(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Concatenate the word vectors in each sliding window. Windows starting on padding or an unknown word are zero."""
        vectors = self.embeddings.take(embedding_ids[0], axis=0) + self.embeddings.take(
            embedding_ids[1], axis=0
        )
        flat = np.append(
            vectors, np.zeros((_MAX_FILTER_WIDTH - 1) * _EMBEDDING_DIM, np.float32)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            flat, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )[::_EMBEDDING_DIM]
        return windows * embedding_ids.any(axis=0).astype(np.float32)[:, None]

    def output(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(pooled.astype(np.float64) @ self.head + self.intercept)


def fit_network(sample: Sample, seed: int) -> Network:
    """Train the network by minimizing cross-entropy with Adagrad on seeded mini-batches."""
    rng = np.random.default_rng(seed)
    hashed_chunks = [_hash_words(texts) for _, texts in pieces(sample.texts)] or [
        _hash_words(Texts.of(sample.texts))
    ]
    network = _init_network(hashed_chunks, sample.labels, rng)
    embedding_ids = np.hstack(
        [network.look_up(*chunk)[0].astype(np.uint16) for chunk in hashed_chunks]
    )
    lengths = (
        np.concatenate([counts for _, counts in hashed_chunks]) + _MAX_FILTER_WIDTH
    )
    starts = counts_to_bounds(lengths)

    weights = (
        network.embeddings,
        network.filters,
        network.biases,
        network.head,
        network.intercept,
    )
    accumulators = [np.full_like(weight, 1e-3) for weight in weights]
    num_batches = ceil(len(lengths) / _BATCH_SIZE)
    for _ in range(max(_EPOCHS, ceil(_MIN_STEPS / num_batches)) if num_batches else 0):
        for batch in np.array_split(rng.permutation(len(lengths)), num_batches):
            inputs = embedding_ids[:, ranges(starts[batch], lengths[batch])]
            gradients = _compute_gradients(
                network, inputs, counts_to_bounds(lengths[batch]), sample.labels[batch]
            )
            for weight, rate, accumulator, (index, gradient) in zip(
                weights, _LEARNING_RATES, accumulators, gradients
            ):
                accumulator[index] += gradient**2
                weight[index] -= rate * gradient / np.sqrt(accumulator[index])
    return network


def _compute_gradients(
    network: Network, embedding_ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return an (index, gradient) pair for each weight array. Gradients flow only through the max-pooled positions."""
    windows = network.windows(embedding_ids)
    activations = network.filters @ windows.T
    max_positions = np.array(
        [
            start + activations[:, start:stop].argmax(axis=1)
            for start, stop in zip(bounds, bounds[1:])
        ]
    )
    pooled = np.maximum(
        activations[np.arange(len(_FILTER_WIDTHS)), max_positions] + network.biases, 0
    )
    probs = network.output(pooled)
    noisy_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * probs
    logit_grads = (
        (noisy_probs - labels)
        * probs
        * (1 - probs)
        / (noisy_probs * (1 - noisy_probs))
        / len(labels)
    )
    activation_grads = logit_grads[:, None] * network.head * (pooled > 0)

    filter_grads = (
        np.einsum("tf,tfw->fw", activation_grads, windows[max_positions])
        * _filter_width_mask()
    )
    pooled_ids = embedding_ids.take(
        max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH), axis=1, mode="clip"
    )
    unique_ids, inverse_indices = np.unique_inverse(pooled_ids)
    embedding_grads = _WEIGHT_DECAY * network.embeddings[unique_ids]
    np.add.at(
        embedding_grads,
        inverse_indices,
        (activation_grads[:, :, None] * network.filters).reshape(
            *max_positions.shape, _MAX_FILTER_WIDTH, _EMBEDDING_DIM
        ),
    )
    return [
        (unique_ids, embedding_grads * (unique_ids > 0)[:, None]),
        (..., filter_grads + _WEIGHT_DECAY * network.filters),
        (..., activation_grads.sum(axis=0)),
        (..., logit_grads @ pooled + _WEIGHT_DECAY * network.head),
        (..., logit_grads.sum(keepdims=True)),
    ]


def _init_network(
    hashed_chunks: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Network:
    """Initialize the network, selecting the hashes to embed by toxicity score and then by frequency.

    The first embedding dimension is initialized to the hash's toxicity score, and the filters to respond to it.
    With random initialization, max pooling would rarely select the few relevant words in a long text.
    """
    hashes, frequencies, toxicity_scores = _compute_hash_toxicity(hashed_chunks, labels)
    ranked = np.lexsort((-frequencies, -toxicity_scores))[: _MAX_EMBEDDINGS - 1]
    occupied_slots, first_indices = np.unique(
        hashes[ranked] & np.uint64(_HASH_BUCKETS - 1), return_index=True
    )
    selected = ranked[first_indices]
    slots = np.zeros(_HASH_BUCKETS, np.uint16)
    slots[occupied_slots] = np.arange(1, len(selected) + 1)

    embeddings = rng.normal(0, 0.02, (len(selected) + 1, _EMBEDDING_DIM)).astype(
        np.float32
    )
    embeddings[0], embeddings[1:, 0] = 0, toxicity_scores[selected]
    filters = (
        rng.normal(0, 0.1, (len(_FILTER_WIDTHS), _MAX_FILTER_WIDTH * _EMBEDDING_DIM))
        * _filter_width_mask()
    ).astype(np.float32)
    filters[:, 0] = 1
    prior_log_odds = (
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        if len(labels)
        else -np.inf
    )
    tags = np.append(np.uint64(0), hashes[selected])
    biases = np.zeros(len(_FILTER_WIDTHS))
    head = np.full(len(_FILTER_WIDTHS), 0.3)
    return Network(
        slots, tags, embeddings, filters, biases, head, np.array([prior_log_odds - 2])
    )


def _compute_hash_toxicity(
    hashed_chunks: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct hashes, their frequencies, and their toxicity scores from 0 to 1.

    The score is based on the fraction of occurrences in toxic texts. It is 0 unless a likelihood-ratio test, corrected
    for multiple comparisons, puts that above the sample's base rate. A word counts once per text, and a stem once per word.
    """
    hashes_by_text = [
        hashes[
            :, start + np.unique(hashes[0, start:stop], return_index=True)[1]
        ].ravel()
        for hashes, counts in hashed_chunks
        for start, stop in zip(counts_to_bounds(counts), np.cumsum(counts))
    ]
    empty = np.zeros(0, np.uint64)
    hashes, frequencies = np.unique(
        np.concatenate([empty, *hashes_by_text]), return_counts=True
    )
    toxic_hashes, toxic_frequencies = np.unique(
        np.concatenate([empty, *compress(hashes_by_text, labels)]), return_counts=True
    )
    toxic_rate = (
        np.bincount(
            np.searchsorted(hashes, toxic_hashes), toxic_frequencies, len(hashes)
        )
        / frequencies
    )
    base_rate = (toxic_frequencies.sum() + 0.5) / (frequencies.sum() + 1)
    clipped_rate = np.clip(toxic_rate, 1e-9, 1 - 1e-9)
    kl_divergence = clipped_rate * np.log(clipped_rate / base_rate) + (
        1 - clipped_rate
    ) * np.log((1 - clipped_rate) / (1 - base_rate))
    z_scores = np.sqrt(2 * frequencies * np.abs(kl_divergence)) * (
        toxic_rate > base_rate
    )
    z_threshold = np.sqrt(2 * np.log1p(np.count_nonzero(frequencies > 3)))
    return (
        hashes,
        frequencies,
        toxic_rate**2 * np.tanh(np.maximum(z_scores - z_threshold, 0)),
    )


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each lowercased word and its stem, and the word count of each text.

    ASCII punctuation is also treated as a word separator here.
    """
    lowered = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    data = lowered.data
    words = lowered.runs(
        (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data > 127)
    )
    stem_hashes = mix64(
        lowered.hashes(
            words.starts, np.minimum(words.stops, words.starts + _STEM_BYTES)
        )
    )
    return (
        np.stack([lowered.hashes(words.starts, words.stops), stem_hashes]),
        words.counts,
    )


def _filter_width_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)
        < _FILTER_WIDTHS[:, None] * _EMBEDDING_DIM
    )
