"""Line-level quality scoring with a conditional random field (CRF).

Each line is classified as good or bad from its own features and the features and labels of adjacent lines. A
document's score is the expected fraction of its bytes that are in good lines.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ticketmill.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    ranges,
    run_starts,
    mix64,
    stable_argsort,
)
from ticketmill.llm.chain import LinearChainCRF, fit_crf
from ticketmill.llm.corpus import map_texts
from ticketmill.llm.labelled import Sample, SampleLimits, draw_sample, resolve_labels
from ticketmill.llm.texts import Slices, Texts, list_column, pieces

_SENTENCE_ENDS = b".?!"
_PROSE_PUNCTUATION = b".,"
_L2_PENALTY = 1e-4


def classify_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train on a sample within `limits` using `labels` (`doc_id`, `quality`), then apply `score_quality`.

    With no labelled lines, every line scores 0.5. See `resolve_labels` for invalid and conflicting labels.
    """
    return score_quality(
        docs,
        fit_line_model(draw_sample(docs, resolve_labels(labels, "quality"), limits)),
    )


def score_quality(docs: DataFrame, model: "LineModel") -> DataFrame:
    """Add `score`, from 0 to 1, and `line_scores`, the probability that each non-blank line is good.

    Both depend only on the text. A null, empty or blank text has no line scores and scores 0. Null ids and
    duplicate rows are scored like any other row. No shuffle is required.
    """
    return map_texts(docs, model.judge, "score double, line_scores array<double>")


@dataclass(frozen=True)
class LineModel:
    """A linear-chain CRF, with the mean (`centre`) and standard deviation (`spread`) that scale its features."""

    centre: np.ndarray
    spread: np.ndarray
    chain: LinearChainCRF

    def judge(self, texts: Texts) -> dict:
        lines, features = extract_line_features(texts)
        line_scores = self.chain.marginals(
            _standardize(features, self.centre, self.spread), lines.counts
        )
        good_bytes = group_sums(line_scores * lines.lengths, lines.bounds, np.float64)
        score = good_bytes / np.maximum(group_sums(lines.lengths, lines.bounds), 1)
        return {
            "score": np.minimum(score, 1),
            "line_scores": list_column(line_scores, lines.bounds),
        }


def fit_line_model(sample: Sample) -> LineModel:
    """Fit the line-level CRF. Labels are per document, so each line inherits its document's label."""
    batches = [extract_line_features(texts) for _, texts in pieces(sample.texts)] or [
        extract_line_features(Texts.of(sample.texts))
    ]
    line_counts = np.concatenate([lines.counts for lines, _ in batches])
    features = np.vstack([features for _, features in batches])
    if not len(features):
        n_features = features.shape[1]
        return LineModel(
            np.zeros(n_features),
            np.ones(n_features),
            LinearChainCRF(np.zeros(n_features + 1), np.zeros((2, 2))),
        )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    crf = fit_crf(
        _standardize(features, mean, std),
        line_counts,
        np.repeat(sample.labels, line_counts),
        _L2_PENALTY,
    )
    return LineModel(mean, std, crf)


def extract_line_features(texts: Texts) -> tuple[Slices, np.ndarray]:
    """Return the non-blank lines and a matrix of each line's own, neighbouring-line and position features."""
    words, lines = texts.words(), texts.lines()
    first_words = np.searchsorted(words.starts, lines.starts)
    non_blank = np.flatnonzero(np.diff(first_words, append=len(words.starts)))
    word_bounds = np.append(first_words[non_blank], len(words.starts))
    starts = words.starts[word_bounds[:-1]]
    stops = words.stops[word_bounds[1:] - 1]
    lines = Slices(starts, stops, np.searchsorted(non_blank, lines.bounds))

    base_features = _compute_base_features(texts, words, lines, word_bounds)
    is_first = ranges(0, lines.counts) == 0
    is_last = np.roll(is_first, -1)
    lag = np.roll(base_features, 1, axis=0) * ~is_first[:, None]
    lead = np.roll(base_features, -1, axis=0) * ~is_last[:, None]
    is_only_line = is_first & is_last
    return lines, np.column_stack(
        [
            base_features,
            lag,
            lead,
            is_first,
            is_last,
            is_only_line,
            is_only_line * base_features[:, 0],
        ]
    )


def _compute_base_features(
    texts: Texts, words: Slices, lines: Slices, word_bounds: np.ndarray
) -> np.ndarray:
    data, n_words = texts.data, np.diff(word_bounds)
    n_bytes = group_sums(words.lengths, word_bounds)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(mask), np.append(lines.starts, len(data))
                )
            )
            / n_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, word_bounds) / n_words

    is_upper = data - np.uint8(65) < 26
    is_digit = data - np.uint8(48) < 10
    is_punct = np.logical_or.reduce([data == char for char in _PROSE_PUNCTUATION])
    is_symbol = (data - np.uint8(33) < 94) & ~(
        is_upper | is_digit | is_punct | (data - np.uint8(97) < 26)
    )
    return np.column_stack(
        [
            np.log(n_words),
            1 / n_words,
            np.log(n_bytes / n_words),
            *map(byte_fraction, (is_upper, is_digit, is_punct, is_symbol)),
            word_fraction(words.lengths <= 3),
            word_fraction(_mark_repeated_bigrams(texts, words)),
            is_upper[lines.starts],
            np.isin(data[lines.stops - 1], list(_SENTENCE_ENDS)),
        ]
    )


def _mark_repeated_bigrams(texts: Texts, words: Slices) -> np.ndarray:
    """Return a mask of the words that end a bigram seen earlier in the same text."""
    word_hashes = texts.hashes(words.starts, words.stops)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    bigrams = words.owners << 32 | (
        mix64(word_hashes + prev_hashes * GOLDEN_GAMMA) >> np.uint64(32)
    ).view(np.int64)
    order = stable_argsort(bigrams)
    is_repeated = np.empty(len(bigrams), bool)
    is_repeated[order] = ~run_starts(bigrams[order])
    return is_repeated


def _standardize(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Convert the features to z-scores and append an intercept column."""
    return np.column_stack([(features - mean) / std, np.ones(len(features))])
