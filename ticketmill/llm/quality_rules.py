"""Rule-based filters for short or repetitive documents. Repetition is detected with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import group_sums, run_starts
from ticketmill.llm.corpus import map_texts
from ticketmill.llm.suffix_array import maximal_repeats
from ticketmill.llm.texts import Slices, Texts

_SYMBOLS = b"#*$%&|<>"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_passage_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules. Lengths are in words, and a value equal to its limit passes.

    A repeat is a word sequence that occurs at least twice in one text, and every occurrence is counted. A
    repeated phrase has at least `phrase_words` words, and a repeated passage has at least `passage_words`.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 40
    max_repeat_words: int = 200


def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row. No shuffle is required.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters in words, and characters in `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, `n_passage_words`: words covered by repeated phrases and by repeated passages;
    - `longest_repeat`: length of the longest repeat;
    - `covered_fraction`: fraction of words in repeated passages;
    - `base_failed`: the text has too few words, or too many of them are in repeated phrases;
    - `kept`: the text passes the base rules and the limits on passages and on the longest repeat.

    All metrics are 0 for a null or empty text, so it fails as too short. Duplicate rows get the same result.
    """
    with_metrics = map_texts(
        docs,
        partial(_compute_metrics, limits=limits),
        ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS),
    )
    n_words = F.col("n_words")
    n_passage_words = F.col("n_passage_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    exceeds_passage_limit = 100 * n_passage_words > limits.max_passage_percent * n_words
    return with_metrics.withColumns(
        {
            "covered_fraction": n_passage_words / F.greatest(n_words, F.lit(1)),
            "base_failed": base_failed,
            "kept": ~base_failed
            & ~exceeds_passage_limit
            & (F.col("longest_repeat") <= limits.max_repeat_words),
        }
    )


def drop_low_quality(
    docs: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns."""
    temp_names = [
        "text" if name.lower() == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        apply_quality_rules(docs.toDF(*temp_names), limits)
        .filter("kept")
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def _compute_metrics(texts: Texts, limits: QualityLimits) -> dict[str, np.ndarray]:
    in_word = ~texts.is_space()
    words = texts.runs(in_word)
    repeats = _find_maximal_repeats(texts.codes(in_word, words), words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, repeats.owners, repeats.lengths)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": group_sums(in_word & texts.starts_character(), texts.bounds),
        "n_symbols": group_sums(is_symbol, texts.bounds),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(repeats, limits.phrase_words),
        "n_passage_words": _count_repeated_words(repeats, limits.passage_words),
        "longest_repeat": longest_repeat,
    }


def _find_maximal_repeats(word_codes: np.ndarray, words: Slices) -> Slices:
    """Find the maximal repeats within each text. Texts use disjoint alphabets, so they can share one suffix array."""
    alphabet_size = int(word_codes.max(initial=0)) + 2
    text_ids = np.arange(len(words.bounds))
    symbols = np.insert(
        words.owners * alphabet_size + word_codes + 1,
        words.bounds[1:],
        text_ids[:-1] * alphabet_size,
    )
    starts, lengths = maximal_repeats(symbols)
    return Slices(
        starts, starts + lengths, np.searchsorted(starts, words.bounds + text_ids)
    )


def _count_repeated_words(repeats: Slices, min_length: int) -> np.ndarray:
    """Count the words per text covered by repeats of at least `min_length`. Repeats may overlap but never nest."""
    selected = np.flatnonzero(repeats.lengths >= min_length)
    starts = repeats.starts[selected]
    stops = repeats.stops[selected]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return group_sums(stops - starts, np.searchsorted(selected, repeats.bounds))


def _count_duplicate_lines(texts: Texts, words: Slices) -> np.ndarray:
    lines = texts.lines()
    has_word = np.searchsorted(words.starts, lines.stops) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = np.sort(
        (lines.owners << 32 | texts.codes(texts.data != 10, lines))[has_word]
    )
    return np.bincount(line_keys[~run_starts(line_keys)] >> 32, minlength=len(texts))
