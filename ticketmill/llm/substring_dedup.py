"""Deduplicate passages using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.llm.arrays import group_sums, ranges
from ticketmill.llm.corpus import Corpus, map_texts, workspace
from ticketmill.llm.texts import Slices, Texts, pieces
from ticketmill.llm.windows import (
    WINDOWS_PER_BUCKET,
    Windows,
    read_spans,
    find_repeated_spans,
    spans_or_empty,
)

_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, windows_per_bucket: int = WINDOWS_PER_BUCKET
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Windows are
    compared on the original input, so the first occurrence of a passage is kept unless it overlaps a duplicate.
    Adds these columns:

    - `removed_spans`: the maximal removed intervals, as zero-based, half-open word ranges;
    - `n_words` and `n_removed`;
    - `kept_text`: the text without the removed words and their trailing whitespace.

    Nothing is removed from texts that are null, empty or shorter than the window. See `Corpus` for how null
    and duplicate ids are handled.
    """
    if window < 1:
        raise Refused("A window needs at least one word.")
    corpus = Corpus(docs)
    with workspace(corpus.spark, "passages") as materialize:
        n_bytes = corpus.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        repeats_df = find_repeated_spans(
            corpus.texts,
            partial(_iter_word_windows, width=window),
            window,
            n_bytes // _TYPICAL_WORD_BYTES,
            spare_first=True,
            windows_per_bucket=windows_per_bucket,
        )
        spans_df = materialize(repeats_df.withColumnRenamed("spans", "removed_spans"))
    marked_df = corpus.attach(spans_df).withColumn(
        "removed_spans", spans_or_empty("removed_spans")
    )
    return map_texts(
        marked_df,
        _remove_word_spans,
        "n_words bigint, n_removed bigint, kept_text string",
        F.col("removed_spans"),
    )


def _iter_word_windows(batch: pa.RecordBatch, width: int) -> Iterator[Windows]:
    keys = batch["key"].to_numpy()
    for row_slice, texts in pieces(batch["text"]):
        words = texts.words()
        word_hashes = texts.hashes(words.starts, words.stops)
        window_counts = np.maximum(words.counts - width + 1, 0)
        window_starts = ranges(words.bounds[:-1], window_counts)
        yield Windows.hashed(
            np.repeat(keys[row_slice], window_counts),
            ranges(0, window_counts),
            word_hashes,
            window_starts,
            width,
        )


def _remove_word_spans(texts: Texts, removed_spans: pa.Array) -> dict:
    words = texts.words()
    spans = read_spans(removed_spans, words.bounds)
    next_word_starts = np.append(words.starts, len(texts.data))[spans.stops]
    byte_spans = Slices(
        words.starts[spans.starts],
        np.minimum(next_word_starts, texts.bounds[spans.owners + 1]),
        spans.bounds,
    )
    return {
        "n_words": words.counts,
        "n_removed": group_sums(spans.lengths, spans.bounds),
        "kept_text": texts.without(byte_spans).to_arrow(),
    }
