"""Label resolution and sampling of training data for the classifiers."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.hashing import random_key
from ticketmill.llm.corpus import text_or_empty
from ticketmill.llm.texts import pieces
from ticketmill.vocabulary import DEFAULT_SEED

_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 32


@dataclass(frozen=True)
class SampleLimits:
    """Row limit, byte limit and seed for a classifier's training sample. Texts are never truncated."""

    max_rows: int = 6_000
    max_bytes: int = 24 * 2**20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Sample:
    doc_ids: pa.Array
    texts: pa.Array
    labels: np.ndarray


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Rows with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def resolve_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    pairs = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_column).cast("int").alias("label")
    )
    return (
        pairs.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def draw_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Sample labelled ids whose texts fit within `limits`, then collect only those texts.

    Exact and near-duplicates are removed. Otherwise every rare word in a heavily duplicated text would appear
    to predict its label.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sizes = texts.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    candidates = sizes.join(labels, "doc_id").orderBy(
        random_key(limits.seed, "sample", "doc_id"), "doc_id"
    )

    selected = {}
    rows_left = limits.max_rows
    bytes_left = limits.max_bytes
    for doc_id, n_rows, n_bytes, label in candidates.take(limits.max_rows):
        if n_rows <= rows_left and n_bytes <= bytes_left:
            selected[doc_id] = label
            rows_left = rows_left - n_rows
            bytes_left = bytes_left - n_bytes
    sampled = pa.table(
        {
            "doc_id": pa.array(selected, pa.int64()),
            "label": pa.array(selected.values(), pa.int32()),
        }
    )
    sampled_texts = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sampled)), "doc_id"
    )
    table = sampled_texts.toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    table = table.filter(
        _mark_non_duplicates(table["text"].combine_chunks(), table["label"].to_numpy())
    )
    return Sample(
        sampled["doc_id"].combine_chunks(),
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
    )


def _mark_non_duplicates(text_column: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that is False where most of a text's bottom-k sketch was already seen with the same label."""
    seen_by_label, mask = (set(), set()), []
    for rows, texts in pieces(text_column):
        shingles, bounds = texts.shingles(_SHINGLE_WORDS)
        for label, (start, stop) in zip(labels[rows], pairwise(bounds)):
            sketch = set(np.sort(shingles[start:stop])[:_SKETCH_SHINGLES].tolist())
            mask.append(2 * len(sketch & seen_by_label[label]) <= len(sketch))
            seen_by_label[label].update(sketch)
    return np.array(mask, bool)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
