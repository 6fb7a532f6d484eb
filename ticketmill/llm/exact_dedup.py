"""Exact deduplication by progressive refinement: match on length, then prefix hash, then full digest."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.corpus import (
    ASCII_WHITESPACE,
    Corpus,
    prefilter_by_bitmap,
    with_group_totals,
    workspace,
)
from ticketmill.sources.scratch import materialize


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def mark_copies(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Flag duplicates by adding `keep_id`, `group_size` and `kept` to each document.

    Texts are duplicates if they are identical ignoring whitespace, so null, empty and blank texts all match
    each other. Each group keeps the text with the most characters, breaking ties by smallest id.
    See `Corpus` for how null and duplicate ids are handled. `prefix_bytes` affects performance only, not the result.
    """
    corpus = Corpus(docs)
    marked = corpus.attach(_find_duplicates(corpus, prefix_bytes))
    return marked.withColumns(
        {
            "keep_id": F.when(
                F.isnull("kept"), F.col("doc_id").cast("bigint")
            ).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


def drop_duplicate_documents(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Return the documents that `mark_copies` flags as `kept`, with their columns unchanged."""
    corpus = Corpus(docs)
    return corpus.attach(
        _find_duplicates(corpus, prefix_bytes).filter("NOT kept").select("key"),
        "left_anti",
    )


def _find_duplicates(corpus: Corpus, prefix_bytes: int) -> DataFrame:
    """Return dedup results for documents that have a duplicate. Only lengths and hashes are shuffled, never texts."""
    content = remove_whitespace(F.col("text")).cast("binary")
    with workspace(corpus.spark, "copies") as save_result:
        fingerprints = corpus.texts.select(
            "key", F.length("text").alias("n_chars"), content.alias("content")
        ).select(
            "key",
            "n_chars",
            F.length("content").alias("length"),
            F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix"),
        )
        same_length = _keep_duplicate_groups(
            materialize(fingerprints, "outlines"), "length"
        )
        same_prefix = materialize(
            _keep_duplicate_groups(same_length, "length", "prefix").select(
                "key", "n_chars"
            ),
            "survivors",
        )

        digest = F.unhex(F.sha2(remove_whitespace(corpus.text), 256))
        digests = prefilter_by_bitmap(corpus.rows, same_prefix).select(
            "key", corpus.doc_id.alias("doc_id"), digest.alias("digest")
        )
        candidates = materialize(digests.join(same_prefix, "key"), "digests")
        sort_key = F.struct((-F.col("n_chars")).alias("shortness"), "key", "doc_id")
        duplicates = with_group_totals(candidates, ["digest"], sort_key).filter(
            "group_size > 1"
        )
        is_kept = F.col("key") == F.col("lowest.key")
        return save_result(
            duplicates.select(
                "key",
                F.col("lowest.doc_id").alias("keep_id"),
                "group_size",
                is_kept.alias("kept"),
            )
        )


def _keep_duplicate_groups(fingerprints: DataFrame, *group_cols: str) -> DataFrame:
    return (
        with_group_totals(fingerprints, group_cols)
        .filter("group_size > 1")
        .drop("group_size")
    )
