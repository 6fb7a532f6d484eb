"""Queries that run each operator with its production settings on the full tables in a folder.

Each query takes `(spark, folder)`. Where an operator returns texts or token ids, the query returns their
SHA-256 digests, so that two runs can be compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm import presets
from ticketmill.llm.bpe import encode_texts
from ticketmill.llm.corpus import ASCII_WHITESPACE, text_or_empty
from ticketmill.llm.exact_dedup import mark_copies, remove_whitespace
from ticketmill.llm.jaccard_join import link_similar
from ticketmill.llm.labelled import is_held_out
from ticketmill.llm.mixing import mix_sources
from ticketmill.llm.quality_classifier import classify_quality
from ticketmill.llm.quality_rules import apply_quality_rules
from ticketmill.llm.substring_dedup import remove_repeated_passages
from ticketmill.llm.suffix_dedup import remove_repeated_bytes
from ticketmill.llm.toxicity import DEFAULT_THRESHOLD, detect_toxicity
from ticketmill.llm.url_filter import filter_urls, create_rules_df
from ticketmill.sources.files import Location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, folder) / f"{name}.parquet").pattern)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text by removing every 20-word window that occurs earlier in the corpus."""
    deduped_df = remove_repeated_passages(_read_texts(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", f"[{ASCII_WHITESPACE}]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalized_text, "kept_sha256"),
        "removed_spans",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = _sha256(remove_whitespace(text_or_empty()), "text_sha256")
    marked_df = mark_copies(_read_texts(spark, folder).select("*", digest))
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch in which it is sampled."""
    mixture_df = mix_sources(read_table(spark, folder, "documents"), presets.MIXTURE)
    return mixture_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text by removing all occurrences of every repeated 400-byte substring."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, folder))
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    digest = _sha256("kept_bytes", "kept_sha256")
    return deduped_df.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "removed_spans"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    encoded_df = encode_texts(
        _read_texts(spark, folder),
        presets.load_word_codec(spark, tokenizer_dir),
        round_trip=True,
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        _sha256(ids, "ids_sha256"),
        _sha256("decoded_text", "decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    evaluated_df = apply_quality_rules(_read_texts(spark, folder))
    return evaluated_df.select(
        "doc_id", *base_columns, "kept", "covered_fraction", "longest_repeat"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a global threshold and `flagged` a per-language one."""
    scored_df = detect_toxicity(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )
    return scored_df.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "lang", "threshold", "flagged"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and count its lines that score below 0.5."""
    scored_df = classify_quality(
        _read_texts(spark, folder), _read_training_labels(spark, folder)
    )
    n_bad_lines = F.size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    return scored_df.select(
        *_prediction_columns(presets.MIN_QUALITY),
        F.size("line_scores").alias("n_lines"),
        n_bad_lines,
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict. `pattern` is the deciding rule; `rule` is set only if that is a site rule."""
    evaluated_df = filter_urls(
        read_table(spark, folder, "pages"), create_rules_df(spark, presets.URL_RULES)
    )
    is_site_rule = F.col("pattern").isin([rule.pattern for rule in presets.SITE_RULES])
    site_rule = F.when(is_site_rule, F.ltrim("pattern", F.lit("|")))
    return evaluated_df.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity >= 0.8."""
    return link_similar(_read_texts(spark, folder)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _sha256(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)
