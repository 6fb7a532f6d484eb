"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input schema. Null or empty texts are filtered out as too short in the first stage, and duplicate rows
are removed in the second. Null ids, languages and sources are tolerated, and empty input produces empty output.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder> [--work <shared folder>]

With `--work`, each stage's output is checkpointed there, so rerunning the same command resumes a failed run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm import presets
from ticketmill.llm.bpe import encode_texts
from ticketmill.llm.exact_dedup import drop_duplicate_documents
from ticketmill.llm.jaccard_join import drop_similar_documents
from ticketmill.llm.mixing import sample_documents
from ticketmill.llm.quality_rules import drop_low_quality
from ticketmill.llm.queries import read_table
from ticketmill.llm.stages import resume_stages
from ticketmill.session import session_builder
from ticketmill.sources.files import Location, write_parquet
from ticketmill.sources.scratch import new_scratch_location


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or repetitive."""
    return drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_duplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_similar_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Documents from upsampled sources get one row per epoch they are sampled in."""
    return sample_documents(docs, presets.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and the SHA-256 hash of the decoded text."""
    encoded = encode_texts(docs, presets.load_word_codec(spark), round_trip=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded_text", 256)).drop(
        "text", "decoded_text"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared scratch directory and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_location = None
    for name, stage in STAGES:
        location = new_scratch_location(spark, name)
        docs = write_parquet(stage(spark, docs, sf_dir), location)
        if previous_location is not None:
            previous_location.remove()
        previous_location = location
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("folder", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    parser.add_argument(
        "--work", help="a shared folder that keeps the finished stages for a later run"
    )
    args = parser.parse_args()
    spark = session_builder("corpus").getOrCreate()
    # Fail fast: validate the tokenizer and output path now, since neither is used until the end of the run.
    presets.load_word_codec(spark)
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    tokenized = (
        resume_stages(spark, STAGES, args.folder, args.work)
        if args.work
        else run(spark, args.folder)
    )
    tokenized.write.parquet(args.output)


if __name__ == "__main__":
    main()
