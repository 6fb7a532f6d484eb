"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no\u00a0break\u2003space\x1cand\x85others aren't white space",
    "naïve Straße 日本語 👩‍👩‍👧 \x00 nul\n\nnaïve Straße 日本語 👩‍👩‍👧 \x00 nul\n",
    "# * $ % & | < >\r\n# * $ % & | < >\r\n# * $ % & | < >",
    "a" * 3_000,
    "tick tock " * 400,
    "".join("ab"[position.bit_count() % 2] for position in range(2_048)),
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic random text that shares no word sequence with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioustrnlmkéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def overlapping_texts() -> list[str | None]:
    """Return edge cases, exact and near-duplicates, a passage shared by a third, varied substrings and a long text."""
    original = generate_text("original", 300)
    passage = generate_text("passage", 90)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.replace(" ", "  \n"),
        generate_text("long", 60_000) + " " + passage,
    ]
    texts += [apply_random_edits(original, i, i) for i in range(1, 9)]
    texts += [
        f"{generate_text(i, i)} {passage} {generate_text(-i, 7)}" for i in range(1, 30)
    ]
    texts += [
        f"{length}{original[length : 2 * length]}{length}" for length in range(355, 385)
    ]
    random.Random(1).shuffle(texts)
    return texts


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[dict]:
    return (
        df.select("doc_id", *columns)
        .toArrow()
        .sort_by("doc_id")
        .drop_columns("doc_id")
        .to_pylist()
    )


def read_sample_texts(sf_dir: str) -> list[str]:
    return (
        pq.read_table(f"{sf_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
