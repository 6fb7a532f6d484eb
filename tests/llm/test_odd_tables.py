"""Test every operator and pipeline stage on an empty table and on one with nulls, duplicates and conflicting columns."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpora import create_documents_df, generate_text
from ticketmill.llm import presets
from ticketmill.llm.bpe import encode_texts
from ticketmill.llm.exact_dedup import mark_copies
from ticketmill.llm.jaccard_join import link_similar
from ticketmill.llm.mixing import MixtureConfig, mix_sources
from ticketmill.llm.quality_classifier import classify_quality
from ticketmill.llm.quality_rules import apply_quality_rules
from ticketmill.llm.substring_dedup import remove_repeated_passages
from ticketmill.llm.suffix_dedup import remove_repeated_bytes
from ticketmill.llm.toxicity import detect_toxicity

ROWS = [
    (1, generate_text(1, 80), "en", "src0"),
    (1, generate_text(1, 80), "en", "src0"),
    (1, generate_text(2, 80), None, "src0"),
    (None, generate_text(3, 80), "de", None),
    (None, None, None, None),
    (5, "", "en", "src1"),
    (6, generate_text(1, 80), "en", "src0"),
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "_0",
    "id",
    "digest",
    "salt",
    "Kept",
    "n_words",
    "score",
    "epoch",
    "n_tokens",
    "spans",
    "a.b",
]


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", *((F.col("doc_id") % 2).alias(name) for name in ("toxic", "quality"))
    )


# Maps each name to (operator, expected row count for the "odd" edge-case table).
OPERATORS = {
    "passages": (remove_repeated_passages, 6),
    "copies": (mark_copies, 6),
    "mixture": (lambda docs: mix_sources(docs, MixtureConfig()), 4),
    "bytes": (lambda docs: remove_repeated_bytes(docs, batches=1), 6),
    "tokens": (
        lambda docs: encode_texts(docs, presets.load_word_codec(docs.sparkSession)),
        7,
    ),
    "rules": (apply_quality_rules, 7),
    "toxicity": (lambda docs: detect_toxicity(docs, make_labels(docs)), 7),
    "quality": (lambda docs: classify_quality(docs, make_labels(docs)), 7),
    "classes": (link_similar, 6),
}
EXPECTED_STAGE_ROW_COUNTS = {
    "quality_rules": 5,
    "exact_dedup": 4,
    "jaccard_join": 5,
    "source_mixing": 5,
    "bpe_round_trip": 7,
}


@pytest.fixture(scope="module")
def tables(spark) -> dict[str, DataFrame]:
    edge_case_df = create_documents_df(spark, ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    return {"odd": edge_case_df, "empty": edge_case_df.limit(0)}


@pytest.fixture(scope="module")
def running(spark, tables, request):
    """Yield futures for the selected tests' jobs, run concurrently because one small job leaves most cores idle."""

    def run_case(name: str, table: str):
        docs = tables[table]
        return (
            OPERATORS[name][0](docs)
            if name in OPERATORS
            else dict(STAGES)[name](spark, docs, "")
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["table"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(running, name, table):
    result = running[name, table].result()
    assert result.num_rows == (OPERATORS[name][1] if table == "odd" else 0)
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if name != "toxicity":
        assert {
            value
            for column in ("key", "_0", "a.b")
            for value in result[column].to_pylist()
        } <= {"mine"}


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases(running, tables, name, table):
    result = running[name, table].result()
    assert result.num_rows == (EXPECTED_STAGE_ROW_COUNTS[name] if table == "odd" else 0)
    if name != STAGES[-1][0]:
        assert result.column_names == tables[table].columns
        assert {
            value
            for column in CONFLICTING_COLUMNS
            for value in result[column].to_pylist()
        } <= {"mine"}
