from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, generate_text
from ticketmill.errors import Refused
from ticketmill.llm.mixing import (
    HIERARCHY_COLUMNS,
    MixtureConfig,
    mix_sources,
    plan_budgets,
)

LEAVES = [
    ("web", "en", "scarce", 50),
    ("web", "en", "ample", 10_000),
    ("web", "de", "forum", 10_000),
    ("books", "en", "novels", 400),
    ("code", "en", "repos", 10_000),
]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (
            MixtureConfig(budget_tokens=1_200),
            {"scarce": 50, "ample": 150, "forum": 200, "novels": 400, "repos": 400},
        ),
        (
            MixtureConfig(budget_tokens=2_401),
            {"scarce": 50, "ample": 451, "forum": 500, "novels": 400, "repos": 1_000},
        ),
        (
            MixtureConfig(
                {"domain": {"books": 3}, "source": {"repos": 0}},
                budget_tokens=2_000,
                max_epochs=2,
            ),
            {"scarce": 100, "ample": 500, "forum": 600, "novels": 800},
        ),
        (
            MixtureConfig(budget_share=5),
            {source: tokens for _, _, source, tokens in LEAVES},
        ),
    ],
    ids=[
        "siblings make up a shortage",
        "then the parent's siblings",
        "epochs and zero weight",
        "more than there is",
    ],
)
def test_allocates_token_budgets(spark, recipe, expected):
    leaves = spark.createDataFrame(
        pa.table(list(zip(*LEAVES)), [*HIERARCHY_COLUMNS, "tokens"])
    )
    assert {
        row.source: row.budget for row in plan_budgets(leaves, recipe).collect()
    } == expected


def test_each_source_samples_prefix_of_seeded_epoch_order(spark):
    rows = [(doc_id, generate_text(doc_id, 10), "en", "hot") for doc_id in range(600)]
    rows += [
        (doc_id, generate_text(doc_id, 10), "en", None) for doc_id in range(600, 640)
    ] + [(640, None, "en", "hot")]
    config = MixtureConfig(budget_tokens=1_990, max_epochs=3)

    def collect_mixture(config: MixtureConfig, num_partitions: int) -> set[tuple]:
        mixture = (
            mix_sources(create_documents_df(spark, rows, num_partitions), config)
            .select("source", "epoch", "doc_id")
            .collect()
        )
        assert len(set(mixture)) == len(mixture)
        return set(map(tuple, mixture))

    mixture = collect_mixture(config, 3)
    assert Counter(row[:2] for row in mixture) == {
        ("hot", 0): 100,
        (None, 0): 40,
        (None, 1): 40,
        (None, 2): 20,
    }
    assert mixture < collect_mixture(replace(config, budget_tokens=2_200), 7)
    assert mixture != collect_mixture(replace(config, seed=1), 3)


def test_token_count_column_overrides_word_counts(spark):
    docs = create_documents_df(
        spark, [(doc_id, "word", "en", "only") for doc_id in range(10)]
    ).withColumn("size", F.lit(100))
    assert [
        row.n_tokens
        for row in mix_sources(docs, MixtureConfig(budget_tokens=250), "size").collect()
    ] == [100] * 3


@pytest.mark.parametrize(
    "options",
    [{"max_epochs": 0}, {"weights": {"lang": {"en": -1}}}, {"weights": {"genre": {}}}],
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(Refused):
        MixtureConfig(**options)
