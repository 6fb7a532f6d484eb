import numpy as np
import pytest

from tests.llm.brute_force import cluster_by_similarity
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    overlapping_texts,
    generate_text,
    read_sample_texts,
)
from ticketmill.errors import Refused
from ticketmill.llm import jaccard_join, queries
from ticketmill.llm.chosen_path import ChosenPathSearch
from ticketmill.llm.jaccard_join import (
    SimilarityConfig,
    drop_similar_documents,
    link_similar,
    find_candidate_blocks,
)


def test_skewed_groups_chains_and_edge_cases_match_brute_force(spark):
    template = generate_text("template", 150)
    passage = generate_text("shared", 60)
    chain_words = generate_text("chain", 400).split()
    texts = overlapping_texts() + ["one", "two words", "two  words", None]
    texts += [apply_random_edits(template, i, i % 4) for i in range(400)]
    texts += [f"{passage} {generate_text(i, 25)}" for i in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{generate_text('flood', 60)} {i}" for i in range(300)]
    docs = documents(spark, texts)
    expected = cluster_by_similarity(texts)
    high_recall_config = SimilarityConfig(recall=0.9999, bucket_limit=32)
    assert (
        collect_sorted_by_id(
            link_similar(docs, high_recall_config), "class_id", "n_links"
        )
        == expected
    )
    assert {
        row.doc_id for row in drop_similar_documents(docs, high_recall_config).collect()
    } == {row["class_id"] for row in expected}


def test_finds_all_links_in_long_revision_chain_with_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_WIDE_RIM", 0)
    words = generate_text("revisions", 2_100).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 2_000, 5)]
    texts += [
        f"{texts[base_index]} {i}" for base_index in (0, 200) for i in range(80)
    ] + [texts[0]]
    linked = link_similar(
        documents(spark, texts), SimilarityConfig(recall=0.9999, bucket_limit=64)
    )
    assert collect_sorted_by_id(linked, "class_id", "n_links") == cluster_by_similarity(
        texts
    )


def test_candidate_blocks_in_chain_are_limited_to_neighbours(spark):
    block_assignments = spark.range(1_000).selectExpr(
        "id AS key", "id div 500 AS root", "id % 100 AS block"
    )
    buckets = block_assignments.selectExpr(
        "key", "explode(array(key, key + 1)) AS path", "false AS dense"
    )
    buckets = buckets.union(spark.sql("SELECT 7L, -1L, true"))
    candidates = {
        key: sorted(blocks)
        for key, blocks in find_candidate_blocks(block_assignments, buckets).collect()
    }
    assert candidates.keys() == set(range(1_000)) - {7}
    assert (candidates[8], candidates[250], candidates[499]) == (
        [7, 8, 9],
        [49, 50, 51],
        [98, 99],
    )


def test_meets_recall_target_at_threshold_and_links_no_pairs_below_it(spark):
    n_pairs, texts = 600, []
    for seed in range(2 * n_pairs):
        words = generate_text(seed, 54).split()
        texts += [" ".join(words), " ".join(words[: 44 if seed < n_pairs else 43])]
    link_counts = np.array(
        [
            row["n_links"]
            for row in collect_sorted_by_id(
                link_similar(documents(spark, texts)), "n_links"
            )
        ]
    )
    assert link_counts[: 2 * n_pairs].mean() >= 0.99
    assert not link_counts[2 * n_pairs :].any()


def test_query_on_sample_data(spark, small):
    assert collect_sorted_by_id(
        queries.jaccard_join(spark, small), "class_id", "n_links"
    ) == cluster_by_similarity(read_sample_texts(small))


def test_deeper_paths_and_higher_recall_require_more_runs():
    baseline = ChosenPathSearch(0.8, 0.99, 100, 0)
    high_recall = ChosenPathSearch(0.8, 0.9999, 100, 0)
    assert (
        baseline.runs_needed(1)
        < baseline.runs_needed(9)
        < baseline.runs_needed(25)
        < high_recall.runs_needed(25)
    )
    assert ChosenPathSearch(1.0, 0.99, 100, 0).runs_needed(25) == 1


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"recall": 1}, {"shingle_words": 0}, {"bucket_limit": 1}],
)
def test_rejects_invalid_similarity_config(options):
    with pytest.raises(Refused):
        SimilarityConfig(**options)
