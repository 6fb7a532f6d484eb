"""Tests for the toxicity network and the line-level quality classifier."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    create_documents_df,
    generate_text,
)
from ticketmill.errors import Refused
from ticketmill.llm import queries
from ticketmill.llm.chain import LinearChainCRF
from ticketmill.llm.labelled import (
    Sample,
    SampleLimits,
    draw_sample,
    is_held_out,
    resolve_labels,
)
from ticketmill.llm.model_files import load_model, save_model
from ticketmill.llm.quality_classifier import LineModel, fit_line_model
from ticketmill.llm.texts import Texts
from ticketmill.llm.toxicity import (
    Network,
    calibrate_thresholds,
    fit_network,
    flag_by_language,
    score_toxicity,
)


def make_texts(texts: list[str | None]) -> Texts:
    return Texts.of(pa.array([text or "" for text in texts]))


def make_sample(texts: list[str], labels: list[int]) -> Sample:
    return Sample(pa.array(range(len(texts))), pa.array(texts), np.array(labels))


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [(queries.toxicity, "toxic", 0.92), (queries.quality_classifier, "quality", 0.96)],
)
def test_holdout_accuracy_without_data_leakage(
    spark, medium, tmp_path, query, label, least_accuracy
):
    scores = (
        query(spark, medium)
        .select("doc_id", "held_out", "score", "predicted")
        .toArrow()
        .sort_by("doc_id")
    )
    held_out = scores.filter(scores["held_out"])
    labelled = held_out.join(
        pq.read_table(f"{medium}/labels.parquet"), "doc_id", join_type="inner"
    )
    y_true = labelled[label].to_numpy()
    y_pred = labelled["predicted"].to_numpy()
    assert (y_true == y_pred).mean() >= least_accuracy
    assert min((y_pred[y_true == value] == value).mean() for value in (0, 1)) >= 0.6

    docs, labels = (
        queries.read_table(spark, medium, name) for name in ("documents", "labels")
    )
    masked_docs = docs.withColumns({"lang": F.lit("xx"), "source": F.lit("none")})
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    rerun_scores = query(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    assert rerun_scores["score"].to_pylist() == pytest.approx(
        scores["score"].to_pylist(), abs=1e-5
    )


def test_detects_insult_regardless_of_position_case_or_word_form():
    # "grobnak" is an insult made up for the test.
    texts = [
        generate_text(seed, 40) + " grobnak" * (seed % 4 == 0) for seed in range(200)
    ]
    network = fit_network(
        make_sample(texts, [int(seed % 4 == 0) for seed in range(200)]), seed=0
    )
    long_text = generate_text("long", 50_000)
    assert (
        network.score(
            make_texts([f"{long_text} grobnak", "GROBNAK!", "such grobnakery"])
        ).min()
        > 0.5
    )
    assert network.score(make_texts([long_text, *EDGE_CASE_TEXTS])).max() < 0.5


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    phrases = ["lost get", "get lost"]
    texts = [
        f"{generate_text(seed, 4)} {phrases[seed % 2]} {generate_text(-seed, 4)}"
        for seed in range(1, 401)
    ]
    network = fit_network(
        make_sample(texts, [seed % 2 for seed in range(1, 401)]), seed=0
    )
    benign_score, toxic_score = network.score(
        make_texts([f"well {phrase} then" for phrase in phrases])
    )
    assert benign_score < 0.5 < toxic_score


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("en", 0.1, 0),
        ("en", 0.295, 1),
        ("de", 0.7, 0),
        ("de", 1.0, 1),
        (None, 0.2, 0),
        (None, 0.4, 1),
    ] * 20
    examples = spark.createDataFrame(
        pa.table(list(zip(*rows, ("fr", 0.9, 1))), ["lang", "score", "label"])
    )
    assert dict(calibrate_thresholds(examples).collect()) == pytest.approx(
        {"en": 0.2, "de": 0.85, None: 0.3}, abs=0.01
    )


def test_sample_respects_limits_without_truncating_texts(spark):
    texts = [generate_text(seed, 10) for seed in range(50)]
    docs = create_documents_df(
        spark,
        [
            *enumerate(texts),
            (50, generate_text("long", 5_000)),
            *[(51, "repeated")] * 30,
            (None, "no id"),
        ],
    )
    labels = {"doc_id": [*range(52), 1, None], "toxic": [None, 0, 7, *[0] * 49, 1, 1]}
    resolved_labels = resolve_labels(spark.createDataFrame(pa.table(labels)), "toxic")
    assert dict(resolved_labels.filter("doc_id < 4").collect()) == {1: 1, 3: 0}
    sample = draw_sample(
        docs, resolved_labels, SampleLimits(max_rows=20, max_bytes=1_000)
    ).texts.to_pylist()
    assert set(sample) <= set(texts)
    assert 900 < sum(len(text.encode()) for text in sample) <= 1_000


def test_sample_removes_duplicates_with_same_label(spark):
    original = generate_text("original", 200)
    texts = [
        original,
        original,
        apply_random_edits(original, 1, 2),
        generate_text("other", 200),
        apply_random_edits(original, 2, 2),
    ]
    labels = spark.createDataFrame(
        pa.table({"doc_id": range(5), "label": [0, 0, 0, 0, 1]})
    )
    assert draw_sample(
        documents(spark, texts), labels, SampleLimits()
    ).texts.to_pylist() == [original, *texts[3:]]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 9, 2])
    features = rng.normal(size=(15, 4))
    crf = LinearChainCRF(rng.normal(size=4), rng.normal(size=(2, 2)))
    marginals, _, log_normalizers = crf.infer(features, lengths)
    for indices in filter(len, np.split(np.arange(15), np.cumsum(lengths))):
        label_sequences = np.array(list(product([0, 1], repeat=len(indices))))
        transition_scores = crf.transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        weights = np.exp(
            label_sequences @ features[indices] @ crf.weights + transition_scores
        )
        assert marginals[indices] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )
        assert log_normalizers[indices].sum() == pytest.approx(np.log(weights.sum()))


def test_document_score_is_length_weighted_mean_of_line_scores():
    def make_clean_lines(seed: object, n_lines: int) -> list[str]:
        return [generate_text((seed, i), 12).capitalize() + "." for i in range(n_lines)]

    def make_noisy_lines(seed: object, n_lines: int) -> list[str]:
        return [line.replace(" ", "### ") for line in make_clean_lines(seed, n_lines)]

    texts = [
        "\n".join(
            (make_clean_lines if seed % 2 else make_noisy_lines)(seed, 1 + seed % 7)
        )
        for seed in range(120)
    ]
    model = fit_line_model(make_sample(texts, [seed % 2 for seed in range(120)]))
    mixed_lines = make_clean_lines("a", 12) + make_noisy_lines("b", 4)
    predictions = model.judge(
        make_texts(
            [
                "\n \n".join(mixed_lines),
                "\n".join(make_clean_lines("c", 5) * 8_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    line_scores = predictions["line_scores"][0].as_py()
    assert [score > 0.5 for score in line_scores[:11] + line_scores[13:]] == [
        True
    ] * 11 + [False] * 3
    assert predictions["score"][0] == pytest.approx(
        np.average(line_scores, weights=[len(line.encode()) for line in mixed_lines])
    )
    assert predictions["score"][1] > 0.9
    assert predictions["score"][2:5].tolist() == [0, 0, 0]
    assert np.all((predictions["score"] >= 0) & (predictions["score"] <= 1))


def test_reloaded_models_score_new_batch_identically(spark, tmp_path):
    # "grobnak" is an insult made up for the test.
    labels = [int(seed % 4 == 0) for seed in range(200)]
    sample = make_sample(
        [
            generate_text(seed, 40) + " grobnak" * label
            for seed, label in enumerate(labels)
        ],
        labels,
    )
    network = fit_network(sample, seed=0)
    line_model = fit_line_model(sample)
    new_texts = make_texts([*EDGE_CASE_TEXTS, "grobnak"])
    save_model(spark, network, f"{tmp_path}/network")
    save_model(spark, line_model, f"{tmp_path}/lines")

    loaded_network = load_model(spark, Network, f"{tmp_path}/network")
    assert np.array_equal(loaded_network.score(new_texts), network.score(new_texts))
    predictions = load_model(spark, LineModel, f"{tmp_path}/lines").judge(new_texts)
    assert np.array_equal(predictions["score"], line_model.judge(new_texts)["score"])
    with pytest.raises(Refused, match="no Network"):
        load_model(spark, Network, f"{tmp_path}/lines")

    batch = create_documents_df(
        spark,
        [(0, "grobnak", "en"), (1, "grobnak", "de"), (2, None, "en"), (3, None, None)],
    )
    thresholds = spark.sql(
        "VALUES ('de', 1.1D), (NULL, 0D) AS calibrated(lang, threshold)"
    )
    flagged = flag_by_language(
        score_toxicity(batch.withColumn("threshold", F.lit("own")), loaded_network),
        thresholds,
    )
    assert [row["flagged"] for row in collect_sorted_by_id(flagged, "flagged")] == [
        True,
        False,
        False,
        True,
    ]
