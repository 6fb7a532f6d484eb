import random
from itertools import compress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.brute_force import mark_repeated_ngrams, digest, mask_to_spans
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    overlapping_texts,
    generate_text,
    read_sample_texts,
)
from ticketmill.errors import Refused, WriteConflictError
from ticketmill.llm import queries
from ticketmill.llm.suffix_dedup import SuffixIndex, remove_spans, remove_repeated_bytes


def expected_rows(texts: list[str | None], width: int) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    return [
        {
            "removed_spans": mask_to_spans(mask),
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "kept_bytes": bytes(
                compress(content, (not is_masked for is_masked in mask))
            ),
        }
        for content, mask in zip(encoded, mark_repeated_ngrams(encoded, width))
    ]


def coin_tosses() -> list[str]:
    """Generate random strings of "a" and "b", so that matches of varying lengths occur at arbitrary offsets."""
    rng = random.Random(5)
    return ["".join(rng.choices("ab", k=rng.randrange(400))) for _ in range(60)]


@pytest.mark.parametrize(
    ("make_texts", "width", "batches"),
    [(overlapping_texts, 400, 3), (coin_tosses, 17, 2)],
)
def test_matches_brute_force(spark, configure, make_texts, width, batches):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    texts = make_texts()
    expected = expected_rows(texts, width)
    assert (
        collect_sorted_by_id(
            remove_repeated_bytes(documents(spark, texts), width, batches), *expected[0]
        )
        == expected
    )


def test_levels_merge_in_powers_of_two_and_preserve_matches(spark, tmp_path):
    passage = generate_text("passage", 30)
    docs = documents(
        spark,
        [
            f"<{passage}>",
            *(generate_text(seed, 30) for seed in range(3)),
            f"[{passage}]",
        ],
    )
    docs = docs.withColumnRenamed("doc_id", "key")
    index = SuffixIndex(spark, str(tmp_path), min_match=50)
    level_sizes = []
    for batch in range(5):
        index.add(docs.filter(F.col("key") == batch))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    suffixes = index.levels[0].entries.toArrow()["suffix"].to_pylist()
    assert suffixes == sorted(suffixes)
    assert index.obsolete_folders() == []
    repeats = index.repeats(docs).collect()
    covered_offsets = {
        key: {offset for span in spans for offset in range(*span)}
        for key, spans in repeats
    }
    assert covered_offsets == dict.fromkeys(
        [0, 4], set(range(1, len(passage.encode()) + 1))
    )


def test_index_reopens_after_failed_and_conflicting_writes(spark, tmp_path):
    texts = [*coin_tosses(), None]
    index_dir = str(tmp_path / "index [1]")
    docs = documents(spark, texts).withColumn("key", F.col("doc_id").cast("int"))
    stale_index = SuffixIndex(spark, index_dir, 17)
    for batch in range(2):
        SuffixIndex(spark, index_dir, 17).add(docs.filter(F.col("key") % 3 == batch))
    with pytest.raises(WriteConflictError):
        stale_index.add(docs)
    with pytest.raises(Refused):
        SuffixIndex(spark, index_dir, 18)

    index = SuffixIndex(spark, index_dir, 17)
    old_level_paths = {level.folder.path for level in index.levels}
    with pytest.raises((Py4JJavaError, PySparkException), match="unreadable"):
        index.add(docs.withColumn("text", F.raise_error("unreadable")))
    assert index.batches == SuffixIndex(spark, index_dir, 17).batches == 2
    index.add(docs.filter(F.col("key") % 3 == 2))

    index, expected = SuffixIndex(spark, index_dir, 17), expected_rows(texts, 17)
    assert [level.batches for level in index.levels] == [2, 1]
    assert old_level_paths <= set(stale_index.obsolete_folders())
    assert {level.folder.path for level in index.levels}.isdisjoint(
        stale_index.obsolete_folders()
    )
    assert (
        collect_sorted_by_id(
            remove_spans(docs.join(index.repeats(docs), "key", "left")), *expected[0]
        )
        == expected
    )


def test_query_on_sample_data(spark, small):
    expected = expected_rows(read_sample_texts(small), 400)
    for row in expected:
        row.update(
            n_spans=len(row["removed_spans"]), kept_sha256=digest(row.pop("kept_bytes"))
        )
    assert (
        collect_sorted_by_id(queries.suffix_array_dedup(spark, small), *expected[0])
        == expected
    )


def test_query_measures_match_length_in_bytes_not_words(spark, tmp_path):
    # Synthetic passages: 80 words in 399 bytes, and 40 words in 400 bytes (only 280 characters).
    too_short = " ".join(f"w{i:03d}" for i in range(80))
    long_enough = "".join(f"éßé{i:03d} " for i in range(40))
    texts = [f"<{too_short}>", f"[{too_short}]", f"<{long_enough}>", f"[{long_enough}]"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        {"n_bytes": 401, "n_removed": 0, "n_spans": 0, "kept_sha256": digest(texts[0])},
        {"n_bytes": 401, "n_removed": 0, "n_spans": 0, "kept_sha256": digest(texts[1])},
        {"n_bytes": 402, "n_removed": 400, "n_spans": 1, "kept_sha256": digest("<>")},
        {"n_bytes": 402, "n_removed": 400, "n_spans": 1, "kept_sha256": digest("[]")},
    ]
    assert (
        collect_sorted_by_id(
            queries.suffix_array_dedup(spark, str(tmp_path)), *expected[0]
        )
        == expected
    )
