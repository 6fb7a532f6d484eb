"""Tests for the NumPy and Spark helpers used by the operators."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import mask_to_spans, words_of
from ticketmill.llm.arrays import find_connected_components, merge_spans, stable_argsort
from ticketmill.llm.components import find_component_roots
from ticketmill.llm.corpus import prefilter_by_bitmap, with_group_totals, workspace
from ticketmill.llm.exchange import receive, send
from ticketmill.llm.suffix_array import lcp_array, suffix_array
from ticketmill.llm.texts import pieces
from ticketmill.session import register_pickle_by_value
from ticketmill.sources.files import Location
from ticketmill.sources.scratch import materialize

no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(st.text("ab é\n\t\x00\u00a0", max_size=40), max_size=8), st.integers(1, 50)
)
def test_word_splitting_and_hashing(texts, chunk_bytes):
    actual, hashes = [], {}
    for _, chunk in pieces(pa.array(texts, pa.string()), chunk_bytes):
        words = chunk.words()
        decoded = [
            chunk.data[start:stop].tobytes().decode()
            for start, stop in zip(words.starts, words.stops)
        ]
        actual += [
            decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        for word, word_hash in zip(decoded, chunk.hashes(words.starts, words.stops)):
            assert hashes.setdefault(word, word_hash) == word_hash
    assert actual == list(map(words_of, texts))
    assert len(set(hashes.values())) == len(hashes)


@no_deadline
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays(items):
    items = [*items, 0]
    expected = sorted(range(len(items)), key=lambda start: items[start:])
    expected_lcp = [
        0,
        *(
            len(commonprefix([items[a:], items[b:]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    suffixes = suffix_array(np.array(items))
    assert suffixes.tolist() == expected
    assert lcp_array(np.array(items), suffixes).tolist() == expected_lcp


@no_deadline
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 2**63 - 1]),
            st.integers(0, 30),
            st.integers(1, 6),
        )
    )
)
def test_merges_overlapping_and_adjacent_spans(spans):
    masks = {key: bytearray(40) for key, _, _ in sorted(spans)}
    for key, start, length in spans:
        masks[key][start : start + length] = b"\1" * length
    keys, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (key, *span.values())
        for key, mask in masks.items()
        for span in mask_to_spans(mask)
    ]
    assert list(zip(*merge_spans(keys, starts, starts + lengths))) == expected


@no_deadline
@given(st.lists(st.sampled_from([0, 1, 7, 2**40, 2**63 - 1])))
def test_stable_argsort_handles_small_and_large_keys(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    def produce(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.stack([ids % 20, ids, ids * -(2**50)])

    def consume(batches):
        for block in receive(batches, 3):
            yield pa.record_batch({"records": [sorted(block.T.tolist())]})

    register_pickle_by_value()
    shuffled = send(spark.range(500, numPartitions=3), produce, 3, 20, fan_out=3)
    actual = sorted(
        row.records
        for row in shuffled.mapInArrow(
            consume, "records array<array<bigint>>"
        ).collect()
    )
    assert actual == [
        [[bucket, n, n * -(2**50)] for n in range(bucket, 500, 20)]
        for bucket in range(20)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    pairs = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (1001, 1000),
        (1001, 1000),
    ]
    edges = spark.createDataFrame(
        pa.table({"key": list(map(max, pairs)), "root": list(map(min, pairs))})
    )
    roots = find_connected_components(1002, *np.transpose(pairs))
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 300), 999], 100),
        1001: 1000,
    }
    assert {node: root for node, root in enumerate(roots) if node != root} == expected
    assert sorted(map(tuple, find_component_roots(edges).collect())) == sorted(
        expected.items()
    )


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(9_000).select(
        F.col("id").alias("key"), F.least("id", F.lit(10)).alias("group")
    )
    totals = with_group_totals(df, ["group"], F.col("key")).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        totals.filter("group = 10")
        .groupBy("task", "group_size", "lowest")
        .count()
        .collect()
    )
    assert {(row.group_size, row.lowest) for row in partition_counts} == {(8_990, 10)}
    assert max(row["count"] for row in partition_counts) < 1_500


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).toDF("key")
    retained_keys = {
        row.key for row in prefilter_by_bitmap(df, df.filter("key % 100 = 0")).collect()
    }
    assert retained_keys >= set(range(-50_000, 50_000, 100))
    assert len(retained_keys) < 1_020


def test_workspace_keeps_result_and_deletes_intermediate_files(spark):
    with workspace(spark, "trial") as save_result:
        intermediate = materialize(spark.range(3), "interim")
        intermediate_file = intermediate.inputFiles()[0]
        result = save_result(intermediate)
    assert result.count() == 3
    assert not Location(spark, intermediate_file).exists()
