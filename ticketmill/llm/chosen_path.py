"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

A bucket of sets is split by each set's MinHash value, under a hash function chosen per bucket. Two sets collide
with probability equal to their Jaccard similarity. A bucket is split 1 / threshold times on average, so a similar
pair is expected to share one child bucket, while dissimilar pairs are eventually separated.
Small buckets are compared by brute force, and independent runs are repeated until the target recall is reached.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.hashing import random_key
from ticketmill.llm.arrays import find_connected_components, owners, mix64
from ticketmill.llm.corpus import with_group_totals
from ticketmill.llm.texts import Texts
from ticketmill.sources.scratch import materialize

# Length of each set's MinHash signature.
NUM_HASH_FUNCTIONS = 128

_SPLITS_PER_PASS = 4
_TYPICAL_DEPTH = 1 + 2 * _SPLITS_PER_PASS
_DENSITY_SAMPLE_SIZE = 48


def compute_minhashes(
    tokens: np.ndarray, bounds: np.ndarray, seed: int
) -> dict[str, pa.Array]:
    """Compute MinHash signatures for sets of 64-bit tokens: `samples` has four bytes per hash, `sketch` has one."""
    multipliers = mix64(
        np.arange(1, NUM_HASH_FUNCTIONS + 1) + seed * NUM_HASH_FUNCTIONS
    ).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(bounds))
    tokens32 = tokens.astype(np.uint32)
    signatures = np.zeros((len(bounds) - 1, NUM_HASH_FUNCTIONS), np.uint32)
    signatures[non_empty] = np.transpose(
        [
            np.minimum.reduceat(tokens32 * factor, bounds[non_empty])
            for factor in multipliers
        ]
    )
    offsets = NUM_HASH_FUNCTIONS * np.arange(len(bounds))
    return {
        "samples": Texts(signatures.view(np.uint8).ravel(), 4 * offsets).to_arrow(),
        "sketch": Texts(mix64(signatures).astype(np.uint8).ravel(), offsets).to_arrow(),
    }


class Candidates(NamedTuple):
    """The result of a candidate search. `edges` connects potentially similar sets, from a `key` to a smaller `root`.

    `buckets` lists each `key` with the `path` of each of its leaf buckets, and whether that bucket is `dense`.
    Non-dense buckets have at most `bucket_limit` members.
    """

    edges: DataFrame
    buckets: DataFrame


class ChosenPathSearch:
    """A search that finds pairs at the similarity `threshold` with probability `recall`, higher for more similar pairs."""

    def __init__(self, threshold: float, recall: float, bucket_limit: int, seed: int):
        self.threshold = threshold
        self.recall = recall
        self.bucket_limit = bucket_limit
        self.seed = seed
        self._agreement_chances = [
            comb(NUM_HASH_FUNCTIONS, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (NUM_HASH_FUNCTIONS - n_matches)
            for n_matches in range(NUM_HASH_FUNCTIONS + 1)
        ]
        # Allocate a tenth of the false-negative budget to sketches that have too few matches by chance.
        self.min_agreement = sum(
            cumulative_prob <= (1 - recall) / 10
            for cumulative_prob in accumulate(self._agreement_chances)
        )

    def candidates(self, signatures: DataFrame) -> Candidates:
        """Find candidates from `compute_minhashes` output. A bucket emits at most one edge per member, not all pairs."""
        results = []
        completed_runs = 0
        max_depth = _TYPICAL_DEPTH
        while completed_runs < (required_runs := self.runs_needed(max_depth)):
            result, depth = self._descend(
                signatures, range(completed_runs, required_runs)
            )
            results.append(result)
            completed_runs = required_runs
            max_depth = max(max_depth, depth)
        return Candidates(*(reduce(DataFrame.union, dfs) for dfs in zip(*results)))

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall if a pair must collide in `depth` successive splits."""
        agreement = np.arange(NUM_HASH_FUNCTIONS + 1) / NUM_HASH_FUNCTIONS
        min_splits, extra_split_prob = divmod(1 / self.threshold, 1)
        hit_prob = (np.arange(NUM_HASH_FUNCTIONS + 1) >= self.min_agreement).astype(
            float
        )
        for _ in range(depth):
            hit_prob = 1 - (1 - agreement * hit_prob) ** min_splits * (
                1 - extra_split_prob * agreement * hit_prob
            )
        return next(
            n_runs
            for n_runs in count(1)
            if (1 - hit_prob) ** n_runs @ self._agreement_chances <= 1 - self.recall
        )

    def _descend(self, signatures: DataFrame, runs: range) -> tuple[Candidates, int]:
        """Execute `runs` together until every bucket is small or dense. Return the candidates and the depth reached."""
        root_paths = F.array(
            *(random_key(self.seed, "run", F.lit(run)) for run in runs)
        )
        frontier = signatures.withColumn("paths", root_paths)
        n_levels = 1
        depth = 0
        is_oversized = F.col("group_size") > self.bucket_limit
        small_buckets, edges, leaf_buckets = [], [], []
        while True:
            members = self._split(frontier, n_levels, signatures)
            depth = depth + n_levels
            small_buckets.append(members.filter(~is_oversized))
            leaf_buckets.append(
                small_buckets[-1].select("key", "path", F.lit(False).alias("dense"))
            )
            oversized = members.filter(is_oversized)
            if oversized.isEmpty():
                break
            dense_paths = materialize(self._dense_paths(oversized), "dense")
            dense_members = oversized.join(dense_paths, "path")
            edges.append(
                dense_members.filter("key != lowest").select(
                    "key", F.col("lowest").alias("root")
                )
            )
            leaf_buckets.append(
                dense_members.select("key", "path", F.lit(True).alias("dense"))
            )
            frontier = oversized.join(dense_paths, "path", "left_anti").withColumn(
                "paths", F.array("path")
            )
            n_levels = _SPLITS_PER_PASS
        link_similar = partial(_link_similar, min_agreement=self.min_agreement)
        small_bucket_edges = _group_into_buckets(
            reduce(DataFrame.union, small_buckets)
        ).mapInArrow(link_similar, "key bigint, root bigint")
        # A retried task may connect the same sets with different edges, so materialize them before any shuffle.
        all_edges = reduce(
            DataFrame.union, edges, materialize(small_bucket_edges, "compared")
        )
        return Candidates(all_edges, reduce(DataFrame.union, leaf_buckets)), depth

    def _split(
        self, frontier: DataFrame, n_levels: int, signatures: DataFrame
    ) -> DataFrame:
        """Return the members of the buckets `n_levels` below the frontier's `paths`, dropping singleton buckets."""

        def expand_path(path: Column) -> Column:
            n_splits = F.floor(
                1 / self.threshold + F.pmod(F.hash(path), F.lit(2**20)) / 2**20
            )

            def compute_child_path(split_index: Column) -> Column:
                hash_index = F.pmod(
                    F.hash(path, split_index), F.lit(NUM_HASH_FUNCTIONS)
                )
                return F.xxhash64(
                    path, split_index, F.substring("samples", 4 * hash_index + 1, 4)
                )

            return F.transform(F.sequence(F.lit(1), n_splits), compute_child_path)

        descendant_paths = F.aggregate(
            F.sequence(F.lit(1), F.lit(n_levels)),
            F.col("paths").cast("array<bigint>"),
            lambda paths, _: F.flatten(F.transform(paths, expand_path)),
        )
        assignments = materialize(
            frontier.select("key", F.explode(descendant_paths).alias("path")), "paths"
        )
        non_singletons = with_group_totals(assignments, ["path"], F.col("key")).filter(
            "group_size > 1"
        )
        return materialize(
            non_singletons.join(signatures.select("key", "samples", "sketch"), "key"),
            "buckets",
        )

    def _dense_paths(self, oversized: DataFrame) -> DataFrame:
        """Return the paths of oversized buckets whose average member similarity meets the candidate threshold.

        Splitting would not shrink them, so all their members become candidates. The average is estimated from a
        sample. A wrong estimate costs time but loses no edges, since the bucket is either split or fully verified.
        """
        min_agreement = self.min_agreement

        def filter_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, sketches, bounds = _read_buckets(batch)
                bucket_ids = owners(bounds)
                left = np.flatnonzero(bucket_ids[1:] == bucket_ids[:-1])
                margin = np.bincount(
                    bucket_ids[left],
                    _count_sketch_matches(sketches, left, left + 1)
                    - min_agreement
                    + 0.5,
                    len(batch),
                )
                yield batch.select(["path"]).filter(margin > 0)

        is_sampled = (
            F.pmod(F.xxhash64("path", "key"), F.col("group_size"))
            < _DENSITY_SAMPLE_SIZE
        )
        return _group_into_buckets(oversized.filter(is_sampled)).mapInArrow(
            filter_dense, "path bigint"
        )


def _group_into_buckets(members: DataFrame) -> DataFrame:
    """Collect each path's members in a deterministic pseudorandom order. The caller must limit the bucket size."""
    member = F.struct(F.hash("path", "key").alias("draw"), "key", "sketch")
    return members.groupBy("path").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def _read_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    members = batch["members"].flatten()
    bounds = batch["members"].offsets.to_numpy()
    sketches = Texts.of(members.field("sketch")).data.reshape(-1, NUM_HASH_FUNCTIONS)
    return members.field("key").to_numpy(), sketches, bounds - bounds[0]


def _count_sketch_matches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_match = sketches.take(left, axis=0) == sketches.take(right, axis=0)
    return np.bitwise_count(is_match.view(np.uint64)).sum(axis=1, dtype=np.int64)


def _link_similar(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise and link similar ones, skipping pairs that are already connected."""
    for batch in batches:
        keys, sketches, bounds = _read_buckets(batch)
        unique_keys, roots = np.unique_inverse(keys)
        indices = np.arange(len(keys))
        bucket_ends = bounds[1:][owners(bounds)]
        for offset in count(1):
            indices = indices[indices + offset < bucket_ends[indices]]
            if not len(indices):
                break
            left = indices[roots[indices] != roots[indices + offset]]
            left = left[
                _count_sketch_matches(sketches, left, left + offset) >= min_agreement
            ]
            if len(left):
                roots = find_connected_components(
                    len(unique_keys), roots[left], roots[left + offset]
                )[roots]
        is_non_root = keys != unique_keys[roots]
        yield pa.record_batch(
            {"key": keys[is_non_root], "root": unique_keys[roots[is_non_root]]}
        )
