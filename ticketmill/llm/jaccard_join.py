"""Jaccard similarity self-join on word n-grams (shingles), and clustering of near-duplicate documents.

Documents with identical words collapse into one weighted shingle set. Chosen Path search generates groups of
candidates, and exact similarities are then computed within each group in tiles (pairs of blocks). A tile emits
only link counts and spanning edges, so no stage produces one row per pair.

A large group is first compared against a single pivot. Members close to the pivot form a core in which every
pair is linked, by the triangle inequality for Jaccard distance. Only pairs involving a non-core member (the
"rim") still need comparing, so a large cluster of near-duplicates takes linear time.

A group with a large rim may be a long chain, such as the revisions of a page, in which each set is similar to
only a few others. In that case a set is sent only to tiles that pair it with a set from one of its own buckets,
so chains also take linear time.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import zero_if_null
from ticketmill.llm.arrays import (
    group_sums,
    in_duplicate_run,
    find_connected_components,
    owners,
    ranges,
    run_starts,
    mix64,
)
from ticketmill.llm.chosen_path import ChosenPathSearch, compute_minhashes
from ticketmill.llm.components import find_component_roots
from ticketmill.llm.corpus import (
    Corpus,
    map_texts,
    prefilter_by_bitmap,
    with_group_totals,
    workspace,
)
from ticketmill.llm.texts import Texts
from ticketmill.sources.scratch import materialize
from ticketmill.vocabulary import DEFAULT_SEED

# A tile compares two blocks of a group. Each text adds its shingle count to its block's load, with a minimum of
# `_LEAST_LOAD` so that the number of texts is bounded too. Blocks stay small for parallelism until there are
# `_ENOUGH_BLOCKS` of them, then grow up to the size that one task can hold.
_LEAST_LOAD = 512
_SMALL_BLOCK = 2**16
_LARGE_BLOCK = 2**19
_ENOUGH_BLOCKS = 32

# Up to this non-core load, computing every tile is cheaper than pruning the unnecessary ones.
_WIDE_RIM = _ENOUGH_BLOCKS * _SMALL_BLOCK

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts are linked if the Jaccard similarity of their `shingle_words`-grams is >= `threshold`.

    A pair exactly at the threshold is found with probability `recall`. There are no false positives. Buckets
    of up to `bucket_limit` sets are compared by brute force, and larger ones are split.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_limit: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise Refused(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        if self.shingle_words < 1 or self.bucket_limit < 2:
            raise Refused("A shingle needs a word, and a bucket room for two sets.")

    @property
    def least(self) -> Fraction:
        """The threshold as an exact fraction, so that 4 out of 5 shingles meets a threshold of 0.8."""
        return Fraction(self.threshold).limit_denominator(10**6)


def link_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding `class_id`, `n_links` and `kept` columns.

    A cluster is a connected component of the similarity graph. Its `class_id` is its smallest key, which is
    the `doc_id` unless ids are null or duplicated (see `Corpus`), and that document is the one kept. `n_links`
    counts the other documents that are similar to this one, including exact duplicates.

    Words are compared without normalization. A text with too few words is treated as a single shingle. A null
    text or a text without words has no links.
    """
    corpus = Corpus(docs)
    clusters = _find_similarity_clusters(
        corpus, similarity, core_similarity=(1 + similarity.least) / 2
    )
    return corpus.attach(
        clusters.withColumn("kept", F.col("key") == F.col("class_id")), "inner"
    )


def drop_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, returning the documents that `link_similar` keeps with their original columns.

    Link counts aren't needed here, so the core includes every set that is linked to the pivot.
    """
    corpus = Corpus(docs)
    clusters = _find_similarity_clusters(
        corpus, similarity, core_similarity=similarity.least
    )
    return corpus.attach(clusters.filter("key != class_id").select("key"), "left_anti")


def _find_similarity_clusters(
    corpus: Corpus, similarity: SimilarityConfig, core_similarity: Fraction
) -> DataFrame:
    with workspace(corpus.spark, "classes") as persist_result:
        schema = "shingles bigint, wording bigint, samples binary, sketch binary"
        sketches = map_texts(
            corpus.texts,
            partial(_compute_sketches, similarity=similarity),
            schema,
            piece_bytes=2**18,
        )
        sketches = materialize(sketches.drop("text"), "sketches")
        non_empty = sketches.filter("shingles > 0").withColumn(
            "check", F.xxhash64("sketch")
        )
        exact_groups = materialize(
            with_group_totals(non_empty, ["wording", "check"], F.col("key")), "copies"
        )
        shingle_sets = (
            exact_groups.filter("key = lowest")
            .drop("lowest")
            .withColumnRenamed("group_size", "weight")
        )

        search = ChosenPathSearch(
            similarity.threshold,
            similarity.recall,
            similarity.bucket_limit,
            similarity.seed,
        )
        edges, buckets = search.candidates(shingle_sets)
        groups = _group_candidates(find_component_roots(edges), shingle_sets)
        tiles = materialize(
            _verify_candidates(groups, buckets, corpus, similarity, core_similarity),
            "tiles",
        )
        roots = find_component_roots(tiles.filter("key != root"))
        linked = (
            tiles.groupBy("key")
            .agg(F.sum("links").alias("links"))
            .join(roots, "key", "left")
        )
        linked = materialize(linked.withColumnRenamed("key", "lowest"), "linked")

        clusters = exact_groups.join(linked, "lowest", "left").select(
            "key",
            F.coalesce("root", "lowest").alias("class_id"),
            (F.col("group_size") - 1 + zero_if_null("links")).alias("n_links"),
        )
        return persist_result(
            clusters.union(
                sketches.filter("shingles = 0").select("key", "key", F.lit(0))
            )
        )


def _group_candidates(candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return each candidate with its group's `root`, `total` load and `pivot` (the set with the most documents)."""
    members = candidates.union(
        candidates.select(F.col("root").alias("key"), "root").distinct()
    )
    load = F.least(F.greatest("shingles", F.lit(_LEAST_LOAD)), F.lit(_LARGE_BLOCK))
    with_load = materialize(
        members.join(shingle_sets.select("key", "weight", load.alias("load")), "key"),
        "candidates",
    )
    totals = with_group_totals(
        with_load, ["root"], F.struct(-F.col("weight"), "key"), total=F.col("load")
    )
    return materialize(
        totals.select(*with_load.columns, "total", F.col("lowest.key").alias("pivot")),
        "groups",
    )


def _verify_candidates(
    groups: DataFrame,
    buckets: DataFrame,
    corpus: Corpus,
    similarity: SimilarityConfig,
    core_similarity: Fraction,
) -> DataFrame:
    """Verify candidates exactly. Each output row has a set's partial `links` count and a `root` it connects to."""
    compare = partial(_compare_groups, corpus=corpus, width=similarity.shingle_words)
    large_groups = groups.filter(F.col("total") > 2 * _SMALL_BLOCK)
    if large_groups.isEmpty():
        return compare(
            groups.withColumns({"in_core": F.lit(False), "rim": F.col("total")}),
            similarity.least,
        )

    against_pivot = large_groups.withColumns(
        {"in_core": F.col("key") != F.col("pivot"), "rim": F.lit(1)}
    )
    core_keys = materialize(
        compare(against_pivot, core_similarity).select("key").distinct(), "close"
    )
    flagged = groups.join(
        core_keys.withColumn("in_core", F.lit(True)), "key", "left"
    ).fillna(False)
    in_core = F.col("in_core")
    flagged = with_group_totals(
        flagged,
        ["root"],
        F.when(in_core, F.col("key")),
        core_weight=F.when(in_core, F.col("weight")),
        rim=F.when(in_core, 0).otherwise(F.col("load")),
    )
    flagged = materialize(flagged, "cores")
    core_links = flagged.filter(in_core).select(
        "key", "lowest", F.col("core_weight") - F.col("weight")
    )
    large_rim_groups = flagged.filter(F.col("rim") > _WIDE_RIM)
    pruning_buckets = (
        None
        if large_rim_groups.isEmpty()
        else buckets.join(large_rim_groups, "key", "left_semi")
    )
    return compare(flagged, similarity.least, buckets=pruning_buckets).union(core_links)


def _compare_groups(
    groups: DataFrame,
    least: Fraction,
    corpus: Corpus,
    width: int,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Compare each non-core set with its group. `rim` is the non-core load, and non-core blocks are numbered first.

    A set listed in `buckets` is compared only with the blocks from `find_candidate_blocks`. Each pair belongs
    to exactly one tile, so it is counted once.
    """

    def count_blocks(load: Column) -> Column:
        return F.greatest(
            F.least(F.ceil(load / _SMALL_BLOCK), F.lit(_ENOUGH_BLOCKS)),
            F.ceil(load / _LARGE_BLOCK),
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, least, width)

    n_rim = count_blocks(F.col("rim"))
    n_core = count_blocks(F.col("total") - F.col("rim"))
    key_hash = F.xxhash64("key")
    block = F.when(F.col("in_core"), n_rim + F.pmod(key_hash, n_core)).otherwise(
        F.pmod(key_hash, n_rim)
    )
    n_partners = F.when(F.col("in_core"), n_rim).otherwise(n_rim + n_core)
    pending_groups = groups.filter("rim > 0")
    block_columns = [
        block.alias("block"),
        (n_rim + n_core).alias("blocks"),
        n_partners.alias("partners"),
    ]
    assignments = pending_groups.select("key", "root", "weight", *block_columns)
    other_blocks = F.sequence(F.lit(0), F.col("partners") - 1)
    if buckets is not None:
        assignments = assignments.join(
            find_candidate_blocks(assignments, buckets), "key", "left"
        )
        other_blocks = F.coalesce(
            F.filter("nearby", lambda other: other < F.col("partners")), other_blocks
        )
    texts = prefilter_by_bitmap(corpus.texts, pending_groups).join(
        assignments.hint("shuffle_hash"), "key"
    )
    exploded = texts.withColumn("other", F.explode(other_blocks)).drop("nearby")

    # Number each group's tiles consecutively and assign them round-robin. Hash partitioning would cause skew.
    first = F.least("block", "other")
    second = F.greatest("block", "other")
    tiled = exploded.withColumn(
        "tile", first * F.col("blocks") - F.shiftright(first * (first + 1), 1) + second
    )
    n_partitions = int(corpus.spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash("root") + F.col("tile"), F.lit(n_partitions)).cast(
        "int"
    )
    partitioned = tiled.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy("task", "root", "tile").applyInArrow(
        compare, "key bigint, root bigint, links bigint"
    )


def find_candidate_blocks(assignments: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return, as `nearby`, the blocks of all sets that share both a `root` and a bucket with each `key`.

    Dense buckets are unbounded in size, so their members are omitted and must be compared with every block.
    """
    bucket_blocks = F.collect_set("block").over(Window.partitionBy("path", "root"))
    per_bucket = (
        buckets.filter("NOT dense")
        .join(assignments, "key")
        .select("key", bucket_blocks.alias("in_bucket"))
    )
    per_key = per_bucket.groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("in_bucket"))).alias("nearby")
    )
    return per_key.join(buckets.filter("dense"), "key", "left_anti")


def _compare_tile(tile: pa.Table, least: Fraction, width: int) -> pa.Table:
    """Compare all pairs within one block, or all pairs across two blocks."""
    tile = tile.sort_by("key")
    keys, weights, block, other = (
        tile[name].to_numpy() for name in ("key", "weight", "block", "other")
    )
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    shingles, bounds = Texts.of(tile["text"].combine_chunks()).shingles(width)
    sizes, n_shared = _count_shared_shingles(shingles, bounds, left, right)

    n_union = sizes[left, None] + sizes[right] - n_shared
    is_pair = (left[:, None] < right) | (block[left, None] != block[right])
    rows, columns = np.nonzero(
        is_pair & (n_shared * least.denominator >= n_union * least.numerator)
    )
    left, right = left[rows], right[columns]
    links = np.bincount(left, weights[right], len(keys)) + np.bincount(
        right, weights[left], len(keys)
    )
    roots = keys[find_connected_components(len(keys), left, right)]
    has_links = links > 0
    return pa.table(
        {
            "key": keys[has_links],
            "root": roots[has_links],
            "links": links[has_links].astype(np.int64),
        }
    )


def _count_shared_shingles(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct shingle counts per text and left-by-right intersection sizes (not valid for self-pairs)."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = owners(bounds)[order]
    is_distinct = run_starts(shingles, text_ids)
    shingles = shingles[is_distinct]
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=len(bounds) - 1)

    is_shared = in_duplicate_run(run_starts(shingles))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(run_starts(shingles[is_shared])) - 1
    n_shared = np.zeros((len(left), len(right)), np.int64)
    splits = np.flatnonzero(run_starts(columns // _SHINGLES_PER_PRODUCT))[1:]
    for chunk_ids, chunk_columns in zip(
        np.split(text_ids, splits), np.split(columns % _SHINGLES_PER_PRODUCT, splits)
    ):
        incidence = np.zeros((len(sizes), chunk_columns.max(initial=0) + 1), np.float32)
        incidence[chunk_ids, chunk_columns] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, n_shared


def _compute_sketches(texts: Texts, similarity: SimilarityConfig) -> dict:
    shingles, bounds = texts.shingles(similarity.shingle_words)
    counts = np.diff(bounds)
    fingerprints = group_sums(
        mix64(shingles + ranges(0, counts).view(np.uint64)), bounds, np.uint64
    )
    return {
        "shingles": counts,
        "wording": fingerprints.view(np.int64),
        **compute_minhashes(shingles, bounds, similarity.seed),
    }
