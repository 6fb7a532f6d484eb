"""Remove long repeated byte strings using a log-structured index of suffix arrays.

A full suffix array is several times the size of its text, so the arrays are sparse. The anchor (minimizer) of a
window of `min_match` bytes is the suffix with the lowest hash that starts in it. Equal windows select the same
anchor, so no match is missed. Adjacent windows usually do too, so only about one suffix in 170 is indexed.

Each entry stores the leading bytes of its `suffix` as the sort key, and a hash of its `context`: the span from
`start` to `stop` covered by the windows with this anchor. Entries that are adjacent in suffix order and have the
same context are a confirmed match. Those that share only the suffix are candidates where a match may begin or
end, so each of their windows is checked.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ticketmill.errors import Refused, WriteConflictError
from ticketmill.llm.arrays import GOLDEN_GAMMA, group_sums, merge_spans, ranges, mix64
from ticketmill.llm.corpus import (
    Corpus,
    map_texts,
    prefilter_by_bitmap,
    text_or_empty,
    workspace,
)
from ticketmill.llm.texts import Slices, Texts, pieces
from ticketmill.llm.windows import (
    SPANS_TYPE,
    Windows,
    read_spans,
    find_repeated_spans,
    span_column,
    spans_or_empty,
)
from ticketmill.session import register_pickle_by_value
from ticketmill.sources import scratch
from ticketmill.sources.files import Location, ManagedFolder

_SUFFIX_BYTES = 64
_SUFFIX_ORDER = ("suffix", "context", "key", "start")
_SUFFIX_ENTRY_SCHEMA = "suffix binary, context bigint, key bigint, start int, stop int"
_MATCH_SCHEMA = "key bigint, start int, stop int, certain boolean, doubtful boolean"

# Keep chunks small: several intermediate arrays use eight bytes per byte of text.
_CHUNK_BYTES = 2**17


def remove_repeated_bytes(
    docs: DataFrame, min_match: int = 400, batches: int = 4
) -> DataFrame:
    """Remove every substring of `min_match` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. `batches` is the number of batches used to build the `SuffixIndex` and does not
    affect the result. Adds these columns:

    - `removed_spans`: the maximal removed intervals, as zero-based, half-open byte ranges;
    - `n_bytes` and `n_removed`;
    - `kept_bytes`, which is binary because a span boundary may split a multi-byte character.

    Nothing is removed from texts that are null, empty or shorter than `min_match`. See `Corpus` for how null
    and duplicate ids are handled.
    """
    if batches < 1:
        raise Refused("There must be at least one batch.")
    corpus = Corpus(docs)
    with workspace(corpus.spark, "repeats") as materialize:
        index = SuffixIndex(
            corpus.spark,
            scratch.new_scratch_location(corpus.spark, "suffixes").path,
            min_match,
        )
        for batch_id in range(batches):
            index.add(
                corpus.texts.filter(
                    F.pmod(F.xxhash64("key"), F.lit(batches)) == batch_id
                )
            )
        spans_df = materialize(index.repeats(corpus.texts))
    return remove_spans(corpus.attach(spans_df))


def remove_spans(docs: DataFrame) -> DataFrame:
    """Merge each row's `removed_spans`, treating null as empty, and add `n_bytes`, `n_removed` and `kept_bytes`."""
    schema = f"removed_spans {SPANS_TYPE}, n_bytes bigint, n_removed bigint, kept_bytes binary"
    return map_texts(docs, _remove_span_bytes, schema, spans_or_empty("removed_spans"))


@dataclass(frozen=True)
class IndexLevel:
    """A suffix array covering one or more batches."""

    batches: int
    folder: Location

    @property
    def rows(self) -> DataFrame:
        return self.folder.spark.read.schema(_SUFFIX_ENTRY_SCHEMA).parquet(
            self.folder.pattern
        )

    @property
    def entries(self) -> DataFrame:
        return self.rows.filter("suffix IS NOT NULL")


class SuffixIndex:
    """An incremental index that stores a corpus's suffix arrays and the matches found so far.

    Two levels with the same batch count are compacted into one, like a carry in a binary counter. As a result,
    `n` batches occupy about log2(n) levels, and each entry is rewritten about log2(n) times.

    Tables are stored as Parquet under the shared `folder`, so a later application can resume indexing. A batch is
    committed by writing a small manifest that lists its tables, so a failed batch leaves the index unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, min_match: int = 400):
        if min_match < 1:
            raise Refused("A match needs at least one byte.")
        self.spark = spark
        self.folder = folder
        self.min_match = min_match
        self._tables = Location(spark, folder) / "tables"
        self._notes = Location(spark, folder) / "batches"
        manifests = [
            json.loads((self._notes / name).read_text())
            for name in self._notes.names()
            if name.endswith(".json")
        ]
        latest = manifests[-1] if manifests else {"min_match": min_match, "levels": []}
        if latest["min_match"] != min_match:
            raise Refused(
                f"The index in {folder} is for matches of {latest['min_match']} bytes."
            )
        self.levels = [
            IndexLevel(batches, self._tables / name)
            for batches, name in latest["levels"]
        ]
        self._matches = [self._tables / manifest["matches"] for manifest in manifests]

    @property
    def batches(self) -> int:
        """The number of committed batches, which a restarted job should skip."""
        return len(self._matches)

    def add(self, texts: DataFrame) -> None:
        """Index a batch of `key` and `text` rows, and record matches within it and against all earlier batches.

        Keys must be non-null and unique across batches. Null text is treated as empty. Earlier texts are not reread.
        Raises `WriteConflictError` if another job has added a batch since this one opened the index.
        """
        register_pickle_by_value()
        levels, obsolete_levels = self._merge_equal_levels()
        batch_df = texts.select(
            F.col("key").cast("bigint"), text_or_empty().alias("text")
        )
        sampled_df = batch_df.mapInArrow(
            partial(_sample_suffixes, width=self.min_match), _SUFFIX_ENTRY_SCHEMA
        )
        new_level = IndexLevel(
            1, self._write(sampled_df.sortWithinPartitions(*_SUFFIX_ORDER), "level")
        )
        levels.append(new_level)

        tagged_dfs = [
            level.entries.withColumn("is_new", F.lit(level is new_level))
            for level in levels
        ]
        adjacent_matches_df = _merged(tagged_dfs).mapInArrow(
            _match_adjacent_suffixes, _MATCH_SCHEMA
        )
        local_matches_df = new_level.rows.filter("suffix IS NULL").select(
            "key", "start", "stop", F.lit(True), F.lit(False)
        )
        self._note_batch(
            levels, self._write(adjacent_matches_df.union(local_matches_df), "matches")
        )
        for level in obsolete_levels:
            if isinstance(level.folder, ManagedFolder):
                level.folder.remove()

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return `key` and `removed_spans` for each document with repeated bytes. Spans are unordered and may overlap.

        `texts` must contain the `key` and `text` rows of all batches. It is used to resolve match boundaries.
        """
        matches_df = self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *(folder.pattern for folder in self._matches)
        )
        candidates_df = matches_df.filter("doubtful")
        span = F.struct("start", "stop")
        n_windows = (
            candidates_df.agg(
                F.sum(F.col("stop") - F.col("start") - self.min_match + 1)
            ).first()[0]
            or 0
        )
        candidate_spans_df = candidates_df.groupBy("key").agg(
            F.collect_list(span).alias("spans")
        )
        texts = texts.select(F.col("key").cast("bigint"), "text")
        candidate_texts_df = prefilter_by_bitmap(texts, candidates_df).join(
            candidate_spans_df.hint("shuffle_hash"), "key"
        )
        iter_windows = partial(_windows_in_spans, width=self.min_match)
        verified_df = find_repeated_spans(
            candidate_texts_df,
            iter_windows,
            self.min_match,
            n_windows,
            spare_first=False,
        )
        confirmed_df = matches_df.filter("certain").select("key", span.alias("span"))
        repeats_df = confirmed_df.union(verified_df.select("key", F.explode("spans")))
        return repeats_df.groupBy("key").agg(
            F.collect_list("span").alias("removed_spans")
        )

    def obsolete_folders(self) -> list[str]:
        """List folders orphaned by failed batches or earlier compactions. Delete them only while no job is running."""
        latest = SuffixIndex(self.spark, self.folder, self.min_match)
        referenced_paths = {
            folder.path
            for folder in (*latest._matches, *(level.folder for level in latest.levels))
        }
        return sorted(
            {(self._tables / name).path for name in self._tables.names()}
            - referenced_paths
        )

    def _merge_equal_levels(self) -> tuple[list[IndexLevel], list[IndexLevel]]:
        """Compact levels with equal batch counts, and return the resulting levels and those they replace.

        Compaction is deferred until the next batch is added, since it has no benefit before then.
        """
        levels, obsolete_levels = list(self.levels), []
        while len(levels) > 1 and levels[-1].batches == levels[-2].batches:
            older, newer = levels[-2:]
            folder = self._write(_merged([older.entries, newer.entries]), "level")
            levels[-2:] = [IndexLevel(older.batches + newer.batches, folder)]
            obsolete_levels += [older, newer]
        return levels, obsolete_levels

    def _write(self, df: DataFrame, prefix: str) -> ManagedFolder:
        folder = ManagedFolder(self._tables, prefix)
        df.write.parquet(folder.path)
        return folder

    def _note_batch(self, levels: list[IndexLevel], matches_dir: Location) -> None:
        def basename(folder: Location) -> str:
            return folder.path.rpartition("/")[2]

        level_metadata = [(level.batches, basename(level.folder)) for level in levels]
        manifest = json.dumps(
            {
                "min_match": self.min_match,
                "levels": level_metadata,
                "matches": basename(matches_dir),
            }
        )
        try:
            (self._notes / f"{self.batches:010d}.json").create_text(manifest)
        except FileExistsError as exc:
            raise WriteConflictError(
                f"Another job added a batch in {self._notes.path}."
            ) from exc
        self.levels = levels
        self._matches.append(matches_dir)


def _merged(entry_dfs: list[DataFrame]) -> DataFrame:
    """Merge suffix arrays in suffix order. The sort key includes the position to spread frequent suffixes over tasks."""
    return reduce(DataFrame.union, entry_dfs).orderBy(*_SUFFIX_ORDER)


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield sparse suffix array entries for the input texts.

    A context that repeats within a chunk, as in periodic text, is indexed only once. Its occurrences are already
    confirmed matches, and are returned as rows with a null suffix.
    """
    prefix_length = min(_SUFFIX_BYTES, (width + 1) // 2)
    for batch in batches:
        for row_slice, texts in pieces(batch["text"], _CHUNK_BYTES):
            anchors, contexts = _select_anchors(texts, width, prefix_length)
            content = texts.data.tobytes()
            context_ranges = zip(contexts.starts.tolist(), contexts.stops.tolist())
            hashes = np.array(
                [
                    xxh3_64_intdigest(content[start:stop])
                    for start, stop in context_ranges
                ],
                np.uint64,
            )
            unique_hashes, first_indices, inverse_indices, counts = np.unique_all(
                hashes.view(np.int64)
            )

            text_offsets = texts.bounds[contexts.owners]
            keys = batch["key"][row_slice].to_numpy()[contexts.owners]
            spans = np.stack(
                [keys, contexts.starts - text_offsets, contexts.stops - text_offsets]
            )
            suffixes = texts.excerpts(
                anchors[first_indices], anchors[first_indices] + prefix_length
            ).to_arrow()
            repeats = np.stack(merge_spans(*spans[:, counts[inverse_indices] > 1]))
            keys, starts, stops = np.hstack([spans[:, first_indices], repeats])
            yield pa.record_batch(
                {
                    "suffix": pa.concat_arrays(
                        [
                            suffixes.cast(pa.binary()),
                            pa.nulls(repeats.shape[1], pa.binary()),
                        ]
                    ),
                    "context": np.pad(unique_hashes, (0, repeats.shape[1])),
                    "key": keys,
                    "start": starts.astype(np.int32),
                    "stop": stops.astype(np.int32),
                }
            )


def _select_anchors(
    texts: Texts, width: int, prefix_length: int
) -> tuple[np.ndarray, Slices]:
    """Return all window anchors and their contexts. An anchor's first `prefix_length` bytes lie within its windows."""
    position_mask = np.uint64(2**32 - 1)
    minimizers = texts.octets(
        prefix_length
    ) * GOLDEN_GAMMA & ~position_mask | np.arange(len(texts.data), dtype=np.uint64)
    n_candidates = width - prefix_length + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step

    start_limits = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                texts.bounds,
                start_limits,
            ]
        )
    )
    in_bounds = (
        boundaries[:-1]
        < start_limits[np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds] + width - 1
    return (minimizers[starts] & position_mask).view(np.int64), Slices(
        starts, stops, np.searchsorted(starts, texts.bounds)
    )


def _match_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield entries that match an adjacent entry in suffix order, where at least one of the two is new.

    The first and last entries of a record batch cannot be compared with their neighbours outside the batch,
    so they are always flagged as candidates (`doubtful`).
    """
    for batch in filter(len, batches):
        suffixes = batch["suffix"]
        contexts = batch["context"].to_numpy()
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        suffix_match = pc.equal(suffixes[1:], suffixes[:-1]).to_numpy(
            zero_copy_only=False
        ) & (is_new[1:] | is_new[:-1])
        full_match = np.pad(suffix_match & (contexts[1:] == contexts[:-1]), 1)
        partial_match = np.pad(
            suffix_match & (contexts[1:] != contexts[:-1]), 1, constant_values=True
        )
        is_confirmed = full_match[1:] | full_match[:-1]
        is_candidate = partial_match[1:] | partial_match[:-1]
        span_fields = {name: batch[name] for name in ("key", "start", "stop")}
        yield pa.record_batch(
            {**span_fields, "certain": is_confirmed, "doubtful": is_candidate}
        ).filter(is_confirmed | is_candidate)


def _windows_in_spans(batch: pa.RecordBatch, width: int) -> Iterator[Windows]:
    ngram_size = min(width, 8)
    for row_slice, texts in pieces(batch["text"], _CHUNK_BYTES):
        spans = read_spans(batch["spans"][row_slice], np.zeros_like(texts.bounds))
        text_indices, starts, stops = merge_spans(
            spans.owners, spans.starts, spans.stops - width + 1
        )
        excerpts = texts.excerpts(
            texts.bounds[text_indices] + starts,
            texts.bounds[text_indices] + stops + width - 1,
        )
        window_counts = stops - starts
        keys = np.repeat(
            batch["key"][row_slice].to_numpy()[text_indices], window_counts
        )
        ngram_hashes = mix64(excerpts.octets(ngram_size))
        window_starts = ranges(excerpts.bounds[:-1], window_counts)
        yield Windows.hashed(
            keys,
            ranges(starts, window_counts),
            ngram_hashes,
            window_starts,
            width - ngram_size + 1,
        )


def _remove_span_bytes(texts: Texts, found: pa.Array) -> dict:
    spans = read_spans(found, np.zeros_like(texts.bounds))
    text_indices, starts, stops = merge_spans(spans.owners, spans.starts, spans.stops)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    text_offsets = texts.bounds[text_indices]
    return {
        "removed_spans": span_column(Slices(starts, stops, bounds)),
        "n_bytes": np.diff(texts.bounds),
        "n_removed": group_sums(stops - starts, bounds),
        "kept_bytes": texts.without(
            Slices(text_offsets + starts, text_offsets + stops, bounds)
        ).to_arrow(),
    }
