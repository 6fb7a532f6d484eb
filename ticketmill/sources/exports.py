"""Read help desk CSV exports.

Spark's CSV source applies one header to all files, can't split a file with multiline fields, and alters
the line breaks inside those fields. Export schemas vary by file and their text must be preserved verbatim,
so records and fields are parsed with regular expressions instead, still inside the JVM.

The same grammar applies regardless of file size. A quote starts a quoted field only at the beginning of a
field, and only if a closing quote follows in the file. Any other quote, such as an inch mark, is literal text.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticketmill.functions.columns import nested_literal, zero_if_null
from ticketmill.sizing import broadcast_if_small, ensure_min_parallelism
from ticketmill.sources.files import Location, canonical_uri, uri_pattern
from ticketmill.sources.scratch import materialize

# Maps record fields to their CSV column names. All five are required.
HEADERS = {
    "description": "Ticket Description",
    "product": "Product Purchased",
    "category": "Ticket Type",
    "priority": "Ticket Priority",
    "channel": "Ticket Channel",
}

# Files up to this size are parsed by one task each. Larger ones are split.
WHOLE_FILE_BYTES = 64 * 2**20

_RECORDS_PER_PIECE = 256

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_RECORD_AFTER_BOM_PATTERN = rf"(?!\A\ufeff){_RECORD_PATTERN}"
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_CLOSES_QUOTES_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"'

# File names that Spark's readers skip.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")


@dataclass(frozen=True)
class Exports:
    """CSV files split into raw records whose fields are not yet parsed.

    `headers` has one row per `file_id` with its column `names`. `pieces` has one or more rows per file, each
    with those `names` and a chunk of raw `records`. `unread` lists the URI and reason for each file that Spark
    skips.
    """

    headers: DataFrame
    pieces: DataFrame
    unread: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_contents(cls, files: DataFrame) -> "Exports":
        """Parse exports from a DataFrame with one whole file per row, in columns `file_id` and `content`."""
        pattern = _RECORD_AFTER_BOM_PATTERN
        headers = files.select(
            "file_id", _names(F.regexp_extract("content", pattern, 0)).alias("names")
        )
        parsed = files.select(
            "file_id",
            F.regexp_extract_all("content", F.lit(pattern), 0).alias("records"),
        )
        body = F.slice("records", 2, F.size("records"))
        return cls(
            headers,
            parsed.select(
                "file_id",
                _names(F.get("records", 0)).alias("names"),
                body.alias("records"),
            ),
        )

    @classmethod
    def from_scan(cls, files: DataFrame) -> "Exports":
        """Parse exports from the output of `scan_files`. A file's id is its URI."""
        small = cls.from_contents(files.filter(~F.col("is_large")))
        large_files = files.filter("is_large").select("file_id")
        uris = [row.file_id for row in large_files.collect()]
        if not uris:
            return small
        large = _attach_headers(
            large_files, _assemble_records(_read_lines(files.sparkSession, uris))
        )
        return cls(
            small.headers.unionByName(large.headers),
            small.pieces.unionByName(large.pieces),
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> "Exports":
        """Read exports from a CSV file, or recursively from a folder."""
        exports = cls.from_scan(scan_files(spark.read, path, whole_file_bytes))
        return replace(exports, unread=find_skipped_files(Location(spark, path), set()))

    def check_headers(self) -> DataFrame:
        """Return one row per file with an `accepted` flag and its missing and available columns."""
        return self.headers.select(
            "file_id",
            (_missing_columns() == "").alias("accepted"),
            _missing_columns().alias("missing_columns"),
            F.concat_ws(", ", "names").alias("available_columns"),
        )

    def records(self) -> DataFrame:
        """Return the required fields of every record in the accepted files. Empty and missing fields are null."""
        return self._fields(F.explode).drop("fault")

    def records_and_faults(self) -> DataFrame:
        """Return `records` plus a placeholder row for each file that yields none, in a single scan.

        The `fault` column holds the file's validation error, if any.
        """
        return self._fields(F.explode_outer)

    def _fields(self, explode: Callable[[Column], Column]) -> DataFrame:
        positions = F.array(
            *(F.array_position("names", name).cast("int") for name in HEADERS.values())
        )
        is_accepted = F.array_min("positions") > 0
        error = F.format_string(
            "missing columns: %s (available: %s)",
            _missing_columns(),
            F.concat_ws(", ", "names"),
        )
        values = F.transform(
            "positions", lambda position: _unquote(F.try_element_at("fields", position))
        )
        columns = [
            F.nullif(F.get("values", index), F.lit("")).alias(name)
            for index, name in enumerate(HEADERS)
        ]
        return (
            self.pieces.withColumn("positions", positions)
            .withColumn("fault", F.when(~is_accepted, error))
            .withColumn("record", explode(F.when(is_accepted, F.col("records"))))
            .withColumn("fields", _split_raw_fields(F.col("record")))
            .withColumn("values", values)
            .select("file_id", "fault", *columns)
        )


def scan_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return one row per file under `path` with `file_id`, `is_large` and `content` (null for large files).

    Use `find_skipped_files` to list the files that this scan omits.
    """
    files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .load(path)
    )
    file_id = F.col("_metadata.file_path").alias("file_id")
    is_large = F.col("length") > whole_file_bytes
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    small_files = files.filter(~is_large).select(
        file_id, F.lit(False).alias("is_large"), content
    )
    large_files = files.filter(is_large).select(file_id, F.lit(True).alias("is_large"))
    return small_files.unionByName(large_files, allowMissingColumns=True)


def find_skipped_files(
    pattern: Location, seen_paths: set[str]
) -> tuple[tuple[str, str], ...]:
    """Return the URI and reason for each file that Spark's scan skips.

    Files already in `seen_paths` are ignored, and every newly checked file is added to it.
    """
    depth, skipped = pattern.uri.count("/"), []
    for path, size in pattern.files(passed=seen_paths):
        seen_paths.add(path)
        parts = path.split("/")
        if any(map(_HIDDEN_FILE_PATTERN.fullmatch, parts[depth + 1 :] or parts[-1:])):
            skipped.append(
                (
                    canonical_uri(quote(path)),
                    "hidden name: rename it without the leading dot or underscore",
                )
            )
        elif size == 0:
            skipped.append(
                (canonical_uri(quote(path)), "missing columns: the file is empty")
            )
    return tuple(skipped)


def unpack_archive(files: DataFrame, folder: Location) -> None:
    """Write each row's `content` to the file `name` under `folder`. Task retries are idempotent."""
    uri = folder.uri.replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["name"])

    names_df = ensure_min_parallelism(
        files.select("name", "content"), "name"
    ).mapInArrow(write_files, "name string")
    names_df.write.format("noop").mode("append").save()


def parse_archive_file_id(uri: str) -> Column:
    """Extract the `file_id` from the URI of an archived export that was unpacked as `<file_id>.csv`."""
    return F.regexp_extract(F.url_decode(uri), r"(-?\d+)\.csv$", 1).cast("bigint")


def _read_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read large files as lines, each tagged with its position (`place`) and record-aligned chunk (`piece`).

    Whether a line ends a record depends on whether it starts inside quotes. Each file block is evaluated
    for both initial quote states at once. A one-row summary per block then resolves the actual state.
    """
    ends_in_quotes = F.col("text").rlike(_ENDS_IN_QUOTES_PATTERN)
    lines = spark.read.text([uri_pattern(uri) for uri in uris], lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("text"),
    )
    transitions = lines.withColumn("line", F.monotonically_increasing_id()).withColumns(
        {
            "place": F.struct("block", "line"),
            "opens": ends_in_quotes,
            "settles": ends_in_quotes
            == F.concat(F.lit('"'), "text").rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    block_window = (
        Window.partitionBy("file_id", "block")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_ends = {
        "from_outside": ~F.col("opens"),
        "from_inside": F.col("opens") != F.col("settles"),
    }
    record_ends = {
        name: condition.cast("bigint") for name, condition in record_ends.items()
    }
    prior_counts = {
        name: F.sum(end).over(block_window) - end for name, end in record_ends.items()
    }
    transitions = materialize(
        _accumulate_quote_transitions(transitions, block_window).withColumns(
            prior_counts
        ),
        "lines",
    )

    blocks = transitions.groupBy("file_id", "block").agg(
        *(F.max_by(name, "line").alias(name) for name in ("opens", "settles")),
        *(F.sum(end).alias(name) for name, end in record_ends.items()),
        F.max(
            F.when(F.col("text").rlike(_CLOSES_QUOTES_PATTERN), F.col("place"))
        ).alias("last_quote"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    record_count = F.when(F.col("inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    block_states = _accumulate_quote_transitions(blocks, file_window).withColumn(
        "inside", F.lag("opens", 1, False).over(file_window)
    )
    block_states = block_states.select(
        "file_id",
        "block",
        "inside",
        (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
        F.max("last_quote").over(Window.partitionBy("file_id")).alias("last_quote"),
    )
    # After the last possible closing quote, every line is a record, even if that quote appeared to open a field.
    tail_key = F.when(
        F.col("place") > F.col("last_quote"),
        F.struct("block", F.expr(f"line div {_RECORDS_PER_PIECE}")),
    )
    chunk_key = F.struct(
        F.floor((F.col("earlier") + record_count) / _RECORDS_PER_PIECE), tail_key
    )
    return transitions.join(
        broadcast_if_small(block_states), ["file_id", "block"]
    ).withColumn("piece", chunk_key)


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each quote-state transition with the cumulative transition up to and including that row.

    `opens` is true if a transition that starts outside quotes ends inside them. Starting inside quotes gives
    the same end state if `settles` is true, and the opposite state otherwise. The cumulative state is
    therefore the parity of `opens`, counted from the last row where `settles` is true.
    """
    open_flag = F.col("opens").cast("int")
    counts_df = transitions.withColumn("opened", F.sum(open_flag).over(window))
    count_at_reset = F.max(F.when(F.col("settles"), F.col("opened") - open_flag)).over(
        window
    )
    in_quotes = (F.col("opened") - zero_if_null(count_at_reset)) % 2 == 1
    return counts_df.withColumns(
        {"opens": in_quotes, "settles": count_at_reset.isNotNull()}
    ).drop("opened")


def _assemble_records(lines: DataFrame) -> DataFrame:
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
    )
    chunks = lines.groupBy("file_id", "piece").agg(
        F.min("place").alias("place"),
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    return materialize(chunks.select("file_id", "place", "records"), "records")


def _attach_headers(files: DataFrame, chunks: DataFrame) -> Exports:
    """Remove the first record of each split file and attach it as the header of all that file's chunks."""
    nonempty_position = F.when(F.size("records") > 0, F.col("place"))
    first_records = chunks.groupBy("file_id").agg(
        F.min_by(F.get("records", 0), nonempty_position).alias("header"),
        F.min(nonempty_position).alias("header_place"),
    )
    headers = files.join(first_records, "file_id", "left").withColumn(
        "names", _names(F.col("header"))
    )
    header_lookup = broadcast_if_small(
        headers.select("file_id", "header_place", "names")
    )
    first_data_record = F.when(F.col("place") == F.col("header_place"), 2).otherwise(1)
    records = F.slice("records", first_data_record, F.size("records")).alias("records")
    return Exports(
        headers.select("file_id", "names"),
        chunks.join(header_lookup, "file_id").select("file_id", "names", records),
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(raw: Column) -> Column:
    unescaped = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"') & raw.endswith('"'), unescaped).otherwise(raw)


def _names(header: Column) -> Column:
    return F.when(
        header != "", F.transform(_split_raw_fields(header), _unquote)
    ).otherwise(F.array())


def _missing_columns() -> Column:
    return F.concat_ws(
        ", ",
        F.array_except(
            nested_literal(list(HEADERS.values()), "array<string>"), "names"
        ),
    )
